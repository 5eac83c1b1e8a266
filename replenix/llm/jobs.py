"""Jobs over a folder of tables: each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replenix.llm import (byte_bpe, chat_format, decontaminate, fill_in_middle, language_id, personal_data, quality_rules, simhash,
                          substring_dedup, token_alignment, token_counts, toxicity, url_filter)
from replenix.llm.words import words
from replenix.session import run_dir

# Host and path rules of the crawl: the longest that fits a URL decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Documents kept out of training: one part in ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, with the measures behind the verdict."""
    return quality_rules.apply_rules(read(spark, root, "documents")).drop("text")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read(spark, root, "documents").select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by the crawl's rules and a model of their URLs."""
    return url_filter.filter_urls(read(spark, root, "pages"), URL_RULES)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses to passages of earlier documents, and a digest of those it keeps."""
    found = substring_dedup.remove_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    made = read(spark, root, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), byte_bpe.default_ranks()).alias("r"))
    return made.select("doc_id", F.size("r.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("r.ids", " "), 256).alias("ids_sha256"),
                       F.sha2("r.decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from documents that aren't held out."""
    documents = read(spark, root, "documents").withColumn("held_out", held_out(4, 2))
    dictionaries = language_id.learn(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language_id.identify(F.col("text"), dictionaries).alias("r")).select(
        "doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.accepted")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from labels that aren't held out."""
    documents = read(spark, root, "documents")
    model = toxicity.learn(documents, read(spark, root, "labels").where(~held_out(5, 0)))
    scored = documents.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items that they come from."""
    found = decontaminate.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def digest_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation formatted as training text, read back and digested."""
    return chat_format.digest_conversations(read(spark, root, "conversations"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in all documents."""
    vocabulary = token_alignment.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    aligned = token_alignment.align(read(spark, root, "documents"), vocabulary)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(aligned.withColumn("groups", digest), run_dir(spark, "alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    made = read(spark, root, "documents").select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("r"))
    return made.select("doc_id", "r.n", "r.form", "r.prefix_chars", "r.middle_chars", F.sha2("r.output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore_text(F.col("r.output"), F.col("r.form")), 256).alias("restored_sha256"))


def list_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and all spans as kind:start:end."""
    found = read(spark, root, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("spans"))

    def of(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(told(of(personal_data.BASE_KINDS)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
