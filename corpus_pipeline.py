"""From raw documents to token ids: drop toxic texts and near copies, cut repeated and benchmark passages out, encode.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame. Its
result is stored before the next stage reads it. Every row is a document of its
own, also if its doc_id is null or repeated. Only the cut of repeated passages
needs ids: it leaves documents without one as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from replenix.llm import byte_bpe, decontaminate, simhash, substring_dedup, toxicity
from replenix.llm.jobs import read
from replenix.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    model = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group."""
    return simhash.keep_one(docs)


def with_plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns other than id and text under names that no operator uses, and those names."""
    names = {c: f"_input_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for c, name in names.items()]), names


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left go."""
    rows, names = with_plain_names(docs)
    kept = substring_dedup.remove_repeats(rows, carry=list(names.values())).where("n_removed < n_words or n_words = 0")
    size = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return kept.select(*[size.get(c, F.col(names.get(c, c))).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows, names = with_plain_names(docs)
    found = decontaminate.find_contamination(rows, read(spark, sf_dir, "benchmark"), carry=rows.columns).where("not contaminated")
    return found.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its id, language and source."""
    known = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return docs.select(*known, byte_bpe.encode(F.col("text"), byte_bpe.default_ranks()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    path, docs = run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
