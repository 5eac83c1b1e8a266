"""The stages from documents to token ids, on rows with missing and repeated ids. All texts here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b", prose("benchmark", 20))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_toxic_documents_go_row_by_row(spark, tables):
    """``grumblefix`` plays the insult."""
    known = [(i, prose(i) + " grumblefix" * (i % 2)) for i in range(60)]
    odd = [(None, prose("x")), (None, prose("x")), (None, prose("y") + " grumblefix"), (0, known[0][1])]
    kept = rows(corpus_pipeline.drop_toxic(spark, frame(spark, known + odd), tables))
    assert kept == sorted([r for r in known + odd if "grumblefix" not in r[1]], key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark, tables):
    a, b, c = prose("a"), prose("b"), prose("c")
    docs = frame(spark, [(4, a), (3, a), (3, a), (None, a), (None, b), (None, b), (7, c), (7, prose("d"))])
    assert rows(corpus_pipeline.drop_near_copies(spark, docs, tables)) == sorted([(3, a), (None, b), (7, c), (7, prose("d"))], key=str)


def test_repeated_passages_are_cut_row_by_row(spark, tables):
    a, b, c = prose("a"), prose("b"), prose("c")
    docs = frame(spark, [(1, a), (1, a), (2, b + " " + a), (2, b + " " + a), (3, a), (None, a), (None, c), (None, c)])
    result = corpus_pipeline.cut_repeated_passages(spark, docs, tables)
    assert rows(result) == sorted([(1, a), (1, a), (2, b + " "), (2, b + " "), (None, a), (None, c), (None, c)], key=str)
    assert all(r["n_chars"] == len(r["text"]) and r["source"] == "web" for r in result.collect())


def test_passages_are_cut_in_one_python_step(spark, tables, capsys):
    corpus_pipeline.cut_repeated_passages(spark, frame(spark, [(1, prose(1)), (2, prose(1))]), tables).explain()
    assert len(re.findall(r"\bArrowEvalPython\b", capsys.readouterr().out)) == 1


def test_benchmark_passages_drop_only_their_own_rows(spark, tables):
    a, leak = prose("a"), prose("b") + " " + prose("benchmark", 20)
    docs = frame(spark, [(1, a), (1, a), (1, leak), (None, a), (None, leak)])
    assert rows(corpus_pipeline.drop_contaminated(spark, docs, tables)) == sorted([(1, a), (1, a), (None, a)], key=str)


def test_every_row_is_encoded(spark, tables):
    ids = [r["doc_id"] for r in corpus_pipeline.encode(spark, frame(spark, [(1, "a"), (1, "a"), (None, "b")]), tables).collect()]
    assert sorted(ids, key=str) == [1, 1, None]


def test_all_stages(spark, tables):
    a, b, c = prose("a"), prose("b"), prose("c")
    docs = [(i, prose(i) + " grumblefix" * (i % 2)) for i in range(60)] + [(100, a), (100, a), (None, b), (None, b), (None, c)]
    frame(spark, docs).write.parquet(f"{tables}/documents.parquet")
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()]
    assert sorted(found, key=str) == sorted([*range(0, 60, 2), 100, None, None], key=str)


def test_columns_named_like_results_are_carried_along(spark, tables):
    clash = ["n_words", "n_removed", "runs", "items", "contaminated", "fingerprint", "ids", "score"]
    a, b = prose("a"), prose("b")
    docs = spark.createDataFrame([(101, a), (102, b + " " + a), (103, a + " " + prose("benchmark", 20))], "doc_id long, text string")  # without labels
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in clash])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in clash)
    assert corpus_pipeline.encode(spark, docs, tables).count() == 3
