"""Digests of the corpus jobs over a small folder of tables, against their plain statement. All texts here are made up for the tests."""

import hashlib

import pytest

from replenix.llm import jobs, language_id

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()
DOCS = [(1, "mail a@b.de or +1 (017) 555-7713, card 4111 1111 1111 1111"), (2, None), (3, ""), (4, "call (555) 010-9999 from 10.0.0.1"), (5, "plain words")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    return root


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data_digests(spark, tables):
    found = by_id(jobs.list_personal_data(spark, tables))
    assert tuple(found[1])[1:5] == (1, 0, 1, 1) and tuple(found[4])[1:5] == (0, 1, 0, 0)
    assert found[1]["spans"] == "email:5:11,card:39:58,phone:15:32" and found[1]["base_sha256"] == SHA(found[1]["spans"])
    assert found[4]["spans"] == "ip:25:33,local_phone:5:19" and found[4]["base_sha256"] == SHA("ip:25:33")
    assert all(found[i]["spans"] == "" and found[i]["base_sha256"] == SHA("") for i in (2, 3, 5))


def test_fill_in_middle_digests(spark, tables):
    found = by_id(jobs.rearrange_documents(spark, tables))
    assert all(found[i]["restored_sha256"] == SHA(text or "") for i, text in DOCS)
    assert (found[2]["n"], found[2]["form"], found[2]["prefix_chars"]) == (0, "plain", None)


def test_alignment_digests(spark, tables):
    found = by_id(jobs.align_tokenizers(spark, tables))
    assert len(found) == len(DOCS) and tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert len(found[5]["groups_sha256"]) == 64 and found[5]["n_links"] >= max(found[5]["n_a"], found[5]["n_b"])


def test_language_samples_count_repeated_rows_once_and_keep_rows_without_id(spark):
    rows = [(1, "one two", "en", "x"), (1, "one two", "en", "x"), (None, "un deux", "fr", "x"), (2, None, "en", "x"), (3, "", "fr", "x"), (4, "three", None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, _place string")
    assert language_id.learn(documents) == {"en": b"one two\n", "fr": b"un deux\n"}
    many = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    assert language_id.learn(many, per_language=20)["en"].count(b"\n") == 20
    assert language_id.learn(documents.limit(0)) == {}
