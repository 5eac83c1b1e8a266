"""Fill-in-the-middle texts against string slicing, and back. All texts here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from replenix.llm import fill_in_middle

TEXTS = [None, "", "a", "word", "two words", "é日😀 x1y2", "holds <P> itself", "<M>", "almost <S <P", "\n\n", "line\nline\n" * 30, "B" * 200_000,
         "b1 " * 50_000, *["".join(random.Random(i).choice("ab c<é.") for _ in range(i)) for i in range(60)]]


def plain_version(text, key):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, t, "n") for i, t in enumerate(TEXTS * 3)] + [(0, TEXTS[0], "n"), (None, "no id", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = docs.select("doc_id", "text", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("r"))
    found = made.select("*", fill_in_middle.restore_text(F.col("r.output"), F.col("r.form")).alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        text, r = row["text"] or "", row["r"]
        key = "" if row["doc_id"] is None else row["doc_id"]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"].decode()) == plain_version(text, key)
        assert row["back"].decode() == text
    assert {row["r"]["form"] for row in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
