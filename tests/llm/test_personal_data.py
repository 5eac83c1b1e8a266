"""Personal data spans against plain patterns. All addresses and numbers here are invented for the tests or are published examples."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from replenix.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if "0" <= c <= "9"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_version(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["a.b@c.de", "x@y", "@c.d", "@", "a@b.c@d.e", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "010.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713", "+49 30 1234", "+", "1", ".", " ", "-", "é", "😀", "word", "(", ")", "\n", "0" * 30]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]


def test_base_kinds_match_their_patterns(texts):
    for text in texts:
        found = [s[:3] for s in personal_data.find_spans(text) if s[0] in PATTERNS]
        assert found == plain_version(text), text


def test_checksums_and_context_add_spans():
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)]
    assert kinds("pay to DE89 3704 0044 0532 0130 00 AND more") == ["iban"]
    assert kinds("pay to DE88 3704 0044 0532 0130 00") == []
    assert kinds("GB82WEST12345698765432,DE89370400440532013000") == ["iban", "iban"]
    assert kinds("call (555) 010-9999 today") == ["local_phone"] and kinds("part (555) 010-9999 today") == []
    assert kinds("SSN: 078-05-1120") == ["ssn"] and kinds("score 078-05-1120") == []
    assert kinds("call +1 (555) 010-9999") == ["phone"]
    near, far = (personal_data.find_spans(t)[0][3] for t in ("server 10.0.0.1", "version 10.0.0.1"))
    assert near > far


@pytest.mark.parametrize("part", ["a", "1", "1.", "1 ", "a@", "+1", " ", "a.b@c.de "])
def test_very_long_texts_take_linear_time(part):
    start = time.perf_counter()
    personal_data.find_spans(part * (2_000_000 // len(part)))
    assert time.perf_counter() - start < 30


def test_whole_table_and_masks(spark):
    rows = [(1, None), (2, ""), (3, "é mail a@b.de, 10.0.0.1"), (3, "é mail a@b.de, 10.0.0.1"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.withColumn("spans", personal_data.find_personal_data(F.col("text")))
    out = found.withColumn("masked", personal_data.mask(F.col("text"), F.col("spans"))).collect()
    assert [[tuple(s)[:3] for s in r["spans"]] for r in out] == [[], [], *[[("email", 7, 13), ("ip", 15, 23)]] * 2, []]
    assert [r["masked"] for r in out] == [None, "", *["é mail [email], [ip]"] * 2, "x"]
    assert docs.limit(0).select(personal_data.find_personal_data(F.col("text"))).count() == 0
