"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text is encoded with every
dictionary, and the language whose dictionary gives the smallest output wins. A
narrow lead over the second language is not trusted: such texts are marked.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

from replenix.llm.words import as_bytes

UNKNOWN = "und"
DICTIONARY_BYTES = 64 << 10
PIECE = 4 << 10  # long texts are encoded in pieces, so that the dictionary keeps its weight against the text itself
LEVEL = 9
MARGIN = 0.01

RESULT = "struct<lang:string,score:double,accepted:boolean>"


def learn(documents: DataFrame, per_language: int = 200, longest: int = 20_000) -> dict[str, bytes]:
    """A dictionary for each ``lang``, from at most ``per_language`` whole texts of up to ``longest`` characters.

    Texts are taken in the order of a hash of their id, until the dictionary is full. Rows
    are ranked by hashes alone, so that no task gathers texts, and only the chosen few
    texts are fetched. A row that repeats an id and its text adds nothing to a dictionary.
    """
    keys = ["lang", "_id", "_text"]
    known = documents.where(F.col("lang").isNotNull() & F.length("text").between(1, longest)).select(
        "lang", F.xxhash64("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_id", "_text"))
    first = known.select(keys).withColumn("_place", place).where(F.col("_place") <= per_language).select(keys).distinct()
    rows = known.join(F.broadcast(first), keys).groupBy(keys).agg(F.min("text").alias("text")).collect()
    found: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["_id"], r["_text"])):
        held = found.get(row["lang"], b"")
        if len(held) < DICTIONARY_BYTES:
            found[row["lang"]] = held + row["text"].encode() + b"\n"
    return found


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang``, ``score`` (0 to 1) and ``accepted`` for whole texts.

    The score is the share of bytes saved against the second-best language;
    below ``MARGIN`` the answer isn't accepted. Null texts, texts without a
    letter, and all texts if no language was learned are ``und`` with score 0.
    Equal sizes go to the first language in alphabetical order.
    """
    tools: list[tuple[str, zstandard.ZstdCompressor]] = []

    def best(text: bytes) -> dict:
        pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
        sizes = sorted((sum(len(tool.compress(p)) for p in pieces), lang) for lang, tool in tools)
        lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return {"lang": sizes[0][1], "score": lead, "accepted": lead >= MARGIN}

    def run(texts: pa.Array) -> pa.Array:
        if not tools:
            for lang, content in sorted(dictionaries.items()):
                shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                shared.precompute_compress(level=LEVEL)
                tools.append((lang, zstandard.ZstdCompressor(dict_data=shared, write_content_size=False)))
        none = {"lang": UNKNOWN, "score": 0.0, "accepted": False}
        return pa.array([best(t) if t and tools else none for t in as_bytes(texts)], kind)

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
    return F.arrow_udf(run, RESULT)(F.when(text.rlike(r"\p{L}"), text).cast("binary"))
