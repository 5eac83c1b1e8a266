"""Fill-in-the-middle texts: a model learns to write what stands between a prefix and a suffix.

A text is cut at two places between units: runs of the letters A-Z, and single other
characters. Marks go in front of the three segments, and the segments then change
places inside one byte array. Two neighbours trade places by three reversals: each
one alone, then both together. The same exchange undoes itself, so the text comes back exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from replenix.llm.words import as_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_INNER = np.array([b & 0xC0 == 0x80 for b in range(256)])  # bytes of a character after its first

RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:binary>"


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Whether each byte of a UTF-8 text begins a unit."""
    letter = _LETTER[text]
    starts = ~_INNER[text]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def offset_after(starts: np.ndarray, units: int, step: int = 1 << 16) -> int:
    """Byte offset at which the first ``units`` units end, found block by block."""
    for a in range(0, len(starts), step):
        here = np.count_nonzero(starts[a:a + step])
        if units < here:
            return a + int(np.flatnonzero(starts[a:a + step])[units])
        units -= here
    return len(starts)


def exchange(data: bytearray, a: int, m: int, b: int) -> None:
    """Let data[a:m] and data[m:b] trade places."""
    view = np.frombuffer(data, np.uint8)
    for first, last in ((a, m), (m, b), (a, b)):
        view[first:last] = view[first:last][::-1]


def rearrange(text: bytes, prefix: int, middle: int, form: str) -> bytes:
    """The marked segments of a text cut at two byte offsets, in the order of ``form``."""
    data = bytearray(text)
    for at, mark in ((middle, SUFFIX), (prefix, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    first, second, end = prefix + MARK, middle + 2 * MARK, len(data)
    exchange(data, first, second, end)
    if form == SUFFIX_FIRST:
        exchange(data, 0, first, first + end - second)
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`transform` made ``output`` from."""
    if form == PLAIN:
        return output
    data, end = bytearray(output), len(output)
    middle = data.find(MIDDLE)
    if form == SUFFIX_FIRST:
        prefix = data.find(PREFIX)
        exchange(data, 0, prefix, middle)
        first = middle - prefix
    else:
        first = data.find(SUFFIX)
    exchange(data, first, middle, end)
    for at in (first + end - middle, first, 0):
        del data[at:at + MARK]
    return bytes(data)


def transform(text: bytes, key: str, share: int, suffix_first: int) -> dict:
    """One text's result: the hash of ``key`` draws the cuts and the form."""
    hexed = hashlib.sha256(key.encode()).hexdigest()
    cut_a, cut_b, chosen, order = (int(hexed[i:i + 8], 16) for i in range(0, 32, 8))
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = int(np.count_nonzero(starts))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= share:
        return {"n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "output": text}
    prefix, middle = (offset_after(starts, units) for units in sorted((cut_a % (n + 1), cut_b % (n + 1))))
    form = SUFFIX_FIRST if order % 100 < suffix_first else PREFIX_FIRST
    return {"n": n, "form": form, "prefix_chars": int(np.count_nonzero(~_INNER[data[:prefix]])),
            "middle_chars": int(np.count_nonzero(~_INNER[data[prefix:middle]])), "output": rearrange(text, prefix, middle, form)}


def fill_in_middle(text: Column, key: Column, seed: int = 1, share: int = 90, suffix_first: int = 20) -> Column:
    """``n`` units, ``form``, lengths of prefix and middle in characters, and ``output`` in UTF-8 for whole texts.

    ``share`` percent of the texts are rearranged, and ``suffix_first`` percent
    of those begin with the suffix. A hash of ``seed`` and ``key`` decides, so rows that repeat
    key and text get equal results; a null key counts as an empty one. Texts that hold a mark
    stay plain, as do empty and null ones, whose output is empty.
    """
    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array([transform(t, k, share, suffix_first) for t, k in zip(as_bytes(texts), keys.to_pylist())], kind)

    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                      ("output", pa.binary())])
    keyed = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.arrow_udf(run, RESULT).asNondeterministic()(text.cast("binary"), keyed)


def restore_text(output: Column, form: Column) -> Column:
    """The original texts in UTF-8, from ``output`` and ``form`` alone."""
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o, f) for o, f in zip(as_bytes(outputs), forms.to_pylist())], pa.binary())

    return F.arrow_udf(run, "binary")(output, form)
