"""Words of texts: as Spark expressions, and as numpy arrays over Arrow batches.

A word is a run of characters other than ASCII white space. Texts are handled
as UTF-8 bytes on the Python side, where that white space is single bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACE.encode())] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Texts of a string or binary column, null as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes together; a text is never cut."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Words:
    """Byte spans of all words of some texts joined by line breaks, with each text's first word."""

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n" + b"\n".join(texts) + b"\n"
        self.offsets = np.concatenate(([1], 1 + np.cumsum([len(t) + 1 for t in texts])))
        inside = _IS_WORD[np.frombuffer(self.buffer, np.uint8)]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        data = np.frombuffer(self.buffer, np.uint8)
        out = np.empty(len(self.starts), np.uint64)
        for a in range(0, len(out), 1 << 16):  # slices bound the size of the power table
            starts, ends = self.starts[a:a + (1 << 16)], self.ends[a:a + (1 << 16)]
            low = starts[0]
            out[a:a + (1 << 16)] = range_hashes(data[low:ends[-1]].astype(np.uint64) + np.uint64(1), starts - low, ends - low)
        return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range, equal for equal contents wherever they stand.

    Prefix sums of value * base^position modulo 2^64; a range's difference is
    shifted back to position 0 by the inverse power of the (odd) base.
    """
    n = len(values)
    powers = np.full(n + 1, _BASE)
    inverse = np.full(n + 1, _BASE_INVERSE)
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
