"""Short stand-ins for whole rows, for comparing rows without moving their text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def row_digest(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes that are both equal for equal values of the columns, and practically never otherwise.

    They read the columns in opposite order. Spark's hashes skip NULL, so what is NULL is hashed too.
    """
    parts = [F.col(c).isNull() for c in columns] + [F.col(c) for c in columns]
    return F.xxhash64(*parts), F.xxhash64(*reversed(parts))
