"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are embedded as bit counts: the 64 bits are cut into segments and
each segment is represented by its number of ones. The Manhattan distance of two
such vectors never exceeds the number of differing bits, so a range join on the
grid of counts misses no link, and an exact comparison follows. The segments
form one block more than ``BLOCKS_APART`` allows to differ: two fingerprints
within the distance agree in all counts of the other blocks, which makes the
range join an equi-join on grid cells.

A cell with many fingerprints (a large group of near copies) isn't compared pair
by pair. There each fingerprint names itself and its one-bit neighbours; two
fingerprints are within two bits exactly when they name a common value.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from replenix.llm.components import connected_components
from replenix.llm.words import as_bytes
from replenix.session import run_dir

MAX_DISTANCE = 2
SEGMENT_BITS = 2
BLOCKS = 4
CELL_LIMIT = 64
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 values; 0 without words.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *(i + 1 for i in spaces)]
    ends = [*spaces, len(joined)]
    size = min(shingle, len(starts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The signed 64-bit fingerprint of every whole text; null counts as empty."""
    def run(values: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in as_bytes(values)], np.uint64).view(np.int64))

    return F.arrow_udf(run, T.LongType())(text)


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 2-bit segments, each in its segment's place: every pair of bits becomes its sum."""
    even = F.lit(0x5555555555555555)
    low, high = fingerprint.bitwiseAND(even), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(even)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two fingerprints' segment counts, at most the number of differing bits."""
    even = F.lit(0x5555555555555555)
    # Counts 0, 1 and 2 differ by one if their lowest bits differ, else by two if their highest do.
    change = segment_counts(a).bitwiseXOR(segment_counts(b))
    one, high = change.bitwiseAND(even), F.shiftrightunsigned(change, 1).bitwiseAND(even)
    return F.bit_count(one) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(one)))


def cells(fingerprint: Column) -> Column:
    """The grid cells of a fingerprint: one for each choice of blocks that may have to agree in every count."""
    width = 64 // BLOCKS
    counts = segment_counts(fingerprint)
    chosen = []
    for kept in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE):
        mask = sum(((1 << width) - 1) << (width * b) for b in kept)
        mask -= (mask >> 63) << 64
        chosen.append(F.struct(F.lit(mask).alias("blocks"), counts.bitwiseAND(F.lit(mask)).alias("counts")))
    return F.array(*chosen)


def links(distinct: DataFrame, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``fingerprint`` values within two bits of each other."""
    placed = distinct.select("fingerprint", F.explode(cells(F.col("fingerprint"))).alias("cell")).select("fingerprint", "cell.*")
    sizes = placed.groupBy("blocks", "counts").agg(F.count("*").alias("n")).where("n > 1")
    placed = placed.join(sizes, ["blocks", "counts"])
    small = placed.where(F.col("n") <= cell_limit)
    a, b = small.select("blocks", "counts", F.col("fingerprint").alias("a")), small.select("blocks", "counts", F.col("fingerprint").alias("b"))
    near = (a.join(b, ["blocks", "counts"]).where("a < b").where(manhattan(F.col("a"), F.col("b")) <= MAX_DISTANCE)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).select("a", "b"))
    # Crowded cells: at most 65 distinct fingerprints name one value, so no group grows with the data.
    crowded = placed.where(F.col("n") > cell_limit).select("fingerprint").distinct()
    named = crowded.select("fingerprint", F.explode(F.array(
        F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0))) for k in range(64)])).alias("value"))
    stars = (named.groupBy("value").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
             .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a < b"))
    return near.union(stars).distinct()


def first_of_groups(prints: DataFrame, first: Column, path: str) -> DataFrame:
    """Every distinct ``fingerprint`` with the smallest value of ``first`` (as ``first``) in its near-duplicate component."""
    prints.groupBy("fingerprint").agg(F.min(first).alias("owner")).write.parquet(f"{path}/owners")
    owners = prints.sparkSession.read.parquet(f"{path}/owners")
    joined = connected_components(links(owners.select("fingerprint")), f"{path}/components")
    members = owners.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("owner").alias("first"))
    return members.join(smallest, "component").select("fingerprint", "first")


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest doc_id reachable over links of at most two
    differing bits. Texts without words share fingerprint 0. Rows with one
    doc_id are one document for the component if their texts are equal.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "simhash")
    documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")).write.parquet(f"{path}/fingerprints")
    stored = spark.read.parquet(f"{path}/fingerprints")
    return stored.join(first_of_groups(stored, F.col("doc_id"), path), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents, with exactly one row left of each near-duplicate component: one with its smallest doc_id.

    Rows without an id are compared like all others, but one of them stays only
    if no row of its component has an id.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "simhash")
    # Ids may be missing or repeated, so rows are told apart by numbers, which hold only once they are stored.
    documents.select(F.struct("*").alias("document"), fingerprints(F.col("text"), shingle).alias("fingerprint"),
                     F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    doc_id = F.col("document.doc_id")
    first = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    kept = first_of_groups(stored, first, path).select("first.row").distinct()
    return stored.join(kept, "row", "left_semi").select("document.*")
