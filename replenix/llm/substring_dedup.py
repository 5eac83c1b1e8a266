"""Exact removal of passages that an earlier document already holds.

A window is a run of ``window`` words of one document. Consecutive windows mostly
share their minimiser, the smallest hash among their short word runs, so they
travel together as one packed string to the bucket that the minimiser names.
Equal windows have equal minimisers and meet there; sorting a bucket's windows
counts them exactly.

Little of a corpus repeats, so strings travel last. The runs are first compared by
numbers: a run whose minimiser no other document has can't repeat, and of runs
with equal content only the first document's is packed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from replenix.llm.words import Words, as_bytes, blocks, mix
from replenix.session import run_dir

WINDOW = 50
SHORT = 8  # words in the runs among which a minimiser is chosen
BUCKET_LIMIT = 1000  # packed strings that one task sorts together


def cut_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: text number, first word in it, windows, minimiser, hash of the content."""
    hashes = words.hashes()
    short = min(SHORT, window)
    count = len(hashes) - window + 1
    if count <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int32, np.int32, np.int64, object))
    runs = hashes[:len(hashes) - short + 1]
    for k in range(1, short):
        runs = mix(runs) + hashes[k:len(hashes) - short + 1 + k]
    low, width, span = mix(runs), 1, window - short + 1
    while 2 * width <= span:  # minima over spans of doubling width
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:count], low[span - width:span - width + count])
    text = np.searchsorted(words.first, np.arange(count), "right") - 1
    at = np.flatnonzero(np.arange(count) + window <= words.first[text + 1])
    new = np.append(True, (np.diff(at) > 1) | (low[at[1:]] != low[at[:-1]]) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
    starts = at[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(at)))
    # Equal content is taken for equal words, so it is a 128-bit hash of the words themselves, one space apart.
    sizes = words.ends - words.starts + 1
    begins = np.concatenate(([0], np.cumsum(sizes)))
    joined = memoryview(b" ".join(words.buffer.split()))
    content = [xxhash.xxh3_128_digest(joined[a:b]) for a, b in zip(begins[starts].tolist(), (begins[starts + windows + window - 1] - 1).tolist())]
    return (text[starts], (starts - words.first[text[starts]]).astype(np.int32), windows.astype(np.int32),
            low[starts].view(np.int64), np.array(content, object))


def find_runs(documents: DataFrame, window: int) -> DataFrame:
    """All runs of the documents: doc_id, start, windows, bucket, content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in blocks(texts):
                text, *columns = cut_runs(Words(texts[a:b]), window)
                ids = batch.column("doc_id").take(pa.array(text + a))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[:-1]), pa.array(columns[-1], pa.binary())], ["doc_id", "start", "windows", "bucket", "content"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, start int, windows int, bucket long, content binary"))


def pack(documents: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The wanted runs as strings of words: bucket, crowded, doc_id, start, packed. Crowded buckets get each window alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), batch.column("runs").to_pylist()):
                words = text.split()
                for r in runs:
                    step = 1 if r["crowded"] else r["windows"]
                    for start in range(r["start"], r["start"] + r["windows"], step):
                        rows.append((r["bucket"], r["crowded"], doc, start, b" ".join(words[start:start + step + window - 1])))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    kind = documents.schema["doc_id"].dataType
    ids = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    schema = pa.schema([("bucket", pa.int64()), ("crowded", pa.bool_()), ("doc_id", ids), ("start", pa.int32()), ("packed", pa.binary())])
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "crowded", "start", "windows")).alias("runs"))
    return (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(lists, "doc_id")
            .mapInArrow(run, f"bucket long, crowded boolean, doc_id {kind.simpleString()}, start int, packed binary"))


def repeated_windows(packed: list[tuple], window: int) -> Iterator[tuple]:
    """(doc_id, start) of a bucket's windows that a smaller doc_id also holds. ``packed``: (doc_id, start, string)."""
    windows = []
    for doc, start, text in packed:
        words = text.split(b" ")
        windows += [(b" ".join(words[i:i + window]), doc, start + i) for i in range(len(words) - window + 1)]
    windows.sort()
    for _, equal in groupby(windows, key=lambda w: w[0]):
        _, first, _ = next(equal)
        yield from ((doc, start) for _, doc, start in equal if doc > first)


def sort_buckets(packs: DataFrame, window: int) -> DataFrame:
    """Repeated windows of all buckets: doc_id, start. Each task reads its buckets one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            held = [row[1:] for row in bucket]
            if len(held) > 1 and (found := list(repeated_windows(held, window))):
                yield pa.RecordBatch.from_pydict({"doc_id": [d for d, _ in found], "start": pa.array([s for _, s in found], pa.int32())})

    kind = packs.schema["doc_id"].dataType.simpleString()
    return (packs.select("bucket", "doc_id", "start", "packed").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, f"doc_id {kind}, start int"))


def find_repeats(documents: DataFrame, window: int = WINDOW, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Runs of windows that start in a document with a smaller doc_id too: doc_id, start, windows."""
    spark = documents.sparkSession
    path = run_dir(spark, "substring-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    runs = stored(find_runs(documents, window), "runs")
    shared = runs.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("bucket")
    runs = stored(runs.join(shared, "bucket", "left_semi"), "shared")
    owners = stored(runs.groupBy("bucket", "content").agg(F.min("doc_id").alias("owner")), "owners")
    runs = stored(runs.join(owners, ["bucket", "content"]), "owned")
    # Equal runs: all but the first document's repeat as a whole.
    copies = runs.where("doc_id > owner").select("doc_id", "start", "windows")
    # Different runs in one bucket may still share windows.
    mixed = owners.groupBy("bucket").agg(F.count("*").alias("n"), F.min("owner").alias("a"), F.max("owner").alias("b")).where("n > 1 and a < b")
    wanted = runs.where("doc_id = owner").join(mixed, "bucket").withColumn("crowded", F.col("n") > bucket_limit)
    packs = stored(pack(documents, wanted, window), "packs")
    sorted_apart = sort_buckets(packs.where("not crowded"), window)
    # A crowded bucket is spread by the windows themselves; equal ones are combined before they travel.
    alone = packs.where("crowded")
    first = alone.groupBy("packed").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    spread = alone.join(first, "packed").where("doc_id > owner").select("doc_id", "start")
    return copies.union(sorted_apart.union(spread).withColumn("windows", F.lit(1)))


def cut(text: bytes, runs: list[dict], window: int) -> tuple[bytes, int, int]:
    """The text without the words that the runs cover, its words before, and how many went."""
    if not runs:
        return text, len(text.split()), 0
    words = Words([text])
    count = len(words.starts)
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, [min(r["start"], count) for r in runs], 1)
    np.add.at(change, [min(r["start"] + r["windows"] + window - 1, count) for r in runs], -1)
    gone = np.cumsum(change[:count]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
    starts = np.append(words.starts, len(words.buffer) - 1)  # a removed passage ends where the next word begins
    parts, at = [], 1
    for a, b in zip(edges[0::2], edges[1::2]):
        parts.append(words.buffer[at:starts[a]])
        at = starts[b]
    return b"".join([*parts, words.buffer[at:-1]]), count, int(gone.sum())


def remove_repeats(documents: DataFrame, window: int = WINDOW, bucket_limit: int = BUCKET_LIMIT, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, ``text`` without the words of repeated windows, ``n_words`` before and ``n_removed``.

    A window repeats if a document with a smaller doc_id holds the same words.
    Windows are judged on the input, so removals don't open new ones. White space around kept
    words stays as it was. Null texts have no words and come back empty; documents without an id are left alone,
    and so are texts shorter than a window. Rows that share an id must share
    their text. Each row gives one row, with the columns named in ``carry``; others are ignored.
    """
    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [cut(t, r or [], window) for t, r in zip(as_bytes(texts), runs.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))] if rows
                                          else [pa.array([], pa.binary()), pa.array([], pa.int64()), pa.array([], pa.int64())],
                                          ["text", "n_words", "n_removed"])

    lists = find_repeats(documents, window, bucket_limit).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    # As a deterministic function it would run a second time, in Python workers of its own, for a filter on what it returns.
    result = F.arrow_udf(run, "struct<text:binary,n_words:long,n_removed:long>").asNondeterministic()(F.col("text").cast("binary"), "runs")
    return (documents.select("doc_id", "text", *carry).join(lists, "doc_id", "left").select("doc_id", *carry, result.alias("r"))
            .select("doc_id", *carry, F.col("r.text").cast("string").alias("text"), "r.n_words", "r.n_removed"))
