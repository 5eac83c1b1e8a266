"""Benchmark passages inside training documents, found with a distributed positional inverted index.

A first pass counts the benchmark's words over all documents. Each benchmark
window is then looked up by its rarest word: the index stores every place where
such a word stands, with the words around it. Around a place, the lists of the window's
other words are intersected at their own offsets, the second rarest word first. With a
tolerance of some words the same search finds proximity matches.

Words are compared by 64-bit hashes. What tasks receive from the benchmark is a bitmap of
fixed size, so the benchmark may be of any size. Texts are known by their MD5, so equal texts
share their hits, and ids may be missing or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from replenix.llm.words import Words, as_bytes, blocks
from replenix.session import run_dir

WINDOW = 10
NEARBY = 2  # words by which a proximity match may be off
FILTER_BITS = 1 << 24  # of the bitmap that picks words in tasks; a power of two
SLICE = 1 << 14  # rows that a task builds at a time

# Lower-cases A-Z; ASCII characters other than letters and digits separate words.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def cut(texts: list[bytes]) -> Words:
    return Words([t.translate(PLAIN) for t in texts])


def lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def count_words(text: Column) -> Column:
    """Words of every text; none for null."""
    def run(values: pa.Array) -> pa.Array:
        texts = as_bytes(values)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[np.diff(cut(texts[a:b]).first) for a, b in blocks(texts)]]))

    return F.arrow_udf(run, "long")(text.cast("binary"))


def word_filter(words: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits with one set for every ``word``; other words may share it."""
    rows = words.groupBy(F.shiftright(F.col("word").bitwiseAND(F.lit(bits - 1)), 6).alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, cast(word & 63 as int)))").alias("set")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[rows.column("slot").to_numpy()] = rows.column("set").to_numpy().view(np.uint64)
    return bitmap


def chosen(words: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Positions of the words whose bit is set."""
    place = words & np.uint64(64 * len(bitmap) - 1)
    return np.flatnonzero(bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item`` and ``words`` of every window; an item with fewer words is one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("item").to_pylist(), as_bytes(batch.column("text"))):
                words = cut([text]).hashes().view(np.int64)
                rows = np.lib.stride_tricks.sliding_window_view(words, min(window, len(words))) if len(words) else words
                for a in range(0, len(rows), SLICE):
                    part = rows[a:a + SLICE]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(part), pa.string()), lists(part)], ["item", "words"])

    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "item string, words array<long>").distinct())


def word_frequencies(documents: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """``word`` and its number ``n`` in all documents, for at least the given words that occur."""
    bitmap = documents.sparkSession.sparkContext.broadcast(word_filter(words, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in blocks(texts):
                found = cut(texts[a:b]).hashes()
                word, n = np.unique(found[chosen(found, bitmap.value)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def postings(documents: DataFrame, words: DataFrame, reach: int, bits: int) -> DataFrame:
    """Where the given words stand: word, key of the text, position, and the words up to ``reach`` places ``around`` it (0: none).

    Some other words may be among them.
    """
    bitmap = documents.sparkSession.sparkContext.broadcast(word_filter(words, bits))
    near = np.arange(-reach, reach + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in blocks(texts):
                split = cut(texts[a:b])
                found = split.hashes()
                places = chosen(found, bitmap.value)
                for i in range(0, len(places), SLICE):
                    place = places[i:i + SLICE]
                    text = np.searchsorted(split.first, place, "right") - 1
                    at = place[:, None] + near
                    inside = (at >= split.first[text][:, None]) & (at < split.first[text + 1][:, None])
                    around = np.where(inside, found[np.clip(at, 0, len(found) - 1)], np.uint64(0)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found[place].view(np.int64)), batch.column("key").take(pa.array(a + text)),
                        pa.array(place - split.first[text]), lists(around)], ["word", "key", "position", "around"])

    return (documents.select(text_key(F.col("text")).alias("key"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "word long, key binary, position long, around array<long>"))


def rarest_words(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """window_id, words, and word and offset of the ``first`` and ``second`` rarest word of every different window that may occur."""
    terms = windows.select("words").distinct().select("words", F.posexplode("words").alias("offset", "word"))
    ranked = terms.join(frequencies, "word", "left").groupBy("words").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word"))).alias("terms"))
    return ranked.where("terms[0].n > 0").select(F.monotonically_increasing_id().alias("window_id"), "words", F.col("terms")[0].alias("first"),
                                                 F.element_at("terms", F.least(F.lit(2), F.size("terms"))).alias("second"))


def intersect(index: DataFrame, windows: DataFrame, reach: int) -> DataFrame:
    """Places of all windows: key, window_id, start, end, and whether the match is ``exact`` or only near."""
    def within(word: Column, offset: Column) -> Column:
        return F.array_contains(F.slice("around", reach + 1 - F.col("first.offset") + offset - NEARBY, 2 * NEARBY + 1), word)

    start = F.col("position") - F.col("first.offset")
    return (index.join(windows, F.col("word") == F.col("first.word"))
            .where(within(F.col("second.word"), F.col("second.offset")))
            .where(F.forall(F.transform("words", within), lambda found: found))
            .select("key", "window_id", start.alias("start"), (start + F.size("words")).alias("end"),
                    (F.slice("around", reach + 1 - F.col("first.offset"), F.size("words")) == F.col("words")).alias("exact")).distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: Sequence[str] = ("doc_id",),
                       filter_bits: int = FILTER_BITS) -> DataFrame:
    """Benchmark passages in every document: n_words, n_hit, ``items``, ``near_items`` and ``contaminated``.

    Each row gives one row, with the columns named in ``carry``; ids may be missing
    or repeated. An item's windows are its runs of ``window`` words, or the whole item if it
    is shorter; items without words match nothing. Null texts have no words. In a near match
    every word stands at most ``NEARBY`` words off its place, counted from the window's rarest word.
    The index and its hits are stored in the work folder.
    """
    spark, path, reach = documents.sparkSession, run_dir(documents.sparkSession, "decontamination"), window - 1 + NEARBY

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    windows = stored(item_windows(benchmark, window), "windows")
    frequencies = word_frequencies(documents, windows.select(F.explode("words").alias("word")), filter_bits)
    rarest = stored(rarest_words(windows, frequencies), "rarest")
    index = stored(postings(documents, rarest.select("first.word"), reach, filter_bits), "index")
    hits = stored(intersect(index, rarest, reach), "hits")

    before = F.max("end").over(Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    covered = hits.where("exact").select("key", "start", "end").distinct().select("key", new.alias("new")).groupBy("key").agg(F.sum("new").alias("n_hit"))
    owners = windows.join(rarest, "words").select("window_id", "item")
    named = (hits.groupBy("key", "window_id").agg(F.max("exact").alias("exact")).join(owners, "window_id")
             .groupBy("key", "item").agg(F.max("exact").alias("exact")))
    items = named.groupBy("key").agg(*[F.array_sort(F.collect_list(F.when(which, F.col("item")))).alias(name)
                                       for name, which in (("items", F.col("exact")), ("near_items", ~F.col("exact")))])
    found = stored(items.join(covered, "key", "left"), "found")

    none = F.array().cast("array<string>")
    return documents.select(F.struct(*carry).alias("document"), text_key(F.col("text")).alias("key"), count_words(F.col("text")).alias("n_words")).join(
        found, "key", "left").select(*[F.col("document")[c].alias(c) for c in carry], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                                     F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
                                     (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
