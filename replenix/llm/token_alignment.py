"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes into tokens. Places where tokens of both end
cut the text into groups, and two tokens are linked where their bytes overlap. Counted over a
whole corpus, links tell which tokens of one vocabulary stand for which of the other.

Each block of texts is a set of Arrow columns: the flattened token lists with their
parent texts, running sums of token bytes that restart with every text, and a hash join on (text, end).
Spark merges the link counts of all blocks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window, functions as F, types as T

from replenix.llm.byte_bpe import PATTERN
from replenix.llm.words import as_bytes, blocks

COMMON_PAIRS = 500_000  # linked id pairs that every task keeps in memory
COUNTED_ROWS = 2_000_000  # links held before their counts are merged
LONG_SPACE = re.compile(r"\s{1000}")

ALIGNED = [("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("n_links", "bigint"), ("groups", "string"),
           ("link_a", "array<int>"), ("link_b", "array<int>"), ("link_n", "array<int>")]


@dataclass
class Vocabulary:
    """The files of both tokenizers, as contents, so that executors need no copy of them."""

    byte_level: str  # a byte-level BPE for the tokenizers library
    pieces: bytes  # a sentencepiece model

    @classmethod
    def read(cls, folder: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Vocabulary:
        with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
            return cls(a.read(), b.read())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers with the bytes and names of their tokens."""

    def __init__(self, vocabulary: Vocabulary):
        settings = json.loads(vocabulary.byte_level)
        special = {t["content"] for t in settings["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        # The same merges and ids as in the tokenizers library, at three times its speed.
        self.fast = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary, self.exact = vocabulary, None
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.pieces)
        size_a, size_b = max(ranks.values()) + 1, self.pieces.vocab_size()
        bytes_a = [b""] * size_a
        for token, i in ranks.items():
            bytes_a[i] = token
        names = [self.pieces.id_to_piece(i) for i in range(size_b)]
        bytes_b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.binary()), pa.array(bytes_b, pa.binary())
        self.size_a = np.array([len(t) for t in bytes_a])
        self.cuttable = not any(re.search("[^▁]▁", n) for n in names)
        # Ids as they stand in a list of groups, by what follows them.
        self.names = pa.array([f"{i}{end}" for size, last in ((size_a, "|"), (size_b, ";")) for end in (",", last) for i in range(size)])

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) > 1000 and LONG_SPACE.search(text):  # the fast encoder's pattern can't take very long runs of space
            if self.exact is None:
                self.exact = tokenizers.Tokenizer.from_str(self.vocabulary.byte_level)
                self.exact.encode_special_tokens = True
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())

    def encode_words_a(self, words: pa.BinaryArray) -> pa.ListArray:
        """Ids of each word. Words that both begin and end with what can be seen are encoded in one string, then parted by their bytes."""
        seen = seen_ends(words)
        plain = words.filter(pa.array(seen))
        sizes = pc.binary_length(plain).to_numpy()
        try:
            flat = self.encode_a(b"".join(plain.to_pylist()).decode())
        except UnicodeDecodeError:  # its replacement would shift the words behind it
            return as_lists([self.encode_a(w.decode("utf-8", "replace")) for w in words.to_pylist()])
        token_ends = np.cumsum(self.size_a[flat])
        offsets = np.searchsorted(token_ends, np.concatenate(([0], np.cumsum(sizes))), side="right").astype(np.int32)
        odd = [self.encode_a(w.decode("utf-8", "replace")) for w in words.filter(pa.array(~seen)).to_pylist()]
        both = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32))), as_lists(odd)])
        return both.take(pa.array(np.where(seen, np.cumsum(seen), len(plain) + np.cumsum(~seen)) - 1))

    def tokens(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of the texts in both vocabularies; none for a text that either doesn't give back byte by byte.

        No token reaches over a single space between words, so each different word of the block is encoded once.
        """
        spaced = pa.array([b" " + t if t else b"" for t in texts], pa.binary())
        words, first = split_words(spaced) if self.cuttable else (spaced, np.arange(len(spaced) + 1))
        coded = words.dictionary_encode()
        a = regroup(self.encode_words_a(coded.dictionary), coded.indices, first)
        unspaced = [w[1:].decode("utf-8", "replace") for w in coded.dictionary.to_pylist()]
        b = regroup(as_lists(self.pieces.encode(unspaced, num_threads=1)), coded.indices, first)
        same = pc.and_(pc.equal(joined(a, self.bytes_a), spaced), pc.equal(joined(b, self.bytes_b), spaced))
        return keep(a, same), keep(b, same)

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns of ``ALIGNED``, a row for each text."""
        a, b = self.tokens(texts)
        left = pa.table({"key": ends(a, self.bytes_a), "a": a.flatten()})
        right = pa.table({"key": ends(b, self.bytes_b), "b": b.flatten()})
        # Every end of either side closes one link: between the tokens that hold the bytes before it.
        cuts = left.join(right, "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
        at_a, at_b = pc.is_valid(cuts["a"]).to_numpy(), pc.is_valid(cuts["b"]).to_numpy()
        shared = at_a & at_b
        text = cuts["key"].to_numpy() >> 32
        links = pa.table({"text": text, "a": pc.fill_null_backward(cuts["a"]), "b": pc.fill_null_backward(cuts["b"])})
        links = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by(
            [("text", "ascending"), ("a", "ascending"), ("b", "ascending")]).combine_chunks()
        n = links["count_all"].to_numpy()
        offsets = np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
        count = lambda weights=None, rows=text: pa.array(np.bincount(rows, weights, len(texts)).astype(np.int64))
        column = lambda values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.to_numpy().astype(np.int32)))
        return [count(at_a), count(at_b), count(shared), count(n, links["text"].to_numpy()), self.group_text(a, b, at_a, at_b, shared),
                column(links["a"]), column(links["b"]), column(links["count_all"])]

    def group_text(self, a: pa.ListArray, b: pa.ListArray, at_a: np.ndarray, at_b: np.ndarray, shared: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(shared) - shared
        through_a, through_b = np.cumsum(at_a)[shared], np.cumsum(at_b)[shared]
        before_b = np.concatenate(([0], through_b))
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
        out = np.empty(len(ids_a) + len(ids_b), np.int64)
        # A group's own ids stand behind those of all earlier groups, first the a side, then the b side.
        out[np.arange(len(ids_a)) + before_b[group[at_a]]] = ids_a + size_a * shared[at_a]
        out[np.arange(len(ids_b)) + through_a[group[at_b]]] = ids_b + size_b * shared[at_b] + 2 * size_a
        lists = pa.ListArray.from_arrays(pc.add(a.offsets, b.offsets), self.names.take(pa.array(out)))
        return pc.utf8_rtrim(pc.binary_join(lists, ""), ";")


def seen_ends(words: pa.BinaryArray) -> np.ndarray:
    """Whether each word is a space and a text whose first and last characters are ASCII and can be seen."""
    offsets, data = (np.frombuffer(buffer, kind) if buffer else np.zeros(1, kind) for buffer, kind in zip(words.buffers()[1:], (np.int32, np.uint8)))
    offsets = offsets[words.offset:][:len(words) + 1]
    first, last = (data[np.minimum(at, len(data) - 1)] for at in (offsets[:-1] + 1, offsets[1:] - 1))
    return (np.diff(offsets) > 1) & (first > 0x20) & (first < 0x7F) & (last > 0x20) & (last < 0x7F)


def split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The texts cut before each space between two ASCII characters that can be seen, and the number of each text's first word."""
    offsets, data = (np.frombuffer(buffer, kind) for buffer, kind in zip(texts.buffers()[1:], (np.int32, np.uint8)))
    offsets = offsets[:len(texts) + 1]
    seen = (data[:offsets[-1]] > 0x20) & (data[:offsets[-1]] < 0x7F)
    cut = np.zeros(offsets[-1] + 1, bool)
    cut[1:-2] = seen[:-2] & (data[1:offsets[-1] - 1] == 0x20) & seen[2:]
    cut[offsets] = True
    starts = np.flatnonzero(cut).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), texts.buffers()[2]])
    return words, np.searchsorted(starts, offsets)


def regroup(ids: pa.ListArray, indices: pa.Array, first: np.ndarray) -> pa.ListArray:
    """One list for each text, from the lists of its words."""
    words = ids.take(indices)
    return pa.ListArray.from_arrays(words.offsets.take(pa.array(first)), words.values)


def as_lists(ids: list) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def joined(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The bytes that each list of tokens stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.flatten())), b"")


def keep(ids: pa.ListArray, wanted: pa.Array) -> pa.ListArray:
    """The lists with those that aren't wanted emptied."""
    if pc.all(wanted).as_py():
        return ids
    flat = ids.flatten().filter(wanted.take(pc.list_parent_indices(ids)))
    sizes = np.where(wanted.to_numpy(zero_copy_only=False), pc.list_value_length(ids).to_numpy(), 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), flat)


def ends(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Where each token ends: its text's number in the upper half, its last byte's offset from the text's start in the lower."""
    total = pc.cumulative_sum(pc.binary_length(token_bytes).take(ids.flatten()).cast(pa.int64())).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], total))[ids.offsets.to_numpy()]
    text = pc.list_parent_indices(ids).to_numpy()
    return pa.array((text.astype(np.int64) << 32) + total - first[text])


def align(documents: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row of ``documents``, with those of ``ALIGNED`` for its ``text``.

    ``groups`` lists the ids of both sides as ``a1,a2|b1;a3|b2,b3``. ``link_n``
    tells how often the text links ids ``link_a`` and ``link_b``. Null and empty texts have no tokens, nor
    has a text that one of the tokenizers can't give back byte by byte. Other columns are ignored, and repeated rows are kept.
    """
    carried = [documents.schema[c] for c in carry]
    schema = T.StructType(carried + T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in ALIGNED)).fields)
    rows = documents.select(*carry, F.col("text").cast("binary").alias("_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(vocabulary)
            texts = as_bytes(batch.column(len(carried)))
            for a, b in blocks(texts):
                own = [batch.column(i).slice(a, b - a) for i in range(len(carried))]
                yield pa.RecordBatch.from_arrays(own + aligner.align(texts[a:b]), schema.names)

    return rows.mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids (``a``, ``b``, ``n``), and whether no other ``a`` has more links with that ``b``."""
    def merged(tables: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(tables).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
        return pa.table({"a": found["a"], "b": found["b"], "n": found["n_sum"]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            a, b, n = (column.flatten() for column in batch.columns)
            held.append(pa.table({"a": a, "b": b, "n": n.cast(pa.int64())}))
            rows += len(a)
            if rows > COUNTED_ROWS:
                held = [merged(held)]
                rows = held[0].num_rows
                if 2 * rows > COUNTED_ROWS:  # mostly different pairs: let Spark have them
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from merged(held).to_batches()

    partial = aligned.select("link_a", "link_b", "link_n").mapInArrow(run, "a int, b int, n bigint")
    pairs = partial.groupBy("a", "b").agg(F.sum("n").alias("n"))
    # A window holds at most one row for each id of the other vocabulary.
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def common_pairs(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, at most ``size``: sorted keys, counts, and whether they are best.

    A histogram of counts gives the lowest count that fits, so no task sorts all pairs.
    """
    level = F.floor(F.log2("n") * 8)
    rows, least = 0, None
    for row in sorted(pairs.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        rows += row["count"]
        if rows > size:
            break
        least = row["level"]
    found = pairs.where(level >= F.lit(least)).select(
        (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("key"), "n", "best").toArrow().sort_by("key")
    return tuple(found[c].to_numpy() for c in ("key", "n", "best"))


def score_links(aligned: DataFrame, path: str, common: int = COMMON_PAIRS) -> DataFrame:
    """The rows of :func:`align` with ``n_best`` and ``count_sum`` in place of their links.

    ``count_sum`` adds up the corpus-wide counts of a row's links, and ``n_best``
    are its links whose pair no other pair with the same b id beats. Tasks know the ``common`` most
    frequent pairs; the rest, which are many but rare, are joined. Rows are stored below ``path``, a new folder.
    """
    spark = aligned.sparkSession
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/aligned")
    stored = spark.read.parquet(f"{path}/aligned")
    count_links(stored).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    keys, counts, best = common_pairs(pairs, common)
    known = spark.sparkContext.broadcast((np.append(keys, np.iinfo(np.int64).max), np.append(counts, 0), np.append(best, False)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = known.value
        for batch in batches:
            row, a, b, n = batch.columns
            cuts = np.concatenate(([0], np.cumsum(pc.list_value_length(a).to_numpy())))
            a, b, n = (column.flatten().to_numpy().astype(np.int64) for column in (a, b, n))
            key = (a << 32) + b
            at = np.searchsorted(keys, key)
            hit = keys[at] == key
            yield pa.RecordBatch.from_arrays([row, sums(n * best[at] * hit, cuts), sums(n * counts[at] * hit, cuts),
                                              *[rest(column, ~hit, cuts) for column in (a, b, n)]], names)

    names = ["_row", "n_best", "count_sum", "a", "b", "n"]
    links = stored.select("_row", "link_a", "link_b", "link_n").mapInArrow(
        run, "_row bigint, n_best bigint, count_sum bigint, a array<int>, b array<int>, n array<int>")
    links.write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    rare = (links.where(F.size("a") > 0).select("_row", F.explode(F.arrays_zip("a", "b", "n")).alias("link"))
            .select("_row", "link.*").join(pairs.withColumnRenamed("n", "total"), ["a", "b"])
            .select("_row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("total")).alias("count_sum")))
    totals = links.select("_row", "n_best", "count_sum").union(rare).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop("link_a", "link_b", "link_n").join(totals, "_row").drop("_row")


def sums(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Sum of the values between each two cuts."""
    return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[cuts]))


def rest(values: np.ndarray, wanted: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The wanted values between each two cuts, as lists."""
    offsets = np.concatenate(([0], np.cumsum(wanted)))[cuts].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[wanted].astype(np.int32)))
