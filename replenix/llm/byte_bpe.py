"""Byte-level BPE: whole texts to token ids and back.

A text is split by a pattern, and each piece is merged on its own: the adjacent
pair of lowest rank, leftmost first, becomes one token until no pair has a rank. A
segment tree over the byte positions keeps the minimum of (rank, position), so a
merge changes two leaves and their ancestors instead of scanning the piece again.

Short pieces, nearly all, are merged many at a time: the trees of all new pieces of
a size are rows of one array.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from replenix.llm.words import as_bytes, blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = 1 << 40
CACHED_PIECES = 200_000
LONG_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a tiktoken file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes pieces by a table of ranks and keeps the results of frequent ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every pair of tokens that together make a token, with the rank of that token.
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                       if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([r for _, r in pairs] + [NO_RANK], np.int64)
        self.ranks_of_pairs: dict[int, int] | None = None  # only very long pieces need it
        self.cache: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` where it makes no token (a missing side is -1)."""
        key = left << 32 | np.maximum(right, 0)
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs.take(at) == key) & (left >= 0) & (right >= 0), self.merged.take(at), NO_RANK)

    def merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Ids (as packed 32-bit numbers) of pieces of at most ``size`` bytes, a power of two.

        Every piece has a row in each of the flat arrays. In its tree, node 1 is
        the root and nodes ``size`` and up are the leaves: leaf i holds
        rank * size + i of the pair that begins at byte i.
        """
        count, width = len(pieces), size + 1
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        grid = np.full((count, width), -1, np.int64)
        grid[np.arange(width) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        nodes = np.full((count, 2 * size), NO_RANK * size, np.int64)
        nodes[:, size:] = self.rank(grid[:, :-1], grid[:, 1:]) * size + np.arange(size)
        for node in range(size - 1, 0, -1):
            np.minimum(nodes[:, 2 * node], nodes[:, 2 * node + 1], out=nodes[:, node])
        after = np.tile(np.arange(1, width + 1), count)  # the next live position
        before = np.tile(np.arange(-1, size), count)
        ids, tree = grid.reshape(-1), nodes.reshape(-1)

        def update(root: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            """Set one leaf of each tree and renew the minima above it."""
            node = leaf + size
            tree[root + node] = value
            for _ in range(size.bit_length() - 1):
                node >>= 1
                pair = root + 2 * node
                tree[root + node] = np.minimum(tree.take(pair), tree.take(pair + 1))

        rows = np.arange(count)
        while True:
            best = tree.take(rows * (2 * size) + 1)
            open_rows = best < NO_RANK * size
            rows, best = rows[open_rows], best[open_rows]
            if not len(rows):
                break
            rank, left = best // size, best % size
            row, root = rows * width, rows * (2 * size)
            right = after.take(row + left)
            following = np.minimum(after.take(row + right), size)
            ids[row + left], ids[row + right] = rank, -1
            after[row + left] = following
            before[row + following] = left
            update(root, right, NO_RANK * size)
            update(root, left, self.rank(rank, ids.take(row + following)) * size + left)
            previous = before.take(row + left)
            has = previous >= 0
            row, root, previous, rank = row[has], root[has], previous[has], rank[has]
            update(root, previous, self.rank(ids.take(row + previous), rank) * size + previous)
        live = grid >= 0
        packed, ends = grid[live].astype(np.int32).tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> bytes:
        """The same for one piece of any length, as flat arrays of numbers: about 40 bytes for each of its own."""
        n, none = len(piece), 1 << 62
        size = 1 << (n - 1).bit_length()
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.rank(ids[:-1], ids[1:])
        nodes = np.full(2 * size, none, np.int64)
        nodes[size:size + n - 1] = np.where(ranks < NO_RANK, ranks * size + np.arange(n - 1), none)
        level = size
        while level > 1:
            np.minimum(nodes[level:2 * level:2], nodes[level + 1:2 * level:2], out=nodes[level // 2:level])
            level //= 2
        tree, tokens = array("q", nodes.tobytes()), array("i", ids.astype(np.int32).tobytes())
        after, before = array("i", range(1, n + 1)), array("i", range(-1, n - 1))
        if self.ranks_of_pairs is None:
            self.ranks_of_pairs = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        rank_of = self.ranks_of_pairs.get

        def update(left: int) -> None:
            """Renew the pair that begins at ``left`` and the minima above it, as far up as they change."""
            right = after[left]
            rank = rank_of(tokens[left] << 32 | tokens[right]) if tokens[left] >= 0 and right < n else None
            node = left + size
            value = tree[node] = none if rank is None else rank * size + left
            while node > 1:
                other = tree[node ^ 1]
                value = other if other < value else value
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, left = divmod(tree[1], size)
            right = after[left]
            tokens[left], tokens[right] = rank, -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            update(right)
            update(left)
            if before[left] >= 0:
                update(before[left])
        merged = np.frombuffer(tokens, np.int32)
        return merged[merged >= 0].tobytes()

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces."""
        found: dict[str, bytes] = {}
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if data in self.ranks:
                found[piece] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > LONG_PIECE:
                found[piece] = self.merge_long(data)
            else:
                by_size.setdefault(max(2, 1 << (len(data) - 1).bit_length()), []).append(piece)
        for size, group in by_size.items():
            step = (1 << 15) // size  # rows at a time: arrays that fit a core's cache
            for a in range(0, len(group), step):
                part = group[a:a + step]
                found.update(zip(part, self.merge([p.encode("utf-8", "replace") for p in part], size)))
        return found

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Packed ids of each text."""
        split = regex.compile(PATTERN).findall
        for a, b in blocks(texts):
            pieces = [split(t.decode("utf-8", "replace")) for t in texts[a:b]]
            if len(self.cache) > CACHED_PIECES:
                # The first pieces met are mostly the frequent ones.
                self.cache = dict(islice(self.cache.items(), CACHED_PIECES // 2))
            new = self.encode_pieces(set().union(*pieces).difference(self.cache))
            self.cache.update(new)
            for own in pieces:
                yield b"".join(map(self.cache.__getitem__, own))
            for piece in new:
                if len(piece) > LONG_PIECE:  # rare, and of any size
                    del self.cache[piece]


def as_id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of whole texts; null and empty texts have none. Strings of special tokens are ordinary text."""
    encoder = Encoder(ranks)

    def run(texts: pa.Array) -> pa.Array:
        return as_id_lists(list(encoder.encode(as_bytes(texts))))

    # As a deterministic function it would run again for every later use of the ids.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text.cast("binary"))


def decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes]:
    """A function from the ids of one text to their bytes."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(t) for t in tokens])
    starts = np.cumsum(sizes) - sizes

    def text(own: np.ndarray) -> bytes:
        """The tokens' bytes, gathered from the table in one step."""
        size = sizes[own]
        return table[np.arange(size.sum()) + np.repeat(starts[own] - (np.cumsum(size) - size), size)].tobytes()

    return text


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null stands for nothing."""
    text = decoder(ranks)

    def run(lists: pa.Array) -> pa.Array:
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        return pa.array([text(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return F.arrow_udf(run, "binary")(ids)


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """``ids`` of whole texts and the bytes ``decoded`` from them, in one step.

    Spark gives every Python step a worker of its own on each core. Encoding and
    decoding apart would keep two sets of tables in memory.
    """
    encoder, back = Encoder(ranks), decoder(ranks)

    def run(texts: pa.Array) -> pa.Array:
        packed = list(encoder.encode(as_bytes(texts)))
        decoded = pa.array([back(np.frombuffer(p, np.int32)) for p in packed], pa.binary())
        return pa.StructArray.from_arrays([as_id_lists(packed), decoded], ["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids:array<int>,decoded:binary>").asNondeterministic()(text.cast("binary"))


def default_ranks(name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Ranks from the folder of public tokenizers that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
