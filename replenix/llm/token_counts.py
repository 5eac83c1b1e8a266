"""Token counts under a unigram tokenizer, with a trie that shares work between words.

Among all ways to cut a word into vocabulary pieces, the unigram model takes the
most probable one. The best score of a prefix does not depend on what follows, so
distinct words are inserted into a trie and each node's score is worked out once for
all words below it. The node where a word ends holds its token count.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from itertools import islice

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, functions as F

from replenix.llm.words import as_bytes

SPACE_MARK = "▁"  # stands for the space before a word
MAX_NODES = 200_000
CACHED_WORDS = 200_000
LONG_WORD = 500


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log probabilities by Zipf's law (one over the piece's rank)."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class Trie:
    """Words inserted so far. A node is [children, best score, tokens of the best cut].

    A character outside the vocabulary becomes one token per UTF-8 byte, each
    less probable than any piece. Equal scores go to the longer last piece.
    """

    def __init__(self, pieces: dict[str, float]):
        # Every ending of a piece, with its score where it is a piece itself: what isn't here ends no piece, nor does anything longer.
        self.endings: dict[str, float | None] = {piece[a:]: None for piece in pieces for a in range(len(piece))}
        self.endings.update(pieces)
        self.byte_score = min(pieces.values(), default=0.0) - 1
        self.root, self.nodes = [{}, 0.0, 0], 1
        self.longest = max(map(len, pieces), default=0)
        self.counts: dict[bytes, int] = {}

    def count_long(self, text: str) -> int:
        """Tokens of a text of any length, scored like a path of the trie of which only the last nodes are kept."""
        path = deque([(0.0, 0)], self.longest + 1)
        for i, c in enumerate(text, 1):
            size = len(c.encode("utf-8", "replace"))
            score, tokens = path[-1][0] + self.byte_score * size, path[-1][1] + size
            for back in range(1, len(path) + 1):
                if text[i - back:i] not in self.endings:
                    break
                own = self.endings[text[i - back:i]]
                if own is not None and path[-back][0] + own >= score:
                    score, tokens = path[-back][0] + own, path[-back][1] + 1
            path.append((score, tokens))
        return path[-1][1]

    def count(self, data: bytes) -> int:
        """Tokens of a word in UTF-8. New nodes are scored from those above them, as far up as pieces with this ending reach."""
        if data in self.counts:
            return self.counts[data]
        word = data.decode("utf-8", "replace")
        if len(word) > LONG_WORD:  # hardly shares its path, and would fill the trie
            return self.count_long(SPACE_MARK + word)
        if self.nodes > MAX_NODES:
            self.root, self.nodes = [{}, 0.0, 0], 1
        if len(self.counts) > CACHED_WORDS:  # the first words met are mostly the frequent ones
            self.counts = dict(islice(self.counts.items(), CACHED_WORDS // 2))
        text, node, path, endings = SPACE_MARK + word, self.root, [self.root], self.endings
        for i, c in enumerate(text, 1):
            below = node[0].get(c)
            if below is None:
                size = len(c.encode("utf-8", "replace"))
                score, tokens = path[-1][1] + self.byte_score * size, path[-1][2] + size
                for a in range(i - 1, -1, -1):
                    if text[a:i] not in endings:
                        break
                    own = endings[text[a:i]]
                    if own is not None and path[a][1] + own >= score:
                        score, tokens = path[a][1] + own, path[a][2] + 1
                below = node[0][c] = [{}, score, tokens]
                self.nodes += 1
            node = below
            path.append(node)
        self.counts[data] = node[2]
        return node[2]


def count_tokens(text: Column, pieces: dict[str, float]) -> Column:
    """Tokens of whole texts, word by word; null and empty texts have none."""
    tries: list[Trie] = []

    def run(texts: pa.Array) -> pa.Array:
        if not tries:
            tries.append(Trie(pieces))
        count = tries[0].count
        return pa.array([sum(count(w) * n for w, n in Counter(t.split()).items()) for t in as_bytes(texts)], pa.int64())

    return F.arrow_udf(run, "long")(text.cast("binary"))
