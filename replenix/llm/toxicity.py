"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a segment's
the mean over its words, and a two-class softmax reads the segment. All parts are
trained together in numpy. A misspelling that training never saw shares most
n-grams with the word it stands for, and so most of its vector.

Labels mark whole documents, while a few words make them toxic. Training
therefore runs twice: first every segment takes its document's label, then only
the strongest segment of each toxic document counts as toxic. A document scores
as its strongest segment does, so its length doesn't dilute it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from replenix.llm.words import as_bytes, mix

SEGMENT = 2  # words, at least: long segments would drown one insult in neutral words
BUCKETS = 1 << 17
CACHED_WORDS = 100_000

# Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def segments(words: int) -> np.ndarray:
    """First words of the even segments of a text, each of ``SEGMENT`` words or up to twice as many (a short text is one)."""
    count = max(1, words // SEGMENT)
    return np.arange(count) * words // count


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of three to five UTF-8 bytes of words in angle brackets: each one's word and its bucket."""
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes from here to the word's end
    owners, buckets = [], []
    for n in (3, 4, 5):
        at = np.flatnonzero(left >= n)
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value = (value << np.uint64(8)) | data[at + k]
        owners.append(owner[at])
        buckets.append((mix(value) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class Model:
    """One weight per n-gram (its vector times the difference of the softmax rows), bias, scale and offset."""

    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    offset: float = 0.0

    def words(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to a segment: the mean weight of its n-grams."""
        owner, bucket = subwords(words)
        return np.bincount(owner, self.weights[bucket], len(words)) / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def strongest(self, text: bytes, cache: dict[bytes, float]) -> float:
        """Highest segment logit of a whole text."""
        words = text.translate(PLAIN).split()
        if not words:
            return self.bias
        if len(cache) > CACHED_WORDS:
            cache.clear()
        if new := list(set(words).difference(cache)):
            cache.update(zip(new, self.words(new).tolist()))
        values = np.fromiter(map(cache.__getitem__, words), float, len(words))
        cuts = segments(len(values))
        return float((np.add.reduceat(values, cuts) / np.diff(np.append(cuts, len(values)))).max()) + self.bias

    def score(self, text: bytes, cache: dict[bytes, float]) -> float:
        return float(1 / (1 + np.exp(-(self.scale * self.strongest(text, cache) + self.offset))))


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], toxic: list[int], dimensions: int = 4, steps: int = 15, seed: int = 5, decay: float = 1e-6) -> Model:
    """Fit the model to labelled texts.

    Every third text is kept out of the fit and turns logits into
    probabilities. Without both labels in each part, every text scores the
    share of toxic ones.
    """
    kept, kept_toxic = texts[::3], np.array(toxic[::3], int)
    texts, toxic = [t for i, t in enumerate(texts) if i % 3], [x for i, x in enumerate(toxic) if i % 3]
    toxic = np.array(toxic, int)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0) or kept_toxic.min() == kept_toxic.max():
        return Model(np.zeros(BUCKETS), scale=0.0, offset=float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    split = [t.translate(PLAIN).split() for t in texts]
    ids: dict[bytes, int] = {}
    tokens = np.array([ids.setdefault(w, len(ids)) for words in split for w in words], int)
    owner, flat = subwords(list(ids))
    weight = 1 / np.bincount(owner)[owner]
    # N-grams of fewer than five words' uses would only memorise them.
    seen = np.bincount(flat, np.bincount(tokens)[owner], BUCKETS) >= 5
    owner, flat, weight = owner[seen[flat]], flat[seen[flat]], weight[seen[flat]]

    first = np.concatenate(([0], np.cumsum([len(w) for w in split])))
    each = [segments(len(w)) + a if w else np.empty(0, int) for a, w in zip(first, split)]
    cuts = np.concatenate(each)
    document = np.repeat(np.arange(len(split)), [len(c) for c in each])
    sizes = np.diff(np.append(cuts, len(tokens)))
    segment = np.repeat(np.arange(len(cuts)), sizes)

    rng = np.random.default_rng(seed)
    vectors, rows = rng.normal(0, 0.1, (BUCKETS, dimensions)), rng.normal(0, 0.5, (dimensions, 2))
    bias = np.zeros(2)

    def add(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(index, v, size) for v in values.T], axis=1)

    def pooled() -> np.ndarray:
        words = add(owner, vectors[flat] * weight[:, None], len(ids))
        return add(segment, words[tokens], len(cuts)) / sizes[:, None]

    def fit(labels: np.ndarray, importance: np.ndarray) -> None:
        """Adam on the weighted cross-entropy, over vectors, softmax rows and bias together."""
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, rows, bias)]
        for step in range(1, steps + 1):
            x = pooled()
            error = softmax_rows(x @ rows + bias)
            error[np.arange(len(labels)), labels] -= 1
            error *= (importance / importance.sum())[:, None]
            back = add(tokens, (error @ rows.T / sizes[:, None])[segment], len(ids))
            slopes = (add(flat, back[owner] * weight[:, None], BUCKETS) + decay * vectors, x.T @ error, error.sum(axis=0))
            for p, g, (m, v) in zip((vectors, rows, bias), slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    labels = toxic[document]
    fit(labels, np.where(labels == 1, 1 / max(labels.sum(), 1), 1 / max((1 - labels).sum(), 1)))
    x = pooled()
    logits = (x @ rows + bias) @ np.array([-1.0, 1.0])
    order = np.lexsort((logits, document))
    strongest = order[np.append(np.diff(document[order]) > 0, True)]
    chosen = np.isin(np.arange(len(cuts)), strongest)
    used = (labels == 0) | chosen
    fit(labels, np.where(used, np.where(labels == 1, 1 / max((labels * chosen).sum(), 1), 1 / max((1 - labels).sum(), 1)), 0))
    model = Model((vectors @ (rows[:, 1] - rows[:, 0])) * seen, float(bias[1] - bias[0]))
    # Turn a strongest segment's logit into the document's probability.
    cache: dict[bytes, float] = {}
    x = np.array([model.strongest(t, cache) for t in kept])
    middle, spread = float(np.median(x)), float(x.std()) or 1.0
    z, a, b = (x - middle) / spread, 1.0, 0.0
    for _ in range(2000):
        p = 1 / (1 + np.exp(-(a * z + b)))
        a, b = a - (((p - kept_toxic) * z).mean() + 1e-4 * a), b - (p - kept_toxic).mean()
    model.scale, model.offset = a / spread, b - a * middle / spread
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int, longest: int) -> tuple[list[bytes], list[int]]:
    """At most ``per_class`` toxic and as many other documents, the first by a hash of their id.

    The bounds (rows, and ``longest`` characters a text) keep the driver's share fixed at every size.
    """
    one = documents.select("doc_id", "text").where(F.length("text") <= longest)
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # Every task passes on its own first ids only, and both classes together are few enough to send to all documents.
    first = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    known = F.broadcast(first[0].union(first[1]))
    # Rows that repeat an id count once.
    rows = one.join(known, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select(
        F.col("text").cast("binary"), "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    return [bytes(r[0]) for r in rows], [r["toxic"] for r in rows]


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 20_000) -> Model:
    """Train on a bounded sample of the labelled documents."""
    return train(*labelled_sample(documents, labels, per_class, longest))


def score(text: Column, model: Model) -> Column:
    """Probability that a whole text is toxic; null and empty texts get that of a text without words."""
    cache: dict[bytes, float] = {}

    def run(values: pa.Array) -> pa.Array:
        return pa.array([model.score(t, cache) for t in as_bytes(values)], pa.float64())

    return F.arrow_udf(run, T.DoubleType())(text.cast("binary"))
