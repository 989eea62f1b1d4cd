"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, their stems (the first letters, so that inflected forms of a
rare word count together), pairs of neighbouring words and pairs with one word between them,
as 32-bit hashes.  Every coordinate has its own learning rate, and the L1 term leaves
few weights other than zero, so the fitted model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from furlong.llm.batches import map_texts, text_bytes

#: Bytes to word bytes: A-Z lowered, other ASCII than letters to spaces, the rest kept.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Bytes of a word that its stems keep.
STEMS = (4, 5, 6)


def features(text: bytes) -> np.ndarray:
    """The distinct hashed features of a text, as sorted unsigned 32-bit integers."""
    words = text.translate(WORD_BYTES).split()
    w = np.fromiter(map(crc32, words), np.uint64, len(words))
    first, second = w * np.uint64(0x9E3779B97F4A7C15), w * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = (first[:-1] ^ (second[1:] >> np.uint64(7))) >> np.uint64(32)
    skips = (first[:-2] ^ (second[2:] >> np.uint64(13))) >> np.uint64(32)
    stems = [np.fromiter((crc32(x[:k], k) for x in set(words) if len(x) > k), np.uint64) for k in STEMS]
    return np.unique(np.concatenate([w, pairs, skips, *stems]).astype(np.uint32))


@dataclass
class Model:
    """Weights other than zero, by ascending feature hash, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> 12] = True

    def score(self, text: bytes) -> float:
        total = self.bias
        if len(self.keys):
            x = features(text)
            x = x[self.seen[x >> 12]]
            at = np.minimum(np.searchsorted(self.keys, x), len(self.keys) - 1)
            total += float(self.weights[at][self.keys[at] == x].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0,
             l2: float = 0.1, epochs: int = 3, min_rows: int = 4) -> Model:
    """Fit by follow-the-regularised-leader, one row after another.

    Features in fewer than `min_rows` rows are left out.  Without rows of both classes the
    model has no weights and scores every text below one half.
    """
    if len(set(labels.tolist())) < 2:
        return Model(np.empty(0, np.uint32), np.empty(0), -4.0)
    keys, counts = np.unique(np.concatenate(rows), return_counts=True)
    keys = keys[counts >= min_rows]
    rows = [np.append(np.searchsorted(keys, x[np.isin(x, keys, assume_unique=True)]), len(keys)) for x in rows]
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    penalty = np.append(np.full(len(keys), l1), 0.0)

    def weights(zi: np.ndarray, ni: np.ndarray, li: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= li, 0.0, -(zi - np.sign(zi) * li) / ((beta + np.sqrt(ni)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            x = rows[i]
            zi, ni = z[x], n[x]
            w = weights(zi, ni, penalty[x])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[x] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[x] = ni + g * g
    w = weights(z, n, penalty)
    kept = np.flatnonzero(w[:-1])
    return Model(keys[kept], w[:-1][kept], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> Model:
    """Fit on at most `max_rows` labelled documents, those with the smallest hash of their id.

    `labels` has doc_id and toxic (0 or 1; NULL rows are ignored).  The bounded sample is
    fitted in one task, which returns the few weights that are not zero.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", text_bytes().alias("text")).join(sample, "doc_id")

    def extract(batches):
        for b in batches:
            x = [features(t).tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(x, pa.binary()), b.column("toxic")],
                                             ["doc_id", "x", "toxic"])

    def fit(batches):
        got = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        got.sort()
        m = fit_ftrl([np.frombuffer(x, np.uint32) for _, x, _ in got], np.array([y for *_, y in got]))
        yield pa.RecordBatch.from_arrays([pa.array([m.keys.tobytes()]), pa.array([m.weights.tobytes()]),
                                          pa.array([m.bias])], ["keys", "weights", "bias"])

    got = (rows.mapInArrow(extract, "doc_id bigint, x binary, toxic int").repartition(1)
           .mapInArrow(fit, "keys binary, weights binary, bias double").first())
    return Model(np.frombuffer(got.keys, np.uint32), np.frombuffer(got.weights), got.bias)


def score(docs: DataFrame, model: Model, carry=("doc_id",)) -> DataFrame:
    """Score every whole text: the carried columns in `doc`, and `score` from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        m = sent.value
        return lambda texts: [pa.array([m.score(t) for t in texts], pa.float64())]

    return map_texts(docs, prepare, "score double", carry)
