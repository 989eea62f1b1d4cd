"""Language of a text: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from furlong.llm.batches import map_texts, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Characters of a text whose n-grams are looked up at once.
CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed pairs and triples of lower-case letters, other characters counting as one space.

    Yields an array for each chunk of a text; none if the text has no letter.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[codes]
    if not letters.any():
        return
    codes = np.concatenate([[32], np.where(letters, codes, 32), [32]]).astype(np.uint32)
    for i in range(0, len(codes) - 1, CHUNK):
        c = codes[i:i + CHUNK + 2]
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
        yield np.concatenate([pairs[:CHUNK], triples[:CHUNK]]) >> np.uint32(16)


@dataclass
class Model:
    """Log probability of each bucket in each language, and of the languages."""

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        total, seen = self.prior.copy(), False
        for x in ngrams(text) if self.languages else ():
            total, seen = total + self.grams[x].sum(axis=0, dtype=np.float64), True
        if not seen:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame, max_rows: int = 20_000) -> Model:
    """Learn from text and lang of at most `max_rows` documents, those with the smallest hash of
    their id; rows without lang are ignored.  Tasks count n-grams, and the counts are added up."""
    sample = docs.where("lang is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(sample.dropDuplicates(["doc_id"])), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b.column("text"), b.column("lang").to_pylist()):
                own = found.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                own[BUCKETS] += 1
                for x in ngrams(text.as_py().decode("utf-8", "replace")):
                    own[:BUCKETS] += np.bincount(x, minlength=BUCKETS)
        for lang, own in found.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at])],
                                             ["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((BUCKETS + 1, len(languages)))
    at = {x: i for i, x in enumerate(languages)}
    table[counts["bucket"].to_numpy(), [at[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    grams = table[:BUCKETS] + 0.5
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                 np.log(table[BUCKETS] / max(1.0, table[BUCKETS].sum())))


def identify(docs: DataFrame, model: Model, carry=("doc_id",)) -> DataFrame:
    """The carried columns in `doc`, the likeliest language `lang_pred` and its probability `score`.

    Texts that are NULL or have no letter are `und` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        m = sent.value

        def apply(texts: list[bytes]) -> list[pa.Array]:
            found = [m.predict(t.decode("utf-8", "replace")) for t in texts]
            return [pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())]

        return apply

    return map_texts(docs, prepare, "lang_pred string, score double", carry)
