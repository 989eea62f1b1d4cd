"""Exact top-k search by summed weights, a block of documents at a time.

Documents are lists of term weights, here the components of vectors.  Neighbouring ones lie together
in blocks, with the largest and smallest weight of every term in them.  For a query these give a bound
on any score in a block.  Each query takes blocks in the order of their bounds and scores them from
their own rows, and stops at the first block that cannot reach the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from furlong.llm.batches import Scratch

#: Documents of a block; blocks that a task looks at together; queries sent to the tasks at once.
BLOCK, TOGETHER, QUERIES = 256, 64, 10_000
#: Vectors around which the others are gathered, so that blocks hold similar ones.
PIVOTS = 64
#: Scores that are held before only the best are kept.
HELD = 1 << 20
#: Up to here sums of whole numbers are exact in floating point.
EXACT = 1 << 53


def weights(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Rows vec_id and w, the components as whole numbers: floor(scale * x).

    Vectors that are NULL or hold NULL, NaN or infinity take no part, nor do rows without vec_id.
    """
    x = F.col("embedding").cast("array<double>")
    return vectors.where("vec_id is not null").select("vec_id", x.alias("x")).where(
        "x is not null and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))").select(
        "vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("w"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of weights as rows of one width; terms that a shorter list lacks have weight 0."""
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if len(sizes) and (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact; in floating point where that is exact too, since it is faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Best:
    """The k best documents of each query: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int, least: np.ndarray) -> None:
        self.count, self.k, self.least, self.waiting = queries, k, least.copy(), 0
        self.held = [(np.empty(0, np.int64),) * 3]

    def add(self, query: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        self.held.append((query, score, document))
        self.waiting += len(query)
        if self.waiting > HELD:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best so far; from then on a score must reach the last of them."""
        query, score, document = (np.concatenate(x) for x in zip(*self.held))
        order = np.lexsort((document, -score, query))
        sizes = np.bincount(query, minlength=self.count)
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept, last = order[rank < self.k], order[rank == self.k - 1]
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.held, self.waiting = [(query[kept], score[kept], document[kept])], 0
        return self.held[0]


class Queries:
    """A block of queries, with a score that the k-th best of each is known to reach."""

    def __init__(self, ids: np.ndarray, w: np.ndarray, k: int) -> None:
        self.ids, self.w, self.k = ids, w, k
        self.least = np.full(len(ids), np.iinfo(np.int64).min)

    def search(self, blocks: list[tuple[np.ndarray, np.ndarray]], best: Best) -> None:
        """Score blocks of documents (ids, weights), the most promising of each query first."""
        high, low = (np.stack([f(w, axis=0) for _, w in blocks]) for f in (np.max, np.min))
        bounds = products(np.maximum(self.w, 0), high) + products(np.minimum(self.w, 0), low)
        order = np.argsort(-bounds, axis=1, kind="stable")
        going = np.arange(len(self.ids))
        for turn in range(len(blocks)):
            going = going[bounds[going, order[going, turn]] >= best.least[going]]
            if not len(going):
                break
            for number in np.unique(order[going, turn]):
                ids, w = blocks[number]
                own = going[order[going, turn] == number]
                score = products(self.w[own], w)
                a, b = np.nonzero((score >= best.least[own, None]) & (self.ids[own, None] != ids))
                best.add(own[a], score[a, b], ids[b])
            best.settle()


def _blocks(batches: Iterator[pa.RecordBatch], width: int, block: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Some blocks at a time of the documents that a task reads."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        ids, w = batch.column(0).to_numpy(), matrix(batch.column(1), width)
        for i in range(0, len(ids), block):
            held.append((ids[i:i + block], w[i:i + block]))
            if len(held) == TOGETHER:
                yield held
                held = []
    if held:
        yield held


def _gathered(docs: DataFrame, width: int) -> DataFrame:
    """Documents in an order that brings similar ones together: by the nearest of a few vectors, then by id."""
    rows = docs.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = matrix(rows["w"].combine_chunks(), width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = products(matrix(b.column(1), width), pivots).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near, pa.int32())], ["vec_id", "w", "near"])

    return (docs.mapInArrow(place, "vec_id long, w array<long>, near int").repartitionByRange("near", "vec_id")
            .sortWithinPartitions("near", "vec_id").drop("near"))


def _scored(index: DataFrame, asked: Queries, width: int, block: int) -> DataFrame:
    """The k best of every query in each task's documents, with their rank among all: query_id, rank, vec_id, score."""
    sent = index.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = Best(len(queries.ids), queries.k, queries.least)
        for blocks in _blocks(batches, width, block):
            queries.search(blocks, best)
        query, score, document = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(document), pa.array(score)], ["query_id", "vec_id", "score"])

    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (index.mapInArrow(run, "query_id long, vec_id long, score long").withColumn("rank", rank)
            .where(F.col("rank") <= asked.k).select("query_id", "rank", "vec_id", "score"))


def top_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, block: int = BLOCK) -> DataFrame:
    """Each query's k documents with the highest inner product of whole-number weights, other than itself.

    `vectors` has vec_id (unique) and embedding; `is_query` is an SQL condition on vec_id.  Returns query_id,
    rank from 1, vec_id and score, ties to the smaller vec_id.  Queries are taken in blocks of bounded size; each
    is searched in all documents, and its result is stored before the next one's.  A query's k-th best score
    among the queries themselves is where its search starts.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "block-search")
    docs = scratch.store("weights", weights(vectors, scale))
    width = docs.agg(F.max(F.greatest(F.size("w"), F.lit(1)))).first()[0]
    index = scratch.store("index", _gathered(docs, width)) if width else docs
    queries = index.where(is_query)
    parts = -(-queries.count() // QUERIES)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).orderBy("vec_id").toArrow()
        asked = Queries(rows["vec_id"].to_numpy(), matrix(rows["w"].combine_chunks(), width), k)
        known = _scored(queries, asked, width, block).where(F.col("rank") == k).toArrow()
        asked.least[np.searchsorted(asked.ids, known["query_id"].to_numpy())] = known["score"].to_numpy()
        scratch.store(f"found/part={part}", _scored(index, asked, width, block))
    return spark.read.parquet(f"{scratch.folder}/found").select("query_id", "rank", "vec_id", "score")
