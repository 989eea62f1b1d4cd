"""Nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut in halves, and each half is quantised with its own centroids; a pair of centroids
is a cell.  A query visits cells in the order of the summed inner products of its halves with their
centroids, taken from a heap, until they hold the wanted share of all vectors.  The vectors in these
cells are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from furlong.llm.batches import stored

#: Vectors the centroids are fitted on, and queries that are sent to the tasks at once.
SAMPLE, QUERIES = 10_000, 10_000
#: Pairs of query and vector that are compared at once.
PAIRS = 500_000


@dataclass
class Cells:
    """Centroids of both halves, and the number of vectors in each cell."""

    halves: list[np.ndarray]
    sizes: np.ndarray | None = None

    def assign(self, x: np.ndarray) -> np.ndarray:
        cut = self.halves[0].shape[1]
        a, b = ((h @ c.T - (c * c).sum(axis=1) / 2).argmax(axis=1) for h, c in zip((x[:, :cut], x[:, cut:]), self.halves))
        return a * len(self.halves[1]) + b

    def visited(self, query: np.ndarray, share: float, least: int) -> np.ndarray:
        """The cells to search for a query, as flags: they hold this share of all vectors, and so many at least."""
        cut, flags = self.halves[0].shape[1], np.zeros(self.sizes.size, bool)
        near = [-(c @ h) for h, c in zip((query[:cut], query[cut:]), self.halves)]
        order = [x.argsort() for x in near]
        (a, b), width = (x[o].tolist() for x, o in zip(near, order)), len(self.halves[1])
        heap, wanted, seen = [(a[0] + b[0], 0, 0)], max(share * self.sizes.sum(), least), 0
        while heap and seen < wanted:
            _, i, j = heappop(heap)
            cell = order[0][i] * width + order[1][j]
            flags[cell] = True
            seen += self.sizes[cell]
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return flags


def _centroids(x: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of at most `count` clusters, by Lloyd's rounds from a fixed random start."""
    c = x[np.random.default_rng(0).permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        near = (x @ c.T - (c * c).sum(axis=1) / 2).argmax(axis=1)
        sizes = np.bincount(near, minlength=len(c))
        total = np.zeros_like(c)
        np.add.at(total, near, x)
        c[sizes > 0] = total[sizes > 0] / sizes[sizes > 0, None]
    return c


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x) whose vector can be compared, as doubles: not NULL or all zero, only finite
    components, and of the most frequent dimension."""
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        "vec_id is not null and size(x) > 0 and exists(x, v -> v != 0) and "
        "forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    size = x.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return x.where(F.size("x") == (size.n if size else 0))


def _best(query: np.ndarray, score: np.ndarray, vector: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best: highest score first, then smallest id."""
    order = np.lexsort((vector, -score, query))
    q = query[order]
    first = np.flatnonzero(np.append(True, q[1:] != q[:-1])[:len(q)])
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[rank < k]


def nearest(vectors: DataFrame, is_query: str, k: int = 20, centroids: int = 32, share: float = 0.7) -> DataFrame:
    """Each query's k nearest other vectors found: query_id, rank from 1, vec_id and score.

    `vectors` has vec_id (unique) and embedding; `is_query` is an SQL condition on vec_id.  `share`
    is the part of all vectors in the visited cells: more finds more of the true neighbours.
    Centroids are fitted on a sample of `SAMPLE` vectors.  Queries are taken in blocks of bounded
    size, each block against the whole index.
    """
    spark, every = vectors.sparkSession, usable(vectors)
    sample = every.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toArrow()["x"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _matrix(sample)
    cut = (x.shape[1] + 1) // 2
    cells = Cells([_centroids(h, centroids) for h in (x[:, :cut], x[:, cut:])])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                cell = pa.array(cells.assign(_matrix(b.column(1))), pa.int32())
                yield pa.RecordBatch.from_arrays([*b.columns, cell], ["vec_id", "x", "cell"])

    index = stored(every.mapInArrow(place, "vec_id long, x array<double>, cell int")
                   .repartition("cell", F.pmod("vec_id", F.lit(16))).sortWithinPartitions("cell", "vec_id"), "multi-index")
    cells.sizes = np.zeros(len(cells.halves[0]) * len(cells.halves[1]), np.int64)
    for row in index.groupBy("cell").count().collect():
        cells.sizes[row.cell] = row["count"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            flags = [np.packbits(cells.visited(x, share, k + 1)).tobytes() for x in (_matrix(b.column(1)) if b.num_rows else ())]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(flags, pa.binary())], ["vec_id", "x", "cells"])

    queries = stored(index.where(is_query).select("vec_id", "x").repartition("vec_id")
                     .mapInArrow(plan, "vec_id long, x array<double>, cells binary"), "multi-index")
    blocks, found = -(-queries.count() // QUERIES) or 1, None
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        q = _matrix(block["x"].combine_chunks()) if len(block) else np.empty((0, x.shape[1]))
        visits = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(len(q), -(-cells.sizes.size // 8))
        rows = _search(index, block["vec_id"].to_numpy(), q, visits, k)
        found = rows if found is None else found.union(rows)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, visits: np.ndarray, k: int) -> DataFrame:
    """Each task's k best for every query of a block, from the index rows it reads.

    `visits` has a bit for each cell that a query visits.
    """
    sent = index.sparkSession.sparkContext.broadcast((ids, queries, visits))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, q, visits = sent.value
        least = np.full(len(q), -np.inf)
        held: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        waiting = 0

        def settle() -> None:
            """Keep the k best so far; from then on only vectors that reach the last of them count."""
            nonlocal held, waiting
            joined = [np.concatenate(p) for p in zip(*held)]
            kept = _best(*joined, k)
            held, waiting = [tuple(p[kept] for p in joined)], 0
            count = np.bincount(held[0][0], minlength=len(q))
            full = np.flatnonzero(count >= k)
            least[full] = held[0][1][np.cumsum(count)[full] - 1]

        def compare(own: np.ndarray, vec_ids: np.ndarray, x: np.ndarray) -> None:
            nonlocal waiting
            bound = least[own]
            bound = np.where(np.isfinite(bound), bound - 1e-9 * (1 + np.abs(bound)), bound)
            a, b = np.nonzero(q[own] @ x.T >= bound[:, None])
            other = ids[own[a]] != vec_ids[b]
            a, b = own[a[other]], b[other]
            exact = [(q[a[i:i + PAIRS // 8]] * x[b[i:i + PAIRS // 8]]).sum(axis=1) for i in range(0, len(a), PAIRS // 8)]
            held.append((a, np.concatenate([np.empty(0), *exact]), vec_ids[b]))
            waiting += len(a)
            if waiting > PAIRS:
                settle()

        for b in batches:
            vec_ids, x, cell = b.column(0).to_numpy(), _matrix(b.column(1)), b.column(2).to_numpy()
            for rows in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(cell)) + 1) if len(cell) else ():
                at = int(cell[rows[0]])
                own = np.flatnonzero(visits[:, at // 8] >> (7 - at % 8) & 1)
                for i in range(0, len(rows), 1024):
                    part = rows[i:i + 1024]
                    for j in range(0, len(own), step := max(1, PAIRS // len(part))):
                        compare(own[j:j + step], vec_ids[part], x[part])
        settle()
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0][0]], pa.int64()), pa.array(held[0][2], pa.int64()),
                                          pa.array(held[0][1], pa.float64())], ["query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query_id long, vec_id long, score double")
