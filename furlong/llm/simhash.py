"""Near-copies by SimHash: fingerprints of word shingles, linked when few bits differ.

Candidate links come from covering locality-sensitive hashing.  For radius r every bit gets a
vector of r + 1 bits, and each of the 2^(r+1) - 1 tables keeps the bits whose vector has an odd
overlap with the table's number.  The vectors of r differing bits never span the whole space,
so some table keeps none of those bits: every pair within the radius meets in some table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from furlong.llm.batches import map_texts, quoted, stored
from furlong.llm.components import connected_components

#: Buckets of up to so many fingerprints are compared pair by pair, larger ones by wildcards.
PAIRWISE = 64


def fingerprint(text: bytes, width: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64.

    Words end at ASCII white space and A-Z are lowered.  A text of fewer than `width` words is
    one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxh64_intdigest(line[i:j], 42) for i, j in zip(starts, ends[width - 1:] or ends[-1:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as unsigned 64-bit masks."""
    tables = 2 ** (radius + 1)
    return [sum(1 << i for i in range(64) if ((i % (tables - 1) + 1) & v).bit_count() % 2) for v in range(1, tables)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """All links (a, b) needed to connect distinct fingerprints with at most `radius` bits apart.

    `prints` has one column `fp` without repeats.  In a large bucket the fingerprints that agree
    but for some `radius` bits outside the table's mask are within the radius of each other, and
    at most 2^radius in number, so linking them to their smallest gives the same components
    without comparing all pairs.
    """
    masks = covering_masks(radius)
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks]))
                          .alias("table", "key"))
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["table", "key"]), "simhash")
    small = shared.where(F.col("n") <= PAIRWISE).drop("n")
    pairs = (small.withColumnRenamed("fp", "a").join(small.withColumnRenamed("fp", "b"), ["table", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
             .select("a", "b"))
    holes = [F.array(*[F.lit(_signed(sum(1 << i for i in c)))
                       for c in combinations([i for i in range(64) if not m >> i & 1], radius)]) for m in masks]
    wild = (shared.where(F.col("n") > PAIRWISE)
            .select("fp", F.explode(F.element_at(F.array(*holes), F.col("table") + 1)).alias("hole"))
            .distinct()
            .groupBy("hole", F.col("fp").bitwiseAND(F.bitwise_not("hole")).alias("rest"))
            .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
            .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b"))
    return pairs.union(wild).distinct()


def near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id reachable over near fingerprints.

    Returns doc_id, fingerprint (16 hex digits) and component_id.  Empty and NULL texts have
    fingerprint zero and are linked like others.  Rows that share a doc_id are one document;
    rows without doc_id get a component, but never name one unless all its rows lack an id.
    """
    def prepare():
        return lambda texts: [pa.array([fingerprint(t, width) for t in texts], pa.int64())]

    prints = stored(map_texts(docs, prepare, "fp long").select("doc.doc_id", "fp"), "simhash")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_fingerprints(firsts.select("fp"), radius))
    named = (firsts.join(groups, firsts.fp == groups.node, "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(lowest, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Keep of each group of near-copies the document with the smallest doc_id.

    Rows without doc_id stay; rows that share a doc_id stay or go together.
    """
    gone = near_copies(docs, width, radius).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(quoted(docs.columns))
