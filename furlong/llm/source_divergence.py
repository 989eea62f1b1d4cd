"""How the sources of each language differ in their words.

Only terms in enough documents count.  They are found from short to long: documents are counted for
term prefixes first, and a prefix in too few of them rules out every term that begins with it.  Each
level counts longer prefixes of what is left, the last one whole terms with their occurrences.  The
surviving prefixes travel to the tasks as a bit table of fixed size; it never misses one, and what it
lets through in error is counted and dropped by the next level.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F
from xxhash import xxh64_intdigest

from furlong.llm.batches import Scratch, text_bytes

#: Bytes of the term prefixes that are counted before whole terms.
WIDTHS = (4, 9)
#: Bits of the table of surviving prefixes.
BITS = 1 << 23
#: Distinct terms that a task holds before it passes its counts on.
HELD = 400_000

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The runs of letters and non-ASCII characters of a text, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


class Survivors:
    """Prefixes of one width that may begin a frequent term, as bits by hash of language and prefix."""

    def __init__(self, width: int, words: np.ndarray) -> None:
        self.width, self.words = width, words

    @classmethod
    def of(cls, frequent: DataFrame, width: int) -> Survivors:
        """From rows of lang and prefix; at most BITS / 64 numbers reach the driver."""
        at = F.xxhash64("lang", "prefix").bitwiseAND(BITS - 1)
        rows = (frequent.select(at.alias("at"))
                .groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits"))
                .toArrow())
        words = np.zeros(BITS // 64, np.int64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        return cls(width, words.view(np.uint64))

    def test(self, lang: str) -> Callable[[bytes], bool]:
        """A function that tells whether a term of this language may be frequent."""
        seed = xxh64_intdigest(lang.encode(), 42)

        @lru_cache(maxsize=HELD)
        def known(prefix: bytes) -> bool:
            at = xxh64_intdigest(prefix, seed) & BITS - 1
            return bool(int(self.words[at >> 6]) >> (at & 63) & 1)

        return lambda term: known(term[:self.width])


Counts = dict[tuple[str, str], Counter]


def _counted(docs: DataFrame, kept: Survivors | None, limit: int, add: Callable[[Counter, Counter, list[bytes]], None]) -> DataFrame:
    """What `add` counts in the terms of each document, summed up within tasks: lang, source, term, n and docs.

    Terms that `kept` rules out are left away.  A task passes its sums on whenever it holds `limit` terms.
    """
    sent = docs.sparkSession.sparkContext.broadcast(kept)

    def rows(counts: Counts, seen: Counts) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in seen.items():
            known = list(found if sent.value is None else filter(sent.value.test(lang), found))
            own = counts[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(known), pa.string()), pa.array([source] * len(known), pa.string()), pa.array(known, pa.binary()),
                 pa.array([own[t] for t in known], pa.int64()), pa.array([found[t] for t in known], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                group = seen[lang, source]
                held -= len(group)
                add(counts[lang, source], group, terms(text.as_py()))
                held += len(group)
                if held > limit:
                    yield from rows(counts, seen)
                    counts, seen, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, seen)

    return docs.mapInArrow(run, "lang string, source string, term binary, n long, docs long")


def frequent_terms(docs: DataFrame, least: int, held: int = HELD, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Occurrences of the terms that at least `least` documents of their language hold, by language and source.

    `docs` has lang, source and text (bytes), none of them NULL.  Returns lang, source, term (bytes), n, and all,
    the occurrences in the whole language.
    """
    scratch, kept = Scratch(docs.sparkSession, "frequent-terms"), None
    for width in widths:
        def prefixes(_: Counter, seen: Counter, found: list[bytes], width: int = width) -> None:
            seen.update({t[:width] for t in set(found)})

        frequent = (_counted(docs.withColumn("source", F.lit("")), kept, held, prefixes).groupBy("lang", F.col("term").alias("prefix"))
                    .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least))
        kept = Survivors.of(frequent, width)

    def whole(counts: Counter, seen: Counter, found: list[bytes]) -> None:
        counts.update(found)
        seen.update(set(found))

    counts = scratch.store("counts", _counted(docs, kept, held, whole).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    enough = (counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least).drop("docs"))
    return scratch.store("terms", counts.drop("docs").join(enough, ["lang", "term"]))


def _share(count: str, size: str) -> Column:
    """A term's smoothed share of the occurrences in a group, in billionths and exact: `count` of `size`."""
    return F.expr(f"1 + (cast({count} + {SMOOTH} as decimal(20, 0)) * 1000000000) div cast({size} + {SMOOTH} * terms as decimal(20, 0))")


#: What is added to each term's count.
SMOOTH = 5


def _distances(shares: DataFrame) -> DataFrame:
    """Summed differences of all terms between two sources of a language: lang, a, b (a < b) and value.

    `shares` has a row for each term: the numbers `at` of the sources that hold it with its shares `p` there, and
    `base`, the share of an absent term in every source.  Tasks add up their terms; a sum has a cell for each pair of
    sources, as the result does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, at, p, base in zip(*(c.to_pylist() for c in batch.columns)):
                row = np.array(base, np.int64)
                row[at] = p
                if lang not in sums:
                    sums[lang] = np.zeros((len(row), len(row)), np.int64)
                sums[lang] += np.abs(row[:, None] - row)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(total[a, b])], ["lang", "a", "b", "value"])

    return (shares.select("lang", "at", "p", "base").mapInArrow(run, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def divergences(docs: DataFrame, least: int = 30, top: int = 50, held: int = HELD) -> DataFrame:
    """How far each source of a language is from the other ones, and which terms it uses more than the language does.

    Every source gives every frequent term of its language a share: its count plus `SMOOTH`, in billionths of all.
    Rows of part `pair` name another source of the language and the summed differences of all shares; rows of part
    `term` name a term and by how much its share in the source exceeds that in the language, the `top` largest.
    Returns lang, source, part, item, value and rank; ties go by item.  NULL text, lang and source count as empty; a
    source without terms has its pairs all the same, with value 0 if the language has no frequent term.
    """
    text = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text_bytes().alias("text"))
    counts = frequent_terms(text, least, held)
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = counts.select("lang", "term", "all").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_size"))
    number = F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1
    groups = Scratch(docs.sparkSession, "source-divergence").store("groups", (
        text.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", number.alias("at"), F.coalesce("size", F.lit(0)).alias("size"),
                F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("lang_size", F.lit(0)).alias("lang_size"))))

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "size"))
    base = groups.where("terms > 0").withColumn("p", _share("0", "size")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "p"))).alias("base"))
    dense = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("at", "p")).alias("own")).join(base, "lang")
             .select("lang", "own.at", "own.p", F.col("base.p").alias("base")))
    one, other = groups.select("lang", "source", "at"), groups.select("lang", F.col("source").alias("item"), F.col("at").alias("to"))
    pairs = (one.join(other, "lang").where(F.col("at") != F.col("to"))
             .withColumns({"a": F.least("at", "to"), "b": F.greatest("at", "to")}).join(_distances(dense), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    found = (shares.withColumn("value", F.col("p") - _share("all", "lang_size")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"))
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(found.withColumn("rank", rank).where(F.col("rank") <= top))
