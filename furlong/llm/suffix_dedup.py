"""Exact removal of long repeated passages, by longest-previous-factor arrays of suffixes.

A byte is removed if it lies in a string of `length` bytes that also starts somewhere else.  Most
starts of such strings can be settled without sorting suffixes.  Each start has an anchor, the
position of the smallest hashed 8-gram in the window behind it, so equal strings have equal
anchors; the starts of one anchor form a range.  A range whose anchor is followed by half
as many bytes found nowhere else holds no repeat, and ranges that agree in all their bytes repeat as a whole.
Only ranges that agree in part remain.  They meet by anchor in bounded groups, where their
suffixes are sorted: the previous and next smaller positions in suffix order give each start's
longest earlier match, and the mirrored neighbours its longest later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from furlong.llm.batches import Scratch, map_texts, text_bytes

#: Starts of a very long text that are looked at together.
SEGMENT = 1 << 20
#: Ranges of one anchor that are sorted in one group; the strings of larger groups are counted by digest.
GROUP = 2000
#: Bytes of ranges that are sorted at once.
SORTED_BYTES = 1 << 20
#: Runs of words whose digests are held at once.
DIGESTS = 1 << 16

DOC = ("doc_id", "mark")


def start_ranges(text: bytes, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and anchor of each range of starts with one anchor."""
    window = length - core + 1
    found: list[np.ndarray] = []
    for base in range(0, len(text) - length + 1, SEGMENT):
        part = text[base:base + SEGMENT + length - 1]
        starts = len(part) - length + 1
        grams = np.ndarray(starts + window - 1, "<u8", part, strides=(1,))
        low = (grams * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
        low |= np.arange(len(low), dtype=np.uint64)
        size = 1
        while 2 * size <= window:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        low = np.minimum(low[:starts], low[window - size:window - size + starts])
        anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        found.append(base + np.stack([first, np.append(first[1:], starts) - 1, anchor[first]]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 3


def repeated_starts(ranges: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start of `length` bytes in the ranges, in order: has it an earlier, a later match?

    The suffixes are ordered by prefix doubling up to `length` bytes, equal ones by position.  So
    a suffix's previous smaller position with a common prefix that long is its neighbour before.
    """
    text = b"".join(ranges) + bytes(8)
    rank = np.unique(np.ndarray(len(text) - 7, ">u8", text, strides=(1,)), return_inverse=True)[1]
    step = 8
    while 2 * step <= length:
        after = np.append(rank[step:], np.zeros(step, rank.dtype))
        rank, step = np.unique(rank << 32 | after, return_inverse=True)[1], 2 * step
    counts = np.array([len(r) - length + 1 for r in ranges])
    at = np.cumsum([0, *map(len, ranges[:-1])])
    starts = np.repeat(at - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    prefix = rank[starts] << 32 | rank[starts + length - step]
    order = np.argsort(prefix, kind="stable")
    same = np.diff(prefix[order]) == 0
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def _character(text: bytes, at: int, step: int) -> int:
    """The nearest place from `at` on, in the direction of `step`, where a UTF-8 character starts."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def short_word_runs(text: bytes, words: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of so many words that is shorter than `length` bytes."""
    code = np.frombuffer(text, np.uint8)
    begins, ends = _runs((code != 32) & (code - np.uint8(9) > 4))
    begins, ends = begins[:max(0, len(begins) - words + 1)], ends[words - 1:]
    short = ends - begins < length
    return begins[short], ends[short]


def _doc() -> Column:
    """Rows are told apart by id and text, so that repeated or missing ids do no harm."""
    return F.struct("doc_id", F.xxhash64("text").alias("mark"))


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    core = length // 2

    def prepare():
        def find(texts: list[bytes]) -> list[pa.Array]:
            sizes, columns = [0], [[], [], [], []]
            for text in texts:
                lo, hi, at = (x.tolist() for x in start_ranges(text, length, core))
                columns[0] += [xxh64_intdigest(text[a:a + core]) for a in at]
                columns[1] += [xxh64_intdigest(text[i:j + length], a - i) for i, j, a in zip(lo, hi, at)]
                columns[2] += lo
                columns[3] += hi
                sizes.append(len(columns[2]))
            data = [pa.array(np.array(c, t).view(v)) for c, t, v in zip(columns, ("u8", "u8", "i8", "i8"), ("i8",) * 4)]
            return [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                             pa.StructArray.from_arrays(data, ["core", "whole", "lo", "hi"]))]
        return find

    marked = docs.select(_doc().alias("doc"), "text").select("doc.*", "text")
    return (map_texts(marked, prepare, "ranges array<struct<core: long, whole: long, lo: long, hi: long>>", DOC)
            .select("doc", F.inline("ranges")))


def _sorted_matches(ranges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated strings (doc, lo, hi) among ranges that share a core, group by group."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort(key=lambda r: (r[1]["doc_id"] is not None, r[1]["doc_id"] or 0, r[1]["mark"], r[2]))
            earlier, later = repeated_starts([r[3] for r in rows], length)
            flags, at, out = earlier if keep_first else earlier | later, 0, []
            for _, doc, lo, text in rows:
                n = len(text) - length + 1
                out += [(doc, lo + int(i), lo + int(j) - 1) for i, j in zip(*_runs(flags[at:at + n]))]
                at += n
            return pa.RecordBatch.from_pylist([{"doc": d, "lo": i, "hi": j} for d, i, j in out], schema)

        schema = pa.schema([("doc", pa.struct([("doc_id", pa.int64()), ("mark", pa.int64())])), ("lo", pa.int64()),
                            ("hi", pa.int64())])
        held, size = [], 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if size > SORTED_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield solve(held)

    return (ranges.select("core", "doc", "lo", "bytes").repartition("core").sortWithinPartitions("core")
            .mapInArrow(match, "doc struct<doc_id: long, mark: long>, lo long, hi long"))


def _counted_matches(ranges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for groups too large to sort in one task: every string of theirs is counted by digest."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, lo, text in zip(b.column(0), b.column(1).to_pylist(), b.column(2).to_pylist()):
                n = len(text) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * n, doc.type), pa.array(range(lo, lo + n), pa.int64()),
                     pa.array([xxh3_128_digest(text[i:i + length]) for i in range(n)])], ["doc", "lo", "digest"])

    each = ranges.select("doc", "lo", "bytes").mapInArrow(
        strings, "doc struct<doc_id: long, mark: long>, lo long, digest binary")
    seen = each.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc", "lo")).alias("first")).where("n > 1")
    found = each.join(seen, "digest")
    if keep_first:
        found = found.where(F.struct("doc", "lo") != F.col("first"))
    return found.select("doc", "lo", F.col("lo").alias("hi"))


def _repeated_words(docs: DataFrame, words: int, length: int, keep_first: bool) -> DataFrame:
    """Repeated runs (doc, lo, end) of so many words that are shorter than `length` bytes.

    Only texts of very short words hold such runs, so each is counted by digest.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text in zip(b.column(0), b.column(1)):
                text = text.as_py()
                found = np.stack(short_word_runs(text, words, length))
                for at in range(0, found.shape[1], DIGESTS):
                    lo, end = found[:, at:at + DIGESTS]
                    digests = [xxh3_128_digest(text[i:j]) for i, j in zip(lo.tolist(), end.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(lo), doc.type), pa.array(lo), pa.array(end), pa.array(digests)],
                                                     ["doc", "lo", "end", "digest"])

    each = Scratch(docs.sparkSession, "suffix-dedup").store("words", docs.select(_doc().alias("doc"), text_bytes().alias("text")).mapInArrow(
        runs, "doc struct<doc_id: long, mark: long>, lo long, end long, digest binary"))
    seen = each.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc", "lo")).alias("first")).where("n > 1")
    found = each.join(seen, "digest")
    if keep_first:
        found = found.where(F.struct("doc", "lo") != F.col("first"))
    return found.select("doc", "lo", "end")


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = False, group: int = GROUP) -> DataFrame:
    """Where strings of `length` bytes start that also start elsewhere: (doc, lo, hi), ends included."""
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    anchored = scratch.store("anchored", _anchored(docs, length))
    cores = scratch.store("cores", anchored.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
                          .where("n > 1").select("core", (F.col("a") != F.col("b")).alias("mixed")))
    shared = scratch.store("shared", anchored.join(cores, "core"))
    scratch.drop("anchored")
    kinds = scratch.store("kinds", shared.groupBy("core", "whole", "mixed").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "lo", "hi")).alias("first")).where("n > 1 or mixed"))
    several = shared.join(kinds.where("n > 1").select("core", "whole", "first"), ["core", "whole"])
    if keep_first:
        several = several.where(F.struct("doc", "lo", "hi") != F.col("first"))
    mixed = kinds.where("mixed").select("core", "first.*")
    sizes = mixed.groupBy("core").agg((F.count("*") > group).alias("large"))
    wanted = mixed.join(sizes, "core").groupBy("doc").agg(F.collect_list(F.struct("core", "lo", "hi", "large")).alias("at"))
    ranges = scratch.store("ranges", docs.select(_doc().alias("doc"), text_bytes().alias("text")).join(wanted, "doc")
                    .select("doc", "text", F.inline("at"))
                    .select("core", "doc", "lo", "large",
                            F.expr(f"substring(text, int(lo) + 1, int(hi - lo) + {length})").alias("bytes")))
    return (several.select("doc", "lo", "hi")
            .union(_sorted_matches(ranges.where("not large"), length, keep_first))
            .union(_counted_matches(ranges.where("large"), length, keep_first)))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = False, whole_characters: bool = False,
                   group: int = GROUP, words: int | None = None) -> DataFrame:
    """Cut every byte covered by a `length`-byte string that also starts elsewhere in any text.

    With `words`, repeated runs of so many words go as well, even if they are shorter than that.
    With `keep_first`, the first occurrence stays (by doc_id, then position) and later ones go.
    Matches never cross documents and are judged on the texts as given.  With `whole_characters`,
    no character is cut in two: those at the ends of a passage stay.  Returns all columns of `docs`
    but text in the struct `doc`, and `kept` (the remaining bytes), n_bytes, n_removed and n_spans
    (maximal removed runs).  NULL texts count as empty; without `words`, texts shorter than `length`
    stay whole.
    """
    found = repeated_spans(docs, length, keep_first, group).select("doc", "lo", (F.col("hi") + length).alias("end"))
    if words:
        found = found.union(_repeated_words(docs, words, length, keep_first))
    spans = found.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("lo", "end"))).alias("spans"))
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), _doc().alias("doc"), text_bytes().alias("text"))
            .join(spans, "doc", "left").select(F.col("row").alias("doc"), "text", "spans"))
    schema = rows.select("doc", F.col("text").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
                         F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[list] = [[], [], [], []]
            for i in range(b.num_rows):
                text, found = b.column(1)[i].as_py(), b.column(2)[i]
                kept, spans = text, 0
                if found.is_valid:
                    lo, hi = (np.asarray(x) for x in found.values.flatten())
                    hi = np.maximum.accumulate(hi)
                    new = np.flatnonzero(lo[1:] > hi[:-1])
                    ends, begins = [0, *hi[new].tolist(), int(hi[-1])], [int(lo[0]), *lo[new + 1].tolist(), len(text)]
                    if whole_characters:
                        ends, begins = [_character(text, x, -1) for x in ends], [_character(text, x, 1) for x in begins]
                    kept, spans = b"".join(text[x:y] for x, y in zip(ends, begins)), len(new) + 1
                for column, value in zip(out, (kept, len(text), len(text) - len(kept), spans)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out[0], pa.binary()),
                                              *(pa.array(x, pa.int64()) for x in out[1:])], schema.names)

    return rows.mapInArrow(cut, schema)
