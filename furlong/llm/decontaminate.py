"""Benchmark passages in documents, found with the q-gram lemma and verified by banded alignment.

A passage of m bytes with at most k edits keeps at least m + 1 - q - k q of its q-grams, close to
one diagonal (text position minus passage position).  Three filters of rising cost use this:
windows of text with too few benchmark q-grams of any kind are skipped; in the others, q-grams are
counted per passage in overlapping bands of diagonals; bands that reach the bound are aligned.

Short items are too close to common speech for edits: they are searched word for word, by hashes of
all strings of their lengths that begin at a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from furlong.llm.batches import map_texts, text_bytes

Q = 8
#: Edits allowed per byte of a passage.
EDITS = 0.08
#: Longer benchmark items are cut to overlapping passages of so many bytes, shorter ones kept whole.
PASSAGE = 128
#: Excerpts are known by shorter passages, one every `STRIDE` bytes: any `EXCERPT + STRIDE - 1` bytes hold one.
EXCERPT, STRIDE = 64, 16
#: Items of fewer bytes are found only without edits, between word borders.
LEAST = 48
#: Benchmark bytes that are indexed and sent to the tasks at once; an index takes up to 150 times as many.
INDEX_BYTES = 512 << 10
#: Text bytes that are searched at once.
CHUNK = 1 << 20

#: ASCII bytes in lower case and with plain spaces, and the other kinds of white space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\v\f\r" else b for b in range(256))
#: 1 for ASCII letters and digits, 2 for all but the first byte of other characters.
IN_WORD = bytes(2 if 128 <= b < 192 else b < 128 and chr(b).isalnum() for b in range(256))
SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Letters of scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - 23)


def _grams(text: bytes) -> np.ndarray:
    return np.ndarray(max(0, len(text) - Q + 1), "<u8", text, strides=(1,))


def _folded(text: str) -> bytes:
    return SPACES.sub(" ", text.casefold()).encode("utf-8", "surrogateescape").translate(PLAIN)


def plain(text: bytes) -> bytes:
    """The text without differences of case, in any script, and with plain spaces."""
    return text.translate(PLAIN) if text.isascii() else _folded(text.decode("utf-8", "surrogateescape"))


def places(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where spans of the plain text lie in the text itself, in whole characters."""
    if text.isascii() or not spans:
        return spans
    letters = text.decode("utf-8", "surrogateescape")
    codes, at = np.unique(np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4"), return_inverse=True)
    own, folded = (np.append(0, np.cumsum(np.array([len(f(chr(c))) for c in codes])[at]))
                   for f in (lambda c: c.encode("utf-8", "surrogateescape"), _folded))
    lo, hi = np.array(spans).T
    return list(zip(own[np.searchsorted(folded, lo, "right") - 1].tolist(), own[np.searchsorted(folded, hi)].tolist()))


def passages(text: bytes) -> list[bytes]:
    """The passages by which an item is recognised, in lower case and with plain spaces."""
    text = plain(text).strip()
    if len(text) < LEAST:
        return []
    found = []
    for size, stride in ((PASSAGE, PASSAGE // 2), (EXCERPT, STRIDE)):
        last = max(0, len(text) - size)
        found += [text[i:i + size] for i in [*range(0, last, stride), last]]
    return list(dict.fromkeys(found))


def _border(text: bytes, at: int) -> bool:
    """Whether no word goes on across this place."""
    before, after = text[max(0, at - 4):at].decode("utf-8", "ignore")[-1:], text[at:at + 4].decode("utf-8", "ignore")[:1]
    return not all(c and category(c)[0] in "LMN" and not UNSPACED.match(c) for c in (before, after))


def _strings(text: bytes, lengths: list[int], starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length (ascending): the starts of strings so long, and 23-bit hashes of these."""
    part, size = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    for length in lengths:
        if length > len(text):
            return
        while 2 * size <= length:
            part, size = _joined(part[:-size], part[size:]), 2 * size
        at = starts[:np.searchsorted(starts, len(text) - length, "right")]
        yield length, at, _joined(part[at], part[at + length - size]) >> _SHIFT


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * _MIX + b) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _within(want: bytes, text: bytes, most: int) -> bool:
    """Whether the text holds `want` with at most so many edits, by Myers' bit vectors."""
    at: dict[int, int] = {}
    for i, byte in enumerate(want):
        at[byte] = at.get(byte, 0) | 1 << i
    every, top, score, left = (1 << len(want)) - 1, 1 << len(want) - 1, len(want), len(text)
    up, down = every, 0
    for byte in text:
        same = at.get(byte, 0)
        across = ((same & up) + up ^ up) | same
        rise, fall = down | ~(across | up), up & across
        score += 1 if rise & top else -1 if fall & top else 0
        left -= 1
        if score <= most or score - left > most:
            return score <= most
        rise, same = rise << 1, same | down
        up, down = (fall << 1 | ~(same | rise)) & every, rise & same & every
    return False


@dataclass
class Index:
    """The q-grams of a block of benchmark items, and where in which passage each occurs."""

    items: list[tuple[int, bytes]]
    texts: list[bytes] = field(init=False)
    short: dict[bytes, list[int]] = field(init=False)

    def __post_init__(self) -> None:
        found = [(item, p) for item, text in self.items for p in passages(text)]
        self.item_of, self.texts = [i for i, _ in found], [p for _, p in found]
        grams = [_grams(p) for p in self.texts]
        sizes = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.passage = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.offset = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.edits = (sizes + Q - 1) * EDITS // 1
        self.bound = np.maximum(1, sizes - self.edits * Q).astype(np.int64)
        self.known = np.zeros(1 << 23, bool)
        self.known[(self.grams * _MIX) >> _SHIFT] = True
        self.short = {}
        for item, text in self.items:
            if 0 < len(plain(text).strip()) < LEAST:
                self.short.setdefault(b" ".join(plain(text).split()), []).append(item)
        self.lengths = sorted({len(t) for t in self.short})
        self.begun = np.zeros(1 << 23 if self.short else 0, bool)
        for text in self.short:
            for _, _, key in _strings(text, [len(text)], np.zeros(1, np.int64)):
                self.begun[key] = True

    def leaks(self, given: bytes) -> list[tuple[int, int, int, int]]:
        """The best match of each item: item, first byte, byte after the last, edits.

        A match of a long passage goes before those of excerpts.
        """
        best: dict[int, tuple[int, int, int]] = {}
        size: dict[int, bool] = {}
        text = plain(given)
        overlap = 2 * PASSAGE
        for base in range(0, len(text), CHUNK) if self.texts else ():
            part = text[base:base + CHUNK + overlap]
            for passage, at in sorted(self._bands(part), key=lambda band: len(self.texts[band[0]]) <= EXCERPT):
                item, short = self.item_of[passage], len(self.texts[passage]) <= EXCERPT
                if item in best and (short, 0) >= (size[item], best[item][2]):
                    continue
                if hit := self._align(part, passage, at):
                    lo, hi, edits = hit
                    if item not in best or (short, edits) < (size[item], best[item][2]):
                        best[item], size[item] = (base + lo, base + hi, edits), short
        best |= self._short_leaks(text) if self.short else {}
        items = sorted(best)
        spans = places(given, [best[item][:2] for item in items])
        return [(item, *span, best[item][2]) for item, span in zip(items, spans)]

    def _short_leaks(self, text: bytes) -> dict[int, tuple[int, int, int]]:
        """The first place of each short item; runs of spaces count as one."""
        packed, found = re.sub(b"  +", b" ", text), {}
        for base in range(0, len(packed), CHUNK):
            part = packed[base:base + CHUNK + LEAST]
            kind = np.frombuffer(part.translate(IN_WORD), np.uint8)
            starts = np.flatnonzero((kind == 0) | (kind == 1) & (np.append(0, kind[:-1]) != 1))
            for length, at, key in _strings(part, self.lengths, starts):
                for i in at[self.begun[key]].tolist():
                    same = part[i:i + length]
                    if same in self.short and same not in found and _border(packed, base + i) and _border(packed, base + i + length):
                        found[same] = base + i
        if not found:
            return {}
        spaces = np.frombuffer(text, np.uint8) == 32
        own = np.flatnonzero(~(spaces & np.append(False, spaces[:-1])))
        return {item: (int(own[i]), int(own[i + len(same) - 1]) + 1, 0) for same, i in found.items() for item in self.short[same]}

    def _bands(self, text: bytes) -> list[tuple[int, int]]:
        """Passages and text positions where a band of diagonals reaches the passage's bound."""
        grams = _grams(text)
        hits = np.flatnonzero(self.known[(grams * _MIX) >> _SHIFT])
        least = int(self.bound.min())
        if len(hits) < least:
            return []
        dense = hits[least - 1:] - hits[:len(hits) - least + 1] < PASSAGE * (1 + EDITS)
        spread = np.cumsum(np.bincount(np.flatnonzero(dense), minlength=len(hits) + 1)
                           - np.bincount(np.flatnonzero(dense) + least, minlength=len(hits) + 1)[:len(hits) + 1])
        hits = hits[spread[:-1] > 0]
        lo, hi = (np.searchsorted(self.grams, grams[hits], side) for side in ("left", "right"))
        n = hi - lo
        entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage = self.passage[entry]
        diagonal = np.repeat(hits, n) - self.offset[entry] + PASSAGE
        width = self.edits.astype(np.int64) + 1
        found = []
        for shift in (0, 1):
            band, count = np.unique(passage << 32 | (diagonal // width[passage] + shift) // 2, return_counts=True)
            band = band[count >= self.bound[band >> 32]]
            at = ((band & 0xFFFFFFFF) * 2 - shift) * width[band >> 32] - PASSAGE
            found += zip((band >> 32).tolist(), at.tolist())
        return found

    def _align(self, text: bytes, passage: int, at: int) -> tuple[int, int, int] | None:
        """Align a passage with the text of one band; None if it needs more edits than allowed."""
        want, width = self.texts[passage], 2 * (int(self.edits[passage]) + 1)
        begin, end = max(0, at - width), min(len(text), at + len(want) + 2 * width)
        if (same := text.find(want, begin, end)) >= 0:
            return same, same + len(want), 0
        if not _within(want, text[begin:end], int(self.edits[passage])):
            return None
        part = np.frombuffer(text, np.uint8, end - begin, begin)
        steps = np.arange(len(part) + 1)
        cost, origin = np.zeros(len(part) + 1, np.int64), steps.copy()
        for byte in want:
            swap = np.append(cost[0] + 1, np.minimum(cost[:-1] + (part != byte), cost[1:] + 1))
            came = np.append(origin[0], np.where(cost[:-1] + (part != byte) <= cost[1:] + 1, origin[:-1], origin[1:]))
            least = np.minimum.accumulate((swap - steps) * (len(steps) + 1) + steps)
            source = least % (len(steps) + 1)
            cost, origin = swap[source] + steps - source, came[source]
        stop = int(cost.argmin())
        return (begin + int(origin[stop]), begin + stop, int(cost[stop])) if cost[stop] <= self.edits[passage] else None


def indexes(benchmark: DataFrame):
    """The benchmark as indexes of bounded size; rows without text hold nothing to find."""
    rows = benchmark.select("item_id", text_bytes().alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES) or 1
    for i in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).distinct()
        yield Index([(r.item_id, bytes(r.text)) for r in part.collect()])


def find_leaks(docs: DataFrame, index: Index, carry=("doc_id",)) -> DataFrame:
    """The carried columns in `doc`, and `leaks`: the items found in the text, with place and edits.

    Case and kinds of white space make no difference.  An unedited excerpt of 79 bytes is surely
    found, and so is one with edits if it holds a passage of `EXCERPT` bytes within the budget.
    Items under `LEAST` bytes are found word for word.  NULL and empty texts have no leaks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("edits", pa.int64())]))

    def prepare():
        keys = [f.name for f in kind.value_type]
        return lambda texts: [pa.array([[dict(zip(keys, x)) for x in sent.value.leaks(t)] for t in texts], kind)]

    return map_texts(docs, prepare, "leaks array<struct<item_id: long, first: long, last: long, edits: long>>", carry)


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first, last, edits."""
    found = None
    for index in indexes(benchmark):
        rows = find_leaks(docs, index).select("doc.doc_id", F.inline("leaks"))
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    for index in indexes(benchmark):
        docs = find_leaks(docs, index, docs.columns).where(F.size("leaks") == 0).select("doc.*")
    return docs
