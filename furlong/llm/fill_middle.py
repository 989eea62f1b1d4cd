"""Fill-in-the-middle rewriting: a document's lines are cut in three parts, which change places.

A block of texts is one run of bytes.  Every part moves as a whole, so a difference array that is
filled only where parts begin gives, summed up, how far each byte moves, and one scatter writes all
outputs.  The markers in an output tell the sizes of its parts; from these the same sums give the
place of each byte of the text, and a gather restores it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from furlong.llm.batches import _blocks, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKERS = (b"<P>", b"<S>", b"<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
#: Bytes that are moved at once, so that memory besides the texts stays small.
WINDOW = 1 << 20


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each begins, with the end at last."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _places(begins: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of `size` bytes goes, window by window, if the part from begins[i] on moves by shifts[i]."""
    steps, carry = np.diff(shifts, prepend=0), 0
    for lo in range(0, size, WINDOW):
        hi = min(lo + WINDOW, size)
        a, b = np.searchsorted(begins, [lo, hi])
        moves = np.zeros(hi - lo, np.int64)
        np.add.at(moves, begins[a:b] - lo, steps[a:b])
        moves[0] += carry
        np.cumsum(moves, out=moves)
        carry = moves[-1]
        yield slice(lo, hi), moves + np.arange(lo, hi)


class Layout:
    """Where parts lie in a block of texts and in its outputs.  `sizes` has a row of prefix, middle and
    suffix bytes for each text; `form` its place in FORMS.  Plain texts are all prefix."""

    def __init__(self, sizes: np.ndarray, form: np.ndarray, markers: Sequence[bytes]) -> None:
        prefix, middle, suffix = sizes.T
        marks = np.array([len(m) for m in markers]) * (form > 0)[:, None]
        total = sizes.sum(axis=1) + marks.sum(axis=1)
        self.ends = np.cumsum(np.append(0, total))
        at, late = self.ends[:-1], form == 2
        to_prefix = at + marks[:, 0] + late * (marks[:, 1] + suffix)
        to_suffix = at + marks[:, 1] + ~late * (marks[:, 0] + prefix)
        self.to = np.stack([to_prefix, self.ends[1:] - middle, to_suffix], axis=1)
        self.begins = np.cumsum(np.append(0, sizes.reshape(-1)))[:-1]
        self.size, self.markers, self.moved = int(sizes.sum()), markers, form > 0

    def places(self) -> Iterator[tuple[slice, np.ndarray]]:
        return _places(self.begins, self.to.reshape(-1) - self.begins, self.size)

    def scatter(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(int(self.ends[-1]), np.uint8)
        for part, to in self.places():
            out[to] = text[part]
        for marker, at in zip(self.markers, self.to[self.moved][:, [0, 2, 1]].T):
            out[(at - len(marker))[:, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
        return out

    def gather(self, out: np.ndarray) -> np.ndarray:
        text = np.zeros(self.size, np.uint8)
        for part, to in self.places():
            text[part] = out[to]
        return text


def restore(outputs: Sequence[bytes], forms: Sequence[str], markers: Sequence[bytes] = MARKERS) -> list[bytes]:
    """The texts that these outputs were made from."""
    sizes, form = np.zeros((len(outputs), 3), np.int64), np.zeros(len(outputs), np.int64)
    for i, (out, name) in enumerate(zip(outputs, forms)):
        if name == PLAIN:
            sizes[i, 0] = len(out)
            continue
        form[i] = 1 + (name == SUFFIX_FIRST)
        first, second = (markers[0], markers[1]) if form[i] == 1 else (markers[1], markers[0])
        cut = out.index(second, len(first))
        last = out.index(markers[2], cut + len(second))
        a, b = cut - len(first), last - cut - len(second)
        sizes[i] = (a if form[i] == 1 else b), len(out) - last - len(markers[2]), (b if form[i] == 1 else a)
    data, ends = Layout(sizes, form, markers).gather(_joined(outputs)[0]).tobytes(), np.cumsum(np.append(0, sizes.sum(axis=1)))
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def rewrite(texts: Sequence[bytes], chance: np.ndarray, rate: int, suffix_first: int,
            markers: Sequence[bytes] = MARKERS) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Number of lines, form (place in FORMS), characters of prefix and middle, and output of each text."""
    data, ends = _joined(texts)
    begin, end = ends[:-1], ends[1:]
    breaks = np.flatnonzero(data == 10)
    first, last = np.searchsorted(breaks, begin), np.searchsorted(breaks, end)
    lines = last - first
    lines[end > begin] += data[end[end > begin] - 1] != 10

    def line_end(number: np.ndarray) -> np.ndarray:
        """Where a text's first lines end."""
        inside = (number > 0) & (number <= last - first)
        at = np.where(number > 0, end, begin)
        at[inside] = breaks[(first + number - 1)[inside]] + 1
        return at

    cuts = np.sort(chance[:, :2] % (lines + 1)[:, None], axis=1)
    clean = np.array([bool(t) and not any(m in t for m in markers) for t in texts], bool)
    form = np.where(clean & (chance[:, 2] % 100 < rate), 1 + (chance[:, 3] % 100 < suffix_first), 0)
    one, two = (np.where(form > 0, line_end(c), end) for c in cuts.T)
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    chars = np.diff([x - np.searchsorted(inner, x) for x in (begin, one, two)], axis=0).T
    layout = Layout(np.stack([one - begin, two - one, end - two], axis=1), form, markers)
    out = layout.scatter(data).tobytes()
    return lines, form, chars, [out[a:b] for a, b in zip(layout.ends, layout.ends[1:])]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   markers: Sequence[bytes] = MARKERS, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Cut every document at two line ends and write its parts in another order.

    Of the documents, `rate` percent are rewritten, and of these `suffix_first` percent as marked suffix,
    prefix and middle ("spm"), the others as prefix, suffix and middle ("psm"); cuts and forms depend on
    `seed` and doc_id.  Texts that are empty, NULL or hold a marker stay as they are ("plain").  Returns the
    carried columns in `doc`, n (lines), form, prefix_chars and middle_chars (NULL if plain), output, and
    restored: the text as rebuilt from output and form.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    rows = docs.select(doc, text_bytes().alias("text"), F.col("doc_id").cast("long").alias("id"))
    fields = "n long, form string, prefix_chars long, middle_chars long, output binary, restored binary"
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _blocks(pc.binary_length(batch.column(1)).to_pylist()):
                part = batch.slice(lo, hi - lo)
                chance = np.array([draws(i, seed) for i in part.column(2).to_pylist()], np.int64).reshape(-1, 4)
                lines, form, chars, out = rewrite(part.column(1).to_pylist(), chance, rate, suffix_first, markers)
                names = FORMS[form].tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lines), pa.array(names, pa.string()),
                     *(pa.array(c, pa.int64(), mask=form == 0) for c in chars.T),
                     pa.array(out, pa.binary()), pa.array(restore(out, names, markers), pa.binary())], schema.names)

    return rows.mapInArrow(run, schema)
