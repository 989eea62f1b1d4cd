"""Token ids in binary files: patched frame-of-reference blocks with an index, and flat files.

A block file is a row of frames.  A frame holds whole documents in order: their ids and lengths,
then their token ids in blocks of `BLOCK`.  A block stores its minimum, the rest above it packed at
a width that fits most values, and the high bits of the few that don't fit as exceptions; the frame
lists each block's width and where it starts.  All numbers are little-endian.

Frames leave Spark as rows of its text writer, so a file appears only when its task succeeds, on
any file system; the line feed after each frame is part of the format.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from furlong.llm.batches import map_texts, text_bytes
from furlong.llm.piece_ids import PieceIds, gather

MAGIC = b"PFR1"
BLOCK = 256
#: Share of a block's values that its width must fit.
FITTING = 0.95
#: Ids of a frame, unless one document has more; frames of a file.
FRAME_IDS, FRAMES = 1 << 18, 64

HEAD = np.dtype([("magic", "S4"), ("docs", "<u4"), ("ids", "<u8"), ("packed", "<u8"), ("patches", "<u8")])
DOC = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("size", "<u8")])
INDEX = np.dtype([("low", "<u4"), ("width", "u1"), ("start", "<u8")])
PATCH = np.dtype([("at", "<u4"), ("high", "<u4")])


def pack_frame(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One frame with these documents' token ids."""
    flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype("<u4")
    blocks = -(-len(flat) // BLOCK)
    rows = np.append(flat, np.full(blocks * BLOCK - len(flat), flat[-1:], "<u4")).reshape(blocks, BLOCK)
    low = rows.min(axis=1, initial=np.iinfo("<u4").max)
    rest = (rows - low[:, None]).astype("<u4")
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    place = int(np.ceil(FITTING * BLOCK)) - 1
    width = np.partition(bits, place, axis=1)[:, place] if blocks else bits[:, 0]
    high = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype("<u4")
    at = np.flatnonzero(high)
    index = np.zeros(blocks, INDEX)
    size = width.astype(np.int64) * (BLOCK // 8)
    index["low"], index["width"], index["start"] = low, width, np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        cut = np.unpackbits(rest[own].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        to = index["start"][own].astype(np.int64)[:, None] + np.arange(w * (BLOCK // 8))
        packed[to] = np.packbits(cut.reshape(len(own), -1), axis=1, bitorder="little")
    patches = np.zeros(len(at), PATCH)
    patches["at"], patches["high"] = at, high.reshape(-1)[at]
    docs = np.zeros(len(ids), DOC)
    docs["doc_id"], docs["known"] = [d or 0 for d in doc_ids], [d is not None for d in doc_ids]
    docs["size"] = [len(x) for x in ids]
    head = np.array([(MAGIC, len(ids), len(flat), len(packed), len(patches))], HEAD)
    return b"".join(x.tobytes() for x in (head, docs, index, packed, patches))


def unpack_frames(data: bytes) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """The documents and token ids of each frame of a file's contents."""
    at = 0

    def take(kind: np.dtype, count: int) -> np.ndarray:
        nonlocal at
        at += kind.itemsize * count
        return np.frombuffer(data, kind, count, at - kind.itemsize * count)

    while at < len(data):
        head = take(HEAD, 1)[0]
        if head["magic"] != MAGIC:
            raise ValueError("not a token block file")
        docs, index = take(DOC, int(head["docs"])), take(INDEX, -(-int(head["ids"]) // BLOCK))
        packed, patches = take(np.dtype(np.uint8), int(head["packed"])), take(PATCH, int(head["patches"]))
        at += 1
        rows = np.zeros((len(index), BLOCK), "<u4")
        for w in np.unique(index["width"][index["width"] > 0]).tolist():
            own = np.flatnonzero(index["width"] == w)
            cut = packed[index["start"][own].astype(np.int64)[:, None] + np.arange(w * (BLOCK // 8))]
            wide = np.zeros((len(own) * BLOCK, 32), np.uint8)
            wide[:, :w] = np.unpackbits(cut, axis=1, bitorder="little").reshape(-1, w)
            rows[own] = np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
        spot = patches["at"].astype(np.int64)
        rows.reshape(-1)[spot] |= patches["high"] << index["width"][spot // BLOCK].astype("<u4")
        flat = (rows + index["low"][:, None]).reshape(-1)[:int(head["ids"])].astype("<u4")
        yield ([int(d) if k else None for d, k in zip(docs["doc_id"], docs["known"])],
               np.split(flat, np.cumsum(docs["size"].astype(np.int64))[:-1]) if len(docs) else [])


class Letters(dict):
    """What a tokenizer's model sees of each letter, for str.translate; ValueError if that is no one piece."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = piece
        return piece


class WordEncoder:
    """Encodes many words with a tokenizer whose pieces never span white space.

    Words of letters, with at most one punctuation mark behind, are pieces as they stand and go
    straight to the tokenizer's model.  The others are joined, with a control character as a
    word of its own to mark where each one's ids end; the rare words that hold it are encoded one by
    one.  Strings of special tokens in a text are ordinary text.
    """

    MARK = "\x01"

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark, = self._ids(self.MARK)
        self.endings = {"": [], **{m: self._ids(m).tolist() for m in ",.;:!?"}}
        self.letters = Letters(self.tokenizer)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(texts), 500):
            part = texts[i:i + 500]
            joined = f" {self.MARK} ".join(part)
            if joined.count(self.MARK) == len(part) - 1:
                found = self._ids(f"{joined} {self.MARK}")
                ends = found == self.mark
                ids.append(found[~ends])
                sizes.append(np.diff(np.flatnonzero(ends), prepend=-1) - 1)
            else:
                each = [self._ids(t) for t in part]
                ids += each
                sizes.append(np.array([len(x) for x in each]))
        return np.concatenate(ids), np.concatenate(sizes)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self.tokenizer.model.tokenize
        plain, ids, ends, others = np.zeros(len(words), bool), [], [0], []
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            body = text.rstrip(",.;:!?")
            try:
                if not body.isalpha() or len(text) - len(body) > 1 or not is_normalized("NFC", body):
                    raise ValueError
                ids += [t.id for t in tokenize(body.translate(self.letters))]
                ids += self.endings[text[len(body):]]
                plain[i] = True
                ends.append(len(ids))
            except ValueError:
                others.append(text)
        rest, rest_sizes = self._joined(others)
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[plain], starts[plain] = np.diff(ends), ends[:-1]
        sizes[~plain], starts[~plain] = rest_sizes, len(ids) + np.cumsum(rest_sizes) - rest_sizes
        return gather(np.concatenate([np.array(ids, np.uint32), rest]), starts, sizes), sizes


@lru_cache(maxsize=1)
def word_ids(definition: str) -> PieceIds:
    """Ids of words between ASCII white space; a worker keeps from task to task what it has encoded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(WordEncoder(definition))


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def encode_words(docs: DataFrame, definition: str, kind: str = "<u4") -> DataFrame:
    """Each document's `ids` as bytes of unsigned integers, in the order of the rows.

    `definition` is the JSON text of a tokenizer that ignores case and whose pieces never span white
    space.  NULL texts count as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        words = word_ids(sent.value)
        return lambda texts: [pa.array([x.astype(kind).tobytes() for x in words.of_texts(texts, split_words)], pa.binary())]

    return map_texts(docs, prepare, "ids binary").select("doc.doc_id", "ids")


def write_blocks(docs: DataFrame, definition: str, path: str, end: int | None = None) -> None:
    """Encode documents like `encode_words` and write them in the order of doc_id as block files in a new folder.

    `end` is an id to put after each document.  A task encodes and packs in one go, with one Python worker.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    last = np.array([] if end is None else [end], np.uint32)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frame() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_frame(docs, ids)], pa.binary())], ["value"])

        words, docs, ids, size = word_ids(sent.value), [], [], 0
        for b in batches:
            for doc, found in zip(b.column(0).to_pylist(), words.of_texts((t.as_py() for t in b.column(1)), split_words)):
                docs.append(doc)
                ids.append(np.append(found, last))
                size += len(ids[-1])
                if size >= FRAME_IDS:
                    yield frame()
                    docs, ids, size = [], [], 0
        if docs:
            yield frame()

    (docs.select("doc_id", text_bytes().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", FRAMES).option("lineSep", "\n").text(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of block files: file, place in it, doc_id and `ids` (binary)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0), b.column(1)):
                place = 0
                for docs, ids in unpack_frames(content.as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(docs), pa.string()), pa.array(range(place, place + len(docs)), pa.int64()),
                         pa.array(docs, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                        ["file", "place", "doc_id", "ids"])
                    place += len(docs)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(rows, "file string, place long, doc_id long, ids binary"))
