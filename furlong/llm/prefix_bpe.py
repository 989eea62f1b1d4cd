"""Byte-level BPE encoding and decoding, by dynamic programming over prefixes.

The BPE encoding of every prefix of a piece ends in exactly one token.  That token is a suffix of
the prefix and stays unmerged beside the last token of what is before it; no other token of the
vocabulary does both.  Keeping the last token of each prefix makes encoding linear, an append exact
without looking back at the whole, and an edit a matter of the bytes around it.
"""

from __future__ import annotations

import os
from base64 import b64decode
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from furlong.llm.batches import map_texts
from furlong.llm.piece_ids import PieceIds, gather

#: How the vocabulary's text is split before merging; each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Pairs of tokens whose border is remembered.
BORDERS = 250_000


class Vocabulary:
    """Tokens by rank: a lower rank merges first, and single bytes have the lowest ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.singles = max(r for t, r in ranks.items() if len(t) == 1) + 1
        self.sizes = list(map(len, self.token))
        self.longest = max(self.sizes)
        self._finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), rank)
        self._finder.make_automaton()
        self._apart: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}

    def extend(self, text: bytes, last: list[int], size: int) -> None:
        """Add to the last tokens of a text's prefixes those that are missing, up to the prefix of `size` bytes.

        The finder tells all tokens that end at each byte; one of them stays apart from what is before it.
        """
        sizes, known, apart, next_size = self.sizes, self._apart.get, self.apart, len(last)
        for at, rank in self._finder.iter(text.decode("latin-1"), max(0, next_size - self.longest), size):
            if at + 1 == next_size:
                begin = next_size - sizes[rank]
                if not begin or known(last[begin] << 32 | rank) or apart(last[begin], rank):
                    last.append(rank)
                    next_size += 1
        if next_size <= size:
            raise ValueError("the vocabulary lacks a single byte of the text")

    def halves(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes a token."""
        if rank not in self._halves:
            text = self.token[rank]
            for cut in range(1, len(text)):
                a, b = self.ranks.get(text[:cut], rank), self.ranks.get(text[cut:], rank)
                if a < rank and b < rank and self.apart(a, b, rank):
                    self._halves[rank] = a, b
                    break
        return self._halves[rank]

    def apart(self, a: int, b: int, before: int | None = None) -> bool:
        """Whether two neighbours stay unmerged, or stay so until the merges of rank `before`.

        Going back in time, the younger of the tokens at the border is undone again and again.
        They stay apart unless what lies at the border at some time would have merged sooner.
        """
        key = a << 32 | b
        if before is None and key in self._apart:
            return self._apart[key]
        limit, result = len(self.token) if before is None else before, True
        while True:
            if self.ranks.get(self.token[a] + self.token[b], limit) < limit:
                result = False
                break
            if max(a, b) < self.singles:
                break
            if a > b:
                limit, a = a, self.halves(a)[1]
            else:
                limit, b = b + 1, self.halves(b)[0]
        if before is None:
            if len(self._apart) > BORDERS:
                self._apart.clear()
            self._apart[key] = result
        return result


class PrefixEncoding:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b"") -> None:
        self.vocabulary, self.text, self.last = vocabulary, b"", [-1]
        self.append(text)

    def append(self, more: bytes) -> None:
        self.text += more
        self.vocabulary.extend(self.text, self.last, len(self.text))

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put `new` in place of text[begin:end].  Once as many last tokens as the longest token
        has bytes agree with the old ones, the rest do too and are kept."""
        old, at, step = self.last, begin + len(new), self.vocabulary.longest
        self.text, self.last = self.text[:begin] + new + self.text[end:], old[:begin + 1]
        self.vocabulary.extend(self.text, self.last, at)
        while at < len(self.text):
            self.vocabulary.extend(self.text, self.last, min(at + step, len(self.text)))
            if self.last[at + 1:] == old[end + 1:end + 1 + step]:
                self.last += old[end + 1 + step:]
                break
            at, end = at + step, end + step

    def tokens(self) -> list[int]:
        at, found = len(self.text), []
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.token[self.last[at]])
        return found[::-1]


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.vocabulary, self.split = Vocabulary(ranks), regex.compile(split)
        self.pieces = PieceIds(self._encode_pieces)
        self.bytes = np.frombuffer(b"".join(self.vocabulary.token), np.uint8)
        self.sizes = np.array([len(t) for t in self.vocabulary.token])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.vocabulary.ranks.get(piece)
        return [whole] if whole is not None else PrefixEncoding(self.vocabulary, piece).tokens()

    def _encode_pieces(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        ids: list[int] = []
        ends = [0]
        for piece in pieces:
            ids += self.encode_piece(piece.encode())
            ends.append(len(ids))
        return ids, np.diff(ends)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return list(self.pieces.of_texts((t.decode("utf-8", "replace") for t in texts), self.split.findall))

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


@lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    """The codec of a rank file's contents; a worker keeps it from task to task."""
    return Codec({b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """Contents of a rank file, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, carry=("doc_id",)) -> DataFrame:
    """Encode every whole text and decode it again: the carried columns in `doc`, `ids`, and `decoded`, the
    bytes that the ids stand for.  NULL counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        c = codec(sent.value)

        def apply(texts: list[bytes]) -> list[pa.Array]:
            ids = c.encode(texts)
            flat = np.concatenate(ids).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat)),
                    pa.array([c.decode(x) for x in ids], pa.binary())]

        return apply

    return map_texts(docs, prepare, "ids array<int>, decoded binary", carry)
