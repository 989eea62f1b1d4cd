"""Token ids of text pieces that recur: each distinct piece is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np

#: Characters or bytes of texts that are looked up together.
TOGETHER = 1 << 20


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices pool[start:start + size], one after another."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return pool[:0]
    return pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]


class PieceIds(dict):
    """Numbers distinct pieces and keeps their ids in one flat array.

    `encode` turns a list of pieces into their ids, joined, and the number of ids of each.  Beyond about `limit` bytes
    the table starts afresh, so that memory stays bounded; results don't depend on it.
    """

    #: Bytes of memory that a piece takes besides its own.
    EACH = 200

    def __init__(self, encode: Callable[[list], tuple[np.ndarray | list[int], np.ndarray | list[int]]],
                 limit: int = 96 << 20) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.bytes = 0
        self.new: list = []
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0
        self.sizes, self.starts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def __missing__(self, piece) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number

    def of_texts(self, texts: Iterable, split: Callable[[Any], list]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers.  Neighbouring texts are split and looked up together."""
        held, size = [], 0
        for text in texts:
            held.append(split(text))
            size += len(text)
            if size > TOGETHER:
                yield from self._of_pieces(held)
                held, size = [], 0
        yield from self._of_pieces(held)

    def _of_pieces(self, texts: list[list]) -> Iterator[np.ndarray]:
        if self.bytes > self.limit:
            self._reset()
        ends = np.cumsum([0, *map(len, texts)])
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
        if self.new:
            self._add()
        sizes = self.sizes[at]
        ids, cuts = gather(self.pool, self.starts[at], sizes), np.append(0, np.cumsum(sizes))[ends]
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    def _add(self) -> None:
        ids, sizes = map(np.asarray, self.encode(self.new))
        first = len(self) - len(self.new)
        self.bytes += self.EACH * len(self.new) + sum(map(len, self.new)) + 4 * len(ids)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        while len(self) > len(self.sizes):
            self.sizes, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.starts))
        self.pool[self.used:self.used + len(ids)] = ids
        self.sizes[first:len(self)] = sizes
        self.starts[first:len(self)] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.new = []
