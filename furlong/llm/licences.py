"""Licence notices in texts, by a suffix automaton of licence templates.

The automaton of all templates is followed word by word.  It gives, at every word, the longest run
of words ending there that occurs in some template.  Long runs that follow each other in text and
template are chained, and a template counts as found when the chain covers enough of it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.batches import map_texts

#: Phrases that name a licence wherever they stand, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or characteristic passages of common licence notices, with their labels.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "apache-2": """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0""",
    "unlicense": """This is free and unencumbered software released into the public domain""",
}

#: Characteristic passages of full licence texts.
BODIES = [
    ("gpl", """This General Public License applies to most of the Free Software Foundation's software and to any other
        program whose authors commit to using it"""),
    ("gpl", """We, the Free Software Foundation, use the GNU General Public License for most of our software; it applies
        also to any other work released this way by its authors"""),
    ("lgpl", """This license, the Lesser General Public License, applies to some specially designated software
        packages--typically libraries--of the Free Software Foundation and other authors who decide to use it"""),
    ("lgpl", """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3
        of the GNU General Public License, supplemented by the additional permissions listed below"""),
    ("agpl", """specifically designed to ensure cooperation with the community in the case of network server software"""),
    ("apache-2", """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by
        Sections 1 through 9 of this document"""),
    ("mpl-2", """"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in
        Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form"""),
]

#: Names of licences that count behind words such as "licensed under the".
NAMES = {
    "gpl": ["GNU General Public License", "GNU GPL", "GPL"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "apache-2": ["Apache 2.0", "Apache License 2.0", "Apache-2.0"],
    "mpl-2": ["Mozilla Public License 2.0", "Mozilla Public License version 2", "Mozilla Public License v 2", "MPL 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License"],
    "isc": ["ISC License"],
    "mit": ["MIT License"],
    "unlicense": ["Unlicense"],
}

#: Creative Commons licences by the words behind "Creative Commons Attribution" and behind "CC BY".
COMMONS = {
    "cc-by": (["1.0", "2.0", "2.5", "3.0", "4.0", "License", "International"], ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    "cc-by-sa": (["ShareAlike", "Share Alike"], ["SA"]),
    "cc-by-nd": (["NoDerivatives", "NoDerivs", "No Derivatives"], ["ND"]),
    "cc-by-nc": ([f"{nc} {x}" for nc in ("NonCommercial", "Non Commercial") for x in ("1.0", "2.0", "2.5", "3.0", "4.0", "License", "International")], []),
    "cc-by-nc-sa": ([f"{nc} {x}" for nc in ("NonCommercial", "Non Commercial") for x in ("ShareAlike", "Share Alike")], ["NC SA"]),
    "cc-by-nc-nd": ([f"{nc} {x}" for nc in ("NonCommercial", "Non Commercial") for x in ("NoDerivatives", "NoDerivs", "No Derivatives")], ["NC ND"]),
}

#: Short notices with their labels; they count where all their words stand together.
NOTICES = tuple(
    [(label, f"{verb} under {the}{name}") for label, names in NAMES.items() for name in names
     for verb in ("licensed", "released", "distributed", "published", "available") for the in ("", "the ", "the terms of the ")]
    + [(label, f"Creative Commons Attribution {x}") for label, (long, _) in COMMONS.items() for x in long]
    + [(label, f"CC BY {x}") for label, (_, short) in COMMONS.items() for x in short])

#: Words of a run that counts towards a template, and the share of a template that must be covered.
RUN, COVERED = 4, 0.6

#: Bytes to word bytes: A-Z lowered, digits, small letters and all above ASCII kept, the rest spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Automaton:
    """Generalised suffix automaton of word sequences, with the places where each state ends."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, above: int, word: int) -> int:
        """The state of exactly the longest string of `above` and then `word`."""
        target = self.next[above][word]
        if self.length[target] == self.length[above] + 1:
            return target
        copy = self._state(self.length[above] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while above >= 0 and self.next[above].get(word) == target:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, above = self._state(self.length[last] + 1, {}, 0), last
        while above >= 0 and word not in self.next[above]:
            self.next[above][word] = new
            above = self.link[above]
        if above >= 0:
            self.link[new] = self._split(above, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][word], length + 1) if word in self.next[state] else (0, 0)


Pairs = tuple[tuple[str, str], ...]


class Scanner:
    """Finds licence phrases and templates in texts."""

    def __init__(self, phrases: dict[str, str], templates: Pairs, notices: Pairs = ()) -> None:
        named = [(words_of(t.encode()), label) for t, label in phrases.items()]
        named += [(words_of(t.encode()), label) for label, t in (*notices, *templates)]
        self.labels, self.sizes, self.phrases = [x for _, x in named], [len(w) for w, _ in named], len(phrases)
        self.exact = len(phrases) + len(notices)
        self.numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for ws, _ in named for w in ws))}
        sequences = [[self.numbers[w] for w in ws] for ws, _ in named]
        self.automaton = Automaton(sequences)
        self.least = min([3, *self.sizes[:self.exact]])
        self.starts = np.zeros(1 << 20, bool)
        for s in sequences:
            self.starts[self._hashed(np.array(s, np.uint32))] = True
        self.named: list[list[int]] = [[] for _ in self.automaton.next]
        for number, s in enumerate(sequences[:self.exact]):
            state = length = 0
            for word in s:
                state, length = self.automaton.step(state, length, word)
            self.named[state].append(number)

    def _hashed(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each run of `least` word numbers."""
        n, total = max(0, len(ids) - self.least + 1), np.zeros(1, np.uint32)
        for i in range(self.least):
            total = total * np.uint32(0x9E3779B1) + ids[i:i + n]
        return (total * np.uint32(0x85EBCA77)) >> np.uint32(12)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str]], dict[str, float]]:
        """Number of words, phrases found (first word, label), and covered share of each template found."""
        words = words_of(text)
        ids = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint32, len(words))
        hits = np.flatnonzero(self.starts[self._hashed(ids)]) if len(ids) >= self.least else ids[:0]
        places: list[tuple[int, str]] = []
        notices: dict[str, float] = {}
        runs: list[tuple[int, int, int]] = []
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
            state = length = 0
            for at in range(int(part[0]), int(part[-1]) + self.least):
                before = state, length
                state, length = self.automaton.step(state, length, int(ids[at]))
                if length <= before[1] and before[1] >= RUN:
                    runs.append((at, *before))
                above = state
                while above > 0:
                    for p in self.named[above]:
                        if self.sizes[p] <= length and p < self.phrases:
                            places.append((at + 1 - self.sizes[p], self.labels[p]))
                        elif self.sizes[p] <= length:
                            notices[self.labels[p]] = 1.0
                    above = self.automaton.link[above]
            if length >= RUN:
                runs.append((at + 1, state, length))
        return len(words), places, self._chained(runs) | notices

    def _chained(self, runs: list[tuple[int, int, int]]) -> dict[str, float]:
        """Chain runs that go on in text and template, and keep templates covered well enough."""
        found: dict[str, float] = {}
        open_: dict[int, tuple[int, int, int]] = {}
        for end, state, length in runs:
            for template in {t for t, _ in self.automaton.ends[state] if t >= self.exact}:
                stop, upto, covered = open_.get(template, (0, 0, 0))
                if end - length > stop + self.sizes[template]:
                    upto = covered = 0
                last = min((e for t, e in self.automaton.ends[state] if t == template and e >= upto), default=None)
                if last is None:
                    last = min(e for t, e in self.automaton.ends[state] if t == template)
                    upto = covered = 0
                covered += min(length, last + 1 - upto)
                open_[template] = end, last + 1, covered
                share = covered / self.sizes[template]
                if share >= COVERED:
                    found[self.labels[template]] = max(share, found.get(self.labels[template], 0.0))
        return found


@lru_cache(maxsize=1)
def scanner(templates: Pairs, notices: Pairs) -> Scanner:
    return Scanner(PHRASES, templates, notices)


def scan_licences(docs: DataFrame, carry=("doc_id",), templates=(*TEMPLATES.items(), *BODIES), notices=NOTICES) -> DataFrame:
    """Licences of every whole text: the carried columns in `doc`, n_words, `phrases` (first word and
    label of each place) and `templates` (label and covered share).  NULL and empty texts have none.

    `templates` and `notices` are pairs of label and text: a template must be covered well enough, a
    notice stand in the text as it is."""
    known = tuple(map(tuple, templates)), tuple(map(tuple, notices))
    places = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    shares = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))

    def prepare():
        scan = scanner(*known).scan

        def apply(texts: list[bytes]) -> list[pa.Array]:
            found = [scan(t) for t in texts]
            return [pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"word": w, "label": x} for w, x in p] for _, p, _ in found], places),
                    pa.array([[{"label": x, "share": s} for x, s in t.items()] for *_, t in found], shares)]
        return apply

    return map_texts(docs, prepare, "n_words long, phrases array<struct<word: long, label: string>>, "
                                    "templates array<struct<label: string, share: double>>", carry)
