"""License notices in texts, found with a suffix automaton of their words.

One automaton holds every run of words of all known notices and phrases.  A
text streams through it word by word; at each word the automaton knows the
longest run ending there that some notice also has (the matching statistics).
Runs of four words or more are chained along each notice, so that a notice is
still found with words changed, added or left out.  Short phrases, such as the
name of a license, are read off the same states.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuelink.llm.texts import ALNUM, raw_texts, text_slices, word_hashes

# Names of licenses: (label, phrase).
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Notices by which authors put a text or program under a license: (label, notice).
NOTICES = (
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied.",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)

MIN_RUN = 4  # words a run must share with a notice to count towards it
MAX_GAP = 12  # words that may lie between two runs of one notice, in the text and in the notice
MIN_SHARE = 0.75  # share of a notice's words that must be there

RESULT = (
    "n_words bigint, phrases array<struct<label: string, first_word: bigint>>, "
    "notices array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>"
)


class Run(NamedTuple):
    """Consecutive words that a text and a notice share."""

    first_word: int
    notice_word: int
    size: int


class SuffixAutomaton:
    """All word runs of several sequences.

    ``ends[state]`` holds every (sequence, place) at which the state's runs end.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.sequences = sequences
        self.arcs: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        # Whole sequences among the runs that end in a state, shorter ones included.
        self.whole: list[list[int]] = [[] for _ in self.size]
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            up = self.link[state]
            own = [n for n, place in self.ends[state]
                   if place + 1 == len(sequences[n]) and self.size[up] < place + 1 <= self.size[state]]
            self.whole[state] = own + self.whole[up]

    def _add(self, size: int, arcs: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.arcs.append(arcs)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word``, whose longest run is exactly one word longer than ``state``'s."""
        target = self.arcs[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        part = self._add(self.size[state] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: int) -> int:
        if word in self.arcs[state]:
            return self._split(state, word)
        new = self._add(self.size[state] + 1, {}, 0)
        while state >= 0 and word not in self.arcs[state]:
            self.arcs[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For every word the length of the longest known run that ends there, and its state."""
        state = size = 0
        for word in words:
            while state and word not in self.arcs[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.arcs[state]:
                state = self.arcs[state][word]
                size += 1
            yield size, state

    def runs_ending(self, state: int, size: int, follower: int | None, least: int) -> Iterator[tuple[int, Run]]:
        """Per sequence the runs that end at this word and do not go on with ``follower``; places count back from it."""
        seen: set[tuple[int, int]] = set()
        while size >= least:
            for number, place in self.ends[state] - seen:
                words = self.sequences[number]
                if place + 1 == len(words) or words[place + 1] != follower:
                    yield number, Run(1 - size, place + 1 - size, size)
            seen |= self.ends[state]
            state = self.link[state]
            size = self.size[state]


def chains(runs: Sequence[Run], notice_size: int, max_gap: int = MAX_GAP) -> list[tuple[int, int, int]]:
    """(first word, last word, words covered) of the best separate chains of one notice's runs.

    Runs follow each other in the text and in the notice, with at most
    ``max_gap`` words between them; words in which two runs overlap count once.
    """
    runs = sorted(runs)
    covered, before = [], []
    for i, run in enumerate(runs):
        best, previous = run.size, -1
        for k in range(i - 1, -1, -1):
            other = runs[k]
            if other.first_word + notice_size + max_gap < run.first_word:
                break
            text_gap = run.first_word - other.first_word - other.size
            notice_gap = run.notice_word - other.notice_word - other.size
            overlap = max(0, -text_gap, -notice_gap)
            if overlap < min(run.size, other.size) and max(text_gap, notice_gap) <= max_gap:
                if covered[k] + run.size - overlap > best:
                    best, previous = covered[k] + run.size - overlap, k
        covered.append(best)
        before.append(previous)
    used: set[int] = set()
    found = []
    for i in sorted(range(len(runs)), key=lambda i: (-covered[i], i)):
        path = [i]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        if used.isdisjoint(path):
            last = max(runs[k].first_word + runs[k].size for k in path) - 1
            found.append((runs[path[-1]].first_word, last, covered[i]))
        used.update(path)
    return sorted(found)


class Scanner:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in [*phrases, *notices]]
        self.phrases = len(phrases)
        texts = [text.encode() for _, text in [*phrases, *notices]]
        hashes, bounds = word_hashes(texts, ALNUM, fold_case=True)
        self.words, ids = np.unique(hashes, return_inverse=True)
        self.automaton = SuffixAutomaton([ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])])
        self.pairs = np.zeros((len(self.words) + 1, len(self.words) + 1), bool)
        for words in self.automaton.sequences:
            self.pairs[words[:-1], words[1:]] = True

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list, list]]:
        """(words, phrases found, notices found) of every text.

        Runs of two words or more can only lie where successive word pairs are
        known, so only those stretches go through the automaton.
        """
        hashes, bounds = word_hashes(texts, ALNUM, fold_case=True)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        ids = np.where(self.words[place] == hashes, place, len(self.words))
        known = np.zeros(len(ids) + 1, np.int8)
        if len(ids):
            known[1:-1] = self.pairs[ids[:-1], ids[1:]]
            known[bounds] = 0
        starts = np.flatnonzero(np.diff(known) == 1)
        ends = np.flatnonzero(np.diff(known) == -1) + 1
        stretches = defaultdict(list)
        for number, start, end in zip(np.searchsorted(bounds, starts, "right") - 1, starts, ends):
            stretches[int(number)].append((int(start), ids[start:end].tolist()))
        for number, (first, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            yield (end - first, *self._found(first, stretches.get(number, ())))

    def _found(self, first: int, stretches: Iterable[tuple[int, list[int]]]) -> tuple[list, list]:
        phrases, runs = [], defaultdict(list)
        automaton = self.automaton
        for start, words in stretches:
            for k, (size, state) in enumerate(automaton.statistics(words)):
                here = start - first + k
                for number in automaton.whole[state]:
                    length = len(automaton.sequences[number])
                    if number < self.phrases and length <= size:
                        phrases.append((self.labels[number], here - length + 1))
                if size >= MIN_RUN:
                    follower = words[k + 1] if k + 1 < len(words) else None
                    for number, run in automaton.runs_ending(state, size, follower, MIN_RUN):
                        if number >= self.phrases:
                            runs[number].append(run._replace(first_word=here + run.first_word))
        notices = []
        for number, found in runs.items():
            length = len(automaton.sequences[number])
            for start, end, covered in chains(found, length):
                if covered >= MIN_SHARE * length:
                    notices.append((self.labels[number], start, end, covered / length))
        return sorted(phrases, key=lambda p: (p[1], p[0])), sorted(notices, key=lambda n: (n[1], n[2], n[0]))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """(doc_id, n_words, phrases, notices) of every row of ``docs``.

    Words are runs of letters and digits, with A-Z lower-cased and every
    character outside ASCII a letter; places count words from 0.  ``phrases``
    has every place at which a phrase stands word for word, ``notices`` every
    stretch that covers three quarters of a notice or more, with that share.
    Null, empty and blank texts have no words and two empty lists.  Repeated
    rows and ids each get their own row; other columns are not read.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in text_slices(batches):
            sizes, names, found = zip(*scanner.scan(raw_texts(batch)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                _structs(names, ("label", "first_word"), (pa.string(), pa.int64())),
                _structs(found, ("label", "first_word", "last_word", "share"), (pa.string(), pa.int64(), pa.int64(), pa.float64())),
            ], ["doc_id", "n_words", "phrases", "notices"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {RESULT}")


def _structs(rows: Sequence[list[tuple]], names: Sequence[str], types: Sequence[pa.DataType]) -> pa.Array:
    kind = pa.list_(pa.struct(list(zip(names, types))))
    return pa.array([[dict(zip(names, item)) for item in row] for row in rows], kind)
