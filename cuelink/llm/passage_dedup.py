"""Repeated passages of 50 words, found by backward search in an FM-index per shard.

A shard's words become numbers, and its Burrows-Wheeler transform is kept in a
wavelet matrix: one packed bit vector per binary digit, with counts every 64
bits.  All passages are searched at once from their last words backwards; each
word narrows the interval of suffixes that begin with what was read.  Passages
that end in the same interval are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuelink.llm.repeats import Passages, removed_flags, suffix_order, with_spans
from cuelink.llm.texts import NOT_SPACE, raw_texts, text_slices, word_hashes

LENGTH = 50


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, NOT_SPACE, fold_case=False)


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often one occurs before a position."""

    def __init__(self, symbols: np.ndarray, digits: int) -> None:
        self.digits = digits
        self.levels = []
        for digit in range(digits - 1, -1, -1):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.zeros((len(symbols) // 64 + 1) * 64, bool)
            packed[: len(symbols)] = ones
            words = np.packbits(packed, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before its position."""
        start = np.zeros(len(positions), np.int64)
        for digit, (words, before, zeros) in zip(range(self.digits - 1, -1, -1), self.levels):
            one = (symbols >> digit & 1).astype(bool)
            for at in (start, positions := positions.copy()):
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                at[:] = np.where(one, zeros + ones, at - ones)
        return positions - start


def equal_passages(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every start a number that only equal passages share: where their interval of suffixes begins."""
    names, symbols = np.unique(text, return_inverse=True)
    order, group, known = suffix_order(symbols, length, packed=1)
    n = len(symbols)
    # The empty suffix comes first; before the first word stands an end mark of its own.
    last = np.concatenate([[symbols[-1] + 1], np.where(order > 0, symbols[order - 1] + 1, 0)])
    index = WaveletMatrix(last, int(len(names)).bit_length())
    smaller = np.concatenate([[0, 1], 1 + np.cumsum(np.bincount(symbols, minlength=len(names)))])
    # Sorting has already told the intervals of the passages' last 32 words.
    ends = 1 + np.cumsum(np.bincount(group))
    low, high = np.concatenate([[1], ends[:-1]]), ends
    # Passages with one interval and one next word go on together; one that is
    # alone in its interval has no equal and needs no further search.
    found = n + 1 + np.arange(len(starts))
    live, state = np.arange(len(starts)), group[starts + length - known]
    for step in range(length - known - 1, -1, -1):
        more = high[state] - low[state] > 1
        live, state = live[more], state[more]
        pairs, state = np.unique(state * (len(names) + 1) + symbols[starts[live] + step], return_inverse=True)
        before, word = pairs // (len(names) + 1), pairs % (len(names) + 1) + 1
        low = smaller[word] + index.rank(word, low[before])
        high = smaller[word] + index.rank(word, high[before])
    found[live] = low[state]
    return found


PASSAGES = Passages(LENGTH, 10, _words, equal_passages, within_document=False)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) of every document.

    Every word under a 50-word passage that also starts in a document with a
    smaller doc_id is removed.  Null texts have no words; rows under one
    doc_id do not count as repeats of each other; ``kept`` is the remaining
    words, joined by one space.  Words are compared by 64-bit hashes.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, doc, lows, highs in zip(raw_texts(batch), *(batch.column(c).to_pylist() for c in ("doc_id", "lows", "highs"))):
                words = text.split()
                gone = removed_flags(len(words), lows, highs)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if lows else words)
                rows.append((doc, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return with_spans(docs, PASSAGES).mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
