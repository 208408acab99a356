"""Repeated strings of 100 bytes, found on the Burrows-Wheeler transform of a shard.

Neighbouring suffixes of a shard share a common prefix.  Its length is found
breadth-first, by increasing value: two suffixes that begin with the same byte
share one byte more than what follows it, so every boundary of value v yields
those of value v + 1 by one backward extension.  The expansion stops at 100
bytes; suffixes without a boundary between them then share at least that much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuelink.llm.repeats import Passages, removed_flags, suffix_order, with_spans
from cuelink.llm.texts import raw_texts, text_slices

LENGTH = 100


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every start the number of its group: starts of one group begin the same ``length`` bytes."""
    order, _, _ = suffix_order(text, length, packed=7)
    n = len(text)
    place = np.zeros(n + 1, np.int64)  # rows count from 1; the end of the text is row 0
    place[order] = np.arange(1, n + 1)
    first = text[order]
    boundary = np.concatenate([[True], first[1:] != first[:-1]])  # common prefix of 0
    open_rows = np.flatnonzero(~boundary)
    # Where the suffixes stand that follow the first byte of each row and of the row before.
    here, before = place[order[open_rows] + 1], place[order[open_rows - 1] + 1]
    low, high = np.minimum(here, before), np.maximum(here, before)
    seen = np.zeros(n + 1, np.int32)
    for _ in range(length - 1):
        np.cumsum(boundary, out=seen[1:])
        found = seen[high] > seen[low]
        boundary[open_rows[found]] = True
        # Settled rows stay settled, so they are only dropped once they are many.
        if 8 * np.count_nonzero(found) > len(found):
            open_rows, low, high = open_rows[~found], low[~found], high[~found]
    return np.cumsum(boundary)[place[starts] - 1]


PASSAGES = Passages(LENGTH, 24, _bytes, equal_strings, within_document=True)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every document.

    Every byte under a 100-byte string that also starts earlier is removed:
    in a document with a smaller doc_id, or further up in the same one.  Null
    texts are empty; rows under one doc_id do not repeat each other's strings
    at equal places; ``kept`` is the remaining bytes.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, doc, lows, highs in zip(raw_texts(batch), *(batch.column(c).to_pylist() for c in ("doc_id", "lows", "highs"))):
                gone = removed_flags(len(text), lows, highs)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_spans(docs, PASSAGES).mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
