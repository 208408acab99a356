"""Helpers shared by the text operators: bounded batches of whole texts and row keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuelink.session import checkpoint_root, shuffles_freed, work_dir

# The space and the control characters from tab to carriage return; the same
# set that bytes.split() separates at.
SPACES = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text, or one longer text.

    It bounds what a worker holds beside the batch itself; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def text_key() -> Column:
    """Tells apart texts of rows that carry the same doc_id; a null text is the empty text."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text) of every row: rows equal in the first two get equal results."""
    return docs.select("doc_id", text_key().alias("text_key"), "text")


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, row): the row as one struct, so that its columns cannot clash with added ones."""
    return docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the session's shared folder, read from there on.

    It takes less disk than a checkpoint, and joins know its size.
    """
    path = work_dir(df.sparkSession, "texts")
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (doc_id, text_key) that also matches null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def _bytes_of(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the 256 byte values inside the given inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


#: Bytes of words separated by white space, and of words of letters and digits
#: (every byte of a non-ASCII character counts as a letter).
NOT_SPACE = ~_bytes_of((0x20, 0x20), (0x09, 0x0D))
ALNUM = _bytes_of((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_STEP = 0x9E3779B97F4A7C15 | 5
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, kept between calls."""
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES * 2)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:size], _powers["down"][:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: list[bytes], word_bytes: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one more entry than texts).

    A word's hash is the sum of a random value per byte times a power of its
    place, taken from running sums over the joined texts.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    inside = word_bytes[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(values[joined] * up[: len(joined)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    first_byte = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, first_byte)


def window_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive units; one fewer than ``width`` at the end are missing."""
    n = len(units) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(_STEP)
        total += units[k : k + n]
    return mixed(total)


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of units between the given places, whatever their lengths."""
    up, down = _power_tables(len(units) + 1)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(mixed(units.astype(np.uint64) + np.uint64(1)) * up[: len(units)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
