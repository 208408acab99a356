"""Benchmark passages in training documents, found through a positional inverted index.

Every task indexes its share of the documents: for each word the positions
where it stands.  The index is stored in the shared folder and searched with
blocks of benchmark windows (ten consecutive words of an item).  A window's
search starts from the positions of its rarest word, moved back by the word's
place in the window, and keeps those that the other words confirm, rarest
first.  With every word at its exact place the match is a phrase; with words
up to ``slop`` places off it is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import ALNUM, keyed, packed, raw_texts, same_row, stored, text_slices, word_hashes

WINDOW = 10
BLOCK = 100_000  # windows sent to the tasks at once, 8 MB
INDEX_SCHEMA = "doc_ids array<bigint>, text_keys array<bigint>, n_words array<int>, terms binary, counts binary, positions binary"
HIT_SCHEMA = "doc_id bigint, text_key bigint, first int, last int, item string, exact boolean"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per slice of documents: its words' hashes in order, how often each occurs, and where."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = word_hashes(raw_texts(batch), ALNUM, fold_case=True)
            positions = np.argsort(words, kind="stable").astype(np.int32)
            terms, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": batch.column("doc_id").to_pylist(), "text_keys": batch.column("text_key").to_pylist(),
                "n_words": np.diff(bounds).tolist(), "terms": terms.tobytes(),
                "counts": counts.astype(np.int32).tobytes(), "positions": positions.tobytes(),
            }], schema=pa.schema([
                ("doc_ids", pa.list_(pa.int64())), ("text_keys", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary()),
            ]))

    return keyed(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(index, INDEX_SCHEMA)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item, words): each run of ten words of an item, or all words of a shorter one."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = word_hashes(raw_texts(batch), ALNUM, fold_case=True)
            words = words.view(np.int64)
            items, runs = [], []
            for item, start, end in zip(batch.column("item").to_pylist(), bounds[:-1], bounds[1:]):
                for at in range(start, max(start + 1, end - WINDOW + 1)) if end > start else ():
                    items.append(item)
                    runs.append(words[at : min(at + WINDOW, end)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(runs, pa.list_(pa.int64()))], ["item", "words"]
            )

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return rows.mapInArrow(windows, "item string, words array<bigint>").distinct()


class _Windows:
    """A block of windows as arrays; shorter windows are padded."""

    def __init__(self, rows: list) -> None:
        self.items = np.array([r["item"] for r in rows], dtype=object)
        self.lengths = np.array([len(r["words"]) for r in rows])
        self.words = np.zeros((len(rows), WINDOW), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, : len(r["words"])] = np.array(r["words"], np.int64).view(np.uint64)


def _search(row: dict, block: _Windows, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, exact) of every match in one slice of documents."""
    terms, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32)
    positions = np.frombuffer(row["positions"], np.int32)
    none = np.zeros(0, np.int64)
    if not len(terms):
        return none, none, none.astype(bool)
    place = np.minimum(np.searchsorted(terms, block.words), len(terms) - 1)
    used = np.arange(WINDOW) < block.lengths[:, None]
    live = np.flatnonzero(((terms[place] == block.words) | ~used).all(axis=1))
    place, used = place[live], used[live]
    often = np.where(used, counts[place], np.iinfo(np.int32).max)
    by_rarity = np.argsort(often, axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    at = np.arange(len(live))
    # Postings of all words as one sorted list of (word, position).
    span = len(positions) + 4 * (WINDOW + slop)
    postings = np.repeat(np.arange(len(terms)), counts) * span + positions
    begin = np.cumsum(counts) - counts
    sizes = counts[place[at, rarest]]
    window = np.repeat(at, sizes)
    inner = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = positions[begin[place[window, rarest[window]]] + inner] - rarest[window]

    def confirmed(window: np.ndarray, start: np.ndarray, off: int) -> tuple[np.ndarray, np.ndarray]:
        for k in range(WINDOW):
            word = by_rarity[window, k]
            wanted = place[window, word] * span + start + word
            found = np.searchsorted(postings, wanted - off) < np.searchsorted(postings, wanted + off, "right")
            keep = (found | ~used[window, word]) & (start >= 0)
            window, start = window[keep], start[keep]
        return window, start

    window, start = confirmed(window, start, slop)
    exact_window, exact_start = confirmed(window, start, 0)
    exact = np.isin(window * span + start, exact_window * span + exact_start)
    bounds = np.cumsum([0, *row["n_words"]])
    last = start + block.lengths[live[window]] - 1
    inside = np.searchsorted(bounds, start, "right") == np.searchsorted(bounds, last, "right")
    return live[window[inside]], start[inside], exact[inside]


def find_passages(index: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, text_key, first, last, item, exact): runs of document words inside an item's windows.

    Words are counted from 0.  Benchmarks of any size are searched in blocks
    of 100,000 windows.
    """
    spark = index.sparkSession
    windows = iter(stored(item_windows(benchmark)).toLocalIterator())
    found = spark.createDataFrame([], HIT_SCHEMA)
    while rows := list(islice(windows, BLOCK)):
        sent = spark.sparkContext.broadcast(_Windows(rows))

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    yield _runs(row, sent.value, *_search(row, sent.value, slop))

        found = found.unionByName(index.mapInArrow(search, HIT_SCHEMA))
    return found


def _runs(row: dict, block: _Windows, window: np.ndarray, start: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
    """Overlapping matches of one item joined to runs."""
    bounds = np.cumsum([0, *row["n_words"]])
    out = []
    doc = np.searchsorted(bounds, start, "right") - 1
    for d, item, is_exact, first, last in sorted(
        zip(doc.tolist(), block.items[window], exact.tolist(), start.tolist(), (start + block.lengths[window]).tolist())
    ):
        first, last = first - int(bounds[d]), last - int(bounds[d])
        if out and out[-1][:3] == [d, item, is_exact] and first <= out[-1][4]:
            out[-1][4] = max(last, out[-1][4])
        else:
            out.append([d, item, is_exact, first, last])
    return pa.RecordBatch.from_arrays([
        pa.array([row["doc_ids"][r[0]] for r in out], pa.int64()), pa.array([row["text_keys"][r[0]] for r in out], pa.int64()),
        pa.array([r[3] for r in out], pa.int32()), pa.array([r[4] - 1 for r in out], pa.int32()),
        pa.array([r[1] for r in out], pa.string()), pa.array([r[2] for r in out], pa.bool_()),
    ], ["doc_id", "text_key", "first", "last", "item", "exact"])


def contamination(docs: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """Per document how many words lie in benchmark windows, and the items they come from.

    Null and empty texts have no words; items without words match nothing; a
    null item id counts as the empty string; repeated documents are reported
    once for each row.  ``n_near_items`` counts items matched by proximity.
    """
    index = stored(build_index(docs))
    sizes = index.select(F.explode(F.arrays_zip("doc_ids", "text_keys", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.text_keys").alias("text_key"), F.col("d.n_words").cast("long").alias("n_words")
    )
    hits = find_passages(index, benchmark, slop).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("first", "last")))).alias("runs"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.count_distinct("item").alias("n_near_items"),
    )
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last")),
        lambda acc, r: F.struct(
            (acc["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(acc["last"], r["first"] - 1))).alias("n"),
            F.greatest(acc["last"], r["last"]).alias("last"),
        ),
        lambda acc: acc["n"],
    )
    hits = hits.select("doc_id", "text_key", covered.alias("n_hit"), "items", "n_near_items")
    joined = sizes.join(hits, same_row(sizes, hits), "left")
    items = F.coalesce(hits["items"], F.array().cast("array<string>"))
    return joined.select(
        sizes["doc_id"], sizes["text_key"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        items.alias("items"), F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    index = build_index(docs)
    found = stored(find_passages(index, benchmark).select("doc_id", "text_key").distinct())
    rows = packed(docs)
    return rows.join(found, same_row(rows, found), "left_anti").select("row.*")
