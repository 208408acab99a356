"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document's set holds its distinct runs of five words.  200 MinHash values in
40 bands of 5 bring documents together; at a similarity of 0.75 all bands miss
with probability 0.00002.  The same values folded into a 512-bit parity map,
the odd sketch, estimate the similarity of two sets from the bits that differ.
At 0.75 about 83 differ, and 140 is five standard deviations more; pairs above
that are dropped, all others are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuelink.llm.linking import distance, linked_groups
from cuelink.llm.texts import (
    NOT_SPACE, keyed, mixed, packed, raw_texts, same_row, text_slices, window_hashes, word_hashes, written,
)

SHINGLE = 5
BANDS, ROWS = 40, 5
SKETCH_BITS = 512
MAX_DIFFERING_BITS = 140
SIMILARITY_PERCENT = 75


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct five-word runs as sorted hashes; a shorter text is one run of all its words."""
    words, bounds = word_hashes(texts, NOT_SPACE, fold_case=True)
    runs = window_hashes(words, SHINGLE)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(runs[start : end - SHINGLE + 1]))
        else:
            sets.append(window_hashes(words[start:end], end - start) if end > start else words[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The 200 MinHash values of every non-empty set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for k, (factor, offset) in enumerate(zip(factors, offsets)):
        out[:, k] = np.minimum.reduceat(joined * factor + offset, starts)
    return out


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """512-bit maps in which a bit is set if an odd number of MinHash values falls on it."""
    n, k = signatures.shape
    place = mixed(signatures.astype(np.uint64) * np.uint64(k) + np.arange(k, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    hits = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + place.astype(np.int64)).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, fingerprint, buckets); node identifies the set, null when empty."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(raw_texts(batch))
            full = [i for i, s in enumerate(sets) if len(s)]
            nodes: list = [None] * len(sets)
            prints: list = [None] * len(sets)
            buckets: list = [None] * len(sets)
            if full:
                values = _signatures([sets[i] for i in full])
                bands = np.zeros((len(full), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands + values[:, k::ROWS] + np.uint64(1))
                bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for i, sketch, band in zip(full, odd_sketches(values), bands):
                    nodes[i] = int(mixed(window_hashes(mixed(sets[i]), len(sets[i]))).view(np.int64)[0])
                    prints[i], buckets[i] = sketch, band
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(nodes, pa.int64()), pa.array(prints, pa.list_(pa.int64())), pa.array(buckets, pa.list_(pa.int64())),
            ], ["doc_id", "text_key", "n_shingles", "node", "fingerprint", "buckets"])

    return keyed(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sign, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, fingerprint array<bigint>, buckets array<bigint>"
    )


def _sets_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(node, shingles) for the rows (doc_id, text_key, node)."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(raw_texts(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = keyed(docs)
    found = texts.join(rows, same_row(texts, rows)).select("node", "text")
    return found.mapInArrow(encode, "node bigint, shingles array<bigint>")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component, component_id) of every document.

    component tells the groups apart, whatever their ids; component_id is the
    least doc_id reachable over links of similarity 0.75 or more.  Null, empty
    and blank texts have no set and no component and are linked with nothing;
    rows with equal sets form one group, also under one doc_id.
    """
    signed = written(signatures(docs))
    one = signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min_by(
            F.struct("doc_id", "text_key", "fingerprint", "buckets"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
        ).alias("r")
    )
    items = written(one.select("node", "r.*"))

    def verified(candidates: DataFrame) -> Callable[[DataFrame], DataFrame]:
        sets = written(_sets_of(docs, items.select("node", "doc_id", "text_key").join(candidates, "node")))

        def true_pairs(pairs: DataFrame) -> DataFrame:
            both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a").join(
                sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"
            ).select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("common"), (F.size("sa") + F.size("sb")).alias("total"))
            return both.where(100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("total") - F.col("common"))).select("a", "b").distinct()

        return true_pairs

    groups = linked_groups(items, lambda a, b: distance(a, b, SKETCH_BITS // 64) <= MAX_DIFFERING_BITS, verified)
    labelled = items.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(least, "component").select("node", "component", "component_id")
    return signed.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents, with all its columns: the one with the least doc_id.

    Null ids come last.  Of rows that share the least doc_id in a group, one
    stays.  Documents without a word are in no group and all stay.
    """
    leaders = similar_documents(docs).where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("r")
    ).select("r.doc_id", "r.text_key")
    rows = packed(docs)
    has_word = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = rows.where(has_word).join(leaders, same_row(rows, leaders), "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy(F.lit(1)))
    kept = kept.withColumn("copy", copy).where("copy = 1").select("row.*")
    return kept.unionByName(rows.where(~has_word).select("row.*"))
