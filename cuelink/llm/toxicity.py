"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct runs of 3, 4 and 5 bytes of the lower-cased text,
hashed into 2^20 buckets.  Each is scaled by its naive Bayes log-count ratio,
the log of how much more often toxic than other documents hold it, and a
logistic regression weighs the scaled features.  It is fitted on at most
``max_rows`` labelled documents, chosen by a hash of their id; everything it
knows of a text comes from the text's own characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import raw_texts, text_slices

BUCKET_BITS = 20
GRAMS = (3, 4, 5)
MAX_ROWS = 24_000
FEATURES = 2_000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 0x20
_LOWER[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


def gram_buckets(joined: bytes) -> Iterator[np.ndarray]:
    """For each n-gram length the bucket of the n-gram at every position of the text."""
    letters = _LOWER[np.frombuffer(joined, np.uint8)]
    running = np.zeros(len(letters), np.uint32)
    for k in range(max(GRAMS)):
        if k >= len(letters):
            return
        running = running[: len(letters) - k] * np.uint32(0x01000193) + letters[k:] + np.uint32(1)
        if k + 1 in GRAMS:
            yield ((running ^ (running >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _presence_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    seen = np.zeros(2, np.int64)
    for batch in text_slices(batches):
        for text, toxic in zip(raw_texts(batch), batch.column("toxic").to_pylist()):
            grams = list(gram_buckets(b" " + text + b" "))
            if grams:
                counts[toxic, np.unique(np.concatenate(grams))] += 1
            seen[toxic] += 1
    buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(buckets, -1).astype(np.int32)), pa.array(np.append(counts[1, buckets], seen[1]).astype(np.int64)),
         pa.array(np.append(counts[0, buckets], seen[0]).astype(np.int64))], ["bucket", "toxic", "other"])


class ToxicityModel:
    """The weight of every chosen n-gram bucket, and a bias."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray) -> None:
        self.slot = np.full(1 << BUCKET_BITS, -1, np.int16)
        self.slot[buckets] = np.arange(len(buckets))
        self.ratios = ratios
        self.weights = np.zeros(len(buckets))
        self.bias = 0.0

    def features(self, text: bytes) -> np.ndarray:
        """The chosen features that the text holds, each once."""
        found = [s[s >= 0] for g in gram_buckets(b" " + text + b" ") for s in (self.slot[g],)]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int16)

    def score(self, text: bytes) -> float:
        """Between 0 and 1; an empty text gets the score of no features."""
        held = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + (self.weights * self.ratios)[held].sum(), -500, 500))))

    def fit(self, rows: list[np.ndarray], toxic: np.ndarray, penalty: float = 1e-4, steps: int = 1000) -> None:
        """Logistic regression on the scaled features by accelerated gradient descent."""
        if not rows or not len(self.weights):
            return
        held = np.concatenate(rows).astype(np.int64)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        values, n = self.ratios[held], len(rows)
        largest = max(1.0, float(np.bincount(row, values**2, minlength=n).max()))
        rate = 4.0 / largest
        ahead, ahead_bias = self.weights.copy(), self.bias
        for step in range(steps):
            margin = ahead_bias + np.bincount(row, ahead[held] * values, minlength=n)
            error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic
            slope = np.bincount(held, error[row] * values, minlength=len(ahead)) / n + penalty * ahead
            weights, bias = ahead - rate * slope, ahead_bias - rate * error.mean()
            pull = step / (step + 3)
            ahead, ahead_bias = weights + pull * (weights - self.weights), bias + pull * (bias - self.bias)
            self.weights, self.bias = weights, bias


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on up to ``max_rows`` labelled documents.

    Labels other than 0 and 1 and null ids are left out; of repeated labels
    of a document the higher counts.  Without any labelled document every
    text scores 0.5.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = sample.mapInArrow(_presence_counts, "bucket int, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    table = counts.toArrow()  # at most one row a bucket
    bucket, toxic, other = (table.column(c).to_numpy() for c in ("bucket", "toxic", "other"))
    total = bucket == -1
    n_toxic, n_other = int(toxic[total].sum()), int(other[total].sum())
    bucket, toxic, other = bucket[~total], toxic[~total], other[~total]
    ratios = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))
    certainty = np.abs(ratios) / np.sqrt(1 / (toxic + 1) + 1 / (other + 1))
    best = np.lexsort((bucket, -certainty))[:FEATURES]
    model = ToxicityModel(bucket[best], ratios[best])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            held = [model.features(t) for t in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.list_(pa.int16()))], ["toxic", "held"])

    rows = sample.mapInArrow(encode, "toxic int, held array<smallint>").toArrow()  # bounded by max_rows
    held = rows.column("held").to_pylist()
    model.fit([np.array(r, np.int16) for r in held], rows.column("toxic").to_numpy())
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; a null text is scored as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = pa.array([sent.value.score(t) for t in raw_texts(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id bigint, score double")
