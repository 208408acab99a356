"""Jobs over a folder of delivered Parquet tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuelink.llm import (
    decontamination, hidden_markov, licenses, line_dedup, minhash_dedup, passage_dedup, quality_rules, segmentation,
    sharding, substring_dedup, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep decision of every document under cutoffs learned from the quality labels."""
    verdicts = quality_rules.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.RULES,
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in ten-word windows of benchmark items."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), slop=2)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of similar documents; the one with the least id is kept."""
    return minhash_dedup.similar_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model file at ``path``; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def segment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.sample_segmentations(table(spark, folder, "documents"), piece_model(), k=2)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat, or nearly repeat, an earlier one."""
    found = line_dedup.without_repeated_lines(table(spark, folder, "documents"))
    return found.select("row.doc_id", "text", "n_lines", "n_removed")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 50-word passages of earlier documents, and what is left."""
    return passage_dedup.without_repeated_passages(table(spark, folder, "documents")).drop("kept")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in 100-byte strings that start earlier, and what is left."""
    return substring_dedup.without_repeated_strings(table(spark, folder, "documents")).drop("kept")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return hidden_markov.score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which license names and notices every document holds; score is the share of the most complete one."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    places, named, noticed = F.col("phrases.first_word"), F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
