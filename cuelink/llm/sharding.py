"""Shards of near-equal bytes, cut from a k-d tree over the documents' metadata.

The tree starts with all rows.  Every node that still holds several shards is
split along its widest dimension, relative to that dimension's extent in the
whole table, at the weighted quantile that gives each side its share of the
bytes.  All nodes of a level are split together: their quantiles are narrowed
down by histograms, which Spark aggregates before the shuffle, so no node is
ever gathered or sorted in one task.

All steps are DataFrame functions; nothing runs in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuelink.llm.texts import stored

KEY_BITS = 62
BIN_BITS = 11
SLOT_ROWS = 50_000
DIMENSIONS = ("by_source", "by_lang", "by_size")


def metadata(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, one 62-bit key per dimension) of every document.

    Size is the UTF-8 bytes of the text (null: none) plus 16.  A key holds 30
    bits of the value, then 32 bits that order equal values by their text's
    CRC and then by row, so that a source with a third of all rows can be
    split at any share and copies still stay close.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long")
    crc = F.crc32(F.encode(text, "UTF-8"))
    tie = F.shiftleft(F.xxhash64(crc).bitwiseAND(F.lit(0xFFFF)), 16) + F.xxhash64("doc_id", crc).bitwiseAND(F.lit(0xFFFF))

    def key(value: Column) -> Column:
        return F.shiftleft(value.cast("long"), 32) + tie

    return docs.select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"),
        key(F.shiftrightunsigned(F.xxhash64("source"), 34)).alias("by_source"),
        key(F.shiftrightunsigned(F.xxhash64("lang"), 34)).alias("by_lang"),
        key(F.log2(size.cast("double")) * (1 << 24)).alias("by_size"),
    )


def _per_node(values: dict[int, int]) -> Column:
    """Each row's value by its node, null for other nodes; one literal map of at most one entry a shard."""
    return F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), F.col("node"))


def _chosen(dims: dict[int, str]) -> Column:
    """The row's key in the dimension that its node is split along."""
    index = _per_node({n: DIMENSIONS.index(d) for n, d in dims.items()})
    return F.get(F.array(*DIMENSIONS), index)


def _extents(rows: DataFrame) -> dict[int, dict[str, int]]:
    """Per node the range of each dimension."""
    found = rows.groupBy("node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
    return {r["node"]: r.asDict() for r in found}


def _weighted_quantiles(
    rows: DataFrame, shares: dict[int, float], dims: dict[int, str], tolerance: float
) -> dict[int, int]:
    """Per node the key below which its share of the bytes lies.

    Every pass counts the bytes in 2048 equal bins of each node's interval and
    goes on in the bin that holds the quantile, until that bin holds no more
    than ``tolerance`` bytes or a single key.
    """
    low, passed = dict.fromkeys(shares, 0), dict.fromkeys(shares, 0)
    wanted: dict[int, float] = {}
    cuts: dict[int, int] = {}
    bits = KEY_BITS
    while len(cuts) < len(shares):
        rest = [n for n in shares if n not in cuts]
        shift = max(0, bits - BIN_BITS)
        offset = _chosen({n: dims[n] for n in rest}) - _per_node({n: low[n] for n in rest}).cast("long")
        bins = (
            rows.select("node", "size", offset.alias("offset"))
            .where((F.col("offset") >= 0) & (F.shiftright("offset", bits) == 0))
            .groupBy("node", F.shiftright("offset", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
            .orderBy("node", "bin").collect()  # at most 2048 rows per node
        )
        for n in rest:
            inside = [(b, size) for node, b, size in bins if node == n]
            wanted.setdefault(n, shares[n] * sum(size for _, size in inside))
            for b, size in inside:
                if passed[n] + size >= wanted[n]:
                    break
                passed[n] += size
            if size <= tolerance or shift == 0:
                after = passed[n] + size - wanted[n] < wanted[n] - passed[n]
                cuts[n] = low[n] + ((b + after) << shift)
            low[n] += b << shift
        bits = shift
    return cuts


def kd_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard``, 0 to shards - 1, to the table of :func:`metadata`.

    A node is named by its first shard and holds a number of shards.  The
    shards' bytes differ by about the largest document and a hundredth of
    their size.
    """
    rows = rows.withColumn("node", F.lit(0))
    held = {0: shards}
    extents = _extents(rows)
    if not extents or shards == 1:
        return rows.withColumnRenamed("node", "shard")
    whole = extents[0]
    tolerance = rows.agg(F.sum("size")).first()[0] / shards / 1000
    while max(held.values()) > 1:
        open_nodes = {n: k for n, k in held.items() if k > 1 and n in extents}
        dims = {n: max(DIMENSIONS, key=lambda d: extents[n][d] / max(1, whole[d])) for n in open_nodes}
        cuts = _weighted_quantiles(rows, {n: (k // 2) / k for n, k in open_nodes.items()}, dims, tolerance)
        right = _chosen(dims) >= _per_node(cuts)
        step = _per_node({n: k // 2 for n, k in open_nodes.items()})
        rows = stored(rows.withColumn("node", F.col("node") + F.when(right, step).otherwise(0)))
        held = {m: j for n, k in held.items() for m, j in ((n, k // 2 or 1), (n + k // 2, k - k // 2))}
        extents = _extents(rows)
    return rows.withColumnRenamed("node", "shard")


def with_slots(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, gapless from 0 within each shard.

    A shard's rows are numbered in groups of about 50,000, so that no task
    gets a whole shard; each group starts where the ones before it end.
    """
    groups = 1 + rows.groupBy("shard").count().agg(F.max("count")).first()[0] // SLOT_ROWS if rows.take(1) else 1
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "group").count().select(
        "shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(starts, ["shard", "group"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1
    ).drop("group", "place", "start")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    Null texts, sources and languages are ordinary values; repeated rows each
    get a slot of their own; an empty table gives no rows.
    """
    placed = with_slots(kd_shards(stored(metadata(docs)), shards))
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
