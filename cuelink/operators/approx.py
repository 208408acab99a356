"""Cheap summaries with stated error bounds, and similarity search without all pairs."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuelink.functions import text
from cuelink.operators.frames import materialize
from cuelink.sources.schemas import ID


def approx_distinct_keys_per_licensee(reports: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct title keys of each licensee, from a mergeable HyperLogLog sketch.

    The DataSketches HLL sketch keeps small sets as exact coupon lists and,
    with 2^14 buckets, has a relative standard error under 1% beyond them,
    so the estimate stays within 5% of the exact count.  Sketches merge
    across partitions, so each task ships one small sketch per licensee.
    Licensees whose keys are all NULL or empty still appear, with 0.
    """
    keyed = reports.select("licensee", text.title_key("input_title").alias("_k"))
    valid = F.when(F.col("_k") != "", F.col("_k"))
    sketches = keyed.groupBy("licensee").agg(F.hll_sketch_agg(valid, lg_k).alias("_s"))
    return sketches.select(
        "licensee", F.hll_sketch_estimate("_s").cast("long").alias("distinct_keys_estimate")
    )


def approx_distance_quantiles(matched_distances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of title distance from a quantile sketch.

    The sketch returns elements of the data whose rank is within n/accuracy
    of the requested rank.
    """
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return matched_distances.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_keys(reports: DataFrame, share: float = 0.01) -> DataFrame:
    """Title keys holding at least ``share`` of all report lines, in one pass.

    A frequent-items sketch of 10,000 counters per task finds the most common
    keys; sketches merge across tasks.  Its counts are off by far less than a
    quarter of ``share``, so reporting estimates from three quarters of
    ``share`` misses no heavy key and adds none with under half of it.
    """
    reported = int(2 / share)  # more keys than can reach three quarters of the share
    found = reports.select(text.title_key("input_title").alias("_k")).agg(
        F.expr(f"approx_top_k(_k, {reported}, 10000)").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    return found.select(F.explode("_top").alias("_t"), "_n").where(
        F.col("_t.item").isNotNull() & (F.col("_t.count") >= 0.75 * share * F.col("_n"))
    ).select(F.col("_t.item").alias("my_lookup_key"), F.col("_t.count").alias("rows_estimate"))


def sample_match_audit(
    matched: DataFrame,
    rate: float = 0.01,
    exact_below: int = 100_000,
    seed: int | None = None,
) -> DataFrame:
    """A random sample of about ``rate`` of each licensee's matched ids.

    ``matched`` holds one row per id with its licensee.  Every id gets a
    pseudo-random draw from a hash of the id and the seed.  Licensees below
    ``exact_below`` ids keep their ``max(1, ceil(rate * n))`` lowest draws
    (a bounded group per task); larger licensees keep the ids whose draw is
    under ``rate``, whose count is within a few per cent of ``rate * n``,
    so no licensee, however large, is ranked in one task.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    draw = (F.pmod(F.xxhash64(F.col(ID), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)).alias("_u")
    with_draw = matched.withColumn("_u", draw)
    sizes = matched.groupBy(F.col("licensee").alias("_lic")).agg(F.count(F.lit(1)).alias("_n"))
    joined = with_draw.join(sizes, with_draw["licensee"].eqNullSafe(sizes["_lic"]))
    small = joined.where(F.col("_n") < exact_below)
    large = joined.where(F.col("_n") >= exact_below)
    w = Window.partitionBy("licensee").orderBy("_u", ID)
    m = F.greatest(F.lit(1), F.ceil(F.col("_n") * rate))
    small_pick = small.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m).drop("_rn")
    large_pick = large.where(F.col("_u") < rate)
    return small_pick.unionByName(large_pick).drop("_u", "_lic", "_n")


def shingles(title, size: int = 3):
    """Distinct substrings of ``size`` characters; empty for shorter titles."""
    n = F.length(title)
    starts = F.sequence(F.lit(1), n - (size - 1))
    grams = F.transform(starts, lambda i: F.substring(title, i, F.lit(size)))
    return F.when(n >= size, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def set_bits(shingled: Column) -> list[Column]:
    """A set as 256 bits in four longs, each bit flipped by every member that falls on it."""
    def part(i: int) -> Column:
        def flip(bits: Column, member: Column) -> Column:
            place = F.pmod(F.xxhash64(member), F.lit(256))
            one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
            return F.when(F.floor(place / 64) == i, bits.bitwiseXOR(one)).otherwise(bits)

        return F.aggregate(shingled, F.lit(0).cast("long"), flip)

    return [part(i) for i in range(4)]


def approx_similar_catalog_titles(catalog: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of catalog songs whose upper-cased titles have shingle Jaccard >= ``threshold``.

    An exact similarity join by prefix filtering: shingles are ordered
    globally from rare to common.  Sets of ``m`` and ``n`` shingles with
    Jaccard >= t have ``c = ceil(t / (1 + t) * (m + n))`` in common, so they
    share one of the first ``m - c + 1`` and ``n - c + 1``.  Titles therefore
    meet by size, on few and rare shingles.  One shingle more or less changes
    at most one bit of a set's 256, which rules out most other pairs before
    any is stored; the rest are verified exactly.  Work runs on distinct
    titles; songs are attached at the end.
    """
    items = (
        catalog.where(F.col("database_song_title").isNotNull())
        .select("database_song_code", F.upper("database_song_title").alias("title"))
        .distinct()
    )
    titles = (
        items.select("title").distinct().withColumn("s", shingles(F.col("title")))
        .where(F.size("s") > 0)
    )
    exploded = titles.select("title", F.explode("s").alias("g"))
    freq = exploded.groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    ranked = exploded.join(freq, "g")
    ordered = ranked.groupBy("title").agg(
        F.array_sort(F.collect_list(F.struct("f", "g"))).alias("o")
    ).select("title", F.size("o").alias("n"), F.transform("o", lambda x: x["g"]).alias("o"))
    ordered = materialize(ordered.select("*", F.array(*set_bits(F.col("o"))).alias("bits")))
    n, slack = F.col("n"), 1e-9  # for rounding

    def prefixes(least: Column, most: Column, names: tuple[str, ...]) -> DataFrame:
        """Every title with the shingles on which it meets those of ``least`` to ``most`` shingles."""
        common = F.ceil((n + F.col("m")) * (threshold / (1 + threshold)) - slack).cast("int")
        sized = ordered.withColumn("m", F.explode(F.sequence(least.cast("int"), most.cast("int"))))
        return sized.select("title", "bits", "n", "m", F.explode(F.slice("o", 1, n - common + 1)).alias("g")).toDF(*names)

    longer = prefixes(F.ceil(n * threshold - slack), n, ("ta", "ba", "na", "nb", "g"))
    shorter = prefixes(n, F.floor(n / threshold + slack), ("tb", "bb", "nb", "na", "g"))
    differing = sum((F.bit_count(F.get("ba", F.lit(i)).bitwiseXOR(F.get("bb", F.lit(i)))) for i in range(4)), F.lit(0))
    cand = (
        # Size estimates leave out the prefixes, so Spark would broadcast too large a table.
        longer.join(shorter.hint("merge"), ["g", "na", "nb"])
        .where((F.col("na") > F.col("nb")) | (F.col("ta") < F.col("tb")))
        .where(differing * (1 + threshold) <= (F.col("na") + F.col("nb")) * (1 - threshold) + slack)
        .select("ta", "tb")
        .distinct()
    )
    sa = titles.select(F.col("title").alias("ta"), F.col("s").alias("sa"))
    sb = titles.select(F.col("title").alias("tb"), F.col("s").alias("sb"))
    verified = (
        cand.join(sa, "ta")
        .join(sb, "tb")
        .withColumn("i", F.size(F.array_intersect("sa", "sb")))
        .withColumn("u", F.size(F.array_union("sa", "sb")))
        .where(F.col("i") >= F.col("u") * threshold)
        .select("ta", "tb", (F.col("i") / F.col("u")).cast("double").alias("jaccard"))
    )
    ca = items.select(F.col("database_song_code").alias("c1"), F.col("title").alias("ta"))
    cb = items.select(F.col("database_song_code").alias("c2"), F.col("title").alias("tb"))
    songs = verified.join(ca, "ta").join(cb, "tb").where(F.col("c1") != F.col("c2"))
    first = F.col("c1") < F.col("c2")
    return songs.select(
        F.when(first, F.col("c1")).otherwise(F.col("c2")).alias("code_a"),
        F.when(first, F.col("ta")).otherwise(F.col("tb")).alias("title_a"),
        F.when(first, F.col("c2")).otherwise(F.col("c1")).alias("code_b"),
        F.when(first, F.col("tb")).otherwise(F.col("ta")).alias("title_b"),
        "jaccard",
    ).distinct()
