"""Checks of the delivered tables and of the title index.

All of them are aggregations or joins that Spark runs in two phases
(partial aggregates before every shuffle), so a licensee, key or group of
copies holding a large share of the rows collapses on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuelink.functions import text
from cuelink.operators.blocking import lookup_pairs, repaired_lookup
from cuelink.operators.frames import asc, desc, materialize, pick_first, top_n
from cuelink.sources.schemas import ID, USAGE_REPORTS

REPORT_COLUMNS = tuple(f.name for f in USAGE_REPORTS.fields)

# Reasons a report line is set aside, in the order they are tested.
REJECT_REASONS = (
    "missing_id",
    "missing_title",
    "missing_played_at",
    "received_before_played",
    "bad_play_count",
)


def reject_reason(df: DataFrame) -> Column:
    """The first failed check of a loaded report line, NULL when it passes."""
    checks = (
        F.col(ID).isNull() | (F.col(ID) == ""),
        F.col("input_title").isNull() | (F.col("input_title") == ""),
        F.col("played_at").isNull(),
        F.col("received_at") < F.col("played_at"),
        F.col("play_count").isNull() | (F.col("play_count") < 0),
    )
    reason = F.lit(None).cast("string")
    for check, name in reversed(list(zip(checks, REJECT_REASONS))):
        reason = F.when(check, F.lit(name)).otherwise(reason)
    return reason


def validate_usage_reports(reports: DataFrame) -> DataFrame:
    """Every loaded report line with ``reject_reason`` (NULL for good lines)."""
    return reports.select(*REPORT_COLUMNS).withColumn("reject_reason", reject_reason(reports))


# The current line of an id: latest arrival, then the lowest values.
CURRENT_LINE_ORDER = (
    desc("received_at"),
    asc("input_title"),
    asc("input_writers"),
    asc("input_performers"),
    asc("licensee"),
    asc("played_at"),
    asc("play_count"),
)


def current_lines(reports: DataFrame) -> DataFrame:
    """One current line per non-NULL id: resent copies collapse, later corrections win."""
    keyed = reports.where(F.col(ID).isNotNull())
    return pick_first(keyed, [ID], CURRENT_LINE_ORDER, list(REPORT_COLUMNS)).select(*REPORT_COLUMNS)


def duplicate_report_lines(raw_reports: DataFrame) -> DataFrame:
    """Rows stored two or more times, identical in every column (NULLs equal)."""
    return (
        raw_reports.groupBy(*REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_report_ids(reports: DataFrame) -> DataFrame:
    """Ids sent in two or more versions, with their first and last arrival."""
    version_cols = ["input_title", "input_writers", "input_performers", "licensee", "played_at", "play_count"]
    per_version = (
        reports.where(F.col(ID).isNotNull())
        .groupBy(ID, *version_cols)
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    return (
        per_version.groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
        .where(F.col("versions") >= 2)
    )


# Characters counted as white space when a value is blank: Java's \s, every
# Unicode separator, the information separators and NEXT LINE.
_BLANK = r"^[\s\p{Z}\x1c-\x1f\x85]*$"


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Fill, blanks, distinct values and longest text of every column of every table.

    Every table becomes rows of (column, value), which are counted per
    distinct value first: a task holds one short row for each value it
    meets, and the other figures follow from the counts.
    """
    parts = []
    for table_name, df in tables.items():
        columns = df.schema.fields
        values = [F.struct(F.lit(i).alias("i"), _as_text(f).alias("v")) for i, f in enumerate(columns)]
        counted = df.select(F.inline(F.array(*values))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
        is_text = F.col("i").isin([i for i, f in enumerate(columns) if isinstance(f.dataType, T.StringType)])
        figures = counted.groupBy("i").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_text & F.col("v").rlike(_BLANK), F.col("n")).otherwise(0)).alias("blank_count"),
            F.count("v").alias("distinct_count"),
            F.max(F.when(is_text, F.length("v"))).alias("max_length"),
        )
        names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(columns)], "_i int, column_name string")
        # An empty table has its columns too, with zeros.
        parts.append(names.join(figures, names["_i"] == figures["i"], "left").select(
            F.lit(table_name).alias("table_name"), "column_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
            "max_length",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(field: T.StructField) -> Column:
    """The column's values as text that differs exactly where the values do."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)  # local times repeat when clocks go back
    elif isinstance(field.dataType, T.FractionalType):
        c = c + F.lit(0).cast(field.dataType)  # -0.0 equals 0.0
    return c.cast("string")


def orphan_lookup_codes(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Index entries whose code has no catalog row, with how often they are stored."""
    pairs = (
        repaired_lookup(lookup)
        .groupBy("lookup_key", "lookup_song_code")
        .agg(F.count(F.lit(1)).alias("lookup_rows"))
    )
    codes = catalog.select(F.col("database_song_code").alias("_code")).distinct()
    return pairs.join(codes, pairs["lookup_song_code"] == codes["_code"], "left_anti")


def catalog_codes_without_key(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog songs no index entry points to."""
    songs = catalog.groupBy("database_song_code").agg(
        F.min("database_song_title").alias("database_song_title"),
        F.count(F.lit(1)).alias("catalog_rows"),
    )
    codes = lookup.select(F.col("lookup_song_code").alias("_code")).distinct()
    return songs.join(codes, songs["database_song_code"] == codes["_code"], "left_anti")


def lookup_key_drift(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Index keys that differ from the key our rules make from the same code's title."""
    pairs = lookup_pairs(lookup)
    titles = materialize(
        catalog.where(F.col("database_song_title").isNotNull())
        .select("database_song_code", "database_song_title")
        .distinct()
        .withColumn("computed_key", text.title_key("database_song_title"))
    )
    joined = pairs.join(titles, pairs["lookup_song_code"] == titles["database_song_code"])
    return joined.where(F.col("computed_key") != F.col("lookup_key")).select(
        "lookup_song_code", "lookup_key", "database_song_title", "computed_key"
    )


def catalog_duplicate_codes(catalog: DataFrame) -> DataFrame:
    """Codes stored more than once, and whether their rows disagree."""
    per_row = catalog.groupBy("database_song_code", "database_song_title", "database_song_writers").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_row.groupBy("database_song_code")
        .agg(F.sum("n").cast("long").alias("catalog_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("catalog_rows") >= 2)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def title_key_collisions(catalog: DataFrame) -> DataFrame:
    """Title keys that two or more different catalog titles produce."""
    keyed = (
        catalog.where(F.col("database_song_title").isNotNull())
        .select("database_song_code", "database_song_title")
        .distinct()
        .withColumn("key", text.title_key("database_song_title"))
    )
    return (
        keyed.groupBy("key")
        .agg(
            F.countDistinct("database_song_title").alias("distinct_titles"),
            F.countDistinct("database_song_code").alias("codes"),
        )
        .where(F.col("distinct_titles") >= 2)
    )


def report_key_counts(reports: DataFrame, require_id: bool) -> DataFrame:
    """Report lines per title key (NULL keys dropped).

    Lines are first counted per distinct title, so the key rules run once
    per title rather than once per line, and the keyed titles are
    checkpointed: a filter on the key can then never be pushed back below
    the count, where it would run the rules on every line a second time.
    """
    rows = reports.where(F.col(ID).isNotNull()) if require_id else reports
    per_title = (
        rows.where(F.col("input_title").isNotNull())
        .groupBy("input_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = materialize(per_title.withColumn("key", text.title_key("input_title")))
    return keyed.groupBy("key").agg(F.sum("n").cast("long").alias("report_rows"))


def lookup_key_codes(lookup: DataFrame) -> DataFrame:
    """Distinct codes per repaired index key."""
    return lookup_pairs(lookup).groupBy("lookup_key").agg(F.count(F.lit(1)).alias("lookup_codes"))


def block_size_profile(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines, codes and candidate pairs of every blocking key that lines hit."""
    counts = report_key_counts(reports, require_id=True)
    codes = lookup_key_codes(lookup)
    joined = codes.join(counts, codes["lookup_key"] == counts["key"])
    return joined.select(
        "lookup_key",
        "report_rows",
        "lookup_codes",
        (F.col("report_rows") * F.col("lookup_codes")).alias("candidate_pairs"),
    )


def hot_keys_top(reports: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` blocking keys that make the most candidate pairs."""
    profile = block_size_profile(reports, lookup)
    ranked = top_n(profile, [F.col("candidate_pairs").desc(), F.col("lookup_key").asc()], n)
    return ranked.select("rank", "lookup_key", "report_rows", "lookup_codes", "candidate_pairs")


def _deletion_variants(key: Column) -> Column:
    """The key itself and every string made by deleting one of its characters."""
    n = F.length(key)
    deleted = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, n)),
    )
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.array(key), F.when(n > 0, deleted).otherwise(none)))


def near_miss_keys(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report keys that hit no index key, paired with index keys one edit away.

    Two strings are one edit apart only if they share a one-deletion variant
    (or one is a variant of the other), so both sides are expanded into at
    most 26 variants each and joined on equal variants; the join is checked
    with the exact edit distance.  This finds every pair without comparing
    all pairs.
    """
    report_keys = report_key_counts(reports, require_id=False).where(F.col("key") != "")
    index_keys = lookup_key_codes(lookup)
    misses = report_keys.join(index_keys, report_keys["key"] == index_keys["lookup_key"], "left_anti")
    left = misses.select("key", "report_rows", F.explode(_deletion_variants(F.col("key"))).alias("v"))
    right = index_keys.select("lookup_key", "lookup_codes", F.explode(_deletion_variants(F.col("lookup_key"))).alias("v"))
    # Size estimates leave out the variants, so Spark would broadcast too large a table.
    pairs = left.join(right.hint("merge"), "v").where(F.levenshtein("key", "lookup_key") == 1)
    return pairs.select(
        F.col("key").alias("report_key"), "lookup_key", "report_rows", "lookup_codes"
    ).distinct()
