"""The monthly usage statement, and what late and corrected lines change in closed months.

A statement totals the plays of the checked, current, linked report lines per
licensee, month of play and song.  It is an aggregate of one row per id, so
resent lines never count twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.operators.analytics import current_at, current_of, lines_with_match, utc_date
from cuelink.operators.frames import materialize
from cuelink.operators.quality import reject_reason

STATEMENT_KEY = ("licensee", "month", "database_song_code")
STATEMENT_SCHEMA = "licensee string, month date, database_song_code string, report_ids bigint, plays bigint"


def good_lines(reports: DataFrame) -> DataFrame:
    """The report lines that pass every check."""
    return reports.where(reject_reason(reports).isNull())


def rejected_lines(reports: DataFrame) -> DataFrame:
    """The other lines, each with its reject_reason."""
    return reports.withColumn("reject_reason", reject_reason(reports)).where(F.col("reject_reason").isNotNull())


def usage_statement(current: DataFrame) -> DataFrame:
    """Ids and plays per (licensee, month of play, song); ids without a song form rows with a NULL song.

    ``current`` has one checked line per id with its song.
    """
    month = F.trunc(utc_date("played_at"), "month").alias("month")
    return current.groupBy("licensee", month, "database_song_code").agg(
        F.count(F.lit(1)).alias("report_ids"), F.sum("play_count").cast("long").alias("plays")
    )


def monthly_statement(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The statement of all delivered report lines."""
    return usage_statement(current_of(lines_with_match(good_lines(reports), lookup, catalog)))


def statement_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose ids or plays differ between two statements; one that is missing counts as 0 and 0.

    Both statements are stacked and summed per key, which treats NULL songs
    like any other and needs no outer join.
    """
    none = F.lit(0).cast("long")
    before = old.select(*STATEMENT_KEY, F.col("report_ids").alias("old_ids"), none.alias("new_ids"),
                        F.col("plays").alias("old_plays"), none.alias("new_plays"))
    after = new.select(*STATEMENT_KEY, none.alias("old_ids"), F.col("report_ids").alias("new_ids"),
                       none.alias("old_plays"), F.col("plays").alias("new_plays"))
    figures = ("old_ids", "new_ids", "old_plays", "new_plays")
    both = before.unionByName(after).groupBy(*STATEMENT_KEY).agg(*[F.sum(c).alias(c) for c in figures])
    changed = (F.col("old_ids") != F.col("new_ids")) | (F.col("old_plays") != F.col("new_plays"))
    return both.where(changed).withColumn("plays_change", F.col("new_plays") - F.col("old_plays"))


def statement_adjustments(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, closing: datetime
) -> DataFrame:
    """What lines received from ``closing`` on changed in the months that had ended by then.

    Every line is linked once; the old statement is that of the lines received
    before ``closing``, the new one that of all lines.  Both choose their lines
    in one pass, and only the few columns they total are stored.
    """
    lines = lines_with_match(good_lines(reports), lookup, catalog)
    states = {"old": F.col("received_at") < F.lit(closing), "new": F.lit(True)}
    current = materialize(current_at(lines, states).select("state", "licensee", "played_at", "play_count", "database_song_code"))
    old, new = (usage_statement(current.where(F.col("state") == state)) for state in states)
    closed = F.add_months("month", 1) <= utc_date(F.lit(closing))
    return statement_changes(old.where(closed), new.where(closed))
