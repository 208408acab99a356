"""What the linkage's aggregates send through a shuffle, and that narrower plans keep every result."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cuelink.operators import matching, quality
from cuelink.operators.frames import asc, desc, first_of, pick_first

ID = "unique_input_record_identifier"


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def linked(spark):
    # Made-up lines: id 1 reports the same writers under two keys that both lead to song 7.
    reports = spark.createDataFrame(
        [("1", "Blue Moon", "Ann Lee"), ("1", "Red Moon", "Ann Lee"), ("2", "Blue Moon", "Ann Lee"), ("2", "Blue Moon", None)],
        f"{ID} string, input_title string, input_writers string")
    lookup = spark.createDataFrame(
        [("BLUEMOON", "7", "x"), ("REDMOON", "7", "x"), ("BLUEMOON", "7", "y")],
        "lookup_key string, lookup_song_code string, lookup_writers string")
    catalog = spark.createDataFrame(
        [("7", "BLUE MOON", "LEE"), ("7", "BLUE MOON", "LEE")],
        "database_song_code string, database_song_title string, database_song_writers string")
    return reports, lookup, catalog


def test_kept_terms_of_the_order_are_sent_once(spark):
    df = spark.createDataFrame(
        [("a", 1, "x", "p"), ("a", 2, "y", "q"), ("a", 2, None, "r"), ("b", 1, None, None)], "k string, n int, t string, u string")
    best = pick_first(df, ["k"], [desc("n"), asc("t")], ["k", "n", "t", "u"])
    assert sorted(map(tuple, best.collect())) == [("a", 2, "y", "q"), ("b", 1, None, None)]
    least = re.search(r"min\((struct\(.*?\))\)", plan(df.groupBy("k").agg(first_of(df, [asc("t")], ["t", "u"]).alias("b"))))
    assert len(re.findall(r"\bt#\d+", least.group(1))) == 2  # the null flag and the value


def test_distances_are_distinct_without_a_pass_over_all_pairs(spark):
    reports, lookup, catalog = linked(spark)
    distances = matching.title_distances(reports, lookup, catalog)
    assert sorted((r[ID], r.input_title) for r in distances.collect()) == [("1", "Blue Moon"), ("1", "Red Moon"), ("2", "Blue Moon")]
    assert not plan(distances).lstrip().startswith("Aggregate")


def test_only_ids_with_several_keys_have_their_writer_scores_deduplicated(spark):
    reports, lookup, catalog = linked(spark)
    scores = matching.writer_scores(reports, lookup, catalog)
    found = sorted((r[ID], r.input_writers or "", r.similarity) for r in scores.collect())
    assert found == [("1", "Ann Lee", 10399), ("2", "", 0), ("2", "Ann Lee", 10399)]
    assert not plan(scores).lstrip().startswith("Aggregate")


def test_profile_counts_values_in_narrow_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.0), (" ", 1, -0.0), (None, None, 1.5), ("a", 2, None)], "s string, n int, d double")
    profile = quality.column_profile({"t": df, "none": df.where(F.lit(False))})
    assert sorted(tuple(r) for r in profile.collect()) == [
        ("none", "d", 0, 0, 0, 0, None), ("none", "n", 0, 0, 0, 0, None), ("none", "s", 0, 0, 0, 0, None),
        ("t", "d", 4, 1, 0, 2, None), ("t", "n", 4, 1, 0, 2, None), ("t", "s", 4, 1, 1, 2, 1),
    ]
    assert "Expand" not in plan(profile)
