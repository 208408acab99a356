"""The physical plans the linkage relies on."""

from __future__ import annotations

import random
import re

from cuelink.operators import approx
from cuelink.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_linkage_plan_stays_in_the_jvm(spark, small):
    plan = _plan(jobs.match_records(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # One global sort, at the end, for input order.
    assert plan.count("rangepartitioning") == 1


def test_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.best_match(spark, small))
    scan = [line for line in plan.splitlines() if "usage_reports.parquet" in line]
    assert scan
    for line in scan:
        assert "licensee" not in line and "play_count" not in line


def test_filters_reach_the_scan(spark, small):
    # Text columns are trimmed on load, so only filters on untouched columns
    # can be pushed into Parquet.
    plan = _plan(jobs.load_usage_reports(spark, small).where("play_count > 5"))
    assert "GreaterThan(play_count,5)" in plan


def test_winners_aggregate_before_the_shuffle(spark, small):
    plan = _plan(jobs.best_match(spark, small))
    assert "partial_min" in plan


def test_similar_titles_meet_by_size_and_none_is_missed(spark):
    # Made-up titles, many of them one word or letter apart.
    rng = random.Random(5)
    words = ["love", "night", "river", "moonlight", "dance", "of", "the", "summer"]
    titles = sorted({" ".join(rng.choices(words, k=rng.randint(1, 7))).upper() for _ in range(250)})
    titles += [t[:-1] + "X" for t in titles[::3]]
    catalog = spark.createDataFrame(
        [(f"C{i:04d}", t, None) for i, t in enumerate(titles)],
        "database_song_code string, database_song_title string, database_song_writers string")
    found = approx.approx_similar_catalog_titles(catalog)
    assert re.search(r"SortMergeJoin \[g#\d+, na#\d+, nb#\d+\]", _plan(found))
    sets = [{t[i : i + 3] for i in range(len(t) - 2)} for t in titles]
    want = {
        (f"C{i:04d}", f"C{j:04d}") for i, a in enumerate(sets) for j, b in enumerate(sets)
        if i < j and titles[i] != titles[j] and a | b and 5 * len(a & b) >= 4 * len(a | b)
    }
    got = [(r.code_a, r.code_b) for r in found.collect()]
    assert len(want) > 50 and len(got) == len(want) and set(got) == want
