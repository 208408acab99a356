"""Streaming jobs: the final tables equal the batch definitions, across restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

import brute
import pandas as pd
import pytest
from compare import rows
from pyspark.sql import functions as F

from cuelink.plans import jobs
from cuelink.streaming import jobs as streams


def _raw(spark, folder):
    return spark.read.parquet(f"{folder}/usage_reports.parquet").toPandas()


def expected_daily(raw: pd.DataFrame) -> Counter:
    r = brute.trimmed(raw)
    out = Counter()
    for row in r.itertuples(index=False):
        if brute.none(row.played_at) is None:
            continue
        day = pd.Timestamp(row.played_at).normalize()
        if pd.Timestamp(row.received_at) < day + pd.Timedelta(days=4):
            key = (day.date(), brute.none(row.licensee))
            out[key + ("rows",)] += 1
            out[key + ("plays",)] += max(brute.none(row.play_count) or 0, 0)
    return out


def expected_sessions(raw: pd.DataFrame) -> set:
    out = set()
    gap = pd.Timedelta(minutes=30)
    for lic, g in raw.groupby("licensee", dropna=False):
        times = sorted(g["received_at"])
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= gap:
                out.add((brute.none(lic), start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((brute.none(lic), start, last + gap, n))
    return out


def _daily(df: pd.DataFrame) -> Counter:
    out = Counter()
    for r in df.itertuples(index=False):
        out[(r.day, brute.none(r.licensee), "rows")] += r.report_rows
        out[(r.day, brute.none(r.licensee), "plays")] += r.plays
    return +out


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_keyed_and_dedup_streams(spark, folder):
    raw = _raw(spark, folder)
    keyed = jobs.stream_keyed_reports(spark, folder).toPandas()
    want = Counter(
        (brute.trim(brute.none(i)), brute.title_key(brute.trim(brute.none(t))))
        for i, t in zip(raw["unique_input_record_identifier"], raw["input_title"])
    )
    assert Counter(zip(keyed["unique_input_record_identifier"].map(brute.none), keyed["my_lookup_key"].map(brute.none))) == want
    distinct = jobs.stream_dedup_reports(spark, folder).toPandas()
    assert rows(distinct) == rows(raw.drop_duplicates())


def test_match_stream_equals_batch(spark, folder):
    streamed = jobs.stream_match_reports(spark, folder).toPandas()
    batch = jobs.best_match(spark, folder).toPandas()
    assert rows(streamed) == rows(batch)


def test_daily_plays_and_sessions(spark, folder):
    raw = _raw(spark, folder)
    daily = jobs.stream_daily_plays(spark, folder).toPandas()
    assert _daily(daily) == +expected_daily(raw)
    sessions = jobs.stream_delivery_sessions(spark, folder).toPandas()
    got = {(brute.none(r.licensee), r.session_start, r.session_end, r.report_rows) for r in sessions.itertuples(index=False)}
    assert got == expected_sessions(raw)
    assert len(sessions) == len(got)


def _split_source(spark, folder, parts):
    """The report table cut into consecutive files, in order, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="run-stream-src-")
    df = spark.read.parquet(f"{folder}/usage_reports.parquet").withColumn("_i", F.col("_metadata.row_index"))
    n = df.count()
    bounds = [n * k // parts for k in range(parts + 1)]
    files = []
    for k in range(parts):
        part = df.where((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1])).orderBy("_i").drop("_i")
        files.append(part.coalesce(1))
    return src, files


def test_restarts_neither_lose_nor_repeat(spark, small):
    """Lines arrive in three deliveries; the jobs stop and restart between them."""
    src, parts = _split_source(spark, small, 3)
    work = {name: tempfile.mkdtemp(prefix=f"run-{name}-") for name in ("keyed", "dedup", "match", "daily", "sessions")}
    lookup, catalog = jobs.load(spark, small, "title_lookup"), jobs.load(spark, small, "song_codes")
    for part in parts:
        part.write.mode("append").parquet(src)
        keyed = streams.stream_keyed_reports(spark, src, work["keyed"])
        dedup = streams.stream_dedup_reports(spark, src, work["dedup"])
        match = streams.stream_match_reports(spark, src, lookup, catalog, work["match"])
        daily = streams.stream_daily_plays(spark, src, work["daily"])
        sessions = streams.stream_delivery_sessions(spark, src, work["sessions"])
        # Running again with nothing new changes nothing.
        assert streams.stream_keyed_reports(spark, src, work["keyed"]).count() == keyed.count()
    raw = _raw(spark, small)
    assert keyed.count() == len(raw)
    assert rows(dedup.toPandas()) == rows(raw.drop_duplicates())
    assert rows(match.toPandas()) == rows(jobs.best_match(spark, small).toPandas())
    assert _daily(daily.toPandas()) == +expected_daily(raw)
    got = {(brute.none(r.licensee), r.session_start, r.session_end, r.report_rows) for r in sessions.toPandas().itertuples(index=False)}
    assert got == expected_sessions(raw)


def test_shuffled_deliveries_with_restarts_lose_nothing(spark, odd):
    """Lines arrive in no order over five deliveries; late ones count as in one delivery."""
    src = tempfile.mkdtemp(prefix="run-stream-src-")
    work = {name: tempfile.mkdtemp(prefix=f"run-{name}-") for name in ("dedup", "daily", "sessions")}
    lines = spark.read.parquet(f"{odd}/usage_reports.parquet").withColumn("_i", F.col("_metadata.row_index"))
    for k in range(5):
        lines.where(F.pmod(F.xxhash64("_i"), F.lit(5)) == k).drop("_i").coalesce(1).write.mode("append").parquet(src)
        dedup = streams.stream_dedup_reports(spark, src, work["dedup"])
        daily = streams.stream_daily_plays(spark, src, work["daily"])
        sessions = streams.stream_delivery_sessions(spark, src, work["sessions"])
    raw = _raw(spark, odd)
    assert rows(dedup.toPandas()) == rows(raw.drop_duplicates())
    assert _daily(daily.toPandas()) == +expected_daily(raw)
    got = {(brute.none(r.licensee), r.session_start, r.session_end, r.report_rows) for r in sessions.toPandas().itertuples(index=False)}
    assert got == expected_sessions(raw)
    latest = raw["received_at"].max()
    last_closed = (latest.normalize() - pd.Timedelta(days=4)).date()
    closed = streams.closed_days(spark, work["daily"]).toPandas()
    assert _daily(closed) == +Counter({k: n for k, n in expected_daily(raw).items() if k[0] <= last_closed})
    done = streams.closed_sessions(spark, work["sessions"]).toPandas()
    assert set(done["session_start"]) == {s[1] for s in expected_sessions(raw) if s[2] <= latest}


def test_lines_exactly_half_an_hour_apart_are_two_sessions(spark):
    src, work = tempfile.mkdtemp(prefix="run-stream-src-"), tempfile.mkdtemp(prefix="run-sessions-")
    times = ["2025-03-01 10:29:59", "2025-03-01 10:59:59", "2025-03-01 11:29:58.999999"]  # made up for this test
    lines = spark.createDataFrame([(t,) for t in times], "t string")
    empty = spark.createDataFrame([], streams.schemas.USAGE_REPORTS)
    made = lines.select(F.lit("L").alias("licensee"), F.to_timestamp("t").alias("received_at"))
    empty.unionByName(made, allowMissingColumns=True).write.mode("append").parquet(src)
    found = streams.stream_delivery_sessions(spark, src, work).orderBy("session_start").toPandas()
    assert found["report_rows"].tolist() == [1, 2]
