"""Versioned tables and the history of the match table."""

from __future__ import annotations

from datetime import date

import brute
import pytest
from pyspark.sql import functions as F

from cuelink.plans import jobs

ID = "unique_input_record_identifier"


def test_history_equals_a_full_match_for_every_month(spark, small, tmp_path):
    reports, lookup, catalog = (spark.read.parquet(f"{small}/{n}.parquet").toPandas() for n in ("usage_reports", "title_lookup", "song_codes"))
    last = reports["received_at"].max()
    months, at = [], reports["received_at"].min()
    while not months or str(months[-1]) <= str(last.date()):
        at = (at.replace(day=1) + brute.pd.Timedelta(days=32)).replace(day=1).normalize()
        months.append(at.date())
    want = {}
    for month in months:
        past = reports[reports["received_at"] < brute.pd.Timestamp(month)]
        for rid, w in brute.best_match(past, lookup, catalog).items():
            runs = want.setdefault(rid, [])
            if not runs or runs[-1][0] != w[2]:
                runs.append((w[2], month))
    rows = set()
    for rid, runs in want.items():
        ends: list[date | None] = [start for _, start in runs[1:]] + [None]
        rows |= {(rid, code, start, end) for (code, start), end in zip(runs, ends)}
    for _ in range(2):  # the second run finds all versions
        got = [tuple(r) for r in jobs.match_table_history(spark, small, str(tmp_path)).collect()]
        assert len(got) == len(rows) and set(got) == rows
