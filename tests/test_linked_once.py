"""Jobs link every line once and send narrow rows through their shuffles."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cuelink.operators import approx, matching
from cuelink.plans import jobs
from cuelink.sources.schemas import USAGE_REPORTS

ID = "unique_input_record_identifier"
EARLY, LATE = (datetime(2025, month, 5, tzinfo=timezone.utc) for month in (9, 11))


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up lines: id 1 gets its song only from a later line; NULL and empty texts must stay apart.
    lines = [
        ("1", "Nothing", "Ann Lee", EARLY), ("1", "Blue Moon", "Ann Lee", LATE), ("2", "Blue Moon", None, EARLY),
        ("3", "Blue Moon", "", EARLY), ("4", None, "Ann Lee", EARLY), ("5", "", "Ann Lee", EARLY), (None, "Blue Moon", "x", EARLY),
    ]
    rows = [{ID: i, "input_title": t, "input_writers": w, "licensee": "L", "played_at": EARLY, "received_at": at, "play_count": 3}
            for i, t, w, at in lines]
    reports = spark.createDataFrame([tuple(r.get(f.name) for f in USAGE_REPORTS) for r in rows], USAGE_REPORTS)
    lookup = spark.createDataFrame(
        [("BLUEMOON", "7", "x"), ("BLUEMOON", "8", "x")], "lookup_key string, lookup_song_code string, lookup_writers string")
    catalog = spark.createDataFrame(
        [("7", "BLUE MOON", "LEE"), ("8", "BLUE MOONS", "LEE")],
        "database_song_code string, database_song_title string, database_song_writers string")
    return reports, lookup, catalog


@pytest.fixture
def links(monkeypatch):
    """How many lines each pass over the candidates was given."""
    found, whole = [], matching.scored_probes

    def counted(reports, lookup, catalog):
        found.append(reports.count())
        return whole(reports, lookup, catalog)

    monkeypatch.setattr(matching, "scored_probes", counted)
    return found


def test_lines_meet_their_candidates_without_their_texts(tables):
    lines, bests = tables[0].select(ID, "input_title", "input_writers"), matching.probe_bests(*tables)
    joined = matching.on_lines(lines, bests)
    join = joined._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    assert "input_title" not in join.left().output().toString()
    assert sorted((r[ID], r.input_title, r.input_writers) for r in joined.collect()) == sorted(
        (r[ID], r.input_title, r.input_writers) for r in lines.where(F.col(ID).isNotNull()).collect())


def test_report_lines_are_not_spread_before_their_titles_are_distinct(spark, small):
    reports = jobs.linkage_inputs(spark, small)[0]
    assert "Repartition" not in reports._jdf.queryExecution().optimizedPlan().toString()


def test_only_drawn_ids_are_sampled_with_all_columns(spark, small, monkeypatch):
    drawn, draw = [], approx.sample_match_audit
    monkeypatch.setattr(approx, "sample_match_audit", lambda matched: drawn.append(matched.columns) or draw(matched))
    picked = jobs.sample_match_audit(spark, small)
    assert drawn == [[ID, "licensee"]]
    assert picked.join(jobs.best_match(spark, small), [ID, "input_title", "database_song_code"], "left_anti").count() == 0


def test_winners_carry_no_writers(tables):
    assert "input_writers" not in matching.winners(*tables).columns
