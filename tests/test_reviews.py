"""Tied songs shown to reviewers, and the drift of licensees' titles from the index."""

from __future__ import annotations

from collections import defaultdict

import brute
import pytest

from cuelink.plans import jobs

ID = "unique_input_record_identifier"


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_tied_candidates_agree_with_winners_and_tie_counts(spark, folder):
    found = defaultdict(list)
    for r in jobs.tied_candidates(spark, folder).collect():
        found[r[ID]].append(r)
    tied = {r[ID]: r for r in jobs.ambiguous_matches(spark, folder).collect()}
    best = {r[ID]: r for r in jobs.best_match(spark, folder).collect()}
    assert tied and set(found) == set(tied)
    song = ("database_song_code", "database_song_title", "database_song_writers")
    for key, songs in found.items():
        assert len({tuple(r[c] for c in song) for r in songs}) == len(songs)
        assert len({r["database_song_code"] for r in songs}) == tied[key]["tied_codes"]
        assert {(r["similarity"], r["distance"]) for r in songs} == {(tied[key]["similarity"], tied[key]["distance"])}
        (chosen,) = [r for r in songs if r["chosen"]]
        assert all(chosen[c] == best[key][c] for c in song)


def test_key_drift_equals_a_plain_count(spark, folder):
    reports = jobs.load(spark, folder, "usage_reports").toPandas()
    known = {r.k for r in jobs.repair_lookup_codes(spark, folder).selectExpr("lookup_key AS k").collect()}
    want = defaultdict(lambda: [0, 0])
    for r in reports.itertuples(index=False):
        if brute.none(r.input_title) is not None:
            counts = want[(brute.none(r.licensee), r.received_at.date().replace(day=1))]
            counts[0] += 1
            counts[1] += brute.title_key(r.input_title) not in known
    got = {(r.licensee, r.month): r for r in jobs.licensee_key_drift(spark, folder).collect()}
    assert {k: [r.titled_rows, r.missed_rows] for k, r in got.items()} == dict(want)
    for (licensee, month), r in got.items():
        assert r.miss_rate == r.missed_rows / r.titled_rows
        earlier = [m for name, m in got if name == licensee and m < month]
        assert r.previous_miss_rate == (got[licensee, max(earlier)].miss_rate if earlier else None)
