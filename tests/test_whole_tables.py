"""Spark jobs against the plain-Python statement of the rules, on whole test tables."""

from __future__ import annotations

import brute
import pytest

from cuelink.plans import jobs

FOLDERS = ["small", "odd"]


def _pandas(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_title_keys_match_plain_rules(spark, folder):
    got = jobs.title_key(spark, folder).toPandas()
    raw = _pandas(spark, folder, "usage_reports")
    want = [brute.title_key(brute.trim(brute.none(t))) for t in raw["input_title"]]
    assert sorted(map(str, got["my_lookup_key"].map(brute.none))) == sorted(map(str, want))


def test_stage_trace_matches_plain_rules(spark, folder):
    got = jobs.title_stage_trace(spark, folder).toPandas()
    for row in got.itertuples(index=False):
        assert tuple(row[1:]) == brute.stages(row.input_title), row.input_title


def test_best_match_matches_full_scan(spark, folder):
    got = jobs.best_match(spark, folder).toPandas()
    want = brute.best_match(
        _pandas(spark, folder, "usage_reports"),
        _pandas(spark, folder, "title_lookup"),
        _pandas(spark, folder, "song_codes"),
    )
    assert len(got) == len(want)
    for row in got.itertuples(index=False):
        sim, dist, code, _recv, title, dbt, dbw, key = want[row.unique_input_record_identifier]
        assert (
            brute.none(row.database_song_code), row.similarity, row.distance,
            brute.none(row.input_title), brute.none(row.my_lookup_key),
            brute.none(row.database_song_title), brute.none(row.database_song_writers),
        ) == (code, sim, dist, title, key, dbt, dbw), row.unique_input_record_identifier


def test_writer_scores_match_plain_rules(spark, folder):
    got = jobs.writer_score(spark, folder).toPandas()
    for row in got.itertuples(index=False):
        want = brute.writer_score(brute.none(row.input_writers), brute.none(row.database_song_writers))
        assert row.similarity == want


def test_catalog_tokens_match_plain_rules(spark, folder):
    got = jobs.tokenize_catalog_writers(spark, folder).toPandas()
    cat = brute.trimmed(_pandas(spark, folder, "song_codes"))
    want = {
        (code, t)
        for code, w in zip(cat["database_song_code"], cat["database_song_writers"])
        if brute.none(w) is not None
        for t in brute.tokens(w)
    }
    assert set(zip(got["database_song_code"], got["writer_token"])) == want
    assert len(got) == len(want)


def test_match_records_rows(spark, folder):
    report = jobs.match_records(spark, folder).toPandas()
    winners = jobs.best_match(spark, folder).toPandas()
    sample = brute.trimmed(_pandas(spark, folder, "matched_sample"))
    sample_ids = sample["unique_input_record_identifier"].value_counts().to_dict()
    expected_rows = sum(max(1, sample_ids.get(i, 0)) for i in winners["unique_input_record_identifier"])
    assert len(report) == expected_rows
    assert set(report["unique_input_record_identifier"]) == set(winners["unique_input_record_identifier"])


def test_title_distances_match_plain_rules(spark, folder):
    got = jobs.title_distance(spark, folder).toPandas()
    for row in got.itertuples(index=False):
        want = brute.levenshtein(brute.none(row.input_title), brute.none(row.database_song_title))
        assert row.distance == want, (row.input_title, row.database_song_title)


def test_salting_spreads_a_hot_key_and_changes_nothing(spark):
    from pyspark.sql import functions as F

    from cuelink.operators import skew

    # One key makes almost all pairs; NULL keys match nothing.
    left = spark.createDataFrame([("hot", i) for i in range(3000)] + [("cold", 1), (None, 2)], "k string, line int")
    right = spark.createDataFrame([("hot", i) for i in range(40)] + [("cold", 7), ("other", 8)], "key string, code int")
    counts = left.groupBy(F.col("k").alias("key")).agg(F.count(F.lit(1)).alias("report_rows"))
    codes = right.groupBy(F.col("key").alias("lookup_key")).agg(F.count(F.lit(1)).alias("lookup_codes"))
    hot = skew.hot_keys(counts, codes)
    assert [(r["_hot_key"], r["_salts"]) for r in hot.collect()] == [("hot", skew.PARTS)]
    for how in ("left", "inner"):
        joined = skew.salted_key_join(left, right, "k", "key", hot, ["line"], how=how)
        plain = left.join(right, left["k"] == right["key"], how)
        assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    spread = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(skew.PARTS)).alias("salt")).distinct().count()
    assert spread > skew.PARTS / 2


def test_no_pairs_no_hot_keys(spark):
    from cuelink.operators import skew

    lines = spark.createDataFrame([("a", 1)], "key string, report_rows bigint")
    codes = spark.createDataFrame([("b", 1)], "lookup_key string, lookup_codes bigint")
    assert skew.hot_keys(lines, codes).count() == 0


def test_title_distance_covers_every_candidate_song(spark, folder):
    got = jobs.title_distance(spark, folder).toPandas()
    pairs = brute.candidates(*(_pandas(spark, folder, n) for n in ("usage_reports", "title_lookup", "song_codes")))
    want = {(rid, c[2], c[4], c[5]) for rid, cands in pairs.items() for c in cands if c[2] is not None}
    have = [tuple(map(brute.none, r[:4])) for r in got.itertuples(index=False)]
    assert len(have) == len(want) and set(have) == want


def test_top_scored_candidates(spark, folder):
    got = jobs.keep_max_score(spark, folder).toPandas()
    pairs = brute.candidates(*(_pandas(spark, folder, n) for n in ("usage_reports", "title_lookup", "song_codes")))
    want = set()
    for rid, cands in pairs.items():
        top = max(c[0] for c in cands)
        want |= {(rid, c[4], c[7], c[2], c[5], c[6], top) for c in cands if c[0] == top}
    have = [tuple(map(brute.none, r)) for r in got.itertuples(index=False)]
    assert len(have) == len(want) and set(have) == want
