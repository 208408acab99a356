"""The second linkage pass, the causes of wrong matches and the quality of the acceptance model."""

from __future__ import annotations

import random

import brute
import pytest

from cuelink.operators import learning
from cuelink.plans import jobs

ID = "unique_input_record_identifier"


def tables(spark, folder, *names):
    return [brute.trimmed(spark.read.parquet(f"{folder}/{n}.parquet").toPandas()) for n in names]


@pytest.mark.parametrize("name", ["small", "odd"])
def test_recovered_songs_equal_a_scan_of_the_catalog(spark, request, name):
    folder = request.getfixturevalue(name)
    reports, lookup, catalog = tables(spark, folder, "usage_reports", "title_lookup", "song_codes")
    best = brute.best_match(reports, lookup, catalog)
    missing = sorted(rid for rid, w in best.items() if w[2] is None)
    got = {r[ID]: tuple(r)[1:] for r in jobs.recover_unmatched_reports(spark, folder).collect()}
    assert set(got) <= set(missing)
    songs = {tuple(map(brute.none, r)) for r in catalog[["database_song_code", "database_song_title", "database_song_writers"]].itertuples(index=False)}
    songs = [(c, t, w, brute.title_key(t), [x for x in brute.tokens(w) if x]) for c, t, w in songs if t and w]
    # A scan of the catalog is slow: all recovered ids up to 60, and as many others.
    picked = set(random.Random(1).sample(missing, min(60, len(missing)))) | set(sorted(got)[:60])
    lines = reports[reports[ID].isin(picked)].drop_duplicates([ID, "input_title", "input_writers", "received_at"])
    want = {}
    for row in lines.itertuples(index=False):
        title, writers = brute.none(row.input_title), brute.none(row.input_writers)
        key, cleaned = brute.title_key(title), brute.clean_writers(writers)
        if not key or cleaned is None:
            continue
        for code, song, names, song_key, found in songs:
            if song_key and abs(len(song_key) - len(key)) <= 2 and any(t in cleaned for t in found):
                edits = brute.levenshtein(key, song_key)
                score = brute.writer_score(writers, names)
                if edits <= 2 and score >= 10000:
                    c = (score, brute.levenshtein(title, song), code, row.received_at, title, song, names, edits)
                    want[getattr(row, ID)] = min(want.get(getattr(row, ID), c), c, key=brute.order)
    assert want
    assert {k: v for k, v in got.items() if k in picked} == {
        k: (c[4], c[2], c[5], c[6], c[0], c[1], c[7]) for k, c in want.items()
    }


@pytest.mark.parametrize("name", ["medium", "odd"])
def test_causes_of_wrong_matches(spark, request, name):
    folder = request.getfixturevalue(name)
    reports, lookup, catalog, sample = tables(spark, folder, "usage_reports", "title_lookup", "song_codes", "matched_sample")
    pairs = brute.candidates(reports, lookup, catalog)

    def short(code):
        return brute.regex.sub(r"\A1?0*", "", code)

    codes = {short(c) for c in catalog["database_song_code"] if brute.none(c)}
    want = []
    for row in sample.to_dict("records"):
        rid, given = row[ID], brute.none(row["database_song_code"])
        if rid not in pairs or not given:
            continue
        best = min(pairs[rid], key=brute.order)
        if best[2] is not None and short(best[2]) == given:
            continue
        right = [c for c in pairs[rid] if c[2] is not None and short(c[2]) == given]
        level = [c for c in right if c[0] == best[0]]
        cause = (
            "not_in_catalog" if given not in codes else "not_a_candidate" if not right else "lower_writer_score" if not level
            else "greater_title_distance" if all(c[1] != best[1] for c in level) else "tie_break"
        )
        want.append((rid, best[4], given, best[2], cause))
    got = [tuple(map(brute.none, r)) for r in jobs.wrong_match_causes(spark, folder).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def plain_area(rows):
    right, wrong = ([p for label, p in rows if label == k] for k in (1, 0))
    return sum((r > w) + (r == w) / 2 for r in right for w in wrong) / (len(right) * len(wrong))


@pytest.mark.parametrize("name", ["small", "odd"])
def test_model_quality_equals_all_pairs_of_the_judged_rows(spark, request, name, tmp_path):
    row = jobs.match_acceptance_quality(spark, request.getfixturevalue(name), str(tmp_path)).first()
    judged = spark.read.parquet(f"{tmp_path}/judged").collect()
    assert row.judged_rows == len(judged) > 0 and row.right_rows == sum(r.label for r in judged)
    ids = [{r[ID] for r in judged if r.label == k} for k in (0, 1)]
    if min(map(len, ids)) < 2:
        assert row.auc is None
    else:
        assert row.auc == pytest.approx(plain_area([(r.label, r.probability) for r in judged]))


def test_area_counts_ties_half_and_needs_two_ids_of_each_label(spark, tmp_path):
    rng = random.Random(3)
    rows = [(str(i), rng.randint(0, 1), rng.choice([0.0, 0.5, 0.5004, 0.5005, 1.0])) for i in range(200)]
    df = spark.createDataFrame(rows, f"{ID} string, label int, probability double")
    got = learning.acceptance_quality(df, f"{tmp_path}/a").first()
    assert got.auc == pytest.approx(plain_area([r[1:] for r in rows]))
    one = spark.createDataFrame([("a", 1, 0.9), ("b", 1, 0.8), ("c", 0, 0.1), ("c", 0, 0.2)], df.schema)
    assert tuple(learning.acceptance_quality(one, f"{tmp_path}/b").first()) == (4, 2, None)
    assert tuple(learning.acceptance_quality(df.limit(0), f"{tmp_path}/c").first()) == (0, 0, None)
