"""Jobs built on the match, against brute-force versions over the whole small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
import pandas as pd
import pytest

from cuelink.plans import jobs

FOLDERS = ["small", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)

    def table(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()

    reports, lookup, catalog, sample = (table(n) for n in ("usage_reports", "title_lookup", "song_codes", "matched_sample"))
    cands = brute.candidates(reports, lookup, catalog)
    winners = {rid: min(c, key=brute.order) for rid, c in cands.items()}
    current = brute.current_lines(reports)
    current["code"] = current["unique_input_record_identifier"].map(lambda i: winners[i][2])
    current["similarity"] = current["unique_input_record_identifier"].map(lambda i: winners[i][0])
    return {
        "folder": folder, "reports": reports, "lookup": lookup, "catalog": catalog, "sample": sample,
        "cands": cands, "winners": winners, "current": current,
    }


def _plays(values):
    return int(sum(v for v in map(brute.none, values) if v is not None and v > 0))


def _by(df, key):
    return {tuple(r[k] for k in key) if isinstance(key, (list, tuple)) else r[key]: r for r in df.to_dict("records")}


def _sample_rows(case):
    s = brute.trimmed(case["sample"])
    out = defaultdict(list)
    for r in s.to_dict("records"):
        out[brute.none(r["unique_input_record_identifier"])].append(r)
    return out


def _short(code):
    return None if code is None else brute.regex.sub(r"^1?0*", "", code)


def test_gold_agreement_flags(spark, case):
    got = jobs.gold_agreement_flags(spark, case["folder"]).toPandas()
    samples = _sample_rows(case)
    want = Counter()
    for rid, w in case["winners"].items():
        for s in samples.get(rid) or [None]:
            given_key = None if s is None else brute.none(s["lookup_key"])
            given_code = None if s is None else brute.none(s["database_song_code"])
            short = _short(w[2])
            want[(rid, w[4], w[7], given_key, short, w[5], w[6],
                  "1" if w[7] is not None and w[7] == given_key else "",
                  "1" if short is not None and short == given_code else "")] += 1
    got_rows = Counter(tuple(brute.none(v) for v in r) for r in got.itertuples(index=False, name=None))
    assert got_rows == want


def test_gold_summary_and_disagreements(spark, case):
    flags = jobs.gold_agreement_flags(spark, case["folder"]).toPandas()
    sample_ids = set(_sample_rows(case))
    in_sample = flags[flags["unique_input_record_identifier"].isin(sample_ids)]
    summary = jobs.gold_accuracy_summary(spark, case["folder"]).toPandas().iloc[0]
    assert summary["sample_rows"] == len(in_sample)
    assert summary["key_agree"] == (in_sample["key_result"] == "1").sum()
    agree = 0
    for rid, rows_of_id in _sample_rows(case).items():
        if rid not in case["winners"]:
            continue
        for r in rows_of_id:
            given = brute.none(r["database_song_code"])
            agree += bool(given) and _short(case["winners"][rid][2]) == given
    assert summary["code_agree"] == agree
    if len(in_sample):
        assert math.isclose(summary["key_rate"], summary["key_agree"] / len(in_sample))
    dis = jobs.gold_disagreements(spark, case["folder"]).toPandas()
    assert len(dis) == ((in_sample["key_result"] == "") | (in_sample["code_result"] == "")).sum()


def test_unmatched_reports(spark, case):
    got = _by(jobs.unmatched_reports(spark, case["folder"]).toPandas(), "unique_input_record_identifier")
    r = brute.trimmed(case["reports"])
    r = r[r["unique_input_record_identifier"].map(brute.none).notna()]
    want = {}
    for rid, w in case["winners"].items():
        if w[2] is not None:
            continue
        lines = r[r["unique_input_record_identifier"] == rid]
        if lines["input_title"].map(brute.none).isna().all():
            reason = "no_key"
        elif all(c[2] is None and c[5] is None and c[6] is None for c in case["cands"][rid]) and not any(
            brute.repair_codes(brute.none(k)) in {brute.title_key(brute.none(t)) for t in lines["input_title"]}
            for k in brute.trimmed(case["lookup"])["lookup_key"]
        ):
            reason = "no_candidate"
        else:
            reason = "not_in_catalog"
        want[rid] = (w[7], reason, len(lines), _plays(lines["play_count"]))
    assert set(got) == set(want)
    for rid, (key, reason, n, plays) in want.items():
        g = got[rid]
        assert (brute.none(g["my_lookup_key"]), g["reason"], g["rows"], g["plays"]) == (key, reason, n, plays), rid


def test_matched_plays_and_quality(spark, case):
    cur = case["current"]
    matched = cur[cur["code"].notna()]
    got = _by(jobs.matched_plays_by_song(spark, case["folder"]).toPandas(), "database_song_code")
    assert set(got) == set(matched["code"])
    for code, g in matched.groupby("code"):
        assert (got[code]["report_ids"], got[code]["plays"], got[code]["licensees"]) == (
            len(g), _plays(g["play_count"]), g["licensee"].map(brute.none).dropna().nunique()
        )
    quality = _by(jobs.match_quality_by_licensee(spark, case["folder"]).toPandas(), "licensee")
    for lic, g in cur.groupby("licensee", dropna=False):
        q = quality[brute.none(lic)]
        assert (q["report_ids"], q["matched"], q["writer_hits"]) == (
            len(g), g["code"].notna().sum(), (g["similarity"] >= 10000).sum()
        )


def test_match_rate_by_month(spark, case):
    cur = case["current"]
    dated = cur[cur["played_at"].notna()].copy()
    dated["month"] = dated["played_at"].map(lambda t: pd.Timestamp(t).date().replace(day=1))
    got = _by(jobs.match_rate_by_month(spark, case["folder"]).toPandas(), "month")
    assert set(got) == set(dated["month"])
    for month, g in dated.groupby("month"):
        row = got[month]
        assert (row["report_ids"], row["matched"], row["writer_hits"]) == (
            len(g), g["code"].notna().sum(), (g["similarity"] >= 10000).sum()
        )
        assert math.isclose(row["match_rate"], g["code"].notna().sum() / len(g))


def test_plays_rollup(spark, case):
    got = jobs.plays_rollup(spark, case["folder"]).toPandas()
    cur = case["current"]
    base = cur[cur["code"].notna() & cur["played_at"].notna()].copy()
    base["month"] = base["played_at"].map(lambda t: pd.Timestamp(t).date().replace(day=1))
    want = Counter()
    for (code, month), g in base.groupby(["code", "month"]):
        want[(0, code, month, _plays(g["play_count"]), len(g))] += 1
    for code, g in base.groupby("code"):
        want[(1, code, None, _plays(g["play_count"]), len(g))] += 1
    want[(2, None, None, _plays(base["play_count"]), len(base))] += 1
    assert Counter(tuple(brute.none(v) for v in r) for r in got.itertuples(index=False, name=None)) == want


def test_top_songs_and_unidentified(spark, case):
    cur = case["current"]
    got = jobs.top_songs_per_licensee(spark, case["folder"]).toPandas()
    want = []
    for lic, g in cur[cur["code"].notna()].groupby("licensee", dropna=False):
        per = sorted(((-_plays(s["play_count"]), code) for code, s in g.groupby("code")))
        want += [(brute.none(lic), i + 1, code, -p) for i, (p, code) in enumerate(per[:5])]
    assert sorted(map(tuple, got.itertuples(index=False, name=None)), key=repr) == sorted(want, key=repr)
    un = cur[cur["code"].isna()].copy()
    un["key"] = un["input_title"].map(lambda t: brute.title_key(brute.none(t)))
    un = un[un["key"].notna() & (un["key"] != "")]
    per = sorted(((-_plays(g["play_count"]), -len(g), k) for k, g in un.groupby("key")))[:50]
    got = jobs.unidentified_titles_top(spark, case["folder"]).toPandas()
    assert [tuple(r) for r in got.sort_values("rank").itertuples(index=False, name=None)] == [
        (i + 1, k, -n, -p) for i, (p, n, k) in enumerate(per)
    ]


def test_writer_play_totals(spark, case):
    cat = brute.trimmed(case["catalog"])
    tokens = defaultdict(set)
    for code, w in zip(cat["database_song_code"], cat["database_song_writers"]):
        if brute.none(w) is not None:
            tokens[code].update(brute.tokens(w))
    agg = defaultdict(lambda: [0, 0, set()])
    for r in case["current"][case["current"]["code"].notna()].to_dict("records"):
        for t in tokens.get(r["code"], ()):
            a = agg[t]
            a[0] += _plays([r["play_count"]])
            a[1] += 1
            a[2].add(r["code"])
    got = _by(jobs.writer_play_totals(spark, case["folder"]).toPandas(), "writer_token")
    assert set(got) == set(agg)
    for t, (plays, ids, songs) in agg.items():
        assert (got[t]["plays"], got[t]["report_ids"], got[t]["songs"]) == (plays, ids, len(songs))


def test_ambiguous_and_margin(spark, case):
    amb = _by(jobs.ambiguous_matches(spark, case["folder"]).toPandas(), "unique_input_record_identifier")
    margin = _by(jobs.match_margin(spark, case["folder"]).toPandas(), "unique_input_record_identifier")
    for rid, cands in case["cands"].items():
        w = case["winners"][rid]
        tied = {c[2] for c in cands if c[0] == w[0] and c[1] == w[1] and c[2] is not None}
        if len(tied) >= 2:
            assert (amb[rid]["database_song_code"], amb[rid]["tied_codes"]) == (w[2], len(tied))
        else:
            assert rid not in amb
        if w[2] is None:
            assert rid not in margin
            continue
        others = [c for c in cands if c[2] is not None and c[2] != w[2]]
        m = margin[rid]
        if not others:
            assert brute.none(m["runner_up_code"]) is None and brute.none(m["similarity_gap"]) is None
        else:
            r = min(others, key=brute.order)
            assert (m["runner_up_code"], m["similarity_gap"], m["distance_gap"]) == (r[2], w[0] - r[0], r[1] - w[1])


def test_writer_match_explain(spark, case):
    got = jobs.writer_match_explain(spark, case["folder"]).toPandas()
    per_id = defaultdict(int)
    for r in got.itertuples(index=False):
        per_id[r.unique_input_record_identifier] += r.points
        assert r.hit == (r.points > 0)
    for rid, total in per_id.items():
        assert 99 + total == case["winners"][rid][0]


def test_approximate_summaries(spark, case):
    r = brute.trimmed(case["reports"])
    keys = r["input_title"].map(lambda t: brute.title_key(brute.none(t)))
    n = len(r)
    heavy = _by(jobs.approx_heavy_keys(spark, case["folder"]).toPandas(), "my_lookup_key")
    exact = Counter(k for k in keys if k is not None)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in heavy
        if c < 0.005 * n:
            assert k not in heavy
    for k, g in heavy.items():
        assert abs(g["rows_estimate"] - exact[k]) <= 0.005 * n
    distinct = _by(jobs.approx_distinct_keys_per_licensee(spark, case["folder"]).toPandas(), "licensee")
    r["key"] = keys
    for lic, g in r.groupby("licensee", dropna=False):
        true = g["key"].map(brute.none).dropna().loc[lambda s: s != ""].nunique()
        est = distinct[brute.none(lic)]["distinct_keys_estimate"]
        assert abs(est - true) <= 0.05 * true and (est == 0) == (true == 0)
    dist = sorted(w[1] for w in case["winners"].values() if w[2] is not None)
    q = jobs.approx_distance_quantiles(spark, case["folder"]).toPandas().iloc[0]
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        positions = [i + 1 for i, d in enumerate(dist) if d == q[col]]
        assert any(abs(pos - p * len(dist)) <= 0.01 * len(dist) + 1e-9 for pos in positions), col


def test_sample_audit_bounds(spark, case):
    got = jobs.sample_match_audit(spark, case["folder"]).toPandas()
    assert got["unique_input_record_identifier"].is_unique
    cur = case["current"]
    pop = cur[cur["code"].notna()]
    for lic, g in pop.groupby("licensee", dropna=False):
        k = (got["licensee"].map(brute.none) == brute.none(lic)).sum()
        n = len(g)
        assert math.floor(0.005 * n) <= k <= math.ceil(0.02 * n) and k >= 1
    assert set(got["unique_input_record_identifier"]) <= set(pop["unique_input_record_identifier"])


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_graph_components(spark, case):
    cat = brute.trimmed(case["catalog"])
    tokens = defaultdict(set)
    for code, w in zip(cat["database_song_code"], cat["database_song_writers"]):
        if brute.none(w) is not None:
            tokens[code].update(brute.tokens(w))
    nodes = {t for ts in tokens.values() for t in ts}
    edges = [(min(ts), t) for ts in tokens.values() for t in ts]
    want = _components(nodes, edges)
    got = jobs.writer_collaboration_components(spark, case["folder"]).toPandas()
    assert {r.writer_token: (r.component_id, r.component_size) for r in got.itertuples(index=False)} == want

    codes = {c for c in cat["database_song_code"] if brute.none(c) is not None}
    by_key = defaultdict(set)
    for k, c in zip(brute.trimmed(case["lookup"])["lookup_key"], brute.trimmed(case["lookup"])["database_song_code"]):
        if brute.none(k) is not None and c in codes:
            by_key[brute.repair_codes(k)].add(c)
    edges = [
        (a, b) for group in by_key.values() for a in group for b in group
        if a < b and tokens.get(a, set()) & tokens.get(b, set())
    ]
    comp = _components(codes, edges)
    want = {c: v for c, v in comp.items() if v[1] >= 2}
    got = jobs.catalog_duplicate_clusters(spark, case["folder"]).toPandas()
    assert {r.database_song_code: (r.cluster_id, r.cluster_size) for r in got.itertuples(index=False)} == want


def test_similar_titles_find_every_pair(spark, case):
    cat = brute.trimmed(case["catalog"])
    items = {(c, t.upper()) for c, t in zip(cat["database_song_code"], cat["database_song_title"])
             if brute.none(t) is not None and brute.none(c) is not None}
    sh = {t: {t[i:i + 3] for i in range(len(t) - 2)} for _, t in items}
    want = set()
    for ca, ta in items:
        for cb, tb in items:
            if ca < cb and ta != tb and sh[ta] and sh[tb]:
                j = len(sh[ta] & sh[tb]) / len(sh[ta] | sh[tb])
                if j >= 0.8:
                    want.add((ca, ta, cb, tb, round(j, 9)))
    got = jobs.approx_similar_catalog_titles(spark, case["folder"]).toPandas()
    got_set = {(r.code_a, r.title_a, r.code_b, r.title_b, round(r.jaccard, 9)) for r in got.itertuples(index=False)}
    assert got_set == want


def test_acceptance_model(spark, case):
    got = jobs.match_acceptance_model(spark, case["folder"]).toPandas()
    assert got["unique_input_record_identifier"].is_unique
    assert len(got) == len(case["winners"])
    prob = {}
    for r in got.itertuples(index=False):
        has_song = any(c[2] is not None for c in case["cands"][r.unique_input_record_identifier])
        p = brute.none(r.accept_probability)
        assert (p is not None) == has_song
        if p is not None:
            assert 0.0 <= p <= 1.0
        prob[r.unique_input_record_identifier] = p
    labels = defaultdict(list)
    for rid, rows in _sample_rows(case).items():
        if rid not in case["winners"]:
            continue
        for s in rows:
            given = brute.none(s["database_song_code"])
            if given:
                labels[_short(case["winners"][rid][2]) == given].append(prob[rid] or 0.0)
    if labels[True] and labels[False]:
        assert sum(labels[True]) / len(labels[True]) > sum(labels[False]) / len(labels[False])
    weights = jobs.learn_score_weights(spark, case["folder"]).toPandas()
    assert list(weights["feature"]) == ["hits", "hit_chars", "misses", "title_distance"]
