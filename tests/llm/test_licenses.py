"""License scans against plain searches. The texts are made up for the tests, around real license notices."""

from __future__ import annotations

import random
import re

import pytest

from cuelink.llm import jobs, licenses

MIT = licenses.NOTICES[1][1]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    texts = [
        None, "", " \n", "MIT License, mit-license; the É mit\x85license", "General Public License " * 400,
        "a b c " + MIT + " d", MIT.replace("free of charge", "gratis").replace("merge, publish, distribute,", "Merge"),
        MIT[: len(MIT) // 2], "Released under the\nMIT License.", "apache licenses license apache", "x" * 100_000,
        " ".join(random.Random(4).choices(words(MIT), k=4000)), "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
    ]
    out = list(enumerate(texts))
    return out + [out[3], out[3], (5, "mit license"), (None, "apache license")]


def run(spark, rows):
    return spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id bigint, text string, label string, n_words int")


def test_phrases_stand_where_a_plain_search_finds_them(spark, rows):
    want = []
    for doc, text in rows:
        found = words(text)
        places = [
            (i, label) for i in range(len(found)) for label, phrase in licenses.PHRASES
            if found[i : i + len(phrase.split())] == phrase.split()
        ]
        want.append((doc, len(found), places))
    got = [(r.doc_id, r.n_words, [(p.first_word, p.label) for p in r.phrases]) for r in licenses.scan_licenses(run(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_notices_are_found_whole_changed_but_not_in_part(spark, rows):
    found = {r.doc_id: [(n.label, n.first_word, n.last_word) for n in r.notices] for r in licenses.scan_licenses(run(spark, rows[:14])).collect()}
    assert found[5] == [("mit", 3, 2 + len(words(MIT)))]
    assert found[6] == [("mit", 0, len(words(rows[6][1])) - 1)]
    assert found[7] == [] and found[11] == [] and found[0] == []
    assert found[8] == [("mit", 0, 4)]
    assert ("cc-by-nc", 0, 6) in found[12] and ("cc-by", 0, 5) in found[13]


def test_automaton_gives_the_longest_shared_run_at_every_word():
    rng = random.Random(3)
    for _ in range(200):
        known = [[rng.randint(0, 2) for _ in range(rng.randint(1, 9))] for _ in range(3)]
        text = [rng.randint(0, 3) for _ in range(25)]
        runs = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i, len(s) + 1)}
        automaton = licenses.SuffixAutomaton(known)
        for i, (size, state) in enumerate(automaton.statistics(text), 1):
            assert size == max(k for k in range(i + 1) if tuple(text[i - k : i]) in runs)
            whole = {n for n in automaton.whole[state] if len(known[n]) <= size}
            assert whole == {n for n, s in enumerate(known) if s == text[max(0, i - len(s)) : i]}


def test_chains_join_runs_in_order_and_count_overlaps_once():
    run = licenses.Run
    assert licenses.chains([run(0, 0, 5), run(7, 6, 5), run(60, 11, 4)], 15) == [(0, 11, 10), (60, 63, 4)]
    assert licenses.chains([run(0, 0, 6), run(4, 5, 6)], 15) == [(0, 9, 10)]
    assert licenses.chains([run(0, 6, 4), run(5, 0, 4)], 15) == [(0, 3, 4), (5, 8, 4)]


def test_labels_and_score_of_a_folder(spark, rows, tmp_path):
    run(spark, rows[:14]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.find_licenses(spark, str(tmp_path)).collect()}
    assert (got[3].n_base, got[3].first_word, got[3].last_word, got[3].base_labels, got[3].score) == (2, 0, 2, "mit", 1.0)
    assert (got[0].n_base, got[0].first_word, got[0].base_labels, got[0].labels, got[0].score) == (0, None, "", "", 0.0)
    assert got[12].base_labels == "" and "cc-by-nc" in got[12].labels and got[12].score == 1.0
    assert 0.75 <= got[6].score < 1


def test_empty_table(spark):
    assert licenses.scan_licenses(run(spark, [])).count() == 0
