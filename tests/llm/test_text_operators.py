"""Each text operator against a plain statement of its result, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuelink.llm import (
    decontamination, linking, minhash_dedup, passage_dedup, quality_rules, segmentation, sharding,
    substring_dedup, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, row string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and blank texts, repeated rows and ids, one long text."""
    shared, long = prose(1, 80), prose(2, 3000)
    texts = [prose(k, 40 + 9 * k) for k in range(12)]
    texts += [texts[5], texts[6] + " more", texts[7].upper(), shared + " " + texts[8], texts[9] + "\n" + shared, long, long[:9000]]
    texts += [None, "", " \n\t ", "one two", "One two", "▁ é \x85 日本", "x" * 5000, "go " * 400]
    out = [(i, t, ["en", "de", None][i % 3], "hot" if i % 2 else None) for i, t in enumerate(texts)]
    out += [out[3], out[3], (4, prose(77, 60), "en", "hot"), (None, texts[5], None, None), (None, None, None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # text_key and row clash with names that the operators use inside.
    return spark.createDataFrame([(*r, len(r[1] or ""), "own", "own") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def table(df, *names):
    return sorted((tuple(r) for r in df.select(*names).collect()), key=repr)


def test_repeated_passages(docs, rows, empty):
    want, seen = [], {}
    for doc, text, *_ in in_order(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            seen.setdefault(tuple(words[i : i + 50]), doc)
    for doc, text, *_ in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 49):
            if seen[tuple(words[i : i + 50])] != doc:
                gone |= set(range(i, i + 50))
        want.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert table(passage_dedup.without_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=repr)
    assert passage_dedup.without_repeated_passages(empty).count() == 0


def test_passages_that_differ_in_one_word_are_not_repeats(spark):
    # These two words agree in half of their hash.
    texts = [prose(31, 25) + f" {word} " + prose(32, 24) for word in ("w212294", "w289524")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert table(passage_dedup.without_repeated_passages(rows), "doc_id", "n_words", "n_removed") == [(0, 50, 0), (1, 50, 0)]


def test_repeated_strings(docs, rows, empty):
    def place(doc, at):
        return (doc is None, doc or 0, at)

    want, first = [], {}
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 99):
            key = raw[i : i + 100]
            first[key] = min(first.get(key, place(doc, i)), place(doc, i))
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if first[raw[i : i + 100]] < place(doc, i):
                gone[i : i + 100] = True
        want.append((doc, len(raw), int(gone.sum()), bytes(np.frombuffer(raw, np.uint8)[~gone])))
    got = [(d, n, r, bytes(k)) for d, n, r, k in table(substring_dedup.without_repeated_strings(docs), "doc_id", "n_bytes", "n_removed", "kept")]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert substring_dedup.without_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("module, check", [(passage_dedup, test_repeated_passages), (substring_dedup, test_repeated_strings)])
def test_a_passage_of_many_documents_is_spread_over_small_shards(spark, monkeypatch, module, check):
    p, limit = module.PASSAGES, 2000

    def classes(units, starts):
        assert len(units) < 2 * limit
        return p.classes(units, starts)

    monkeypatch.setattr(module, "PASSAGES", dataclasses.replace(p, classes=classes, shard_units=limit))
    shared = prose(1, 60)
    rows = [(i, f"{prose(100 + i, 45)} {shared} {prose(300 + i % 40, 45)}") for i in range(120)]
    rows += [(7, rows[50][1]), (None, rows[3][1]), (130, f"{shared} {shared}")]
    check(spark.createDataFrame(rows, "doc_id bigint, text string"), rows, spark.createDataFrame([], "doc_id bigint, text string"))


def test_near_duplicates(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    assert table(minhash_dedup.similar_documents(docs), "doc_id", "n_shingles", "component_id") == sorted(want, key=repr)
    kept = minhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["row"] for r in kept.collect()} == {"own"}
    # One row of each group, null and reused ids included; texts without a word all stay.
    of_text = {r[1]: g for r, g, own in zip(rows, group, sets) if own}
    stay = [(least[g], g) for g in set(of_text.values())] + [(r[0], None) for r, own in zip(rows, sets) if not own]
    assert sorted(((r["doc_id"], of_text.get(r["text"])) for r in kept.collect()), key=repr) == sorted(stay, key=repr)
    assert minhash_dedup.drop_near_duplicates(empty).count() == 0


def test_unlike_documents_stay_under_null_and_reused_ids(spark):
    texts = [(None, prose(1, 30)), (None, prose(2, 30)), (7, prose(3, 30)), (7, prose(4, 30)), (8, prose(3, 30)), (None, prose(4, 30))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert table(minhash_dedup.drop_near_duplicates(docs), "doc_id", "text") == sorted(texts[:4], key=repr)


def test_contamination(spark, docs, rows, empty):
    items = [(1, rows[4][1]), (2, " ".join(rows[9][1].split()[5:30])), (3, "one, TWO!"), (4, None), (5, "?"), (None, rows[17][1][:400])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add("" if item is None else str(item))
    want = []
    for doc, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((doc, len(w), len(hit), sorted(found)))
    assert table(decontamination.contamination(docs, bench), "doc_id", "n_words", "n_hit", "items") == sorted(want, key=repr)
    assert decontamination.drop_contaminated(docs, bench).count() == sum(not w[2] for w in want)
    assert decontamination.contamination(empty, bench).count() == 0


def test_proximity_matches(spark):
    text = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    bench = spark.createDataFrame([(1, text)], "item_id int, text string")
    docs = spark.createDataFrame([(1, text.replace("gamma delta", "delta gamma"))], "doc_id bigint, text string")
    found = decontamination.contamination(docs, bench, slop=1).first()
    assert (found["n_hit"], found["n_near_items"]) == (0, 1)


def test_segmentations_restore_texts_and_differ(docs, rows, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    got = segmentation.sample_segmentations(docs, model, k=3).collect()
    assert all(r["restored"] for r in got)
    cuts = {}
    for r in got:
        cuts.setdefault((r["doc_id"], r["sample"]), set()).add(tuple(r["ids"]))
    assert not cuts[0, 1] & cuts[0, 2] and not cuts[0, 2] & cuts[0, 3]
    assert len(cuts[3, 1]) == 1  # repeated rows are cut alike
    assert segmentation.sample_segmentations(empty, model).count() == 0


def test_quality_counts_and_risk(spark, docs, rows, empty):
    want = []
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        often, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if often[tuple(w[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        want.append((doc, len(w), sum(map(len, w)), len(covered)))
    assert table(quality_rules.document_counts(docs), "doc_id", "n_words", "word_chars", "n_repeat_words") == sorted(want, key=repr)
    good = [(i, prose(i, 60), "en") for i in range(1500)]
    bad = [(i, " ".join(w + "%%%" for w in prose(i, 60).split()), "en") for i in range(1500, 1600)]
    many = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string")
    labels = many.select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(many, labels).collect()} == set(range(1500))
    assert quality_rules.quality_verdicts(empty, labels).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (3, 400), (9, 1000), (60, 9000)]
    got = spark.createDataFrame(cases, "k long, n long").select(quality_rules.log_binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()
    for (k, n), r in zip(cases, got):
        assert math.isclose(math.exp(r[0]), sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_shards_have_near_equal_bytes(spark, docs, rows, empty):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 20)).alias("source"))
    got = sharding.shard_documents(many, 7).groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(got) == 7 and max(r["b"] for r in got) - min(r["b"] for r in got) < 400
    assert all(r[3] == r["n"] - 1 and r[4] == r["n"] for r in got)
    assert sharding.shard_documents(docs, 4).count() == len(rows)
    assert sharding.shard_documents(empty, 4).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    made_up = ["grumblefoo", "zaxxbar"]  # stand for insults
    texts = [(i, prose(i, 50) + (f" {made_up[i % 2]} end" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 400").drop("text"))
    right = toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 400 and (score >= 0.5) = (toxic = 1)").count()
    assert right >= 190
    assert toxicity.score_documents(empty, toxicity.train(empty, docs)).count() == 0


def test_copies_of_one_text_are_not_compared_pairwise(spark):
    # Every copy lacks other words of the original: like it, but hardly like each other.
    rng, original = random.Random(6), list(range(100))
    copies = [[original[k] for k in sorted(rng.sample(original, 80))] for _ in range(150)]
    sets = dict(enumerate([original, *copies, [900, 901], [901, 900, 902]]))
    # Runs of five words bring a copy into a third of the original's buckets.
    buckets = {n: [k if n == 0 or rng.random() < 0.8**5 else 100 * n + k for k in range(40)] for n in range(151)} | {151: [9999], 152: [9999]}
    items = spark.createDataFrame([(n, [0], buckets[n]) for n in sets], "node bigint, fingerprint array<bigint>, buckets array<bigint>")
    compared = []

    def verified(_):
        def true_pairs(pairs):
            found = [tuple(r) for r in pairs.collect()]
            compared.extend(found)
            alike = [p for p in found if len(set(sets[p[0]]) & set(sets[p[1]])) >= 0.75 * len(set(sets[p[0]]) | set(sets[p[1]]))]
            return spark.createDataFrame(alike, "a bigint, b bigint")

        return true_pairs

    got = {r.node: r.component for r in linking.linked_groups(items, lambda a, b: F.lit(True), verified).collect()}
    assert got == {n: 0 for n in range(151)}
    assert len(compared) < 2 * len(sets)
