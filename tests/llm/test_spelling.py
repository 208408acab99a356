"""Spelling variants against a plain comparison of all words. The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cuelink.llm import spelling


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter tells the words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in neighbours.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= 10 * counts[word]:
                form[word] = best
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(neighbours[word]), counts.get(form.get(word))))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("aábÿ", k=rng.randint(6, 9))) for _ in range(250)]
    text = " ".join(rng.choices(words, k=3000))
    # A chain of forms, each ten times as frequent as the one before, and a very frequent word.
    chain = " ".join(["vvvvvvv"] * 2 + ["vvvvvvw"] * 20 + ["vvvvvww"] * 200 + ["vvvvwww"] * 2000)
    return [text, chain, None, "", "x" * 3000 + " " + "x" * 3000 + "," + "x" * 2999 + "1" + "X" * 2999, "Aaaaaaa aaaaaaA ÀAAAAAA éÉÉÉÉÉÉ", "short words only"]


def documents(spark, texts):
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, word string, n int")


@pytest.mark.parametrize("batch", [10_000, 7])
def test_variants_equal_a_comparison_of_all_words(spark, texts, batch):
    # Small batches make groups of words go on over several of them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = spelling.spelling_variants(documents(spark, texts))
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_variants(texts)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_each_near_pair_comes_once(spark, texts):
    words = spelling.vocabulary(documents(spark, texts))
    pairs = [tuple(sorted((r.a, r.b))) for r in spelling.near_words(words).collect()]
    known = sorted(r.word for r in words.collect())
    assert sorted(pairs) == [(a, b) for i, a in enumerate(known) for b in known[i + 1 :] if near(a, b)]


def test_texts_without_words(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "a b"])).count() == 0
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
