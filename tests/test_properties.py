"""Properties of the key rules on generated titles, checked in one Spark pass."""

from __future__ import annotations

import re

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuelink.functions import text

# Pieces that exercise the rules: articles, conjunctions, endings, brackets,
# mis-encoded letters, Unicode letters next to "ing", and line terminators.
PIECES = [
    "The ", " the ", "A ", " a ", "Il ", "Ein ", "Un ", "La ", "El ", "Das ", "St. ",
    " and ", "And ", " 'n' ", " n' ", " les", "s", " Part ", "lize", "ing", "singing",
    "(", ")", "[", "]", "Ã©", "Ã¤", "ä", "é", "ß", "ﬁ", "ı", "Ä\u009f", "Â«", "\u0085",
    "\n", "\t", " ", "  ", "LL", "ee", "oo", "zz", "2003", "&", "'", "-", "x", "Q",
]

titles = st.lists(
    st.one_of(st.sampled_from(PIECES), st.text(min_size=1, max_size=3)), min_size=0, max_size=12
).map("".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(titles, min_size=300, max_size=300))
def test_keys_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(text.title_key("t")).collect()]
    for title, key in zip(batch, got):
        assert re.fullmatch(r"[A-Z0-9&]{0,25}", key), (title, key)
        assert key == brute.title_key(title), (title, key)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(titles, titles), min_size=200, max_size=200))
def test_scores_and_distances_follow_the_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(
        text.writer_score(text.clean_input_writers("a"), text.writer_tokens("b")).alias("s"),
        text.title_distance("a", "b").alias("d"),
        F.col("a"),
        F.col("b"),
    ).collect()
    for r in got:
        assert r.s == brute.writer_score(r.a, r.b), (r.a, r.b)
        assert r.d == brute.levenshtein(r.a, r.b), (r.a, r.b)
