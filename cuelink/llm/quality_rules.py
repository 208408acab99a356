"""Quality rules whose cutoffs limit how many good documents they reject.

Four ratios describe a document: symbols, exclamation marks, repeated words
and repeated lines.  A rule rejects documents whose ratio exceeds a cutoff.
The cutoff of every rule and stratum (language) comes from labelled
documents: a cutoff is admissible when the exact binomial test rejects "more
than ``max_false_rejection`` of the stratum's good documents exceed it".
The risk is shared between the rules, and the confidence between all tests of
rules and strata (Bonferroni).  The p-value falls as the cutoff rises, so
testing from the most lenient cutoff on needs no further correction.  Among
the admissible cutoffs the one that separates bad from good documents best is
taken; a stratum with too few labels gets none and rejects nothing.

All steps are DataFrame functions; nothing runs in Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuelink.llm.texts import SPACES, stored

RULES = ("symbol_ratio", "shout_ratio", "repeat_ratio", "dup_line_ratio")
STEPS = 100  # cutoffs are the hundredths from 0 to 1


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds at least twice.

    Windows are sorted by hash, so repeated ones are neighbours; their starts
    in text order then give the covered words without counting any twice.
    """
    windows = F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    )

    def starts(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, k: (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]),
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    found = F.transform(F.array(F.sort_array(windows)), starts)
    covered = F.transform(
        found,
        lambda s: F.aggregate(
            s,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")
            ),
            lambda acc: acc["n"],
        ),
    )
    return covered[0]


def text_counts(text: Column) -> Column:
    """Struct of the counts the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    def repeated(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_word = F.transform(F.array(words), counts)[0]
    return F.struct(
        by_word.alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
        F.transform(F.array(lines), repeated)[0].alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    )


def _flat(counts: Column) -> list[Column]:
    return [
        counts["words"]["n_words"].alias("n_words"),
        counts["words"]["word_chars"].alias("word_chars"),
        counts["n_symbols"].alias("n_symbols"),
        counts["n_dup_lines"].alias("n_dup_lines"),
        counts["words"]["n_repeat_words"].alias("n_repeat_words"),
        counts["n_shouts"].alias("n_shouts"),
        counts["n_lines"].alias("n_lines"),
    ]


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, stratum, counts...) of every document."""
    counted = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_counts(F.col("text")).alias("c"))
    return counted.select("doc_id", "stratum", *_flat(F.col("c")))


def _ratios() -> dict[str, Column]:
    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))

    return {
        "symbol_ratio": share("n_symbols", "word_chars"),
        "shout_ratio": share("n_shouts", "word_chars"),
        "repeat_ratio": share("n_repeat_words", "n_words"),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
    }


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, where it is exact to double precision."""
    x = n.cast("double") + 8
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (
        1260 * F.pow(x, F.lit(5))
    )
    shift = F.lit(0.0)
    for k in range(1, 8):
        shift = shift + F.log(n.cast("double") + k)
    return series - shift


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, p), for k below the mean n * p; 0 from the mean on.

    Terms fall from k downwards, faster than a geometric series once they are
    40 standard deviations away, where the sum is complete in double precision.
    """
    k, n = k.cast("long"), n.cast("long")
    first = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    steps = F.least(k, (40 * F.sqrt(k) + 100).cast("long"))
    total = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda acc, j: F.struct(
            (acc["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
            (acc["sum"] + acc["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )
    return F.when(k < n * p, first + F.log(total)).otherwise(F.lit(0.0))


def fit_cutoffs(
    counts: DataFrame, labels: DataFrame, max_false_rejection: float = 0.04, confidence: float = 0.95
) -> DataFrame:
    """(stratum, one cutoff per rule; null: the rule rejects nothing).

    ``counts`` is the table of :func:`document_counts`, ``labels`` has doc_id
    and quality (1 good, 0 bad).  Documents that fail the base conditions are
    left out on both sides, as the rules never judge them.  Repeated label
    rows count once; rows without a label value do not count.
    """
    marked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    known = counts.where(~base_failed()).select(
        "doc_id", "stratum",
        *[F.least(F.ceil(r * STEPS), F.lit(STEPS + 1)).cast("int").alias(name) for name, r in _ratios().items()],
    ).join(marked, "doc_id")
    long = known.unpivot(["stratum", "quality"], list(RULES), "rule", "step")
    tally = long.groupBy("stratum", "rule", "step").agg(
        F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")
    )
    strata = long.select("stratum", "rule").distinct()
    n_tests = max(1, strata.count())
    grid = strata.select("stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(STEPS + 1))).alias("step"))
    whole = Window.partitionBy("stratum", "rule")
    above = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    risk = max_false_rejection / len(RULES)
    tests = (
        grid.join(tally, ["stratum", "rule", "step"], "left").fillna(0, ["good", "bad"])
        .withColumns({
            "n_good": F.sum("good").over(whole), "n_bad": F.sum("bad").over(whole),
            "lost": F.coalesce(F.sum("good").over(above), F.lit(0)),
            "caught": F.coalesce(F.sum("bad").over(above), F.lit(0)),
        })
        .where(log_binomial_tail(F.col("lost"), F.col("n_good"), risk) <= math.log((1 - confidence) / n_tests))
    )
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.greatest("n_good", F.lit(1))
    best = tests.groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "step")).alias("b"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first(F.col("b.step") / STEPS))


def judge(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds base_failed, the ratios and kept: no base condition failed and no cutoff of the stratum exceeded."""
    limits = cutoffs.select(F.col("stratum").alias("_s"), *[F.col(r).alias(f"_{r}") for r in RULES])
    judged = counts.join(F.broadcast(limits), F.col("stratum") == F.col("_s"), "left")
    over = F.lit(False)
    for name, ratio in _ratios().items():
        over = over | F.coalesce(ratio > F.col(f"_{name}"), F.lit(False))
    return judged.withColumns({**_ratios(), "base_failed": base_failed(), "kept": ~base_failed() & ~over}).drop(
        "_s", *[f"_{r}" for r in RULES]
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """One row per document: its counts, base_failed and kept.

    Null and empty texts have no words and fail the base conditions; a null
    language is a stratum of its own.  Repeated rows are judged alike.
    """
    counts = stored(document_counts(docs))
    return judge(counts, fit_cutoffs(counts, labels, **risk))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""
    cutoffs = fit_cutoffs(stored(document_counts(docs)), labels, **risk)
    rows = docs.select(
        F.struct("*").alias("_row"), F.coalesce("lang", F.lit("")).alias("stratum"), text_counts(F.col("text")).alias("_c")
    ).select("_row", "stratum", *_flat(F.col("_c")))
    return judge(rows, cutoffs).where("kept").select("_row.*")
