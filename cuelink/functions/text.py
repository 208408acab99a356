"""Column expressions of the linkage rules.

Every function takes and returns a ``Column`` built from Spark's own
expressions (``regexp_replace``, ``replace``, ``upper``, higher-order array
functions, ``levenshtein``), so the rules run inside the JVM on every executor
and no row ever crosses into Python.  Patterns are literals, so Spark compiles
each regex once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuelink.functions import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def java_trim(c: Column | str) -> Column:
    """Strip every character up to U+0020 at both ends, as Java's String.trim."""
    return F.regexp_replace(_col(c), rules.JAVA_TRIM_PATTERN, "")


def repair_mojibake(
    c: Column | str,
    replacements: Sequence[tuple[str, str]] = rules.MOJIBAKE_REPLACEMENTS,
) -> Column:
    """Turn UTF-8-read-as-Latin-1 debris into ASCII letters, by ordered literal rules.

    Every source pattern holds a non-ASCII character, so pure-ASCII values skip
    the whole chain with one cheap test.
    """
    c = _col(c)
    repaired = c
    for source, target in replacements:
        repaired = F.replace(repaired, F.lit(source), F.lit(target))
    if all(any(ord(ch) > 0x7F for ch in source) for source, _ in replacements):
        return F.when(c.rlike(r"[^\x00-\x7F]"), repaired).otherwise(c)
    return repaired


_META = set("\\^$.|?*+()[]{}")


def _as_literal(pattern: str) -> str | None:
    """The text a regex matches if it matches exactly one literal text, else None."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 < len(pattern) and not pattern[i + 1].isalnum():
                out.append(pattern[i + 1])
                i += 2
                continue
            return None
        if ch in _META:
            return None
        out.append(ch)
        i += 1
    return "".join(out)


def apply_rule(c: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regex, as ``String.replaceAll`` does.

    Literal patterns use Spark's native string ``replace``, which gives the
    same result as the regex without leaving Spark's UTF-8 strings.  Every
    other pattern (anchors included: ``$`` also matches before a final line
    terminator) stays a regex.  Each rule refers to its input once, so the
    chained expression grows linearly with the rules.
    """
    plain = "$" not in replacement and "\\" not in replacement
    literal = _as_literal(pattern)
    if plain and literal:
        return F.replace(c, F.lit(literal), F.lit(replacement))
    return F.regexp_replace(c, pattern, replacement)


def _regex_chain(c: Column, chain: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in chain:
        c = apply_rule(c, pattern, replacement)
    return c


def strip_bracketed(c: Column | str) -> Column:
    """Delete ``(...)`` and then ``[...]`` parts, Java-trimming after each."""
    c = _col(c)
    for pattern in rules.BRACKET_RULES:
        c = java_trim(F.regexp_replace(c, pattern, ""))
    return c


def stem_ing(c: Column | str) -> Column:
    """A word ending in ``ing`` ends in ``in`` instead."""
    pattern, replacement = rules.ING_RULE
    return F.regexp_replace(_col(c), pattern, replacement)


def drop_articles(c: Column | str) -> Column:
    return _regex_chain(_col(c), rules.ARTICLE_RULES)


def unify_conjunctions(c: Column | str) -> Column:
    return _regex_chain(_col(c), rules.CONJUNCTION_RULES)


def normalize_endings(c: Column | str) -> Column:
    return _regex_chain(_col(c), rules.ENDING_RULES)


def collapse_repeats(c: Column | str) -> Column:
    """Upper-case, then collapse runs of one letter (not E, I or O)."""
    pattern, replacement = rules.REPEAT_RULE
    return F.regexp_replace(F.upper(_col(c)), pattern, replacement)


def compact_key(c: Column | str) -> Column:
    """Keep ASCII letters, digits and ``&``; keep the first 25 characters."""
    kept = F.regexp_replace(_col(c), rules.KEY_DROP_PATTERN, "")
    return F.substring(kept, 1, rules.KEY_MAX_LENGTH)


# Stage names, in the order the title-key rules apply them.
TITLE_KEY_STAGES: tuple[str, ...] = (
    "after_mojibake",
    "after_brackets",
    "after_ing",
    "after_articles",
    "after_conjunctions",
    "after_endings",
    "after_case",
    "my_lookup_key",
)

_STAGE_FUNCTIONS = (
    repair_mojibake,
    strip_bracketed,
    stem_ing,
    drop_articles,
    unify_conjunctions,
    normalize_endings,
    collapse_repeats,
    compact_key,
)


def title_key_stages(c: Column | str) -> list[tuple[str, Column]]:
    """The value after every stage of the title-key rules, as named columns.

    Each stage is expressed over the previous one, so selecting all of them
    in one projection lets Catalyst share the common sub-expressions.
    """
    current = _col(c)
    stages = []
    for name, stage in zip(TITLE_KEY_STAGES, _STAGE_FUNCTIONS):
        current = stage(current)
        stages.append((name, current))
    return stages


def title_key(c: Column | str) -> Column:
    """The blocking key of a title; NULL gives NULL."""
    return title_key_stages(c)[-1][1]


def repair_lookup_codes(
    c: Column | str,
    repairs: Sequence[tuple[str, str]] = rules.LOOKUP_CODE_REPAIRS,
) -> Column:
    """Turn the digit pairs that stand for letter pairs back into letters."""
    c = _col(c)
    for source, target in repairs:
        c = F.replace(c, F.lit(source), F.lit(target))
    return c


def clean_input_writers(c: Column | str) -> Column:
    """Reported writers as upper-case letters, spaces and commas."""
    return F.regexp_replace(
        F.upper(repair_mojibake(c)), rules.INPUT_WRITER_DROP_PATTERN, ""
    )


def writer_tokens(c: Column | str) -> Column:
    """Distinct name tokens of a catalog writer field; case is kept."""
    pieces = F.split(repair_mojibake(c), rules.CATALOG_WRITER_SPLIT_PATTERN)
    return F.array_distinct(
        F.filter(pieces, lambda t: F.length(t) >= rules.MIN_WRITER_TOKEN_LENGTH)
    )


def token_points(cleaned_writers: Column | str, token: Column | str) -> Column:
    """Points one catalog token earns against the cleaned reported writers."""
    token = _col(token)
    return F.when(
        _col(cleaned_writers).contains(token),
        rules.WRITER_HIT_POINTS + rules.WRITER_HIT_POINTS_PER_CHAR * F.length(token),
    ).otherwise(F.lit(rules.WRITER_MISS_POINTS))


def writer_score(cleaned_writers: Column | str, tokens: Column | str) -> Column:
    """Score of catalog tokens found as substrings of the cleaned reported writers.

    ``cleaned_writers`` is the output of :func:`clean_input_writers` and
    ``tokens`` that of :func:`writer_tokens`; either NULL scores 0.
    """
    w, t = _col(cleaned_writers), _col(tokens)
    score = F.aggregate(
        t, F.lit(rules.WRITER_SCORE_BASE), lambda acc, tok: acc + token_points(w, tok)
    )
    return F.when(w.isNull() | t.isNull(), F.lit(rules.NULL_WRITER_SCORE)).otherwise(
        score
    )


def title_distance(a: Column | str, b: Column | str) -> Column:
    """Character edit distance, case-sensitive; 999 when either side is NULL."""
    return F.coalesce(F.levenshtein(_col(a), _col(b)), F.lit(rules.NULL_TITLE_DISTANCE))


def short_song_code(c: Column | str) -> Column:
    """Drop one leading ``1``, then all leading zeros; NULL stays NULL."""
    return F.regexp_replace(_col(c), rules.SHORT_CODE_PATTERN, "")
