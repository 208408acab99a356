"""Plain-Python statements of the linkage rules, for checking the Spark jobs.

Every function works on Python values or whole pandas frames and follows the
rules literally (no blocking tricks, no shared code with the library), so a
disagreement points at the Spark plan.
"""

from __future__ import annotations

import functools

import pandas as pd
import regex

# Mis-encoded letter repairs, as code points, in order.
MOJIBAKE = [
    ("\u00e4", "a"),
    ("\u00c3\u00a0", "a"),
    ("\u00c3\u00a4", "a"),
    ("\u00c3\u00a1", "a"),
    ("\u00c3\u00a9", "e"),
    ("\u00c2\u00a9", "e"),
    ("\u00a9", "e"),
    ("\u00c2\u00ab", "e"),
    ("\u00ab", "e"),
    ("\u00c3\u00a8", "e"),
    ("\u00a8", "e"),
    ("\u00c4\u00b1", "i"),
    ("\u00c2\u00b1", "i"),
    ("\u00b1", "i"),
    ("\u00c3\u00ad", "i"),
    ("\u00c3\u00b6", "o"),
    ("\u00b6", "o"),
    ("\u00c3\u00b3", "o"),
    ("\u00b3", "o"),
    ("\u00c3\u00bc", "u"),
    ("\u00bc", "u"),
    ("\u00c3\u00a7", "c"),
    ("\u00a7", "c"),
    ("\u00c4\u009f", "g"),
]

# Java's "$" outside MULTILINE: the end, or before one final line terminator.
JAVA_END = "(?=(?:\r\n|[\n\r\u0085\u2028\u2029])?\\Z)"
LOW = "".join(chr(i) for i in range(0x21))


def mojibake(s):
    if s is None:
        return None
    for a, b in MOJIBAKE:
        s = s.replace(a, b)
    return s


def sub(pattern, repl, s):
    return regex.sub(pattern, repl, s)


@functools.lru_cache(maxsize=None)
def stages(title):
    """Values after each stage of the key rules, in order."""
    if title is None:
        return (None,) * 8
    s = mojibake(title)
    out = [s]
    s = sub(r"(?s)\(.*?\)", "", s).strip(LOW)
    s = sub(r"(?s)\[.*?\]", "", s).strip(LOW)
    out.append(s)
    s = sub(r"(?<![\p{L}\p{Nd}_])([A-Za-z0-9_]*)ing(?![\p{L}\p{Nd}_])", r"\1in", s)
    out.append(s)
    s = s.replace("The ", "").replace(" the ", " ")
    s = sub(r"\AA ", "", s).replace(" A ", " ").replace(" a ", " ")
    for art in ("Il ", "Ein ", "Un "):
        s = sub(r"\A" + art, "", s)
    s = s.replace("La ", "")
    for art in ("El ", "Das "):
        s = sub(r"\A" + art, "", s)
    s = s.replace("St. ", "")
    out.append(s)
    for a in (" and ", "And ", " 'n' ", " n' "):
        s = s.replace(a, "&")
    out.append(s)
    s = sub(" les" + JAVA_END, "", s)
    s = sub("s" + JAVA_END, "", s)
    s = s.replace(" Part ", "PT").replace("lize", "lise")
    out.append(s)
    s = sub(r"([A-DF-HJ-NP-Z])\1+", r"\1", s.upper())
    out.append(s)
    s = sub(r"[^a-zA-Z0-9&]", "", s)[:25]
    out.append(s)
    return tuple(out)


def title_key(title):
    return stages(title)[-1]


def repair_codes(s):
    if s is None:
        return None
    for a, b in (("03", "PM"), ("04", "NC"), ("05", "RE"), ("06", "OC")):
        s = s.replace(a, b)
    return s


def clean_writers(s):
    if s is None:
        return None
    return sub(r"[^a-zA-Z ,]", "", mojibake(s).upper())


def tokens(s):
    if s is None:
        return None
    seen = []
    for piece in regex.split(r"[-/ ]", mojibake(s)):
        if len(piece) >= 2 and piece not in seen:
            seen.append(piece)
    return seen


def writer_score(input_writers, catalog_writers):
    if input_writers is None or catalog_writers is None:
        return 0
    w = clean_writers(input_writers)
    score = 99
    for t in tokens(catalog_writers):
        score += 10000 + 100 * len(t) if t in w else -1
    return score


@functools.lru_cache(maxsize=None)
def levenshtein(a, b):
    if a is None or b is None:
        return 999
    if len(a) < len(b):
        a, b = b, a
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def trim(v):
    return v.strip(" ") if isinstance(v, str) else v


def trimmed(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: trim(v) if isinstance(v, str) else v)
    return out


def none(v):
    """pandas missing values as None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def order(c):
    """Winner order of a candidate (sim, dist, code, recv, title, dbt, dbw, key)."""
    sim, dist, code, recv, title, dbt, dbw = c[:7]
    return (-sim, dist, code is None, code or "", recv, title is None, title or "",
            dbt is None, dbt or "", dbw is None, dbw or "")


def candidates(reports: pd.DataFrame, lookup: pd.DataFrame, catalog: pd.DataFrame) -> dict:
    """Every candidate of every non-NULL id, pooled over its lines."""
    reports, lookup, catalog = trimmed(reports), trimmed(lookup), trimmed(catalog)
    index: dict[str, set] = {}
    for key, code in zip(lookup["lookup_key"], lookup["database_song_code"]):
        key, code = none(key), none(code)
        if key is None:
            continue
        index.setdefault(repair_codes(key), set()).add(code)
    songs: dict[str, set] = {}
    for code, title, writers in zip(
        catalog["database_song_code"], catalog["database_song_title"], catalog["database_song_writers"]
    ):
        if none(code) is None:
            continue
        songs.setdefault(code, set()).add((none(title), none(writers)))
    out: dict = {}
    for row in reports.itertuples(index=False):
        rid = none(row.unique_input_record_identifier)
        if rid is None:
            continue
        title, writers, recv = none(row.input_title), none(row.input_writers), row.received_at
        key = title_key(title)
        cands = out.setdefault(rid, [])
        codes = index.get(key, set()) if key is not None else set()
        for code in codes:
            rows = songs.get(code)
            if not rows:
                cands.append((0, 999, None, recv, title, None, None, key))
            for dbt, dbw in rows or ():
                cands.append((writer_score(writers, dbw), levenshtein(title, dbt), code, recv, title, dbt, dbw, key))
        if not codes:
            cands.append((0, 999, None, recv, title, None, None, key))
    return out


def best_match(reports: pd.DataFrame, lookup: pd.DataFrame, catalog: pd.DataFrame) -> dict:
    """Winner per id, by scanning every candidate of every line."""
    return {rid: min(c, key=order) for rid, c in candidates(reports, lookup, catalog).items()}


def current_lines(reports: pd.DataFrame) -> pd.DataFrame:
    """One line per non-NULL id: latest arrival, then lowest values, NULLs last."""
    r = trimmed(reports)
    r = r[r["unique_input_record_identifier"].map(none).notna()].copy()
    cols = ["input_title", "input_writers", "input_performers", "licensee", "played_at", "play_count"]
    keys = []
    for row in r.itertuples(index=False):
        k = [-pd.Timestamp(row.received_at).value]
        for c in cols:
            v = none(getattr(row, c))
            k += [v is None, v if v is not None else ""]
        keys.append(tuple(k))
    r["_k"] = keys
    r = r.sort_values("_k", key=lambda s: s.map(lambda t: t), kind="stable")
    return r.groupby("unique_input_record_identifier", sort=False).head(1).drop(columns="_k")
