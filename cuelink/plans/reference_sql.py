"""Reference statements of what some jobs return, in DuckDB SQL.

Each constant is one SELECT over the delivered tables registered as views
under their own names (``usage_reports``, ``title_lookup``, ``song_codes``,
``matched_sample``).  They restate the rules in another engine's dialect, so
the tests can compare the Spark jobs with an independent computation.

DuckDB's regexes are RE2, which has no look-around or back-references, and
a few of its string functions differ from Spark's; the helpers below bridge
each difference explicitly:

- the "ing" rule's look-arounds become consumed boundary groups, applied
  twice so that adjacent words both get their turn;
- Java's ``$`` also matches before one final line terminator, which is
  captured and put back;
- ``upper`` maps some letters to one character where Spark expands them
  (``ß`` to ``SS``, ligatures), so those are expanded first;
- letter runs collapse one letter at a time instead of with ``\\1``.

Jobs whose results depend on title edit distances have no statement here:
DuckDB's ``levenshtein`` counts bytes, not characters.
"""

from __future__ import annotations

from cuelink.functions.rules import LOOKUP_CODE_REPAIRS, MOJIBAKE_REPLACEMENTS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _chars(s: str) -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in s) + ")"


def _mojibake(x: str) -> str:
    for source, target in MOJIBAKE_REPLACEMENTS:
        x = f"replace({x}, {_chars(source)}, {_lit(target)})"
    return x


def _repair_codes(x: str) -> str:
    for source, target in LOOKUP_CODE_REPAIRS:
        x = f"replace({x}, {_lit(source)}, {_lit(target)})"
    return x


def _java_trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


_WORD = r"[^\pL\p{Nd}_]"
_LINE_END = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

# Letters whose upper case Spark expands into several letters, expanded
# before DuckDB's one-to-one upper-casing.
_UPPER_EXPANSIONS = (
    ("\u00df", "ss"),
    ("\ufb00", "ff"),
    ("\ufb01", "fi"),
    ("\ufb02", "fl"),
    ("\ufb03", "ffi"),
    ("\ufb04", "ffl"),
    ("\ufb05", "st"),
    ("\ufb06", "st"),
    ("\u0149", "\u02bcn"),
    ("\u01f0", "j\u030c"),
    ("\u1e96", "h\u0331"),
    ("\u1e97", "t\u0308"),
    ("\u1e98", "w\u030a"),
    ("\u1e99", "y\u030a"),
    ("\u1e9a", "a\u02be"),
)


def _upper(x: str) -> str:
    for source, target in _UPPER_EXPANSIONS:
        x = f"replace({x}, {_chars(source)}, {_chars(target)})"
    return f"upper({x})"


def _stage_brackets(x: str) -> str:
    x = _java_trim(rf"regexp_replace({x}, '(?s)\(.*?\)', '', 'g')")
    return _java_trim(rf"regexp_replace({x}, '(?s)\[.*?\]', '', 'g')")


def _stage_ing(x: str) -> str:
    rule = rf"'(^|{_WORD})([A-Za-z0-9_]*)ing($|{_WORD})'"
    for _ in range(2):
        x = rf"regexp_replace({x}, {rule}, '\1\2in\3', 'g')"
    return x


def _replace_all(x: str, rules: tuple[tuple[str, str], ...]) -> str:
    for pattern, replacement in rules:
        x = f"regexp_replace({x}, {_lit(pattern)}, {_lit(replacement)}, 'g')"
    return x


_ARTICLES = (
    ("The ", ""), (" the ", " "), ("^A ", ""), (" A ", " "), (" a ", " "),
    ("^Il ", ""), ("^Ein ", ""), ("^Un ", ""), ("La ", ""), ("^El ", ""),
    ("^Das ", ""), (r"St\. ", ""),
)
_CONJUNCTIONS = ((" and ", "&"), ("And ", "&"), (" 'n' ", "&"), (" n' ", "&"))
_ENDINGS = (
    (" les" + _LINE_END, r"\1"),
    ("s" + _LINE_END, r"\1"),
    (" Part ", "PT"),
    ("lize", "lise"),
)


def _stage_case(x: str) -> str:
    x = _upper(x)
    for letter in "ABCDFGHJKLMNPQRSTUVWXYZ":
        x = f"regexp_replace({x}, '{letter}+', '{letter}', 'g')"
    return x


def _stage_compact(x: str) -> str:
    return f"left(regexp_replace({x}, '[^a-zA-Z0-9&]', '', 'g'), 25)"


_STAGES = (
    ("after_mojibake", _mojibake),
    ("after_brackets", _stage_brackets),
    ("after_ing", _stage_ing),
    ("after_articles", lambda x: _replace_all(x, _ARTICLES)),
    ("after_conjunctions", lambda x: _replace_all(x, _CONJUNCTIONS)),
    ("after_endings", lambda x: _replace_all(x, _ENDINGS)),
    ("after_case", _stage_case),
    ("my_lookup_key", _stage_compact),
)


def _key_ctes(source: str, name: str) -> str:
    """CTEs ending in ``name(t, k)``: the key of every distinct title of ``source``.

    ``source`` is a query with one column ``t``.  Each stage is its own CTE,
    so no expression is repeated.
    """
    parts = [f"{name}_0 AS (SELECT DISTINCT t, t AS s FROM ({source}))"]
    for i, (_, stage) in enumerate(_STAGES, 1):
        parts.append(f"{name}_{i} AS (SELECT t, {stage('s')} AS s FROM {name}_{i - 1})")
    parts.append(f"{name} AS (SELECT t, s AS k FROM {name}_{len(_STAGES)})")
    return ",\n".join(parts)


def _clean_writers(x: str) -> str:
    return f"regexp_replace({_upper(_mojibake(x))}, '[^a-zA-Z ,]', '', 'g')"


def _tokens(x: str) -> str:
    return f"list_distinct(list_filter(string_split_regex({_mojibake(x)}, '[-/ ]'), lambda tok: length(tok) >= 2))"


_REPORTS_TRIMMED = (
    "SELECT trim(unique_input_record_identifier, ' ') AS unique_input_record_identifier, "
    "trim(input_title, ' ') AS input_title, trim(input_writers, ' ') AS input_writers, "
    "trim(input_performers, ' ') AS input_performers, trim(licensee, ' ') AS licensee, "
    "played_at, received_at, play_count FROM usage_reports"
)
_LOOKUP_TRIMMED = (
    "SELECT trim(lookup_key, ' ') AS lookup_key, trim(database_song_code, ' ') AS lookup_song_code, "
    "trim(database_abb05v_writers, ' ') AS lookup_writers, trim(usage_count, ' ') AS usage_count "
    "FROM title_lookup"
)
_CATALOG_TRIMMED = (
    "SELECT trim(database_song_code, ' ') AS database_song_code, "
    "trim(database_song_title, ' ') AS database_song_title, "
    "trim(database_song_writers, ' ') AS database_song_writers FROM song_codes"
)
_PAIRS = (
    f"SELECT DISTINCT {_repair_codes('lookup_key')} AS lookup_key, lookup_song_code "
    f"FROM ({_LOOKUP_TRIMMED}) WHERE lookup_key IS NOT NULL"
)

LOAD_USAGE_REPORTS_SQL = _REPORTS_TRIMMED
LOAD_TITLE_LOOKUP_SQL = _LOOKUP_TRIMMED
LOAD_SONG_CODES_SQL = _CATALOG_TRIMMED
LOAD_MATCHED_SAMPLE_SQL = (
    "SELECT "
    + ", ".join(
        f"trim({c}, ' ') AS {c}_matched400"
        for c in (
            "unique_input_record_identifier", "input_title", "lookup_key", "input_writers",
            "input_performers", "database_song_code", "database_song_title", "database_song_writers",
        )
    )
    + " FROM matched_sample"
)

REPAIR_MOJIBAKE_SQL = (
    f"SELECT unique_input_record_identifier, input_title, {_mojibake('input_title')} AS repaired_title "
    f"FROM ({_REPORTS_TRIMMED})"
)

TITLE_KEY_SQL = f"""
WITH {_key_ctes("SELECT trim(input_title, ' ') AS t FROM usage_reports", "keys")}
SELECT u.unique_input_record_identifier, u.input_title, keys.k AS my_lookup_key
FROM ({_REPORTS_TRIMMED}) u LEFT JOIN keys ON u.input_title IS NOT DISTINCT FROM keys.t
"""


def _stage_trace() -> str:
    parts = ["s0 AS (SELECT DISTINCT trim(input_title, ' ') AS input_title FROM usage_reports "
             "WHERE input_title IS NOT NULL)"]
    prev = "input_title"
    for i, (name, stage) in enumerate(_STAGES, 1):
        parts.append(f"s{i} AS (SELECT *, {stage(prev)} AS {name} FROM s{i - 1})")
        prev = name
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM s{len(_STAGES)}"


TITLE_STAGE_TRACE_SQL = _stage_trace()

REPAIR_LOOKUP_CODES_SQL = (
    f"SELECT {_repair_codes('lookup_key')} AS lookup_key, lookup_song_code, "
    f"{_repair_codes('lookup_writers')} AS lookup_writers, usage_count FROM ({_LOOKUP_TRIMMED})"
)

CLEAN_INPUT_WRITERS_SQL = (
    f"SELECT unique_input_record_identifier, input_writers, {_clean_writers('input_writers')} AS cleaned_writers "
    f"FROM ({_REPORTS_TRIMMED})"
)

TOKENIZE_CATALOG_WRITERS_SQL = f"""
SELECT DISTINCT database_song_code, unnest({_tokens('database_song_writers')}) AS writer_token
FROM ({_CATALOG_TRIMMED}) WHERE database_song_writers IS NOT NULL
"""

NORMALIZE_SONG_CODE_SQL = f"""
SELECT DISTINCT database_song_code, regexp_replace(database_song_code, '^1?0*', '') AS short_code
FROM ({_CATALOG_TRIMMED})
"""

_KEYED_REPORTS = f"""
{_key_ctes("SELECT trim(input_title, ' ') AS t FROM usage_reports", "keys")},
keyed AS (
  SELECT u.*, keys.k AS my_lookup_key
  FROM ({_REPORTS_TRIMMED}) u LEFT JOIN keys ON u.input_title IS NOT DISTINCT FROM keys.t
  WHERE u.unique_input_record_identifier IS NOT NULL
),
pairs AS ({_PAIRS})"""

BLOCK_CANDIDATES_SQL = f"""
WITH {_KEYED_REPORTS}
SELECT DISTINCT k.unique_input_record_identifier, k.my_lookup_key, p.lookup_song_code
FROM keyed k LEFT JOIN pairs p ON k.my_lookup_key = p.lookup_key
"""

ATTACH_CATALOG_SQL = f"""
WITH {_KEYED_REPORTS},
cands AS (
  SELECT DISTINCT k.unique_input_record_identifier, k.my_lookup_key, p.lookup_song_code
  FROM keyed k LEFT JOIN pairs p ON k.my_lookup_key = p.lookup_key
),
songs AS (SELECT DISTINCT * FROM ({_CATALOG_TRIMMED}))
SELECT DISTINCT c.unique_input_record_identifier, c.my_lookup_key, c.lookup_song_code,
       s.database_song_code, s.database_song_title, s.database_song_writers
FROM cands c LEFT JOIN songs s ON c.lookup_song_code = s.database_song_code
"""

WRITER_SCORE_SQL = f"""
WITH {_KEYED_REPORTS},
songs AS (SELECT DISTINCT * FROM ({_CATALOG_TRIMMED})),
cands AS (
  SELECT DISTINCT k.unique_input_record_identifier, s.database_song_code, k.input_writers, s.database_song_writers
  FROM keyed k JOIN pairs p ON k.my_lookup_key = p.lookup_key
  JOIN songs s ON p.lookup_song_code = s.database_song_code
)
SELECT unique_input_record_identifier, database_song_code, input_writers, database_song_writers,
  CAST(CASE WHEN input_writers IS NULL OR database_song_writers IS NULL THEN 0
       ELSE 99 + coalesce(list_sum(list_transform({_tokens('database_song_writers')},
            lambda tok: CASE WHEN contains({_clean_writers('input_writers')}, tok)
                        THEN 10000 + 100 * length(tok) ELSE -1 END)), 0) END AS INTEGER) AS similarity
FROM cands
"""

GOLD_KEY_FIDELITY_SQL = f"""
WITH s AS (
  SELECT trim(unique_input_record_identifier, ' ') AS unique_input_record_identifier,
         trim(input_title, ' ') AS input_title, trim(lookup_key, ' ') AS given_key
  FROM matched_sample
),
{_key_ctes("SELECT input_title AS t FROM s", "keys")}
SELECT s.unique_input_record_identifier, s.input_title, s.given_key,
       {_repair_codes('s.given_key')} AS repaired_given_key, keys.k AS computed_key,
       coalesce(keys.k = {_repair_codes('s.given_key')}, false) AS agrees
FROM s LEFT JOIN keys ON s.input_title IS NOT DISTINCT FROM keys.t
"""

VALIDATE_USAGE_REPORTS_SQL = f"""
SELECT *,
  CASE WHEN unique_input_record_identifier IS NULL OR unique_input_record_identifier = '' THEN 'missing_id'
       WHEN input_title IS NULL OR input_title = '' THEN 'missing_title'
       WHEN played_at IS NULL THEN 'missing_played_at'
       WHEN received_at < played_at THEN 'received_before_played'
       WHEN play_count IS NULL OR play_count < 0 THEN 'bad_play_count' END AS reject_reason
FROM ({_REPORTS_TRIMMED})
"""

DEDUP_USAGE_REPORTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_input_record_identifier
    ORDER BY received_at DESC, input_title ASC NULLS LAST, input_writers ASC NULLS LAST,
             input_performers ASC NULLS LAST, licensee ASC NULLS LAST, played_at ASC NULLS LAST,
             play_count ASC NULLS LAST) AS rn
  FROM ({_REPORTS_TRIMMED}) WHERE unique_input_record_identifier IS NOT NULL
) WHERE rn = 1
"""

DUPLICATE_REPORT_LINES_SQL = """
SELECT unique_input_record_identifier, input_title, input_writers, input_performers, licensee,
       played_at, received_at, play_count, count(*) AS copies
FROM usage_reports GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_REPORT_IDS_SQL = f"""
WITH r AS (SELECT * FROM ({_REPORTS_TRIMMED}) WHERE unique_input_record_identifier IS NOT NULL),
v AS (SELECT DISTINCT unique_input_record_identifier, input_title, input_writers, input_performers,
             licensee, played_at, play_count FROM r)
SELECT v.unique_input_record_identifier, v.versions, t.first_received, t.last_received
FROM (SELECT unique_input_record_identifier, count(*) AS versions FROM v GROUP BY 1 HAVING count(*) >= 2) v
JOIN (SELECT unique_input_record_identifier, min(received_at) AS first_received,
             max(received_at) AS last_received FROM r GROUP BY 1) t USING (unique_input_record_identifier)
"""

ORPHAN_LOOKUP_CODES_SQL = f"""
SELECT {_repair_codes('lookup_key')} AS lookup_key, lookup_song_code, count(*) AS lookup_rows
FROM ({_LOOKUP_TRIMMED}) l
WHERE NOT EXISTS (SELECT 1 FROM ({_CATALOG_TRIMMED}) c WHERE c.database_song_code = l.lookup_song_code)
GROUP BY 1, 2
"""

CATALOG_CODES_WITHOUT_KEY_SQL = f"""
SELECT database_song_code, min(database_song_title) AS database_song_title, count(*) AS catalog_rows
FROM ({_CATALOG_TRIMMED}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_LOOKUP_TRIMMED}) l WHERE l.lookup_song_code = c.database_song_code)
GROUP BY 1
"""

LOOKUP_KEY_DRIFT_SQL = f"""
WITH pairs AS ({_PAIRS}),
titles AS (SELECT DISTINCT database_song_code, database_song_title FROM ({_CATALOG_TRIMMED})
           WHERE database_song_title IS NOT NULL),
{_key_ctes("SELECT database_song_title AS t FROM titles", "keys")}
SELECT p.lookup_song_code, p.lookup_key, t.database_song_title, keys.k AS computed_key
FROM pairs p JOIN titles t ON p.lookup_song_code = t.database_song_code
JOIN keys ON keys.t = t.database_song_title
WHERE keys.k <> p.lookup_key
"""

CATALOG_DUPLICATE_CODES_SQL = f"""
WITH per_row AS (
  SELECT database_song_code, database_song_title, database_song_writers, count(*) AS n
  FROM ({_CATALOG_TRIMMED}) GROUP BY ALL
)
SELECT database_song_code, CAST(sum(n) AS BIGINT) AS catalog_rows, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM per_row GROUP BY 1 HAVING sum(n) >= 2
"""

TITLE_KEY_COLLISIONS_SQL = f"""
WITH c AS (SELECT DISTINCT database_song_code, database_song_title FROM ({_CATALOG_TRIMMED})
           WHERE database_song_title IS NOT NULL),
{_key_ctes("SELECT database_song_title AS t FROM c", "keys")}
SELECT keys.k AS key, count(DISTINCT c.database_song_title) AS distinct_titles,
       count(DISTINCT c.database_song_code) AS codes
FROM c JOIN keys ON keys.t = c.database_song_title
GROUP BY 1 HAVING count(DISTINCT c.database_song_title) >= 2
"""

_REPORT_KEY_ROWS = f"""
{_key_ctes("SELECT trim(input_title, ' ') AS t FROM usage_reports", "keys")},
rows_keyed AS (
  SELECT u.unique_input_record_identifier, keys.k AS key
  FROM ({_REPORTS_TRIMMED}) u JOIN keys ON u.input_title = keys.t
),
lookup_codes AS (SELECT lookup_key, count(*) AS lookup_codes FROM ({_PAIRS}) GROUP BY 1)"""

NEAR_MISS_KEYS_SQL = f"""
WITH {_REPORT_KEY_ROWS},
misses AS (
  SELECT key, count(*) AS report_rows FROM rows_keyed
  WHERE key IS NOT NULL AND key <> '' AND key NOT IN (SELECT lookup_key FROM lookup_codes)
  GROUP BY 1
)
SELECT m.key AS report_key, l.lookup_key, m.report_rows, l.lookup_codes
FROM misses m JOIN lookup_codes l
  ON abs(length(m.key) - length(l.lookup_key)) <= 1 AND levenshtein(m.key, l.lookup_key) = 1
"""

BLOCK_SIZE_PROFILE_SQL = f"""
WITH {_REPORT_KEY_ROWS},
report_keys AS (SELECT key, count(*) AS report_rows FROM rows_keyed
                WHERE unique_input_record_identifier IS NOT NULL AND key IS NOT NULL GROUP BY 1)
SELECT l.lookup_key, r.report_rows, l.lookup_codes, r.report_rows * l.lookup_codes AS candidate_pairs
FROM lookup_codes l JOIN report_keys r ON r.key = l.lookup_key
"""

HOT_KEYS_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY candidate_pairs DESC, lookup_key) AS INTEGER) AS rank,
       lookup_key, report_rows, lookup_codes, candidate_pairs
FROM ({BLOCK_SIZE_PROFILE_SQL}) ORDER BY rank LIMIT 20
"""

DAILY_REPORT_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS report_rows,
       count(DISTINCT unique_input_record_identifier) AS distinct_ids,
       CAST(coalesce(sum(CASE WHEN play_count > 0 THEN play_count END), 0) AS BIGINT) AS plays
FROM ({_REPORTS_TRIMMED}) GROUP BY 1
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT licensee, count(*) AS report_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(played_at) > 604800000000) AS late_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us(played_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM ({_REPORTS_TRIMMED}) GROUP BY 1
"""

_SONG_TOKENS = (
    f"SELECT DISTINCT database_song_code, unnest({_tokens('database_song_writers')}) AS writer_token "
    f"FROM ({_CATALOG_TRIMMED}) WHERE database_song_writers IS NOT NULL"
)

WRITER_TOKEN_INDEX_SQL = f"""
SELECT writer_token, count(*) AS codes, list_sort(list(database_song_code)) AS codes_list
FROM ({_SONG_TOKENS}) GROUP BY 1
"""

BUILD_TITLE_INDEX_SQL = f"""
WITH c AS (SELECT * FROM ({_CATALOG_TRIMMED}) WHERE database_song_title IS NOT NULL),
{_key_ctes("SELECT database_song_title AS t FROM c", "keys")}
SELECT keys.k AS key, c.database_song_code, count(*) AS catalog_rows
FROM c JOIN keys ON keys.t = c.database_song_title GROUP BY 1, 2
"""

_PROFILED = {
    "usage_reports": (
        ("unique_input_record_identifier", True), ("input_title", True), ("input_writers", True),
        ("input_performers", True), ("licensee", True), ("played_at", False), ("received_at", False),
        ("play_count", False),
    ),
    "title_lookup": (
        ("lookup_key", True), ("database_song_code", True), ("database_abb05v_writers", True),
        ("usage_count", True),
    ),
    "song_codes": (("database_song_code", True), ("database_song_title", True), ("database_song_writers", True)),
    "matched_sample": tuple(
        (c, True)
        for c in (
            "unique_input_record_identifier", "input_title", "lookup_key", "input_writers",
            "input_performers", "database_song_code", "database_song_title", "database_song_writers",
        )
    ),
}
_BLANK = r"'^[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]*$'"


def _column_profile() -> str:
    parts = []
    for table, columns in _PROFILED.items():
        for column, is_text in columns:
            blank = f"count(*) FILTER (WHERE regexp_matches({column}, {_BLANK}))" if is_text else "0"
            longest = f"CAST(max(length({column})) AS INTEGER)" if is_text else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({column}) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
                f"count(DISTINCT {column}) AS distinct_count, {longest} AS max_length FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile()

# Every job with a reference statement, by job name.
REFERENCE_SQL: dict[str, str] = {
    "load_usage_reports": LOAD_USAGE_REPORTS_SQL,
    "load_title_lookup": LOAD_TITLE_LOOKUP_SQL,
    "load_song_codes": LOAD_SONG_CODES_SQL,
    "load_matched_sample": LOAD_MATCHED_SAMPLE_SQL,
    "repair_mojibake": REPAIR_MOJIBAKE_SQL,
    "title_key": TITLE_KEY_SQL,
    "title_stage_trace": TITLE_STAGE_TRACE_SQL,
    "repair_lookup_codes": REPAIR_LOOKUP_CODES_SQL,
    "clean_input_writers": CLEAN_INPUT_WRITERS_SQL,
    "tokenize_catalog_writers": TOKENIZE_CATALOG_WRITERS_SQL,
    "normalize_song_code": NORMALIZE_SONG_CODE_SQL,
    "block_candidates": BLOCK_CANDIDATES_SQL,
    "attach_catalog": ATTACH_CATALOG_SQL,
    "writer_score": WRITER_SCORE_SQL,
    "gold_key_fidelity": GOLD_KEY_FIDELITY_SQL,
    "validate_usage_reports": VALIDATE_USAGE_REPORTS_SQL,
    "dedup_usage_reports": DEDUP_USAGE_REPORTS_SQL,
    "duplicate_report_lines": DUPLICATE_REPORT_LINES_SQL,
    "conflicting_report_ids": CONFLICTING_REPORT_IDS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "orphan_lookup_codes": ORPHAN_LOOKUP_CODES_SQL,
    "catalog_codes_without_key": CATALOG_CODES_WITHOUT_KEY_SQL,
    "lookup_key_drift": LOOKUP_KEY_DRIFT_SQL,
    "catalog_duplicate_codes": CATALOG_DUPLICATE_CODES_SQL,
    "title_key_collisions": TITLE_KEY_COLLISIONS_SQL,
    "near_miss_keys": NEAR_MISS_KEYS_SQL,
    "block_size_profile": BLOCK_SIZE_PROFILE_SQL,
    "hot_keys_top": HOT_KEYS_TOP_SQL,
    "daily_report_volume": DAILY_REPORT_VOLUME_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "writer_token_index": WRITER_TOKEN_INDEX_SQL,
    "build_title_index": BUILD_TITLE_INDEX_SQL,
}
