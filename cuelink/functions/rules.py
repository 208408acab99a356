"""Fixed rule tables of the linkage.

Keys built here are compared with a title index that another system built with
the same rules, so the values and their order must not change: any
"improvement" loses matches.  Every table is plain data so that callers can
pass their own.
"""

from __future__ import annotations

# Mis-encoded text repair: UTF-8 bytes that were decoded as Latin-1 become the
# ASCII letter they stood for.  Applied in this order, each pair replacing every
# occurrence of its source text.  Escapes are used because several of the
# characters (no-break space, soft hyphen, a C1 control) are invisible.
MOJIBAKE_REPLACEMENTS: tuple[tuple[str, str], ...] = (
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
)

# Title-key word rules, as (Java regex, replacement) pairs applied in order.
# They are case-sensitive and run before upper-casing, so an all-capitals
# title skips them.

# Bracketed parts are deleted with their content; brackets do not nest.
BRACKET_RULES: tuple[str, ...] = (
    r"(?s)\(.*?\)",
    r"(?s)\[.*?]",
)

# A word ending in "ing" loses its final "g".  The look-arounds give the word
# boundary its Unicode meaning: no letter, digit or underscore of any script
# may touch the match, while the word itself is ASCII (\w).
ING_RULE: tuple[str, str] = (r"(?<![\p{L}\p{Nd}_])(\w*)ing(?![\p{L}\p{Nd}_])", "$1in")

# Articles of English, Italian, German, French and Spanish, and "St. ".
ARTICLE_RULES: tuple[tuple[str, str], ...] = (
    ("The ", ""),
    (" the ", " "),
    ("^A ", ""),
    (" A ", " "),
    (" a ", " "),
    ("^Il ", ""),
    ("^Ein ", ""),
    ("^Un ", ""),
    ("La ", ""),
    ("^El ", ""),
    ("^Das ", ""),
    (r"St\. ", ""),
)

# Spellings of "and" that become "&".
CONJUNCTION_RULES: tuple[tuple[str, str], ...] = (
    (" and ", "&"),
    ("And ", "&"),
    (" 'n' ", "&"),
    (" n' ", "&"),
)

# Endings and spellings.
ENDING_RULES: tuple[tuple[str, str], ...] = (
    (" les$", ""),
    ("s$", ""),
    (" Part ", "PT"),
    ("lize", "lise"),
)

# After upper-casing, a run of one letter collapses to one, except E, I and O.
# Digits never collapse.
REPEAT_RULE: tuple[str, str] = (r"([A-DF-HJ-NP-Z])\1+", "$1")

# Characters a key may keep, and its length.
KEY_DROP_PATTERN = r"[^a-zA-Z0-9&]"
KEY_MAX_LENGTH = 25

# Characters the Java String.trim of the key rules strips at both ends.
JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The title index stored some letter pairs as digits.  Repair, in this order.
LOOKUP_CODE_REPAIRS: tuple[tuple[str, str], ...] = (
    ("03", "PM"),
    ("04", "NC"),
    ("05", "RE"),
    ("06", "OC"),
)

# Reported writers keep only these characters after upper-casing.
INPUT_WRITER_DROP_PATTERN = r"[^a-zA-Z ,]"

# Catalog writer fields split at these characters; shorter pieces are dropped.
CATALOG_WRITER_SPLIT_PATTERN = r"[-/ ]"
MIN_WRITER_TOKEN_LENGTH = 2

# Writer score: a base, points for every catalog token found in the reported
# writers (a fixed part and a part per character), and a penalty for every
# token not found.  NULL writers on either side score NULL_WRITER_SCORE.
WRITER_SCORE_BASE = 99
WRITER_HIT_POINTS = 10000
WRITER_HIT_POINTS_PER_CHAR = 100
WRITER_MISS_POINTS = -1
NULL_WRITER_SCORE = 0

# Title distance when either title is NULL.
NULL_TITLE_DISTANCE = 999

# Short song codes of the hand-matched sample: drop one leading "1", then all
# leading zeros.
SHORT_CODE_PATTERN = r"^1?0*"
