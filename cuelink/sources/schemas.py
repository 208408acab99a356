"""Schemas of the four delivered tables and of the match report."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

USAGE_REPORTS = T.StructType(
    [
        T.StructField("unique_input_record_identifier", S),
        T.StructField("input_title", S),
        T.StructField("input_writers", S),
        T.StructField("input_performers", S),
        T.StructField("licensee", S),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("play_count", T.IntegerType()),
    ]
)
USAGE_REPORTS_REQUIRED = (
    "unique_input_record_identifier",
    "input_title",
    "input_writers",
    "input_performers",
)

# The delivered title index, as stored.
TITLE_LOOKUP = T.StructType(
    [
        T.StructField("lookup_key", S),
        T.StructField("database_song_code", S),
        T.StructField("database_abb05v_writers", S),
        T.StructField("usage_count", S),
    ]
)
# Loaded names: code and writers are renamed so they never collide with the catalog.
TITLE_LOOKUP_RENAMES = {
    "database_song_code": "lookup_song_code",
    "database_abb05v_writers": "lookup_writers",
}
TITLE_LOOKUP_REQUIRED = ("lookup_key", "lookup_song_code", "lookup_writers")
TITLE_LOOKUP_COLUMNS = ("lookup_key", "lookup_song_code", "lookup_writers", "usage_count")

SONG_CODES = T.StructType(
    [
        T.StructField("database_song_code", S),
        T.StructField("database_song_title", S),
        T.StructField("database_song_writers", S),
    ]
)
SONG_CODES_REQUIRED = ("database_song_code", "database_song_title", "database_song_writers")

MATCHED_SAMPLE = T.StructType(
    [
        T.StructField("unique_input_record_identifier", S),
        T.StructField("input_title", S),
        T.StructField("lookup_key", S),
        T.StructField("input_writers", S),
        T.StructField("input_performers", S),
        T.StructField("database_song_code", S),
        T.StructField("database_song_title", S),
        T.StructField("database_song_writers", S),
    ]
)
# Loaded names, by position: the sixth header is blank in delivered text files.
MATCHED_SAMPLE_COLUMNS = (
    "unique_input_record_identifier_matched400",
    "input_title_matched400",
    "lookup_key_matched400",
    "input_writers_matched400",
    "input_performers_matched400",
    "database_song_code_matched400",
    "database_song_title_matched400",
    "database_song_writers_matched400",
)

MATCH_REPORT_COLUMNS = (
    "unique_input_record_identifier",
    "input_title",
    "lookup_key",
    "lookup_key_given",
    "database_song_code",
    "database_song_title",
    "database_song_writers",
)

BEST_MATCH_COLUMNS = (
    "unique_input_record_identifier",
    "input_title",
    "my_lookup_key",
    "database_song_code",
    "database_song_title",
    "database_song_writers",
    "similarity",
    "distance",
)

ID = "unique_input_record_identifier"
