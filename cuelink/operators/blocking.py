"""Blocking: from report lines to their candidate songs.

A report line meets only the songs whose index key equals its title key, so
the linkage is an equi-join instead of all pairs.  Both sides are cut to the
columns the match needs, and duplicate (key, code) pairs and catalog rows go
before the joins multiply them.  Spark chooses the join algorithm from sizes
(broadcasting the song side only while it is small, sort-merge beyond that),
and adaptive execution splits a key that holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuelink.functions import text
from cuelink.operators import skew
from cuelink.sources.schemas import ID


def keyed_reports(reports: DataFrame) -> DataFrame:
    """Loaded report lines with a non-NULL id and their title key ``my_lookup_key``."""
    return reports.where(F.col(ID).isNotNull()).withColumn(
        "my_lookup_key", text.title_key("input_title")
    )


def repaired_lookup(lookup: DataFrame) -> DataFrame:
    """The loaded title index with its digit damage undone in keys and writers."""
    return lookup.withColumns(
        {
            "lookup_key": text.repair_lookup_codes("lookup_key"),
            "lookup_writers": text.repair_lookup_codes("lookup_writers"),
        }
    )


def lookup_pairs(lookup: DataFrame) -> DataFrame:
    """Distinct (repaired key, code) pairs of the index; NULL keys match nothing."""
    return (
        repaired_lookup(lookup.select("lookup_key", "lookup_song_code", "lookup_writers"))
        .where(F.col("lookup_key").isNotNull())
        .select("lookup_key", "lookup_song_code")
        .distinct()
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with their writer tokens, made once per song."""
    return (
        catalog.select("database_song_code", "database_song_title", "database_song_writers")
        .where(F.col("database_song_code").isNotNull())
        .distinct()
        .withColumn("writer_tokens", text.writer_tokens("database_song_writers"))
    )


def candidate_songs(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (key, code) of the index with each catalog row of its code, or NULLs.

    Columns: lookup_key, lookup_song_code, database_song_code,
    database_song_title, database_song_writers, writer_tokens.
    """
    pairs = lookup_pairs(lookup)
    songs = catalog_entries(catalog)
    return pairs.join(
        songs, pairs["lookup_song_code"] == songs["database_song_code"], "left"
    )


def block_candidates(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each report line's candidate codes by exact key equality, lines without any kept.

    One row per distinct (id, my_lookup_key, lookup_song_code); a line whose
    key hits nothing gives one row with a NULL code.
    """
    keyed = keyed_reports(reports).select(ID, "my_lookup_key").distinct()
    joined = skew.salted_key_join(
        keyed, lookup_pairs(lookup), "my_lookup_key", "lookup_key", line_hot_keys(reports, lookup), [ID]
    )
    return joined.select(ID, "my_lookup_key", "lookup_song_code")


def line_hot_keys(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """The keys on which most (report line, code) pairs meet, for salting a join of lines and codes."""
    from cuelink.operators.quality import lookup_key_codes, report_key_counts

    return skew.hot_keys(report_key_counts(reports, require_id=True), lookup_key_codes(lookup))


def attach_catalog(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct candidates with each catalog title and writers of their code, or NULLs."""
    songs = catalog.select(
        "database_song_code", "database_song_title", "database_song_writers"
    ).distinct()
    joined = candidates.join(
        songs, candidates["lookup_song_code"] == songs["database_song_code"], "left"
    )
    return joined.select(
        ID,
        "my_lookup_key",
        "lookup_song_code",
        "database_song_code",
        "database_song_title",
        "database_song_writers",
    )
