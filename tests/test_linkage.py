"""The whole linkage on a small hand-built case, from files to a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cuelink.operators import matching
from cuelink.sources import tables as src

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

# Made-up report lines, index and catalog for the test.  Ids are out of
# order on purpose: rows must come back in input order.
INPUT = [
    ("r9", "Singing Om", "John Smith,Robinson James"),
    ("r2", "Tooth Fairy", "Ann Lee"),
    ("r7", "Dream On", "Steven Tyler"),
    ("r4", "Hello", None),
    ("r5", "No Such Song", "Ann Lee"),
    ("r1", "Kiss", "Ann Lee"),
    ("r3", "2003", "Ann Lee"),
    (None, "Hello", "Ann Lee"),
]
LOOKUP = [
    ("SINGINOM", "C1"), ("SINGINOM", "C2"), ("TOOTHFAIRY", "C3"), ("TOOTHFAIRY", "C4"),
    ("D05AMON", "C5"), ("HELO", "C6"), ("HELO", "C7"), ("2003", "C8"), ("KIS", "C9"),
]
CATALOG = [
    ("C1", "SINGING OM", "ROBINSON A/JAMES B"),
    ("C2", "Singing Om", "JOHN SMITH"),
    ("C3", "TOOTH FAIRY", "LEE A"),
    ("C4", "Tooth Fairy", "LEE A"),
    ("C5", "DREAM ON", "JONES K"),
    ("C6", "HELLO", "SMITH J"),
    ("C7", "HELLO", "JONES K"),
    ("C8", "2003", "LEE A"),
]
GOLD = [("r9", "SINGINOM", "C1"), ("r2", "TOOTHFAIRY", "C3"), ("r7", "D05AMON", "C5")]

EXPECTED = [
    ("r9", "Singing Om", "SINGINOM", "SINGINOM", "C1", "SINGING OM", "ROBINSON A/JAMES B", "1", "1"),
    ("r2", "Tooth Fairy", "TOOTHFAIRY", "TOOTHFAIRY", "C4", "Tooth Fairy", "LEE A", "1", ""),
    ("r7", "Dream On", "DREAMON", "D05AMON", "C5", "DREAM ON", "JONES K", "", "1"),
    ("r4", "Hello", "HELO", None, "C6", "HELLO", "SMITH J", "", ""),
    ("r5", "No Such Song", "NOSUCHSONG", None, None, None, None, "", ""),
    ("r1", "Kiss", "KIS", None, None, None, None, "", ""),
    ("r3", "2003", "2003", None, None, None, None, "", ""),
]


def _write_tsv(path: str, header: list[str], rows: list[tuple]) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join("" if v is None else v for v in r) + "\n")
    return path


@pytest.fixture(scope="module")
def delivered():
    """The four tables as delivered text files; the sample's sixth header is blank."""
    folder = tempfile.mkdtemp(prefix="run-delivered-")
    report_rows = [
        (i, t, w, "Someone", "Radio", "2025-03-01 00:00:00", "2025-03-02 00:00:00", "1") for i, t, w in INPUT
    ]
    sample_rows = [(i, t, k, w, "Someone", c, "", "") for (i, k, c) in GOLD for (j, t, w) in INPUT if j == i]
    return {
        "usage_reports": _write_tsv(
            f"{folder}/usage_reports.tsv",
            ["unique_input_record_identifier", "input_title", "input_writers", "input_performers",
             "licensee", "played_at", "received_at", "play_count"],
            report_rows,
        ),
        "title_lookup": _write_tsv(
            f"{folder}/title_lookup.tsv",
            ["lookup_key", "database_song_code", "database_abb05v_writers", "usage_count"],
            [(k, c, "X", "007") for k, c in LOOKUP],
        ),
        "song_codes": _write_tsv(
            f"{folder}/song_codes.tsv",
            ["database_song_code", "database_song_title", "database_song_writers"],
            CATALOG,
        ),
        "matched_sample": _write_tsv(
            f"{folder}/matched_sample.tsv",
            ["unique_input_record_identifier", "input_title", "lookup_key", "input_writers",
             "input_performers", "", "database_song_title", "database_song_writers"],
            sample_rows,
        ),
    }


def test_loaders_keep_text_as_text(spark, delivered):
    t = src.load_tables(spark, delivered)
    assert t["title_lookup"].select("usage_count").distinct().first()[0] == "007"
    assert t["matched_sample"].columns[5] == "database_song_code_matched400"
    assert t["usage_reports"].schema["played_at"].dataType.typeName() == "timestamp"


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("1", "x")], "unique_input_record_identifier string, input_title string")
    with pytest.raises(src.MissingColumnsError):
        src.load_usage_reports(df)
    short = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(src.MissingColumnsError):
        src.load_matched_sample(short)


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  a\t ", "   ", None)], "a string, b string, c string")
    row = src.trim_all_cells(df).first()
    assert (row.a, row.b, row.c) == ("a\t", "", None)


def test_tie_break_is_stable_under_repartitioning(spark, delivered):
    t = src.load_tables(spark, delivered)
    base = matching.best_match(t["usage_reports"], t["title_lookup"], t["song_codes"])
    spread = matching.best_match(
        t["usage_reports"].repartition(5), t["title_lookup"].repartition(3), t["song_codes"].repartition(4)
    )
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, spread.collect()), key=str)


def test_repeated_ids_pool_candidates(spark):
    # Made-up lines: one id sent twice, with a correction of its title.
    reports = spark.createDataFrame(
        [("a", "Helo", "Ann Lee", T0), ("a", "Tooth Fairy", "Ann Lee", T0 + dt.timedelta(days=1))],
        "unique_input_record_identifier string, input_title string, input_writers string, received_at timestamp",
    )
    lookup = spark.createDataFrame([("HELO", "C6", None), ("TOOTHFAIRY", "C4", None)],
                                   "lookup_key string, lookup_song_code string, lookup_writers string")
    catalog = spark.createDataFrame([("C6", "HELLO", "SMITH J"), ("C4", "Tooth Fairy", "LEE A")],
                                    "database_song_code string, database_song_title string, database_song_writers string")
    row = matching.best_match(reports, lookup, catalog).first()
    assert (row.database_song_code, row.input_title, row.similarity) == ("C4", "Tooth Fairy", 10399)


def _blank(v):
    return "" if v is None else v.strip()


def test_text_input_edge_cases(spark):
    """Ragged rows, quotes and leading zeros in a delivered text file."""
    # Made-up lines, deliberately malformed for the test.
    folder = tempfile.mkdtemp(prefix="run-ragged-")
    path = f"{folder}/reports.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("unique_input_record_identifier\tinput_title\tinput_writers\tinput_performers\n")
        f.write("007\t  Padded Title  \tAnn Lee\tBand\n")
        f.write('008\tHe said "hi"\tAnn Lee\n')
        f.write("009\tToo\tMany\tFields\tHere\n")
        f.write("010\tBad Time\tAnn Lee\tBand\n")
    df = src.load_usage_reports(src.read_table(spark, path))
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == ("007", "Padded Title", "Ann Lee", "Band")
    assert rows[1][0] == "008" and rows[1][3] is None
    assert rows[2] == ("009", "Too", "Many", "Fields")
    typed = src.load_usage_reports(
        src.read_table(spark, path).withColumn("played_at", src.F.lit("not a time"))
    )
    assert typed.where("played_at IS NULL").count() == 4
