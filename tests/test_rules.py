"""The string rules, one vector at a time, evaluated by Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuelink.functions import text

TITLE_KEYS = [
    ("Jekyll & Hyde", "JEKYL&HYDE"),
    ("Singing Om", "SINGINOM"),
    ("N'importe quel gars", "NIMPORTEQUELGAR"),
    ("Romeo And Juliet (Love Theme)", "ROMEO&JULIET"),
    ("Tooth Fairy", "TOOTHFAIRY"),
    ("Electric Blues / Old Fashioned Melody", "ELECTRICBLUESOLDFASHIONED"),
    ("Un mundo de zurdos", "MUNDODEZURDO"),
    ("hello", "HELO"),
    ("i singing thing", "ISINGINTHIN"),
    # Mis-encoded letters are repaired; correctly encoded ones are dropped later.
    ("CafÃ©", "CAFE"),
    ("Café", "CAF"),
    ("Mädchen", "MADCHEN"),
    ("Songs [Live] (Edit)", "SONG"),
    ("a (b (c) d) e", "ADE"),
    ("(Intro)", ""),
    ("The Long and Winding Road", "LONG&WINDINROAD"),
    ("THE WINDING ROADS", "THEWINDINGROADS"),
    ("éing", "ING"),
    ("Into The Night", "INTONIGHT"),
    ("Over the Hill", "OVERHIL"),
    ("A Day In A Life", "DAYINLIFE"),
    ("Just a Girl", "JUSTGIRL"),
    ("St. Louis Blues", "LOUISBLUE"),
    ("Il Mondo", "MONDO"),
    ("Ein Lied", "LIED"),
    ("El Paso", "PASO"),
    ("Das Boot", "BOOT"),
    ("Viva La Vida", "VIVAVIDA"),
    ("Rock 'n' Roll", "ROCK&ROL"),
    ("Rock n' Roll", "ROCK&ROL"),
    ("Aime les", "AIME"),
    ("Kiss", "KIS"),
    ("Suite Part 2", "SUITEPT2"),
    ("Realize", "REALISE"),
    ("Last Time", "LASTTIME"),
    ("Aaron 1100", "ARON1100"),
    ("Straße", "STRASE"),
    # Anchored articles go only at the very start, once.
    ("A A Song", "ASONG"),
    # Java's $ also matches before a final line terminator.
    ("Hits\u0085", "HIT"),
    (None, None),
]


def _eval(spark, expr_fn, values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("a"))).collect()]


def test_title_keys(spark):
    got = _eval(spark, text.title_key, [t for t, _ in TITLE_KEYS])
    assert got == [k for _, k in TITLE_KEYS]


def test_mojibake_is_not_accent_folding(spark):
    values = ["CafÃ©", "MÃ¤dchen", "Mädchen", "Café", None, "Plain"]
    got = _eval(spark, text.repair_mojibake, values)
    assert got == ["Cafe", "Madchen", "Madchen", "Café", None, "Plain"]


def test_lookup_code_repair(spark):
    values = ["D05AMON", "DA04E", "R06K", "2003", None]
    assert _eval(spark, text.repair_lookup_codes, values) == ["DREAMON", "DANCE", "ROCK", "20PM", None]


@pytest.mark.parametrize(
    "writers, cleaned",
    [
        ("Aaron Sledge,Ayaamii Sledge", "AARON SLEDGE,AYAAMII SLEDGE"),
        ("Julie AubÃ\u0083Â©,Katrine NoÃ\u0083Â«l,Vivianne Roy", "JULIE AUBE,KATRINE NOEL,VIVIANNE ROY"),
        ("Café", "CAF"),
        ("Pat O'Brien", "PAT OBRIEN"),
        (None, None),
    ],
)
def test_clean_input_writers(spark, writers, cleaned):
    assert _eval(spark, text.clean_input_writers, [writers]) == [cleaned]


def test_catalog_tokens(spark):
    got = _eval(spark, text.writer_tokens, ["DAVIDSON D/AKINS R/FARR T/HAYSLIP B", "CORSTEN FERRY", "SMITH J/SMITH K", None])
    assert got == [["DAVIDSON", "AKINS", "FARR", "HAYSLIP"], ["CORSTEN", "FERRY"], ["SMITH"], None]


SCORES = [
    ("John Smith,Robinson James", "JOHN SMITH", 20999),
    ("John Smith,Robinson James", "ROBINSON/JAMES", 21399),
    ("John Smith,Robinson James", "ROBINSON/JAMES/ANNA", 21398),
    ("Joanna Lee", "ANN B", 10399),
    ("Jean-Luc Roy", "JEAN-LUC", 20799),
    ("John Smith", "SMITH J/SMITH K", 10599),
    ("John Smith", "J/K", 99),
    ("John Smith", "Smith J", 98),
    ("Pat O'Brien", "O'BRIEN P", 98),
    ("Julie AubÃ©", "AUBE J", 10499),
    ("Julie AubÃ©", "AUBÃ© J", 98),
    (None, "SMITH J", 0),
    ("John Smith", None, 0),
]


def test_writer_scores(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in SCORES], "w string, c string")
    got = [
        r[0]
        for r in df.select(
            text.writer_score(text.clean_input_writers("w"), text.writer_tokens("c"))
        ).collect()
    ]
    assert got == [s for _, _, s in SCORES]


def test_title_distance(spark):
    df = spark.createDataFrame(
        [("Tooth Fairy", "TOOTH FAIRY"), ("Hello", "HELLO"), ("é", "e"), (None, "x"), ("x", None)],
        "a string, b string",
    )
    got = [r[0] for r in df.select(text.title_distance("a", "b")).collect()]
    assert got == [8, 4, 1, 999, 999]


def test_short_codes(spark):
    got = _eval(spark, text.short_song_code, ["1000123", "000123", "123", "1000", "C1", None])
    assert got == ["123", "123", "23", "", "C1", None]


def test_stages_end_in_the_key(spark):
    df = spark.createDataFrame([("The Singing Kiss (Live)",)], "a string")
    stages = text.title_key_stages(F.col("a"))
    row = df.select(*[c.alias(n) for n, c in stages]).first().asDict()
    assert row == {
        "after_mojibake": "The Singing Kiss (Live)",
        "after_brackets": "The Singing Kiss",
        "after_ing": "The Singin Kiss",
        "after_articles": "Singin Kiss",
        "after_conjunctions": "Singin Kiss",
        "after_endings": "Singin Kis",
        "after_case": "SINGIN KIS",
        "my_lookup_key": "SINGINKIS",
    }
