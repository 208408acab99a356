"""Monthly statements and their adjustments against plain totals."""

from __future__ import annotations

import brute
import pandas as pd
import pytest

from cuelink.operators import statements

ID = "unique_input_record_identifier"


def plain_reason(row):
    if not brute.none(row[ID]):
        return "missing_id"
    if not brute.none(row["input_title"]):
        return "missing_title"
    if brute.none(row["played_at"]) is None:
        return "missing_played_at"
    if row["received_at"] < row["played_at"]:
        return "received_before_played"
    plays = brute.none(row["play_count"])
    return "bad_play_count" if plays is None or plays < 0 else None


def plain_statement(good, lookup, catalog):
    best = brute.best_match(good, lookup, catalog)
    out = {}
    for row in brute.current_lines(good).to_dict("records"):
        key = (row["licensee"], row["played_at"].date().replace(day=1), best[row[ID]][2])
        ids, plays = out.get(key, (0, 0))
        out[key] = (ids + 1, plays + int(row["play_count"]))
    return out


def test_equal_statements_need_no_adjustment(spark):
    rows = spark.createDataFrame([("radio", None, None, 1, 2), (None, None, "a", 1, 0)], statements.STATEMENT_SCHEMA)
    assert statements.statement_changes(rows, rows).count() == 0
    missing = {r.database_song_code: r.plays_change for r in statements.statement_changes(rows, rows.limit(0)).collect()}
    assert missing == {None: -2, "a": 0}
