"""Salting the key join for blocking keys that make most of the candidate pairs.

A key's work is its lines times its codes.  Adaptive execution splits a
join partition whose input is large, but a key with moderate input and a
large fan-out (thousands of lines, dozens of codes) still produces all its
pairs in one task.  So the pairs per key are counted first, and every key with
more than a thousandth of all pairs is salted: its lines spread over ``s``
salts by a hash and its index rows are repeated once per salt, so each (key,
salt) makes about a thousandth.  Fewer than a thousand keys can exceed that
share, so their list is small enough to broadcast at any size of the tables.
Results are the same as those of the plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
PARTS = 1000


def hot_keys(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """(_hot_key, _salts): the keys that make more than their share of the pairs.

    ``lines`` has (key, report_rows) and ``codes`` (lookup_key, lookup_codes),
    one row per key each.
    """
    pairs = lines.join(codes, lines["key"] == codes["lookup_key"]).select(
        "key", (F.col("report_rows") * F.col("lookup_codes")).alias("pairs")
    )
    share = (pairs.agg(F.sum("pairs")).first()[0] or 0) / PARTS
    top = pairs.where(F.col("pairs") > share).collect()
    rows = [(r["key"], math.ceil(r["pairs"] / share)) for r in top]
    return lines.sparkSession.createDataFrame(rows, "_hot_key string, _salts int")


def salted_key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: DataFrame,
    spread_by: Sequence[str],
    how: str = "left",
    keep_salt: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` on key (NULLs never match), salting hot keys.

    ``spread_by`` are left columns whose hash spreads a hot key's rows over
    its salts.  With ``keep_salt`` the salt stays as a column: rows that agree in
    ``spread_by`` lie together by key and salt, so grouping by these too needs no shuffle.
    """
    hot = F.broadcast(hot)
    salts = F.coalesce("_salts", F.lit(1))
    spread = left.join(hot, left[left_key].eqNullSafe(hot["_hot_key"]), "left").withColumn(
        SALT, F.pmod(F.xxhash64(*spread_by), salts).cast("int")
    ).drop("_hot_key", "_salts")
    repeated = right.join(hot, right[right_key] == hot["_hot_key"], "left").withColumn(
        "_rsalt", F.explode(F.sequence(F.lit(0), salts - 1))
    ).drop("_hot_key", "_salts")
    same_key = spread[left_key] == repeated[right_key]
    if how == "inner":
        # Null-safe equality: no NOT NULL filter on the key is inferred and pushed
        # down to run the key rules twice; the right side has no NULL keys.
        same_key = spread[left_key].eqNullSafe(repeated[right_key])
    joined = spread.join(repeated, same_key & (spread[SALT] == repeated["_rsalt"]), how).drop("_rsalt")
    return joined if keep_salt else joined.drop(SALT)
