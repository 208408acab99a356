"""Spark jobs against their reference statements run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from compare import assert_same_rows

from cuelink.plans import jobs
from cuelink.plans.reference_sql import REFERENCE_SQL
from cuelink.sources.tables import TABLE_NAMES


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).to_arrow_table().to_pandas()


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    want = duckdb_result(folder, REFERENCE_SQL[name])
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(got, want)
