"""Each query that SQL can state, against its reference SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from tickstream import queries
from tickstream.queries_sql import REFERENCE_SQL

TABLES = ("ticks", "tick_messages", "tick_lines", "partition_offsets", "snapshot_lines")
FUNCTIONS = {name: getattr(queries, name, None) for name in REFERENCE_SQL}
FUNCTIONS["approx_volume_leaders"] = queries.volume_leaders


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir}/../odd"
    import os

    if not os.path.isdir(folder):
        folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = FUNCTIONS[name](spark, folder).toPandas()
    expected = duck(folder, REFERENCE_SQL[name])
    assert_same_rows(got, expected)
