"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from panelcast import jobs
from panelcast.sql import load, oracle_queries
from tests.compare import same_rows

TABLES = ("restaurant_sales", "sales_revisions", "cuisine_trend")


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    ok, why = same_rows([tuple(r) for r in df.collect()], _duck(folder, load(name)))
    assert ok, f"{name} at {scale}: {why}"
