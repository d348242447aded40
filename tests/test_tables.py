"""Tables that are replaced and updated at a fixed place, and quantiles of repeated values."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcast import jobs
from panelcast.operators.quantiles import exact_quantiles
from panelcast.sources import tables
from panelcast.sources.feed import PANEL_KEY
from panelcast.session import run_dir

SCHEMA = "RN long, YEAR int, MONTH int, amount double"


def _rows(table):
    return sorted(map(tuple, table.collect()))


def test_updates_touch_only_changed_months(spark):
    path = run_dir(spark, "test_table")
    first = [(1, 2020, 1, 5.0), (2, 2020, 1, 6.0), (1, 2020, 2, 7.0)]
    table = tables.replace_table(spark.createDataFrame(first, SCHEMA), path)
    assert _rows(table) == sorted(first)
    news = spark.createDataFrame([(1, 2020, 1, 5.0), (1, 2020, 2, None), (9, 2021, 3, 1.0)], SCHEMA)
    expected = [(1, 2020, 1, 5.0), (1, 2020, 2, None), (2, 2020, 1, 6.0), (9, 2021, 3, 1.0)]
    assert _rows(tables.update_table(news, path, PANEL_KEY)) == expected
    batch = {month: name for name, month in (f.split("/", 1) for f in tables._folders(spark, path))}
    assert batch["_YEAR=2020/_MONTH=2"] == batch["_YEAR=2021/_MONTH=3"]
    assert batch["_YEAR=2020/_MONTH=1"] != batch["_YEAR=2020/_MONTH=2"] and len(batch) == 3
    assert _rows(tables.update_table(news, path, PANEL_KEY)) == expected
    assert tables.versions(spark, f"{path}/commits") == [1, 2]  # nothing changed, nothing written
    assert tables.replace_table(news.limit(0), path).count() == 0


def test_a_failed_run_leaves_the_table_as_it_was(spark):
    path = run_dir(spark, "test_table")
    rows = [(1, 2020, 1, 5.0), (2, 2020, 2, 6.0)]
    tables.replace_table(spark.createDataFrame(rows, SCHEMA), path)
    broken = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "RN", "YEAR", "MONTH", "double(raise_error('made up for the test')) AS amount")
    with pytest.raises(Exception, match="made up for the test"):
        tables.replace_table(broken, path)
    assert _rows(tables.read_table(spark, path, broken.schema)) == rows


def test_running_the_jobs_twice_keeps_one_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job, name in ((jobs.ingest_forecast_panel, "current_panel"),
                      (jobs.apply_sales_revisions, "revised_panel")):
        first = job(spark, folder)
        rows = first.count()
        again = job(spark, folder)
        path = tables.table_dir(spark, name, folder)
        assert again.count() == rows
        assert tables.read_table(spark, path, again.schema).exceptAll(first).count() == 0


def test_quantiles_of_a_value_that_fills_most_rows(spark):
    rng = random.Random(3)
    values = {"hot": [4.0] * 900 + [rng.random() * 9 for _ in range(301)],
              "few": [1.0, 2.0, 3.0, 10.0], "one": [7.0], "same": [2.5] * 50}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("few", None)],
                               "g string, v double")
    got = {r.g: (r.n, r.q) for r in exact_quantiles(df, ["g"], "v", [0, 0.25, 0.5, 0.75, 1]).collect()}
    for g, vs in values.items():
        assert got[g][0] == len(vs)
        assert np.allclose(got[g][1], np.quantile(vs, [0, 0.25, 0.5, 0.75, 1]))
