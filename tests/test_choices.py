"""Choosing, checking and exporting forecasts: whole jobs over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.plans.backtest import backtest
from panelcast.session import run_dir
from panelcast.sources.feed import MissingColumnsError, REQUIRED_COLUMNS
from panelcast.sources.sinks import write_table

COVARIATES = ("AVG_MONTHLY_POPULATION", "RATING_CNT", "RATING_SCORE", "NUM_SEATS",
              "MAX_NUM_PEOPLE_FOR_RESERVATION")


def _months(n, start=2019):
    return [(start + i // 12, i % 12 + 1) for i in range(n)]


@pytest.fixture(scope="module")
def feed(spark):
    """Three categories: yearly season only, a steep line, and one of 15 months."""
    def value(name, i):
        season = 1 + 0.3 * math.sin(2 * math.pi * i / 12)
        return round({"season": 1e6 * season, "line": 1e5 * (1 + i), "short": 500.0 + i}[name])

    rows = [(name, y, m, float(value(name, i))) for name, n in
            (("season", 60), ("line", 60), ("short", 15)) for i, (y, m) in enumerate(_months(n))]
    df = spark.createDataFrame(rows, "CUISINE_CAT_1 string, YEAR int, MONTH int, target_amount double")
    return df.selectExpr("*", *[f"double(YEAR % 5 + MONTH) AS {c}" for c in COVARIATES])


def test_backtest_picks_the_model_that_fits(spark, feed):
    out = run_dir(spark, "test_backtest")
    got = {(r.CUISINE_CAT_1, r.model): r for r in backtest(feed, "CUISINE_CAT_1", out).collect()}
    assert len(got) == 9 and all(r.n_months == (3 if k == "short" else 12)
                                 for (k, _), r in got.items())
    best = {k: m for (k, m), r in got.items() if r.is_best}
    assert best == {"season": "seasonal", "line": "trend", "short": best["short"]}
    assert got["season", "seasonal"].mae == 0
    assert got["line", "seasonal"].mae == 1.2e6  # twelve steps behind
    assert got["short", "forest"].mae is None and got["short", "seasonal"].mae == 12
    assert all(r.rmse >= r.mae - 1e-9 for r in got.values() if r.mae is not None)

    ahead = spark.read.parquet(f"{out}/forecast")
    assert ahead.groupBy("CUISINE_CAT_1").count().filter("count <> 12").count() == 0
    line = ahead.filter("CUISINE_CAT_1 = 'line'").orderBy("ds").collect()
    assert line[0].ds == dt.date(2024, 1, 1) and line[0].model == "trend"
    assert all(abs(r.yhat / (1e5 * (61 + i)) - 1) < 0.1 for i, r in enumerate(line))


def test_held_out_months_do_not_reach_the_models(spark, feed):
    """Other totals in the hidden year change the errors, but no forecast of it."""
    last_year = F.col("YEAR") == 2023
    changed = feed.filter("CUISINE_CAT_1 <> 'short'").withColumn("target_amount", F.when(
        last_year, F.col("target_amount") + 7e7).otherwise(F.col("target_amount")))
    a, b = ({(r.CUISINE_CAT_1, r.model): r.mae for r in backtest(
        df, "CUISINE_CAT_1", run_dir(spark, "test_backtest")).collect()} for df in (feed, changed))
    for name in ("season", "line"):
        # All forecasts lie far below the raised totals, so errors grow by what was added
        # less the mean of the old signed errors, which the old absolute ones bound.
        for model in ("seasonal", "trend", "forest"):
            assert abs(b[name, model] - 7e7) <= a[name, model] + 1e-3


def _export(spark, data_root, path, drop=()):
    rows = jobs.current(spark, f"{data_root}/sf0.001").drop("loaded_at", *drop)
    write_table(rows.select(*reversed(rows.columns), F.lit(1).alias("extra")), path, "csv")
    return rows


def test_csv_export_comes_back_typed(spark, data_root, tmp_path):
    rows = _export(spark, data_root, str(tmp_path / "export.csv"))
    back = jobs.read_csv_export(spark, str(tmp_path / "export.csv"))
    assert back.dtypes == [(n, t) for n, t in REQUIRED_COLUMNS]
    text = [n for n, t in REQUIRED_COLUMNS if t == "string"]
    expected = rows.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
    assert back.exceptAll(expected).count() == expected.exceptAll(back).count() == 0


def test_csv_export_names_every_missing_column(spark, data_root, tmp_path):
    _export(spark, data_root, str(tmp_path / "short.csv"), drop=("CITY", "RN"))
    with pytest.raises(MissingColumnsError, match="(?s)RN.*CITY"):
        jobs.forecast_csv_export(spark, str(tmp_path / "short.csv"))
