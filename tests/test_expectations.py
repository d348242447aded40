"""Jobs that hold totals against forecasts or break forecasts down, over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.plans.expectations import error_by_lead_time, sales_alerts, share_forecast
from panelcast.plans.forest_forecast import choose_inputs
from panelcast.session import run_dir

KEY, DEALER = "CUISINE_CAT_1", "sakaya_dealer_cd"
COVARIATES = ("AVG_MONTHLY_POPULATION", "RATING_CNT")
SMALL_GRID = {"n_estimators": [20], "max_depth": [None], "min_samples_split": [2],
              "min_samples_leaf": [1, 2]}


def _feed(spark, series):
    """One restaurant per key with the given totals, from January 2019 on."""
    rows = [(key, 2019 + i // 12, i % 12 + 1, None if y is None else float(y))
            for key, values in series.items() for i, y in enumerate(values)]
    return spark.createDataFrame(rows, f"{KEY} string, YEAR int, MONTH int, target_amount double")


def test_alerts_follow_the_latest_month_only(spark):
    line = [1e6 + 1e4 * i + 3e4 * math.sin(7 * i) for i in range(47)]
    feed = _feed(spark, {"as before": [*line, 1.47e6], "fell": [*line, 2e5], "rose": [*line, 4e6],
                         "closed": line, "unknown": [*line, None], "new": [5.0]})
    # "new" has one month, and "closed" none in the latest one.
    got = {r[KEY]: r for r in sales_alerts(feed, KEY, run_dir(spark, "test_alerts")).collect()}
    assert {k: r.verdict for k, r in got.items()} == {
        "as before": "normal", "fell": "low", "rose": "high", "unknown": "low"}
    assert {r.ds for r in got.values()} == {dt.date(2022, 12, 1)}
    assert got["unknown"].actual == 0  # a month whose amounts are all missing sells nothing
    # The latest amounts differ, the expectation doesn't.
    assert len({round(r.expected, 3) for r in got.values()}) == 1
    assert all(r.lower < r.expected < r.upper for r in got.values())
    assert sales_alerts(feed.limit(0), KEY, run_dir(spark, "test_alerts")).count() == 0


def test_error_by_lead_time(spark):
    """A straight line is forecast well at any lead; each lead counts every cut-off once."""
    totals = [1e6 + 1e4 * i for i in range(60)]
    gap = [None if i == 59 else y for i, y in enumerate(totals)]
    feed = _feed(spark, {"line": totals, "short": totals[:47], "just": totals[:48]})
    feed = feed.union(_feed(spark, {"gap": gap}).filter("target_amount IS NOT NULL"))
    out = run_dir(spark, "test_leads")
    got = {(r[KEY], r.lead): r for r in error_by_lead_time(feed, KEY, out).collect()}
    # 59 months between the ends leave the cut-offs 12, 18 and 24 months back; 58 leave two.
    counts = {"line": 3, "just": 1, "gap": 2}
    assert {k: r.n for k, r in got.items()} == {
        (name, lead): n for name, n in counts.items() for lead in range(1, 13)}
    assert all(r.rmse >= r.mae - 1e-6 >= -1e-6 and 0 <= r.coverage <= 1 for r in got.values())
    assert all(r.mape < 5 for r in got.values())
    pairs = spark.read.parquet(f"{out}/forecasts").filter(f"{KEY} = 'line' AND lead = 12").collect()
    assert sorted(r.cutoff for r in pairs) == [dt.date(2021, 12, 1), dt.date(2022, 6, 1),
                                               dt.date(2022, 12, 1)]
    assert math.isclose(got["line", 12].mae, sum(abs(r.actual - r.expected) for r in pairs) / 3)


def test_dealers_share_the_forecast_of_a_category(spark):
    """Shares come from the last 12 calendar months; rows without a dealer keep theirs."""
    rows = [(name, dealer, 2022 + i // 12, i % 12 + 1, y) for i in range(24)
            for name, dealer, y in (("a", 1, 300.0 if i > 11 else 9e4), ("a", 2, 100.0),
                                    ("b", 1, 50.0), ("b", None, 150.0), ("zero", 3, None),
                                    (None, 4, 7.0))]
    rows += [("a", 5, 2022, 12, 1e6)]  # before the base period
    feed = spark.createDataFrame(
        rows, f"{KEY} string, {DEALER} long, YEAR int, MONTH int, target_amount double")
    got = share_forecast(feed, KEY, DEALER, run_dir(spark, "test_shares")).collect()
    assert {(r[KEY], r[DEALER], r.share) for r in got} == {
        ("a", 1, 0.75), ("a", 2, 0.25), ("b", 1, 0.25), ("zero", 3, None)}
    assert len(got) == 4 * 12 and min(r.ds for r in got) == dt.date(2023, 12, 31)
    whole = {r.ds: r.category_yhat for r in got if r[KEY] == "a"}
    for ds, y in whole.items():
        assert math.isclose(sum(r.yhat for r in got if r[KEY] == "a" and r.ds == ds), y)


@pytest.fixture(scope="module")
def inputs(spark):
    """Totals that repeat those of 12 months before, which six lags cannot show."""
    year = [5, 1, 1, 1, 1, 1, 1, 1, 9, 1, 1, 1]
    feed = _feed(spark, {"yearly": [1e5 * year[i % 12] for i in range(72)],
                         "short": [1e5 + i for i in range(21)]})
    return feed.withColumns({c: (F.col("YEAR") % 2).cast("double") for c in COVARIATES})


def test_more_lags_win_where_only_they_help(spark, inputs):
    got = choose_inputs(inputs, KEY, run_dir(spark, "test_inputs"), covariates=COVARIATES,
                        grid=SMALL_GRID).collect()
    # "short" has nine months with 12 earlier ones, one too few.
    assert sorted((r[KEY], r.max_lags, r.covariates) for r in got) == [
        ("yearly", n, name) for n in (6, 12) for name in ("all", "none")]
    assert {(r.n_train, r.n_test) for r in got} == {(48, 12)}
    best = [r for r in got if r.is_best]
    assert len(best) == 1 and best[0].max_lags == 12
    assert best[0].mae == min(r.mae for r in got)


def test_estimates_ignore_later_deliveries(spark, data_root, tmp_path):
    """Without what was loaded from July 2023 on, estimates made until then stay as they are."""
    from panelcast.operators.deliveries import estimate_final_sales
    raw = jobs.raw_feed(spark, f"{data_root}/sf0.001")
    then = "timestamp_ntz'2023-07-01'"
    by_then = F.expr(f"CAST(add_months(ds, age + 1) AS timestamp_ntz) <= {then}")
    columns = [KEY, "ds", "age", "known_sales", "expected_share", "estimated_sales"]
    whole = estimate_final_sales(raw, KEY).filter(by_then).select(columns)
    # One later row keeps the ages up to July within reach.
    late = raw.filter(f"loaded_at >= {then}").orderBy("loaded_at", "RN").limit(1)
    early = estimate_final_sales(raw.filter(f"loaded_at < {then}").union(late), KEY).filter(
        by_then).select(columns)
    assert whole.count() > 0
    assert whole.exceptAll(early).count() == early.exceptAll(whole).count() == 0
