"""One model for all dealers: constant series stay, short ones are forecast, patterns are learned."""

from __future__ import annotations

import math

from panelcast import jobs
from panelcast.plans.shared_forecast import shared_forecast
from panelcast.session import run_dir

KEY = "sakaya_dealer_cd"


def _forecast(spark, series):
    """Forecasts per dealer from made-up totals, given by month number from January 2018 on."""
    rows = [(k, 2018 + i // 12, i % 12 + 1, y) for k, ys in series.items() for i, y in ys.items()]
    feed = spark.createDataFrame(rows, f"{KEY} long, YEAR int, MONTH int, target_amount double")
    found = shared_forecast(feed, KEY, run_dir(spark, "test_shared")).collect()
    return {r[KEY]: (r, [r[f"forecast_month_{i}"] for i in range(1, 13)]) for r in found}


def test_constant_totals_stay(spark):
    got = _forecast(spark, {1: {i: 5000.0 for i in range(40)}, 2: {39: 70.0}, 3: {3: 9.0, 30: 9.0},
                            4: {i: 0.0 for i in range(30, 40)}})
    assert {k: set(f) for k, (_, f) in got.items()} == {1: {5000}, 2: {70}, 3: {9}, 4: {0}}
    assert {k: (r.n_test, r.mae, r.naive_mae) for k, (r, _) in got.items()} == {
        1: (12, 0, 0), 2: (0, None, None), 3: (1, 0, 0), 4: (9, 0, 0)}


def test_yearly_pattern_is_learned_from_all(spark):
    def total(k, i):
        return 1e5 * k * (1 + 0.3 * math.sin(math.pi * i / 6 + k))
    got = _forecast(spark, {k: {i: total(k, i) for i in range(60)} for k in range(1, 9)})
    for k, (r, ahead) in got.items():
        assert r.n_test == 12 and r.mae < r.naive_mae / 4
        assert math.isclose(r.naive_mae, sum(abs(total(k, i) - total(k, i - 1))
                                             for i in range(48, 60)) / 12)
        assert all(abs(y - total(k, 60 + i)) < 0.1 * 1e5 * k for i, y in enumerate(ahead))


def test_without_months_to_learn_from(spark):
    got = _forecast(spark, {1: {0: 10.0, 1: 20.0, 4: 30.0}})
    assert (got[1][0].n_test, got[1][0].mae, got[1][0].naive_mae) == (2, None, 10)
    feed = spark.createDataFrame([], f"{KEY} long, YEAR int, MONTH int, target_amount double")
    assert shared_forecast(feed, KEY, run_dir(spark, "test_shared")).count() == 0


def test_every_dealer_is_forecast(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.shared_model_forecast_by_shop(spark, folder).collect()
    assert len(got) == jobs.distinct_shops(spark, folder).count()
    assert all(r.forecast_month_12 is not None for r in got)
    mae, naive = (sum(r[c] * r.n_test for r in got if r.n_test) for c in ("mae", "naive_mae"))
    assert mae < naive
