"""Small hand-computed cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import (flag_contains, flag_prefix, flag_present,
                                         round_half_even, truncate_to_long)
from panelcast.operators import explore, series
from panelcast.sources import feed

D = dt.date


def test_missing_required_columns_are_all_named(spark):
    sample_cols = ["YEAR", "MONTH", "CATEGORY", "AVG_MONTHLY_POPULATION", "RATING_SCORE",
                   "RATING_CNT", "NUM_SEATS", "NEAREST_STATION_INFO", "target_amount", "DATE"]
    df = spark.createDataFrame([tuple(range(len(sample_cols)))], sample_cols)
    with pytest.raises(feed.MissingColumnsError) as err:
        feed.bind_by_name(df, feed.REQUIRED_COLUMNS)
    assert len(err.value.missing) == 27
    assert "sakaya_dealer_cd" in str(err.value) and "OPENING_DATE" in str(err.value)


def test_extra_columns_are_ignored_and_order_does_not_matter(spark):
    names = [n for n, _ in feed.REQUIRED_COLUMNS] + ["loaded_at", "extra"]
    df = spark.createDataFrame([tuple([None] * len(names))],
                               ", ".join(f"`{n}` string" for n in reversed(names)))
    bound = feed.bind_by_name(df)
    assert bound.columns == list(feed.PANEL_COLUMNS)


def test_flags(spark):
    df = spark.createDataFrame([("営業あり",), ("営業なし",), ("休業",), (None,)], "t string")
    assert [r[0] for r in df.select(flag_prefix(F.col("t"))).collect()] == [1, 1, 0, 0]
    df = spark.createDataFrame([("x",), (" ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(flag_present(F.col("t"))).collect()] == [1, 1, 0, 0]
    df = spark.createDataFrame([("予約可",), ("予約不可",), ("未定",), (None,)], "t string")
    assert [r[0] for r in df.select(flag_contains(F.col("t"), "可")).collect()] == [1, 1, 0, 0]


def test_whole_amounts(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (2.9,), (-2.5,)], "v double")
    got = df.select(round_half_even(F.col("v")), truncate_to_long(F.col("v"))).collect()
    assert [r[0] for r in got] == [0, 2, 2, 3, -2]
    assert [r[1] for r in got] == [0, 1, 2, 2, -2]


def _panel_rows(spark, rows):
    """Minimal current rows: (RN, YEAR, MONTH, OPENING_DATE, dealer, amount)."""
    return spark.createDataFrame(
        rows, "RN long, YEAR int, MONTH int, OPENING_DATE string, sakaya_dealer_cd long, "
              "target_amount double")


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = explore.describe_columns(df, ["v"], date_columns=()).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and math.isclose(r.std, 4.082482904638630)


def test_all_null_month_sums_to_zero(spark):
    rows = spark.createDataFrame([("a", 2023, 1, None), ("a", 2023, 1, None), ("a", 2023, 2, 5.0)],
                                 "k string, YEAR int, MONTH int, target_amount double")
    got = {r.ds: (r.y, r.n_rows) for r in series.monthly_totals(rows, "k").collect()}
    assert got == {D(2023, 1, 1): (0.0, 2), D(2023, 2, 1): (5.0, 1)}


def test_seasonal_strength_example(spark):
    df = spark.createDataFrame([("c", 1, 100.0), ("c", 1, 200.0), ("c", 2, 300.0), ("c", 2, 300.0)],
                               "CATEGORY string, MONTH int, target_amount double")
    r = explore.seasonal_strength(df).collect()[0]
    assert math.isclose(r.strength, 0.235702, rel_tol=1e-5) and r["rank"] == 1


def test_box_stats_example(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (1, 2, 3, 4, 100)], "CATEGORY string, x double")
    r = explore.box_stats(df, "CATEGORY", ["x"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (2, 3, 4, 1, 4, 1)


def test_pairwise_correlation_and_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, None, 7.0), (4.0, 3.0, 7.0), (None, 9.0, 7.0),
                                (5.0, 2.0, 7.0)], "a double, b double, c double")
    cells = {(r.a, r.b): r.r for r in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(cells[("a", "b")], 0.720577, rel_tol=1e-5)
    assert cells[("a", "b")] == pytest.approx(cells[("b", "a")])
    assert cells[("a", "a")] == pytest.approx(1.0)
    assert cells[("a", "c")] is None and cells[("c", "c")] is None


def test_lags_count_rows_not_months(spark):
    s = spark.createDataFrame([("k", D(2023, 1, 1), 10.0), ("k", D(2023, 2, 1), 20.0),
                               ("k", D(2023, 4, 1), 40.0)], "k string, ds date, y double")
    got = {r.ds: r.lag_1 for r in series.lag_features(s, "k", max_lags=2).collect()}
    assert got[D(2023, 4, 1)] == 20.0


def _monthly(spark, key, n, start=D(2020, 1, 1)):
    rows = []
    for i in range(n):
        y, m = divmod(start.month - 1 + i, 12)
        rows.append((key, D(start.year + y, m + 1, 1), float(100 + i), 1.0, 2.0, 3.0, 4.0, 5.0 + i))
    return rows


def _feature_table(spark, rows):
    cols = ", ".join(f"{c} double" for c in series.FOREST_COVARIATES)
    df = spark.createDataFrame(rows, f"k string, ds date, y double, {cols}")
    return series.forest_feature_table(df, "k")


def test_short_series_dropped_and_split_and_folds(spark):
    rows = _monthly(spark, "short", 15) + _monthly(spark, "ok", 16) + _monthly(spark, "long", 24)
    ft = _feature_table(spark, rows)
    per = {k: [r for r in ft.collect() if r.k == k] for k in ("short", "ok", "long")}
    assert per["short"] == [] and len(per["ok"]) == 10
    long = sorted(per["long"], key=lambda r: r.ds)
    assert len(long) == 18
    assert sum(r.is_train for r in long) == 14
    folds = [r.fold for r in long if r.is_train]
    assert [folds.count(f) for f in range(1, 6)] == [3, 3, 3, 3, 2]
    assert folds == sorted(folds)
    assert all(r.fold is None for r in long if not r.is_train)
    # A constant training feature keeps deviation 1: its z-score is value minus mean.
    assert all(r.z_AVG_MONTHLY_POPULATION == 0.0 for r in long)


def test_calendars(spark):
    s = spark.createDataFrame([("k", D(2023, 11, 1), 1.0), ("k", D(2023, 12, 1), 2.0)],
                              "k string, ds date, y double")
    ends = sorted((r.step, r.ds) for r in series.future_month_ends(s, "k").collect())
    assert ends[2] == (1, D(2023, 12, 31)) and ends[-1] == (12, D(2024, 11, 30))
    starts = sorted((r.step, r.ds) for r in series.future_month_starts(s, "k").collect())
    assert starts[0] == (1, D(2024, 1, 1)) and starts[-1] == (12, D(2024, 12, 1))


def test_first_keys_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a ",), ("a",), (None,), ("c",)], "CUISINE_CAT_1 string")
    got = [(r.key_value, r["rank"]) for r in series.first_keys(df, "CUISINE_CAT_1", 3).collect()]
    assert sorted(got, key=lambda x: x[1]) == [("a", 1), ("a ", 2), ("b", 3)]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("k%d" % (i % 7), 2020 + i % 3, 1 + i % 12, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, YEAR int, MONTH int, target_amount double")
    a = sorted(series.monthly_totals(df, "k").collect())
    b = sorted(series.monthly_totals(df.repartition(13).orderBy(F.rand(3)), "k").collect())
    assert a == b


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [(1, 2023, 13, None, "x"), (2, 2023, 1, None, None), (3, 2023, 2, 5, "y"), (3, 2023, 2, 5, "y")],
        "RN long, YEAR int, MONTH int, sakaya_dealer_cd long, CUISINE_CAT_1 string"
    ).withColumn("loaded_at", F.lit(dt.datetime(2023, 3, 1)).cast("timestamp_ntz"))
    got = sorted((r.RN, r.reason) for r in feed.quarantine_rows(raw).collect())
    assert got == [(1, "bad_month"), (1, "no_dealer"), (2, "no_category"), (2, "no_dealer")]


def test_exact_quantiles_match_brute_force(spark):
    import numpy as np

    from panelcast.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(0)
    # One group holds most rows; others are tiny (one and two values) or have ties.
    rows = [("hot" if i % 4 else f"g{i % 5}", float(np.round(rng.normal() * 10, 1)))
            for i in range(4000)] + [("one", 5.0), ("two", 1.0), ("two", 4.0), ("nil", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, list(r.q)) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert "nil" not in got
    for g in {r[0] for r in rows if r[1] is not None}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1], np.quantile(vals, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_global_rank_matches_window_rank(spark):
    from panelcast.operators.quantiles import global_rank
    rows = [(f"s{i:03d}", None if i % 17 == 0 else float(i % 23)) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, m double")
    got = {r.name: r["rank"] for r in global_rank(
        df, [F.col("m").desc_nulls_last(), F.col("name").asc()]).collect()}
    expect = {r.name: r["rank"] for r in explore.rank_by(df, "m", "name").collect()}
    assert got == expect and sorted(got.values()) == list(range(1, 301))


def test_month_start_anchor_and_series_selection(spark):
    s = spark.createDataFrame([("k", D(2023, 12, 1), 2.0), ("j", D(2023, 12, 1), 3.0)],
                              "k string, ds date, y double")
    starts = sorted((r.step, r.ds) for r in series.future_month_ends(s.filter("k = 'k'"), "k",
                                                                     anchor="month_start").collect())
    assert starts[1] == (1, D(2024, 1, 1)) and starts[-1] == (12, D(2024, 12, 1))
    assert [tuple(r) for r in series.select_series(s, "k", "j").collect()] == [(D(2023, 12, 1), 3.0)]
