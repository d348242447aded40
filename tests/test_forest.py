"""Invariants of the regression forest and of the per-key tuning jobs."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators import forest
from panelcast.operators import forest_kernel as fk
from panelcast.operators import series


def _data(n=60, p=5, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    y = np.round(1e6 * X[:, 2] + 1e5 * rng.normal(size=n) + 5e6)
    return X, y


def test_predictions_within_training_range_and_deterministic():
    X, y = _data()
    f1 = fk.grow_forest(X, y, 30, 1)
    f2 = fk.grow_forest(X, y, 30, 1)
    p = fk.predict(f1, X + 3.0)
    assert np.array_equal(p, fk.predict(f2, X + 3.0))
    assert p.min() >= y.min() and p.max() <= y.max()


def test_smaller_forest_is_prefix_and_limits_only_truncate():
    X, y = _data()
    big = fk.grow_forest(X, y, 40, 2)
    small = fk.grow_forest(X, y, 10, 2)
    assert np.array_equal(fk.tree_predictions(small, X), fk.tree_predictions(big, X, n_trees=10))
    limited = fk.grow_forest(X, y, 40, 2, max_depth=3, min_samples_split=10)
    assert np.array_equal(fk.tree_predictions(limited, X),
                          fk.tree_predictions(big, X, max_depth=3, min_samples_split=10))


def test_forests_of_other_leaf_sizes_share_the_sorted_rows():
    rng = np.random.default_rng(3)
    X, y = np.round(rng.normal(size=(40, 3)), 1), rng.normal(size=40)
    presorted = fk.sort_bootstraps(X, 20)
    for leaf in (1, 2, 4):
        alone, shared = fk.grow_forest(X, y, 20, leaf), fk.grow_forest(X, y, 20, leaf,
                                                                       presorted=presorted)
        assert np.array_equal(alone.feature, shared.feature)
        assert np.array_equal(alone.value, shared.value)


def test_one_traversal_scores_every_truncation():
    X, y = _data()
    f = fk.grow_forest(X, y, 40, 1)
    reached = fk.leaves(f, X)
    for depth in (0, 3, 10, None):
        for split in (2, 5, 10):
            assert np.array_equal(
                fk.truncated_values(f, depth, split)[reached],
                fk.tree_predictions(f, X, max_depth=depth, min_samples_split=split))


def test_constant_target_reproduced_exactly():
    X, _ = _data()
    y = np.full(len(X), 0.1)
    f = fk.grow_forest(X, y, 20, 1)
    assert np.all(fk.predict(f, X) == 0.1)
    assert np.all(fk.importances(f) == 0)


def test_importances_sum_to_one_and_planted_feature_first():
    X, y = _data()
    imp = fk.importances(fk.grow_forest(X, y, 50, 1))
    assert abs(imp.sum() - 1) < 1e-12 and np.all(imp >= 0)
    assert int(np.argmax(imp)) == 2


def test_min_leaf_respected():
    X, y = _data()
    f = fk.grow_forest(X, y, 10, 4)
    leaves = f.feature < 0
    assert f.n_samples[leaves].min() >= 4


def _series_rows(keys=("a", "b"), months=40, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for k in keys:
        for i in range(months):
            y, m = divmod(i, 12)
            ds = dt.date(2018 + y, m + 1, 1)
            rows.append((k, ds, float(round(1e6 + 1e5 * np.sin(i / 2) + 1e4 * rng.normal())),
                         *(float(v) for v in rng.normal(size=5) + 10)))
    return rows


def test_tuning_and_fit_jobs(spark):
    cols = ", ".join(f"{c} double" for c in series.FOREST_COVARIATES)
    df = spark.createDataFrame(_series_rows(), f"k string, ds date, y double, {cols}")
    features = series.forest_feature_table(df, "k")
    grid = {"n_estimators": [5, 10], "max_depth": [3, None], "min_samples_split": [2, 5],
            "min_samples_leaf": [1, 2]}
    cv = forest.cross_validate(features, ["k"], grid)
    pdf = cv.toPandas()
    assert len(pdf) == 2 * 16 * 5 and (pdf.mse >= 0).all()
    train = features.filter("is_train").groupBy("k").count().toPandas().set_index("k")["count"]
    sums = (pdf.n_train + pdf.n_valid).groupby(pdf.k).unique()
    assert all(list(sums[k]) == [train[k]] for k in train.index)
    best = forest.best_params(cv, forest.parameter_grid(spark, grid), ["k"])
    means = pdf.groupby(["k", "candidate_id"]).mse.mean().reset_index()
    for _, b in best.toPandas().iterrows():
        m = means[means.k == b.k]
        top = m[m.mse == m.mse.min()].candidate_id.min()
        assert b.candidate_id == top
    models = forest.fit_forests(features, best, ["k"])
    hold = forest.holdout_predictions(models, ["k"]).toPandas()
    fc = forest.recursive_forecast(models, ["k"]).toPandas()
    for k, g in hold.groupby("k"):
        tr = g[g.is_train]
        assert g.predicted.between(tr.actual.min(), tr.actual.max()).all()
        f = fc[fc.k == k].sort_values("step")
        assert list(f.step) == list(range(1, 13))
        assert f.yhat.between(tr.actual.min(), tr.actual.max()).all()
        assert (f.yhat_truncated == np.trunc(f.yhat).astype(int)).all()
    imp = forest.feature_importance(models, ["k"]).toPandas()
    assert np.allclose(imp.groupby("k").importance.sum(), 1.0)


def test_held_out_rows_do_not_change_the_model(spark):
    cols = ", ".join(f"{c} double" for c in series.FOREST_COVARIATES)
    rows = _series_rows(keys=("a",))
    df = spark.createDataFrame(rows, f"k string, ds date, y double, {cols}")
    features = series.forest_feature_table(df, "k")
    changed = features.withColumn("y", F.when(F.col("is_train"), F.col("y")).otherwise(F.col("y") * 7))
    grid = {"n_estimators": [5], "max_depth": [None], "min_samples_split": [2],
            "min_samples_leaf": [1]}
    best = forest.best_params(forest.cross_validate(features, ["k"], grid),
                              forest.parameter_grid(spark, grid), ["k"])
    a = forest.holdout_predictions(forest.fit_forests(features, best, ["k"]), ["k"]).toPandas()
    b = forest.holdout_predictions(forest.fit_forests(changed, best, ["k"]), ["k"]).toPandas()
    pd.testing.assert_series_equal(a.sort_values("ds").predicted.reset_index(drop=True),
                                   b.sort_values("ds").predicted.reset_index(drop=True))


def test_stored_models_predict_like_the_fit(spark):
    """Scoring feature rows with the model table (cogrouped) gives the fit's own predictions."""
    cols = ", ".join(f"{c} double" for c in series.FOREST_COVARIATES)
    df = spark.createDataFrame(_series_rows(), f"k string, ds date, y double, {cols}")
    features = series.forest_feature_table(df, "k")
    grid = {"n_estimators": [8], "max_depth": [None], "min_samples_split": [2],
            "min_samples_leaf": [1]}
    best = forest.best_params(forest.cross_validate(features, ["k"], grid),
                              forest.parameter_grid(spark, grid), ["k"])
    models = forest.fit_forests(features, best, ["k"]).cache()
    fitted = forest.holdout_predictions(models, ["k"]).select("k", "ds", "predicted").toPandas()
    rescored = forest.predict_forests(models, features, ["k"]).toPandas()
    merged = fitted.merge(rescored, on=["k", "ds"], suffixes=("_fit", "_table"))
    assert len(merged) == len(fitted)
    assert np.allclose(merged.predicted_fit, merged.predicted_table, rtol=1e-9)


def test_growing_a_forest_keeps_few_values_per_row():
    """Rows stay sorted from level to level, so a level needs few arrays beside the order."""
    rng = np.random.default_rng(8)
    X, y = rng.normal(size=(80, 11)), rng.integers(0, 10**8, 80).astype(float)
    fk.grow_forest(X, y, 100, 1)       # draws the bootstraps that later calls share
    tracemalloc.start()
    try:
        fk.grow_forest(X, y, 100, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    distinct = sum(len(np.unique(rows)) for rows in fk.bootstrap_indices(80, 100))
    assert peak < 13 * distinct * X.shape[1] * X.itemsize
