"""Tuned lag random forests for every series key at once.

Spark partitions the work; NumPy only runs inside grouped tasks over one series (at most one
row per month, whatever the size of the feed). Tuning is spread over (key, fold) groups: each
grows one forest of the largest tree count per leaf size and scores every tree count, depth and
minimum split from it (see :mod:`panelcast.operators.forest_kernel`).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import round_half_even, truncate_to_long
from panelcast.operators import forest_kernel as fk
from panelcast.operators.explore import rank_by
from panelcast.operators.series import FOREST_COVARIATES
from panelcast.session import ship_with_tasks, task_partitions

ship_with_tasks(fk)

# Hyperparameter grid searched per key, in listed order.
PARAM_GRID = {
    "n_estimators": [50, 100, 200],
    "max_depth": [10, 20, None],
    "min_samples_split": [2, 5, 10],
    "min_samples_leaf": [1, 2, 4],
}

FOREST_SEED = 42

PARAMS_TYPE = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_samples_split", T.IntegerType()),
    T.StructField("min_samples_leaf", T.IntegerType()),
])


def lag_names(max_lags: int = 6) -> list[str]:
    """Names of the lag features, lag_1 first."""
    return [f"lag_{k}" for k in range(1, max_lags + 1)]


def feature_names(max_lags: int = 6, covariates: Sequence[str] = FOREST_COVARIATES
                  ) -> list[str]:
    """Forest features in model order: lags, then covariates."""
    return lag_names(max_lags) + list(covariates)


def candidates(grid: dict = PARAM_GRID) -> list[dict]:
    """Grid candidates numbered from 0: depth, leaf, split, then tree count (fastest)."""
    out = []
    for i, (d, leaf, split, n) in enumerate(itertools.product(
            grid["max_depth"], grid["min_samples_leaf"], grid["min_samples_split"],
            grid["n_estimators"])):
        out.append({"candidate_id": i, "n_estimators": n, "max_depth": d,
                    "min_samples_split": split, "min_samples_leaf": leaf})
    return out


def parameter_grid(spark: SparkSession, grid: dict = PARAM_GRID) -> DataFrame:
    """The candidates as a table (candidate_id, params struct); max_depth NULL = unlimited."""
    rows = [(c["candidate_id"], (c["n_estimators"], c["max_depth"], c["min_samples_split"],
                                  c["min_samples_leaf"])) for c in candidates(grid)]
    schema = T.StructType([T.StructField("candidate_id", T.IntegerType()),
                           T.StructField("params", PARAMS_TYPE)])
    return spark.createDataFrame(rows, schema)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def cross_validate(features: DataFrame, keys: Sequence[str], grid: dict = PARAM_GRID,
                   max_lags: int = 6, covariates: Sequence[str] = FOREST_COVARIATES,
                   seed: int = FOREST_SEED, n_keys: int | None = None) -> DataFrame:
    """Validation MSE per key, candidate and fold, over the training rows.

    Each training row is repeated once per validation fold with a generator. Such a group grows
    ``max(n_estimators)`` trees per leaf size on the other folds and scores the candidates with
    that leaf size on the fold.
    """
    keys = list(keys)
    z_cols = [f"z_{c}" for c in feature_names(max_lags, covariates)]
    folds = sorted({1, 2, 3, 4, 5})
    leaves = list(grid["min_samples_leaf"])
    cands = candidates(grid)
    max_trees = max(grid["n_estimators"])
    train = features.filter(F.col("is_train")).select(*keys, "ds", "y", "fold", *z_cols)
    replicated = train.select("*", F.explode(F.array(*map(F.lit, folds))).alias("cv_fold"))
    schema = T.StructType(_key_fields(features, keys) + [
        T.StructField("candidate_id", T.IntegerType()), T.StructField("fold", T.IntegerType()),
        T.StructField("n_train", T.LongType()), T.StructField("n_valid", T.LongType()),
        T.StructField("mse", T.DoubleType())])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="stable")
        fold = int(pdf["cv_fold"].iloc[0])
        is_valid = (pdf["fold"] == fold).to_numpy()
        X = pdf[z_cols].to_numpy(dtype=np.float64)
        y = pdf["y"].to_numpy(dtype=np.float64)
        n_train, n_valid = int((~is_valid).sum()), int(is_valid.sum())
        scores = []
        if n_train and n_valid:
            presorted = fk.sort_bootstraps(X[~is_valid], max_trees, seed)
            for leaf in leaves:
                try:
                    scores += score_leaf(X, y, is_valid, leaf, presorted)
                except (ValueError, ArithmeticError, IndexError):
                    # These candidates then lack this fold and are not chosen (see best_params).
                    continue
        out = pd.DataFrame(scores, columns=["candidate_id", "mse"])
        return out.assign(**{k: pdf[k].iloc[0] for k in keys}, fold=fold, n_train=n_train,
                          n_valid=n_valid)[schema.fieldNames()]

    def score_leaf(X: np.ndarray, y: np.ndarray, is_valid: np.ndarray, leaf: int,
                   presorted: tuple) -> list[tuple[int, float]]:
        forest = fk.grow_forest(X[~is_valid], y[~is_valid], max_trees, leaf, seed=seed,
                                presorted=presorted)
        deepest = int(forest.depth.max())
        yv = y[is_valid]
        reached = fk.leaves(forest, X[is_valid])
        cache, out = {}, []
        for c in cands:
            if c["min_samples_leaf"] != leaf:
                continue
            # Limits that no tree reaches leave the same trees, which are cut once.
            depth = c["max_depth"]
            trunc = (None if depth is None or depth >= deepest else depth,
                     max(c["min_samples_split"], 2 * leaf))
            if trunc not in cache:
                cache[trunc] = fk.truncated_values(forest, *trunc)[reached]
            pred = fk.forest_mean(cache[trunc][:c["n_estimators"]])
            out.append((c["candidate_id"], float(np.mean((yv - pred) ** 2))))
        return out

    groups = None if n_keys is None else n_keys * len(folds)
    n = task_partitions(features.sparkSession, groups)
    return (replicated.repartition(n, *keys, "cv_fold")
            .groupBy(*keys, "cv_fold").applyInPandas(score, schema))


def best_params(cv: DataFrame, grid_table: DataFrame, keys: Sequence[str], n_folds: int = 5
                ) -> DataFrame:
    """Per key, the candidate with the least mean fold MSE (ties to the lower id).

    Only candidates scored on all ``n_folds`` folds compete.
    """
    keys = list(keys)
    mean = (cv.groupBy(*keys, "candidate_id")
            .agg(F.avg("mse").alias("mean_mse"), F.count_distinct("fold").alias("_folds"))
            .filter(F.col("_folds") == n_folds))
    best = mean.groupBy(*keys).agg(
        F.min_by(F.struct("candidate_id", "mean_mse"),
                 F.struct("mean_mse", "candidate_id")).alias("_b"))
    return (best.select(*keys, F.col("_b.candidate_id").alias("candidate_id"),
                        F.col("_b.mean_mse").alias("mean_mse"))
            .join(F.broadcast(grid_table), "candidate_id")
            .select(*keys, "candidate_id", "params", "mean_mse"))


SCORED_TYPE = T.ArrayType(T.StructType([
    T.StructField("ds", T.DateType()), T.StructField("is_train", T.BooleanType()),
    T.StructField("actual", T.DoubleType()), T.StructField("predicted", T.DoubleType())]))
FORECAST_TYPE = T.ArrayType(T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType())]))


def fit_forests(features: DataFrame, best: DataFrame, keys: Sequence[str], horizon: int = 12,
                max_lags: int = 6, covariates: Sequence[str] = FOREST_COVARIATES,
                seed: int = FOREST_SEED, n_keys: int | None = None) -> DataFrame:
    """Fit each key's tuned forest on its training rows: the model table, one row per key.

    Besides the trees, the row carries the training mean and deviation of every feature
    (to z-score new rows), the importances, the one-step predictions of every feature row
    and the recursive ``horizon``-month forecast from the last feature row: everything
    downstream reads this table instead of refitting.
    """
    keys = list(keys)
    names = feature_names(max_lags, covariates)
    z_cols = [f"z_{c}" for c in names]
    lags = lag_names(max_lags)
    rows = features.join(best.select(*keys, "params"), keys)
    int_list = T.ArrayType(T.IntegerType())
    dbl_list = T.ArrayType(T.DoubleType())
    schema = T.StructType(_key_fields(features, keys) + [
        T.StructField("status", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("feature_mean", dbl_list), T.StructField("feature_std", dbl_list),
        T.StructField("params", PARAMS_TYPE),
        T.StructField("tree_roots", int_list), T.StructField("node_feature", int_list),
        T.StructField("node_threshold", dbl_list), T.StructField("node_left", int_list),
        T.StructField("node_right", int_list), T.StructField("node_value", dbl_list),
        T.StructField("node_samples", int_list), T.StructField("node_depth", int_list),
        T.StructField("importances", dbl_list),
        T.StructField("scored", SCORED_TYPE), T.StructField("forecast", FORECAST_TYPE)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            return fit_one(pdf)
        except Exception as exc:  # one key must not end the run; its row says why it failed
            row = {k: pdf[k].iloc[0] for k in keys}
            row["status"] = f"failed: {exc}"
            return pd.DataFrame({c: pd.Series([row.get(c)], dtype=object)
                                 for c in schema.fieldNames()})

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="stable").reset_index(drop=True)
        p = pdf["params"].iloc[0]
        train = pdf["is_train"].to_numpy(dtype=bool)
        X = pdf[z_cols].to_numpy(dtype=np.float64)
        y = pdf["y"].to_numpy(dtype=np.float64)
        raw = pdf[names].to_numpy(dtype=np.float64)
        mean = raw[train].mean(axis=0)
        std = raw[train].std(axis=0)
        std = np.where(std == 0, 1.0, std)
        forest = fk.grow_forest(X[train], y[train], int(p["n_estimators"]),
                                int(p["min_samples_leaf"]),
                                max_depth=None if pd.isna(p["max_depth"]) else int(p["max_depth"]),
                                min_samples_split=int(p["min_samples_split"]), seed=seed)
        predicted = fk.predict(forest, X)
        # Recursive forecast from the last feature row.
        last = raw[-1].copy()
        prev_y = float(y[-1])
        last_ds = pd.Timestamp(pdf["ds"].iloc[-1])
        forecast = []
        for step in range(1, horizon + 1):
            nxt = last.copy()
            for k in range(max_lags, 1, -1):
                nxt[k - 1] = last[k - 2]
            nxt[0] = prev_y
            yhat = float(fk.predict(forest, ((nxt - mean) / std)[None, :])[0])
            forecast.append({"step": step, "ds": (last_ds + pd.DateOffset(months=step)).date(),
                             "yhat": yhat})
            last, prev_y = nxt, yhat
        scored = [{"ds": d, "is_train": bool(t), "actual": float(a), "predicted": float(pr)}
                  for d, t, a, pr in zip(pdf["ds"], train, y, predicted)]
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({"status": "ok", "features": names, "feature_mean": mean.tolist(),
                    "feature_std": std.tolist(),
                    "params": {f: (None if pd.isna(p[f]) else int(p[f]))
                               for f in PARAMS_TYPE.fieldNames()},
                    **fk.to_arrays(forest), "importances": fk.importances(forest).tolist(),
                    "scored": scored, "forecast": forecast})
        return pd.DataFrame([row], columns=schema.fieldNames())

    n = task_partitions(features.sparkSession, n_keys)
    return rows.repartition(n, *keys).groupBy(*keys).applyInPandas(fit, schema)


def predict_forests(models: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict new rows (raw feature columns) with stored models: (keys, ds, predicted).

    Rows are z-scored with each model's training statistics. The model and the key's rows
    meet in one cogrouped task per key.
    """
    keys = list(keys)
    schema = T.StructType(_key_fields(rows, keys) + [
        T.StructField("ds", T.DateType()), T.StructField("predicted", T.DoubleType())])

    def run(model: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if model.empty or pdf.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        m = model.iloc[0]
        names = list(m["features"])
        forest = fk.from_arrays(m, len(names))
        X = (pdf[names].to_numpy(dtype=np.float64) - np.asarray(m["feature_mean"])) / \
            np.asarray(m["feature_std"])
        out = pdf[keys + ["ds"]].copy()
        out["predicted"] = fk.predict(forest, X)
        return out

    return models.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(run, schema)


def holdout_predictions(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per feature row: actual, one-step prediction and the held-out actuals' range."""
    keys = list(keys)
    models = models.filter(F.col("status") == "ok")
    scored = models.select(*keys, F.inline("scored"))
    held = F.when(~F.col("is_train"), F.col("actual"))
    w = Window.partitionBy(*keys)
    return scored.select(*keys, "ds", "is_train", "actual", "predicted",
                         F.min(held).over(w).alias("actual_min"),
                         F.max(held).over(w).alias("actual_max"))


def recursive_forecast(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 12 recursive forecasts per key, unrounded, rounded and truncated."""
    keys = list(keys)
    models = models.filter(F.col("status") == "ok")
    return models.select(*keys, F.inline("forecast")).select(
        *keys, "step", "ds", "yhat", round_half_even(F.col("yhat")).alias("yhat_rounded"),
        truncate_to_long(F.col("yhat")).alias("yhat_truncated"))


def feature_importance(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and feature, the impurity importance, ranked highest first."""
    keys = list(keys)
    models = models.filter(F.col("status") == "ok")
    imp = models.select(*keys, F.inline(F.arrays_zip(
        F.col("features").alias("feature"), F.col("importances").alias("importance"))))
    return rank_by(imp, "importance", "feature", partition=keys)


def forecast_timeline(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Actual, held-out predicted and future values of each key on one time axis."""
    keys = list(keys)
    models = models.filter(F.col("status") == "ok")
    scored = models.select(*keys, F.inline("scored"))
    actual = scored.select(*keys, F.lit("actual").alias("kind"), "ds",
                           F.col("actual").alias("value"))
    predicted = scored.filter(~F.col("is_train")).select(
        *keys, F.lit("predicted").alias("kind"), "ds", F.col("predicted").alias("value"))
    future = models.select(*keys, F.inline("forecast")).select(
        *keys, F.lit("future").alias("kind"), "ds", F.col("yhat").alias("value"))
    return actual.unionByName(predicted).unionByName(future)
