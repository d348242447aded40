"""Lag-forest forecasting per key: features, tuning, fit, scoring and the 12-month forecast.

The plan for every key at once: monthly totals and covariate means (one aggregate), lags,
splits, z-scores and folds (windows on the key), cross-validation over the parameter grid
(groups per key and fold), the best candidate per key, one fit per key written as
the model table, then scores, forecasts, importances and a summary read from that table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import truncate_to_long
from panelcast.operators import forest, series
from panelcast.operators.metrics import forecast_columns, regression_metrics
from panelcast.sources.sinks import write_and_reload, write_per_key, write_table


def forest_features(current: DataFrame, key: str, max_lags: int = 6,
                    covariates: Sequence[str] = series.FOREST_COVARIATES) -> DataFrame:
    """The feature table of every key: monthly total, lags, covariate means, split, z, fold."""
    monthly = series.monthly_totals(current, key, covariates=covariates).drop("n_rows")
    return series.forest_feature_table(monthly, key, covariates, max_lags)


def tune(features: DataFrame, key: str, grid: dict = forest.PARAM_GRID,
         n_keys: int | None = None, max_lags: int = 6,
         covariates: Sequence[str] = series.FOREST_COVARIATES):
    """Cross-validation scores and the best candidate per key."""
    spark = features.sparkSession
    cv = forest.cross_validate(features, [key], grid, max_lags, covariates, n_keys=n_keys)
    best = forest.best_params(cv, forest.parameter_grid(spark, grid), [key])
    return cv, best


def fit_models(current: DataFrame, key: str, model_dir: str,
               grid: dict = forest.PARAM_GRID, horizon: int = 12,
               limit: int | None = None, max_lags: int = 6,
               covariates: Sequence[str] = series.FOREST_COVARIATES
               ) -> tuple[DataFrame, DataFrame]:
    """Tune and fit every key's forest; the model table is written once and read back.

    Returns (features, models). Writing the feature table and the model table cuts the
    lineage, so the consumers below never recompute a fit, and a lost executor only
    reruns its own tasks.
    """
    current = series.limit_keys(current, key, limit)
    features = write_and_reload(forest_features(current, key, max_lags, covariates),
                                f"{model_dir}/features")
    return features, fit_features(features, key, model_dir, grid, horizon, max_lags, covariates)


def fit_features(features: DataFrame, key: str, model_dir: str, grid: dict = forest.PARAM_GRID,
                 horizon: int = 12, max_lags: int = 6,
                 covariates: Sequence[str] = series.FOREST_COVARIATES) -> DataFrame:
    """Tune and fit every key's forest on a written feature table; the written model table."""
    # The written feature table makes the key count cheap; it sizes the fit partitions.
    n_keys = features.select(key).distinct().count()
    _, best = tune(features, key, grid, n_keys, max_lags, covariates)
    best = write_and_reload(best, f"{model_dir}/best_params")
    return write_and_reload(
        forest.fit_forests(features, best, [key], horizon, max_lags, covariates, n_keys=n_keys),
        f"{model_dir}/models")


def summary(models: DataFrame, key: str, horizon: int = 12) -> DataFrame:
    """Per key: held-out metrics, best parameters and 12 forecasts truncated toward zero.

    Keys whose fit failed are left out (their status stays in the model table).
    """
    models = models.filter(F.col("status") == "ok")
    held = models.select(key, F.inline("scored")).filter(~F.col("is_train"))
    metrics = regression_metrics(held, [key], "actual", "predicted").drop("n")
    fc = forecast_columns(models.select(key, F.inline("forecast")), [key], "yhat",
                          horizon=horizon, whole=truncate_to_long)
    return (metrics.join(models.select(key, F.col("params").alias("best_params")), key)
            .join(fc, key)
            .select(key, "mae", "rmse", "r2", "mape", "best_params",
                    *[f"forecast_month_{i}" for i in range(1, horizon + 1)]))


def forest_forecast(current: DataFrame, key: str, out_dir: str, prefix: str,
                    grid: dict = forest.PARAM_GRID, horizon: int = 12,
                    limit: int | None = None, max_lags: int = 6,
                    covariates: Sequence[str] = series.FOREST_COVARIATES) -> DataFrame:
    """Run the whole forest forecast for ``key`` and write its tables under ``out_dir``.

    Written: ``{prefix}summary``; per key ``{prefix}forecast`` (12 month starts, rounded half
    to even), ``{prefix}importance`` (ranked) and ``{prefix}holdout`` (held-out actual and
    predicted pairs). ``limit`` forecasts only the first keys; ``horizon`` sets the months;
    ``max_lags`` and ``covariates`` choose what the forest sees (see :func:`choose_inputs`).
    Returns the summary as written.
    """
    _, models = fit_models(current, key, f"{out_dir}/{prefix}model", grid, horizon, limit,
                           max_lags, covariates)
    fc = forest.recursive_forecast(models, [key]).select(
        key, "step", "ds", F.col("yhat_rounded").alias("yhat"))
    write_per_key(fc, f"{out_dir}/{prefix}forecast", [key], ["step"])
    write_per_key(forest.feature_importance(models, [key]), f"{out_dir}/{prefix}importance",
                  [key], ["rank"])
    pairs = forest.holdout_predictions(models, [key]).filter(~F.col("is_train"))
    write_per_key(pairs.select(key, "ds", "actual", "predicted"), f"{out_dir}/{prefix}holdout",
                  [key], ["ds"])
    result = summary(models, key, horizon)
    write_table(result, f"{out_dir}/{prefix}summary")
    return result.sparkSession.read.parquet(f"{out_dir}/{prefix}summary")


def choose_inputs(current: DataFrame, key: str, out_dir: str, lags: Sequence[int] = (6, 12),
                  covariates: Sequence[str] = series.FOREST_COVARIATES,
                  grid: dict = forest.PARAM_GRID) -> DataFrame:
    """Per key, the held-out errors of the tuned forest by number of lags, with and without
    covariates.

    All settings see the same months, those that have the most lags and every covariate. The
    least mean absolute error is best; a tie goes to fewer lags, then to no covariates. The tasks
    of all settings run in one job. A setting whose fit fails has NULL errors.
    """
    features = write_and_reload(forest_features(current, key, max(lags), covariates),
                                f"{out_dir}/features")
    n_keys = features.select(key).distinct().count()
    settings = [(n, name) for n in lags for name in ("none", "all")]
    setting = ["max_lags", "covariates"]

    def with_each(run: Callable[[int, Sequence[str], DataFrame | None], DataFrame],
                  best: DataFrame | None = None) -> DataFrame:
        parts = []
        for n, name in settings:
            own = None if best is None else best.filter(
                (F.col("max_lags") == n) & (F.col("covariates") == name))
            parts.append(run(n, covariates if name == "all" else (), own).withColumns(
                {"max_lags": F.lit(n), "covariates": F.lit(name)}))
        return reduce(DataFrame.unionByName, parts)

    scores = with_each(lambda n, names, _: forest.cross_validate(
        features, [key], grid, n, names, n_keys=n_keys))
    best = write_and_reload(forest.best_params(
        scores, forest.parameter_grid(features.sparkSession, grid), [key, *setting]),
        f"{out_dir}/best_params")
    held_out = write_and_reload(with_each(lambda n, names, own: forest.fit_forests(
        features, own, [key], 0, n, names, n_keys=n_keys).filter("status = 'ok'").select(
            key, F.inline("scored")).filter("NOT is_train"), best), f"{out_dir}/held_out")

    months = features.groupBy(key).agg(F.count_if("is_train").alias("n_train"),
                                       F.count_if(~F.col("is_train")).alias("n_test"))
    rows = months.select("*", F.inline(F.array(*[
        F.struct(F.lit(n).alias("max_lags"), F.lit(name).alias("covariates"))
        for n, name in settings])))
    metrics = regression_metrics(held_out, [key, *setting], "actual", "predicted").drop("n")
    by_error = Window.partitionBy(key).orderBy(F.asc_nulls_last("mae"), "max_lags",
                                               F.desc("covariates"))
    return (rows.join(metrics, [key, *setting], "left")
            .withColumn("is_best", F.row_number().over(by_error) == 1)
            .select(key, *setting, "n_train", "n_test", "mae", "rmse", "r2", "mape", "is_best"))


def forecast_files(models: DataFrame, key: str, path: str) -> DataFrame:
    """Each key's monthly forecasts in whole yen, written as a CSV file of its own."""
    rows = forest.recursive_forecast(models, [key]).select(
        key, "ds", F.col("yhat_rounded").alias("yhat"))
    write_per_key(rows, path, [key], ["ds"], fmt="csv", layout="folders")
    return rows


__all__ = ["forest_features", "tune", "fit_models", "fit_features", "summary", "forest_forecast",
           "choose_inputs", "forecast_files"]
