"""Choose a model per key by a held-out year, then forecast the next one with it.

The last 12 months of every key are hidden from three models: last year's sales, the trend
model and the lag forest. Whichever misses the hidden totals by least is refitted on the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import decomposable as dm
from panelcast.operators import forest, series
from panelcast.operators.metrics import regression_metrics
from panelcast.plans.forest_forecast import fit_features
from panelcast.sources.sinks import write_and_reload, write_per_key

MODELS = ("forest", "seasonal", "trend")


def _seasonal(monthly: DataFrame, key: str) -> DataFrame:
    """The total of 12 months before, for every month that has one."""
    return monthly.select(key, F.add_months("ds", 12).alias("ds"), F.col("y").alias("yhat"))


def _trend(monthly: DataFrame, wanted: DataFrame, key: str, out_dir: str) -> DataFrame:
    """The trend model of ``monthly``, read on the ``wanted`` dates."""
    models = write_and_reload(
        dm.fit_series_models(dm.series_stats(monthly, [key]), [key]), f"{out_dir}/trend_models")
    return dm.predict(models, wanted.withColumn("step", F.lit(1)), [key]).select(key, "ds", "yhat")


def _forest(monthly: DataFrame, last_wanted: DataFrame, key: str, out_dir: str) -> DataFrame:
    """The tuned forest's monthly forecasts up to each key's ``last_wanted`` month.

    They start after the key's last complete month, which may lie well before its last one.
    """
    features = write_and_reload(
        series.forest_feature_table(monthly.drop("n_rows"), key), f"{out_dir}/features")
    gap = F.months_between("until", "last").cast("int")
    ahead = (features.groupBy(key).agg(F.max("ds").alias("last")).join(last_wanted, key)
             .agg(F.max(gap)).first()[0])
    models = fit_features(features, key, out_dir, horizon=ahead or 1)
    return forest.recursive_forecast(models, [key]).select(key, "ds", "yhat")


def backtest(current: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Per key and model: errors over the held-out year, and which model is best.

    A held-out month is scored if it and the month a year before have totals; a key without any
    is left out. A model for which the earlier months are too few has NULL errors. The best
    models' forecasts for the next 12 months are written as ``{out_dir}/forecast``.
    """
    monthly = write_and_reload(
        series.monthly_totals(current, key, covariates=series.FOREST_COVARIATES),
        f"{out_dir}/monthly")
    last = monthly.groupBy(key).agg(F.max("ds").alias("until"))
    dated = monthly.join(last, key)
    hidden = F.col("ds") > F.add_months("until", -12)
    earlier = write_and_reload(dated.filter(~hidden).drop("until"), f"{out_dir}/earlier")
    before = _seasonal(monthly, key).select(key, "ds")
    scored = write_and_reload(dated.filter(hidden).select(key, "ds", "y").join(before, [key, "ds"]),
                              f"{out_dir}/held_out")
    forecasts = {
        "seasonal": _seasonal(earlier, key),
        "trend": _trend(earlier, scored.select(key, "ds"), key, f"{out_dir}/held_out_fit"),
        "forest": _forest(earlier, last, key, f"{out_dir}/held_out_fit")}
    pairs = _together(forecasts, key).join(scored, [key, "ds"])
    metrics = regression_metrics(pairs, [key, "model"], "y", "yhat").drop("n", "r2")

    rows = scored.groupBy(key).agg(F.count(F.lit(1)).alias("n_months")).select(
        key, F.explode(F.array(*map(F.lit, MODELS))).alias("model"), "n_months")
    by_error = Window.partitionBy(key).orderBy(F.asc_nulls_last("mae"), "model")
    result = write_and_reload(
        rows.join(metrics, [key, "model"], "left")
        .withColumn("is_best", F.row_number().over(by_error) == 1)
        .select(key, "model", "n_months", "mae", "rmse", "mape", "is_best"), f"{out_dir}/errors")
    _forecast_with_best(monthly, result.filter("is_best").select(key, "model"), last, key, out_dir)
    return result


def _together(forecasts: dict[str, DataFrame], key: str) -> DataFrame:
    parts = [df.select(key, F.lit(name).alias("model"), "ds", "yhat")
             for name, df in forecasts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _forecast_with_best(monthly: DataFrame, best: DataFrame, last: DataFrame, key: str,
                        out_dir: str) -> None:
    """Refit every key's best model on all months; write its next 12 monthly forecasts."""
    def of(model: str) -> DataFrame:
        return monthly.join(best.filter(F.col("model") == model), key, "left_semi")

    ahead = last.select(key, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("step"), "until")
    ahead = ahead.select(key, F.add_months("until", F.col("step")).alias("ds"))
    fit = f"{out_dir}/whole_fit"
    until = last.select(key, F.add_months("until", 12).alias("until"))
    forecasts = _together({"seasonal": _seasonal(of("seasonal"), key),
                           "trend": _trend(of("trend"), ahead, key, fit),
                           "forest": _forest(of("forest"), until, key, fit)}, key)
    chosen = best.join(ahead, key).join(forecasts, [key, "model", "ds"], "left")
    write_per_key(chosen, f"{out_dir}/forecast", [key], ["ds"])
