"""Hold monthly totals against the trend forecasts that only earlier months went into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import decomposable as dm
from panelcast.operators import series
from panelcast.operators.metrics import regression_metrics
from panelcast.sources.sinks import write_and_reload, write_per_key


def _expected(history: DataFrame, wanted: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Forecast and 80% bounds on the ``wanted`` dates, from models of ``history``."""
    models = write_and_reload(
        dm.fit_series_models(dm.series_stats(history, keys), keys), f"{out_dir}/models")
    return dm.intervals(models, wanted, keys).select(
        *keys, "ds", F.col("yhat").alias("expected"), F.col("yhat_lower").alias("lower"),
        F.col("yhat_upper").alias("upper"))


def sales_alerts(current: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Each key's total of the latest month against what its earlier months led one to expect.

    ``verdict`` is ``low`` or ``high`` outside the 80% bounds, else ``normal``. Keys without a
    total in that month or with fewer than two before it are left out. Where a model cannot be
    fitted, the expectation and the verdict are NULL.
    """
    monthly = write_and_reload(series.monthly_totals(current, key), f"{out_dir}/monthly")
    is_latest = F.col("ds") == monthly.select(F.max("ds")).scalar()
    earlier = monthly.filter(~is_latest)
    enough = earlier.groupBy(key).count().filter("count >= 2")
    latest = monthly.filter(is_latest).join(enough, key, "left_semi")
    expected = _expected(earlier.join(latest, key, "left_semi"),
                         latest.select(key, "ds", F.lit(1).alias("step")), [key], out_dir)
    verdict = (F.when(F.col("actual") < F.col("lower"), "low")
               .when(F.col("actual") > F.col("upper"), "high")
               .when(F.col("expected").isNotNull(), "normal"))
    return (latest.select(key, "ds", F.col("y").alias("actual")).join(expected, [key, "ds"], "left")
            .withColumn("verdict", verdict))


def error_by_lead_time(current: DataFrame, key: str, out_dir: str, horizon: int = 12,
                       every: int = 6, min_span: int = 35) -> DataFrame:
    """Per key and lead, the trend model's errors and the share of totals within its bounds.

    Every ``every`` months, going back from ``horizon`` months before the key's last total, a model
    is fitted to the months so far, as long as they span ``min_span`` months; it then forecasts the
    next ``horizon``. All cut-offs of all keys are fitted side by side. The forecasts are written
    beside the totals as ``{out_dir}/forecasts``.
    """
    monthly = write_and_reload(series.monthly_totals(current, key), f"{out_dir}/monthly")
    span = monthly.groupBy(key).agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    most = F.months_between("last", "first").cast("int") - min_span
    back = F.when(most >= horizon, F.sequence(F.lit(horizon), F.greatest(most, F.lit(horizon)),
                                              F.lit(every)))
    cutoffs = span.select(key, "last", F.explode(back).alias("back")).select(
        key, F.add_months("last", -F.col("back")).alias("cutoff"))
    history = monthly.join(cutoffs, key).filter(F.col("ds") <= F.col("cutoff"))
    wanted = cutoffs.select(key, "cutoff", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
                            .alias("step")).withColumn("ds", F.add_months("cutoff", F.col("step")))
    expected = _expected(history, wanted, [key, "cutoff"], out_dir)
    pairs = expected.join(monthly.select(key, "ds", F.col("y").alias("actual")), [key, "ds"])
    write_per_key(pairs.withColumn("lead", F.months_between("ds", "cutoff").cast("int")),
                  f"{out_dir}/forecasts", [key], ["cutoff", "lead"])
    pairs = current.sparkSession.read.parquet(f"{out_dir}/forecasts")
    within = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    coverage = pairs.groupBy(key, "lead").agg(F.avg(within).alias("coverage"))
    return (regression_metrics(pairs, [key, "lead"], "actual", "expected").drop("r2")
            .join(coverage, [key, "lead"]))


def share_forecast(current: DataFrame, whole: str, part: str, out_dir: str, months: int = 12,
                   horizon: int = 12) -> DataFrame:
    """Break the forecast of every ``whole`` (a category) down to its ``part``s (dealers).

    A part gets the share that it had in the last ``months`` calendar months of the whole's
    sales. Rows without a part count for the whole only, so their share is given to nobody.
    The shares are NULL where the whole sold nothing.
    """
    sums = write_and_reload(
        series.with_month_date(current.filter(F.col(whole).isNotNull())).groupBy(whole, part, "ds")
        .agg(F.coalesce(F.sum(F.nanvl("target_amount", F.lit(None).cast("double"))), F.lit(0.0))
             .alias("y")), f"{out_dir}/sums")
    monthly = sums.groupBy(whole, "ds").agg(F.sum("y").alias("y"))
    models = write_and_reload(
        dm.fit_series_models(dm.series_stats(monthly, [whole]), [whole]), f"{out_dir}/models")
    forecast = dm.predict(models, series.future_month_ends(monthly, whole, horizon), [whole]).filter(
        "step > 0").select(whole, "ds", F.col("yhat").alias("category_yhat"))

    last = monthly.groupBy(whole).agg(F.max("ds").alias("last"))
    base = sums.join(last, whole).filter(F.col("ds") > F.add_months("last", -months))
    total = base.groupBy(whole).agg(F.sum("y").alias("total"))
    shares = (base.filter(F.col(part).isNotNull()).groupBy(whole, part).agg(F.sum("y").alias("y"))
              .join(total, whole)
              .select(whole, part, F.try_divide("y", "total").alias("share")))
    return write_and_reload(
        shares.join(forecast, whole).select(
            whole, part, "ds", "share", "category_yhat",
            (F.col("share") * F.col("category_yhat")).alias("yhat")), f"{out_dir}/forecast")
