"""Incremental re-forecasting: refit only the keys whose monthly series changed.

A forecast run keeps the monthly series it was fitted on. When deliveries or revisions
arrive, the new series is compared with the kept one (a full outer join on key and month);
only keys with any added, removed or changed month are refitted, and the other keys' results
are carried over unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_keys(old_series: DataFrame, new_series: DataFrame, key: str) -> DataFrame:
    """Keys whose (ds, y, n_rows) rows differ between two versions of a monthly series."""
    o = old_series.select(key, "ds", F.col("y").alias("_oy"), F.col("n_rows").alias("_on"))
    n = new_series.select(key, "ds", F.col("y").alias("_ny"), F.col("n_rows").alias("_nn"))
    diff = o.join(n, [key, "ds"], "full_outer").filter(
        ~F.col("_oy").eqNullSafe(F.col("_ny")) | ~F.col("_on").eqNullSafe(F.col("_nn")))
    return diff.select(key).distinct()


def refresh(old_series: DataFrame, old_results: DataFrame, new_series: DataFrame, key: str,
            forecast: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Results for every key of ``new_series``: refitted where changed, else carried over.

    ``forecast`` maps a monthly series (only the changed keys' rows) to per-key results with
    the same columns as ``old_results``. Adds ``refreshed`` (true for refitted keys).
    """
    changed = changed_keys(old_series, new_series, key)
    refit = forecast(new_series.join(changed, key, "left_semi")).withColumn(
        "refreshed", F.lit(True))
    kept = (old_results.join(changed, key, "left_anti")
            .join(new_series.select(key).distinct(), key, "left_semi")
            .withColumn("refreshed", F.lit(False)))
    return kept.unionByName(refit)
