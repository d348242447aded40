"""Monthly series: totals, covariate means, lags, splits, folds, calendars and edges.

A series is a long table ``(key, ds, y, ...)`` holding every key at once; windows are
always partitioned by the key, so one series lives in one task and that series is at most
one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start, nan_to_null

# Covariates the lag forest averages per key and month (as stored, the party limit unfilled).
FOREST_COVARIATES = ("AVG_MONTHLY_POPULATION", "RATING_CNT", "RATING_SCORE", "NUM_SEATS",
                     "MAX_NUM_PEOPLE_FOR_RESERVATION")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_month_date(df: DataFrame, name: str = "ds") -> DataFrame:
    """Add the first day of YEAR-MONTH."""
    return df.withColumn(name, month_start(F.col("YEAR"), F.col("MONTH")))


def monthly_totals(rows: DataFrame, keys, target: str = "target_amount",
                   covariates: Sequence[str] = ()) -> DataFrame:
    """Per key and month with rows: ``y`` = sum of non-NULL target (0 if all NULL), ``n_rows``.

    Optional covariates are averaged in the same aggregate, so totals and covariate means
    come out of one partial (map-side) and one final aggregation. Rows with a NULL key are
    dropped first; months without rows stay absent.
    """
    ks = _keys(keys)
    aggs = [F.coalesce(F.sum(nan_to_null(F.col(target))), F.lit(0.0)).alias("y"),
            F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in covariates]
    not_null = F.lit(True)
    for k in ks:
        not_null = not_null & F.col(k).isNotNull()
    return (with_month_date(rows.filter(not_null))
            .groupBy(*ks, "ds").agg(*aggs))


def monthly_covariates(rows: DataFrame, keys, covariates: Sequence[str] = FOREST_COVARIATES
                       ) -> DataFrame:
    """Per key and month with rows: the unweighted mean of each covariate (NaN as NULL)."""
    ks = _keys(keys)
    return monthly_totals(rows, ks, covariates=covariates).select(*ks, "ds", *covariates)


def lag_features(series: DataFrame, keys, value: str = "y", max_lags: int = 6,
                 prefix: str = "lag_") -> DataFrame:
    """Add ``lag_1`` .. ``lag_n``: the value of the k-th earlier row of the key, by ``ds``.

    Lags count rows, not calendar months, so a missing month makes a lag reach further back.
    All lags share one window, which Catalyst plans as a single Window node.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy("ds")
    return series.withColumns({f"{prefix}{k}": F.lag(value, k).over(w)
                               for k in range(1, max_lags + 1)})


def series_gap_report(series: DataFrame, keys) -> DataFrame:
    """Per key: first and last month, months with rows, and calendar months without rows."""
    ks = _keys(keys)
    return (series.groupBy(*ks)
            .agg(F.min("ds").alias("first_month"), F.max("ds").alias("last_month"),
                 F.count(F.lit(1)).alias("n_months"))
            .withColumn("n_missing",
                        (F.months_between("last_month", "first_month").cast("long") + 1
                         - F.col("n_months"))))


def series_edge(series: DataFrame, keys, n: int = 12, latest: bool = True) -> DataFrame:
    """The ``n`` latest (or earliest) rows of each key, ranked from 1 at the edge."""
    order = F.col("ds").desc() if latest else F.col("ds").asc()
    w = Window.partitionBy(*_keys(keys)).orderBy(order)
    return (series.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def key_span(rows: DataFrame, key: str) -> DataFrame:
    """Per distinct non-NULL key: current rows and the first and last month."""
    return (with_month_date(rows.filter(F.col(key).isNotNull()))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_ds"),
                 F.max("ds").alias("last_ds")))


def first_keys(rows: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The first ``n`` distinct non-NULL key values in code-point order, ranked 1 to n.

    Only the distinct keys reach the final single-partition sort, and ``limit`` keeps n
    per partition first (a top-k), so this is cheap on any table size.
    """
    top = (rows.select(F.col(key).alias("key_value")).filter(F.col("key_value").isNotNull())
           .distinct().orderBy("key_value").limit(n))
    w = Window.orderBy("key_value")
    return top.withColumn("rank", F.row_number().over(w))


def limit_to_keys(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """Keep rows whose key is among ``chosen.key_value`` (a semi join on an n-row table)."""
    return rows.join(F.broadcast(chosen.select(F.col("key_value").alias(key))), key, "left_semi")


def limit_keys(rows: DataFrame, key: str, n: int | None) -> DataFrame:
    """Rows of the first ``n`` keys in code-point order, or all rows when ``n`` is None.

    A quick run forecasts a few keys; the limit is applied before any fit.
    """
    if n is None:
        return rows
    chosen = first_keys(rows, key, n).select(F.col("key_value").cast(rows.schema[key].dataType)
                                             .alias("key_value"))
    return limit_to_keys(rows, key, chosen)


def forest_feature_table(series: DataFrame, keys, covariates: Sequence[str] = FOREST_COVARIATES,
                         max_lags: int = 6, min_rows: int = 10, train_fraction: float = 0.8,
                         n_folds: int = 5) -> DataFrame:
    """The lag forest's feature table for every key at once.

    ``series`` holds ``(keys, ds, y, covariates...)``. Lags are taken before any row is
    dropped; then rows with a NULL target, lag or covariate go, keys left with fewer than
    ``min_rows`` rows go, the first ``floor(train_fraction * n)`` rows in ``ds`` order train,
    and each feature gets a z-score from the training rows' mean and population deviation
    (0 replaced by 1). Training rows get ``fold`` 1..n_folds, contiguous, larger folds first.
    All windows partition by the key, so the table needs one shuffle (on the key).
    """
    ks = _keys(keys)
    lags = [f"lag_{k}" for k in range(1, max_lags + 1)]
    features = lags + list(covariates)
    lagged = lag_features(series, ks, "y", max_lags).select(
        *ks, "ds", F.col("y").cast("double").alias("y"),
        *[F.col(c).cast("double").alias(c) for c in features])
    complete = lagged.dropna(how="any", subset=["y", *features])
    by_key = Window.partitionBy(*ks)
    by_key_ds = Window.partitionBy(*ks).orderBy("ds")
    counted = (complete
               .withColumn("_n", F.count(F.lit(1)).over(by_key))
               .filter(F.col("_n") >= min_rows)
               .withColumn("_row", F.row_number().over(by_key_ds))
               .withColumn("is_train",
                           F.col("_row") <= F.floor(F.col("_n") * F.lit(train_fraction))))
    train_w = Window.partitionBy(*ks, "is_train").orderBy("ds")
    stats = {}
    for c in features:
        mean = F.avg(F.when(F.col("is_train"), F.col(c))).over(by_key)
        std = F.stddev_pop(F.when(F.col("is_train"), F.col(c))).over(by_key)
        stats[f"z_{c}"] = (F.col(c) - mean) / F.when(std == 0, F.lit(1.0)).otherwise(std)
    return (counted
            .withColumn("fold", F.when(F.col("is_train"), F.ntile(n_folds).over(train_w)))
            .withColumns(stats)
            .select(*ks, "ds", "y", *features, "is_train", F.col("fold").cast("int"),
                    *[f"z_{c}" for c in features]))


def future_month_ends(series: DataFrame, keys, horizon: int = 12,
                      anchor: str = "month_end") -> DataFrame:
    """History dates (step 0) plus ``horizon`` future dates per key.

    With ``anchor="month_end"`` (the default) the future dates are month ends starting in
    the last history month: history dates are month starts, so after 2024-12-01 come
    2024-12-31 .. 2025-11-30. With ``anchor="month_start"`` they are the next month starts
    (2025-01-01 .. 2025-12-01), which lines the trend model up with the forest.
    """
    ks = _keys(keys)
    history = series.select(*ks, "ds", F.lit(0).alias("step")).distinct()
    last = series.groupBy(*ks).agg(F.max("ds").alias("_last"))
    steps = last.select(*ks, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
                        .alias("step"))
    if anchor == "month_start":
        ds = F.add_months(F.trunc("_last", "month"), F.col("step"))
    elif anchor == "month_end":
        ds = F.last_day(F.add_months("_last", F.col("step") - 1))
    else:
        raise ValueError(f"anchor must be month_end or month_start, not {anchor!r}")
    return history.unionByName(steps.select(*ks, ds.alias("ds"), "step"))


def select_series(df: DataFrame, key: str, value, date: str = "ds", target: str = "y"
                  ) -> DataFrame:
    """One key's rows as ``(ds, y)``; the jobs group by the key instead of looping."""
    return df.filter(F.col(key) == F.lit(value)).select(F.col(date).alias("ds"),
                                                        F.col(target).alias("y"))


def future_month_starts(features: DataFrame, keys, horizon: int = 12) -> DataFrame:
    """The ``horizon`` month starts after each key's greatest ``ds``, with their step."""
    ks = _keys(keys)
    return (features.groupBy(*ks).agg(F.max("ds").alias("_last"))
            .select(*ks, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select(*ks, "step", F.add_months("_last", F.col("step")).alias("ds")))


def key_as_text(c: Column) -> Column:
    """Key value as text: strings unchanged, dealer codes in decimal."""
    return c.cast("string")


def forecast_coverage(rows: DataFrame, key: str, known_only: bool, max_lags: int = 6,
                      min_rows: int = 10, covariates: Sequence[str] = FOREST_COVARIATES
                      ) -> DataFrame:
    """Per key: months, complete months, sales, and whether either model family can forecast it.

    A month is complete with ``max_lags`` earlier months and all covariates; the forest needs
    ``min_rows`` of them. The trend model needs two months; with ``known_only`` only months
    with a known amount count, as for a model of single rows.
    """
    known = nan_to_null(F.col("target_amount")).isNotNull().cast("int")
    monthly = monthly_totals(rows.withColumn("_known", known), key,
                             covariates=[*covariates, "_known"])
    earlier = F.row_number().over(Window.partitionBy(key).orderBy("ds")) - 1
    complete = earlier >= max_lags
    for c in covariates:
        complete = complete & F.col(c).isNotNull()
    counts = monthly.withColumn("_complete", complete).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_months"), F.count_if("_complete").alias("n_complete"),
        F.sum("y").alias("sales"), F.count_if(F.col("_known") > 0).alias("_n_known"))
    usable = F.col("_n_known" if known_only else "n_months")
    return counts.withColumns({
        "forest_status": F.when(F.col("n_complete") >= min_rows, "ok").when(
            F.col("n_months") < max_lags + min_rows, "too_short").otherwise("missing_covariates"),
        "trend_status": F.when(usable >= 2, "ok").otherwise("too_short")}).drop("_n_known")
