"""Exploratory statistics of a sales table: profile, means, seasonality, boxes, correlations.

Every function is one lazy aggregate over the table; nothing is collected except bounded
lists of pivot levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, safe_corr
from panelcast.operators.quantiles import exact_quantiles, global_rank

TARGET = "target_amount"

# Numeric and date columns the describe table covers, in table order.
DESCRIBE_COLUMNS = ("YEAR", "MONTH", "AVG_MONTHLY_POPULATION", "RATING_SCORE", "RATING_CNT",
                    "NUM_SEATS", "target_amount", "DATE")

# Features drawn in the box plots.
BOX_FEATURES = ("AVG_MONTHLY_POPULATION", "RATING_SCORE", "NUM_SEATS")

# Columns of the correlation matrix, sales first.
CORRELATION_COLUMNS = ("target_amount", "AVG_MONTHLY_POPULATION", "RATING_SCORE", "RATING_CNT",
                       "NUM_SEATS")

# Features plotted against sales.
SCATTER_FEATURES = ("AVG_MONTHLY_POPULATION", "RATING_SCORE", "NUM_SEATS", "RATING_CNT")


def rank_by(df: DataFrame, measure: str, name_col: str, descending: bool = True,
            partition: Sequence[str] = (), rank_col: str = "rank",
            digits: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``measure`` (descending by default, NULL last), ties by name.

    For a bounded set of names (categories, features) or per ``partition``; rankings over
    values that grow with the data use :func:`global_rank` instead.

    With ``digits``, the measure is compared rounded to that many decimals, so values equal
    up to floating-point noise (say, two correlations of linearly related columns) count as
    ties and are ordered by name.
    """
    key = F.col(measure) if digits is None else F.round(F.col(measure), digits)
    m = key.desc_nulls_last() if descending else key.asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(m, F.col(name_col).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def long_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                name: str = "feature", value: str = "value",
                value_of=lambda c: nan_to_null(F.col(c).cast("double"))) -> DataFrame:
    """Unpivot ``columns`` into ``(ids..., name, value double)`` with one generator, no join."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), value_of(c).alias(value))
                      for c in columns])
    return df.select(*ids, F.inline(pairs))


def dataset_overview(sample: DataFrame, category: str = "CATEGORY", date: str = "DATE"
                     ) -> DataFrame:
    """One row: rows, columns, first and last date, distinct categories."""
    return sample.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.lit(len(sample.columns)).cast("int").alias("n_columns"),
                      F.min(date).alias("first_date"), F.max(date).alias("last_date"),
                      F.count_distinct(F.col(category)).alias("n_categories"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a column, compared exactly."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct()


def describe_columns(sample: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS,
                     date_columns: Sequence[str] = ("DATE",)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column.

    Dates count as days since 1970-01-01 and get no deviation. Quartiles interpolate
    at position (count − 1) × p, so 1, 2, 3, 10 give 1.75, 2.5 and 4.75; they come from a
    distributed sort, so a column is never held whole by one task.
    """
    def value_of(c):
        if c in date_columns:
            return F.unix_date(F.col(c)).cast("double")
        return nan_to_null(F.col(c).cast("double"))

    long = long_values(sample, [], columns, "column_name", "value", value_of)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    stats = moments.join(quart.select("column_name", F.col("q").alias("_q")), "column_name",
                         "left")
    is_date = F.col("column_name").isin(list(date_columns)) if date_columns else F.lit(False)
    return stats.select(
        "column_name", "count", "mean",
        F.when(~is_date & (F.col("count") >= 2), F.col("_std")).alias("std"),
        "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "max")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, ranked most first (ties by value)."""
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return rank_by(counts, "n_rows", column)


def mean_by(df: DataFrame, dimension: str, target: str = TARGET, ranked: bool = False,
            many_values: bool = False) -> DataFrame:
    """Mean of the non-NULL targets per non-NULL ``dimension`` value (NULL if none).

    ``ranked`` adds the rank by mean (highest first, ties by value); with ``many_values``
    (a dimension that grows with the data, such as stations) the rank comes from a
    distributed sort instead of a single-task window.
    """
    means = (df.filter(F.col(dimension).isNotNull()).groupBy(dimension)
             .agg(F.avg(nan_to_null(F.col(target))).alias("mean_sales")))
    if not ranked:
        return means
    if many_values:
        return global_rank(means, [F.col("mean_sales").desc_nulls_last(),
                                   F.col(dimension).asc()])
    return rank_by(means, "mean_sales", dimension)


def month_category_pivot(df: DataFrame, month: str = "MONTH", category: str = "CATEGORY",
                         target: str = TARGET) -> DataFrame:
    """The full month by category grid of mean sales, as long cells (NULL for empty cells).

    The grid is the distinct months times the distinct categories, with the means joined to it,
    so any number of categories fits.
    """
    def values(column: str) -> DataFrame:
        return df.select(column).filter(F.col(column).isNotNull()).distinct()

    means = df.groupBy(month, category).agg(F.avg(nan_to_null(F.col(target))).alias("mean_sales"))
    return values(month).crossJoin(values(category)).join(means, [month, category], "left")


def seasonal_strength(df: DataFrame, category: str = "CATEGORY", month: str = "MONTH",
                      target: str = TARGET) -> DataFrame:
    """Per category, the mean over calendar months of (sample std / mean) of sales.

    Measures spread within a calendar month; months with fewer than two values or a zero
    mean have no ratio. Ranked strongest first.
    """
    y = nan_to_null(F.col(target))
    per_month = (df.filter(F.col(category).isNotNull())
                 .groupBy(category, month)
                 .agg(F.count(y).alias("_n"), F.stddev_samp(y).alias("_sd"),
                      F.avg(y).alias("_mean")))
    ratio = F.when((F.col("_n") >= 2) & (F.col("_mean") != 0),
                   F.try_divide(F.col("_sd"), F.col("_mean")))
    strength = per_month.groupBy(category).agg(F.avg(ratio).alias("strength"))
    return rank_by(strength, "strength", category)


def box_stats(df: DataFrame, group: str = "CATEGORY", features: Sequence[str] = BOX_FEATURES
              ) -> DataFrame:
    """Tukey box statistics per group and feature.

    Quartiles interpolate; whiskers are the furthest values within 1.5 IQR of the box (never
    inside it); values beyond them are outliers. Quartiles come from a distributed sort
    (:func:`exact_quantiles`), so no group is ever held whole by one task; the
    whiskers and outlier counts need a second pass, which joins the per-group quartiles (one
    row per group and feature) back to the values.
    """
    long = (long_values(df.filter(F.col(group).isNotNull()), [group], features)
            .filter(F.col("value").isNotNull()))
    quart = (exact_quantiles(long, [group, "feature"], "value", [0.25, 0.5, 0.75])
             .select(group, "feature", "n", F.col("q")[0].alias("q1"),
                     F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    # The lowest value at or above the fence is the whisker, so the values below the
    # whisker are exactly those below the fence: whiskers and outliers share one pass.
    fenced = (long.join(quart, [group, "feature"])
              .groupBy(group, "feature", "n", "q1", "median", "q3")
              .agg(F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("_lo"),
                   F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("_hi"),
                   F.count_if((F.col("value") < low_fence)
                              | (F.col("value") > high_fence)).alias("n_outliers")))
    return fenced.select(
        group, "feature", F.col("n").cast("long"), "q1", "median", "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("whisker_high"),
        F.col("n_outliers").cast("long"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
                       ) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows, as (a, b, r).

    All pairs are computed in one aggregate (one pass); a constant side gives NULL.
    """
    def v(c: str) -> Column:
        return nan_to_null(F.col(c).cast("double"))

    pairs = [(a, b) for a in columns for b in columns]
    row = df.agg(*[safe_corr(v(a), v(b)).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                               F.col(f"_r{i}").alias("r"))
                      for i, (a, b) in enumerate(pairs)])
    return row.select(F.inline(cells))


def target_correlations(df: DataFrame, features: Sequence[str] = CORRELATION_COLUMNS[1:],
                        target: str = TARGET) -> DataFrame:
    """Signed correlation of each feature with the target, strongest positive first."""
    y = nan_to_null(F.col(target).cast("double"))
    row = df.agg(*[safe_corr(nan_to_null(F.col(f).cast("double")), y).alias(f"_r{i}")
                   for i, f in enumerate(features)])
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r"))
                      for i, f in enumerate(features)])
    return rank_by(row.select(F.inline(cells)), "r", "feature", digits=12)


def trend_points(df: DataFrame, category: str = "CATEGORY", date: str = "DATE",
                 target: str = TARGET) -> DataFrame:
    """The unaggregated (category, date, sales) points of the trend chart."""
    return df.filter(F.col(category).isNotNull()).select(category, date, target)


def feature_points(df: DataFrame, category: str = "CATEGORY",
                   features: Sequence[str] = SCATTER_FEATURES, target: str = TARGET
                   ) -> DataFrame:
    """(category, feature, x, y) points of the sales-versus-feature charts."""
    with_y = df.filter(F.col(category).isNotNull()).withColumn(
        "_y", nan_to_null(F.col(target).cast("double")))
    return (long_values(with_y, [category, "_y"], features, "feature", "x")
            .filter(F.col("x").isNotNull() & F.col("_y").isNotNull())
            .select(category, "feature", "x", F.col("_y").alias("y")))
