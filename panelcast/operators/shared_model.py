"""One model for all series: forecasts for keys whose own history is too short for a model.

The next total is the last one plus a share of the series' own level. That share is a linear
function of how the series moved lately and a year ago, and its coefficients are learned from
all series together. Measured against its own level, every series counts alike, and one whose
history is a single month is expected to stay as it is. Totals are looked back on by rows, so a
missing month makes them reach further back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import round_half_even

#: What the model looks at, each as a share of the series' level.
INPUTS = ("last_change", "above_mean", "change_a_year_ago", "level_a_year_ago")

#: Totals that are looked back on: those of a year, and the one before for its first change.
REACH = 13


def _share(part: Column, whole: Column) -> Column:
    """``part / whole`` between -1 and 1, so no odd month outweighs the others; 0 if unknown."""
    share = F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share))


def _level(past: Column) -> Column:
    """Mean size of the last 12 totals; ``past`` holds the latest total first."""
    recent = F.slice(past, 1, 12)
    return F.try_divide(F.aggregate(recent, F.lit(0.0), lambda a, y: a + F.abs(y)), F.size(recent))


def _inputs(past: Column) -> list[Column]:
    recent = F.slice(past, 1, 12)
    mean = F.try_divide(F.aggregate(recent, F.lit(0.0), lambda a, y: a + y), F.size(recent))
    last, before, year_ago, before_that = (F.get(past, F.lit(i)) for i in (0, 1, 11, 12))
    changes = (last - before, last - mean, year_ago - before_that, year_ago - last)
    return [_share(change, _level(past)) for change in changes]


def _next_total(past: Column, coefficients: Sequence[float]) -> Column:
    """The total expected after ``past``."""
    change = sum((F.lit(float(c)) * x for c, x in zip(coefficients, _inputs(past))), F.lit(0.0))
    return F.get(past, F.lit(0)) + _level(past) * change


def with_past(series: DataFrame, key: str) -> DataFrame:
    """Add ``past``: up to 13 earlier totals of the same key, the latest first."""
    before = Window.partitionBy(key).orderBy("ds").rowsBetween(-REACH, -1)
    return series.withColumn("past", F.reverse(F.collect_list("y").over(before)))


def fit_shared_models(rows: DataFrame, held_out: Column) -> DataFrame:
    """Coefficients learned from the rows that are not held out (``tested``) and from all.

    ``rows`` come from :func:`with_past`. Least squares needs just the sums of the products of
    inputs and change, so Spark adds them up and the driver solves for four numbers.
    """
    x = _inputs(F.col("past"))
    change = _share(F.col("y") - F.get("past", F.lit(0)), _level(F.col("past")))
    n = len(INPUTS)
    products = [F.sum(a * b) for i, a in enumerate(x) for b in [*x[i:], change]]
    sums = {r["part"]: np.array(r["sums"]) for r in rows.filter(F.size("past") > 0).groupBy(
        held_out.alias("part")).agg(F.array(*products).alias("sums")).collect()}
    nothing = np.zeros(n * (n + 3) // 2)
    known = sums.get(False, nothing)
    models = []
    for name, total in (("tested", known), ("all", known + sums.get(True, nothing))):
        upper = np.zeros((n, n + 1))
        upper[np.triu_indices(n, 0, n + 1)] = total
        square = upper[:, :n] + np.triu(upper[:, :n], 1).T
        # One more made-up month without any change keeps the solution unique.
        solved = np.linalg.solve(square + np.eye(n), upper[:, n])
        models += [(name, i, float(c)) for i, c in zip(INPUTS, solved)]
    return rows.sparkSession.createDataFrame(models, "model string, input string, coefficient double")


def coefficients(models: DataFrame, name: str) -> list[float]:
    """The coefficients of one stored model in the order of ``INPUTS``."""
    found = {r["input"]: r["coefficient"] for r in models.filter(F.col("model") == name).collect()}
    return [found[i] for i in INPUTS]


def forecast_with_shared_model(rows: DataFrame, key: str, models: DataFrame, held_out: Column,
                               horizon: int = 12) -> DataFrame:
    """Per key: errors over its held-out rows, and the next ``horizon`` totals in whole numbers.

    Each held-out total is predicted from all earlier ones, and compared with repeating the one
    before it. Each forecast becomes the latest total for the next one.
    """
    tested, final = coefficients(models, "tested"), coefficients(models, "all")
    test = held_out & (F.size("past") > 0)
    now = F.concat(F.array("y"), F.slice("past", 1, REACH - 1))
    per_key = rows.groupBy(key).agg(
        F.count_if(test).alias("n_test"),
        F.avg(F.when(test, F.abs(F.col("y") - _next_total(F.col("past"), tested)))).alias("mae"),
        F.avg(F.when(test, F.abs(F.col("y") - F.get("past", F.lit(0))))).alias("naive_mae"),
        F.max_by(now, "ds").alias("past"))
    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("past"), lambda past, _: F.concat(
        F.array(_next_total(past, final)), past))
    return per_key.withColumn("_ahead", ahead).select(key, "n_test", "mae", "naive_mae", *[
        round_half_even(F.get("_ahead", F.lit(horizon - i))).alias(f"forecast_month_{i}")
        for i in range(1, horizon + 1)])
