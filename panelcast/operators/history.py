"""Split the wide monthly panel into a history of attributes and a narrow table of figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.series import with_month_date
from panelcast.sources.feed import PANEL_KEY, REQUIRED_COLUMNS

#: What is measured anew each month. All other columns describe the restaurant.
FIGURES = ("AVG_MONTHLY_POPULATION", "RATING_CNT", "RATING_SCORE", "RESERVATION_NUM",
           "target_amount")

ATTRIBUTES = tuple(name for name, _ in REQUIRED_COLUMNS if name not in PANEL_KEY + FIGURES)


def attribute_history(current: DataFrame) -> DataFrame:
    """One row per restaurant and longest run of its rows on which every attribute is the same.

    A missing month does not end a run. Values are compared as stored, and NULL equals NULL.
    Only the first row of a run is kept: how long it lasts follows from where the next one
    starts, so all windows share one shuffle by restaurant and no attribute is aggregated.
    """
    by_month = Window.partitionBy("RN").orderBy("ds")
    whole = Window.partitionBy("RN")
    attributes = F.struct(*ATTRIBUTES)
    starts = (with_month_date(current).select("RN", "ds", *ATTRIBUTES)
              .withColumns({"_same": attributes.eqNullSafe(F.lag(attributes).over(by_month)),
                            "_before": F.lag("ds").over(by_month),
                            "_row": F.row_number().over(by_month).cast("long"),
                            "_last": F.max("ds").over(whole), "_rows": F.count("ds").over(whole)})
              .filter("NOT _same"))
    return (starts.withColumns({
        "valid_to": F.coalesce(F.lead("_before").over(by_month), "_last"),
        "n_months": F.coalesce(F.lead("_row").over(by_month), F.col("_rows") + 1) - F.col("_row")})
        .select("RN", F.col("ds").alias("valid_from"), "valid_to", "n_months", *ATTRIBUTES))


def monthly_figures(current: DataFrame) -> DataFrame:
    """The figures of every restaurant and month, without the attributes."""
    return current.select(*PANEL_KEY, *FIGURES)


def with_attributes(figures: DataFrame, history: DataFrame) -> DataFrame:
    """Put every month's figures and the attributes valid then together again, in feed order."""
    valid = F.col("ds").between(F.col("valid_from"), F.col("valid_to"))
    return (with_month_date(figures).join(history, "RN").filter(valid)
            .select(*[name for name, _ in REQUIRED_COLUMNS]))
