"""Forecast every key with one model that is trained on all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import shared_model
from panelcast.operators.series import monthly_totals
from panelcast.sources.sinks import write_and_reload


def shared_forecast(current: DataFrame, key: str, out: str, held_out_months: int = 12) -> DataFrame:
    """Train on all keys' months, test on the latest ones, and forecast the next 12 of each key.

    The series, the coefficients and the summary are written under ``out``. Without a month
    before the held-out ones there is no tested model, so ``mae`` is NULL.
    """
    totals = write_and_reload(monthly_totals(current, key), f"{out}/series")
    first, last = totals.agg(F.min("ds"), F.max("ds")).first()
    start = F.add_months(F.lit(last).cast("date"), 1 - held_out_months)
    held_out = F.col("ds") >= start
    rows = shared_model.with_past(totals, key)
    models = write_and_reload(shared_model.fit_shared_models(rows, held_out), f"{out}/models")
    found = shared_model.forecast_with_shared_model(rows, key, models, held_out)
    return write_and_reload(found.withColumn("mae", F.when(
        F.lit(first).cast("date") < start, F.col("mae"))), f"{out}/summary")
