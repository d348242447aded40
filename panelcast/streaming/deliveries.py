"""Keep the current panel and its monthly totals up to date from the sales feed as a stream.

Every micro-batch is merged into the panel table: of the kept rows and the new ones, the latest
delivery of each restaurant-month stays. Only the months that the batch delivers are rewritten,
in the panel and in the totals per key. Merging the same rows again changes nothing, so a batch
that is replayed after a failure, a late row or a repeated one never counts twice. All of it is
native Spark, so values keep their exact types.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.series import monthly_totals
from panelcast.sources.feed import (PANEL_COLUMNS, PANEL_SCHEMA, current_rows, quarantine_rows,
                                    valid_month)
from panelcast.sources.tables import MONTH, merge_months, read_table


def current_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The panel table that the stream keeps: the latest delivery of each restaurant-month."""
    return read_table(spark, f"{out_dir}/panel", PANEL_SCHEMA)


def current_totals(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The table of monthly totals per ``key`` that the stream keeps beside the panel."""
    schema = T.StructType([PANEL_SCHEMA[key], T.StructField("ds", T.DateType()),
                           T.StructField("y", T.DoubleType()), T.StructField("n_rows", T.LongType())])
    return read_table(spark, f"{out_dir}/totals/{key}", schema)


def _totals(key: str, rows: DataFrame) -> DataFrame:
    return monthly_totals(rows, key).withColumns({"YEAR": F.year("ds"), "MONTH": F.month("ds")})


def run_feed_stream(spark: SparkSession, source: str, out_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True,
                    totals: Sequence[str] = ()) -> list:
    """Start (or resume) the feed stream; returns the started queries.

    ``source`` is a path or pattern; if nothing matches it, this fails at once. ``out_dir``
    holds the checkpoints, the panel, a table of monthly totals for each key column in
    ``totals``, and the quarantine; restarting with the same ``out_dir`` resumes where it
    stopped. A micro-batch takes all files that have arrived unless ``files_per_batch`` limits
    it; each merge rewrites the months it touches, so few large batches are cheaper than many
    small ones.
    """
    spark.read.schema(PANEL_SCHEMA).parquet(source)
    reader = spark.readStream.schema(PANEL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)

    tables = {f"{out_dir}/totals/{key}": partial(_totals, key) for key in totals}

    def merge(batch: DataFrame, _: int) -> None:
        rows = batch.select(*PANEL_COLUMNS).filter(valid_month())
        merge_months(rows, f"{out_dir}/panel", partial(current_rows, near=MONTH), tables,
                     gathered=True)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    queries = []
    for name, rows, sink in (("panel", raw, merge),
                             ("quarantine", quarantine_rows(raw), set_aside)):
        writer = rows.writeStream.foreachBatch(sink).option(
            "checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected rows that the stream has written, with their reasons."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
