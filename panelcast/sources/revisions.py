"""Late corrections of monthly amounts and their merge into the current panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null

REVISION_COLUMNS = (
    ("revision_id", "bigint"), ("RN", "bigint"), ("sakaya_dealer_cd", "bigint"),
    ("YEAR", "int"), ("MONTH", "int"), ("target_amount", "double"),
    ("revised_at", "timestamp_ntz"), ("revision_reason", "string"),
)


def read_revisions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read revisions by name; a revision sent twice (same ``revision_id``) counts once."""
    raw = spark.read.format(fmt).load(path)
    typed = raw.select(*[F.col(n).cast(t).alias(n) for n, t in REVISION_COLUMNS])
    return typed.dropDuplicates(["revision_id"])


def apply_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge revisions into current rows: per (RN, YEAR, MONTH) the latest candidate wins.

    Candidates are the current delivery (timed by ``loaded_at``) and every revision (timed by
    ``revised_at``). At equal times a revision beats the delivery, and of revisions the larger
    ``revision_id`` wins. Months only revisions know are inserted. The dealer comes from the
    delivery when there is one, else from the winning revision.

    Both sides are unioned and ranked in one window keyed by restaurant-month, so there is a
    single shuffle and no join; the result is deterministic, so merging twice changes nothing.
    """
    key = ["RN", "YEAR", "MONTH"]
    delivered = current.select(
        *key, "sakaya_dealer_cd", "target_amount",
        F.col("loaded_at").alias("as_of"),
        F.lit("delivery").alias("source"),
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(0).alias("_priority"))
    revised = revisions.select(
        *key, "sakaya_dealer_cd", nan_to_null(F.col("target_amount")).alias("target_amount"),
        F.col("revised_at").alias("as_of"),
        F.lit("revision").alias("source"),
        "revision_id",
        F.lit(1).alias("_priority"))
    both = delivered.unionByName(revised)
    w_rank = Window.partitionBy(*key).orderBy(
        F.col("as_of").desc(), F.col("_priority").desc(), F.col("revision_id").desc_nulls_last())
    w_key = Window.partitionBy(*key)
    return (both
            .withColumn("_delivery_dealer", F.max(
                F.when(F.col("_priority") == 0, F.struct(F.lit(1), F.col("sakaya_dealer_cd"))))
                .over(w_key))
            .withColumn("_rank", F.row_number().over(w_rank))
            .filter(F.col("_rank") == 1)
            .select(*key,
                    F.when(F.col("_delivery_dealer").isNotNull(),
                           F.col("_delivery_dealer")["sakaya_dealer_cd"])
                    .otherwise(F.col("sakaya_dealer_cd")).alias("sakaya_dealer_cd"),
                    "target_amount", "source", "as_of", "revision_id"))
