"""The monthly sales feed: binding by column name, validation, quarantine and current rows.

The feed is delivered row by row per restaurant (``RN``) and month; a restaurant-month may be
delivered several times, and the delivery with the greatest ``loaded_at`` is the current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import nan_to_null

# The 36 columns the forecaster requires, in feed order, with their Spark types.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("YEAR", "int"), ("MONTH", "int"), ("sakaya_cd", "string"), ("sakaya_dealer_cd", "bigint"),
    ("sakaya_dealer_nm", "string"), ("SAKAYA_MATCH_FLAG", "int"), ("RN", "bigint"),
    ("RST_ADDRESS", "string"), ("PREFECTURE", "string"), ("CITY", "string"),
    ("DISTRICT", "string"), ("NEAREST_STATION_INFO", "string"), ("LATITUDE", "double"),
    ("LONGITUDE", "double"), ("MESH50MID", "bigint"), ("AVG_MONTHLY_POPULATION", "double"),
    ("RST_CAT", "string"), ("CUISINE_CAT_1", "string"), ("CUISINE_CAT_2", "string"),
    ("CUISINE_CAT_3", "string"), ("RATING_CNT", "int"), ("RATING_SCORE", "double"),
    ("DINNER_INFO", "string"), ("LUNCH_INFO", "string"), ("HOME_PAGE_URL", "string"),
    ("RST_URL", "string"), ("PHONE_NUM", "string"), ("BUSINESS_HOURS_INFO", "string"),
    ("NUM_SEATS", "int"), ("MAX_NUM_PEOPLE_FOR_RESERVATION", "int"),
    ("RESERVATION_POSSIBILITY_INFO", "string"), ("HOLIDAY_INFO", "string"),
    ("OPENING_DATE", "string"), ("RESERVATION_NUM", "int"), ("CATEGORY", "string"),
    ("target_amount", "double"),
)

# Delivery time of each row; the latest delivery of a restaurant-month is current.
DELIVERY_TIME = ("loaded_at", "timestamp_ntz")

PANEL_KEY = ("RN", "YEAR", "MONTH")

#: Tasks that share the rows of one month when they are dealt by month (see ``current_rows``).
MONTH_SLICES = 8

PANEL_COLUMNS = tuple(name for name, _ in REQUIRED_COLUMNS) + (DELIVERY_TIME[0],)

_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
          "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}

PANEL_SCHEMA = T.StructType([T.StructField(n, _TYPES[t])
                             for n, t in REQUIRED_COLUMNS + (DELIVERY_TIME,)])


class MissingColumnsError(ValueError):
    """The feed lacks required columns; the message names every one of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"{len(missing)} required column(s) missing: {', '.join(missing)}")


def bind_by_name(df: DataFrame, columns=REQUIRED_COLUMNS + (DELIVERY_TIME,)) -> DataFrame:
    """Select the required columns by name, in feed order, cast to their types.

    Extra columns are ignored. If any is absent, fail once, naming all absent columns.
    """
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def read_sales_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                    null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read the raw feed as delivered (every row, repeats included), bound by name.

    CSV is read with every column as text and cast by name, because an explicit CSV
    schema would bind by position. Spark reads an empty field as NULL, quoted or not, which
    no job distinguishes from empty text; ``null_tokens`` (say ``("NA", "N/A")``) adds
    texts that mean NULL. Whole numbers may be written as ``166.0``, as tools do that keep a
    column with gaps as floats; ``166.5`` in such a column is an error. A CSV file without
    ``loaded_at`` holds one delivery, so the column is NULL.
    """
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)
        for token in null_tokens:
            raw = raw.replace(token, None)
        if DELIVERY_TIME[0] not in raw.columns:
            raw = raw.withColumn(DELIVERY_TIME[0], F.lit(None))
        whole = [n for n, dtype in REQUIRED_COLUMNS if dtype in ("int", "bigint")
                 and n in raw.columns]
        return bind_by_name(raw.withColumns(
            {n: F.regexp_replace(n, r"\.0*$", "") for n in whole}))
    return bind_by_name(spark.read.format(fmt).load(path))


def valid_month(month: Column | None = None) -> Column:
    """True for months 1 to 12; a NULL month is invalid (the negation is true for it).

    Written as plain comparisons so the Parquet scan receives them as pushed filters.
    """
    month = F.col("MONTH") if month is None else month
    return month.isNotNull() & (month >= 1) & (month <= 12)


QUARANTINE_REASONS = ("bad_month", "no_dealer", "no_category")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """One row per delivered row and reason it cannot feed a forecast job.

    ``bad_month``: MONTH NULL or outside 1 to 12; ``no_dealer``: no dealer key;
    ``no_category``: no cuisine category. A row with two reasons yields two rows.
    """
    reasons = F.array_compact(F.array(
        F.when(~valid_month(), F.lit("bad_month")),
        F.when(F.col("sakaya_dealer_cd").isNull(), F.lit("no_dealer")),
        F.when(F.col("CUISINE_CAT_1").isNull(), F.lit("no_category")),
    ))
    return raw.select("RN", "YEAR", "MONTH", "loaded_at", F.explode(reasons).alias("reason"))


def clean_values(df: DataFrame) -> DataFrame:
    """NaN amounts and scores become NULL."""
    return df.withColumns({
        "target_amount": nan_to_null(F.col("target_amount")),
        "RATING_SCORE": nan_to_null(F.col("RATING_SCORE")),
    })


def current_rows(raw: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """The current panel: one row per (RN, YEAR, MONTH), the latest delivery.

    Rows with an invalid month are left out (see :func:`quarantine_rows`). Rows sharing
    ``RN`` and ``loaded_at`` are identical copies, so a tie at the latest time is harmless.
    The window is partitioned by the restaurant-month key, so it spreads evenly even when
    one dealer holds a large share of the rows; Catalyst prunes the columns a consumer
    does not need below the window and runs a per-partition top-1 before the shuffle.

    ``near`` names columns of the key by which the consumer groups the rows next. They are then
    dealt to tasks by these columns at once, so that wide rows move only once. Without ``RN``
    among them, ``MONTH_SLICES`` tasks share each group.
    """
    rows, near = clean_values(raw.filter(valid_month())), list(near)
    if near and "RN" not in near:
        rows = rows.withColumn("_slice", F.pmod(F.hash("RN"), F.lit(MONTH_SLICES)))
        near.append("_slice")
    if near:
        rows = rows.repartition(*near)
    keys = near + [c for c in PANEL_KEY if c not in near]
    w = Window.partitionBy(*keys).orderBy(F.col("loaded_at").desc())
    return (rows.withColumn("_delivery_rank", F.row_number().over(w))
            .filter(F.col("_delivery_rank") == 1)
            .drop("_delivery_rank", "_slice"))


def read_current_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the feed and return its current rows."""
    return current_rows(read_sales_feed(spark, path, fmt))


def repeated_month_rows(raw: DataFrame) -> DataFrame:
    """Restaurant-months delivered more than once, with counts of rows and distinct amounts."""
    return (raw.filter(valid_month())
            .groupBy(*PANEL_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(nan_to_null(F.col("target_amount"))).alias("n_amounts"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("n_rows") >= 2))
