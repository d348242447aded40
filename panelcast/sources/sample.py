"""The exploration sample: one row per category, station and month, with a text DATE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import DATE_FORMATS_SAMPLE, lenient_date

SAMPLE_COLUMNS = (
    ("YEAR", "int"), ("MONTH", "int"), ("CATEGORY", "string"),
    ("AVG_MONTHLY_POPULATION", "double"), ("RATING_SCORE", "double"), ("RATING_CNT", "int"),
    ("NUM_SEATS", "int"), ("NEAREST_STATION_INFO", "string"), ("target_amount", "double"),
    ("DATE", "string"),
)


def parse_sample(df: DataFrame, date_col: str = "DATE") -> DataFrame:
    """Turn the text DATE into a date (YYYY-M-D or YYYY/M/D); other text gives NULL.

    Every row is kept, repeats included, and no text is trimmed.
    """
    return df.withColumn(date_col, lenient_date(F.col(date_col), DATE_FORMATS_SAMPLE))


def read_sample(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the exploration sample by column name and parse its DATE."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)
    else:
        raw = spark.read.format(fmt).load(path)
    missing = [n for n, _ in SAMPLE_COLUMNS if n not in raw.columns]
    if missing:
        raise ValueError(f"exploration sample lacks: {', '.join(missing)}")
    typed = raw.select(*[F.col(n).cast(t).alias(n) for n, t in SAMPLE_COLUMNS])
    return parse_sample(typed)
