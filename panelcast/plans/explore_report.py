"""The exploratory report of the exploration sample, each section written as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators import explore
from panelcast.sources.sinks import write_table


def sections(sample: DataFrame) -> dict[str, DataFrame]:
    """Every section of the report, by table name."""
    return {
        "describe_numeric_columns": explore.describe_columns(sample),
        "category_row_counts": explore.value_counts(sample, "CATEGORY"),
        "mean_sales_by_category": explore.mean_by(sample, "CATEGORY", ranked=True),
        "mean_sales_by_calendar_month": explore.mean_by(sample, "MONTH"),
        "mean_sales_by_year": explore.mean_by(sample, "YEAR"),
        "mean_sales_by_station": explore.mean_by(sample, "NEAREST_STATION_INFO", ranked=True,
                                                 many_values=True),
        "month_category_pivot": explore.month_category_pivot(sample),
        "seasonal_strength_by_category": explore.seasonal_strength(sample),
        "box_stats_by_category": explore.box_stats(sample),
        "correlation_matrix": explore.correlation_matrix(sample),
        "sales_correlations": explore.target_correlations(sample),
        "category_trend_points": explore.trend_points(sample),
        "feature_scatter_points": explore.feature_points(sample),
    }


def exploration_report(sample: DataFrame, out_dir: str) -> DataFrame:
    """Write every section under ``out_dir`` and return the one-row overview.

    The sample is written once first and every section reads that copy, so the source is
    parsed a single time.
    """
    spark = sample.sparkSession
    sample.write.mode("overwrite").parquet(f"{out_dir}/sample")
    persisted = spark.read.parquet(f"{out_dir}/sample")
    for name, df in sections(persisted).items():
        write_table(df, f"{out_dir}/{name}")
    overview = explore.dataset_overview(persisted)
    write_table(overview, f"{out_dir}/dataset_overview")
    return spark.read.parquet(f"{out_dir}/dataset_overview")
