"""Sources and sinks: exact round trips through CSV and per-key folders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from panelcast.sources import feed, sample
from panelcast.sources.sinks import write_per_key, write_table
from tests.compare import same_rows


def test_feed_csv_round_trip(spark, data_root, tmp_path):
    raw = feed.read_sales_feed(spark, f"{data_root}/sf0.001/restaurant_sales.parquet")
    # NaN has no CSV spelling, and Spark reads an empty text field as NULL: compare after
    # both became NULL (every consumer treats NaN, empty text and NULL alike).
    clean = feed.clean_values(raw)
    clean = clean.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else c
                           for c, t in clean.dtypes])
    path = str(tmp_path / "feed_csv")
    write_table(clean, path, "csv")
    back = feed.read_sales_feed(spark, path, "csv")
    ok, why = same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in clean.collect()])
    assert ok, why


def test_sample_csv_round_trip(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/cuisine_trend.parquet")
    path = str(tmp_path / "sample_csv")
    write_table(raw, path, "csv")
    a = sample.read_sample(spark, path, "csv")
    b = sample.read_sample(spark, f"{data_root}/sf0.001/cuisine_trend.parquet")
    ok, why = same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, why


def test_per_key_folders(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b ", 1, 3.0)],
                               "k string, step int, v double")
    path = str(tmp_path / "per_key")
    write_per_key(df, path, ["k"], ["step"], fmt="csv", layout="folders")
    back = spark.read.csv(path, header=True, inferSchema=True)
    assert sorted((r.k, r.step, r.v) for r in back.collect()) == [("a", 1, 1.0), ("a", 2, 2.0),
                                                                   ("b ", 1, 3.0)]
    assert back.filter(F.col("k") == "b ").count() == 1


def test_clustered_per_key_table(spark, tmp_path):
    df = spark.createDataFrame([(f"k{i % 7}", i, float(i)) for i in range(70)],
                               "k string, step int, v double")
    path = str(tmp_path / "clustered")
    write_per_key(df, path, ["k"], ["step"])
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    plan = back.filter(F.col("k") == "k3")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), EqualTo(k,k3)]" in plan


def test_feed_from_a_pandas_export(spark, data_root, tmp_path):
    """Columns with gaps become floats in pandas, and such a file has no delivery time."""
    raw = feed.read_sales_feed(spark, f"{data_root}/sf0.001/restaurant_sales.parquet")
    rows = raw.drop("loaded_at").limit(300).toPandas()
    path = str(tmp_path / "export.csv")
    rows.to_csv(path, index=False)
    with open(path, encoding="utf-8") as f:
        assert ".0," in f.read()
    back = feed.read_sales_feed(spark, path, "csv")
    assert back.dtypes == raw.dtypes
    got = back.toPandas()
    assert got["loaded_at"].isna().all()
    for name in ("RN", "MONTH", "NUM_SEATS", "RESERVATION_NUM", "target_amount"):
        assert got[name].astype(float).equals(rows[name].astype(float)), name
    assert feed.current_rows(back).count() == feed.current_rows(
        raw.limit(300)).select("RN", "YEAR", "MONTH").distinct().count()


def test_feed_refuses_fractions_in_whole_columns(spark, data_root, tmp_path):
    raw = feed.read_sales_feed(spark, f"{data_root}/sf0.001/restaurant_sales.parquet")
    path = str(tmp_path / "fractions")
    write_table(raw.limit(1).withColumn("NUM_SEATS", F.lit("16.5")), path, "csv")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        feed.read_sales_feed(spark, path, "csv").collect()


def test_nested_columns_in_csv(spark, tmp_path):
    df = spark.createDataFrame([("a", (200, 3), [1, 2])],
                               "k string, best_params struct<trees:int,depth:int>, lags array<int>")
    write_table(df, str(tmp_path / "table"), "csv")
    row = spark.read.csv(str(tmp_path / "table"), header=True, escape='"').first()
    assert json.loads(row["best_params"]) == {"trees": 200, "depth": 3}
    assert json.loads(row["lags"]) == [1, 2]
