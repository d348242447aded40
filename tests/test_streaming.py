"""The feed stream ends equal to the batch panel and totals, across stops and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.operators import series
from panelcast.sources import feed
from panelcast.streaming import deliveries
from tests.compare import same_rows


def _split_feed(spark, data_root, folder, parts=4):
    """Write the test feed as several files, in an order unrelated to delivery time."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/restaurant_sales.parquet")
    shuffled = raw.withColumn("_part", (F.abs(F.xxhash64("RN", "MONTH", "loaded_at")) % parts))
    for p in range(parts):
        (shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{p}"))
    return raw


def test_stream_with_restarts_equals_batch(spark, data_root):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _split_feed(spark, data_root, src)
    feed_dir = f"{src}/feed"
    import shutil
    # Deliver the first two files, stop, then the rest, then one file again (a replay).
    keys = ("sakaya_dealer_cd", "CUISINE_CAT_1")
    for batch in (["part0", "part1"], ["part2", "part3"]):
        for name in batch:
            shutil.copytree(f"{src}/{name}", f"{feed_dir}/{name}")
        for q in deliveries.run_feed_stream(spark, f"{feed_dir}/*", out, files_per_batch=1,
                                            totals=keys):
            q.awaitTermination()
    shutil.copytree(f"{src}/part0", f"{feed_dir}/part0_again")
    for q in deliveries.run_feed_stream(spark, f"{feed_dir}/*", out, totals=keys):
        q.awaitTermination()
    spark.read.parquet(f"{feed_dir}/part0_again")  # the repeat was readable
    current = feed.current_rows(feed.bind_by_name(raw))
    ok, why = same_rows([tuple(r) for r in deliveries.current_panel(spark, out).collect()],
                        [tuple(r) for r in current.collect()])
    assert ok, why
    for key in keys:
        expect = series.monthly_totals(current, key).select(key, "ds", "y", "n_rows")
        got = deliveries.current_totals(spark, out, key)
        ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()])
        assert ok, f"{key}: {why}"
    q = deliveries.quarantine(spark, out)
    assert q.count() == feed.quarantine_rows(raw).count() * 1 + \
        feed.quarantine_rows(spark.read.parquet(f"{src}/part0")).count()


def test_part_files_and_large_ids(spark):
    """A table stored as part files streams whole, and ids above 2^53 stay exact."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    big = 9007199254740993
    rows = spark.range(40).select(
        *[(F.when(F.col("id") % 3 > 0, F.lit(big) + F.col("id")) if f.name == "sakaya_dealer_cd"
           else F.col("id") + big if f.name == "RN"
           else F.lit(2020) if f.name == "YEAR" else F.lit(5) if f.name == "MONTH"
           else F.lit("2020-06-01 00:00:00") if f.name == "loaded_at"
           else F.lit(None)).cast(f.dataType).alias(f.name) for f in feed.PANEL_SCHEMA])
    rows.repartition(3).write.parquet(f"{src}/restaurant_sales.parquet")
    got = jobs.stream_latest_deliveries(spark, src)
    ids = {(r["RN"], r["sakaya_dealer_cd"]) for r in got.collect()}
    assert ids == {(r["RN"], r["sakaya_dealer_cd"]) for r in rows.collect()} and len(ids) == 40


def test_a_batch_rewrites_only_its_months(spark):
    """Totals follow a restaurant that changes its dealer, and other months keep their files."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    key = "sakaya_dealer_cd"
    batches = [[(1, 1, 7, 5.0, "2020-03-01"), (2, 1, 8, 6.0, "2020-03-01"), (1, 2, 7, 1.0, "2020-03-02")],
               [(1, 1, 8, 9.0, "2020-04-01"), (2, 1, 8, 2.0, "2020-02-01"), (3, None, 8, 4.0, "2020-04-01")]]
    for i, rows in enumerate(batches):
        known = spark.createDataFrame(rows, "RN long, MONTH int, dealer long, amount double, at string")
        value = {"RN": F.col("RN"), "YEAR": F.lit(2020), "MONTH": F.col("MONTH"), key: F.col("dealer"),
                 "target_amount": F.col("amount"), "loaded_at": F.col("at")}
        known.select(*[value.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in feed.PANEL_SCHEMA]).write.parquet(f"{src}/{i}")
        for q in deliveries.run_feed_stream(spark, f"{src}/*", out, totals=[key]):
            q.awaitTermination()
        if i == 0:
            february = [f for f in deliveries.current_panel(spark, out).inputFiles() if "MONTH=2" in f]
    got = {(r[key], r.ds.month): (r.y, r.n_rows) for r in deliveries.current_totals(spark, out, key).collect()}
    assert got == {(8, 1): (15.0, 2), (7, 2): (1.0, 1)}
    assert february and set(february) < set(deliveries.current_panel(spark, out).inputFiles())


def test_missing_source_fails(spark):
    with pytest.raises(AnalysisException):
        deliveries.run_feed_stream(spark, "/tmp/no-such-feed*.parquet", "/tmp/unused")
