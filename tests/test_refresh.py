"""Incremental refresh: only keys whose monthly series changed are refitted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.plans.refresh import changed_keys, refresh


def test_only_changed_keys_are_refitted(spark):
    d = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    old = spark.createDataFrame([("a", d[0], 1.0, 1), ("a", d[1], 2.0, 1), ("b", d[0], 5.0, 1),
                                 ("c", d[0], 7.0, 2)], "k string, ds date, y double, n_rows long")
    new = spark.createDataFrame([("a", d[0], 1.0, 1), ("a", d[1], 2.0, 1),   # unchanged
                                 ("b", d[0], 6.0, 1),                         # amount revised
                                 ("c", d[0], 7.0, 2), ("c", d[2], 1.0, 1),    # month added
                                 ("e", d[0], 3.0, 1)],                        # new key
                                "k string, ds date, y double, n_rows long")
    assert sorted(r.k for r in changed_keys(old, new, "k").collect()) == ["b", "c", "e"]
    old_results = spark.createDataFrame([("a", 10.0), ("b", 50.0), ("c", 70.0)],
                                        "k string, score double")
    calls = []

    def forecast(series):
        calls.append(sorted(r.k for r in series.select("k").distinct().collect()))
        return series.groupBy("k").agg(F.sum("y").alias("score"))

    got = {r.k: (r.score, r.refreshed)
           for r in refresh(old, old_results, new, "k", forecast).collect()}
    assert calls == [["b", "c", "e"]]
    assert got == {"a": (10.0, False), "b": (6.0, True), "c": (8.0, True), "e": (3.0, True)}
