"""Merging late revisions into the current panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.sources.revisions import apply_revisions

T = dt.datetime


def test_latest_wins_and_ties(spark):
    current = spark.createDataFrame(
        [(1, 2023, 1, 10, 100.0, T(2023, 2, 1)), (2, 2023, 1, 20, 200.0, T(2023, 2, 1)),
         (3, 2023, 1, 30, 300.0, T(2023, 5, 1))],
        "RN long, YEAR int, MONTH int, sakaya_dealer_cd long, target_amount double, loaded_at timestamp_ntz")
    revs = spark.createDataFrame(
        [(11, 1, 99, 2023, 1, 150.0, T(2023, 3, 1)),   # later: wins, dealer from delivery
         (12, 2, 20, 2023, 1, None, T(2023, 2, 1)),    # equal time: revision wins, NULL stays
         (13, 3, 30, 2023, 1, 1.0, T(2023, 4, 1)),     # older than delivery: loses
         (14, 4, 40, 2023, 2, 7.0, T(2023, 3, 1)),     # unseen month: inserted
         (15, 4, 41, 2023, 2, 8.0, T(2023, 3, 1))],    # same time: larger id wins
        "revision_id long, RN long, sakaya_dealer_cd long, YEAR int, MONTH int, "
        "target_amount double, revised_at timestamp_ntz")
    got = {r.RN: r for r in apply_revisions(current, revs).collect()}
    assert (got[1].target_amount, got[1].source, got[1].sakaya_dealer_cd) == (150.0, "revision", 10)
    assert (got[2].target_amount, got[2].source, got[2].revision_id) == (None, "revision", 12)
    assert (got[3].target_amount, got[3].source) == (300.0, "delivery")
    assert (got[4].target_amount, got[4].revision_id, got[4].sakaya_dealer_cd) == (8.0, 15, 41)


def test_merging_twice_changes_nothing(spark):
    current = spark.createDataFrame(
        [(1, 2023, 1, 10, 100.0, T(2023, 2, 1))],
        "RN long, YEAR int, MONTH int, sakaya_dealer_cd long, target_amount double, loaded_at timestamp_ntz")
    revs = spark.createDataFrame(
        [(11, 1, 10, 2023, 1, 150.0, T(2023, 3, 1)), (12, 5, 10, 2023, 1, 5.0, T(2023, 3, 1))],
        "revision_id long, RN long, sakaya_dealer_cd long, YEAR int, MONTH int, "
        "target_amount double, revised_at timestamp_ntz")
    once = apply_revisions(current, revs)
    as_current = once.select("RN", "YEAR", "MONTH", "sakaya_dealer_cd", "target_amount",
                             F.col("as_of").alias("loaded_at"))
    twice = apply_revisions(as_current, revs)
    key = ["RN", "YEAR", "MONTH"]
    a = sorted((r.RN, r.target_amount, r.as_of) for r in once.collect())
    b = sorted((r.RN, r.target_amount, r.as_of) for r in twice.select(*key, "target_amount", "as_of").collect())
    assert a == b
