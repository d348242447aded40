"""Physical-plan checks: pushdown, pruning, and Python only inside the model fits."""

from __future__ import annotations

from panelcast import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_and_prune_columns(spark, data_root):
    data = f"{data_root}/sf0.001"
    for name in ("monthly_sales_by_shop", "forest_features_by_shop", "usable_regressors_by_shop",
                 "describe_numeric_columns", "apply_sales_revisions", "correlation_matrix"):
        plan = _plan(getattr(jobs, name)(spark, data))
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "BUSINESS_HOURS_INFO" not in plan and "RST_ADDRESS" not in plan, name


def test_month_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.monthly_sales_by_shop(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(MONTH), GreaterThanOrEqual(MONTH,1), LessThanOrEqual(MONTH,12)]" in plan


def test_dedup_runs_a_partial_top1_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.monthly_sales_by_shop(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_model_fits_are_grouped_pandas_tasks(spark, data_root):
    from panelcast.operators import forest
    from panelcast.plans import forest_forecast as ff
    features = ff.forest_features(jobs.current(spark, f"{data_root}/sf0.001"), "CUISINE_CAT_1")
    plan = _plan(forest.cross_validate(features, ["CUISINE_CAT_1"]))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_wide_rows_move_once_to_where_they_are_grouped(spark, data_root):
    from pyspark.sql import functions as F
    from panelcast.operators import history
    from panelcast.sources import feed
    raw = jobs.raw_feed(spark, f"{data_root}/sf0.001")
    by_month, by_restaurant = (feed.current_rows(raw, near) for near in (["YEAR", "MONTH"], ["RN"]))
    for rows in (by_month, history.attribute_history(by_restaurant)):
        assert _plan(rows).split("Initial Plan")[0].count("Exchange ") == 1
    usual = feed.current_rows(raw)
    for rows in (by_month, by_restaurant):
        assert rows.columns == usual.columns and rows.count() == usual.count()
        assert rows.exceptAll(usual).isEmpty()
    # A month lies in few tasks, so that it is written as few files.
    tasks = (by_month.select("YEAR", "MONTH", F.spark_partition_id().alias("task")).distinct()
             .groupBy("YEAR", "MONTH").count().agg(F.max("count")).first()[0])
    assert tasks <= feed.MONTH_SLICES
