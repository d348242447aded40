"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``restaurant_sales.parquet`` (the monthly sales feed),
``sales_revisions.parquet`` (late corrections) and ``cuisine_trend.parquet`` (the exploration
sample). Jobs whose result is a table to keep also write it under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explore, prepare, series
from panelcast.operators.metrics import regression_metrics
from panelcast.session import run_dir
from panelcast.sources import feed, revisions, sample
from panelcast.sources.sinks import (write_and_reload, write_and_reload_csv, write_per_key,
                                     write_table)
from panelcast.sources.tables import MONTH, replace_table, table_dir, update_table

SHOP = "sakaya_dealer_cd"
CATEGORY = "CUISINE_CAT_1"


def feed_path(data_dir: str) -> str:
    """Path of the monthly sales feed in a data folder."""
    return f"{data_dir.rstrip('/')}/restaurant_sales.parquet"


def revisions_path(data_dir: str) -> str:
    """Path of the late revisions in a data folder."""
    return f"{data_dir.rstrip('/')}/sales_revisions.parquet"


def sample_path(data_dir: str) -> str:
    """Path of the exploration sample in a data folder."""
    return f"{data_dir.rstrip('/')}/cuisine_trend.parquet"


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as delivered, every row, bound by column name."""
    return feed.read_sales_feed(spark, feed_path(data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel: the latest delivery of each restaurant-month."""
    return feed.current_rows(raw_feed(spark, data_dir))


def exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration sample with its DATE parsed."""
    return sample.read_sample(spark, sample_path(data_dir))


# --- ingest -------------------------------------------------------------------------------

def ingest_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, write the quarantine and replace the current panel; return the panel."""
    raw = raw_feed(spark, data_dir)
    write_table(feed.quarantine_rows(raw), f"{run_dir(spark, 'ingest_forecast_panel')}/quarantine")
    return replace_table(feed.current_rows(raw, near=MONTH),
                         table_dir(spark, "current_panel", data_dir), gathered=True)


def quarantine_invalid_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows a forecast job must skip, one row per reason; written for review."""
    q = feed.quarantine_rows(raw_feed(spark, data_dir))
    return write_and_reload(q, f"{run_dir(spark, 'quarantine')}/quarantine")


def ingest_exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration sample with its DATE parsed, written as a table."""
    s = exploration_sample(spark, data_dir)
    return write_and_reload(s, f"{run_dir(spark, 'exploration_sample')}/sample")


def repeated_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant-months delivered more than once, to audit re-deliveries."""
    return feed.repeated_month_rows(raw_feed(spark, data_dir))


def restaurant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each restaurant's attributes changed; written beside a narrow table of the figures."""
    from panelcast.operators import history
    rows = feed.current_rows(raw_feed(spark, data_dir), near=["RN"])
    out = run_dir(spark, "restaurant_history")
    write_table(history.monthly_figures(rows), f"{out}/figures")
    return write_and_reload(history.attribute_history(rows), f"{out}/attributes")


def unify_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a category or city with the one to use; the panel is written with it."""
    from panelcast.operators import spellings
    rows = feed.current_rows(raw_feed(spark, data_dir), near=MONTH)
    columns = (CATEGORY, "CITY")
    found = write_and_reload(spellings.key_spellings(rows, columns),
                             f"{run_dir(spark, 'key_spellings')}/spellings")
    replace_table(spellings.unify_spellings(rows, found, columns),
                  table_dir(spark, "unified_panel", data_dir), gathered=True)
    return found


# --- exploration sample -------------------------------------------------------------------

def dataset_overview(spark, data_dir):
    """One-row overview of the sample: rows, columns, date range, categories."""
    return explore.dataset_overview(exploration_sample(spark, data_dir))


def distinct_categories(spark, data_dir):
    """The categories present in the sample."""
    return explore.distinct_values(exploration_sample(spark, data_dir), "CATEGORY")


def describe_numeric_columns(spark, data_dir):
    """Count, mean, deviation, extremes and quartiles of each numeric and date column."""
    return explore.describe_columns(exploration_sample(spark, data_dir))


def category_row_counts(spark, data_dir):
    """Rows per category, most first."""
    return explore.value_counts(exploration_sample(spark, data_dir), "CATEGORY")


def mean_sales_by_category(spark, data_dir):
    """Mean monthly sales per category, highest first."""
    return explore.mean_by(exploration_sample(spark, data_dir), "CATEGORY", ranked=True)


def mean_sales_by_calendar_month(spark, data_dir):
    """Mean monthly sales per calendar month, all years pooled."""
    return explore.mean_by(exploration_sample(spark, data_dir), "MONTH")


def mean_sales_by_year(spark, data_dir):
    """Mean monthly sales per year."""
    return explore.mean_by(exploration_sample(spark, data_dir), "YEAR")


def mean_sales_by_station(spark, data_dir):
    """Mean monthly sales per nearest station, highest first."""
    return explore.mean_by(exploration_sample(spark, data_dir), "NEAREST_STATION_INFO",
                           ranked=True, many_values=True)


def month_category_pivot(spark, data_dir):
    """Mean sales for every calendar month and category (the full grid)."""
    return explore.month_category_pivot(exploration_sample(spark, data_dir))


def seasonal_strength_by_category(spark, data_dir):
    """Per category, the mean within-month spread of sales relative to its mean."""
    return explore.seasonal_strength(exploration_sample(spark, data_dir))


def box_stats_by_category(spark, data_dir):
    """Box-plot statistics of footfall, rating and seats per category."""
    return explore.box_stats(exploration_sample(spark, data_dir))


def correlation_matrix(spark, data_dir):
    """Pearson correlations among sales and its four features, pairwise complete."""
    return explore.correlation_matrix(exploration_sample(spark, data_dir))


def sales_correlations(spark, data_dir):
    """Signed correlation of each feature with sales, strongest positive first."""
    return explore.target_correlations(exploration_sample(spark, data_dir))


def category_trend_points(spark, data_dir):
    """The (category, date, sales) points of the trend chart."""
    return explore.trend_points(exploration_sample(spark, data_dir))


def feature_scatter_points(spark, data_dir):
    """The (category, feature, x, sales) points of the feature charts."""
    return explore.feature_points(exploration_sample(spark, data_dir))


# --- current panel: profiles and series ---------------------------------------------------

def distinct_shops(spark, data_dir):
    """The dealers with current rows, their row counts and month span."""
    return series.key_span(current(spark, data_dir), SHOP)


def limit_to_first_keys(spark, data_dir):
    """The first three categories in code-point order, for a quick run."""
    return series.first_keys(current(spark, data_dir), CATEGORY, 3)


def monthly_sales_by_shop(spark, data_dir):
    """Monthly sales total per dealer, the series both model families forecast."""
    return series.monthly_totals(current(spark, data_dir), SHOP)


def monthly_sales_by_category(spark, data_dir):
    """Monthly sales total per category, the series both model families forecast."""
    return series.monthly_totals(current(spark, data_dir), CATEGORY)


def monthly_covariates_by_shop(spark, data_dir):
    """Monthly means of the forest covariates per dealer."""
    return series.monthly_covariates(current(spark, data_dir), SHOP)


def monthly_covariates_by_category(spark, data_dir):
    """Monthly means of the forest covariates per category."""
    return series.monthly_covariates(current(spark, data_dir), CATEGORY)


def sales_lag_features(spark, data_dir):
    """Each dealer's monthly totals with the previous six rows' totals as lags."""
    s = series.monthly_totals(current(spark, data_dir), SHOP).drop("n_rows")
    return series.lag_features(s, SHOP)


def series_gap_report(spark, data_dir):
    """Per dealer, the span of its series and the months inside it without rows."""
    return series.series_gap_report(series.monthly_totals(current(spark, data_dir), SHOP), SHOP)


def last_months_per_shop(spark, data_dir):
    """The latest 12 monthly totals of each dealer, ranked from the latest."""
    s = series.monthly_totals(current(spark, data_dir), SHOP).drop("n_rows")
    return series.series_edge(s, SHOP, 12)


def naive_lag1_metrics(spark, data_dir):
    """Errors of predicting each dealer's monthly total by the previous row's total."""
    lagged = sales_lag_features(spark, data_dir).filter(F.col("lag_1").isNotNull())
    return regression_metrics(lagged, [SHOP], "y", "lag_1")


def future_month_ends(spark, data_dir):
    """Per category, its history dates plus the next 12 month ends."""
    return series.future_month_ends(
        series.monthly_totals(current(spark, data_dir), CATEGORY), CATEGORY)


def business_age(spark, data_dir):
    """Per current row, calendar years since opening, unknowns filled by the median."""
    return prepare.business_age(current(spark, data_dir))


def approx_median_business_age(spark, data_dir):
    """Approximate median of the known business ages, with their count."""
    return prepare.approx_median_business_age(current(spark, data_dir))


def prepare_forecast_features(spark, data_dir):
    """Model-ready features per current row, written as the prepared panel."""
    p = prepare.prepare_features(current(spark, data_dir))
    return write_and_reload(p, f"{run_dir(spark, 'prepared_panel')}/prepared")


def city_cuisine_dummies(spark, data_dir):
    """One-hot CITY and CUISINE_CAT_1 (first level dropped) per current row, long."""
    return prepare.city_cuisine_dummies(current(spark, data_dir))


def usable_regressors_by_shop(spark, data_dir):
    """Per dealer and candidate regressor: NULL count, distinct values, status."""
    from panelcast.plans import trend_forecast as tf
    return prepare.usable_regressors(*tf.shop_inputs(current(spark, data_dir)))


def correlation_importance_by_category(spark, data_dir):
    """Per category, covariates ranked by |r| with sales; each category's table is written."""
    out = f"{run_dir(spark, 'correlation_importance')}/by_category"
    write_per_key(prepare.correlation_importance(current(spark, data_dir)), out, [CATEGORY],
                  ["rank"])
    return spark.read.parquet(out)


def approx_quartiles_by_category(spark, data_dir):
    """Approximate quartiles of footfall, rating, seats and sales per category."""
    return prepare.approx_quartiles(current(spark, data_dir))


# --- revisions ----------------------------------------------------------------------------

def apply_sales_revisions(spark, data_dir):
    """Current rows merged with late revisions, upserted into the panel table."""
    revs = revisions.read_revisions(spark, revisions_path(data_dir))
    merged = revisions.apply_revisions(current(spark, data_dir), revs)
    # Read more than once by the update: compute it once.
    merged = write_and_reload(merged, f"{run_dir(spark, 'revised_rows')}/rows")
    return update_table(merged, table_dir(spark, "revised_panel", data_dir), feed.PANEL_KEY)


def revised_monthly_sales_by_shop(spark, data_dir):
    """Monthly sales total per dealer after late revisions are merged."""
    revs = revisions.read_revisions(spark, revisions_path(data_dir))
    merged = revisions.apply_revisions(current(spark, data_dir), revs)
    return (series.with_month_date(merged.filter(F.col(SHOP).isNotNull()))
            .groupBy(SHOP, "ds")
            .agg(F.coalesce(F.sum("target_amount"), F.lit(0.0)).alias("y"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("source") == "revision").alias("n_revised")))


# --- lag forest ---------------------------------------------------------------------------

def _forest_run(spark, data_dir, key):
    """Fit the category or dealer forests once, returning (features, models)."""
    from panelcast.plans import forest_forecast as ff
    return ff.fit_models(current(spark, data_dir), key, run_dir(spark, f"forest_{key}"))


def forest_features_by_category(spark, data_dir):
    """The forest's feature table per category: lags, covariates, split, z, fold."""
    from panelcast.plans import forest_forecast as ff
    return ff.forest_features(current(spark, data_dir), CATEGORY)


def forest_features_by_shop(spark, data_dir):
    """The forest's feature table per dealer: lags, covariates, split, z, fold."""
    from panelcast.plans import forest_forecast as ff
    return ff.forest_features(current(spark, data_dir), SHOP)


def future_month_starts(spark, data_dir):
    """The 12 month starts each forest key forecasts, for categories and dealers."""
    from panelcast.plans import forest_forecast as ff
    cur = current(spark, data_dir)
    parts = []
    for key, kind in ((CATEGORY, "category"), (SHOP, "shop")):
        fut = series.future_month_starts(ff.forest_features(cur, key), key)
        parts.append(fut.select(F.lit(kind).alias("key_type"),
                                series.key_as_text(F.col(key)).alias("key_value"), "step", "ds"))
    return parts[0].unionByName(parts[1])


def forest_cv_scores(spark, data_dir):
    """Per category, validation MSE of every forest candidate on every fold."""
    from panelcast.operators import forest
    from panelcast.plans import forest_forecast as ff
    features = ff.forest_features(current(spark, data_dir), CATEGORY)
    return forest.cross_validate(features, [CATEGORY])


def forest_best_params(spark, data_dir):
    """Per category, the forest candidate with the least mean validation MSE."""
    from panelcast.plans import forest_forecast as ff
    features = ff.forest_features(current(spark, data_dir), CATEGORY)
    return ff.tune(features, CATEGORY)[1]


def forest_models(spark, data_dir):
    """The tuned forest of every category as a table of trees."""
    return _forest_run(spark, data_dir, CATEGORY)[1]


def forest_holdout_predictions(spark, data_dir):
    """Per category, one-step predictions beside the actuals."""
    from panelcast.operators import forest
    return forest.holdout_predictions(_forest_run(spark, data_dir, CATEGORY)[1], [CATEGORY])


def forest_recursive_forecast(spark, data_dir):
    """Per category, the forest's 12 recursive monthly forecasts."""
    from panelcast.operators import forest
    return forest.recursive_forecast(_forest_run(spark, data_dir, CATEGORY)[1], [CATEGORY])


def forest_feature_importance(spark, data_dir):
    """Per category, impurity importance of each lag and covariate, ranked."""
    from panelcast.operators import forest
    return forest.feature_importance(_forest_run(spark, data_dir, CATEGORY)[1], [CATEGORY])


def forecast_timeline(spark, data_dir):
    """Per category, actual, held-out predicted and future values on one axis."""
    from panelcast.operators import forest
    return forest.forecast_timeline(_forest_run(spark, data_dir, CATEGORY)[1], [CATEGORY])


def forest_forecast_by_category(spark, data_dir):
    """Tune, score and forecast a lag forest per category; summary written."""
    from panelcast.plans import forest_forecast as ff
    return ff.forest_forecast(current(spark, data_dir), CATEGORY,
                              run_dir(spark, "forest_by_category"), "rf_cat_")


def forest_forecast_by_shop(spark, data_dir):
    """Tune, score and forecast a lag forest per dealer; summary written."""
    from panelcast.plans import forest_forecast as ff
    return ff.forest_forecast(current(spark, data_dir), SHOP,
                              run_dir(spark, "forest_by_shop"), "rf_shop_")


# --- trend with yearly seasonality --------------------------------------------------------

def decomposable_models(spark, data_dir):
    """The trend-with-yearly-seasonality model of every category as coefficients."""
    from panelcast.plans import trend_forecast as tf
    return tf.category_models(current(spark, data_dir), CATEGORY)[1]


def decomposable_models_with_regressors(spark, data_dir):
    """The per-dealer trend model with regressors as coefficients."""
    from panelcast.plans import trend_forecast as tf
    return tf.shop_models(current(spark, data_dir), run_dir(spark, "trend_shop_models"), SHOP)


def decomposable_forecast_points(spark, data_dir):
    """Per category, fitted and forecast values with trend and yearly parts."""
    from panelcast.plans import trend_forecast as tf
    monthly, models = tf.category_models(current(spark, data_dir), CATEGORY)
    models = write_and_reload(models, f"{run_dir(spark, 'trend_models')}/models")
    return tf.category_points(monthly, models, CATEGORY)


def decomposable_forecast_intervals(spark, data_dir):
    """Per category, simulated 80% bounds of the forecast and the trend."""
    from panelcast.plans import trend_forecast as tf
    monthly, models = tf.category_models(current(spark, data_dir), CATEGORY)
    models = write_and_reload(models, f"{run_dir(spark, 'trend_models')}/models")
    return tf.category_intervals(monthly, models, CATEGORY)


def decomposable_forecast_by_category(spark, data_dir):
    """Fit, score in-sample and forecast the trend model per category."""
    from panelcast.plans import trend_forecast as tf
    return tf.category_forecast(current(spark, data_dir), CATEGORY,
                                run_dir(spark, "trend_by_category"))


def decomposable_forecast_by_shop(spark, data_dir):
    """Fit, score in-sample and forecast the row-level trend model per dealer."""
    from panelcast.plans import trend_forecast as tf
    return tf.shop_forecast(current(spark, data_dir), run_dir(spark, "trend_by_shop"), SHOP)


def future_regressor_means(spark, data_dir):
    """Per dealer, the mean of each usable regressor (its value when forecasting)."""
    from panelcast.plans import trend_forecast as tf
    return prepare.regressor_means(*tf.shop_inputs(current(spark, data_dir)), SHOP)


# --- streaming ----------------------------------------------------------------------------

def _stream_feed(spark, data_dir, name, totals=()):
    """Run the feed stream over the data folder to its end; returns the folder of its tables."""
    from panelcast.streaming import deliveries
    out = run_dir(spark, name)
    # A pattern finds a single file as well as a folder of part files; this one fits one name.
    pattern = f"{data_dir.rstrip('/')}/restaurant_sales.parque[t]"
    for q in deliveries.run_feed_stream(spark, pattern, out, totals=totals):
        q.awaitTermination()
    return out


def stream_latest_deliveries(spark, data_dir):
    """Consume the feed as a stream into the current panel table; return that table."""
    from panelcast.streaming import deliveries
    return deliveries.current_panel(spark, _stream_feed(spark, data_dir, "stream_panel"))


def stream_monthly_sales_by_shop(spark, data_dir):
    """Consume the feed as a stream into a table of monthly totals per dealer; return it."""
    from panelcast.streaming import deliveries
    return deliveries.current_totals(
        spark, _stream_feed(spark, data_dir, "stream_totals", [SHOP]), SHOP)


def stream_monthly_sales_by_category(spark, data_dir):
    """Consume the feed as a stream into a table of monthly totals per category; return it."""
    from panelcast.streaming import deliveries
    return deliveries.current_totals(
        spark, _stream_feed(spark, data_dir, "stream_totals", [CATEGORY]), CATEGORY)


# --- whole runs ---------------------------------------------------------------------------

def forecast_all_modes(spark, data_dir):
    """Both model families per category and per dealer, written under one run folder."""
    from panelcast.plans.forecast_all import forecast_all_modes as run
    return run(spark, feed_path(data_dir), run_dir(spark, "forecast_all_modes"))


def exploration_report(spark, data_dir):
    """Write every section of the exploratory report; return the overview row."""
    from panelcast.plans.explore_report import exploration_report as run
    return run(exploration_sample(spark, data_dir), run_dir(spark, "exploration_report"))


def _dealer_trend_results(monthly: DataFrame) -> DataFrame:
    """Trend-model metrics and 12 forecasts per dealer from its monthly totals."""
    from panelcast.operators import decomposable as dm
    from panelcast.plans import trend_forecast as tf
    from panelcast.sources.sinks import materialize
    # Scoring and forecasting both read the models: fit them once.
    models = materialize(dm.fit_series_models(dm.series_stats(monthly, [SHOP]), [SHOP]),
                         "dealer_trend_models")
    points = dm.predict(models, series.future_month_ends(monthly, SHOP), [SHOP])
    return tf.summarize(points, monthly, SHOP)


def incremental_forecast_refresh(spark, data_dir):
    """Forecast dealers' monthly totals from deliveries, then refresh after late revisions.

    The first run is written with the series it was fitted on; after revisions only the
    dealers whose monthly series changed are refitted, the rest are carried over.
    """
    from panelcast.plans.refresh import refresh
    out = run_dir(spark, "incremental_refresh")
    cur = current(spark, data_dir)
    old_series = write_and_reload(series.monthly_totals(cur, SHOP), f"{out}/series_v1")
    old_results = write_and_reload(_dealer_trend_results(old_series), f"{out}/results_v1")
    new_series = write_and_reload(revised_monthly_sales_by_shop(spark, data_dir)
                                  .drop("n_revised"), f"{out}/series_v2")
    result = refresh(old_series, old_results, new_series, SHOP, _dealer_trend_results)
    return write_and_reload(result, f"{out}/results_v2")


# --- per-dealer companions of the category jobs --------------------------------------------

def forest_holdout_predictions_by_shop(spark, data_dir):
    """Per dealer, one-step forest predictions beside the actuals (training and held out)."""
    from panelcast.operators import forest
    return forest.holdout_predictions(_forest_run(spark, data_dir, SHOP)[1], [SHOP])


def forest_recursive_forecast_by_shop(spark, data_dir):
    """Per dealer, the forest's 12 recursive monthly forecasts."""
    from panelcast.operators import forest
    return forest.recursive_forecast(_forest_run(spark, data_dir, SHOP)[1], [SHOP])


def forest_feature_importance_by_shop(spark, data_dir):
    """Per dealer, the tuned forest's impurity importance of each lag and covariate."""
    from panelcast.operators import forest
    return forest.feature_importance(_forest_run(spark, data_dir, SHOP)[1], [SHOP])


def exact_quartiles_by_category(spark, data_dir):
    """Exact interpolated quartiles per category and feature over the whole feed."""
    from panelcast.operators.explore import long_values
    from panelcast.operators.quantiles import exact_quantiles
    cur = current(spark, data_dir).filter(F.col(CATEGORY).isNotNull())
    long = long_values(cur, [CATEGORY], prepare.QUARTILE_FEATURES)
    q = exact_quantiles(long, [CATEGORY, "feature"], "value", [0.25, 0.5, 0.75])
    return q.select(CATEGORY, "feature", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


# --- checks, comparisons and choices -------------------------------------------------------

def sales_completeness_by_age(spark, data_dir):
    """How much of each month's final sales was known 1 to 12 months later."""
    from panelcast.operators.deliveries import sales_completeness
    return sales_completeness(raw_feed(spark, data_dir))


def sales_change_drivers_by_shop(spark, data_dir):
    """Each dealer's change against a year earlier: continuing, gained and lost restaurants."""
    from panelcast.operators.deliveries import sales_change_drivers
    return sales_change_drivers(current(spark, data_dir), SHOP)


def forecast_coverage_by_key(spark, data_dir):
    """Every category and dealer with whether each model family can forecast it, or why not."""
    cur = current(spark, data_dir)
    parts = [series.forecast_coverage(cur, key, known_only).select(
        F.lit(kind).alias("key_type"), series.key_as_text(F.col(key)).alias("key_value"),
        "n_months", "n_complete", "sales", "forest_status", "trend_status")
        for key, kind, known_only in ((CATEGORY, "category", False), (SHOP, "shop", True))]
    return parts[0].unionByName(parts[1])


def backtest_models_by_category(spark, data_dir):
    """Per category, three models' errors over a held-out year; the best one forecasts the next."""
    from panelcast.plans.backtest import backtest
    return backtest(current(spark, data_dir), CATEGORY, run_dir(spark, "backtest"))


def choose_forest_inputs_by_category(spark, data_dir):
    """Per category, how many lags and whether covariates let the forest predict best."""
    from panelcast.plans.forest_forecast import choose_inputs
    return choose_inputs(current(spark, data_dir), CATEGORY, run_dir(spark, "forest_inputs"))


def sales_alerts_by_shop(spark, data_dir):
    """Dealers' latest monthly totals against the range that their earlier months suggest."""
    from panelcast.plans.expectations import sales_alerts
    return sales_alerts(current(spark, data_dir), SHOP, run_dir(spark, "sales_alerts"))


def shared_model_forecast_by_shop(spark, data_dir):
    """Every dealer's next 12 months from one model that all dealers' months train."""
    from panelcast.plans.shared_forecast import shared_forecast
    return shared_forecast(current(spark, data_dir), SHOP, run_dir(spark, "shared_model"))


def forecast_error_by_lead_time(spark, data_dir):
    """Per category, the trend model's error and the hits of its bounds 1 to 12 months ahead."""
    from panelcast.plans.expectations import error_by_lead_time
    return error_by_lead_time(current(spark, data_dir), CATEGORY, run_dir(spark, "lead_times"))


def allocate_category_forecast_to_shops(spark, data_dir):
    """Each category's forecast broken down to dealers by their share of its last 12 months."""
    from panelcast.plans.expectations import share_forecast
    return share_forecast(current(spark, data_dir), CATEGORY, SHOP, run_dir(spark, "shares"))


def estimate_final_sales_by_category(spark, data_dir):
    """What each category's monthly sales will grow to once all deliveries have arrived."""
    from panelcast.operators.deliveries import estimate_final_sales
    return estimate_final_sales(raw_feed(spark, data_dir), CATEGORY)


def shop_forecast_bounds(spark, data_dir):
    """Per dealer, the trend model's next 12 month ends with 80% bounds, a CSV file each."""
    from panelcast.plans import trend_forecast as tf
    out = run_dir(spark, "shop_forecast_bounds")
    tf.shop_forecast(current(spark, data_dir), out, SHOP)
    rows = spark.read.parquet(f"{out}/shop_forecast").select(
        SHOP, "ds", "yhat", "yhat_lower", "yhat_upper")
    write_per_key(rows, f"{out}/files", [SHOP], ["ds"], fmt="csv", layout="folders")
    return rows


def forest_forecast_by_category_rows(spark, data_dir):
    """Per category, the forest's next 12 months in whole yen, a CSV file each."""
    from panelcast.plans import forest_forecast as ff
    out = run_dir(spark, "forest_forecast_rows")
    models = ff.fit_models(current(spark, data_dir), CATEGORY, out)[1]
    return ff.forecast_files(models, CATEGORY, f"{out}/files")


def read_csv_export(spark, path):
    """An ordinary CSV export of the feed as a typed table; it has no delivery times."""
    return feed.read_sales_feed(spark, path, "csv").drop(feed.DELIVERY_TIME[0])


def forecast_csv_export(spark, path):
    """Forecast every category from a CSV export; the summary as read back from its CSV file."""
    from panelcast.plans import forest_forecast as ff
    out = run_dir(spark, "csv_export_forecast")
    rows = feed.current_rows(feed.read_sales_feed(spark, path, "csv"))
    summary = ff.forest_forecast(rows, CATEGORY, out, "rf_cat_")
    return write_and_reload_csv(summary, f"{out}/summary_csv")
