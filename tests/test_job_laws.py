"""Laws the model and approximate jobs must satisfy on the real test tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from panelcast import jobs
from panelcast.sql import CURRENT_ROWS


def _current(folder: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW restaurant_sales AS SELECT * FROM read_parquet('{folder}/restaurant_sales.parquet')")
    return con.execute(f"WITH {CURRENT_ROWS} SELECT * FROM cur").df()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_quartiles_rank_bounds(spark, folder):
    cur = _current(folder)
    got = jobs.approx_quartiles_by_category(spark, folder).toPandas()
    for _, r in got.iterrows():
        vals = cur.loc[cur.CUISINE_CAT_1 == r.CUISINE_CAT_1, r.feature].dropna().to_numpy(float)
        assert r.n == len(vals)
        for p, v in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            assert (vals < v).sum() <= p * r.n + 0.01 * r.n
            assert (vals > v).sum() <= (1 - p) * r.n + 0.01 * r.n
        assert r.q1 <= r["median"] <= r.q3


def test_approx_median_age_rank_bound(spark, folder):
    ages = jobs.business_age(spark, folder).toPandas()
    known = ages.loc[~ages.imputed & ages.business_age.notna(), "business_age"].to_numpy()
    r = jobs.approx_median_business_age(spark, folder).collect()[0]
    n = len(known)
    assert r.n_known == n
    assert (known < r.median_age).sum() <= 0.501 * n and (known > r.median_age).sum() <= 0.501 * n


def test_trend_points_and_intervals(spark, folder):
    pts = jobs.decomposable_forecast_points(spark, folder).toPandas()
    assert np.allclose(pts.yhat, pts.trend * (1 + pts.yearly), rtol=1e-9)
    assert (pts.groupby("CUISINE_CAT_1").step.max() == 12).all()
    iv = jobs.decomposable_forecast_intervals(spark, folder).toPandas()
    assert (iv.yhat_lower <= iv.yhat_upper).all() and (iv.trend_lower <= iv.trend_upper).all()
    hist = iv[iv.step == 0]
    assert (hist.trend_lower == hist.trend).all() and (hist.trend_upper == hist.trend).all()
    for _, g in iv[iv.step > 0].sort_values("step").groupby("CUISINE_CAT_1"):
        width = (g.trend_upper - g.trend_lower).to_numpy()
        assert np.all(np.diff(width) >= -1e-6 * np.abs(g.trend).max())


def test_trend_summary_laws(spark, folder):
    s = jobs.decomposable_forecast_by_category(spark, folder).toPandas()
    assert (s.rmse >= s.mae - 1e-9).all() and (s.mae >= 0).all()
    assert s.forecast_month_12.notna().all()


def test_forest_summary_laws(spark, folder):
    s = jobs.forest_forecast_by_category(spark, folder).toPandas()
    feats = jobs.forest_features_by_category(spark, folder).toPandas()
    assert (s.rmse >= s.mae - 1e-9).all() and (s.mae >= 0).all()
    for _, r in s.iterrows():
        tr = feats[(feats.CUISINE_CAT_1 == r.CUISINE_CAT_1) & feats.is_train].y
        fc = np.array([r[f"forecast_month_{i}"] for i in range(1, 13)], dtype=float)
        assert fc.min() >= np.trunc(tr.min()) - 1 and fc.max() <= tr.max()
    assert set(s.CUISINE_CAT_1) == set(feats.CUISINE_CAT_1)
