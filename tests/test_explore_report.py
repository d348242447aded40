"""The exploratory report writes each section as its own table."""

from __future__ import annotations

import os

from panelcast.plans.explore_report import exploration_report, sections
from panelcast.sources.sample import read_sample


def test_report_writes_every_section(spark, data_root, tmp_path):
    sample = read_sample(spark, f"{data_root}/sf0.001/cuisine_trend.parquet")
    out = str(tmp_path / "report")
    overview = exploration_report(sample, out).collect()
    assert len(overview) == 1 and overview[0].n_rows == sample.count()
    assert overview[0].n_columns == 10
    for name in sections(sample):
        assert os.path.isdir(f"{out}/{name}"), name
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name
