"""Attribute histories lose nothing, and every key ends up with one spelling per value."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from panelcast import jobs
from panelcast.operators import history, spellings
from panelcast.sources.feed import REQUIRED_COLUMNS, read_sales_feed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_and_figures_give_the_panel_back(spark, data_root, scale):
    rows = jobs.current(spark, f"{data_root}/{scale}").select(*[n for n, _ in REQUIRED_COLUMNS])
    back = history.with_attributes(history.monthly_figures(rows), history.attribute_history(rows))
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0


def test_runs_end_only_where_an_attribute_changes(spark, data_root):
    """City by month, made up for the test: a gap keeps a run, a return starts a new one."""
    cities = {1: "a", 2: "a", 5: "a", 6: None, 7: None, 8: "", 9: "a ", 10: "a"}
    template = read_sales_feed(spark, f"{data_root}/sf0.001/restaurant_sales.parquet").limit(1)
    known = spark.createDataFrame([(m, c, float(m)) for m, c in cities.items()],
                                  "MONTH int, CITY string, target_amount double")
    rows = template.drop(*known.columns).crossJoin(known)
    got = [(r.valid_from.month, r.valid_to.month, r.n_months, r.CITY)
           for r in history.attribute_history(rows).orderBy("valid_from").collect()]
    assert got == [(1, 5, 3, "a"), (6, 7, 2, None), (8, 8, 1, ""), (9, 9, 1, "a "), (10, 10, 1, "a")]
    assert history.attribute_history(rows.limit(0)).count() == 0


def test_unified_spellings(spark):
    texts = ["Bar"] * 2 + ["bar "] * 2 + ["ＢＡＲ"] * 3 + ["バー", "ﾊﾞｰ", " ", "", None, "　bar"]
    rows = spark.createDataFrame([(t, None if i % 3 else 2.0) for i, t in enumerate(texts)],
                                 "key string, target_amount double")
    found = spellings.key_spellings(rows, ["key"])
    got = {r.spelling: (r.unified, r.n_rows, r.sales) for r in found.collect()}
    values, counts = {}, Counter(t for t in texts if t is not None)
    for t in counts:
        values.setdefault(unicodedata.normalize("NFKC", t).lower().strip(), []).append(t)
    assert got == {t: (min(same, key=lambda s: (-counts[s], s)) if value else None, counts[t],
                       sum(2.0 for i, x in enumerate(texts) if x == t and i % 3 == 0))
                   for value, same in values.items() for t in same}
    again = spellings.key_spellings(spellings.unify_spellings(rows, found, ["key"]), ["key"])
    assert {(r.spelling, r.unified) for r in again.collect()} == {("ＢＡＲ",) * 2, ("バー",) * 2}


def test_unified_panel_has_one_spelling_per_value(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.unify_key_spellings(spark, folder)
    rows, columns = jobs.current(spark, folder), ("CUISINE_CAT_1", "CITY")
    panel = spellings.unify_spellings(rows, found, columns)
    assert panel.count() == rows.count()
    assert spellings.key_spellings(panel, columns).filter("spelling != unified").count() == 0
