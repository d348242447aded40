"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each statement reads the views ``restaurant_sales``, ``sales_revisions`` and ``cuisine_trend``
and is an independent, row-at-a-time-obvious statement of a job's result; the tests run it
next to the Spark job and compare. Models, simulations and approximations have no entry.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared first steps: the current panel (latest delivery per restaurant-month, valid months,
# NaN as NULL) and the exploration sample with its DATE parsed.
CURRENT_ROWS = """
cur AS (
  SELECT * REPLACE (
      CASE WHEN isnan(target_amount) THEN NULL ELSE target_amount END AS target_amount,
      CASE WHEN isnan(RATING_SCORE) THEN NULL ELSE RATING_SCORE END AS RATING_SCORE)
  FROM restaurant_sales
  WHERE MONTH BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY RN, YEAR, MONTH ORDER BY loaded_at DESC) = 1
)"""

SAMPLE_ROWS = """
sample AS (
  SELECT YEAR, MONTH, CATEGORY, AVG_MONTHLY_POPULATION, RATING_SCORE, RATING_CNT, NUM_SEATS,
         NEAREST_STATION_INFO, target_amount,
         CAST(coalesce(try_strptime(DATE, '%Y-%m-%d'), try_strptime(DATE, '%Y/%m/%d')) AS DATE)
           AS DATE
  FROM cuisine_trend
)"""


def load(name: str) -> str:
    """The statement in ``<name>.sql`` with the shared steps filled in."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{{current_rows}}", CURRENT_ROWS).replace("{{sample_rows}}", SAMPLE_ROWS)


def oracle_queries() -> dict[str, str]:
    """Every reference statement by the name of the job it states."""
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql"))}
