"""Scalar column expressions shared by the operators.

They are built from ``pyspark.sql.functions`` only, so they stay in whole-stage codegen
and behave the same under ANSI mode (no expression here can raise on bad data).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of an opening date: ISO with dashes, with slashes, and the Japanese
# "year 年 month 月 day 日" form. Month and day may have one or two digits.
DATE_FORMATS_OPENING = ("yyyy-M-d", "yyyy/M/d", "yyyy年M月d日")

# Accepted spellings of the exploration sample's DATE text.
DATE_FORMATS_SAMPLE = ("yyyy-M-d", "yyyy/M/d")

# Text prefix meaning "open for business" in the dinner and lunch columns (営業 = business).
OPEN_PREFIX = "営業"

# Character meaning "possible" in the reservation column (可); note 予約不可 also contains it.
RESERVABLE_MARK = "可"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so aggregates skip it and sorting never sees NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def month_start(year: Column, month: Column) -> Column:
    """First day of YEAR-MONTH; callers validate the month first (ANSI mode raises on 13)."""
    return F.make_date(year, month, F.lit(1))


def lenient_date(c: Column, formats=DATE_FORMATS_OPENING) -> Column:
    """Parse text with the first matching format; anything else gives NULL."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def flag_prefix(c: Column, prefix: str = OPEN_PREFIX) -> Column:
    """1 when the text starts with ``prefix``; NULL text gives 0."""
    return F.when(c.startswith(prefix), 1).otherwise(0)


def flag_present(c: Column) -> Column:
    """1 unless the text is NULL or empty (no trimming)."""
    return F.when(c != "", 1).otherwise(0)


def flag_contains(c: Column, needle: str) -> Column:
    """1 when the text contains ``needle``; NULL text gives 0."""
    return F.when(c.contains(needle), 1).otherwise(0)


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over pairwise-complete rows, NULL instead of an error or NaN.

    ``regr_*`` aggregates skip rows where either side is NULL; a constant side makes
    the denominator 0, which ``try_divide`` turns into NULL. Fewer than two pairs give NULL.
    """
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    r = F.try_divide(F.regr_sxy(a, b), F.sqrt(sxx * syy))
    # Clip tiny overshoots of |r| > 1 from rounding (greatest/least would turn NULL into ±1).
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
    return F.when((F.regr_count(a, b) >= 2) & r.isNotNull(), clipped)


def round_half_even(c: Column) -> Column:
    """Whole amount, halves to even (2.5 -> 2), as a long."""
    return F.bround(c, 0).cast("long")


def truncate_to_long(c: Column) -> Column:
    """Whole amount, truncated toward zero, as a long."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")
