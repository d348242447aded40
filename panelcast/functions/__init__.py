"""Column expressions (all JVM-side, inside whole-stage codegen)."""

from panelcast.functions.columns import (
    DATE_FORMATS_OPENING, DATE_FORMATS_SAMPLE, flag_contains, flag_present, flag_prefix,
    lenient_date, month_start, nan_to_null, round_half_even, safe_corr, truncate_to_long,
)

__all__ = ["DATE_FORMATS_OPENING", "DATE_FORMATS_SAMPLE", "flag_contains", "flag_present",
           "flag_prefix", "lenient_date", "month_start", "nan_to_null", "round_half_even",
           "safe_corr", "truncate_to_long"]
