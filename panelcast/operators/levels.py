"""Discovery of categorical levels that a model needs by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-NULL values of ``column`` (code-point order for text).

    For columns whose values name the regressors of a model, such as cities and cuisines; a
    table of levels (see ``prepare.level_table``) serves everything else.
    """
    rows = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    return [r[0] for r in rows.orderBy("v").collect()]
