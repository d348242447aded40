"""Merge spellings of a key that differ only in white space, character width or case."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.session import ship_with_tasks


def plain_text(texts: pd.Series) -> pd.Series:
    """Texts in Unicode's compatibility form (NFKC), lower-cased, without outer white space."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t).lower().strip())


ship_with_tasks(plain_text)


def key_spellings(rows: DataFrame, columns: Sequence[str], amount: str = "target_amount"
                  ) -> DataFrame:
    """Every text stored in ``columns`` with the spelling to use for it, its rows and sales.

    That is the spelling with the most rows among those of the same value, of equally frequent
    ones the first in code point order, and NULL for text that is only white space. Rows are
    counted per text first, so Python compares each distinct text once.
    """
    long = rows.select(nan_to_null(F.col(amount)).alias("amount"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])))
    counts = (long.filter("spelling IS NOT NULL").groupBy("column_name", "spelling")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales")))
    value = F.pandas_udf(plain_text, "string")(F.col("spelling"))
    usual = Window.partitionBy("column_name", "_value").orderBy(F.desc("n_rows"), "spelling")
    return (counts.withColumn("_value", value)
            .withColumn("unified", F.when(F.col("_value") != "", F.first("spelling").over(usual)))
            .select("column_name", "spelling", "unified", "n_rows", "sales"))


def unify_spellings(rows: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with each text in ``columns`` replaced by its unified spelling.

    Only spellings that change are joined, and most rows have none.
    """
    for c in columns:
        changed = spellings.filter((F.col("column_name") == c)
                                   & ~F.col("spelling").eqNullSafe(F.col("unified"))).select(
            F.col("spelling").alias("_spelling"), F.col("unified").alias("_unified"))
        rows = (rows.join(changed, F.col(c) == F.col("_spelling"), "left")
                .withColumn(c, F.when(F.col("_spelling").isNull(), F.col(c))
                            .otherwise(F.col("_unified")))
                .drop("_spelling", "_unified"))
    return rows
