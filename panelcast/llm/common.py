"""Helpers shared by the document operators: word splitting, let-bindings, written tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_dir, ship_with_tasks

ship_with_tasks(run_dir)

#: ASCII white space: the space and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]"

#: A table whose files hold at most this many bytes may be broadcast. Larger ones are shuffled.
BROADCAST_BYTES = 16 << 20


def words(text: Column, separator: str = SPACE) -> Column:
    """The maximal runs of characters outside ``separator``, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separator}+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Every later use reads the files, so nothing is computed twice and a lost executor costs
    only a reread.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(docs: DataFrame, found: DataFrame, name: str, key: str = "doc_id") -> DataFrame:
    """Left join ``found`` (one row per ``key``) to ``docs`` without moving texts if it can.

    ``found`` is written first and its size read from the files: up to ``BROADCAST_BYTES`` it
    is broadcast, beyond that both sides are shuffled. Columns of ``docs`` with the names of its
    columns are replaced.
    """
    found = written(found, name)
    size = int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size <= BROADCAST_BYTES:
        found = F.broadcast(found)
    found = found.withColumnRenamed(key, "_found_id")
    docs = docs.drop(*[c for c in found.columns if c in docs.columns])
    return docs.join(found, docs[key].eqNullSafe(found["_found_id"]), "left").drop("_found_id")
