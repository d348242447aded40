"""Table sinks: whole tables and one folder per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV output keeps text exactly (no trimming: a trailing space makes another key), doubles
# quotes inside text, and keeps timestamp microseconds (the default stops at milliseconds).
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False,
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _nested_as_json(df: DataFrame) -> DataFrame:
    """Structs, arrays and maps as JSON text, since a CSV field holds one plain value."""
    nested = [f.name for f in df.schema if isinstance(
        f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    return df.withColumns({name: F.to_json(F.col(f"`{name}`")) for name in nested})


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write one table, replacing what was there (CSV gets a header, and nested columns as JSON).

    ``options`` are passed to the writer, say ``compression="gzip"``.
    """
    if fmt == "csv":
        df = _nested_as_json(df)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    writer.format(fmt).options(**options).save(path)


def write_per_key(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = (),
                  fmt: str = "parquet", layout: str = "clustered") -> None:
    """Write a per-key result so each key's rows can be read on their own, sorted by ``order``.

    ``layout="clustered"`` (the default) writes one table range-partitioned and sorted by
    key: a key's rows are contiguous in one file, and Parquet min/max statistics let a
    reader filtering on the key skip the rest — the number of files does not grow with the
    number of keys. ``layout="folders"`` writes one folder per key value (``key=value``),
    for a handful of keys or for CSV exports meant to be opened one key at a time.
    """
    if fmt == "csv":
        df = _nested_as_json(df)
    if layout == "clustered":
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys, *order)
        writer = out.write.mode("overwrite")
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE)
        writer.format(fmt).save(path)
        return
    if layout != "folders":
        raise ValueError(f"layout must be clustered or folders, not {layout!r}")
    out = df.repartition(*keys)
    if order:
        out = out.sortWithinPartitions(*keys, *order)
    writer = out.write.mode("overwrite").partitionBy(*keys)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    writer.format(fmt).save(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, cutting the lineage there.

    Used for model tables and other results several consumers read, so expensive fits run
    once and a lost executor never recomputes them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV with a header and read it back; nested columns stay JSON text."""
    write_table(df, path, "csv")
    schema = T.StructType([T.StructField(
        f.name, T.StringType() if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
        else f.dataType) for f in df.schema])
    return df.sparkSession.read.csv(path, header=True, schema=schema, escape='"', multiLine=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage: a checkpoint in the session's checkpoint
    folder, or else a table written under the shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from panelcast.session import run_dir
    return write_and_reload(df, f"{run_dir(spark, name)}/data")
