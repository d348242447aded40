"""Tables at a fixed place that are replaced or updated, and never seen half-written.

The rows of each month lie in a folder of their own. A commit lists the folders that make up one
version of the table and is written last, so readers see the version before it until then, and a
run that fails leaves the table as it was. An update writes only the months in which something
changed. Files of earlier versions stay, for readers that still use them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import shared_dir

MONTH = ("YEAR", "MONTH")


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The fixed folder of the table ``name`` that is kept for the data folder ``source``."""
    folder = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/panelcast/tables/{name}/{folder}"


def versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of the versions under ``path``, in order; with ``complete``, of whole ones only."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in store.globStatus(
        jvm.org.apache.hadoop.fs.Path(f"{path}/version=*")) or []]
    return sorted(int(name.split("=")[1]) for name in names if not complete or store.exists(
        jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")))


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of the latest version, one for each month."""
    done = versions(spark, f"{path}/commits")
    if not done:
        return []
    commit = spark.read.schema("folder string").parquet(f"{path}/commits/version={done[-1]}")
    return sorted(r["folder"] for r in commit.collect())


def _read(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/data/{f}" for f in folders])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version of the table; no rows if nothing was committed yet."""
    return _read(spark, path, _folders(spark, path), schema)


def _commit(rows: DataFrame, path: str, kept: list[str], by: Sequence[str],
            gathered: bool = False) -> None:
    """Write ``rows`` by month, then the commit that joins them with the ``kept`` folders.

    Rebalancing gives each month few files, and a large month as many tasks as it needs. Rows
    that are ``gathered`` by month already are written where they are.
    """
    spark = rows.sparkSession
    batch = uuid.uuid4().hex
    moved = rows if gathered else rows.hint("rebalance", *[F.col(c) for c in by])
    (moved.withColumns({f"_{c}": F.col(c) for c in by})
     .write.partitionBy(*[f"_{c}" for c in by]).parquet(f"{path}/data/{batch}"))
    months = (spark.read.schema(T.StructType([T.StructField(f"_{c}", T.IntegerType()) for c in by]))
              .parquet(f"{path}/data/{batch}").distinct().collect())
    new = ["/".join([batch, *[f"_{c}={r[f'_{c}']}" for c in by]]) for r in months]
    number = max(versions(spark, f"{path}/commits", complete=False), default=0) + 1
    spark.createDataFrame([(f,) for f in kept + new], "folder string").coalesce(1).write.parquet(
        f"{path}/commits/version={number}")


def replace_table(rows: DataFrame, path: str, by: Sequence[str] = MONTH,
                  gathered: bool = False) -> DataFrame:
    """Make ``rows`` the table's content and return it as read back.

    With ``gathered``, few tasks hold each month's rows, and they are not moved again.
    """
    _commit(rows, path, [], by, gathered)
    return read_table(rows.sparkSession, path, rows.schema)


def _months(rows: DataFrame, by: Sequence[str]) -> set[str]:
    """The folder names of the months in ``rows``."""
    return {"/".join(f"_{c}={r[c]}" for c in by) for r in rows.select(*by).distinct().collect()}


def merge_months(rows: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame],
                 derived: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                 by: Sequence[str] = MONTH, gathered: bool = False) -> None:
    """Replace each month found in ``rows`` by ``merge`` of its old and new rows together.

    ``derived`` maps the paths of further tables to the functions that compute them from the
    rows of a month; the same months are replaced there. If ``merge`` gives the same result for
    rows that it has already taken in, the whole call can be repeated after a failure. With
    ``gathered``, ``merge`` leaves each month's rows in few tasks, and they are not moved again.
    """
    spark, months = rows.sparkSession, _months(rows, by)
    if not months:
        return

    def split(table: str) -> tuple[list[str], list[str]]:
        folders = _folders(spark, table)
        touched = [f for f in folders if f.split("/", 1)[1] in months]
        return touched, [f for f in folders if f not in touched]

    touched, kept = split(path)
    _commit(merge(_read(spark, path, touched, rows.schema).unionByName(rows)), path, kept, by,
            gathered)
    merged = _read(spark, path, split(path)[0], rows.schema)
    for table, compute in (derived or {}).items():
        _commit(compute(merged), table, split(table)[1], by)


def update_table(rows: DataFrame, path: str, keys: Sequence[str], by: Sequence[str] = MONTH
                 ) -> DataFrame:
    """Insert ``rows`` or put them in the place of those with equal ``keys``; the whole table.

    ``keys`` include the columns of ``by`` and are never NULL. Months in which the table already
    holds every given row are not touched, so a repeated update writes nothing.
    """
    spark, keys = rows.sparkSession, list(keys)
    folders = _folders(spark, path)
    table = _read(spark, path, folders, rows.schema)
    same = F.xxhash64(*rows.columns).alias("_same")
    new = rows.select(*keys, same).join(table.select(*keys, same), [*keys, "_same"], "left_anti")
    changed = new.select(*by).distinct()
    months = _months(changed, by)
    if not months:
        return table
    touched = [f for f in folders if f.split("/", 1)[1] in months]
    others = _read(spark, path, touched, rows.schema).join(rows.select(*keys), keys, "left_anti")
    merged = others.unionByName(rows.join(F.broadcast(changed), list(by), "left_semi"))
    _commit(merged, path, [f for f in folders if f not in touched], by)
    return read_table(spark, path, rows.schema)
