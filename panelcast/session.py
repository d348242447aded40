"""Session helpers: building a session and finding the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, Arrow, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session: ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
    else the SQL warehouse folder, which a cluster also keeps on shared storage.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/panelcast/{name}/{uuid.uuid4().hex}"


FIT_TASKS_PER_CORE = "spark.panelcast.fitTasksPerCore"


def task_partitions(spark: SparkSession, n_groups: int | None = None) -> int:
    """Partition count for grouped model fits.

    With a known number of groups, up to ``spark.panelcast.fitTasksPerCore`` (16) small
    partitions per core, but never more than there are groups: uneven fits then still keep
    every core busy to the end, and few keys do not pay for empty tasks. Without it, two per
    core. The count is explicit so adaptive execution cannot merge the tiny fit inputs into
    one task.
    """
    cores = spark.sparkContext.defaultParallelism
    if n_groups is None:
        return max(cores * 2, 8)
    per_core = int(spark.conf.get(FIT_TASKS_PER_CORE, "16"))
    return max(min(n_groups, cores * per_core), 1)


def ship_with_tasks(module) -> None:
    """Send this package's code inside the pickled grouped-task functions that use it.

    ``module``'s top-level package is pickled by value, so executors need only PySpark,
    NumPy and pandas, not this package installed; the task code is small, so the cost per
    task is negligible.
    """
    import sys

    from pyspark import cloudpickle

    name = getattr(module, "__module__", None) or module.__name__
    cloudpickle.register_pickle_by_value(sys.modules[name.split(".")[0]])
