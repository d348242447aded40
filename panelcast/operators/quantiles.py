"""Exact interpolated quantiles per group, computed by counting values.

Equal values are counted first (before the shuffle, too), so a value that fills a third of the
rows is one row from then on. The counts are range-partitioned by group and value; sums per
partition tell which partitions hold the ranks that a quantile needs, and running sums are taken
only there. The counts are materialised once (checkpoint), so all passes see the same
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.sinks import materialize

_LOCAL_BITS = 33


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Per group: ``n`` non-NULL values and ``q`` (array, one per prob), interpolated at
    position (n − 1) × p of the sorted values, as pandas and Spark's ``percentile`` do."""
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull())
    counts = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts.repartitionByRange(*groups, "_v")
                         .withColumn("_pid", F.spark_partition_id()), "value_counts")
    # One row per (partition, group) present: bounded by partitions + groups.
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (counts.groupBy("_pid", *groups).agg(F.sum("_c").alias("_size"))
              .withColumns({"_off": F.coalesce(F.sum("_size").over(before), F.lit(0)),
                            "n": F.sum("_size").over(by_group)}))
    lows = [F.floor((F.col("n") - 1) * F.lit(float(p))).cast("long") for p in probs]
    ranks = F.array_distinct(F.array(*lows, *[F.least(lo + 1, F.col("n") - 1) for lo in lows]))
    pieces = pieces.withColumn("_need", F.filter(ranks, lambda r: (r >= F.col("_off")) & (
        r < F.col("_off") + F.col("_size")))).filter(F.size("_need") > 0)
    inside = Window.partitionBy("_pid", *groups).orderBy("_v")
    end = F.col("_off") + F.sum("_c").over(inside)
    picked = (counts.join(pieces, ["_pid", *groups]).withColumn("_end", end)
              .select(*groups, "n", "_v", F.explode(F.filter("_need", lambda r: (
                  r < F.col("_end")) & (r >= F.col("_end") - F.col("_c")))).alias("_rank"))
              .groupBy(*groups)
              .agg(F.max("n").alias("n"),
                   F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at")))
    qs = []
    for p in probs:
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        v_lo = F.element_at("_at", lo)
        v_hi = F.element_at("_at", hi)
        qs.append(v_lo + (v_hi - v_lo) * (h - lo))
    return picked.select(*groups, "n", F.array(*qs).alias("q"))


def global_rank(df: DataFrame, order: Sequence, rank_col: str = "rank",
                rank_type: str = "int") -> DataFrame:
    """Add a 1-based rank over the whole table by ``order`` without a single-task window.

    The rows are range-partitioned and sorted by ``order`` (which should break all ties),
    materialised once, and ranked as partition offset plus position in the partition.
    """
    cols = df.columns
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_id", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "global_rank").select(
        *cols, F.shiftright("_id", _LOCAL_BITS).alias("_pid"),
        F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_loc"))
    # One row per partition: a window over it is tiny.
    pieces = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"),
                                         F.min("_loc").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    return (ordered.join(F.broadcast(pieces), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_loc") - F.col("_first") + 1)
                        .cast(rank_type))
            .select(*cols, rank_col))
