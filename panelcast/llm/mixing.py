"""Mixing sources to target weights: whole copies of documents by pivotal rounding.

Every source gets a target in words; a document's expected number of copies is its source's
target over its source's size. Pivotal rounding turns the fractional parts into 0 or 1: two
documents of a source trade words until one of them is decided, the other meets the next. Groups
of documents do so in parallel, and what is left of each group is combined up a reduction tree,
so a source of any size is rounded without gathering it, and its total stays within one
document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import attach, written

#: Documents (or residuals) that one group of the reduction tree rounds.
GROUP = 4096

#: A target never exceeds this many times its source's size.
MAX_COPIES = 2

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5
                   ) -> DataFrame:
    """Per ``source``: its documents ``n``, ``source_size`` and ``target``.

    Sources in code-point order, NULL last, take ``weights`` in turn. The targets share
    ``share`` times all words by weight, each capped at ``MAX_COPIES`` times the source; what
    a cap cuts off goes to the others by weight. Filling from the source that caps first gives
    that result in one pass over a table with one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = (sizes.groupBy("source")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, turn))
               .withColumn("cap", F.col("source_size") * float(MAX_COPIES))
               .withColumn("full", F.col("cap") / F.col("weight")))
    filling = Window.orderBy("full", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    sources = sources.withColumn("level", level).withColumn("level", F.min_by(
        "level", F.when(F.col("level") <= F.col("full"), F.col("full"))).over(everything))
    return sources.select("source", "n", "source_size", F.least(
        "cap", F.col("level") * F.col("weight")).alias("target"))


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Trade words between the documents of one group until at most one is undecided.

    Alone in its source's last group, the last one is decided by lot. The order and the random
    numbers depend on the ids alone, so a rerun decides alike.
    """
    rows = rows.sort_values("doc_id", na_position="first").reset_index(drop=True)
    size, part = rows["size"].to_numpy(float), rows["part"].to_numpy(float).copy()
    seed = rows["doc_id"].fillna(-1).astype("int64").to_numpy().view("uint64")
    draw = np.random.default_rng([int(seed[0]), int(seed[-1]), len(rows)]).random(len(rows))
    open_ = None
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if open_ is None:
            open_ = i
            continue
        a, b = open_, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        words = up if draw[i] * (up + down) < down else -down
        for k, moved in ((a, words), (b, -words)):
            part[k] += moved / size[k]
            if min(part[k], 1 - part[k]) * size[k] < 1e-6:
                part[k] = round(part[k])
        open_ = next((k for k in (a, b) if 0 < part[k] < 1), None)
    if open_ is not None and rows["groups"].iloc[0] == 1:
        part[open_] = float(draw[open_] < part[open_])
    return rows.assign(part=part)


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS,
                share: float = 1.5) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.

    ``size`` gives a row's words. Documents without words are never taken. Rows that repeat an
    id are one document of their summed size and least source.
    """
    sizes = written(docs.select("doc_id", "source", size.cast("long").alias("size"))
                    .groupBy("doc_id").agg(F.min("source").alias("source"),
                                           F.sum("size").alias("size")), "document_sizes")
    targets = written(source_targets(sizes, weights, share), "source_targets")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "_s"),
                       F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("whole", F.floor(copies).cast("int"))
            .withColumn("part", copies - F.floor(copies))
            .withColumn("groups", F.ceil(F.col("n") / GROUP))
            .withColumn("group", F.pmod(F.xxhash64("doc_id"), "groups")).drop("n"))
    done = None
    while True:
        rounded = written(rows.groupBy("source", "group").applyInPandas(
            _round_group, rows.schema), "rounded_copies")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        decided = rounded.filter(~is_open)
        done = decided if done is None else done.union(decided)
        rows = rounded.filter(is_open).withColumns({
            "groups": F.ceil(F.col("groups") / GROUP), "group": F.floor(F.col("group") / GROUP)})
        if rows.isEmpty():
            return done.select("doc_id", "source", "size", "source_size", "target", (
                F.col("whole") + F.col("part").cast("int")).alias("copies"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mixed`` says."""
    taken = attach(docs, mixed.select("doc_id", F.col("copies").alias("_copies")), "copies")
    return (taken.filter("_copies > 0")
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies"))
