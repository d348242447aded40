"""Centroid clustering in exact whole numbers, with a progressive nearest-centroid search.

The Walsh-Hadamard transform keeps distances (times the number of components) and gathers most
of them in its first, coarse coefficients. A vector's distances are therefore added up from
coarse to fine, and a centroid is left out as soon as what is known of its distance exceeds the
whole distance of another. Nothing is approximated: the last ones standing are compared on all
coefficients.

Spark holds the transformed vectors as a table. Every round reads it once, adds up each cluster
inside the tasks and brings one row per cluster to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import written

#: Coefficients known after each step of the search, as shares of all: coarse to fine.
STEPS = (1 / 16, 1 / 4, 1)

#: Whole-number components are held within ± this, so that every distance fits a long.
LARGEST = 1 << 27

#: Up to this size of the components 64-bit sums are exact; beyond it Python's numbers are used.
SMALL = 1 << 24


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of every row (a power of two long), coefficients in natural order."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, size)


def coarse_first(size: int) -> np.ndarray:
    """Natural positions of the coefficients, ordered by how often their pattern changes sign."""
    patterns = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, summed squared difference) for transformed vectors.

    Ties go to the smaller number. Differences are those of the coefficients.
    """
    n, size = vectors.shape
    ends = [max(int(size * s), 1) for s in STEPS]
    row, centre = np.divmod(np.arange(n * len(centroids)), len(centroids))
    known = np.zeros(len(row), vectors.dtype)
    start, least = 0, None
    for end in ends:
        part = vectors[row, start:end] - centroids[centre, start:end]
        known = known + (part * part).sum(axis=1)
        if least is None:
            guess = known.reshape(n, -1).argmin(axis=1)
            whole = vectors - centroids[guess]
            least = (whole * whole).sum(axis=1)
        open_ = (known <= least[row]).astype(bool)
        row, centre, known, start = row[open_], centre[open_], known[open_], end
    # Rows are in order, and so are the centroids of a row: the first least one wins.
    first = np.flatnonzero(np.diff(row, prepend=-1))
    smallest = np.minimum.reduceat(known, first)
    hit = np.flatnonzero((known == np.repeat(smallest, np.diff(first, append=len(row))))
                         .astype(bool))
    hit = hit[np.diff(row[hit], prepend=-1) != 0]
    return centre[hit], known[hit]


def whole_vectors(vectors: DataFrame, key: str, column: str, size: int, scale: int) -> DataFrame:
    """``key`` and the transformed vector ``coefs`` of every usable row.

    Each component x becomes floor(scale · x). Rows whose vector has another length, or a
    component that is NULL or not finite, are left out.
    """
    order = coarse_first(size)
    schema = T.StructType([vectors.schema[key], T.StructField("coefs", T.ArrayType(T.LongType()))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            right = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(
                zero_copy_only=False) == size)
            x = lists.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False)
            x = x.astype(np.float64).reshape(-1, size)
            usable = np.isfinite(x).all(axis=1)
            x = np.clip(np.floor(scale * x[usable]), -LARGEST, LARGEST).astype(np.int64)
            coefs = walsh_hadamard(x)[:, order]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(right[usable])),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size,
                                          pa.array(coefs.ravel()))], schema.fieldNames())

    return vectors.select(key, column).mapInArrow(convert, schema)


def _exact(column: pa.Array, size: int) -> np.ndarray:
    """Coefficients of a batch in a number type that holds their squared sums."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return x.astype(object) if len(x) and np.abs(x).max() > SMALL * 64 // size else x


def cluster_sums(coefs: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Per non-empty cluster: its number of vectors and the sum of their coefficients."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _exact(batch.column(0), size)
            cluster, _ = nearest(x, centroids.astype(x.dtype))
            count += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                total[c] += x[cluster == c].sum(axis=0).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cluster": used.astype(np.int32), "n": count[used],
            "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    sums = coefs.select("coefs").mapInArrow(add_up, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    return {r["cluster"]: (r["n"], np.array([int(r[f"s{i}"]) for i in range(size)], object))
            for r in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: int = 3, key: str = "vec_id",
                    column: str = "embedding") -> DataFrame:
    """Assign every vector of ``size`` components (a power of two) to the nearest centroid.

    Components are turned into whole numbers, floor(``scale`` · x). The first centroids are the
    vectors whose seeded id has the smallest hash. Each of the ``rounds`` assigns all vectors
    and moves every centroid to the mean of its vectors, rounded down; one without vectors stays.

    Returns per vector: ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distance summed over the cluster and over all) and ``centroid``.

    Vectors of another length, or with a component that is NULL, NaN or infinite, are left out.
    Components beyond ±131,072 count as that. Repeated rows count each; with fewer vectors than
    ``clusters`` there are as many centroids as vectors, and an empty table gives an empty
    result. A sum of distances that no long can hold is given as the largest long.
    """
    spark = vectors.sparkSession
    coefs = written(whole_vectors(vectors, key, column, size, scale), "whole_vectors")
    order = coarse_first(size)
    back = np.argsort(order)

    def components(transformed: np.ndarray) -> np.ndarray:
        return walsh_hadamard(transformed[:, back]) // size

    def transform(whole: np.ndarray) -> np.ndarray:
        return walsh_hadamard(whole)[:, order]

    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = coefs.orderBy(named.asc_nulls_last(), "coefs").limit(clusters).collect()
    schema = T.StructType([coefs.schema[key], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    if not first:
        return spark.createDataFrame([], schema).selectExpr(
            "*", "0L AS cluster_inertia", "0L AS inertia", "array(0L) AS centroid")
    centroids = components(np.array([r["coefs"] for r in first], np.int64))
    for _ in range(rounds):
        for c, (n, total) in cluster_sums(coefs, transform(centroids)).items():
            centroids[c] = components(total[None, :])[0] // n
    final = transform(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _exact(batch.column(1), size)
                cluster, distance = nearest(x, final.astype(x.dtype))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)),
                     pa.array((distance // size).astype(np.int64))], schema.fieldNames())

    assigned = written(coefs.mapInArrow(assign, schema), "clusters")
    sums = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    longest = (1 << 63) - 1
    inertia = F.array(*[F.lit(min(sums.get(c, 0), longest)).cast("long")
                        for c in range(len(centroids))])
    centres = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids])
    return assigned.select(
        "*", inertia[F.col("cluster")].alias("cluster_inertia"),
        F.lit(min(sum(sums.values()), longest)).cast("long").alias("inertia"),
        centres[F.col("cluster")].alias("centroid"))
