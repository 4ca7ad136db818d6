"""Clustering of vectors around centroids, with distances bounded through pivots.

For points x, c and pivots p, q, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q).

Every vector's distances to a few fixed pivots are stored once. In each round they bound its
distance to every centroid from below, and only centroids whose bound does not exceed the best
distance found are measured. Vectors have whole-number components, so distances and
means are exact and results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import table_of, written

LARGEST = 1 << 27
ROUNDING = 1e-13  # far above the relative error of a bound, which takes a dozen operations


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists(vector, lambda x: F.abs(x.cast("double") * scale) >= LARGEST)
    return F.when(too_large, F.raise_error(F.lit(f"scaled components must stay below {LARGEST}"))).otherwise(scaled)


def complete(vector: Column, dimensions: int) -> Column:
    """Has this many components, none of them null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~bad, F.lit(False))


def rows_of(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points."""
    return ((points - centre) ** 2).sum(axis=-1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What each point's distance to each centroid is at least, from every pair of pivots.
    Rounding errors only ever lower a bound."""
    of_centroids = np.sqrt(squared(centroids[:, None], pivots))
    low = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one = to_pivots[:, p, None] * of_centroids[:, q]
        two = to_pivots[:, q, None] * of_centroids[:, p]
        apart = np.sqrt(squared(pivots[p], pivots[q]))
        np.maximum(low, (np.abs(one - two) - ROUNDING * (one + two)) / apart, out=low)
    return low * (1 - ROUNDING)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray):
    """Each point's nearest centroid (of equally near ones the first), and the squared distance."""
    low = lower_bounds(to_pivots, centroids, pivots) ** 2
    guess = low.argmin(axis=1)
    cluster, best = guess.copy(), squared(points, centroids[guess])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((low[:, number] * (1 - ROUNDING) <= best) & (guess != number))
        found = squared(points[left], centroid)
        better = (found < best[left]) | ((found == best[left]) & (number < cluster[left]))
        cluster[left[better]], best[left[better]] = number, found[better]
    return cluster, best


class Clustering(NamedTuple):
    """Every vector with its cluster and squared distance (vec_id, cluster, distance), and
    the centroids by cluster number."""

    vectors: DataFrame
    centroids: list[list[int]]


def cluster(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    pivots: int = 4,
) -> Clustering:
    """Group ``vectors`` (vec_id, embedding) around ``k`` centroids in this many rounds.

    Components are multiplied by ``scale`` and rounded down; the products must stay below
    2**27, so that squared distances fit a long. The centroids start as the vectors whose
    ids, with ``seed`` before them, have the smallest SHA-256. A round assigns each vector
    to the nearest centroid, of equally near ones to the first, and moves every centroid to the
    rounded-down mean of its vectors; without any it stays. The final centroids' vectors are returned.

    Vectors that are null, have another length or hold null or non-finite components take
    no part. Repeated rows count each time. Rows without an id take part, but start a centroid
    only where ids are too few. With fewer than ``k`` vectors there are fewer centroids, and
    none for an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(complete(F.col("embedding"), dimensions)).select(
        F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("point")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(F.asc_nulls_last(draw), "point").limit(k).select("point").collect()
    if not first:
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), [])
    centroids = np.array([r["point"] for r in first], np.int64)
    fixed = np.unique(centroids, axis=0)[:pivots]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = rows_of(batch.column("point"), np.int64)
            distances = np.sqrt(squared(points[:, None], fixed)) if len(points) else np.zeros((0, 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(distances), pa.list_(pa.float64()))],
                names=["vec_id", "point", "to_pivots"],
            )

    stored = written(rows.mapInArrow(measure, "vec_id long, point array<long>, to_pivots array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        for batch in batches:
            if len(batch):
                points = rows_of(batch.column("point"), np.int64)
                yield batch, points, *nearest(points, rows_of(batch.column("to_pivots"), float), centroids, fixed)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            # The last column counts the cluster's vectors.
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)
            for _, points, chosen, _ in assigned(batches, centroids):
                for number in np.unique(chosen):
                    own = points[chosen == number]
                    sums[number] += np.r_[own.sum(axis=0), len(own)]
            cells = [pa.array(c) for c in (*np.indices(sums.shape).reshape(2, -1), sums.ravel())]
            yield pa.RecordBatch.from_arrays(cells, names=["cluster", "component", "total"])

        partial = stored.select("point", "to_pivots").mapInArrow(add_up, "cluster long, component long, total long")
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for r in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
            sums[r["cluster"], r["component"]] = r["total"]
        sizes = sums[:, -1:]
        centroids = np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, chosen, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(chosen, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    found = stored.mapInArrow(label, "vec_id long, cluster int, distance long")
    return Clustering(written(found), centroids.tolist())


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, how tight the clusters are, and a
    digest of each centroid."""
    found = cluster(table_of(spark, tables_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    sums = {r[0]: r[1] for r in found.vectors.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(number, sums.get(number, 0), sum(sums.values()), d) for number, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row for each centroid, whose number is a parameter.
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
