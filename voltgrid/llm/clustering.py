"""Clusters of vectors around centroids, with exact integer results.

Components become integers, so that sums, means and distances don't depend on
how the vectors are spread over tasks. The nearest centroid is searched outward
from the one whose mean component is closest to the vector's. For vectors of n
components, the squared distance is at least n times the squared difference of
their means, and at least that plus the squared difference of their deviations
(each the length of what remains after the mean is taken off). Centroids that
either bound rules out are never compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import map_arrow, shuffle_partitions, stored

# Larger components count as this much, so that a squared distance always fits 64 bits.
LARGEST = 2**27
# The bounds are floating-point numbers. Only those beyond the best distance by more than this share rule a centroid out.
SLACK = 1e-9
# Sums of distances beyond this count as this.
_LONG = 2**63 - 1


class CentroidIndex:
    """Centroids in the order of their mean component."""

    def __init__(self, centroids: np.ndarray):
        self._mean, self._deviation = _moments(centroids)
        self._order = np.argsort(self._mean, kind="stable")
        self._mean, self._deviation = self._mean[self._order], self._deviation[self._order]
        self._centroids = centroids[self._order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and squared distance; of equally near ones, the smallest number."""
        count, size = len(self._order), vectors.shape[1]
        mean, deviation = _moments(vectors)
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), count)
        # The next centroids to look at: ``left`` and those below, ``right`` and those above.
        right = np.searchsorted(self._mean, mean)
        left = right - 1
        rows = np.arange(len(vectors))
        while len(rows):
            low, high = left[rows], right[rows]
            low_gap = np.where(low >= 0, mean[rows] - self._mean[np.maximum(low, 0)], np.inf)
            high_gap = np.where(high < count, self._mean[np.minimum(high, count - 1)] - mean[rows], np.inf)
            gap, go_low = np.minimum(low_gap, high_gap), low_gap <= high_gap
            place = np.where(go_low, low, high)
            # All centroids further out differ by at least as much in their mean.
            limit = best[rows] * (1 + SLACK) + SLACK
            going = np.isfinite(gap) & (size * gap * gap <= limit)
            rows, place, gap, go_low, limit = (a[going] for a in (rows, place, gap, go_low, limit))
            left[rows[go_low]] -= 1
            right[rows[~go_low]] += 1
            spread = np.abs(deviation[rows] - self._deviation[place])
            close = size * gap * gap + spread * spread <= limit
            near, at = rows[close], place[close]
            difference = vectors[near] - self._centroids[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            own = self._order[at]
            better = (distance < best[near]) | ((distance == best[near]) & (own < number[near]))
            best[near[better]], number[near[better]] = distance[better], own[better]
        return number, best


def _moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean component of each row, and the length of the rest."""
    mean = rows.mean(axis=1)
    return mean, np.linalg.norm(rows - mean[:, None], axis=1)


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _scaled(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Components times ``scale``, rounded down, as 32-bit integers in a row."""
    for batch in batches:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(over="ignore"):
            whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype("<i4")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in whole], pa.binary())],
                                         names=["vec_id", "vector"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of a task's vectors by nearest centroid, a row per centroid and component."""
    index, (count, size) = CentroidIndex(centroids), centroids.shape
    members, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
    for batch in batches:
        vectors = _vectors(batch.column(0), size)
        cluster, _ = index.nearest(vectors)
        members += np.bincount(cluster, minlength=count)
        order = np.argsort(cluster)
        found, first = np.unique(cluster[order], return_index=True)
        if len(found):
            sums[found] += np.add.reduceat(vectors[order], first, axis=0)
    used = np.flatnonzero(members)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
         pa.array(np.repeat(members[used], size)), pa.array(sums[used].ravel())],
        names=["cluster", "component", "members", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    index = CentroidIndex(centroids)
    for batch in batches:
        cluster, distance = index.nearest(_vectors(batch.column(1), centroids.shape[1]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                         names=["vec_id", "cluster", "distance"])


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with ``size`` finite components, each times ``scale`` and rounded down."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return map_arrow(rows.where(F.coalesce((F.size("embedding") == size) & finite, F.lit(False))),
                     partial(_scaled, size=size, scale=scale), "vec_id bigint, vector binary")


def first_centroids(vectors: DataFrame, count: int, seed: str, size: int) -> np.ndarray:
    """The ``count`` vectors whose ``seed:vec_id`` has the smallest SHA-256, in its order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.where("vec_id is not null").select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(count)
    return _vectors(pa.array([bytes(row.vector) for row in rows.collect()], pa.binary()), size)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without any stay."""
    parts = map_arrow(vectors.select("vector"), partial(_sums, centroids=centroids),
                      "cluster bigint, component bigint, members bigint, total bigint")
    # A row per centroid and component reaches the driver, however many vectors there are.
    sums = parts.groupBy("cluster", "component").agg(F.sum("members").alias("members"),
                                                     F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    moved = centroids.copy()
    for row in sums:
        moved[row.cluster, row.component] = int(row.total) // row.members
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: str = "3", size: int = 64,
                    scale: int = 1024) -> DataFrame:
    """Groups ``vec_id`` rows by their ``embedding`` around ``clusters`` centroids.

    Each of ``rounds`` rounds assigns all vectors to their nearest centroid and
    moves the centroids to the means. Returns a row per vector: ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its
    sum over the cluster and over all), ``centroid_sha256`` (of the centroid's
    components, comma-joined).

    Vectors of another length, or with null or non-finite components, are left
    out. Components beyond ``LARGEST`` after scaling count as that. A vector
    without an id is assigned like any other, but isn't drawn as a first centroid. Repeated rows
    count each time. If there are fewer vectors than ``clusters``, each is a
    centroid; an empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = stored(integer_vectors(vectors, size, scale).repartition(shuffle_partitions(spark)), "integer-vectors")
    centroids = first_centroids(kept, clusters, seed, size)
    for _ in range(rounds if len(centroids) else 0):
        moved = next_centroids(kept, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    if not len(centroids):
        return kept.where("false").selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                                              "0L as inertia", "'' as centroid_sha256")
    assigned = stored(map_arrow(kept, partial(_assigned, centroids=centroids), "vec_id bigint, cluster int, distance bigint"),
                      "vector-clusters")
    # A row per centroid, joined back to the vectors.
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = min(int(sum(sums.values())), _LONG)
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    summary = spark.createDataFrame([(number, min(int(own), _LONG), inertia, digests[number]) for number, own in sums.items()],
                                    "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
