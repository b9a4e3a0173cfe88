"""Exact clustering around centroids, with most distances never computed.

Centroids are sorted by the mean of their components. A vector looks at them
outward from its own mean. With n components, means apart by m and standard
deviations apart by s, the squared distance is at least ``n * (m * m + s * s)``.
So the search ends where the means alone rule out all that is left, and a
centroid whose deviation rules it out is passed over. What remains is compared
in whole numbers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import written_once

#: Share by which a bound may be off for rounding.
ROUNDING = 1e-9


class SortedCentroids:
    """Centroids in order of their mean, ready for the search."""

    def __init__(self, centroids: np.ndarray) -> None:
        sums = centroids.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.vectors = centroids[self.numbers]
        self.sums = sums[self.numbers].astype(np.float64)
        self.deviations = _deviation(self.vectors)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equal distances the smallest number."""
        count, parts = len(self.numbers), vectors.shape[1]
        sums, deviations = vectors.sum(axis=1).astype(np.float64), _deviation(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        number = np.full(len(vectors), count, dtype=np.int64)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        rows = np.arange(len(vectors))
        while len(rows):
            # The next centroid outward: the nearer of the next one below and the next one above.
            down, up = below[rows], above[rows]
            gap_down = np.where(down >= 0, sums[rows] - self.sums[down], np.inf)
            gap_up = np.where(up < count, self.sums[np.minimum(up, count - 1)] - sums[rows], np.inf)
            lower = gap_down <= gap_up
            gap, place = np.minimum(gap_down, gap_up), np.where(lower, down, up)
            # The distance times the number of components is at least the square of the sums' difference.
            limit = distance[rows] * float(parts) * (1 + ROUNDING)
            open_ = gap * gap <= limit
            rows, lower, gap, place, limit = rows[open_], lower[open_], gap[open_], place[open_], limit[open_]
            below[rows] -= lower
            above[rows] += ~lower
            own, other = deviations[rows], self.deviations[place]
            spread = np.maximum(np.abs(own - other) - ROUNDING * (own + other), 0)
            near = gap * gap + spread * spread <= limit
            asked, place = rows[near], place[near]
            apart = vectors[asked] - self.vectors[place]
            exact = np.einsum("ij,ij->i", apart, apart)
            numbers = self.numbers[place]
            better = (exact < distance[asked]) | ((exact == distance[asked]) & (numbers < number[asked]))
            distance[asked[better]], number[asked[better]] = exact[better], numbers[better]
            rows = rows[(below[rows] >= 0) | (above[rows] < count)]
        return number, distance


def _deviation(vectors: np.ndarray) -> np.ndarray:
    """Standard deviation of each vector's components, times their number."""
    return vectors.std(axis=1) * vectors.shape[1]


def whole_vectors(table: DataFrame, dimension: int, scale: int) -> DataFrame:
    """Rows of ``table`` (vec_id, embedding) as ``vec_id, parts``, components times ``scale`` rounded down.

    Rows take part whose vector has ``dimension`` components, none of them null,
    non-finite or so large that squared distances would not fit in 64 bits.
    """
    largest = float(1 << 30) / dimension**0.5
    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(scale)))
    fits = F.forall("scaled", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < largest), F.lit(False)))
    scaled = table.select("vec_id", parts.alias("scaled")).where((F.size("scaled") == dimension) & fits)
    return scaled.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("parts"))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def cluster_vectors(
    table: DataFrame,
    first: Column,
    clusters: int = 40,
    rounds: int = 5,
    dimension: int = 64,
    scale: int = 256,
) -> DataFrame:
    """Assign every vector of ``table`` (vec_id, embedding) to the nearest of ``clusters`` centroids.

    Vectors become whole numbers (see ``whole_vectors``). The centroids start as
    the vectors that come first by the column ``first``, fewer if there are
    fewer; null comes last and ties are broken by the vector. Each round assigns
    all vectors and moves each centroid to its vectors' mean, rounded down; one
    without vectors stays. Then all are assigned once more. Repeated rows count
    as often as they occur.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (the distances' sums over the cluster and over all; null beyond
    64 bits) and ``centroid_sha256``. What tasks send back is a sum for each
    component of each centroid, so nothing that one machine holds grows with the table.
    """
    spark = table.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    vectors = written_once(whole_vectors(table, dimension, scale).withColumn("first", first), "whole-vectors")
    start = vectors.orderBy(F.col("first").asc_nulls_last(), "parts").limit(clusters).select("parts").collect()
    if not start:
        return spark.createDataFrame([], schema)
    centroids = np.array([row.parts for row in start], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        for batch in batches:
            number, distance = search.nearest(_matrix(batch.column("parts"), dimension))
            columns = [batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = vectors.select("vec_id", "parts").mapInArrow(assign, "vec_id long, cluster int, distance long")
    assigned = written_once(assigned, "assigned-vectors")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(total.alias("total")).collect()}
    fitting = lambda n: n if n < 1 << 63 else None
    inertia = fitting(sum(sums.values()))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(cluster, fitting(n), inertia, digests[cluster]) for cluster, n in sums.items()]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(*[column.split()[0] for column in schema.split(", ")])


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    clusters, dimension = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        sums, counts = np.zeros((clusters, dimension), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch.column("parts"), dimension)
            number, _ = search.nearest(matrix)
            members = number == np.arange(clusters)[:, None]
            # Sums over one batch stay below 2 ** 53, where doubles are exact.
            sums += (members.astype(np.float64) @ matrix.astype(np.float64)).astype(np.int64)
            counts += np.bincount(number, minlength=clusters)
        held = np.flatnonzero(counts)
        columns = [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums"])

    parts = vectors.select("parts").mapInArrow(add_up, "cluster int, count long, sums array<long>")
    by_component = parts.select("cluster", "count", F.posexplode("sums").alias("component", "sum"))
    wide = lambda column: F.sum(F.col(column).cast("decimal(38,0)")).alias(column)
    moved = centroids.copy()
    for row in by_component.groupBy("cluster", "component").agg(wide("count"), wide("sum")).collect():
        moved[row.cluster, row.component] = int(row["sum"]) // int(row["count"])
    return moved
