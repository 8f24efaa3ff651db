"""Cluster vectors around centroids, in whole numbers, so results are the same on any cluster.

Every vector keeps its distances to a few fixed pivots. By Ptolemy's inequality,
the products of opposite distances among a vector x, a centroid c and two pivots
p, q give a least distance: d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).
A centroid that is farther by this bound than the best one so far needs no look
at the vector. Bounds are rounded down by more than floating-point numbers can be
off; all that survive are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.lineage import stored

#: More than the relative error of a bound.
SLACK = 1e-12


def whole_numbers(vector: str, dims: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that cannot be clustered.

    That is one of another length, with a component that is null, not finite, or so
    large that squared distances would not fit 64 bits.
    """
    largest = isqrt(2**62 // dims) // 2 / scale
    fits = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < largest))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((vectors.astype(np.int64) - centre) ** 2).sum(axis=1)


class PivotBounds:
    """Least distances from vectors to centroids, from both sides' distances to pivots."""

    def __init__(self, pivots: np.ndarray, centres: np.ndarray) -> None:
        apart = np.sqrt([squared_distances(pivots, p) for p in pivots]).reshape(len(pivots), len(pivots))
        #: Each pivot and the one farthest from it; equal pivots bound nothing.
        self.pairs = sorted({(min(a, b), max(a, b)) for a, b in enumerate(apart.argmax(axis=1)) if apart[a, b]})
        self.apart = apart
        self.to_centres = np.sqrt([squared_distances(pivots, c) for c in centres]).reshape(len(centres), len(pivots))

    def least_squares(self, to_pivots: np.ndarray) -> np.ndarray:
        """A row per vector, a column per centroid: no squared distance is less."""
        near, least = np.sqrt(to_pivots), np.zeros((len(to_pivots), len(self.to_centres)))
        for p, q in self.pairs:
            one, other = np.outer(near[:, p], self.to_centres[:, q]), np.outer(near[:, q], self.to_centres[:, p])
            np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / self.apart[p, q], out=least)
        return least**2 * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, bounds: PivotBounds) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equals, the first) and its squared distance."""
    least = bounds.least_squares(to_pivots)
    best = least.argmin(axis=1)
    distance = ((vectors.astype(np.int64) - centres[best]) ** 2).sum(axis=1)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero((least[:, number] <= distance) & (best != number))
        found = squared_distances(vectors[rows], centre)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    bounds = PivotBounds(pivots, centres)
    for batch in batches:
        vectors = _matrix(batch.column("vector"), centres.shape[1])
        yield batch, vectors, *nearest(vectors, _matrix(batch.column("to_pivots"), len(pivots)), centres, bounds)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _with_pivot_distances(pivots: np.ndarray) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            to_pivots = np.stack([squared_distances(vectors, p) for p in pivots], axis=1)
            yield pa.record_batch([*batch.columns, _lists(to_pivots)], names=[*batch.schema.names, "to_pivots"])

    return measure


def _moved(rows: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the means, rounded down, of the vectors nearest to each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centres.shape, dtype=np.int64), np.zeros(len(centres), dtype=np.int64)
        for _, vectors, best, _ in _assigned(batches, centres, pivots):
            for number in np.unique(best):
                sums[number] += vectors[best == number].sum(axis=0, dtype=np.int64)
            counts += np.bincount(best, minlength=len(centres))
        yield pa.record_batch([pa.array(range(len(centres)), pa.int32()), _lists(np.column_stack([sums, counts]))], names=["cluster", "sums"])

    parts = rows.mapInArrow(add_up, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    totals = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    sums = {(r.cluster, r["at"]): int(r.total) for r in totals}
    moved, dims = centres.copy(), centres.shape[1]
    for number in range(len(centres)):
        if count := sums.get((number, dims), 0):
            moved[number] = [sums[number, at] // count for at in range(dims)]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dims: int,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of some centroids, after ``rounds`` of moving these.

    Vectors are taken times ``scale`` and rounded down; those that ``whole_numbers``
    turns down are left out. The first centroids are the vectors whose ids have the
    smallest hashes, so there are fewer than ``clusters`` if the table has fewer rows.
    A centroid to which no vector is nearest stays where it is.

    Returns the vectors (id, ``cluster``, squared ``distance``) and the centroids
    (``cluster``, ``centroid``, ``inertia``: the sum of its distances, null if it does
    not fit 64 bits). Rows that repeat an id count each; an empty table gives two empty
    ones. Only centroids, their sums and their number of rows reach the driver.
    """
    numbers = vectors.select(F.col(id_col).alias("id"), whole_numbers(vector_col, dims, scale).alias("vector")).filter("vector IS NOT NULL")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = [r.vector for r in numbers.orderBy(drawn, "vector").limit(clusters).collect()]
    pivots = centres = np.array(first, dtype=np.int64).reshape(-1, dims)
    id_type = numbers.schema["id"].dataType.simpleString()
    if not first:
        nothing = numbers.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
        sums = nothing.select("cluster", F.array().cast("array<long>").alias("centroid"), F.col("distance").alias("inertia"))
        return nothing.withColumnRenamed("id", id_col), sums
    measured = numbers.mapInArrow(_with_pivot_distances(pivots), f"id {id_type}, vector array<int>, to_pivots array<long>")
    rows = stored(measured, "pivot-distances")
    for _ in range(rounds):
        centres = _moved(rows, centres, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in _assigned(batches, centres, pivots):
            columns = [batch.column("id"), pa.array(best, pa.int32()), pa.array(distance)]
            yield pa.record_batch(columns, names=["id", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = F.coalesce(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(0)).try_cast("long")
    listed = vectors.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centroid array<long>")
    sums = listed.join(assigned.groupBy("cluster").agg(inertia.alias("inertia")), "cluster", "left").fillna(0, ["inertia"])
    return assigned.withColumnRenamed("id", id_col), sums
