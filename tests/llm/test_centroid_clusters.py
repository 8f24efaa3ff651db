"""Clusters against plain rounds of assigning and moving in whole numbers."""

import tempfile
from hashlib import sha256

import numpy as np

from storepulse.llm import queries
from storepulse.llm.centroid_clusters import PivotBounds, squared_distances


def plain_clusters(ids, vectors, clusters, rounds):
    whole = np.floor(vectors.astype(np.float64) * 64).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = whole[first]
    for left in reversed(range(rounds + 1)):
        distances = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        for number in set(best.tolist()) if left else ():
            centres[number] = whole[best == number].sum(axis=0) // (best == number).sum()
    return best, distances.min(axis=1), centres


def test_clusters_equal_plain_rounds(spark):
    drawn = np.random.default_rng(3)
    vectors = np.repeat(drawn.standard_normal((40, 64)), 10, axis=0) + 0.3 * drawn.standard_normal((400, 64))
    vectors = np.concatenate([vectors, vectors[:30]]).astype(np.float32)
    bad = [None, [], [0.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63, [1e30] * 64]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(bad)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3)
    table.write.parquet(f"{folder}/embeddings.parquet")
    best, distances, centres = plain_clusters(range(len(vectors)), vectors, 16, 3)
    found = {r.vec_id: r for r in queries.embedding_clusters(spark, folder).collect()}
    assert sorted(found) == list(range(len(vectors)))
    hashes = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    for i, row in found.items():
        inertia = distances[best == best[i]].sum()
        assert tuple(row)[1:] == (best[i], distances[i], inertia, distances.sum(), hashes[best[i]])


def test_bounds_never_exceed_distances():
    drawn = np.random.default_rng(4)
    for spread in (1, 1000, 2**26):
        vectors, pivots, centres = (drawn.integers(-spread, spread, (n, 8)) for n in (500, 6, 9))
        vectors[:6], centres[0] = pivots, pivots[0]
        to_pivots, real = (np.stack([squared_distances(vectors, p) for p in side], axis=1) for side in (pivots, centres))
        least = PivotBounds(pivots, centres).least_squares(to_pivots)
        assert (least <= real).all() and least.max() > 0
