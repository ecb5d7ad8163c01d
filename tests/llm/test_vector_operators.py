"""Clustering and whitening of vectors against plain numpy versions, with odd rows."""

import hashlib
import math

import numpy as np
import pytest

from lumenlake.llm.centroids import cluster_vectors, squared_distances
from lumenlake.llm.whitening import LARGEST, SCALE, SHIFT, whiten

VECTORS = "vec_id bigint, embedding array<double>, cluster string, id int"


def plain_clusters(rows, clusters, rounds, seed):
    """Lloyd's algorithm in whole numbers, measuring every distance in every round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    centers = [v for _, v in first]
    for turn in range(rounds + 1):
        distances = [[sum((x - c) ** 2 for x, c in zip(v, center)) for center in centers] for _, v in kept]
        nearest = [d.index(min(d)) for d in distances]
        if turn < rounds:
            for c in set(nearest):
                own = [v for (_, v), n in zip(kept, nearest) if n == c]
                centers[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, n, d[n], centers[n]) for (i, _), n, d in zip(kept, nearest, distances))


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_plain_rounds(spark, clusters):
    numbers = np.random.default_rng(3)
    centers = numbers.normal(size=(6, 4))
    # Coarse values give many ties; every tenth vector is repeated.
    rows = [(i, (np.round(8 * (centers[i % 6] + numbers.normal(size=4))) / 8).tolist()) for i in range(300)]
    rows += rows[::10]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan, 0.0, 0.0, 0.0]), (903, [math.inf] * 4), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + odd], VECTORS).repartition(5)
    found = cluster_vectors(table, clusters, rounds=5, dimensions=4, seed=2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(rows, clusters, 5, 2)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for cluster in {r.cluster for r in found}:
        own = [r for r in found if r.cluster == cluster]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}


def test_clusters_of_an_empty_table_and_of_huge_components(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS), 3, 2, 4).collect() == []
    rows = [(1, [1e300, -1e300], "", 1), (2, [1e300, -1e300], "", 1), (None, [0.5, 0.25], "", 1)]
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS), 2, 2, 2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (2, 0)]


def test_distances_are_exact_for_small_and_large_numbers():
    for size in (100, 2**28):
        vectors = np.random.default_rng(1).integers(-size, size, (20, 3))
        exact = [[sum((int(x) - int(c)) ** 2 for x, c in zip(v, center)) for center in vectors[:4]] for v in vectors]
        assert squared_distances(vectors, vectors[:4]).tolist() == exact


def test_whitened_vectors_equal_an_eigenvalue_solution(spark):
    numbers = np.random.default_rng(5)
    mixed = numbers.normal(size=(400, 6)) @ numbers.normal(size=(6, 6))
    mixed[:, 4] = 2 * mixed[:, 1]  # almost dependent after rounding
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)]
    odd = [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [-math.inf] * 6)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + odd], VECTORS).repartition(3)
    found = whiten(table, 5).collect()
    assert len(found) == 400 * 5

    x = np.floor(SCALE * mixed).astype(np.int64) + SHIFT
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.zeros((400, 5))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-6)
    assert np.allclose([r.explained for r in sorted(found)[:5]], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9
    total = x.sum(0)
    deviations = {i: int(((400 * row - total) ** 2).sum()) for i, row in enumerate(x)}
    assert all(r.deviation == deviations[r.vec_id] and r.n == 400 for r in found)


def test_whitening_of_constant_short_huge_and_missing_vectors(spark):
    assert whiten(spark.createDataFrame([], VECTORS), 3).collect() == []
    assert whiten(spark.createDataFrame([(1, [], "", 0)], VECTORS), 3).collect() == []
    one = whiten(spark.createDataFrame([(1, [0.5, 0.5], "", 0)], VECTORS), 3).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    # The second dimension never varies, and the last vector is filled up with a zero.
    rows = [(1, [1.0, 0.0], "", 0), (2, [3.0, 0.0], "", 0), (None, [5.0], "", 0)]
    found = whiten(spark.createDataFrame(rows, VECTORS), 8).orderBy("component", "deviation").collect()
    assert [round(abs(r.whitened), 9) for r in found] == [0, *[round(1.5**0.5, 9)] * 2, 0, 0, 0]
    huge = whiten(spark.createDataFrame([(1, [1e300], "", 0), (2, [-1e300], "", 0)], VECTORS), 1).collect()
    assert [r.deviation for r in huge] == [(2 * LARGEST) ** 2] * 2 and {round(abs(r.whitened), 9) for r in huge} == {1}
