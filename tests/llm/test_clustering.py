"""Clusters against plain k-means in Python, with vectors on borders between clusters."""

from __future__ import annotations

import hashlib
import random

import pytest

from funnelmart.llm import clustering


def plainly(points: dict[int, list[int]], clusters: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    centers = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def assign() -> dict[int, tuple[int, int]]:
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centers)) for i, p in points.items()}

    for _ in range(rounds):
        near = assign()
        for k in range(len(centers)):
            inside = [points[i] for i, (_, c) in near.items() if c == k]
            if inside:
                centers[k] = [sum(x) // len(inside) for x in zip(*inside, strict=True)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centers


@pytest.mark.parametrize("coarse", [1, 256])
def test_clusters_are_exact(spark, coarse, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 50)
    rng = random.Random(coarse)
    # Coarse steps put many vectors at the same distance from two centroids.
    vectors = {k: [rng.randrange(-1024, 1024) // coarse * coarse / 1024 for _ in range(4)] for k in range(700)}
    odd = [(9001, None), (9002, [0.5] * 3), (9003, [0.5, None, 0.5, 0.5]), (9004, [float("nan")] * 4), (9005, [float("inf")] * 4), (9006, [1e30] * 4)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int, distance int")
    expected, centers = plainly({i: [int(x * 1024) for x in v] for i, v in vectors.items()}, 8, 10)
    found, got = clustering.cluster_vectors(table, dims=4)
    assert got == centers
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(k, [0.25, -0.1]) for k in (1, 1, 2, None)], "vec_id long, embedding array<float>")
    found, centers = clustering.cluster_vectors(table, dims=2)
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0)] * 4 and centers == [[256, -103]] * 4
    found, centers = clustering.cluster_vectors(table.where("false"), dims=2)
    assert found.count() == 0 and centers == []


def test_only_vectors_with_a_used_up_gap_are_compared_again():
    import numpy as np
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-50, 50, (500, 3)), rng.integers(950, 1050, (500, 3))])
    centers = np.array([[0, 0, 0], [1000, 1000, 1000]])
    heaps, _ = clustering.reassign(points, None, centers, np.zeros(2))
    before = [list(h) for h in heaps]
    again, change = clustering.reassign(points, heaps, centers + 1, np.full(2, 4.0))
    assert [sorted(h) for h in again] == [sorted(h) for h in before] and not change.any()
