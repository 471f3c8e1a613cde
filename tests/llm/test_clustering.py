"""Clusters equal those of plain rounds over all distances, and the bounds spare most of these."""

import hashlib
import math
import random

import numpy as np

from tidemark.llm import clustering
from tidemark.llm.clustering import cluster_vectors, nearest


def plain_clusters(rows, clusters, rounds, width):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        near = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(vectors, near) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    near = assigned()
    total = sum(d for d, _ in near)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, sum(e for e, m in near if m == n), total, digest[n]) for (i, _), (d, n) in zip(vectors, near)), key=str)


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(n, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for n in range(400)]
    rows += [(n, [0.5, 0.25, -0.5, 0.0]) for n in range(400, 460)]  # copies, also among the first centroids
    rows += [(500, None), (501, []), (502, [1.0] * 3), (503, [1.0, None, 1.0, 1.0]), (504, [1.0, math.nan, 1.0, 1.0]), (505, [math.inf] * 4), rows[3]]
    data = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(data, clusters=6, rounds=5, dimensions=4)
    assert sorted(map(tuple, got.collect()), key=str) == plain_clusters(rows, 6, 5, 4)
    few = data.where("vec_id in (1, 2)")
    assert sorted(map(tuple, cluster_vectors(few, dimensions=4).collect()), key=str) == plain_clusters(rows[1:3], 8, 10, 4)
    assert cluster_vectors(data.limit(0), dimensions=4).count() == 0


def test_bounds_spare_distances_and_lose_nothing(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (8, 16))
    vectors = (centres[rng.integers(0, 8, 3000)] + rng.integers(-60, 60, (3000, 16))).astype(np.int32)
    measured, exact = [], clustering._squares
    monkeypatch.setattr(clustering, "_squares", lambda a, b: measured.append(len(a)) or exact(a, b))
    history, state = centres[None] + 40, None
    for _ in range(8):
        state = nearest(vectors, history, state)
        full = np.stack([exact(vectors, c) for c in history[-1]], axis=1)
        assert (state[0] == full.argmin(axis=1)).all()
        moved = [vectors[state[0] == n].sum(axis=0) // max(1, (state[0] == n).sum()) for n in range(8)]
        history = np.append(history, np.array(moved)[None], axis=0)
    assert sum(measured) < 8 * 3000 * 8 / 4
