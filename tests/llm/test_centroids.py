from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from strata.llm.centroids import Pivots, embedding_clusters, nearest


def plain_clusters(rows, k=8, rounds=10):
    """The same clusters with plain integers; ``rows`` are (id, components)."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in starts[:k]]
    measure = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        own = [measure(v)[1] for _, v in kept]
        groups = [[v for (_, v), o in zip(kept, own) if o == j] for j in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *measure(v)) for i, v in kept]
    inertia = [sum(d for _, d, j in found if j == c) for c in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, j, d, inertia[j], sum(inertia), digests[j]) for i, d, j in found), key=str)


def test_equals_plain_integers(spark, tmp_path):
    draw = random.Random(4)
    middles = [[draw.gauss(0, 0.3) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(middles)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 440)] + [rows[3], (None, rows[7][1])]
    rows += [(900, None), (901, []), (902, [0.5] * 63), (903, [None] + [0.5] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64), (906, [0.0] * 64), (907, [1000.0] * 64)]
    for name, some in {"all": rows, "few": rows[:5], "one": rows[:1] * 9, "none": []}.items():
        table = spark.createDataFrame([(i, v, i, 0) for i, v in some], "vec_id long, embedding array<float>, cluster long, vector int").repartition(4)
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = embedding_clusters(spark, f"{tmp_path}/{name}")
        assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(some), name


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(1)
    x = draw.integers(-600, 600, (2000, 64)) * draw.choice([0, 1, 1, 300], (2000, 1))
    pivots, centres = Pivots(x[:8]), np.concatenate([x[4:10], x[20:24] // 2])
    known = pivots.measure(x)
    exact = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (pivots.bounds(known, centres) ** 2 <= exact).all()
    cluster, distance = nearest(x, known, centres, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
