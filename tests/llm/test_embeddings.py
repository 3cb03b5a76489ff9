from __future__ import annotations

import numpy as np

from strata.llm.embeddings import compare_tiles, link_embeddings, linked


def brute(vectors):
    good = [i for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([np.array(vectors[i], float) / np.linalg.norm(vectors[i]) for i in good])
    near = x @ x.T >= 0.95
    links, component = [0] * len(vectors), list(range(len(vectors)))
    for a, i in enumerate(good):
        links[i] = int(near[a].sum()) - 1
    for _ in good:
        for a, i in enumerate(good):
            component[i] = min(component[good[b]] for b in np.flatnonzero(near[a]))
    return links, component


def test_agrees_with_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.embeddings.TILE", 50)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 16))
    rows = [(centres[draw.integers(12)] + draw.normal(size=16) * draw.choice([0.05, 0.2, 0.5])).tolist() for _ in range(300)]
    rows += [rows[0]] * 20 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [], [1e-300] * 16, [1.0] * 16]
    table = spark.createDataFrame([(i, v, i, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label long, component_id int").repartition(3)
    links, component = brute([None if v == [] else v if v != [1e-300] * 16 else [1.0] * 16 for v in rows])
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table).collect()} == {i: (links[i], component[i]) for i in range(len(rows))}
    assert link_embeddings(table.limit(0)).count() == 0 and link_embeddings(table.where("vec_id = 320")).first().n_links == 0


def test_early_stopping_loses_nothing():
    draw = np.random.default_rng(1)
    a = draw.normal(size=(200, 20)) * np.linspace(3, 0.1, 20)
    a /= np.linalg.norm(a, axis=1)[:, None]
    assert set(zip(*map(np.ndarray.tolist, linked(a, a, 0.8)), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(a @ a.T >= 0.8)), strict=True))


def test_vectors_are_not_copied_into_a_shuffle(spark, monkeypatch):
    """The comparison joins stored tiles without an exchange, so disk grows as the vectors do."""
    monkeypatch.setattr("strata.llm.embeddings.TILE", 20)
    draw = np.random.default_rng(3).normal(size=(200, 8))
    rows = [(i, 1, (v / np.linalg.norm(v)).tobytes()) for i, v in enumerate(draw)]
    plan = compare_tiles(spark.createDataFrame(rows, "id long, size long, unit binary"), 0.95)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
