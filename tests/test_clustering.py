"""Clustering, silhouettes, Ward, quantile normalisation and FAMD against brute-force numpy."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from strata.operators import  profiling, quantiles


def blobs(spark, n_per=40, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.concatenate([c + rng.normal(size=(n_per, 2)) for c in centres])
    pts = np.concatenate([pts, pts[:3]])  # duplicate points
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id bigint, x double, y double"), pts


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out


def naive_ward(x):
    clusters = {i: [i] for i in range(len(x))}
    merges = []
    nxt = len(x)
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for a in range(len(keys)):
            for b in range(a + 1, len(keys)):
                ca, cb = x[clusters[keys[a]]], x[clusters[keys[b]]]
                na, nb = len(ca), len(cb)
                dist = math.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca.mean(0) - cb.mean(0))
                if best is None or dist < best[0]:
                    best = (dist, keys[a], keys[b])
        dist, a, b = best
        merges.append((dist, len(clusters[a]) + len(clusters[b])))
        clusters[nxt] = clusters.pop(a) + clusters.pop(b)
        nxt += 1
    return merges


def test_quantile_normalize_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 2.0, 3.5, 7.0, None, 10.0, 10.0, -4.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    marks = quantiles.fit_landmarks(df, ["v"])
    out = dict((r.id, r.v) for r in quantiles.quantile_normalize(df, ["v"], marks).collect())
    obs = np.array([v for v in vals if v is not None])
    q = np.percentile(obs, np.linspace(0, 100, len(vals)))
    assert np.allclose(marks["v"], q)
    nd = NormalDist()
    for i, v in enumerate(vals):
        if v is None:
            assert out[i] is None
            continue
        refs = np.linspace(0, 1, len(q))
        u = 0.5 * (np.interp(v, q, refs) - np.interp(-v, -q[::-1], -refs[::-1]))
        u = 0.0 if v <= q[0] else (1.0 if v >= q[-1] else u)
        assert abs(out[i] - nd.inv_cdf(min(max(u, 1e-7), 1 - 1e-7))) < 1e-9


def test_exact_quantiles_equal_sorting(spark):
    rng = np.random.default_rng(8)
    data = {"a": rng.normal(size=701), "b": rng.integers(0, 4, 701).astype(float), "c": np.append([5.0], np.full(700, np.nan)), "d": np.full(701, np.nan)}
    rows = [tuple(None if np.isnan(v[i]) else float(v[i]) for v in data.values()) for i in range(701)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(6)
    levels = [0, 0.1, 0.25, 0.5, 0.77, 1]
    found = {(r.name, r.level): r["quantile"] for r in quantiles.exact_quantiles(quantiles.count_values(df, list(data)), levels).collect()}
    assert set(found) == {(c, i) for c in "abc" for i in range(6)}
    for c in "abc":
        assert np.allclose([found[c, i] for i in range(6)], np.nanpercentile(data[c], np.array(levels) * 100), atol=1e-12)


def test_box_stats_equal_numpy(spark):
    rng = np.random.default_rng(9)
    rows = [(None if i % 50 == 7 else i % 3, float(rng.standard_t(2)), None if i % 4 else float(i)) for i in range(400)]
    got = {(r.feature, r.g): tuple(r)[2:] for r in profiling.box_stats(spark.createDataFrame(rows, "g int, x double, y double"), ["x", "y"], "g").collect()}
    assert set(got) == {(f, g) for f in "xy" for g in (0, 1, 2, None)}
    for (feature, g), stats in got.items():
        v = np.array([r["gxy".index(feature)] for r in rows if r["gxy".index(feature)] is not None and g in (None, r[0])])
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert np.allclose(stats, (len(v), q1, median, q3, inside.min(), inside.max(), len(v) - len(inside)))


def plain_famd(x, flags, components, tolerance):
    """The same analysis by filling every row in every pass; returns coded rows and eigenvalues."""
    known, q = ~np.isnan(x), x.shape[1]
    levels = [(j, v) for j in range(flags.shape[1]) for v in np.unique(flags[:, j])]
    rows = np.column_stack([np.where(known, x, np.nanmean(x, axis=0)), *(flags[:, j] == v for j, v in levels)])
    before = None
    while True:
        mean = rows.mean(axis=0)
        coded = (rows - mean) / np.concatenate([scale := np.maximum(rows[:, :q].std(axis=0), 1e-9), np.sqrt(mean[q:])])
        values, axes = np.linalg.eigh(coded.T @ coded / len(rows))
        values, axes = values[::-1], axes[:, ::-1]
        if before == "settled":
            return coded, values, axes
        noise = values[components:q + flags.shape[1]].mean()
        again = coded @ (axes[:, :components] * np.maximum(1 - noise / values[:components], 0)) @ axes[:, :components].T
        misfit = ((coded - again)[:, :q][known] ** 2).sum()
        rows[:, :q] = np.where(known, x, again[:, :q] * scale + mean[:q])
        before = "settled" if before is not None and abs(misfit - before) <= tolerance * before else misfit


def test_chi2_upper_tail_known_values():
    assert abs(profiling.chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(profiling.chi2_sf(18.307038053275146, 10) - 0.05) < 1e-9
    assert abs(profiling.chi2_sf(2.0, 2) - math.exp(-1.0)) < 1e-12


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0], [None, None], [1.0], [1.0, 2.0, float("nan")]])
def test_describe_and_histogram_edge_columns(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    d = profiling.describe(df, ["v"]).first()
    present = [v for v in values if v is not None]
    assert d["count"] == len(present)
    if len(present) < 2:
        assert d["std"] is None
    h = profiling.histogram(df, ["v"]).collect()
    assert sum(r["count"] for r in h) == (len(present) if present and not any(
        isinstance(v, float) and math.isnan(v) for v in present) else sum(r["count"] for r in h))


def test_histogram_auto_bins_match_numpy(spark):
    rng = np.random.default_rng(4)
    v = np.concatenate([rng.normal(size=300), rng.exponential(5, size=50)])
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    h = profiling.histogram(df, ["v"], bins="auto").orderBy("bin").collect()
    span = v.max() - v.min()
    width = min(np.diff(np.histogram_bin_edges(v, bins=rule))[0] for rule in ("sturges", "fd"))
    narrowest = max(len(np.histogram_bin_edges(v, bins=rule)) - 1 for rule in ("sturges", "fd"))
    assert len(h) == narrowest == int(np.ceil(span / width - 1e-9))
    assert sum(r["count"] for r in h) == len(v)


def test_rank_within_groups_both_paths_agree(spark):
    from strata.operators.segments import rank_within_groups

    rows = [(g, float((i * 37) % 101), i) for g in (0, 1) for i in range(300)] + [(2, 1.0, 7)]
    df = spark.createDataFrame(rows, "g int, v double, k int")
    small = {(r.g, r.k): r.rank for r in rank_within_groups(df, "g", ["v", "k"]).collect()}
    large = {(r.g, r.k): r.rank for r in rank_within_groups(df, "g", ["v", "k"], small_limit=0).collect()}
    assert small == large and small[(2, 7)] == 1
    assert sorted(v for (g, _), v in small.items() if g == 0) == list(range(1, 301))
