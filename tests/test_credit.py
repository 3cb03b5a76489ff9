"""Credit profiling and preparation against SQL stating the expected result; components and k-means by their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from compare import assert_same, duckdb_rows
from datafolder import data_root
from strata.plans import credit

CASES = [
    ("credit_table_profile", credit.credit_table_profile, credit.CREDIT_TABLE_PROFILE_SQL),
    ("credit_describe", credit.credit_describe, credit.CREDIT_DESCRIBE_SQL),
    ("credit_skew_kurtosis", credit.credit_skew_kurtosis, credit.CREDIT_SKEW_KURTOSIS_SQL),
    ("credit_value_counts", credit.credit_value_counts, credit.CREDIT_VALUE_COUNTS_SQL),
    ("credit_cardinality", credit.credit_cardinality, credit.CREDIT_CARDINALITY_SQL),
    ("credit_histogram", credit.credit_histogram, credit.CREDIT_HISTOGRAM_SQL),
    ("credit_correlation", credit.credit_correlation, credit.CREDIT_CORRELATION_SQL),
    ("credit_pair_density", credit.credit_pair_density, credit.CREDIT_PAIR_DENSITY_SQL),
    ("credit_prepare_features", credit.credit_prepare_features, credit.CREDIT_PREPARE_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, fn, sql):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), sql, d)


def test_describe_approx_ranks(spark, sf_dir):
    got = {r.column_name: r for r in credit.credit_describe_approx(spark, sf_dir).collect()}
    for c in credit.NUMERIC:
        _, vals = duckdb_rows(f"SELECT {c}::DOUBLE FROM credit_applicants WHERE {c} IS NOT NULL ORDER BY 1", sf_dir)
        v = np.array([x[0] for x in vals])
        n = len(v)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            est = getattr(got[c], name)
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            target = q * (n - 1)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_kernel_density_matches_numpy(spark, sf_dir):
    got = {(r.column_name, r.point): (r.x, r.density) for r in credit.credit_kernel_density(spark, sf_dir).collect()}
    _, vals = duckdb_rows("SELECT Credit_amount::DOUBLE FROM credit_applicants WHERE Credit_amount IS NOT NULL", sf_dir)
    v = np.array([x[0] for x in vals])
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    for i in (0, 57, 199):
        x, d = got[("Credit_amount", i)]
        assert abs(x - grid[i]) < 1e-6 * max(1, abs(grid[i]))
        assert abs(d - dens[i]) < 1e-9 + 1e-6 * dens[i]


def test_pca_laws_and_variance(spark, sf_dir):
    pcs = credit.credit_pca(spark, sf_dir).toPandas()
    assert abs(pcs.dim1.mean()) < 1e-9 and abs(pcs.dim2.mean()) < 1e-9
    assert abs(np.corrcoef(pcs.dim1, pcs.dim2)[0, 1]) < 1e-6
    assert pcs.dim1.var() >= pcs.dim2.var()
    ev = credit.credit_explained_variance(spark, sf_dir).orderBy("component").toPandas()
    assert len(ev) == 9 and abs(ev.cumulative_percent.iloc[-1] - 100) < 1e-9
    assert abs(ev.eigenvalue.iloc[0] - pcs.dim1.var(ddof=0)) < 1e-6


def test_kmeans_sweep_and_best(spark, sf_dir):
    sweep = credit.credit_kmeans_sweep(spark, sf_dir, restarts=4).toPandas()
    assert len(sweep) == 8 * 4
    assert (sweep.inertia > 0).all() and sweep.silhouette.between(-1, 1).all()
    mins = sweep.groupby("k").inertia.min().sort_index().to_numpy()
    assert all(mins[i + 1] <= mins[i] * 1.05 for i in range(len(mins) - 1))
    best = credit.credit_kmeans_best(spark, sf_dir, restarts=20, batches=4).toPandas()
    assert sorted(best.cluster.unique()) == [0, 1, 2]
    pcs = credit.credit_pca(spark, sf_dir).toPandas().merge(best, on="applicant_id")
    inertia = sum(((g[["dim1", "dim2"]] - g[["dim1", "dim2"]].mean()) ** 2).to_numpy().sum()
                  for _, g in pcs.groupby("cluster"))
    assert inertia <= sweep[sweep.k == 3].inertia.min() * 1.01
    centre_x = pcs.groupby("cluster").dim1.mean().to_numpy()
    assert (np.diff(centre_x) > 0).all()
