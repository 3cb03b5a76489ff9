"""Credit-applicant jobs: profiling, feature preparation, principal components and k-means.

The applicant table is profiled column by column, prepared (fill, log, label-encode,
standard-scale), projected onto two principal components and clustered with many
seeded k-means restarts. Only fitted state (vocabularies, means, eigenvectors,
centres) reaches the driver; rows stay on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import clustering, encoding, factors, profiling
from strata.session import read_table, store_root
from strata.sources import tables

NUMERIC = ["Age", "Job", "Credit_amount", "Duration"]
CATEGORICAL = ["Sex", "Housing", "Saving_accounts", "Checking_account", "Purpose"]
LOGGED = ["Age", "Credit_amount", "Duration"]
ACCOUNTS = ["Saving_accounts", "Checking_account"]
ID = "applicant_id"


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_applicants")


def credit_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(applicants(spark, data_dir))


def credit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(applicants(spark, data_dir), NUMERIC, exact=True)


def credit_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(applicants(spark, data_dir), NUMERIC, exact=False, accuracy=10000)


def credit_skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.skew_kurtosis(applicants(spark, data_dir), NUMERIC)


def credit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(applicants(spark, data_dir), CATEGORICAL)


def credit_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality(applicants(spark, data_dir))


def credit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(applicants(spark, data_dir), NUMERIC, bins=10)


def credit_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.kernel_density(applicants(spark, data_dir), NUMERIC, points=200)


def credit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(applicants(spark, data_dir), NUMERIC)


def credit_pair_density(spark: SparkSession, data_dir: str, x: str = "Credit_amount", y: str = "Duration") -> DataFrame:
    return profiling.pair_density(applicants(spark, data_dir), x, y, bins=10)


def prepare_features(df: DataFrame) -> DataFrame:
    """Fill missing accounts with 'none', log the skewed amounts, label-encode and standard-scale."""
    filled = df.na.fill("none", subset=ACCOUNTS)
    logged = filled.select(*[F.when(F.col(c) > 0, F.log(F.col(c).cast("double"))).alias(c) if c in LOGGED else F.col(c)
                             for c in filled.columns])
    encoded = encoding.label_encode(logged, CATEGORICAL)
    features = [c for c in df.columns if c != ID]
    scaled = encoding.standard_scale(encoded, features)
    return scaled.select(ID, *[F.col(c).cast("double").alias(c) for c in features])


def credit_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features, stored as table ``credit.scaled_features`` and read back."""
    scaled = prepare_features(applicants(spark, data_dir))
    tables.create_database(spark, "credit")
    tables.save_table(spark, scaled, "credit.scaled_features", f"{store_root(spark)}/credit/scaled_features")
    return spark.table("credit.scaled_features")


def _pca(spark: SparkSession, data_dir: str) -> tuple[DataFrame, factors.PCAModel, list[str]]:
    scaled = prepare_features(applicants(spark, data_dir))
    cols = [c for c in scaled.columns if c != ID]
    return scaled, factors.fit_pca(scaled, cols), cols


def credit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, model, _ = _pca(spark, data_dir)
    return model.project(scaled, [ID], 2, ["dim1", "dim2"])


def credit_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, _ = _pca(spark, data_dir)
    return model.explained_variance(spark)


def trial_seed(k: int, trial: int) -> int:
    return k * 1_000_003 + trial


def kmeans_sweep(points: DataFrame, d: int, ks: range, restarts: int) -> DataFrame:
    """Inertia and silhouette of every (k, trial) fitted jointly; one row per (k, trial)."""
    grid = [(k, trial_seed(k, t)) for k in ks for t in range(restarts)]
    labels = [(k, t) for k in ks for t in range(restarts)]
    fitted = clustering.fit_kmeans_trials(points, d, grid)
    sil = clustering.trial_silhouettes(points, d, fitted)
    rows = [(labels[f.trial][0], labels[f.trial][1], f.inertia, sil[f.trial]) for f in fitted]
    return points.sparkSession.createDataFrame(rows, "k int, trial int, inertia double, silhouette double")


def _components(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.prepare_points(credit_pca(spark, data_dir), ID, ["dim1", "dim2"])


def credit_kmeans_sweep(spark: SparkSession, data_dir: str, restarts: int = 100) -> DataFrame:
    return kmeans_sweep(_components(spark, data_dir), 2, range(2, 10), restarts)


def elbow_curve(sweep: DataFrame) -> DataFrame:
    """Mean and sample spread of inertia and silhouette per k."""
    return sweep.groupBy("k").agg(
        F.count(F.lit(1)).cast("bigint").alias("trials"), F.avg("inertia").alias("inertia_mean"),
        F.stddev_samp("inertia").alias("inertia_std"), F.avg("silhouette").alias("silhouette_mean"),
        F.stddev_samp("silhouette").alias("silhouette_std"))


def credit_elbow_curve(spark: SparkSession, data_dir: str, restarts: int = 100) -> DataFrame:
    return elbow_curve(credit_kmeans_sweep(spark, data_dir, restarts))


def best_of_restarts(points: DataFrame, d: int, k: int, restarts: int, batches: int) -> np.ndarray:
    """Lowest-inertia model within each batch of restarts, then the highest silhouette across batches."""
    grid = [(k, trial_seed(k, t)) for t in range(restarts)]
    fitted = clustering.fit_kmeans_trials(points, d, grid)
    per_batch: dict[int, clustering.KMeansTrial] = {}
    for f in fitted:
        b = f.trial % batches
        if b not in per_batch or f.inertia < per_batch[b].inertia:
            per_batch[b] = f
    finalists = list(per_batch.values())
    sil = clustering.trial_silhouettes(points, d, finalists)
    best = max(finalists, key=lambda f: (sil[f.trial], -f.inertia))
    return best.centres


def credit_kmeans_best(spark: SparkSession, data_dir: str, restarts: int = 5_000, batches: int = 10) -> DataFrame:
    points = _components(spark, data_dir)
    centres = best_of_restarts(points, 2, 3, restarts, batches)
    return clustering.assign_clusters(points, 2, centres).select(F.col("_id").alias(ID), "cluster")


def segment_means(df: DataFrame, cluster: str, columns: list[str], decimals: int = 1) -> DataFrame:
    """Members and mean of each column per cluster, rounded half to even."""
    return df.groupBy(cluster).agg(F.count(F.lit(1)).cast("bigint").alias("members"),
                                   *[F.bround(F.avg(F.col(c).cast("double")), decimals).alias(c) for c in columns])


def cluster_centres(df: DataFrame, cluster: str, columns: list[str]) -> DataFrame:
    """Size, centre and inertia (summed squared distance to the centre) of each labelled cluster.

    Inertia is ``sum ||x||^2 - n ||c||^2`` per cluster, so one aggregation pass suffices.
    """
    sq = sum((F.col(c).cast("double") * F.col(c).cast("double") for c in columns), F.lit(0.0))
    agg = df.groupBy(cluster).agg(F.count(F.lit(1)).cast("bigint").alias("size"),
                                  *[F.avg(F.col(c).cast("double")).alias(c) for c in columns],
                                  F.sum(sq).alias("_sq"))
    centre_sq = sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0))
    return agg.select(cluster, "size", *columns,
                      F.greatest(F.lit(0.0), F.col("_sq") - F.col("size") * centre_sq).alias("inertia"))


# ---------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB) used by the tests.

CREDIT_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT({c}) AS BIGINT) AS present, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS missing FROM credit_applicants"
    for c, t in [("applicant_id", "bigint"), ("Age", "int"), ("Sex", "string"), ("Job", "int"), ("Housing", "string"),
                 ("Saving_accounts", "string"), ("Checking_account", "string"), ("Credit_amount", "int"),
                 ("Duration", "int"), ("Purpose", "string")])

CREDIT_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}::DOUBLE) AS mean, "
    f"CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}::DOUBLE) END AS std, MIN({c})::DOUBLE AS min, "
    f"QUANTILE_CONT({c}::DOUBLE, 0.25) AS q25, QUANTILE_CONT({c}::DOUBLE, 0.5) AS q50, "
    f"QUANTILE_CONT({c}::DOUBLE, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM credit_applicants"
    for c in NUMERIC)

CREDIT_SKEW_KURTOSIS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN COUNT({c}) >= 3 THEN SKEWNESS({c}::DOUBLE) END AS skewness, "
    f"CASE WHEN COUNT({c}) >= 4 THEN KURTOSIS({c}::DOUBLE) END AS excess_kurtosis FROM credit_applicants"
    for c in NUMERIC)

CREDIT_VALUE_COUNTS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM credit_applicants WHERE {c} IS NOT NULL" for c in CATEGORICAL
) + """), c AS (SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS count FROM v GROUP BY ALL)
SELECT column_name, value, count, count / SUM(count) OVER (PARTITION BY column_name) AS share,
  CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank FROM c"""

CREDIT_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct, "
    f"COUNT(*) > COUNT({c}) AS has_null FROM credit_applicants"
    for c in ["applicant_id", "Age", "Sex", "Job", "Housing", "Saving_accounts", "Checking_account", "Credit_amount",
              "Duration", "Purpose"])

CREDIT_HISTOGRAM_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM credit_applicants WHERE {c} IS NOT NULL" for c in NUMERIC
) + """), m AS (SELECT column_name, MIN(v) AS lo, MAX(v) AS hi FROM r GROUP BY ALL),
b AS (SELECT r.column_name, CASE WHEN m.hi = m.lo THEN 1
        ELSE LEAST(CAST(FLOOR((r.v - m.lo) / ((m.hi - m.lo) / 10)) AS INTEGER) + 1, 10) END AS bin
      FROM r JOIN m USING (column_name)),
g AS (SELECT m.column_name, CAST(i AS INTEGER) AS bin,
        m.lo + (i - 1) * CASE WHEN m.hi = m.lo THEN 0.0 ELSE (m.hi - m.lo) / 10 END AS lo,
        m.lo + i * CASE WHEN m.hi = m.lo THEN 0.0 ELSE (m.hi - m.lo) / 10 END AS hi
      FROM m, range(1, 11) t(i) WHERE i = 1 OR m.hi <> m.lo)
SELECT g.column_name, g.bin, g.lo, g.hi, CAST(COUNT(b.bin) AS BIGINT) AS count
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin GROUP BY ALL"""

CREDIT_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
    f"AND regr_syy({y}, {x}) > 0 THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END AS r "
    f"FROM credit_applicants" for x in NUMERIC for y in NUMERIC)

CREDIT_PAIR_DENSITY_SQL = """
WITH r AS (SELECT Credit_amount::DOUBLE AS x, Duration::DOUBLE AS y FROM credit_applicants
           WHERE Credit_amount IS NOT NULL AND Duration IS NOT NULL),
m AS (SELECT MIN(x) AS xlo, MAX(x) AS xhi, MIN(y) AS ylo, MAX(y) AS yhi FROM r)
SELECT CASE WHEN xhi = xlo THEN 1 ELSE LEAST(CAST(FLOOR((x - xlo) / ((xhi - xlo) / 10)) AS INTEGER) + 1, 10) END AS bin_x,
       CASE WHEN yhi = ylo THEN 1 ELSE LEAST(CAST(FLOOR((y - ylo) / ((yhi - ylo) / 10)) AS INTEGER) + 1, 10) END AS bin_y,
       CAST(COUNT(*) AS BIGINT) AS count
FROM r, m GROUP BY ALL
"""


def _prepare_sql() -> str:
    filled = ", ".join(
        [f"CASE WHEN {c} > 0 THEN ln({c}::DOUBLE) END AS {c}" if c in LOGGED else
         (f"COALESCE({c}, 'none') AS {c}" if c in ACCOUNTS else c)
         for c in ["applicant_id", "Age", "Sex", "Job", "Housing", "Saving_accounts", "Checking_account",
                   "Credit_amount", "Duration", "Purpose"]])
    enc = ", ".join(
        [f"(SELECT COUNT(DISTINCT v.{c}) FROM f v WHERE v.{c} < f.{c})::DOUBLE AS {c}" if c in CATEGORICAL
         else f"f.{c}::DOUBLE AS {c}" for c in ["Age", "Sex", "Job", "Housing", "Saving_accounts", "Checking_account",
                                                "Credit_amount", "Duration", "Purpose"]])
    cols = ["Age", "Sex", "Job", "Housing", "Saving_accounts", "Checking_account", "Credit_amount", "Duration", "Purpose"]
    scaled = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN STDDEV_POP({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - AVG({c}) OVER ()) / STDDEV_POP({c}) OVER () END AS {c}" for c in cols)
    return (f"WITH f AS (SELECT {filled} FROM credit_applicants), "
            f"e AS (SELECT f.applicant_id, {enc} FROM f) SELECT applicant_id, {scaled} FROM e")


CREDIT_PREPARE_FEATURES_SQL = _prepare_sql()
