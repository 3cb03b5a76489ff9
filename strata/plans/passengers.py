"""Passenger jobs: derived features in a keyed feature table, a training set by lookup,
a boosted-tree survival model packaged with its lookup, and scoring from ids alone.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalars import hash_uniform, presence_flag, row_sum_plus, title_group
from strata.operators import models
from strata.operators.feature_store import FeatureStore
from strata.operators.joins import FeatureLookup
from strata.plans.trips import store_for
from strata.session import read_table

PASSENGER_TABLE = "passenger_features"
SURVIVAL_MODEL = "passenger_survival_classifier"
LOOKUPS = [FeatureLookup(PASSENGER_TABLE, ("PassengerId",))]
CATEGORICAL = ["Title", "Sex", "Embarked"]
NUMERIC = ["CabinIsKnown", "FamilySize", "Pclass", "Age", "Fare"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def derive_features(df: DataFrame) -> DataFrame:
    """Title group, cabin-known flag (judged before any fill) and family size, plus copied columns."""
    return df.select(
        "PassengerId", title_group(F.col("Name")).alias("Title"),
        presence_flag(F.col("Cabin")).alias("CabinIsKnown"),
        row_sum_plus(["SibSp", "Parch"], 1).cast("int").alias("FamilySize"),
        "Pclass", "Sex", "Age", "Fare", "Embarked")


def build_passenger_table(spark: SparkSession, data_dir: str) -> FeatureStore:
    """Create the keyed table, then merge the same rows again (a merge that changes nothing)."""
    store = store_for(spark, data_dir)
    feats = derive_features(passengers(spark, data_dir))
    store.create_table(PASSENGER_TABLE, ["PassengerId"], feats,
                       description="Title group, cabin flag and family size per passenger")
    store.write_table(PASSENGER_TABLE, feats, mode="merge")
    return store


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_passenger_table(spark, data_dir).read_table(PASSENGER_TABLE)


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).where(F.col("Survived").isNotNull()).select("PassengerId", "Survived")


def passenger_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    store = build_passenger_table(spark, data_dir)
    return store.create_training_set(labelled_ids(spark, data_dir), LOOKUPS, "Survived")


def train_survival_model(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Boosted trees (50 rounds, depth 8) on the training set; accuracy and AUC on a hash hold-out."""
    store = build_passenger_table(spark, data_dir)
    ts = store.create_training_set(labelled_ids(spark, data_dir), LOOKUPS, "Survived") \
        .withColumn("_test", hash_uniform(F.col("PassengerId"), seed) < F.lit(test_share))
    est = GBTClassifier(labelCol="Survived", featuresCol="features", maxIter=50, maxDepth=8, seed=seed)
    model = models.fit_pipeline(ts.where(~F.col("_test")), NUMERIC, CATEGORICAL, est)
    store.log_model(model, SURVIVAL_MODEL, LOOKUPS, "Survived", [], {"kind": "classification"})
    scored = model.transform(ts.where(F.col("_test"))).withColumn("score", models.probability_of_one())
    m = models.classification_metrics(scored, "Survived", "score", "prediction")
    return m.select("accuracy", "auc", F.col("rows").alias("rows_test"))


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_survival_model(spark, data_dir)


def passenger_score_batch(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score every passenger id, labelled or not, from stored features and the latest model."""
    store = store_for(spark, data_dir)
    if not store.versions(SURVIVAL_MODEL):
        train_survival_model(spark, data_dir).collect()
    base = passengers(spark, data_dir).select("PassengerId")
    return store.score_batch(SURVIVAL_MODEL, base, version)


def passenger_filter_known_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    return (passengers(spark, data_dir).where(F.col("Cabin").isNotNull() & F.col("Survived").isNotNull())
            .select("PassengerId", "Pclass", "Cabin", "Survived"))


def random_feature(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    """A repeatable uniform value in [0, 10) per passenger, from a hash of id and seed."""
    return passengers(spark, data_dir).select("PassengerId", hash_uniform(F.col("PassengerId"), seed, 10.0)
                                              .alias("value"))


# ---------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB) used by the tests.

PASSENGER_FEATURES_SQL = """
WITH t AS (SELECT *, regexp_extract(Name, '(^|[^A-Za-z])([A-Za-z]+)\\.', 2) AS raw_title FROM passengers)
SELECT PassengerId,
  CASE WHEN raw_title IN ('Mlle', 'Mme', 'Ms') THEN 'Miss'
       WHEN raw_title IN ('Lady', 'Dona', 'Countess') THEN 'Mrs'
       WHEN raw_title IN ('Dr', 'Master', 'Major', 'Capt', 'Sir', 'Don') THEN 'Mr'
       WHEN raw_title IN ('Jonkheer', 'Col', 'Rev') THEN 'Other'
       ELSE raw_title END AS Title,
  Cabin IS NOT NULL AS CabinIsKnown, CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
  Pclass, Sex, Age, Fare, Embarked
FROM t
"""

PASSENGER_TRAINING_SET_SQL = f"""
WITH f AS ({PASSENGER_FEATURES_SQL})
SELECT p.PassengerId, f.Title, f.CabinIsKnown, f.FamilySize, f.Pclass, f.Sex, f.Age, f.Fare, f.Embarked, p.Survived
FROM passengers p LEFT JOIN f ON p.PassengerId = f.PassengerId
WHERE p.Survived IS NOT NULL
"""

PASSENGER_FILTER_KNOWN_CABIN_SQL = """
SELECT PassengerId, Pclass, Cabin, Survived FROM passengers WHERE Cabin IS NOT NULL AND Survived IS NOT NULL
"""
