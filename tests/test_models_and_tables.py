"""Wine, passenger, churn and household jobs: SQL comparisons and the laws they must hold."""

from __future__ import annotations

import json
import os

import pytest

from compare import assert_same, duckdb_rows
from datafolder import data_root
from strata.plans import churn, passengers, scans

CASES = [
    ("passenger_features", passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL),
    ("passenger_training_set", passengers.passenger_training_set, passengers.PASSENGER_TRAINING_SET_SQL),
    ("passenger_filter_known_cabin", passengers.passenger_filter_known_cabin,
     passengers.PASSENGER_FILTER_KNOWN_CABIN_SQL),
    ("one_hot_encode", churn.one_hot_encode, churn.ONE_HOT_ENCODE_SQL),
    ("scan_file_listing", scans.scan_file_listing, scans.SCAN_FILE_LISTING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, fn, sql):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), sql, d)


def test_passenger_model_and_scores(spark, sf_dir):
    m = passengers.passenger_survival_model(spark, sf_dir).first()
    assert m.auc > 0.7 and m.rows_test > 0
    scored = passengers.passenger_score_batch(spark, sf_dir).collect()
    assert all((r.prediction == 1) == (r.score >= 0.5) for r in scored)
    _, n = duckdb_rows("SELECT COUNT(*) FROM passengers", sf_dir)
    assert len(scored) == n[0][0]


def test_random_feature_repeatable(spark, sf_dir):
    a = dict((r.PassengerId, r.value) for r in passengers.random_feature(spark, sf_dir).collect())
    b = dict((r.PassengerId, r.value) for r in passengers.random_feature(spark, sf_dir).repartition(3).collect())
    assert a == b and all(0 <= v < 10 for v in a.values())


def test_split_laws(spark, sf_dir):
    sides = churn.train_test_split(spark, sf_dir).toPandas()
    n = len(sides)
    share = (sides.side == "test").mean()
    assert set(sides.side) <= {"train", "test"} and sides.customerID.is_unique
    assert abs(share - 0.25) <= 4 * (0.25 * 0.75 / n) ** 0.5
