"""Trip windows, feature tables, point-in-time lookups, the fare model and the stream."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from datafolder import data_root
from strata.operators.feature_store import FeatureStore
from strata.operators.joins import point_in_time_lookup
from strata.plans import trips
from strata.streaming import trip_stream

CASES = [
    ("pickup_window_features", trips.pickup_window_features, trips.PICKUP_WINDOW_FEATURES_SQL),
    ("dropoff_window_features", trips.dropoff_window_features, trips.DROPOFF_WINDOW_FEATURES_SQL),
    ("trip_time_range_filter", trips.trip_time_range_filter, trips.TRIP_TIME_RANGE_FILTER_SQL),
    ("fare_sum_by_zip_presence", trips.fare_sum_by_zip_presence, trips.FARE_SUM_BY_ZIP_PRESENCE_SQL),
    ("trip_feature_tables_build", trips.trip_feature_tables_build, trips.TRIP_FEATURE_TABLES_SQL),
    ("trip_training_set", trips.trip_training_set, trips.TRIP_TRAINING_SET_SQL),
    ("trip_features_as_known", trips.trip_features_as_known, trips.TRIP_FEATURES_AS_KNOWN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, fn, sql):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), sql, d)


def test_refresh_equals_build_and_rerun_changes_nothing(spark, small_dir):
    refreshed = trips.trip_feature_refresh(spark, small_dir, days_per_run=10)
    assert_same(refreshed, trips.TRIP_FEATURE_TABLES_SQL, small_dir)
    store = trips.store_for(spark, small_dir)
    trips.refresh_range(store, trips.trips(spark, small_dir), datetime(2026, 2, 11), datetime(2026, 2, 21))
    assert_same(trips.feature_tables_union(store), trips.TRIP_FEATURE_TABLES_SQL, small_dir)


def test_stream_takes_files_in_any_order_and_counts_a_replayed_batch_once(spark, small_dir, tmp_path):
    assert_same(trip_stream.trip_feature_stream_upsert(spark, small_dir), trips.PICKUP_WINDOW_FEATURES_SQL, small_dir)
    store = FeatureStore(spark, str(tmp_path / "store"), database="fs_stream")
    landing, ckpt = tmp_path / "landing", tmp_path / "ckpt"
    trip_stream.create_pickup_table(store, "p")
    rows = trips.trips(spark, small_dir)
    run = lambda **how: trip_stream.run_pickup_stream(spark, store, str(landing), str(ckpt), table="p", files_per_batch=2, **how)
    shuffled = rows.withColumn("_part", F.pmod(F.xxhash64("trip_id", "received_at"), F.lit(2)))
    shuffled.where("_part = 1").drop("_part").repartition(3).write.parquet(str(landing))
    run()
    last = max(int(p.name) for p in (ckpt / "commits").iterdir() if p.name.isdigit())
    (ckpt / "commits" / str(last)).unlink()  # as if the job had stopped before it could note the batch
    (ckpt / "commits" / f".{last}.crc").unlink(missing_ok=True)
    run()
    shuffled.where("_part = 0").drop("_part").repartition(3).write.mode("append").parquet(str(landing))
    run()
    assert_same(store.read_table("p"), trips.PICKUP_WINDOW_FEATURES_SQL, small_dir)


def test_stream_may_leave_out_late_trips(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"), database="fs_late")
    trip_stream.create_pickup_table(store, "p")
    merge = trip_stream.merge_trips(store, "p", "s", lateness="1 day")
    trip = lambda day: spark.sql(f"SELECT 1L AS trip_id, TIMESTAMP_NTZ '2026-02-{day} 10:05:00' AS tpep_pickup_datetime, 5D AS fare_amount, 7 AS pickup_zip")
    for batch, day in enumerate(["10", "12", "11", "03"]):
        merge(trip(day), batch)
    assert {r.ts.day for r in store.read_table("p").collect()} == {10, 11, 12}


def test_point_in_time_edges(spark):
    base = spark.createDataFrame(
        [(1, "a", datetime(2026, 1, 1, 9, 59)), (2, "a", datetime(2026, 1, 1, 10, 0)),
         (3, "a", datetime(2026, 1, 1, 11, 30)), (4, "b", datetime(2026, 1, 1, 12, 0)),
         (5, None, datetime(2026, 1, 1, 12, 0)), (6, "a", None), (7, "a", datetime(2026, 1, 3, 0, 0)),
         (7, "a", datetime(2026, 1, 3, 0, 0))],
        "row_id int, k string, t timestamp_ntz")
    feats = spark.createDataFrame(
        [("a", datetime(2026, 1, 1, 10, 0), 1.0, 10), ("a", datetime(2026, 1, 1, 11, 0), None, 11),
         ("c", datetime(2026, 1, 1, 9, 0), 5.0, 50)],
        "key string, ts timestamp_ntz, f double, g int")
    out = point_in_time_lookup(base, feats, ["k"], "t", ["key"], "ts", ["f", "g"], bucket_hours=1)
    got = sorted((r.row_id, r.f, r.g) for r in out.collect())
    # Before any row: nothing; equal time: matched; a NULL in the newest row is kept, not
    # filled from an older one; later buckets are seeded from earlier ones; repeats stay.
    assert got == [(1, None, None), (2, 1.0, 10), (3, None, 11), (4, None, None), (5, None, None),
                   (6, None, None), (7, None, 11), (7, None, 11)]
    split = point_in_time_lookup(base, feats, ["k"], "t", ["key"], "ts", ["f", "g"], rows_per_task=1)
    assert sorted((r.row_id, r.f, r.g) for r in split.collect()) == got
    strict = point_in_time_lookup(base, feats, ["k"], "t", ["key"], "ts", ["f", "g"], strict=True)
    assert {r.row_id: r.g for r in strict.collect()}[2] is None
    with pytest.raises(ValueError):
        point_in_time_lookup(base, feats.withColumnRenamed("f", "row_id"), ["k"], "t", ["key"], "ts", ["row_id"])


def test_two_column_keys(spark):
    base = spark.createDataFrame([(1, 1, datetime(2026, 1, 2)), (1, 2, datetime(2026, 1, 2))],
                                 "a int, b int, t timestamp_ntz")
    feats = spark.createDataFrame([(1, 1, datetime(2026, 1, 1), 7)], "x int, y int, ts timestamp_ntz, v int")
    got = sorted((r.b, r.v) for r in point_in_time_lookup(base, feats, ["a", "b"], "t", ["x", "y"], "ts",
                                                          ["v"]).collect())
    assert got == [(1, 7), (2, None)]


def test_weekend_flag_in_new_york(spark):
    from pyspark.sql import functions as F

    from strata.functions.scalars import weekend_flag

    # Friday 2026-03-06 23:45 New York (EST) = 04:45 UTC Saturday; window end 05:00 UTC is
    # Saturday 00:00 local. After the 8 March change New York is UTC-4.
    rows = [(datetime(2026, 3, 7, 5, 0), 1), (datetime(2026, 3, 7, 4, 45), 0), (datetime(2026, 3, 10, 3, 30), 0),
            (datetime(2026, 3, 9, 3, 30), 1)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, expected int")
    got = df.select(weekend_flag(F.col("ts")).alias("w"), "expected").collect()
    assert all(r.w == r.expected for r in got)


def test_fare_model_train_and_score(spark, sf_dir):
    m = trips.trip_fare_model_train(spark, sf_dir).first()
    assert m.r2 > 0.5 and m.rows_train > m.rows_test > 0
    _, stats = duckdb_rows("SELECT stddev_pop(fare_amount) FROM taxi_trips WHERE fare_amount IS NOT NULL", sf_dir)
    assert m.rmse < stats[0][0]
    a = trips.trip_fare_score_batch(spark, sf_dir, m.version)
    b = trips.trip_fare_score_batch(spark, sf_dir, m.version)
    key = ["trip_id", "tpep_pickup_datetime"]
    pa = sorted((r.trip_id, r.prediction) for r in a.select(*key, "prediction").collect())
    pb = sorted((r.trip_id, r.prediction) for r in b.select(*key, "prediction").collect())
    assert pa == pb
    _, n = duckdb_rows("SELECT COUNT(*) FROM taxi_trips", sf_dir)
    assert len(pa) == n[0][0]
    banded = trips.trip_fare_score_banded(spark, sf_dir).collect()
    for r in banded:
        want = "$0 - $9.99" if r.prediction < 10 else ("$10 - $19.99" if r.prediction < 20 else " > $20")
        assert r.fare_band == want and abs(r.prediction_rounded - r.prediction) <= 0.005 + 1e-9
    importance = trips.trip_fare_feature_importance(spark, sf_dir)
    rows = importance.collect()
    assert rows == importance.collect() == trips.trip_fare_feature_importance(spark, sf_dir).collect()
    assert rows[0].feature == "trip_distance" and sorted(r.feature for r in rows) == sorted(trips.FARE_FEATURES)
    assert all(abs(r.rmse - m.rmse) < 1e-9 and r.importance == r.rmse_shuffled - r.rmse for r in rows)


def test_backtest_learns_from_the_past_only(spark, small_dir):
    run = lambda: trips.trip_fare_backtest(spark, small_dir, rounds=5, depth=3).collect()
    rows = run()
    assert rows == run()
    assert sum(r.rows_test * r.rmse ** 2 for r in rows) < sum(r.rows_test * r.rmse_mean ** 2 for r in rows)
    _, expected = duckdb_rows("""
        WITH t AS (SELECT *, CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS w FROM taxi_trips WHERE fare_amount IS NOT NULL)
        SELECT a.w, (SELECT COUNT(*) FROM t WHERE tpep_pickup_datetime < a.w AND received_at < a.w) AS n, COUNT(*) FROM t a GROUP BY a.w HAVING n > 0 ORDER BY 1""", small_dir)
    assert [tuple(r)[:3] for r in rows] == expected
