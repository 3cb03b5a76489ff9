"""Taxi-trip jobs: window features, time-series feature tables, point-in-time training sets and fare models.

Trip times are UTC without a zone. Pick-up features are one-hour windows sliding every
fifteen minutes per pick-up zip; drop-off features are thirty-minute windows per
drop-off zip with a New York weekend flag. Both are stored as time-series feature
tables keyed by (zip, ts), refreshed incrementally by merging, and joined to trips as of
each trip's times to train and apply a boosted-tree fare model.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import date, datetime, timedelta
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalars import weekend_flag
from strata.operators import models, windows
from strata.operators.encoding import hash_uniform
from strata.operators.feature_store import FeatureStore
from strata.operators.joins import FeatureLookup, point_in_time_lookup
from strata.session import checkpoint, read_table, store_root

PICKUP_TABLE = "pickup_features"
DROPOFF_TABLE = "dropoff_features"
FARE_MODEL = "taxi_fare_regressor"
TRIP_TIMES = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
LOOKUPS = [
    FeatureLookup(PICKUP_TABLE, ("pickup_zip",), None, "tpep_pickup_datetime"),
    FeatureLookup(DROPOFF_TABLE, ("dropoff_zip",), None, "tpep_dropoff_datetime"),
]
FEATURE_TABLE_COLUMNS = ["feature_table", "zip", "ts", "mean_fare_window_1h_pickup_zip",
                         "count_trips_window_1h_pickup_zip", "count_trips_window_30m_dropoff_zip",
                         "dropoff_is_weekend"]


def store_for(spark: SparkSession, data_dir: str) -> FeatureStore:
    """The feature store holding tables built from ``data_dir`` (one namespace per input folder)."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return FeatureStore(spark, f"{store_root(spark)}/ds_{tag}", database=f"fs_{tag}")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def pickup_window_features(spark: SparkSession, data_dir: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    return windows.pickup_features(trips(spark, data_dir), start, end)


def dropoff_window_features(spark: SparkSession, data_dir: str, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    return windows.dropoff_features(trips(spark, data_dir), start, end)


def trip_time_range_filter(spark: SparkSession, data_dir: str, start: str | None = "2026-03-01 00:00:00",
                           end: str | None = "2026-03-08 00:00:00") -> DataFrame:
    return windows.filter_time_range(trips(spark, data_dir), "tpep_pickup_datetime", start, end)


def fare_sum_by_zip_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return (trips(spark, data_dir).groupBy(F.col("dropoff_zip").isNotNull().alias("dropoff_zip_known"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("fare_amount").alias("fare_total")))


def feature_tables_union(store: FeatureStore) -> DataFrame:
    """Both stored tables in one frame, with the table name and the other table's columns NULL."""
    p = store.read_table(PICKUP_TABLE).withColumn("feature_table", F.lit(PICKUP_TABLE))
    d = store.read_table(DROPOFF_TABLE).withColumn("feature_table", F.lit(DROPOFF_TABLE))
    return p.unionByName(d, allowMissingColumns=True).select(*FEATURE_TABLE_COLUMNS)


def build_feature_tables(store: FeatureStore, trip_rows: DataFrame, pickup: str = PICKUP_TABLE, dropoff: str = DROPOFF_TABLE) -> None:
    store.create_table(pickup, ["zip"], windows.pickup_features(trip_rows), timestamp_keys=["ts"],
                       description="Mean fare and trip count per pick-up zip, 1-hour windows every 15 minutes")
    store.create_table(dropoff, ["zip"], windows.dropoff_features(trip_rows), timestamp_keys=["ts"],
                       description="Trip count per drop-off zip, 30-minute windows, weekend flag of the window end")


def trip_feature_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    build_feature_tables(store, trips(spark, data_dir))
    return feature_tables_union(store)


def _fmt(t: datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def refresh_range(store: FeatureStore, trip_rows: DataFrame, start: datetime, end: datetime,
                  pickup: str = PICKUP_TABLE, dropoff: str = DROPOFF_TABLE) -> None:
    """Recompute every window that holds a trip time in ``[start, end)`` and merge it by (zip, ts).

    Such windows end in ``(start, end + size)``; to make them complete the trips of
    ``[start - size, end + size)`` are read, so windows straddling a range edge are whole
    and re-running a range changes nothing.
    """
    hour, half = timedelta(hours=1), timedelta(minutes=30)
    p = windows.pickup_features(trip_rows, _fmt(start - hour), _fmt(end + hour))
    p = p.where((F.col("ts") > F.lit(_fmt(start)).cast("timestamp_ntz"))
                & (F.col("ts") < F.lit(_fmt(end + hour)).cast("timestamp_ntz")))
    store.write_table(pickup, p, mode="merge")
    d = windows.dropoff_features(trip_rows, _fmt(start - half), _fmt(end + half))
    d = d.where((F.col("ts") > F.lit(_fmt(start)).cast("timestamp_ntz"))
                & (F.col("ts") < F.lit(_fmt(end + half)).cast("timestamp_ntz")))
    store.write_table(dropoff, d, mode="merge")


def trip_feature_refresh(spark: SparkSession, data_dir: str, days_per_run: int = 7) -> DataFrame:
    """Start from empty tables and merge consecutive ranges of ``days_per_run`` days, one run each.

    The ranges reach from the day of the first pick-up or drop-off to the last one. The tables in use are
    replaced when all ranges are merged.
    """
    store = store_for(spark, data_dir)
    rows = trips(spark, data_dir)
    run = uuid.uuid4().hex[:12]
    built = {name: f"{name}_{run}" for name in (PICKUP_TABLE, DROPOFF_TABLE)}
    build_feature_tables(store, rows.limit(0), *built.values())
    span = rows.select(F.explode(F.array("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("t")).agg(
        F.min("t").alias("first"), F.max("t").alias("last")).first()
    start = span.first and span.first.replace(hour=0, minute=0, second=0, microsecond=0)
    while start and start <= span.last:
        end = start + timedelta(days=days_per_run)
        refresh_range(store, rows, start, end, *built.values())
        start = end
    for name, own in built.items():
        store.publish(own, name)
    return feature_tables_union(store)


def ensure_feature_tables(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = store_for(spark, data_dir)
    if not (store.has_table(PICKUP_TABLE) and store.has_table(DROPOFF_TABLE)):
        build_feature_tables(store, trips(spark, data_dir))
    return store


def trip_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest pick-up and drop-off features known at its times, and the fare label."""
    store = store_for(spark, data_dir)
    build_feature_tables(store, trips(spark, data_dir))
    return store.create_training_set(trips(spark, data_dir), LOOKUPS, "fare_amount",
                                     exclude_columns=[*TRIP_TIMES, "received_at"])


def trip_features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the training set beside those that trips received by the lookup time would have given.

    A difference shows that the fare model trains on values that weren't there when the trip began or ended.
    """
    rows = trips(spark, data_dir)
    pickup, dropoff = ("pickup_zip", *TRIP_TIMES[:1]), ("dropoff_zip", *TRIP_TIMES[1:])
    pickup_known = windows.known_windows(rows, *pickup, "received_at", "1 hour", "15 minutes", "fare_amount").select(
        "zip", "known_at", F.col("mean").cast("float").alias("mean_fare_window_1h_pickup_zip_known"), F.col("n").cast("int").alias("count_trips_window_1h_pickup_zip_known"))
    dropoff_known = windows.known_windows(rows, *dropoff, "received_at", "30 minutes", None, "fare_amount").select(
        "zip", "known_at", F.col("n").cast("int").alias("count_trips_window_30m_dropoff_zip_known"), weekend_flag(F.col("ts")).alias("dropoff_is_weekend_known"))
    out = rows.select("trip_id", *pickup, *dropoff)
    lookups = [(pickup, windows.pickup_features(rows), "ts"), (dropoff, windows.dropoff_features(rows), "ts"),
               (pickup, pickup_known, "known_at"), (dropoff, dropoff_known, "known_at")]
    for (zip_code, time), features, ts in lookups:
        out = point_in_time_lookup(out, features, [zip_code], time, ["zip"], ts, features.columns[2:], counted=rows)
    return out.drop(*pickup, *dropoff)


FARE_FEATURES = ["trip_distance", "pickup_zip", "dropoff_zip", "mean_fare_window_1h_pickup_zip",
                 "count_trips_window_1h_pickup_zip", "count_trips_window_30m_dropoff_zip", "dropoff_is_weekend"]


def fare_rows(store: FeatureStore, trip_rows: DataFrame, lookups: list[FeatureLookup], test_share: float, seed: int) -> DataFrame:
    """Training rows with a known fare; ``_test`` marks the share held out by trip."""
    rows = store.create_training_set(trip_rows, lookups, "fare_amount", exclude_columns=[*TRIP_TIMES, "received_at"])
    return rows.where(F.col("fare_amount").isNotNull()).withColumn("_test", hash_uniform(F.col("trip_id"), seed) < F.lit(test_share))


def fit_fares(train: DataFrame, seed: int = 42, rounds: int = 100, depth: int = 5) -> PipelineModel:
    """Boosted trees that predict the fare from ``FARE_FEATURES``."""
    est = GBTRegressor(labelCol="fare_amount", featuresCol="features", maxIter=rounds, maxDepth=depth, seed=seed)
    return models.fit_pipeline(train, FARE_FEATURES, [], est)


def train_fare_model(spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 42,
                     rounds: int = 100, depth: int = 5) -> DataFrame:
    store = store_for(spark, data_dir)
    build_feature_tables(store, trips(spark, data_dir))
    labelled = checkpoint(fare_rows(store, trips(spark, data_dir), LOOKUPS, test_share, seed))
    train, test = labelled.where(~F.col("_test")), labelled.where(F.col("_test"))
    model = fit_fares(train, seed, rounds, depth)
    version = store.log_model(model, FARE_MODEL, LOOKUPS, "fare_amount", [*TRIP_TIMES, "received_at"],
                              {"kind": "regression", "test_share": test_share, "seed": seed})
    package_banded_model(store, version)
    m = models.regression_metrics(model.transform(test), "fare_amount", "prediction").first()
    rows_train = train.count()
    return spark.createDataFrame([(rows_train, m.rows, m.rmse, m.r2, version)],
                                 "rows_train bigint, rows_test bigint, rmse double, r2 double, version int")


def trip_fare_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_fare_model(spark, data_dir)


def _ensure_model(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = ensure_feature_tables(spark, data_dir)
    if not (store.versions(FARE_MODEL) and store.versions(BANDED_MODEL)):
        train_fare_model(spark, data_dir).collect()
    return store


def trip_fare_score_batch(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score trips from keys and times alone; features are fetched as of each trip's times."""
    store = _ensure_model(spark, data_dir)
    base = trips(spark, data_dir).drop("fare_amount", "received_at")
    return store.score_batch(FARE_MODEL, base, version)


def trip_fare_feature_importance(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """How much worse the saved fare model gets on its test trips when one feature tells it nothing."""
    store = _ensure_model(spark, data_dir)
    model, spec, _ = store.load_model(FARE_MODEL, version)
    lookups = [FeatureLookup.from_json(x) for x in spec["lookups"]]
    test = fare_rows(store, trips(spark, data_dir), lookups, spec["output"]["test_share"], spec["output"]["seed"]).where("_test").drop("_test")
    found = models.feature_importance(model, test, FARE_FEATURES, "fare_amount")
    return spark.createDataFrame(found, "feature string, rmse double, rmse_shuffled double, importance double, rank int")


def trip_fare_backtest(spark: SparkSession, data_dir: str, at_once: int = 8, **settings: int) -> DataFrame:
    """Error of the fare model in each week when it learns only from trips picked up and received before the week.

    Beside it stands the error of predicting the mean fare of those trips. Weeks start on Monday; one without
    earlier or own trips is left out. ``at_once`` weeks are fitted side by side, and no model is saved.
    """
    rows = recorded = trips(spark, data_dir)
    for lookup, features in zip(LOOKUPS, (windows.pickup_features(recorded), windows.dropoff_features(recorded)), strict=True):
        rows = point_in_time_lookup(rows, features, lookup.lookup_key, lookup.timestamp_lookup_key, ["zip"], "ts", features.columns[2:], counted=recorded)
    week = F.to_date(F.date_trunc("week", "tpep_pickup_datetime"))
    rows = rows.where("fare_amount IS NOT NULL").withColumn("_week", week)
    rows = checkpoint(rows.repartition("trip_id").sortWithinPartitions(*rows.columns))  # a fixed order gives the same trees each time

    def score(start: date) -> tuple | None:
        monday = F.lit(start).cast("timestamp_ntz")
        train, test = rows.where((F.col("tpep_pickup_datetime") < monday) & (F.col("received_at") < monday)), rows.where(F.col("_week") == F.lit(start))
        known = train.agg(F.count("*").alias("n"), F.avg("fare_amount").alias("mean")).first()
        if not known.n:
            return None
        error = lambda guess: F.sqrt(F.avg((F.col("fare_amount") - guess) ** 2))
        found = fit_fares(train, **settings).transform(test).agg(F.count("*").alias("n"), error(F.col("prediction")).alias("rmse"), error(F.lit(known.mean)).alias("rmse_mean")).first()
        return start, known.n, found.n, found.rmse, found.rmse_mean

    weeks = [r._week for r in rows.select("_week").distinct().orderBy("_week").collect()]
    with ThreadPool(at_once) as pool:
        scored = pool.map(inheritable_thread_target(spark)(score), weeks)
    return spark.createDataFrame([x for x in scored if x], "week_start date, rows_train bigint, rows_test bigint, rmse double, rmse_mean double")


BANDED_MODEL = "taxi_fare_regressor_banded"
# Post-processing packaged after the fare model: cents, half away from zero, and a band label.
BAND_STEP = ("SELECT *, ROUND(prediction, 2) AS prediction_rounded, "
             "CASE WHEN prediction < 10 THEN '$0 - $9.99' WHEN prediction < 20 THEN '$10 - $19.99' "
             "ELSE ' > $20' END AS fare_band FROM __THIS__")


def package_banded_model(store: FeatureStore, version: int | None = None) -> int:
    """Save the fare model wrapped with the banding step, with the same lookups; returns its version."""
    model, spec, _ = store.load_model(FARE_MODEL, version)
    wrapped = models.with_steps(model, after=[BAND_STEP])
    lookups = [FeatureLookup.from_json(x) for x in spec["lookups"]]
    return store.log_model(wrapped, BANDED_MODEL, lookups, spec.get("label"), spec.get("exclude_columns", []),
                           {"kind": "regression", "extra": ["prediction_rounded", "fare_band"]})


def trip_fare_score_banded(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score trips with the fare model packaged together with its rounding and banding step."""
    store = _ensure_model(spark, data_dir)
    base = trips(spark, data_dir).drop("fare_amount", "received_at")
    scored = store.score_batch(BANDED_MODEL, base, version)
    return scored.select("trip_id", "prediction", "prediction_rounded", "fare_band")


# ---------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB) used by the tests.

PICKUP_WINDOW_FEATURES_SQL = """
SELECT pickup_zip AS zip,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + i * INTERVAL 15 MINUTE AS ts,
       CAST(AVG(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(COUNT(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM taxi_trips, range(1, 5) r(i)
WHERE pickup_zip IS NOT NULL
GROUP BY ALL
"""

DROPOFF_WINDOW_FEATURES_SQL = """
WITH w AS (
  SELECT dropoff_zip AS zip, time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime) + INTERVAL 30 MINUTE AS ts,
         CAST(COUNT(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip
  FROM taxi_trips WHERE dropoff_zip IS NOT NULL GROUP BY ALL)
SELECT zip, ts, count_trips_window_30m_dropoff_zip,
       CASE WHEN dayofweek(timezone('America/New_York', timezone('UTC', ts))) IN (0, 6) THEN 1 ELSE 0 END
         AS dropoff_is_weekend
FROM w
"""

TRIP_TIME_RANGE_FILTER_SQL = """
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-03-08 00:00:00'
"""

FARE_SUM_BY_ZIP_PRESENCE_SQL = """
SELECT dropoff_zip IS NOT NULL AS dropoff_zip_known, CAST(COUNT(*) AS BIGINT) AS trips, SUM(fare_amount) AS fare_total
FROM taxi_trips GROUP BY ALL
"""

TRIP_FEATURE_TABLES_SQL = f"""
WITH p AS ({PICKUP_WINDOW_FEATURES_SQL}), d AS ({DROPOFF_WINDOW_FEATURES_SQL})
SELECT 'pickup_features' AS feature_table, zip, ts, mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip,
       CAST(NULL AS INTEGER) AS count_trips_window_30m_dropoff_zip, CAST(NULL AS INTEGER) AS dropoff_is_weekend FROM p
UNION ALL
SELECT 'dropoff_features', zip, ts, CAST(NULL AS FLOAT), CAST(NULL AS INTEGER), count_trips_window_30m_dropoff_zip,
       dropoff_is_weekend FROM d
"""

TRIP_TRAINING_SET_SQL = f"""
WITH p AS ({PICKUP_WINDOW_FEATURES_SQL}), d AS ({DROPOFF_WINDOW_FEATURES_SQL}),
a AS (
  SELECT t.*, p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
  FROM taxi_trips t ASOF LEFT JOIN p ON t.pickup_zip = p.zip AND t.tpep_pickup_datetime >= p.ts),
b AS (
  SELECT a.*, d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend
  FROM a ASOF LEFT JOIN d ON a.dropoff_zip = d.zip AND a.tpep_dropoff_datetime >= d.ts)
SELECT trip_id, trip_distance, pickup_zip, dropoff_zip, mean_fare_window_1h_pickup_zip,
       count_trips_window_1h_pickup_zip, count_trips_window_30m_dropoff_zip, dropoff_is_weekend, fare_amount
FROM b
"""

TRIP_FEATURES_AS_KNOWN_SQL = f"""
WITH p AS ({PICKUP_WINDOW_FEATURES_SQL}), d AS ({DROPOFF_WINDOW_FEATURES_SQL}),
t AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER () AS r FROM taxi_trips),
pk AS (
  SELECT t.r, w.ts, CAST(AVG(w.fare_amount) AS FLOAT) AS mean_fare, CAST(COUNT(*) AS INTEGER) AS trips
  FROM t JOIN (SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + i * INTERVAL 15 MINUTE AS ts FROM taxi_trips, range(1, 5) r(i)) w
    ON w.pickup_zip = t.pickup_zip AND w.ts <= t.tpep_pickup_datetime AND w.received_at <= t.tpep_pickup_datetime
  GROUP BY t.r, w.ts QUALIFY ROW_NUMBER() OVER (PARTITION BY t.r ORDER BY w.ts DESC) = 1),
dk AS (
  SELECT t.r, w.ts, CAST(COUNT(*) AS INTEGER) AS trips
  FROM t JOIN (SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime) + INTERVAL 30 MINUTE AS ts FROM taxi_trips) w
    ON w.dropoff_zip = t.dropoff_zip AND w.ts <= t.tpep_dropoff_datetime AND w.received_at <= t.tpep_dropoff_datetime
  GROUP BY t.r, w.ts QUALIFY ROW_NUMBER() OVER (PARTITION BY t.r ORDER BY w.ts DESC) = 1),
a AS (
  SELECT t.*, p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
  FROM t ASOF LEFT JOIN p ON t.pickup_zip = p.zip AND t.tpep_pickup_datetime >= p.ts),
b AS (
  SELECT a.*, d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend
  FROM a ASOF LEFT JOIN d ON a.dropoff_zip = d.zip AND a.tpep_dropoff_datetime >= d.ts)
SELECT trip_id, mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip, count_trips_window_30m_dropoff_zip, dropoff_is_weekend,
       pk.mean_fare AS mean_fare_window_1h_pickup_zip_known, pk.trips AS count_trips_window_1h_pickup_zip_known,
       dk.trips AS count_trips_window_30m_dropoff_zip_known,
       CASE WHEN dk.ts IS NULL THEN NULL WHEN dayofweek(timezone('America/New_York', timezone('UTC', dk.ts))) IN (0, 6) THEN 1 ELSE 0 END AS dropoff_is_weekend_known
FROM b LEFT JOIN pk USING (r) LEFT JOIN dk USING (r)
"""
