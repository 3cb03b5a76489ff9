"""Keep the pick-up feature table current from a stream of trips.

Trips are read from Parquet files with a declared schema and can come in any order. Every micro-batch is
reduced to the windows its trips fall in. Their sums and counts are added to a table of totals, and the
means and counts of these windows are then merged into the feature table by (zip, ts). So nothing is held
in memory between batches, no trip is too late, and a batch rewrites only the dates it touches.

The version of the totals that a batch makes also names the batch. When a batch is run again after a stop,
its trips are found to be in the totals already and only the second merge, which changes nothing, is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import windows
from strata.operators.feature_store import FeatureStore
from strata.plans import trips as trip_plans
from strata.session import checkpoint, run_folder

TRIP_SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
               "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int, received_at timestamp_ntz")
TOTALS_SCHEMA = "zip int, ts timestamp_ntz, fares double, fare_count bigint, trips bigint"
DESCRIPTION = "Mean fare and trip count per pick-up zip, 1-hour windows every 15 minutes"


def window_totals(trips: DataFrame) -> DataFrame:
    """Sum and number of fares and number of trips per (zip, ts), from which totals of more trips can be added up."""
    return windows.window_aggregate(trips, "pickup_zip", "tpep_pickup_datetime", "1 hour", "15 minutes", {
        "fares": F.coalesce(F.sum("fare_amount"), F.lit(0.0)), "fare_count": F.count("fare_amount"), "trips": F.count(F.lit(1))})


def merge_trips(store: FeatureStore, table: str, stream: str, lateness: str | None = None):
    """A ``foreachBatch`` function that adds one batch of trips to ``table``; ``stream`` names the source of the batches."""
    totals = f"{table}_totals"
    if not store.has_table(totals):
        store.create_table(totals, ["zip"], schema=store.spark.createDataFrame([], TOTALS_SCHEMA).schema, timestamp_keys=["ts"],
                           description=f"Sums behind {table}")

    def merge(trips: DataFrame, batch: int) -> None:
        stored = store.read_table(totals)
        if lateness:
            latest = stored.agg(F.max("ts")).first()[0]  # the last window of the latest pick-up ends at most an hour after it
            if latest:
                trips = trips.where(F.col("tpep_pickup_datetime") >= F.lit(latest) - F.expr(f"INTERVAL {lateness}") - F.expr("INTERVAL 1 HOUR"))
        new = checkpoint(window_totals(trips))
        keys = new.select("zip", "ts")
        earlier = stored.join(keys, ["zip", "ts"], "left_semi")
        added = earlier.unionByName(new).groupBy("zip", "ts").agg(*(F.sum(c).alias(c) for c in ("fares", "fare_count", "trips")))
        store.write_table(totals, added, batch=(stream, batch))
        current = store.read_table(totals).join(keys, ["zip", "ts"], "left_semi")
        store.write_table(table, current.select(
            "zip", "ts", F.try_divide("fares", "fare_count").cast("float").alias("mean_fare_window_1h_pickup_zip"),
            F.col("trips").cast("int").alias("count_trips_window_1h_pickup_zip")))

    return merge


def create_pickup_table(store: FeatureStore, table: str) -> None:
    """An empty pick-up feature table."""
    schema = windows.pickup_features(store.spark.createDataFrame([], TRIP_SCHEMA)).schema
    store.create_table(table, ["zip"], schema=schema, timestamp_keys=["ts"], description=DESCRIPTION)


def run_pickup_stream(spark: SparkSession, store: FeatureStore, source: str, checkpoint_dir: str, lateness: str | None = None,
                      table: str = trip_plans.PICKUP_TABLE, files_per_batch: int = 1000) -> None:
    """Merge the trips of all files in ``source`` that are new since the last run with ``checkpoint_dir``, and stop.

    With ``lateness``, for example ``"4 days"``, trips picked up longer than that before the latest one may be left out.
    """
    trips = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (trips.writeStream.foreachBatch(merge_trips(store, table, checkpoint_dir, lateness))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def trip_feature_stream_upsert(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """Stream all trips into a new pick-up table, put it in place of the one in use and return it."""
    store = trip_plans.store_for(spark, data_dir)
    table = f"{trip_plans.PICKUP_TABLE}_{uuid.uuid4().hex[:12]}"
    create_pickup_table(store, table)
    source = f"{data_dir.rstrip('/')}/{{taxi_trips.parquet}}"  # as a pattern, which may also name a single file
    run_pickup_stream(spark, store, source, f"{run_folder(spark, 'pickup-stream')}/checkpoint", lateness, table)
    store.publish(table, trip_plans.PICKUP_TABLE)
    return store.read_table(trip_plans.PICKUP_TABLE)
