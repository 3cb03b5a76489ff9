"""Feature tables: keys, merges, schema growth, overwrite, metadata and matched updates."""

from __future__ import annotations

from datetime import datetime

import pytest

from strata.operators.feature_store import FeatureStore, update_matched


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_update_insert_null_and_idempotent(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), database="fs_merge")
    store.create_table("t", ["id"], spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "id int, x double, s string"),
                       description="test table")
    src = spark.createDataFrame([(2, None, 5), (3, 3.0, 6)], "id int, x double, extra int")
    store.write_table("t", src, mode="merge")
    once = rows(store.read_table("t"))
    assert once == [(1, 1.0, "a", None), (2, None, "b", 5), (3, 3.0, None, 6)]
    store.write_table("t", src, mode="merge")
    assert rows(store.read_table("t")) == once
    info = store.table_info("t").first()
    assert (info.primary_keys, info.timestamp_keys, info.description, info.row_count) == ("id", "", "test table", 3)


def test_overwrite_keeps_stored_columns_as_null(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), database="fs_over")
    store.create_table("t", ["id"], spark.createDataFrame([(1, 1.0, 9)], "id int, x double, y int"))
    store.write_table("t", spark.createDataFrame([(5, 2.0)], "id int, x double"), mode="overwrite")
    assert rows(store.read_table("t")) == [(5, 2.0, None)]


def test_rejects_null_and_repeated_keys(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), database="fs_keys")
    with pytest.raises(ValueError):
        store.create_table("t", ["id"], spark.createDataFrame([(1, 1.0), (1, 2.0)], "id int, x double"))
    with pytest.raises(ValueError):
        store.create_table("t", ["id"], spark.createDataFrame([(None, 1.0)], "id int, x double"))


def test_time_series_merge_touches_only_its_dates(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), database="fs_ts")
    first = spark.createDataFrame([(1, datetime(2026, 1, 1, 1), 1), (1, datetime(2026, 1, 2, 1), 2)],
                                  "zip int, ts timestamp_ntz, v int")
    store.create_table("ts", ["zip"], first, timestamp_keys=["ts"])
    store.write_table("ts", spark.createDataFrame([(1, datetime(2026, 1, 2, 1), 7), (2, datetime(2026, 1, 2, 2), 8)],
                                                  "zip int, ts timestamp_ntz, v int"))
    assert rows(store.read_table("ts")) == [(1, datetime(2026, 1, 1, 1), 1), (1, datetime(2026, 1, 2, 1), 7),
                                           (2, datetime(2026, 1, 2, 2), 8)]
    assert spark.table("fs_ts.ts").count() == 3


def test_update_matched_never_inserts(spark, tmp_path):
    path = str(tmp_path / "assign")
    spark.sql("CREATE DATABASE IF NOT EXISTS fs_upd")
    from strata.sources import tables

    tables.save_table(spark, spark.createDataFrame([(1, 10), (2, 20)], "k bigint, a int"), "fs_upd.assign", path)
    out = update_matched(spark, "fs_upd.assign", path, spark.createDataFrame([(2, 5), (9, 6)], "k bigint, b int"),
                         "k", "b")
    assert rows(out) == [(1, 10, None), (2, 20, 5)]


def test_frames_survive_later_writes_and_jobs_share_a_table(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    store = FeatureStore(spark, str(tmp_path), "shared_versions")
    store.create_table("t", ["k"], spark.createDataFrame([(1, 1.0)], "k long, x double"))
    before = store.read_table("t")
    rewrite = lambda i: store.create_table("t", ["k"], spark.createDataFrame([(1, float(i))], "k long, x double"))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(rewrite, range(2, 8)))
        assert all(n == 1 for n in pool.map(lambda _: store.read_table("t").count(), range(4)))
    assert before.first().x == 1.0 and store.read_table("t").first().x >= 2.0


def test_merge_writes_only_its_dates_and_publish_switches(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), database="fs_parts")
    series = spark.createDataFrame([(1, datetime(2026, 1, d, 1), d) for d in range(1, 10)], "zip int, ts timestamp_ntz, v int")
    first = store.create_table("ts", ["zip"], series, timestamp_keys=["ts"])
    second = store.write_table("ts", spark.createDataFrame([(1, datetime(2026, 1, 4, 1), 40, "x")], "zip int, ts timestamp_ntz, v int, more string"))
    changed = {d for d, folder in second.parts.items() if first.parts.get(d) != folder}
    assert changed == {"2026-01-04"} and len(second.parts) == 9
    assert store.unused_folders("ts") == [first.parts["2026-01-04"]] and store.unused_folders("ts", keep=2) == []
    assert {(r.v, r.more) for r in store.read_table("ts").collect()} == {(d, None) for d in range(1, 10) if d != 4} | {(40, "x")}
    assert spark.table("fs_parts.ts").count() == 9
    store.create_table("next", ["zip"], series.limit(0), timestamp_keys=["ts"])
    assert store.read_table("next").count() == 0
    store.publish("next", "ts")
    assert store.read_table("ts").count() == 0 and store.get_table("ts").name == "ts"
