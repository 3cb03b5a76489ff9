"""Scans and sinks: typed and inferred CSV, binary files, overwrite, registration and views."""

from __future__ import annotations

import os

from strata.operators import images
from strata.sources import tables


def test_csv_typed_binds_by_position_and_inferred_reads_separator(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id int, name string, v double")
    df.coalesce(1).write.option("header", True).option("sep", ";").csv(path)
    typed = tables.uri_scan(spark, path, "csv", {"header": "true", "sep": ";"}, "k int, label string, value double")
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "a", 2.5), (2, None, None)]
    inferred = tables.csv_scan_inferred(spark, path, sep=";")
    assert dict(inferred.dtypes)["id"] == "int" and inferred.count() == 2


def test_typed_csv_with_comma(spark, tmp_path):
    path = str(tmp_path / "csv2")
    spark.createDataFrame([(1, "x")], "a int, b string").write.option("header", True).csv(path)
    got = tables.csv_scan_typed(spark, path, "renamed_a int, renamed_b string")
    assert got.columns == ["renamed_a", "renamed_b"] and got.first() == (1, "x")


def test_binary_files_listing_keeps_images(spark, tmp_path):
    folder = tmp_path / "scans"
    folder.mkdir()
    (folder / "a.png").write_bytes(b"\x89PNG fake image for the test")
    (folder / "b.PNG").write_bytes(b"")
    (folder / "notes.txt").write_text("not an image")
    listing = images.image_files(tables.binary_file_scan(spark, str(folder)))
    got = {os.path.basename(r.path): r.length for r in listing.collect()}
    # Spark's file listing drops zero-byte files, so the empty image is not listed.
    assert got == {"a.png": 28}


def test_overwrite_register_view_and_create_table_as(spark, tmp_path):
    tables.create_database(spark, "src_test")
    path = str(tmp_path / "t")
    tables.save_table(spark, spark.createDataFrame([(1,), (2,)], "x int"), "src_test.t", path)
    tables.save_table(spark, spark.createDataFrame([(3,)], "x int"), "src_test.t", path)
    assert [r.x for r in spark.table("src_test.t").collect()] == [3]
    tables.create_view(spark.table("src_test.t"), "t_view")
    tables.create_table_as(spark, "src_test.t2", "SELECT x * 2 AS y FROM t_view", str(tmp_path / "t2"))
    assert spark.table("src_test.t2").first().y == 6
    assert tables.table_scan(spark, path).count() == 1
