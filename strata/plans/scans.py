"""Scan jobs: list image files and extract words with a caller-supplied recogniser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import images
from strata.session import read_table
from strata.sources import tables


def scan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scan table, as a ``binaryFile`` listing gives it (path, modificationTime, length, content)."""
    return read_table(spark, data_dir, "page_scans")


def scan_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.image_files(scan_listing(spark, data_dir))


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List image files in a folder tree with Spark's binary file reader (same columns)."""
    return images.image_files(tables.binary_file_scan(spark, folder))


def scan_words(spark: SparkSession, data_dir: str, recognise: images.Recogniser) -> DataFrame:
    """One row per word of every image file, from ``recognise``."""
    return images.image_words(scan_file_listing(spark, data_dir), recognise)


SCAN_FILE_LISTING_SQL = """
SELECT path, modificationTime, length, content FROM page_scans WHERE lower(path) LIKE '%.png'
"""
