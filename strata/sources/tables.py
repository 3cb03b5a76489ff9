"""Typed scans, sinks and catalog registration.

Every function is a thin, named use of Spark's own reader and writer so that a job
can be read as a list of steps. Paths and table names are always arguments.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CATALOG = threading.Lock()
ARRAYS_SCHEMA = "name string, shape array<int>, values array<double>"


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read CSV with a declared schema; columns bind by position and header names are ignored."""
    return spark.read.schema(schema).option("header", header).option("enforceSchema", True).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read CSV with inferred types and a chosen separator (costs an extra pass over the data)."""
    return spark.read.options(sep=sep, header=header, inferSchema=True).csv(path)


def uri_scan(spark: SparkSession, uri: str, fmt: str, options: Mapping[str, str] | None = None,
             schema: StructType | str | None = None) -> DataFrame:
    """Read files at any storage URI Spark has a connector for; the caller configures credentials."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def typed_parquet_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with a declared schema; columns bind by name and cast to the declared types."""
    return spark.read.schema(schema).parquet(path)


def table_scan(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a catalog table by name, or a folder of files by path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def inline_table(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table (lookups, parameter grids)."""
    return spark.createDataFrame(list(rows), schema)


def binary_file_scan(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """List and load files as rows of (path, modificationTime, length, content).

    Spark's file listing leaves out zero-byte files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace data and schema at ``path``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def _hadoop_path(spark: SparkSession, path: str):
    """The cluster's file system for ``path``, and the path as it knows it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, without hidden ones; none if there is no such folder."""
    fs, target = _hadoop_path(spark, path)
    if not fs.exists(target):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(target)]
    return sorted(n for n in names if n[0] not in "_." or "=" in n)  # as Spark sees it


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it exists already, so that of several jobs only one gets it."""
    fs, target = _hadoop_path(spark, path)
    if fs.exists(target):
        return False
    try:
        fs.create(target, False).close()
    except Exception as err:
        if "already exists" in str(err):
            return False
        raise
    return True


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   properties: Mapping[str, str] | None = None, replace: bool = True,
                   schema: StructType | None = None, partition_by: str | None = None,
                   partitions: Mapping[str, str] | None = None) -> None:
    """Register (or re-point) a catalog table over files at ``path``.

    With ``schema`` the columns are declared, so an empty folder can be registered too. ``partition_by``
    must be one of them; ``partitions`` then names the folder of each of its values, wherever it is.
    """
    cols = ""
    if schema is not None:
        cols = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    props = ""
    if properties:
        body = ", ".join(f"'{k}' = '{_sql_text(v)}'" for k, v in properties.items())
        props = f" TBLPROPERTIES ({body})"
    with _CATALOG:  # jobs of one session may register the same table at once
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name}{cols} USING {fmt}{parts} LOCATION '{path}'{props}")
        if partitions:
            each = " ".join(f"PARTITION (`{partition_by}` = '{value}') LOCATION '{folder}'" for value, folder in partitions.items())
            spark.sql(f"ALTER TABLE {name} ADD {each}")
        spark.sql(f"REFRESH TABLE {name}")


def save_table(spark: SparkSession, df: DataFrame, name: str, path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Overwrite the files at ``path`` and register them as table ``name``; rerunning gives the same table."""
    write_overwrite(df, path, fmt, partition_by)
    register_table(spark, name, path, fmt, properties)


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """Write a new folder beside ``path`` and make it the table ``name``; frames that read the table before keep their files."""
    folder = f"{path}_versions/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    register_table(spark, name, folder)


def save_arrays(spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str) -> None:
    """Store named arrays, the fitted state of a job, as a new version in ``path``."""
    rows = [(name, list(x.shape), x.astype(float).ravel().tolist()) for name, x in arrays.items()]
    frame = spark.createDataFrame(rows, ARRAYS_SCHEMA)
    frame.coalesce(1).write.parquet(f"{path}/{time.time_ns()}-{uuid.uuid4().hex}")


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray] | None:
    """The newest complete version in ``path``, or None."""
    for version in reversed(child_names(spark, path)):
        if child_names(spark, f"{path}/{version}"):
            rows = spark.read.schema(ARRAYS_SCHEMA).parquet(f"{path}/{version}").collect()
            return {r.name: np.array(r["values"]).reshape(r["shape"]) for r in rows}
    return None


def create_table_as(spark: SparkSession, name: str, query: str, path: str) -> None:
    """Store the result of a SQL query as a Parquet table at ``path``."""
    save_table(spark, spark.sql(query), name, path)


def create_view(df: DataFrame, name: str) -> None:
    """Name a query for the session."""
    df.createOrReplaceTempView(name)


def _sql_text(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
