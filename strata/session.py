"""Session-level helpers: where stored tables and checkpoints live, and table reads.

Stored tables (feature tables, ingested tables, saved models) live under one root
folder. It is taken from the session setting ``strata.store.root`` when present,
otherwise it is a folder under the session's warehouse directory, which on a
cluster is shared storage. Lineage is cut with reliable checkpoints in the folder
named by ``spark.checkpoint.dir``; only when the session has none is one created
under the store root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "strata.store.root"


def _strip_trailing(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def store_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by this library."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = _strip_trailing(warehouse) + "/strata_store"
    return _strip_trailing(root)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one under the store only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder under the store for one run's intermediate output."""
    return f"{store_root(spark)}/_runs/{kind}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{_strip_trailing(data_dir)}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Functions that run inside tasks (``mapInPandas``, pandas UDFs) refer to helpers of
    this package; the package is zipped on the driver and handed to ``addPyFile``,
    which is how Spark distributes Python code to executors.
    """
    import os
    import tempfile
    import zipfile

    import strata

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(strata.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="strata-pyfiles-"), "strata.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
