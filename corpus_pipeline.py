"""From raw documents to packed training sequences, in stages that can each be rerun on their own.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from ``folder``. Every stage takes the
documents that the one before it kept, and its result is written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, near_duplicates, packing, quality, secrets
from strata.llm.files import scratch_folder
from strata.session import read_table, ship_package


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text or are toxic."""
    ship_package(spark)
    labels = read_table(spark, folder, "labels")
    return quality.keep_accepted(docs, quality.trusted(labels), quality.toxic(labels))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    ship_package(spark)
    return near_duplicates.keep_one_of_each(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    ship_package(spark)
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def secret_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; ``n_chars`` follows the text."""
    ship_package(spark)
    return secrets.redact_secrets(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token ids in training sequences."""
    ship_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    target = scratch_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
