"""Retail ingest: typed reads of the six raw retail tables into registered tables.

Each raw table is read with its declared schema (bound by column name), written over
the stored table of the same name and registered in the catalog. Two literal lookups
give ordinal codes for income brackets and household compositions. Rerunning
overwrites the same folders, so the stored tables and counts do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import tables

# Declared schemas of the raw retail tables.
RETAIL_SCHEMAS: dict[str, str] = {
    "basket_lines": (
        "household_id BIGINT, basket_id BIGINT, day INT, product_id BIGINT, quantity INT, "
        "sales_amount FLOAT, store_id INT, discount_amount FLOAT, transaction_time INT, "
        "week_no INT, coupon_discount FLOAT, coupon_discount_match FLOAT"
    ),
    "products": (
        "product_id BIGINT, manufacturer STRING, department STRING, brand STRING, "
        "commodity STRING, subcommodity STRING, size STRING"
    ),
    "households": (
        "household_id BIGINT, age_bracket STRING, marital_status STRING, income_bracket STRING, "
        "homeownership STRING, composition STRING, size_category STRING, child_category STRING"
    ),
    "campaigns": "campaign_id BIGINT, description STRING, start_day INT, end_day INT",
    "campaign_members": "household_id BIGINT, campaign_id BIGINT, description STRING",
    "coupons": "coupon_upc STRING, product_id BIGINT, campaign_id BIGINT",
}

# Income brackets in order, each with the lower bound of the bracket in thousands.
INCOME_BRACKETS: list[tuple[int, str]] = [
    (0, "Under 15K"), (15, "15-24K"), (25, "25-34K"), (35, "35-49K"), (50, "50-74K"),
    (75, "75-99K"), (100, "100-124K"), (125, "125-149K"), (150, "150-174K"), (175, "175-199K"),
    (200, "200-249K"), (250, "250K+"),
]

# Household compositions in their sort order 0-5.
COMPOSITIONS: list[tuple[int, str]] = [
    (0, "Single Female"), (1, "Single Male"), (2, "1 Adult Kids"), (3, "2 Adults Kids"),
    (4, "2 Adults No Kids"), (5, "Unknown"),
]


def income_lookup(spark: SparkSession) -> DataFrame:
    return tables.inline_table(spark, INCOME_BRACKETS, "income_bracket_numeric INT, income_bracket STRING")


def composition_lookup(spark: SparkSession) -> DataFrame:
    return tables.inline_table(spark, COMPOSITIONS, "sort_order INT, composition STRING")


def ingest_retail(spark: SparkSession, raw_dir: str, database: str, target_root: str) -> DataFrame:
    """Load every raw retail table into ``database`` under ``target_root``; return (table_name, row_count)."""
    tables.create_database(spark, database)
    written: list[str] = []
    for name, schema in RETAIL_SCHEMAS.items():
        df = tables.typed_parquet_scan(spark, f"{raw_dir.rstrip('/')}/{name}.parquet", schema)
        tables.save_table(spark, df, f"{database}.{name}", f"{target_root}/{name}")
        written.append(name)
    for name, df in (("income_bracket_lookup", income_lookup(spark)),
                     ("composition_lookup", composition_lookup(spark))):
        tables.save_table(spark, df.coalesce(1), f"{database}.{name}", f"{target_root}/{name}")
        written.append(name)
    counts = None
    for name in written:
        one = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
