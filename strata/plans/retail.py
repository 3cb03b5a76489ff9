"""Retail jobs: ingest, discount split, promotion flags, household metrics and features.

Each public function takes ``(spark, data_dir)``, reads the raw retail tables from
``data_dir`` with their declared schemas and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.operators import joins, profiling, promotions
from strata.session import store_root
from strata.sources import retail_ingest as ingest
from strata.sources import tables

RETAIL_DATABASE = "retail"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed read of one raw retail table."""
    return tables.typed_parquet_scan(spark, f"{data_dir.rstrip('/')}/{name}.parquet", ingest.RETAIL_SCHEMAS[name])


def retail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw tables and two lookups into the ``retail`` database; (table_name, row_count)."""
    return ingest.ingest_retail(spark, data_dir, RETAIL_DATABASE, f"{store_root(spark)}/{RETAIL_DATABASE}")


def retail_transactions_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted purchase lines, stored as ``retail.transactions_adj`` and read back."""
    adjusted = promotions.adjust_transactions(raw(spark, data_dir, "basket_lines"))
    tables.create_database(spark, RETAIL_DATABASE)
    name = f"{RETAIL_DATABASE}.transactions_adj"
    tables.save_table(spark, adjusted, name, f"{store_root(spark)}/{RETAIL_DATABASE}/transactions_adj")
    return spark.table(name)


def targeted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.targeted_products(raw(spark, data_dir, "campaigns"), raw(spark, data_dir, "campaign_members"),
                                        raw(spark, data_dir, "coupons"))


def promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _promotion_lines(spark, data_dir).drop("amount_list")


def _promotion_lines(spark: SparkSession, data_dir: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Flagged purchase lines, of all time or of a period; a line without day lies outside every period."""
    lines = raw(spark, data_dir, "basket_lines")
    if first_day is not None:
        lines = lines.where(F.col("day") >= first_day)
    if last_day is not None:
        lines = lines.where(F.col("day") <= last_day)
    others = [raw(spark, data_dir, name) for name in ("products", "campaigns", "campaign_members", "coupons")]
    return promotions.promotion_lines(promotions.adjust_transactions(lines), *others)


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How households bought a campaign's products and used its coupons while it ran, mailed or not."""
    others = [raw(spark, data_dir, name) for name in ("campaigns", "campaign_members", "coupons")]
    return promotions.campaign_response(promotions.adjust_transactions(raw(spark, data_dir, "basket_lines")), *others)


def household_activity(lines: DataFrame) -> DataFrame:
    """Last purchase day, number of purchase days and amount paid for each household; lines without day count for the amount only."""
    days = lines.groupBy("household_id", "day").agg(F.sum(F.col("sales_amount").cast("double")).alias("_paid"))
    return days.groupBy("household_id").agg(F.max("day").alias("last_day"), F.count("day").alias("purchase_days"),
                                            F.round(F.coalesce(F.sum("_paid"), F.lit(0.0)), 2).alias("amount_paid"))


def household_promotion_metrics(spark: SparkSession, data_dir: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """28 metrics per household: purchase days and list amount, overall and per promotion combination."""
    return promotions.household_metrics(_promotion_lines(spark, data_dir, first_day, last_day))


def household_promotion_features(spark: SparkSession, data_dir: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """35 features per household: 10 presence flags and 25 shares."""
    return promotions.household_features(household_promotion_metrics(spark, data_dir, first_day, last_day))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw(spark, data_dir, "basket_lines")
    return lines.agg(F.count_distinct("household_id").cast("bigint").alias("households"),
                     F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def household_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    o = joins.key_overlap(raw(spark, data_dir, "basket_lines"), raw(spark, data_dir, "campaign_members"),
                          "household_id")
    return o.select(F.col("in_a").alias("in_transactions"), F.col("in_b").alias("in_campaigns"), "in_both")


def household_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = joins.key_coverage(raw(spark, data_dir, "basket_lines"), raw(spark, data_dir, "campaign_members"),
                           raw(spark, data_dir, "households"), "household_id")
    return c.select(F.col("in_base").alias("in_transactions"), F.col("in_first").alias("in_campaigns"),
                    F.col("in_second").alias("in_households"), F.col("in_second").alias("transactions_households"),
                    F.col("in_both").alias("campaigns_households"), F.col("in_both").alias("in_all"))


def income_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = raw(spark, data_dir, "households")
    out = joins.join_lookup_default(hh, ingest.income_lookup(spark), "income_bracket", "income_bracket_numeric",
                                    "income_bracket_numeric")
    out = joins.join_lookup_default(out, ingest.composition_lookup(spark), "composition", "sort_order",
                                    "composition_sort_order")
    return out.select(*hh.columns, "income_bracket_numeric", "composition_sort_order")


def top_households_by_list_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` households with the largest total list amount, ties by smaller id.

    The limit is the feature here; ``orderBy().limit()`` plans a top-k per partition
    followed by a merge of k rows each, never a full sort.
    """
    m = household_promotion_metrics(spark, data_dir).select("household_id", "amount_list")
    top = m.orderBy(F.col("amount_list").desc(), F.col("household_id").asc()).limit(k)
    w = Window.orderBy(F.col("amount_list").desc(), F.col("household_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "household_id", "amount_list")


def product_catalog_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "products").groupBy("department", "commodity", "brand") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("products"))


def household_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = household_promotion_features(spark, data_dir)
    return profiling.correlation_matrix(feats, promotions.FEATURE_COLUMNS)


def household_theils_u(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = raw(spark, data_dir, "households")
    return profiling.theils_u(hh, [c for c in hh.columns if c != "household_id"])


# ---------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect) over the raw tables, used by the tests.

PROMOTION_FLAGS_SQL = """
SELECT l.household_id, l.day, l.basket_id, l.product_id,
  CAST(EXISTS (FROM campaigns a JOIN campaign_members m USING (campaign_id) JOIN coupons c USING (campaign_id)
               WHERE m.household_id = l.household_id AND c.product_id = l.product_id) AS INTEGER) AS campaign_targeted,
  CAST(COALESCE(p.brand = 'Private', FALSE) AS INTEGER) AS private_label,
  CAST(COALESCE(discount_amount, 0) < 0 AS INTEGER) AS instore_discount_applied,
  CAST(COALESCE(coupon_discount_match, 0) = 0 AND COALESCE(coupon_discount, 0) < 0 AS INTEGER) AS campaign_coupon_redemption,
  CAST(COALESCE(coupon_discount_match, 0) <> 0 AND COALESCE(coupon_discount, 0) < 0 AS INTEGER) AS manuf_coupon_redemption
FROM basket_lines l JOIN products p USING (product_id)
"""

CAMPAIGN_RESPONSE_SQL = """
WITH lines AS (
  SELECT household_id, product_id, day, COALESCE(coupon_discount_match, 0) = 0 AND COALESCE(coupon_discount, 0) < 0 AS coupon,
    COALESCE(CAST(sales_amount AS DOUBLE) - discount_amount - coupon_discount - coupon_discount_match, 0) AS amount
  FROM basket_lines),
hits AS (
  SELECT a.campaign_id, l.*, l.household_id IN (SELECT m.household_id FROM campaign_members m WHERE m.campaign_id = a.campaign_id) AS mailed
  FROM campaigns a JOIN lines l ON l.day BETWEEN a.start_day AND a.end_day
  WHERE l.product_id IN (SELECT c.product_id FROM coupons c WHERE c.campaign_id = a.campaign_id))
SELECT a.campaign_id,
  (SELECT COUNT(DISTINCT household_id) FROM campaign_members m WHERE m.campaign_id = a.campaign_id) AS mailed,
  (SELECT COUNT(DISTINCT household_id) FROM hits h WHERE h.campaign_id = a.campaign_id AND mailed) AS mailed_buyers,
  (SELECT COUNT(DISTINCT household_id) FROM hits h WHERE h.campaign_id = a.campaign_id AND mailed AND coupon) AS coupon_users,
  COALESCE((SELECT SUM(amount) FROM hits h WHERE h.campaign_id = a.campaign_id AND mailed), 0) AS amount_list,
  (SELECT COUNT(DISTINCT household_id) FROM basket_lines) - (SELECT COUNT(DISTINCT household_id) FROM campaign_members m
    WHERE m.campaign_id = a.campaign_id AND household_id IN (SELECT household_id FROM basket_lines)) AS not_mailed,
  (SELECT COUNT(DISTINCT household_id) FROM hits h WHERE h.campaign_id = a.campaign_id AND NOT mailed) AS not_mailed_buyers
FROM campaigns a
"""

TARGETED_PRODUCTS_SQL = """
SELECT DISTINCT m.household_id, c.product_id
FROM campaigns a
JOIN campaign_members m ON a.campaign_id = m.campaign_id
JOIN coupons c ON a.campaign_id = c.campaign_id
"""

ACTIVITY_SPAN_SQL = """
SELECT CAST(COUNT(DISTINCT household_id) AS BIGINT) AS households, MIN(day) AS first_day, MAX(day) AS last_day
FROM basket_lines
"""

HOUSEHOLD_KEY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT household_id FROM basket_lines),
     b AS (SELECT DISTINCT household_id FROM campaign_members)
SELECT CAST((SELECT COUNT(*) FROM a) AS BIGINT) AS in_transactions,
       CAST((SELECT COUNT(*) FROM b) AS BIGINT) AS in_campaigns,
       CAST((SELECT COUNT(*) FROM a JOIN b USING (household_id)) AS BIGINT) AS in_both
"""

HOUSEHOLD_KEY_COVERAGE_SQL = """
WITH base AS (SELECT DISTINCT household_id FROM basket_lines),
     c AS (SELECT DISTINCT household_id FROM campaign_members),
     h AS (SELECT DISTINCT household_id FROM households),
     j AS (SELECT base.household_id, c.household_id AS ch, h.household_id AS hh
           FROM base LEFT JOIN c ON base.household_id = c.household_id
                     LEFT JOIN h ON base.household_id = h.household_id)
SELECT CAST(COUNT(*) AS BIGINT) AS in_transactions,
       CAST(COUNT(ch) AS BIGINT) AS in_campaigns,
       CAST(COUNT(hh) AS BIGINT) AS in_households,
       CAST(COUNT(hh) AS BIGINT) AS transactions_households,
       CAST(COUNT(*) FILTER (WHERE ch IS NOT NULL AND hh IS NOT NULL) AS BIGINT) AS campaigns_households,
       CAST(COUNT(*) FILTER (WHERE ch IS NOT NULL AND hh IS NOT NULL) AS BIGINT) AS in_all
FROM j
"""

INCOME_CODE_LOOKUP_SQL = """
SELECT household_id, age_bracket, marital_status, income_bracket, homeownership, composition, size_category,
  child_category,
  CAST(CASE income_bracket WHEN 'Under 15K' THEN 0 WHEN '15-24K' THEN 15 WHEN '25-34K' THEN 25
    WHEN '35-49K' THEN 35 WHEN '50-74K' THEN 50 WHEN '75-99K' THEN 75 WHEN '100-124K' THEN 100
    WHEN '125-149K' THEN 125 WHEN '150-174K' THEN 150 WHEN '175-199K' THEN 175 WHEN '200-249K' THEN 200
    WHEN '250K+' THEN 250 ELSE -1 END AS INTEGER) AS income_bracket_numeric,
  CAST(CASE composition WHEN 'Single Female' THEN 0 WHEN 'Single Male' THEN 1 WHEN '1 Adult Kids' THEN 2
    WHEN '2 Adults Kids' THEN 3 WHEN '2 Adults No Kids' THEN 4 WHEN 'Unknown' THEN 5 ELSE -1 END AS INTEGER)
    AS composition_sort_order
FROM households
"""

PRODUCT_CATALOG_DISTINCT_SQL = """
SELECT department, commodity, brand, CAST(COUNT(*) AS BIGINT) AS products
FROM products GROUP BY department, commodity, brand
"""

HOUSEHOLD_THEILS_U_SQL = """
WITH hh AS (SELECT * FROM households),
cols AS (SELECT unnest(['age_bracket','marital_status','income_bracket','homeownership','composition',
                        'size_category','child_category']) AS c),
long AS (
  SELECT household_id, 'age_bracket' AS c, age_bracket AS v FROM hh UNION ALL
  SELECT household_id, 'marital_status', marital_status FROM hh UNION ALL
  SELECT household_id, 'income_bracket', income_bracket FROM hh UNION ALL
  SELECT household_id, 'homeownership', homeownership FROM hh UNION ALL
  SELECT household_id, 'composition', composition FROM hh UNION ALL
  SELECT household_id, 'size_category', size_category FROM hh UNION ALL
  SELECT household_id, 'child_category', child_category FROM hh),
pairs AS (
  SELECT a.c AS x, b.c AS y, a.v AS vx, b.v AS vy
  FROM long a JOIN long b ON a.household_id = b.household_id AND a.c <> b.c
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
joint AS (SELECT x, y, vx, vy, COUNT(*)::DOUBLE AS c FROM pairs GROUP BY ALL),
n AS (SELECT x, y, SUM(c) AS n, SUM(c * ln(c)) AS sj FROM joint GROUP BY ALL),
mx AS (SELECT x, y, SUM(c * ln(c)) AS sx FROM (SELECT x, y, vx, SUM(c) AS c FROM joint GROUP BY ALL) GROUP BY ALL),
my AS (SELECT x, y, SUM(c * ln(c)) AS sy FROM (SELECT x, y, vy, SUM(c) AS c FROM joint GROUP BY ALL) GROUP BY ALL),
h AS (SELECT n.x, n.y, ln(n) - sj / n AS hxy, ln(n) - sx / n AS hx, ln(n) - sy / n AS hy
      FROM n JOIN mx USING (x, y) JOIN my USING (x, y))
SELECT x, y, CASE WHEN hx <= 1e-15 THEN 1.0 ELSE greatest(0.0, least(1.0, (hx + hy - hxy) / hx)) END AS u FROM h
"""
