"""Promotion-response features of retail households.

Purchase lines are split into discount origins, flagged for five promotion events,
reduced to 28 metrics per household and normalised into 35 features. All steps are
native column expressions and shuffles on the grouping keys; nothing leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def adjust_transactions(lines: DataFrame) -> DataFrame:
    """List amount and discounts split by origin for every purchase line.

    Discounts are stored as zero or negative numbers. ``0.0 - x`` is used for negation
    so that a zero discount gives +0.0 rather than -0.0.
    """
    s = F.col("sales_amount").cast("double")
    d = F.col("discount_amount").cast("double")
    c = F.col("coupon_discount").cast("double")
    m = F.col("coupon_discount_match").cast("double")
    neg_c = F.lit(0.0) - _z(c)
    return lines.select(
        "household_id", "basket_id", "week_no", "day", "transaction_time", "store_id", "product_id",
        _z(s - d - c - m).alias("amount_list"),
        F.when(_z(m) == 0, neg_c).otherwise(F.lit(0.0)).alias("campaign_coupon_discount"),
        F.when(_z(m) != 0, neg_c).otherwise(F.lit(0.0)).alias("manuf_coupon_discount"),
        (F.lit(0.0) - _z(m)).alias("manuf_coupon_match_discount"),
        # The total subtracts the match, as the source formula does; no metric reads it.
        (F.lit(0.0) - _z(c - m)).alias("total_coupon_discount"),
        _z(F.lit(0.0) - d).alias("instore_discount"),
        _z(s).alias("amount_paid"),
        F.col("quantity").alias("units"),
    )


def targeted_products(campaigns: DataFrame, members: DataFrame, coupons: DataFrame, members_per_task: int = 10_000) -> DataFrame:
    """Distinct (household_id, product_id) pairs linked through a campaign the household received.

    Campaigns are few, so a join on campaign_id alone would leave most tasks idle and put a large campaign in
    one task. The members of a campaign are spread by household over as many salts as their number asks for,
    and its products are copied once per salt. A pair that several campaigns link is kept for the first of them
    alone, so that the pairs need no shuffle to be distinct.
    """
    earlier = lambda key: F.collect_list("campaign_id").over(Window.partitionBy(key).orderBy("campaign_id").rowsBetween(Window.unboundedPreceding, -1))
    known = campaigns.select("campaign_id").distinct()
    m = members.select("campaign_id", "household_id").distinct().join(known, "campaign_id", "left_semi")
    salts = m.groupBy("campaign_id").agg(F.ceil(F.count("*") / members_per_task).alias("_salts"))
    m = m.join(salts, "campaign_id").withColumn("_salt", F.pmod(F.xxhash64("household_id"), "_salts")).drop("_salts").withColumn("_received", earlier("household_id"))
    c = (coupons.select("campaign_id", "product_id").distinct().withColumn("_covering", earlier("product_id")).join(salts, "campaign_id")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))).drop("_salts"))
    return m.join(c, ["campaign_id", "_salt"]).where(~F.arrays_overlap("_received", "_covering")).select("household_id", "product_id")


def promotion_lines(adjusted: DataFrame, products: DataFrame, campaigns: DataFrame, members: DataFrame, coupons: DataFrame) -> DataFrame:
    """Adjusted lines of known products with five 0/1 promotion flags and the list amount.

    A line is targeted when a campaign that the household received covers the product. Each household and each
    product brings the set of its campaigns to the line, so the pairs of both are never made.
    """
    known = campaigns.select("campaign_id").distinct()
    sets = lambda table, key, name: (table.join(known, "campaign_id", "left_semi").where(F.col(key).isNotNull())
                                     .groupBy(key).agg(F.collect_set("campaign_id").alias(name)))
    prod = products.select("product_id", (F.col("brand") == F.lit("Private")).alias("_private")).join(sets(coupons, "product_id", "_covering"), "product_id", "left")
    targeted = F.coalesce(F.arrays_overlap("_covering", "_received"), F.lit(False))
    return (adjusted.join(prod, "product_id", "inner")
            .join(sets(members, "household_id", "_received"), "household_id", "left")
            .select(
                "household_id", "day", "basket_id", "product_id",
                targeted.cast("int").alias("campaign_targeted"),
                F.when(F.col("_private"), 1).otherwise(0).alias("private_label"),
                F.when(F.col("instore_discount") > 0, 1).otherwise(0).alias("instore_discount_applied"),
                F.when(F.col("campaign_coupon_discount") > 0, 1).otherwise(0).alias("campaign_coupon_redemption"),
                F.when(F.col("manuf_coupon_discount") > 0, 1).otherwise(0).alias("manuf_coupon_redemption"),
                "amount_list",
            ))


def campaign_response(adjusted: DataFrame, campaigns: DataFrame, members: DataFrame, coupons: DataFrame, days: int = 7) -> DataFrame:
    """Buyers, coupon users and list amount of each campaign, for households that were mailed and others.

    Campaign periods are indexed by product and span of ``days`` days. Purchases, summed per household, product
    and day, look up the campaigns that are open on their day, so a product that everybody buys is spread over
    its spans. A purchase counts for every campaign it fits.
    """
    period = ["campaign_id", "start_day", "end_day"]
    covered = coupons.select("campaign_id", "product_id").distinct()
    span = lambda day: F.floor(F.col(day) / days)
    index = (campaigns.select(*period).distinct().where("start_day <= end_day").join(covered, "campaign_id")
             .withColumn("_span", F.explode(F.sequence(span("start_day"), span("end_day"))))
             .groupBy("product_id", "_span").agg(F.collect_list(F.struct(*period)).alias("_open")))
    bought = adjusted.where("day IS NOT NULL").groupBy("household_id", "product_id", "day").agg(
        F.sum("amount_list").alias("amount"), F.max(F.col("campaign_coupon_discount") > 0).alias("coupon"))
    fitting = F.filter("_open", lambda c: (c.start_day <= F.col("day")) & (F.col("day") <= c.end_day))
    buyers = (bought.withColumn("_span", span("day")).join(index, ["product_id", "_span"])
              .select("household_id", "amount", "coupon", F.inline(fitting))
              .groupBy(*period, "household_id").agg(F.sum("amount").alias("amount"), F.max("coupon").alias("coupon")))
    mailed = members.select("campaign_id", "household_id").where("household_id IS NOT NULL").distinct().withColumn("_mailed", F.lit(True))
    response = buyers.join(mailed, ["campaign_id", "household_id"], "left").groupBy(*period).agg(
        F.count_if("_mailed").alias("mailed_buyers"), F.count_if(F.col("_mailed") & F.col("coupon")).alias("coupon_users"),
        F.sum(F.when(F.col("_mailed"), F.col("amount"))).alias("amount_list"),
        F.count(F.when(F.col("_mailed").isNull(), F.col("household_id"))).alias("not_mailed_buyers"))
    shoppers = adjusted.select("household_id").where("household_id IS NOT NULL").distinct().withColumn("_shops", F.lit(True))
    sizes = mailed.join(shoppers, "household_id", "left").groupBy("campaign_id").agg(F.count("*").alias("mailed"), F.count("_shops").alias("_mailed_shoppers"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return campaigns.select(*period).join(sizes, "campaign_id", "left").join(response, period, "left").select(
        "campaign_id", count("mailed"), count("mailed_buyers"), count("coupon_users"), F.coalesce("amount_list", F.lit(0.0)).alias("amount_list"),
        (F.lit(shoppers.count()) - F.coalesce("_mailed_shoppers", F.lit(0))).alias("not_mailed"), count("not_mailed_buyers"))


PROMOTION_FLAG_COLUMNS = ["campaign_targeted", "private_label", "instore_discount_applied",
                          "campaign_coupon_redemption", "manuf_coupon_redemption"]

# The 13 flag combinations measured per household: (metric suffix, flags that must all
# hold on the same line). T targeted, P private label, I in-store discount,
# C campaign coupon, M manufacturer coupon.
COMBINATIONS: list[tuple[str, tuple[str, ...]]] = [
    ("campaign_targeted", ("campaign_targeted",)),
    ("private_label", ("private_label",)),
    ("campaign_targeted_private_label", ("campaign_targeted", "private_label")),
    ("campaign_coupon_redemptions", ("campaign_coupon_redemption",)),
    ("campaign_coupon_redemptions_on_private_labels", ("campaign_coupon_redemption", "private_label")),
    ("manuf_coupon_redemptions", ("manuf_coupon_redemption",)),
    ("instore_discount_applied", ("instore_discount_applied",)),
    ("campaign_targeted_instore_discount_applied", ("campaign_targeted", "instore_discount_applied")),
    ("private_label_instore_discount_applied", ("private_label", "instore_discount_applied")),
    ("campaign_targeted_private_label_instore_discount_applied",
     ("campaign_targeted", "private_label", "instore_discount_applied")),
    ("campaign_coupon_redemption_instore_discount_applied",
     ("campaign_coupon_redemption", "instore_discount_applied")),
    ("campaign_coupon_redemption_private_label_instore_discount_applied",
     ("campaign_coupon_redemption", "private_label", "instore_discount_applied")),
    ("manuf_coupon_redemption_instore_discount_applied",
     ("manuf_coupon_redemption", "instore_discount_applied")),
]

METRIC_COLUMNS: list[str] = (
    ["purchase_dates"] + [f"pdates_{n}" for n, _ in COMBINATIONS]
    + ["amount_list"] + [f"amount_list_with_{n}" for n, _ in COMBINATIONS]
)


def household_metrics(lines: DataFrame) -> DataFrame:
    """28 metrics per household: distinct purchase days and list amount, overall and per combination.

    Two aggregation levels replace 14 distinct counts: first per (household, day) the
    maximum of each combination flag and the summed amounts, then per household the
    count of days with the flag and the total amounts. Combination flags are formed per
    line before reducing, so all flags of a combination hold on the same line. A NULL day
    contributes amounts but no purchase day.
    """
    combo = {n: F.least(*[F.col(f) for f in fs]) if len(fs) > 1 else F.col(fs[0]) for n, fs in COMBINATIONS}
    per_line = lines.select(
        "household_id", "day", "amount_list",
        *[combo[n].alias(f"_f_{n}") for n, _ in COMBINATIONS],
    )
    per_day = per_line.groupBy("household_id", "day").agg(
        F.sum("amount_list").alias("_amt"),
        *[F.max(f"_f_{n}").alias(f"_d_{n}") for n, _ in COMBINATIONS],
        *[F.sum(F.col(f"_f_{n}") * F.col("amount_list")).alias(f"_a_{n}") for n, _ in COMBINATIONS],
    )
    day_known = F.col("day").isNotNull()
    return per_day.groupBy("household_id").agg(
        F.count("day").cast("bigint").alias("purchase_dates"),
        *[F.sum(F.when(day_known, F.col(f"_d_{n}")).otherwise(0)).cast("bigint").alias(f"pdates_{n}")
          for n, _ in COMBINATIONS],
        F.coalesce(F.sum("_amt"), F.lit(0.0)).alias("amount_list"),
        *[F.coalesce(F.sum(f"_a_{n}"), F.lit(0.0)).alias(f"amount_list_with_{n}") for n, _ in COMBINATIONS],
    )


# Combinations kept as plain shares (no presence flag): P, I and PI. The in-store day
# share is left out of the feature set; its amount share is kept.
PLAIN_SHARES = {"private_label", "instore_discount_applied", "private_label_instore_discount_applied"}
DROPPED_DAY_SHARES = {"instore_discount_applied"}

FLAG_FEATURES = [f"has_pdates_{n}" for n, _ in COMBINATIONS if n not in PLAIN_SHARES]
DAY_SHARE_FEATURES = [f"pdates_{n}" for n, _ in COMBINATIONS if n not in DROPPED_DAY_SHARES]
AMOUNT_SHARE_FEATURES = [f"amount_list_with_{n}" for n, _ in COMBINATIONS]
SHARE_FEATURES = DAY_SHARE_FEATURES + AMOUNT_SHARE_FEATURES
FEATURE_COLUMNS = FLAG_FEATURES + SHARE_FEATURES


def household_features(metrics: DataFrame) -> DataFrame:
    """35 features per household: 10 presence flags and 25 shares of days or list amount.

    For zero-inflated combinations a ``has_`` flag records presence and both shares are
    NULL when the household has no day with the combination. Divisions by a zero total
    give NULL.
    """
    flags, days, amounts = [], [], []
    for n, _ in COMBINATIONS:
        present = F.col(f"pdates_{n}") > 0
        day_share = F.try_divide(F.col(f"pdates_{n}").cast("double"), F.col("purchase_dates").cast("double"))
        amt_share = F.try_divide(F.col(f"amount_list_with_{n}"), F.col("amount_list"))
        if n in PLAIN_SHARES:
            if n not in DROPPED_DAY_SHARES:
                days.append(day_share.alias(f"pdates_{n}"))
            amounts.append(amt_share.alias(f"amount_list_with_{n}"))
        else:
            flags.append(F.when(present, 1).otherwise(0).alias(f"has_pdates_{n}"))
            days.append(F.when(present, day_share).alias(f"pdates_{n}"))
            amounts.append(F.when(present, amt_share).alias(f"amount_list_with_{n}"))
    return metrics.select("household_id", *flags, *days, *amounts)
