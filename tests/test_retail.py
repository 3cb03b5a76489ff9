"""Retail jobs against SQL stating the expected result, on a generated scale and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duckdb_rows
from datafolder import data_root
from strata.operators import promotions
from strata.plans import retail

CASES = [
    ("targeted_products", retail.targeted_products, retail.TARGETED_PRODUCTS_SQL),
    ("promotion_flags", retail.promotion_flags, retail.PROMOTION_FLAGS_SQL),
    ("campaign_response", retail.campaign_response, retail.CAMPAIGN_RESPONSE_SQL),
    ("activity_span", retail.activity_span, retail.ACTIVITY_SPAN_SQL),
    ("household_key_overlap", retail.household_key_overlap, retail.HOUSEHOLD_KEY_OVERLAP_SQL),
    ("household_key_coverage", retail.household_key_coverage, retail.HOUSEHOLD_KEY_COVERAGE_SQL),
    ("income_code_lookup", retail.income_code_lookup, retail.INCOME_CODE_LOOKUP_SQL),
    ("product_catalog_distinct", retail.product_catalog_distinct, retail.PRODUCT_CATALOG_DISTINCT_SQL),
    ("household_theils_u", retail.household_theils_u, retail.HOUSEHOLD_THEILS_U_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, fn, sql):
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), sql, d)


def test_adjust_example_line(spark):
    from strata.operators.promotions import adjust_transactions

    rows = [(1, 1, 1, 1, 1, 10.0, 1, -1.0, 1, 1, -2.0, -0.5),
            (1, 1, 1, 1, 1, 10.0, 1, -1.0, 1, 1, -2.0, 0.0),
            (1, 1, 1, 1, 1, 10.0, 1, None, 1, 1, -2.0, 0.0)]
    schema = ("household_id bigint, basket_id bigint, day int, product_id bigint, quantity int, sales_amount float, "
              "store_id int, discount_amount float, transaction_time int, week_no int, coupon_discount float, "
              "coupon_discount_match float")
    out = adjust_transactions(spark.createDataFrame(rows, schema)).collect()
    a, b, c = out
    assert (a.amount_list, a.campaign_coupon_discount, a.manuf_coupon_discount, a.manuf_coupon_match_discount,
            a.total_coupon_discount) == (13.5, 0.0, 2.0, 0.5, 1.5)
    assert b.campaign_coupon_discount == 2.0 and b.manuf_coupon_discount == 0.0
    assert c.amount_list == 0.0


def test_ingest_is_idempotent(spark, sf_dir):
    first = {r.table_name: r.row_count for r in retail.retail_ingest(spark, sf_dir).collect()}
    second = {r.table_name: r.row_count for r in retail.retail_ingest(spark, sf_dir).collect()}
    assert first == second
    _, n = duckdb_rows("SELECT COUNT(*) FROM basket_lines", sf_dir)
    assert first["basket_lines"] == n[0][0]
    assert first["income_bracket_lookup"] == 12 and first["composition_lookup"] == 6


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    """Two households, three products; campaign 1 was sent to household 1 and covers product 10."""
    d = str(tmp_path_factory.mktemp("shop"))
    line = lambda hh, day, product, paid, instore=0.0, coupon=0.0, match=0.0: (hh, day, day, product, 1, paid, 1, instore, 900, 1, coupon, match)
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{d}/{name}.parquet")
    put("basket_lines", [line(1, 1, 10, 4.0), line(1, 1, 11, 3.0, instore=-1.0), line(1, 2, 10, 5.0, coupon=-1.0), line(2, 3, 10, 2.0, coupon=-1.0, match=-0.5)],
        "household_id long, basket_id long, day int, product_id long, quantity int, sales_amount float, store_id int, discount_amount float, "
        "transaction_time int, week_no int, coupon_discount float, coupon_discount_match float")
    put("products", [(10, "m", "d", "National", "c", "s", ""), (11, "m", "d", "Private", "c", "s", "")],
        "product_id long, manufacturer string, department string, brand string, commodity string, subcommodity string, size string")
    put("campaigns", [(1, "TypeA", 1, 9)], "campaign_id long, description string, start_day int, end_day int")
    put("campaign_members", [(1, 1, "TypeA"), (1, 1, "TypeA")], "household_id long, campaign_id long, description string")
    put("coupons", [("u", 10, 1)], "coupon_upc string, product_id long, campaign_id long")
    return d


def test_household_metrics_of_a_small_shop(spark, small_shop):
    rows = {r.household_id: r for r in retail.household_promotion_metrics(spark, small_shop).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one.purchase_dates, one.amount_list) == (2, 14.0) and (two.purchase_dates, two.amount_list) == (1, 3.5)
    assert (one.pdates_campaign_targeted, two.pdates_campaign_targeted) == (2, 0)
    assert (one.amount_list_with_campaign_coupon_redemptions, two.amount_list_with_manuf_coupon_redemptions) == (6.0, 3.5)
    assert (one.amount_list_with_private_label, two.amount_list_with_private_label) == (4.0, 0.0)
    top = retail.top_households_by_list_amount(spark, small_shop, k=1).collect()
    assert [r.household_id for r in top] == [1]


def test_campaign_response_of_a_small_shop(spark, small_shop):
    assert [tuple(r) for r in retail.campaign_response(spark, small_shop).collect()] == [(1, 1, 1, 1, 10.0, 1, 1)]


def test_shares_of_a_small_shop(spark, small_shop):
    one, two = sorted(retail.household_promotion_features(spark, small_shop).collect())
    assert (one.has_pdates_campaign_targeted, one.pdates_campaign_targeted, one.amount_list_with_campaign_targeted) == (1, 1.0, 10 / 14)
    assert (two.has_pdates_campaign_targeted, two.pdates_campaign_targeted, two.amount_list_with_campaign_targeted) == (0, None, None)
    assert (one.pdates_private_label, one.amount_list_with_private_label, two.pdates_private_label) == (0.5, 4 / 14, 0.0)
    assert (one.has_pdates_manuf_coupon_redemptions, two.pdates_manuf_coupon_redemptions) == (0, 1.0)
    recent = retail.household_promotion_features(spark, small_shop, first_day=2, last_day=2).collect()
    assert [(r.household_id, r.amount_list_with_campaign_coupon_redemptions) for r in recent] == [(1, 1.0)]


def test_targeted_pairs_are_not_shuffled(spark):
    """A pair of several campaigns appears once without an exchange of the pairs."""
    campaigns = spark.createDataFrame([(1,), (2,), (3,)], "campaign_id long")
    members = spark.createDataFrame([(h, c) for h in range(6) for c in (1, 2, 3, 99) if (h + c) % 3] * 2, "household_id long, campaign_id long")
    coupons = spark.createDataFrame([(p, c) for p in range(8) for c in (1, 2, 3, 99) if (p * c) % 4] * 2, "product_id long, campaign_id long")
    pairs = promotions.targeted_products(campaigns, members, coupons, members_per_task=2)
    want = {(h, p) for h in range(6) for p in range(8) if any((h + c) % 3 and (p * c) % 4 for c in (1, 2, 3))}
    assert sorted(map(tuple, pairs.collect())) == sorted(want)
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
