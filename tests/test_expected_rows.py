"""Reports over a handful of invented rows, compared with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from basketlens.functions.exprs import ratio
from basketlens.plans import anomalies, baskets, customers, ledger, models, operations, quality, sales, views
from basketlens.sources.schemas import TABLE_NAMES
from basketlens.sources.tables import load_table
from basketlens.sources.typed import load_with_constraint_quarantine
from conftest import make_tables


def _d(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 1 orders in January, February and April, customer 2 once; one order is a guest's."""
    order = lambda i, customer, date, total, status="Delivered", channel=1: dict(
        order_id=i, customer_id=customer, order_date=_d(date), order_total_gbp=D(total), order_status=status, channel_id=channel)
    line = lambda i, o, product, n, price, off="0.00": dict(
        order_item_id=i, order_id=o, product_id=product, quantity=n, unit_price_gbp=D(price), discount_gbp=D(off),
        line_total_gbp=n * D(price) - D(off))
    pay = lambda i, o, status, paid, back="0.00", method="Card": dict(
        payment_id=i, order_id=o, payment_status=status, amount_paid_gbp=D(paid), refund_amount_gbp=D(back), payment_method=method)
    ship = lambda i, o, sent, came: dict(shipment_id=i, order_id=o, shipped_date=_d(sent), delivered_date=_d(came))
    return make_tables(
        spark,
        categories=[dict(category_id=1, category_name="Toys ", category_name_raw="toys"), dict(category_id=2, category_name="Books", category_name_raw="book")],
        marketing_channels=[dict(channel_id=1, channel_name="Email"), dict(channel_id=2, channel_name="Search")],
        customers=[dict(customer_id=1, email="a@x.example", acquisition_channel_id=1, signup_date=_d("2023-01-01")),
                   dict(customer_id=2, email="b@x.example", acquisition_channel_id=1, signup_date=_d("2023-01-02")),
                   dict(customer_id=3, email="c@x.example", acquisition_channel_id=2, signup_date=_d("2023-01-03"))],
        products=[dict(product_id=10, product_name="Kite", category_id=1, cost_gbp=D("4.00")), dict(product_id=20, product_name="Atlas", category_id=2, cost_gbp=D("10.00"))],
        shop_orders=[order(1, 1, "2024-01-10", "20.00"), order(2, 1, "2024-02-09", "30.00"), order(3, 1, "2024-04-09", "50.00", channel=2),
                     order(4, 2, "2024-02-20", "40.00", "Cancelled"), order(5, None, "2024-02-21", "10.00")],
        order_items=[line(1, 1, 10, 2, "10.00"), line(2, 2, 20, 1, "30.00"), line(3, 3, 20, 2, "25.00"), line(4, 4, 10, 1, "10.00", "12.00")],
        payments=[pay(1, 1, "Paid", "20.00"), pay(2, 2, "Paid", "30.00", "35.00", method=" "), pay(3, 3, "Failed", "5.00", method=None),
                  pay(4, 4, "Paid", "40.00"), pay(5, 5, "failed", "0.00")],
        shipments=[ship(1, 1, "2024-01-09", "2024-01-12"), ship(2, 2, "2024-02-10", "2024-02-09"), ship(3, 3, "2024-04-10", "2024-04-12")],
    )


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or ["*"])).collect()), key=repr)


def _facts(t):
    return views.order_facts(t.shop_orders, t.payments, t.shipments)


def test_payment_and_shipment_exceptions(shop):
    assert quality.missing_payment_methods(shop.payments).first()[0] == 2
    assert _rows(quality.payment_exceptions(shop.payments, shop.shop_orders), "order_id") == [(2,), (3,)]
    assert _rows(quality.shipping_sequence_exceptions(shop.shipments, shop.shop_orders), "order_id") == [(1,), (2,)]
    assert _rows(quality.discount_exceptions(shop.order_items), "order_item_id") == [(4,)]


def test_orders_for_manual_review(shop):
    flags = views.order_quality_flags(shop.shop_orders, shop.payments, shop.shipments)
    # 1 was sent too early, 2 came before it was sent and refunds too much, 4 is cancelled but paid.
    assert {1, 2, 4} <= {r.order_id for r in anomalies.manual_review_orders(flags).collect()}
    assert 5 not in {r.order_id for r in anomalies.manual_review_orders(flags).collect()}


def test_category_and_product_revenue(shop):
    lines = views.order_items_enriched(shop.order_items, shop.products, views.categories_clean(shop.categories))
    found = _rows(sales.category_performance(lines), "category_name", "revenue_gbp", "units_sold")
    assert found == [("Books", D("80.00"), 3), ("Toys", D("18.00"), 3)]
    top = sales.top_products_by_revenue_share(lines).collect()
    assert [(r.product_id, r.revenue_gbp) for r in top] == [(20, D("80.00")), (10, D("18.00"))]


def test_customers_over_time(shop):
    facts = _facts(shop)
    kept = customers.cohort_retention(facts).collect()
    assert sorted(tuple(r)[1:] for r in kept) == [(0, 1), (0, 1), (1, 1), (3, 1)]
    channels = {r.channel_name: r for r in sales.channel_efficiency(facts, shop.marketing_channels).collect()}
    assert (channels["Email"].orders, channels["Email"].customers, channels["Email"].gross_revenue_gbp) == (4, 2, D("100.00"))
    assert channels["Search"].orders == 1


def test_large_sums_and_fine_percentiles(spark):
    sums = spark.createDataFrame([(D("30000000000000000000.03"), 2), (D("-5.00"), 1000), (D("1.00"), 0)], "n decimal(38,2), d long")
    got = [r[0] for r in sums.select(ratio(F.col("n"), F.col("d"), 2, num_scale=2)).collect()]
    assert got == [D("15000000000000000000.02"), D("-0.01"), None]
    money = spark.createDataFrame([(D("100000000000000000.01"), D("300000000000000000.00")), (D("-0.01"), D("0.08")), (D("5.00"), D("0.00"))],
                                  "n decimal(38,2), d decimal(38,2)")
    assert [r[0] for r in money.select(ratio(F.col("n"), F.col("d"), 2, 2, 2)).collect()] == [D("0.33"), D("-0.13"), None]
    orders = spark.range(1, 100_001).select(F.col("id").alias("order_id"), F.lit(1).alias("customer_id"), F.lit(_d("2024-01-01")).alias("order_date"),
                                            F.lit("Paid").alias("order_status"), F.col("id").cast("decimal(12,2)").alias("order_total_gbp"))
    assert anomalies.orders_above_percentile(orders, 0.99995).count() == 5


def test_later_returns_are_not_history(spark, shop):
    cut = _d("2024-03-01")
    back = lambda date: spark.createDataFrame([(1, 1, _d(date))], "return_id long, order_id long, return_date date")
    before, after = (models.customer_features(shop.customers, shop.shop_orders, back(d), shop.reviews, cut).where("customer_id = 1").first()
                     for d in ("2024-02-01", "2024-03-02"))
    assert (before.returns_before, after.returns_before) == (1.0, 0.0)


def test_ledger_gaps(spark):
    good = dict(order_id=1, subtotal_gbp=D("10.00"), discount_gbp=D("1.00"), shipping_fee_gbp=D("2.00"), order_total_gbp=D("11.00"))
    paid = dict(payment_id=1, order_id=1, amount_paid_gbp=D("11.00"))
    t = make_tables(spark, shop_orders=[good, good, dict(order_id=2, order_total_gbp=D("5.00")), dict(good, order_id=3)], payments=[paid, paid],
                    order_items=[dict(order_item_id=i, order_id=o, line_total_gbp=D("5.00")) for i, o in enumerate((1, 1, 3, 9))])
    assert _rows(ledger.order_ledger_reconciliation(t.shop_orders, t.order_items, t.payments), "order_id", "lines_gap_gbp", "total_gap_gbp", "paid_gap_gbp") == [
        (2, D("0.00"), D("5.00"), D("5.00")), (3, D("5.00"), D("0.00"), D("11.00"))]


def test_products_that_share_orders(spark):
    lines = [(1, 10), (1, 20), (1, 10), (2, 10), (3, 20), (3, 30), (None, 10), (4, None)]
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id long, product_id long"))
    assert sorted(map(tuple, found.collect())) == [(10, 20, 1, 2, 0.5, 0.75), (20, 10, 1, 2, 0.5, 0.75), (20, 30, 1, 2, 0.5, 1.5), (30, 20, 1, 1, 1.0, 1.5)]


def test_scores_use_only_what_was_known(spark, shop):
    cut = _d("2024-03-01")
    late = spark.createDataFrame([(1, 3, _d("2024-05-01"))], "return_id long, order_item_id long, return_date date")
    checkout = spark.createDataFrame([(1, "Phone", None, 5, 0)], "order_item_id long, device string, variants_in_basket int, seconds_on_page int, size_guide_opened int")
    risks = models.return_risk_by_date(shop.order_items, shop.products, shop.shop_orders, late, checkout, cut)
    assert _rows(risks) == [(1, "train", 0, 0.0), (2, "train", 0, 0.0), (3, "holdout", 1, 0.0), (4, "train", 0, 0.0)]
    again = models.repeat_purchase_by_date(shop.customers, shop.shop_orders, late.withColumn("order_id", F.lit(1)), shop.reviews, cut, 60)
    assert _rows(again) == [(1, 1, 0.0), (2, 0, 0.0)]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "c.csv").write_text("category_name,category_id,category_name_raw,category_code\nToys,7,toys,T\n")
    row = load_table(spark, "categories", str(tmp_path / "c.csv"), "csv").first()
    assert (row.category_id, row.category_code, row.category_name) == (7, "T", "Toys")
    (tmp_path / "d.csv").write_text("category_id\n7\n")
    with pytest.raises(ValueError, match="category_code"):
        load_table(spark, "categories", str(tmp_path / "d.csv"), "csv")


def test_first_stored_row_wins_across_files(spark, tmp_path):
    t = make_tables(spark)
    for name in TABLE_NAMES:
        if name != "customers":
            t.get(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = make_tables(spark, customers=[dict(customer_id=1, first_name="Ann")]).customers
    later = make_tables(spark, customers=[dict(customer_id=1, first_name="x" * 5000)] + [
        dict(customer_id=i, first_name=f"n{i}") for i in range(2, 3000)]).customers
    folder = tmp_path / "customers.parquet"
    folder.mkdir()
    pq.write_table(rows.toArrow(), folder / "part-0.parquet")
    pq.write_table(later.toArrow(), folder / "part-1.parquet")
    got = {(r.table_name, r.status): r.rows for r in load_with_constraint_quarantine(spark, str(tmp_path)).collect()}
    assert got["customers", "duplicate_key"] == 1 and got["customers", "accepted"] == 2999
    assert ("customers", "too_long") not in got


def test_repeat_rate_counts_surviving_accounts(spark, shop):
    twin = make_tables(spark, customers=[dict(customer_id=9, email=" A@X.example", acquisition_channel_id=2, signup_date=_d("2023-06-01"))]).customers
    survivors = views.customers_dedup(shop.customers.unionByName(twin))
    found = customers.repeat_rate_by_acquisition_channel(survivors, _facts(shop), shop.marketing_channels)
    assert _rows(found) == [("Email", 2, D("0.5000")), ("Search", 1, D("0.0000"))]


def test_category_names(spark):
    names = [("X ", " Home and Kitchen "), ("Y", "FASHION"), (" Toys ", "toyz"), ("Z", None), (None, "beauty"), ("W", "books and stationery"), ("Toys ", " toys")]
    t = make_tables(spark, categories=[dict(category_id=i, category_name=a, category_name_raw=b) for i, (a, b) in enumerate(names)])
    assert [r[1] for r in _rows(views.categories_clean(t.categories), "category_id", "category_name_clean")] == [
        "Home & Kitchen", "Fashion", "Toys", "Z", "Beauty", "Books & Stationery", "Toys"]
    assert _rows(quality.category_name_mismatches(t.categories), "category_id") == [(0,), (1,), (2,), (5,)]


def test_broken_keys_and_missing_fields(spark):
    t = make_tables(spark, marketing_channels=[dict(channel_id=1)], shop_orders=[dict(order_id=5, customer_id=8)], customers=[
        dict(customer_id=1, acquisition_channel_id=1, city=" ", email="a"), dict(customer_id=1, city="\t", email=""),
        dict(customer_id=None, city="Leeds"), dict(customer_id=3, acquisition_channel_id=9, email=" ")])
    assert _rows(quality.primary_key_violations(t)) == [("customers", "1", 2), ("customers", None, 1)]
    assert _rows(quality.foreign_key_violations(t)) == [("customers", "acquisition_channel_id", 3, 9), ("shop_orders", "customer_id", 5, 8)]
    assert {r[0]: r[1] for r in _rows(quality.table_row_counts(t)) if r[1]} == {"customers": 4, "marketing_channels": 1, "shop_orders": 1}
    assert _rows(quality.missing_customer_fields(t.customers)) == [(2, 3)]


def test_plain_order_lists(spark, shop):
    assert _rows(sales.above_average_orders(shop.shop_orders), "order_id") == [(3,), (4,)]
    assert [r.order_id for r in sales.top_orders(shop.shop_orders.unionByName(shop.shop_orders.where("order_id = 4").withColumn("order_id", F.lit(0))), 3).collect()] == [3, 0, 4]
    assert [tuple(r) for r in sales.orders_by_status(shop.shop_orders).collect()] == [("Delivered", 4), ("Cancelled", 1)]
    twice = [(None, "5.00"), (None, "5.00"), (1, "5.00"), (1, "6.00"), (1, "6.00"), (1, "6.00")]
    t = make_tables(spark, shop_orders=[dict(order_id=i, customer_id=c, order_date=_d("2024-01-01"), order_total_gbp=D(x)) for i, (c, x) in enumerate(twice)])
    assert [tuple(r) for r in anomalies.duplicate_order_signatures(t.shop_orders).collect()] == [
        (1, _d("2024-01-01"), D("6.00"), 3), (None, _d("2024-01-01"), D("5.00"), 2)]


def test_days_between_purchases(spark, shop):
    """Order 2 stands for two rows, the second of which follows the first on the same day."""
    orders = [(1, 7, _d("2024-01-01"), 1), (2, 7, _d("2024-01-11"), 2), (3, 8, _d("2024-01-05"), 1)]
    found = customers.purchase_cadence(spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, weight long"))
    assert _rows(found, "customer_id_clean", "order_id", "days_since_previous_order") == [(7, 2, 0), (7, 2, 10)]
    assert _rows(customers.customer_cadence_summary(shop.shop_orders)) == [(1, 3, D("45.00"), 60)]


def test_returns_refunds_and_products(spark, shop):
    back = [dict(return_id=i, order_id=o, order_item_id=line, return_reason=why, refund_gbp=money and D(money))
            for i, (o, line, why, money) in enumerate([(2, 1, "Late", "30.00"), (9, 1, "Late", "4.00"), (1, None, "Broken", None), (1, None, "Broken", "0.00"), (1, 77, None, None)])]
    t = make_tables(spark, item_returns=back, reviews=[dict(review_id=i, customer_id=1, product_id=20, rating=r) for i, r in enumerate((4, 5, None))])
    assert [tuple(r) for r in operations.return_reasons_ranked(t.item_returns).collect()] == [
        ("Broken", 2, D("0.00"), 1), ("Late", 2, D("34.00"), 1), (None, 1, None, 2)]
    assert _rows(operations.returns_refund_reconciliation(t.item_returns, shop.payments)) == [
        (2, D("30.00"), D("35.00"), D("5.00")), (9, D("4.00"), D("0.00"), D("-4.00"))]
    assert _rows(operations.product_scorecard(shop.products, shop.order_items, t.item_returns, t.reviews)) == [
        (10, 3, D("18.00"), 1, 2, 0, None), (20, 3, D("80.00"), 0, 0, 3, D("4.50"))]
    paid = {r.order_id: tuple(r)[1:] for r in operations.order_payment_summary(shop.payments.union(shop.payments)).collect()}
    assert paid[2] == (1, D("30.00"), D("35.00"), 0, D("-5.00")) and paid[5] == (1, D("0.00"), D("0.00"), 1, D("0.00"))
    profile = customers.customer_360_profile(shop.customers, views.customers_dedup(shop.customers), shop.shop_orders, t.item_returns, t.reviews)
    assert {tuple(r) for r in profile.where("customer_id != 2").collect()} == {
        (1, "a@x.example", 1, 3, _d("2024-01-10"), _d("2024-04-09"), D("100.00"), 4, 3, D("4.50")),
        (3, "c@x.example", 1, 0, None, None, D("0.00"), 0, 0, None)}


def test_merged_accounts_and_retention_shares(spark):
    t = make_tables(spark, customers=[dict(customer_id=i, email=e, is_duplicate_seed=twin, signup_date=_d("2023-01-01")) for i, e, twin in
                                      [(1, "A@x.example ", 1), (2, "a@x.example", 0), (3, "b@x.example", 0)]],
                    shop_orders=[dict(order_id=i, customer_id=c) for i, c in enumerate((1, 2, 3, None, 99))])
    merged = customers.customer_duplicate_merge(t.shop_orders, t.customers, views.customers_dedup(t.customers))
    assert _rows(merged) == [(0, 1, 2), (1, 2, 2), (2, 3, 3), (3, None, None), (4, 99, 99)]
    kept = spark.createDataFrame([("2024-01", 0, 3), ("2024-01", 2, 1), (None, 0, 9)], "cohort_month string, months_since_first_purchase int, active_customers long")
    assert _rows(customers.cohort_retention_rates(kept)) == [("2024-01", 0, 3, D("1.0000")), ("2024-01", 2, 1, D("0.3333"))]
