"""Reports on small hand-worked tables, and the lazy sequence view against a plain window. All rows are made up."""

import datetime as dt
import re
from decimal import Decimal as D

from conftest import make_tables, odd_folder
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.plans import operations, quality, report, sales, views
from basketlens.sources.tables import load_tables


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_per_region_and_month(spark):
    order = lambda i, region, date, total: dict(order_id=i, ship_region=region, order_date=date, order_total_gbp=None if total is None else D(total))
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    t = make_tables(spark, shop_orders=[
        order(1, " North ", jan, "10.10"), order(1, " North ", jan, "10.10"), order(2, "North", jan, "0.05"), order(3, "north", jan, "1.00"),
        order(4, "North", feb, None), order(5, "  ", feb, "2.00"), order(6, None, feb, "3.00"), order(7, "North", None, "4.00")])
    assert rows_of(sales.region_month_revenue(t.shop_orders)) == [
        (None, "2025-02", 2, D("5.00")), ("North", None, 1, D("4.00")), ("North", "2025-01", 2, D("10.15")), ("North", "2025-02", 1, None),
        ("north", "2025-01", 1, D("1.00"))]


def test_carriers_are_compared_over_shipment_and_order_rows(spark):
    day = lambda n: dt.date(2025, 1, 30) + dt.timedelta(days=n)
    order = lambda i, n=0: dict(order_id=i, order_date=None if n is None else day(n))
    sent = lambda i, order_id, carrier, shipped, arrived: dict(
        shipment_id=i, order_id=order_id, carrier=carrier, shipped_date=None if shipped is None else day(shipped), delivered_date=None if arrived is None else day(arrived))
    t = make_tables(spark, shop_orders=[order(1), order(1), order(2, 2), order(3, None)], shipments=[
        sent(1, 1, " Swift", 4, 5), sent(2, 2, "SWIFT ", 5, None), sent(3, 3, "swift", 9, 11), sent(4, 2, " ", None, 4), sent(5, 2, None, 3, 3), sent(6, 8, "swift", 1, 2)])
    # Order 1 has two rows, so its shipment counts twice: lags 4, 4 and 3, transit times 1, 1 and 2.
    assert rows_of(operations.carrier_delivery_kpis(t.shipments, t.shop_orders)) == [
        ("swift", 3, D("3.67"), D("1.33"), D("0.5000")), (None, 2, D("1.00"), D("0.00"), D("0.0000"))]
    assert rows_of(operations.carrier_month_kpis(t.shipments, t.shop_orders)) == [
        (None, "2025-02", 2, D("1.00"), D("0.00"), D("0.0000")), ("swift", None, 1, None, D("2.00"), D("0.0000")),
        ("swift", "2025-01", 1, D("4.00"), D("1.00"), D("1.0000")), ("swift", "2025-02", 1, D("3.00"), None, D("0.0000"))]


def scored_tables(spark):
    """Every check finds a different number of faults."""
    date = dt.date(2025, 5, 5)
    return make_tables(
        spark,
        categories=[dict(category_id=i, category_name="Toys", category_name_raw=raw) for i, raw in enumerate(["toys ", "Games", "Toy", None])],
        customers=[dict(customer_id=i, city=city, email=email) for i, (city, email) in enumerate(
            [("York", "a@x.example"), (" ", "A@x.example "), (None, "b@x.example"), ("Leeds", None), ("", "B@X.example")])],
        products=[dict(product_id=1, category_id=77), dict(product_id=1, category_id=1)],
        shop_orders=[dict(order_id=1, order_date=date, order_status="s" * 300), dict(order_id=1, order_date=date)],
        order_items=[dict(order_item_id=1, order_id=1, product_id=1, quantity=1, unit_price_gbp=D("2.00"), discount_gbp=D("2.01")),
                     dict(order_item_id=2, order_id=5, product_id=6, quantity=1, unit_price_gbp=D("2.00"), discount_gbp=D("2.00"))],
        payments=[dict(payment_id=i, order_id=1, payment_method=method, amount_paid_gbp=D("1.00"), refund_amount_gbp=D(refund))
                  for i, (method, refund) in enumerate([(None, "2.00"), (" ", "2.00"), ("Card", "1.00"), ("", "0.00"), (None, "0.00")])],
        shipments=[dict(shipment_id=1, order_id=1, shipped_date=date - dt.timedelta(days=1)), dict(shipment_id=2, order_id=1, shipped_date=date)],
        reviews=[dict(review_id=i, review_text=text) for i, text in enumerate([None, " ", "", "fine", None, None])])


def test_scorecard_counts_every_check(spark):
    assert dict(rows_of(quality.quality_scorecard(scored_tables(spark)))) == {
        "primary_key_violations": 2, "foreign_key_violations": 3, "type_violations": 1, "duplicate_customer_emails": 2, "category_name_mismatches": 2,
        "payment_exceptions": 4, "shipping_sequence_exceptions": 2, "discount_exceptions": 1, "missing_customer_city": 3, "missing_customer_email": 1,
        "missing_payment_method": 4, "missing_review_text": 5}
    assert set(dict(rows_of(quality.quality_scorecard(make_tables(spark)))).values()) == {0}


def test_full_report_writes_each_result_as_its_own_report_gives_it(spark, tmp_path):
    t = scored_tables(spark)
    written = {r.report_name: r for r in report.full_business_report(spark, t, str(tmp_path / "report")).collect()}
    assert len(written) == 34
    counted = {name: written[name].rows for name in ("table_row_counts", "payment_exceptions", "discount_exceptions", "orders_by_status", "monthly_kpis")}
    assert counted == {"table_row_counts": 10, "payment_exceptions": 4, "discount_exceptions": 1, "orders_by_status": 2, "monthly_kpis": 1}
    assert rows_of(spark.read.parquet(written["missing_review_text"].path)) == [(5,)]


def test_sequence_view_equals_one_window_per_customer(spark, data_root):
    t = load_tables(spark, odd_folder(data_root))
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first(), "payment_status", "amount_paid_gbp", "refund_amount_gbp", "needs_review_flag"]
    plain = views.orders_clean(t.shop_orders, t.payments, t.shipments).withColumn(
        "customer_order_sequence", F.row_number().over(Window.partitionBy("customer_id_clean").orderBy(*order)))
    found = views.order_customer_sequence_view(t.shop_orders, t.payments, t.shipments)
    assert found.count() == plain.count() > 0
    assert found.exceptAll(plain).count() == 0
    # Rows are never dealt out by the customer alone: one customer's rows would meet in one task.
    alone = re.compile(r"hashpartitioning\(customer_id_clean#\d+L, \d+\)")
    assert alone.search(plain._jdf.queryExecution().executedPlan().toString())
    assert not alone.search(found._jdf.queryExecution().executedPlan().toString())
