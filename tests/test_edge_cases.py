"""Hand-built inputs that pin the semantics of the order views and reports."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from basketlens.plans import anomalies, customers, quality, sales, views
from basketlens.sources.tables import load_tables
from conftest import make_tables, odd_folder


def _d(s):
    return dt.date.fromisoformat(s)


def _order(oid, cust=1, date="2024-01-10", total="100.00", status="Delivered", **kw):
    row = dict(order_id=oid, customer_id=cust, order_date=_d(date) if date else None, order_status=status,
               channel_id=1, order_total_gbp=D(total) if total is not None else None)
    row.update(kw)
    return row


def test_fan_out_multiplies_rows(spark):
    t = make_tables(
        spark,
        shop_orders=[_order(1)],
        payments=[dict(payment_id=i, order_id=1, payment_status="Paid", amount_paid_gbp=D("50.00")) for i in (1, 2)],
        shipments=[dict(shipment_id=i, order_id=1, shipped_date=_d("2024-01-11")) for i in (1, 2, 3)],
    )
    assert views.order_quality_flags(t.shop_orders, t.payments, t.shipments).count() == 6
    assert views.orders_clean(t.shop_orders, t.payments, t.shipments).count() == 12
    kpis = sales.executive_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments)).first()
    assert kpis.total_orders == 1
    assert kpis.gross_revenue_gbp == D("1200.00")


def test_net_revenue_depends_only_on_payment(spark):
    t = make_tables(
        spark,
        shop_orders=[_order(1), _order(2), _order(3, status="Cancelled"), _order(4), _order(5, total=None)],
        payments=[
            dict(payment_id=1, order_id=1, payment_status="FAILED", amount_paid_gbp=D("0.00")),
            dict(payment_id=3, order_id=3, payment_status="Paid", amount_paid_gbp=D("100.00")),
            dict(payment_id=4, order_id=4, payment_status="Refunded", amount_paid_gbp=D("100.00"),
                 refund_amount_gbp=D("120.00")),
            dict(payment_id=5, order_id=5, payment_status="failed", amount_paid_gbp=D("1.00")),
        ],
    )
    rows = views.orders_clean(t.shop_orders, t.payments, t.shipments).select("order_id", "net_revenue_gbp")
    got = {r.order_id: r.net_revenue_gbp for r in rows.collect()}
    assert got == {1: D("0.00"), 2: D("100.00"), 3: D("100.00"), 4: D("-20.00"), 5: D("0.00")}
    flags = {r.order_id: r for r in views.order_quality_flags(t.shop_orders, t.payments, t.shipments).collect()}
    assert flags[3].cancelled_but_paid_flag == 1 and flags[4].refund_mismatch_flag == 1
    facts = {r.order_id: r.net_sum for r in views.order_facts(t.shop_orders, t.payments, t.shipments).collect()}
    assert facts[5] == D("0.00")


def test_growth_uses_previous_listed_month(spark):
    orders = [_order(1, date="2024-01-05", total="100.00"), _order(2, date="2024-03-05", total="150.00"),
              _order(3, date="2024-04-05", total="0.00"), _order(4, date="2024-05-05", total="50.00")]
    t = make_tables(spark, shop_orders=orders)
    rows = sales.monthly_revenue_growth(views.order_facts(t.shop_orders, t.payments, t.shipments)).collect()
    assert [r.mom_growth_pct for r in rows] == [None, D("50.00"), D("-100.00"), None]


def test_percentile_forms_on_99_distinct_totals(spark):
    t = make_tables(spark, shop_orders=[_order(i, total=f"{i}.00") for i in range(1, 100)])
    above = anomalies.orders_above_percentile(t.shop_orders).collect()
    assert [r.order_id for r in above] == [99]
    assert anomalies.top_bucket_orders(t.shop_orders).count() == 0


def test_repeat_order_share_counts_rows_and_customer_rate_counts_customers(spark):
    orders = [_order(1, cust=1), _order(2, cust=1), _order(3, cust=1), _order(4, cust=2)]
    t = make_tables(spark, shop_orders=orders)
    facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
    assert sales.executive_kpis(facts).first().repeat_order_share == D("0.5000")
    assert customers.repeat_customer_rate(facts).first().repeat_customer_rate == D("0.5000")
    t2 = make_tables(spark, shop_orders=orders + [_order(5, cust=1)])
    facts2 = views.order_facts(t2.shop_orders, t2.payments, t2.shipments)
    assert sales.executive_kpis(facts2).first().repeat_order_share == D("0.6000")


def test_missing_counts_are_null_on_empty_input(spark):
    t = make_tables(spark)
    row = quality.missing_customer_fields(t.customers).first()
    assert row.customers_missing_city is None and row.customers_missing_email is None


def test_tab_is_not_padding(spark):
    t = make_tables(spark, reviews=[dict(review_id=1, review_text="\t"), dict(review_id=2, review_text="  "),
                                    dict(review_id=3, review_text=None), dict(review_id=4, review_text=" ok ")])
    assert quality.missing_review_text(t.reviews).first().reviews_missing_text == 2


def test_mean_is_rounded_once_from_the_exact_quotient(spark):
    orders = [_order(i, total="0.01", ship_region="X") for i in range(10000)]
    orders += [_order(20000 + i, total="0.00", ship_region="X") for i in range(10001)]
    t = make_tables(spark, shop_orders=orders)
    assert sales.avg_order_value_by_region(t.shop_orders).first().avg_order_value_gbp == D("0.00")


def test_rfm_recency_is_inverted_by_default(spark):
    orders = [_order(1, cust=1, date="2025-12-30", total="500.00"), _order(2, cust=1, date="2025-12-29"),
              _order(3, cust=2, date="2024-01-01", total="10.00"), _order(4, cust=3, date="2024-06-01", total="20.00"),
              _order(5, cust=4, date="2025-01-01", total="30.00")]
    t = make_tables(spark, shop_orders=orders)
    facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
    scores = {r.customer_id: r for r in customers.customer_rfm_scores(facts).collect()}
    assert scores[1].rfm_score == 9 and scores[1].customer_segment == "Loyal"
    fixed = {r.customer_id: r for r in customers.customer_rfm_scores(facts, recent_scores_high=True).collect()}
    assert fixed[1].rfm_score == 12 and fixed[1].customer_segment == "Champions"


def test_shipping_lags_keep_negative_and_null(spark):
    orders = [_order(i, date="2024-01-10") for i in (1, 2, 3, 4)]
    ships = [dict(shipment_id=1, order_id=1, shipped_date=_d("2024-01-08")),
             dict(shipment_id=2, order_id=2, shipped_date=_d("2024-01-13")),
             dict(shipment_id=3, order_id=3, shipped_date=_d("2024-01-14")),
             dict(shipment_id=4, order_id=4, shipped_date=None)]
    revs = [dict(review_id=i, order_id=i, rating=5) for i in (1, 2, 3, 4)]
    t = make_tables(spark, shop_orders=orders, shipments=ships, reviews=revs)
    from basketlens.plans import operations
    k = operations.shipping_speed_kpis(t.shipments, t.shop_orders).first()
    assert k.avg_days_to_ship == D("1.67") and k.late_dispatch_rate == D("0.2500")
    buckets = [(r.ship_lag_bucket, r.reviews) for r in
               operations.rating_by_shipping_delay(t.reviews, t.shipments, t.shop_orders).collect()]
    assert buckets == [("0-1 days", 1), ("2-3 days", 1), ("4-7 days", 1), ("8+ days", 1)]


def test_return_rate_can_exceed_one(spark):
    t = make_tables(
        spark,
        categories=[dict(category_id=1, category_name="Books", category_name_raw="Books")],
        products=[dict(product_id=1, category_id=1, cost_gbp=D("1.00"))],
        order_items=[dict(order_item_id=1, order_id=1, product_id=1, quantity=1, line_total_gbp=D("5.00"))],
        item_returns=[dict(return_id=1, order_item_id=1), dict(return_id=2, order_item_id=1)],
    )
    from basketlens.plans import operations
    enriched = views.order_items_enriched(t.order_items, t.products, views.categories_clean(t.categories))
    assert operations.return_rate_by_category(enriched, t.item_returns).first().return_rate == D("2.0000")


def test_missing_emails_collapse_to_one_survivor_each(spark):
    # Invented accounts for the test.
    rows = [dict(customer_id=i, email=e, is_duplicate_seed=0) for i, e in
            [(1, None), (2, None), (3, " "), (4, ""), (5, "A@x.com"), (6, " a@X.com ")]]
    t = make_tables(spark, customers=rows)
    got = {r.email_norm: r.customer_id for r in views.customers_dedup(t.customers).collect()}
    assert got == {None: 1, "": 3, "a@x.com": 5}
    dups = {r.email_norm: r.duplicate_count for r in quality.duplicate_customer_emails(t.customers).collect()}
    assert dups == {None: 2, "": 2, "a@x.com": 2}


def test_sequence_numbers_are_a_permutation_per_customer(spark, data_root):
    folder = odd_folder(data_root)
    t = load_tables(spark, folder)
    seq = views.order_customer_sequence(t.shop_orders, t.payments, t.shipments)
    per = seq.groupBy("customer_id_clean").agg(
        F.count(F.lit(1)).alias("n"), F.min("customer_order_sequence").alias("lo"),
        F.max("customer_order_sequence").alias("hi"), F.count_distinct("customer_order_sequence").alias("d"))
    bad = per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert bad.count() == 0
    # Orders come in (date, id) order: an order's numbers all precede the next order's numbers.
    spans = seq.groupBy("customer_id_clean", "order_date", "order_id").agg(
        F.min("customer_order_sequence").alias("lo"), F.max("customer_order_sequence").alias("hi"))
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id_clean").orderBy(F.col("order_date").asc_nulls_first(), "order_id")
    assert spans.withColumn("prev_hi", F.lag("hi").over(w)).where(F.col("prev_hi") >= F.col("lo")).count() == 0
    assert seq.count() == views.orders_clean(t.shop_orders, t.payments, t.shipments).count()


def test_percentile_candidates_fall_back_when_the_band_misses(spark, data_root):
    o = load_tables(spark, odd_folder(data_root)).shop_orders
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(anomalies.orders_above_percentile(o, accuracy=1)) == rows(anomalies.orders_above_percentile(o))
    assert rows(anomalies.top_bucket_orders(o, accuracy=1)) == rows(anomalies.top_bucket_orders(o))


def test_percentile_forms_with_heavy_ties(spark):
    orders = [_order(i, total="10.00") for i in range(300)] + [_order(1000 + i, total=None) for i in range(50)]
    t = make_tables(spark, shop_orders=orders)
    assert anomalies.orders_above_percentile(t.shop_orders).count() == 300
    top = anomalies.top_bucket_orders(t.shop_orders).collect()
    assert sorted(r.order_id for r in top) == list(range(297, 300))


def test_duplicate_accounts_merge_only_when_asked(spark):
    # Invented accounts for the test: 1 and 2 share an email, 2 is the known duplicate.
    t = make_tables(
        spark,
        customers=[dict(customer_id=1, email="a@x.com", is_duplicate_seed=0, first_name="A", last_name="B"),
                   dict(customer_id=2, email=" A@X.com", is_duplicate_seed=1, first_name="A", last_name="B")],
        shop_orders=[_order(1, cust=1), _order(2, cust=2), _order(3, cust=None)],
    )
    survivors = views.customers_dedup(t.customers)
    plain = views.order_facts(t.shop_orders, t.payments, t.shipments)
    merged = views.order_facts(t.shop_orders, t.payments, t.shipments, t.customers, merge_duplicates=True)
    assert [r.orders for r in customers.top_customers(survivors, plain).collect()] == [1]
    assert [r.orders for r in customers.top_customers(survivors, merged).collect()] == [2]
    assert sales.executive_kpis(plain).first().active_customers == 2
    assert sales.executive_kpis(merged).first().active_customers == 1
    rows = views.orders_clean(t.shop_orders, t.payments, t.shipments, t.customers, merge_duplicates=True)
    assert sorted((r.order_id, r.customer_id_clean) for r in rows.collect()) == [(1, 1), (2, 1), (3, None)]
