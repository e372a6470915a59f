"""The demand forecast and the redacted copies, on hand-made rows and on the given tables. All people are made up."""

import datetime as dt
import os

from conftest import make_tables
from pyspark.sql import functions as F

from basketlens.plans import views
from basketlens.plans.customers import repeat_customer_rate
from basketlens.plans.demand import demand_forecast
from basketlens.plans.sales import executive_kpis
from basketlens.sources.redaction import enciphered, redact, redacted_release
from basketlens.sources.tables import load_tables

CUTOFF = dt.date(2025, 10, 1)


def test_forecast_on_hand_worked_rows(spark):
    # Lines: 2 in the quarter a year ago, 1 in the one before it, 1 in the last quarter; 4 lines and 26 units in two years.
    dates = {1: dt.date(2024, 7, 15), 2: dt.date(2024, 10, 1), 3: dt.date(2024, 12, 31), 4: dt.date(2025, 9, 30), 5: CUTOFF, 6: dt.date(2025, 12, 31),
             7: dt.date(2026, 1, 1), 8: None}
    lines = [(1, 1, 4), (2, 1, 6), (3, 2, 10), (4, 1, 6), (5, 1, 3), (5, 1, None), (6, 3, 2), (7, 1, 50), (8, 1, 50), (9, 1, 50), (4, None, 5)]
    t = make_tables(spark, products=[{"product_id": i} for i in (1, 2, 3, 4)],
                    shop_orders=[{"order_id": i, "order_date": d} for i, d in [*dates.items(), (4, dates[4]), (5, CUTOFF)]],
                    order_items=[{"order_item_id": i, "order_id": o, "product_id": p, "quantity": q} for i, (o, p, q) in enumerate(lines)])
    found = {r.product_id: (r.forecast_units, r.actual_units) for r in demand_forecast(t.products, t.order_items, t.shop_orders, CUTOFF, 92).collect()}
    assert found == {1: (16 * 2 / 4, 3), 2: (10 * 2 / 4, 0), 3: (0.0, 2), 4: (0.0, 0)}


def test_forecast_beats_repeating_the_last_quarter_and_sees_no_future(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.1"))
    found = demand_forecast(t.products, t.order_items, t.shop_orders, CUTOFF, 92).cache()
    earlier = t.shop_orders.where(F.col("order_date") < F.lit(CUTOFF))
    known = demand_forecast(t.products, t.order_items.join(earlier.select("order_id").distinct(), "order_id", "left_semi"), earlier, CUTOFF, 92)
    assert found.count() == t.products.count()
    assert found.select("product_id", "forecast_units").exceptAll(known.select("product_id", "forecast_units")).count() == 0
    last = demand_forecast(t.products, t.order_items, t.shop_orders, dt.date(2025, 7, 1), 92).select("product_id", F.col("actual_units").alias("last"))
    errors = found.join(last, "product_id").agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("own"),
                                                F.sum(F.abs(F.col("last") - F.col("actual_units"))).alias("naive")).first()
    assert errors.own <= 0.85 * errors.naive


def test_ids_are_enciphered_one_to_one(spark):
    ids = [None, 0, 1, -1, 2**63 - 1, -(2**63), *range(1000, 6000)]
    made = {}
    for secret in ("a", "b"):
        df = spark.createDataFrame([(i, secret) for i in ids], "customer_id long, _secret string")
        made[secret] = [r.customer_id for r in enciphered(df.coalesce(1), "customer_id").select("customer_id").collect()]
        assert made[secret][0] is None and len(set(made[secret])) == len(ids) and not set(made[secret][1:]) & set(ids)
    assert not set(made["a"][1:]) & set(made["b"][1:])


def test_emails_match_as_before(spark):
    people = [(1, "Ann@Example.com "), (2, "ann@example.com"), (3, "bob@example.com"), (4, "  "), (5, None)]
    t = make_tables(spark, customers=[{"customer_id": i, "email": e, "first_name": "Ann", "city": "Leeds "} for i, e in people])
    rows = redact("customers", t.customers, b"key").collect()
    a, b, c, blank, none = (r.email for r in rows)
    assert a == b != c and blank == "" and none is None
    assert {(r.first_name, r.city) for r in rows} == {(None, "Leeds ")}
    assert rows == redact("customers", t.customers, b"key").collect() != redact("customers", t.customers, b"other").collect()


def test_copies_hold_the_same_business_and_no_person(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "release")
    counts = {r.table_name: (r.row_count, r.redacted_values) for r in redacted_release(spark, folder, b"a secret", out).collect()}
    old, new = load_tables(spark, folder), load_tables(spark, out)
    figures = []
    for t in (old, new):
        facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
        figures.append((executive_kpis(facts).collect(), repeat_customer_rate(facts).collect(),
                        t.shop_orders.join(t.customers, "customer_id").count(), t.reviews.join(t.customers, "customer_id").count()))
    assert figures[0] == figures[1]
    assert len(counts) == 10 and counts["products"] == (old.products.count(), 0)
    filled = old.reviews.agg(F.count("customer_id") + F.count("review_title") + F.count("review_text")).first()[0]
    assert counts["reviews"] == (old.reviews.count(), filled)
    assert new.shop_orders.drop("customer_id").exceptAll(old.shop_orders.drop("customer_id")).count() == 0
    for name, column in (("customers", "customer_id"), ("customers", "email"), ("reviews", "review_text"), ("shop_orders", "customer_id")):
        assert new.get(name).where(f"cast({column} as string) <> ''").join(old.get(name).select(column), column).count() == 0
    assert not any(b"a secret" in p.read_bytes() for p in tmp_path.rglob("*") if p.is_file())
