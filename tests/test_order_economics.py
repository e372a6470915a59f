"""Line profit, order journeys, complaint words and recommendations, on hand-worked rows and against brute force. All rows are made up."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

from conftest import make_tables, odd_folder

from basketlens import jobs
from basketlens.plans import recommendations
from basketlens.plans.complaints import complaint_words
from basketlens.plans.journeys import order_journeys
from basketlens.plans.profit import order_line_profit
from basketlens.plans.recommendations import customer_product_recommendations
from basketlens.plans.views import categories_clean
from basketlens.sources.tables import load_tables

DAY = dt.date(2025, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_line_profit_shares_out_every_penny(spark):
    order = dict(order_id=1, order_status="Cancelled", discount_gbp=Decimal("1.00"))
    line = lambda i, total, order_id=1, quantity=1, product=7: dict(
        order_item_id=i, order_id=order_id, product_id=product, quantity=quantity, line_total_gbp=None if total is None else Decimal(total))
    t = make_tables(
        spark, shop_orders=[order, order, dict(order_id=2, discount_gbp=Decimal("0.05")), dict(order_id=3)],
        products=[dict(product_id=7, cost_gbp=Decimal("2.00")), dict(product_id=8)],
        order_items=[line(11, "10.00"), line(12, "10.00", quantity=3), line(13, "10.00"), line(14, "-5.00"), line(21, None, 2), line(22, "0.00", 2),
                     line(31, "4.00", 3, product=8), line(41, "4.00", 4), line(51, "4.00", None), line(52, "4.00", None, quantity=None)],
        item_returns=[dict(return_id=1, order_item_id=11, refund_gbp=Decimal("3.00")), dict(return_id=2, order_item_id=11, refund_gbp=Decimal("1.50")),
                      dict(return_id=3, order_item_id=12), dict(return_id=4)])
    rows = {r.order_item_id: r for r in order_line_profit(t.order_items, t.shop_orders, t.products, t.item_returns).collect()}
    assert len(rows) == 10
    assert [str(rows[i].order_discount_gbp) for i in (11, 12, 13, 14, 21, 22, 31, 41, 51)] == [
        "0.34", "0.33", "0.33", "0.00", "0.03", "0.02", "0.00", "0.00", "0.00"]
    assert [rows[i].profit_gbp for i in (11, 12, 14, 21, 31, 41, 52)] == [
        Decimal("3.16"), Decimal("3.67"), Decimal("-7.00"), None, None, Decimal("2.00"), None]
    assert (rows[11].order_status, rows[41].order_status, rows[11].refund_gbp, rows[12].cost_gbp) == ("Cancelled", None, Decimal("4.50"), Decimal("6.00"))


def test_line_profit_gives_away_each_whole_discount(spark, data_root):
    for folder in (odd_folder(data_root), os.path.join(data_root, "sf0.001")):
        t = load_tables(spark, folder)
        shares, lines = defaultdict(Decimal), 0
        for r in jobs.order_line_profit(spark, folder).collect():
            shares[r.order_id] += r.order_discount_gbp
            lines += 1
        assert lines == t.order_items.count()
        discounts = {r.order_id: r.discount_gbp or 0 for r in t.shop_orders.collect()}
        assert all(share == discounts.get(order_id, 0) for order_id, share in shares.items())


def test_journeys_sort_steps_and_merge_equal_neighbours(spark):
    order = lambda i, status=None, date=DAY: dict(order_id=i, order_status=status, order_date=date)
    pay = lambda i, n, status="Paid", amount="5.00": dict(
        payment_id=i * 10 + n, order_id=i, payment_date=dt.datetime.combine(day(n), dt.time(23)), payment_status=status,
        amount_paid_gbp=None if amount is None else Decimal(amount))
    t = make_tables(
        spark, shop_orders=[order(1, " Returned "), order(1, " Returned "), order(2, "returned"), order(3), order(4, date=None), order(5, date=None)],
        payments=[pay(1, 0, " FAILED"), pay(1, 1), pay(1, 2), pay(1, 2), pay(2, 0, "failed", None), pay(2, 3, None), pay(3, 1, "Pending", "0.00"), pay(9, 1)],
        shipments=[dict(shipment_id=1, order_id=1, shipped_date=day(2), delivered_date=day(4)), dict(shipment_id=2, order_id=2, shipped_date=day(3), delivered_date=day(3)),
                   dict(shipment_id=3, order_id=5, shipped_date=day(9), delivered_date=day(8)), dict(shipment_id=4, order_id=None, shipped_date=day(9))],
        item_returns=[dict(return_id=1, order_id=1, return_date=day(9)), dict(return_id=2, order_id=2, return_date=day(4))])
    rows = {(r.journey, r.order_status): r[2:] for r in order_journeys(t.shop_orders, t.payments, t.shipments, t.item_returns).collect()}
    assert rows == {
        ("ordered > payment failed > paid > shipped > delivered > returned", "returned"): (2, 6.5, 9),
        ("ordered", "unknown"): (1, 0.0, 0), ("", "unknown"): (1, None, None), ("delivered > shipped", "unknown"): (1, 1.0, 1)}


def test_journeys_equal_brute_force(spark, data_root):
    folder = odd_folder(data_root)
    t = load_tables(spark, folder)
    steps, status = defaultdict(list), {}
    for r in t.shop_orders.collect():
        status[r.order_id] = "unknown" if r.order_status is None else r.order_status.strip(" ").lower()
        steps[r.order_id].append((r.order_date, 0, "ordered"))
    for r in t.payments.collect():
        failed = (r.payment_status or "").strip(" ").lower() == "failed"
        if failed or (r.amount_paid_gbp or 0) > 0:
            steps[r.order_id].append((r.payment_date and r.payment_date.date(), 1 if failed else 2, "payment failed" if failed else "paid"))
    for r in t.shipments.collect():
        steps[r.order_id] += [(r.shipped_date, 3, "shipped"), (r.delivered_date, 4, "delivered")]
    for r in t.item_returns.collect():
        steps[r.order_id].append((r.return_date, 5, "returned"))
    expected = defaultdict(list)
    for order_id, state in status.items():
        dated = sorted(s for s in steps[order_id] if s[0] is not None)
        names = [s[2] for i, s in enumerate(dated) if i == 0 or dated[i - 1][2] != s[2]]
        expected[" > ".join(names), state].append((dated[-1][0] - dated[0][0]).days if dated else None)
    found = {(r.journey, r.order_status): r[2:] for r in jobs.order_journeys(spark, folder).collect()}
    assert found == {k: (len(v), None if None in v else float(median(v)), None if None in v else max(v)) for k, v in expected.items()}


def test_complaint_words_compare_with_the_category(spark):
    review = lambda i, rating, text, product=1: dict(review_id=i, rating=rating, review_text=text, product_id=product)
    t = make_tables(
        spark, categories=[dict(category_id=5, category_name=" Toys "), dict(category_id=6)],
        products=[dict(product_id=1, category_id=5), dict(product_id=2, category_id=6), dict(product_id=3)],
        reviews=[review(1, 1, "Broken, broken BROKENé toy_2"), review(2, 5, "good toy"), review(3, 4, None), review(4, 2, "toy"), review(5, 9, "broken"),
                 review(6, None, "broken"), review(7, 1, "late", 2), review(8, 3, "fine", 3), review(9, 1, "late हि", None)])
    rows = {(r[0], r[1]): r[2:] for r in complaint_words(t.reviews, t.products, categories_clean(t.categories)).collect()}
    assert rows == {("Toys", "broken"): (1, 1, 2.0), ("Toys", "brokené"): (1, 1, 2.0), ("Toys", "2"): (1, 1, 2.0), ("Toys", "toy"): (2, 3, 2 / 3 / 0.5),
                    (None, "late"): (2, 2, 1 / (2 / 3)), (None, "हि"): (1, 1, 1 / (2 / 3))}


def recommended(orders, items, active, count):
    """Brute force: exact fractions for every customer and product."""
    held = defaultdict(set)
    for order_id, product in items:
        if order_id is not None and product is not None:
            held[order_id].add(product)
    single, pair = Counter(p for s in held.values() for p in s), Counter((p, q) for s in held.values() for p in s for q in s if p != q)
    like = defaultdict(dict)
    for (p, q), n in pair.items():
        if n > 1 and q in active:
            like[p][q] = Fraction(n * n, single[p] * single[q])
    bought = defaultdict(set)
    for customer, order_id in orders:
        if customer is not None:
            bought[customer] |= held[order_id]
    out = {}
    for customer, mine in bought.items():
        best = defaultdict(Fraction)
        for p in mine:
            for q, score in like[p].items():
                if q not in mine:
                    best[q] = max(best[q], score)
        for i, (q, score) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:count], 1):
            out[customer, i] = (q, float(score))
    return out


def test_recommendations_equal_brute_force(spark, data_root):
    for folder, count in ((odd_folder(data_root), 10), (os.path.join(data_root, "sf0.001"), 3), (os.path.join(data_root, "sf0.001"), 10)):
        t = load_tables(spark, folder)
        found = customer_product_recommendations(t.shop_orders, t.order_items, t.products, count).collect()
        orders, items = t.shop_orders.select("customer_id", "order_id").collect(), t.order_items.select("order_id", "product_id").collect()
        expected = recommended(orders, items, {r.product_id for r in t.products.where("is_active = 1").collect()}, count)
        assert len(found) == len(expected)
        assert {(r.customer_id, r.position): (r.product_id, r.score) for r in found} == expected


def test_recommendations_of_many_buyers_and_ties(spark):
    # Eight products that share most of their orders in turn; ties are many, and one customer has bought nearly all.
    items = [dict(order_item_id=10 * o + i, order_id=o, product_id=p) for o in range(60) for i, p in enumerate({o % 8, o * o % 8, (o + 3) % 8, o // 8 % 8})]
    orders = [dict(order_id=o, customer_id=None if o == 5 else 1 if o < 12 else o % 17) for o in range(60)]
    t = make_tables(spark, order_items=items + items[:9], shop_orders=orders + orders[:3], products=[dict(product_id=p, is_active=int(p != 2)) for p in range(8)])
    found = customer_product_recommendations(t.shop_orders, t.order_items, t.products, 2).collect()
    expected = recommended([(o["customer_id"], o["order_id"]) for o in orders], [(i["order_id"], i["product_id"]) for i in items], set(range(8)) - {2}, 2)
    assert expected and {(r.customer_id, r.position): (r.product_id, r.score) for r in found} == expected


def test_recommendations_of_customers_split_into_slots_equal_brute_force(spark, data_root, monkeypatch):
    monkeypatch.setattr(recommendations, "SLOT", 3)
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    found = customer_product_recommendations(t.shop_orders, t.order_items, t.products, 4).collect()
    orders, items = t.shop_orders.select("customer_id", "order_id").collect(), t.order_items.select("order_id", "product_id").collect()
    active = {r.product_id for r in t.products.where("is_active = 1").collect()}
    assert {(r.customer_id, r.position): (r.product_id, r.score) for r in found} == recommended(orders, items, active, 4)


def test_recommendations_read_little_of_long_lists(spark):
    bought = spark.createDataFrame([(1, p, 20) for p in range(20)], "customer_id long, product_id long, purchases long")
    score = lambda p, place: 1 / (place + p / 100)
    similar = spark.createDataFrame([(p, 100 + 30 * p + i, (score(p, i), 0.0), score(p, i), i, i.bit_length()) for p in range(20) for i in range(1, 31)],
                                    "product_id long, other_id long, rank_key struct<a: double, b: double>, score double, place int, level int")
    found = recommendations.candidates(bought, similar, 10)
    assert sorted(r.product_id for r in found.collect()) == [101 + 30 * p for p in range(10)]
