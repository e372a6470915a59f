"""Predictive scores reach a useful held-out AUC when the made-up data carries a signal."""

import datetime as dt
import random
from decimal import Decimal as D

from basketlens.plans import models
from conftest import make_tables


def test_return_risk_learns_a_planted_signal(spark):
    # Made-up lines: heavily discounted lines are usually returned, others rarely.
    rng = random.Random(11)
    start = dt.date(2024, 1, 1)
    orders, items, returns = [], [], []
    for i in range(600):
        day = start + dt.timedelta(days=i % 700)
        orders.append(dict(order_id=i, customer_id=i % 50, order_date=day, channel_id=1, order_total_gbp=D("50.00")))
        discount = D("40.00") if i % 3 == 0 else D("1.00")
        items.append(dict(order_item_id=i, order_id=i, product_id=1, quantity=1, unit_price_gbp=D("50.00"),
                          discount_gbp=discount, line_total_gbp=D("50.00") - discount))
        if (i % 3 == 0 and rng.random() < 0.85) or (i % 3 != 0 and rng.random() < 0.05):
            returns.append(dict(return_id=i, order_id=i, order_item_id=i))
    t = make_tables(spark, shop_orders=orders, order_items=items, item_returns=returns,
                    products=[dict(product_id=1, category_id=1, cost_gbp=D("20.00"))])
    scored = models.return_risk_model(t.order_items, t.products, t.shop_orders, t.item_returns)
    assert scored.count() == 600
    assert scored.where("held_out = 1").count() > 50
    assert models.held_out_auc(scored) > 0.85


def test_propensity_ranks_regular_buyers_above_one_off_buyers(spark):
    # Made-up customers: even ids order every two weeks, odd ids ordered once long ago.
    rows, oid = [], 0
    customers = [dict(customer_id=c, signup_date=dt.date(2023, 1, 1), customer_type="Retail") for c in range(80)]
    for c in range(80):
        if c % 2 == 0:
            for k in range(0, 700, 14):
                rows.append(dict(order_id=oid, customer_id=c, order_date=dt.date(2024, 1, 1) + dt.timedelta(days=k + c % 7),
                                 order_total_gbp=D("20.00")))
                oid += 1
        else:
            rows.append(dict(order_id=oid, customer_id=c, order_date=dt.date(2024, 2, 1) + dt.timedelta(days=c),
                             order_total_gbp=D("20.00")))
            oid += 1
    t = make_tables(spark, customers=customers, shop_orders=rows)
    scored = models.repeat_purchase_propensity(t.customers, t.shop_orders, t.item_returns, t.reviews)
    assert scored.count() == 80
    assert models.propensity_check_auc(scored) > 0.9
    p = {r.customer_id: r.propensity for r in scored.collect()}
    assert min(p[c] for c in range(0, 80, 2)) > max(p[c] for c in range(1, 80, 2))
