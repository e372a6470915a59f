"""Reference SQL (DuckDB) for the fulfilment, returns and payment reconciliation reports."""

from basketlens.plans.sql_helpers import exact_round, money


_PAIRS = """
p AS (SELECT s.shipment_id, s.carrier, datediff('day', o.order_date, s.shipped_date) AS lag,
             datediff('day', s.shipped_date, s.delivered_date) AS transit
      FROM shipments s JOIN shop_orders o ON o.order_id = s.order_id)"""

_SPEED = f"""
       {exact_round('sum(lag)', 'count(lag)', 2)} AS avg_days_to_ship,
       {exact_round('sum(transit)', 'count(transit)', 2)} AS avg_days_in_transit,
       {exact_round('sum(CASE WHEN lag > 3 THEN 1 ELSE 0 END)', 'count(*)', 4)} AS late_dispatch_rate"""

SHIPPING_SPEED_KPIS_SQL = f"WITH {_PAIRS} SELECT {_SPEED} FROM p"

CARRIER_DELIVERY_KPIS_SQL = f"""
WITH {_PAIRS}
SELECT CASE WHEN lower(trim(carrier)) = '' THEN NULL ELSE lower(trim(carrier)) END AS carrier,
       CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments, {_SPEED}
FROM p GROUP BY 1 ORDER BY shipments DESC
"""

CARRIER_MONTH_KPIS_SQL = f"""
WITH p AS (SELECT s.shipment_id, s.carrier, o.order_date, datediff('day', o.order_date, s.shipped_date) AS lag,
                  datediff('day', s.shipped_date, s.delivered_date) AS transit
           FROM shipments s JOIN shop_orders o ON o.order_id = s.order_id)
SELECT CASE WHEN lower(trim(carrier)) = '' THEN NULL ELSE lower(trim(carrier)) END AS carrier,
       strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments, {_SPEED}
FROM p GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


RETURN_REASONS_RANKED_SQL = f"""
WITH g AS (SELECT return_reason, CAST(count(*) AS BIGINT) AS returns_count,
                  {money('sum(refund_gbp)')} AS refund_value_gbp
           FROM item_returns GROUP BY return_reason)
SELECT *, CAST(dense_rank() OVER (ORDER BY returns_count DESC) AS INTEGER) AS return_reason_rank
FROM g ORDER BY return_reason_rank
"""

PRODUCT_SCORECARD_SQL = f"""
WITH rl AS (SELECT order_item_id, count(*) AS n FROM item_returns GROUP BY 1),
la AS (SELECT oi.product_id, sum(oi.quantity) AS units, sum(oi.line_total_gbp) AS revenue,
              sum(CASE WHEN rl.n > 0 THEN 1 ELSE 0 END) AS returned, sum(coalesce(rl.n, 0)) AS records
       FROM order_items oi LEFT JOIN rl ON rl.order_item_id = oi.order_item_id GROUP BY 1),
va AS (SELECT product_id, count(*) AS reviews, {exact_round('sum(rating)', 'count(rating)', 2)} AS avg_rating
       FROM reviews GROUP BY 1)
SELECT p.product_id, CAST(coalesce(la.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(la.revenue, 0) AS DECIMAL(38,2)) AS revenue_gbp,
       CAST(coalesce(la.returned, 0) AS BIGINT) AS returned_lines,
       CAST(coalesce(la.records, 0) AS BIGINT) AS return_records,
       CAST(coalesce(va.reviews, 0) AS BIGINT) AS reviews, va.avg_rating
FROM products p LEFT JOIN la ON la.product_id = p.product_id LEFT JOIN va ON va.product_id = p.product_id
"""

ORDER_PAYMENT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(DISTINCT payment_id) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount_paid_gbp), 0) AS DECIMAL(38,2)) AS paid_gbp,
       CAST(coalesce(sum(refund_amount_gbp), 0) AS DECIMAL(38,2)) AS refunded_gbp,
       CAST(sum(CASE WHEN lower(trim(payment_status)) = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_payments,
       CAST(coalesce(sum(amount_paid_gbp), 0) - coalesce(sum(refund_amount_gbp), 0) AS DECIMAL(38,2)) AS net_paid_gbp
FROM d GROUP BY order_id
"""

RETURNS_REFUND_RECONCILIATION_SQL = """
WITH ids AS (SELECT order_id FROM item_returns WHERE order_id IS NOT NULL
             UNION SELECT order_id FROM payments WHERE order_id IS NOT NULL),
r AS (SELECT order_id, sum(refund_gbp) AS v FROM item_returns GROUP BY 1),
p AS (SELECT order_id, sum(refund_amount_gbp) AS v FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
j AS (SELECT ids.order_id, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS return_refund_gbp,
             CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS payment_refund_gbp
      FROM ids LEFT JOIN r ON r.order_id = ids.order_id LEFT JOIN p ON p.order_id = ids.order_id)
SELECT *, CAST(payment_refund_gbp - return_refund_gbp AS DECIMAL(38,2)) AS difference_gbp
FROM j WHERE payment_refund_gbp <> return_refund_gbp
"""
