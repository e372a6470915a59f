"""Reference SQL (DuckDB) for the revenue, order and product reports."""

from basketlens.plans.sql_helpers import exact_round, money


TOP_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_total_gbp FROM shop_orders
ORDER BY order_total_gbp DESC NULLS LAST, order_id ASC LIMIT 15
"""

ORDERS_BY_STATUS_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM shop_orders GROUP BY order_status ORDER BY orders DESC
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS orders,
       {money('sum(order_total_gbp)')} AS gross_revenue_gbp
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

AVG_ORDER_VALUE_BY_REGION_SQL = f"""
SELECT ship_region, {exact_round('sum(order_total_gbp)', 'count(order_total_gbp)', 2, 2)} AS avg_order_value_gbp
FROM shop_orders GROUP BY ship_region ORDER BY avg_order_value_gbp DESC NULLS LAST
"""


ABOVE_AVERAGE_ORDERS_SQL = """
SELECT order_id, customer_id, order_total_gbp FROM shop_orders
WHERE order_total_gbp * (SELECT count(order_total_gbp) FROM shop_orders)
      > (SELECT sum(order_total_gbp) FROM shop_orders)
ORDER BY order_total_gbp DESC
"""


_KPI_SELECT = f"""
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id_clean) AS customers,
       {money('sum(order_total_gbp)')} AS gross_revenue_gbp,
       {money('sum(net_revenue_gbp)')} AS net_revenue_gbp,
       {exact_round('sum(order_total_gbp)', 'count(order_total_gbp)', 2, 2)} AS avg_order_value_gbp"""


REGION_MONTH_REVENUE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders)
SELECT CASE WHEN trim(ship_region) = '' THEN NULL ELSE trim(ship_region) END AS region,
       strftime(order_date, '%Y-%m') AS order_month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {money('sum(order_total_gbp)')} AS gross_revenue_gbp
FROM d GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
