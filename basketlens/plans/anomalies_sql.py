"""Reference SQL (DuckDB) for the anomaly reports."""


ORDERS_ABOVE_PERCENTILE_SQL = """
SELECT order_id, customer_id, order_date, order_total_gbp FROM shop_orders
WHERE order_total_gbp >= (SELECT quantile_cont(CAST(order_total_gbp AS DOUBLE), 0.99) FROM shop_orders) - 1e-9
ORDER BY order_total_gbp DESC
"""

TOP_BUCKET_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_total_gbp, percentile_bucket FROM (
  SELECT order_id, customer_id, order_date, order_total_gbp,
         CAST(ntile(100) OVER (ORDER BY order_total_gbp ASC NULLS FIRST, order_id ASC) AS INTEGER)
           AS percentile_bucket
  FROM shop_orders) t
WHERE percentile_bucket = 100 ORDER BY order_total_gbp DESC
"""


DUPLICATE_ORDER_SIGNATURES_SQL = """
SELECT customer_id, order_date, order_total_gbp, CAST(count(*) AS BIGINT) AS duplicate_count
FROM shop_orders GROUP BY customer_id, order_date, order_total_gbp HAVING count(*) > 1
ORDER BY duplicate_count DESC, order_date ASC NULLS FIRST
"""
