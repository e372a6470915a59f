"""Reference SQL (DuckDB) for the customer reports."""

from basketlens.plans.sql_helpers import exact_round, money


def _rfm_segments_sql(scores: str) -> str:
    return f"""
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customers,
       {exact_round('sum(monetary_gbp)', 'count(monetary_gbp)', 2, 2)} AS avg_customer_value_gbp,
       {money('sum(monetary_gbp)')} AS total_value_gbp
FROM ({scores}) t GROUP BY customer_segment ORDER BY total_value_gbp DESC NULLS LAST
"""


CUSTOMER_CADENCE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, order_id, order_date FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, datediff('day', lag(order_date) OVER (PARTITION BY customer_id
                                                                 ORDER BY order_date, order_id), order_date) AS gap
      FROM d)
SELECT d.customer_id, CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders,
       {exact_round('datediff(' + "'day'" + ', min(d.order_date), max(d.order_date))', 'count(DISTINCT d.order_id) - 1', 2)}
         AS mean_gap_days,
       CAST((SELECT max(gap) FROM g WHERE g.customer_id = d.customer_id) AS INTEGER) AS max_gap_days
FROM d GROUP BY d.customer_id HAVING count(DISTINCT d.order_id) >= 2
"""
