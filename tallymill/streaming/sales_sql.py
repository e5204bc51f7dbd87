"""DuckDB reference queries for the final results of the order streaming jobs."""

from tallymill.plans.sales_sql import BOOKS_BY_ID, PARSED_ORDERS, RANKED_BOOKS

ON_TIME_REVENUE = f"""
WITH dated AS (
    SELECT *, received_at::DATE - order_date > 7 AS late
    FROM ({PARSED_ORDERS}) WHERE order_date IS NOT NULL),
judged AS (
    SELECT *, NOT late AND order_id = min(order_id)
        OVER (PARTITION BY dataset, user_id, book_id, order_date, late) AS kept
    FROM dated)
SELECT dataset, order_date, count(*) FILTER (kept) AS order_count,
       coalesce(sum(paid_price) FILTER (kept), 0)::DECIMAL(38,5) AS revenue,
       count(*) FILTER (late) AS late_orders
FROM judged GROUP BY dataset, order_date"""

BESTSELLERS = f"""
SELECT dataset, place, book_id, units, title, authors
FROM ({RANKED_BOOKS}) LEFT JOIN ({BOOKS_BY_ID}) USING (dataset, book_id) WHERE place <= 10"""
