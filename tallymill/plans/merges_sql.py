"""DuckDB reference queries for the merge jobs with the default cutoff."""

from tallymill.plans.sales_sql import (
    CLEAN_ORDERS,
    CUSTOMERS_WITH_MEMBERS,
    DAILY_REVENUE,
    IS_FIRST_ORDER,
    PARSED_ORDERS,
)

_CUTOFF = "TIMESTAMP '2025-01-01'"
_STORED_ORDERS = (
    f"FROM ({PARSED_ORDERS}) WHERE received_at < {_CUTOFF} QUALIFY {IS_FIRST_ORDER}"
)

ORDERS_UPSERT = f"""
SELECT merged.*,
       CASE WHEN stored.order_id IS NULL THEN 'inserted'
            WHEN stored.order_id = merged.order_id THEN 'unchanged' ELSE 'replaced' END AS action,
       nullif(stored.order_id, merged.order_id) AS replaced_order_id
FROM ({CLEAN_ORDERS}) merged LEFT JOIN ({_STORED_ORDERS}) stored
  ON stored.dataset = merged.dataset
 AND stored.user_id IS NOT DISTINCT FROM merged.user_id
 AND stored.book_id IS NOT DISTINCT FROM merged.book_id
 AND stored.order_date IS NOT DISTINCT FROM merged.order_date"""

REVENUE_RESTATEMENT = f"""
WITH published AS (
    SELECT dataset, order_date, count(*) AS old_orders,
           coalesce(sum(paid_price), 0)::DECIMAL(38,5) AS old_revenue
    FROM ({_STORED_ORDERS}) GROUP BY dataset, order_date)
SELECT dataset, order_date, old_orders, order_count AS new_orders,
       old_revenue, revenue AS new_revenue
FROM published JOIN ({DAILY_REVENUE}) USING (dataset, order_date)
WHERE old_orders != order_count OR old_revenue != revenue"""

CUSTOMERS_UPSERT = f"""
SELECT * EXCLUDE members,
       CASE WHEN list_min([m.received_at FOR m IN members]) >= {_CUTOFF} THEN 'inserted'
            WHEN list_max([m.received_at FOR m IN members]) < {_CUTOFF} THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({CUSTOMERS_WITH_MEMBERS})"""
