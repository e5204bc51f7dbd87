"""DuckDB reference queries for the rule violations reported by the publishing jobs."""

RULE_VIOLATIONS = """
WITH counts (table_name, input_rows, key, not_null, range) AS (
    SELECT 'shop_orders', count(*), count(*) - count(DISTINCT order_id),
        count(*) FILTER (user_id IS NULL OR book_id IS NULL),
        count(*) FILTER (quantity NOT BETWEEN 1 AND 9999)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_books', count(*),
        count(*) - count(DISTINCT (dataset, book_id)) FILTER (dataset NOTNULL AND book_id NOTNULL),
        count(*) FILTER (pub_year IS NULL),
        count(*) FILTER (NOT regexp_full_match(pub_year, '-?0*[0-9]{1,4}'))
    FROM shop_books
    UNION ALL
    SELECT 'digit_samples', count(*), count(*) - count(DISTINCT sample_id),
        count(*) FILTER (pixels IS NULL OR label IS NULL),
        count(*) FILTER (label NOT BETWEEN 0 AND 9)
    FROM digit_samples)
SELECT table_name, unnest(['key', 'not_null', 'range']) AS rule,
    unnest([key, not_null, range]) AS violations, input_rows,
    key + not_null + range = 0 AS published, if(published, input_rows, NULL) AS published_rows
FROM counts"""

QUARANTINED_ORDERS = """
WITH judged AS (
    SELECT order_id, dataset, received_at, list_filter([
        if(book_id NOTNULL AND NOT EXISTS (FROM shop_books b
            WHERE b.dataset = o.dataset AND b.book_id = o.book_id), 'known_book', NULL),
        if(user_id NOTNULL AND NOT EXISTS (FROM shop_users u
            WHERE u.dataset = o.dataset AND u.user_id = o.user_id), 'known_user', NULL),
        if(user_id IS NULL OR book_id IS NULL, 'not_null', NULL),
        if(quantity NOT BETWEEN 1 AND 9999, 'range', NULL)
    ], lambda name: name NOTNULL) AS broken
    FROM shop_orders o)
SELECT order_id, dataset, received_at, if(broken = [], ['key'], broken) AS broken_rules
FROM judged
QUALIFY broken != []
    OR row_number() OVER (PARTITION BY order_id, broken ORDER BY received_at) > 1"""
