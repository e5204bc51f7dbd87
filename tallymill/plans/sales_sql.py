"""DuckDB reference queries for the sales jobs, run against views named after the input tables."""

from tallymill.functions.text import NULL_TOKENS

_DATE_TOKEN = (
    "regexp_extract(order_time, '[0-9]{1,4}[-/][A-Za-z0-9]{1,9}[-/][0-9]{1,4}')"
)
_MONTH_PATTERN = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)


def _build_date_sql(year: str, month: str, day: str) -> str:
    year_int = f"try_cast({year} AS INT)"
    year = f"if(length({year}) <= 2, {year_int} + if({year_int} < 77, 2000, 1900), {year_int})"
    month = f"""if(regexp_full_match({month}, '{_MONTH_PATTERN}', 'i'),
        strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower({month})[1:3]) // 3 + 1,
        if(regexp_full_match({month}, '[0-9]+'), try_cast({month} AS INT), NULL))"""
    date_expr = (
        f"try_cast({year} || '-' || {month} || '-' || try_cast({day} AS INT) AS DATE)"
    )
    return f"if({year} BETWEEN 1678 AND 2261, {date_expr}, NULL)"


def _extract_date_parts_sql(pattern: str) -> str:
    bounded_pattern = f"(?:^|[^a-z0-9]){pattern}(?:$|[^a-z0-9])"
    return f"regexp_extract(order_time, '{bounded_pattern}', ['a', 'b', 'c'], 'i')"


def _present(column: str) -> str:
    return f"if({column} IN {NULL_TOKENS}, NULL, {column})"


ORDER_PRICES = """
WITH runs AS (SELECT DISTINCT order_id, quantity, unit_price,
                     regexp_extract_all(unit_price, '[0-9]+') AS run FROM shop_orders)
SELECT order_id,
       try_cast(run[1] || '.' || coalesce(run[2], '0') AS DECIMAL(18,4)) AS amount,
       CASE WHEN contains(unit_price, '$') OR contains(lower(unit_price), 'usd') THEN 'usd'
            WHEN unit_price IS NOT NULL THEN 'eur' END AS currency,
       (amount::DECIMAL(20,4) * if(currency = 'usd', 1.0, 1.2))::DECIMAL(20,5) AS unit_price_usd,
       (quantity * unit_price_usd)::DECIMAL(38,5) AS paid_price
FROM runs"""

ORDER_DATES_TOKEN = f"""
WITH tokens AS (SELECT DISTINCT order_id, {_DATE_TOKEN} AS token FROM shop_orders WHERE {_DATE_TOKEN} != ''),
fields AS (SELECT *, regexp_split_to_array(token, '[-/]') AS f FROM tokens)
SELECT order_id, token,
       CASE WHEN length(f[1]) > 2 OR f[1]::INT > 31 THEN {_build_date_sql("f[1]", "f[2]", "f[3]")}
            WHEN regexp_matches(f[2], '[^0-9]') OR f[1]::INT > 12
                THEN {_build_date_sql("f[3]", "f[2]", "f[1]")}
            ELSE {_build_date_sql("f[3]", "f[1]", "f[2]")} END AS order_date
FROM fields"""

ORDER_DATES_FREE_TEXT = f"""
WITH forms AS (
    SELECT DISTINCT order_id,
           {_extract_date_parts_sql("([0-9][0-9]?)[.]([0-9][0-9]?)[.]([0-9]{4})")} AS dot,
           {_extract_date_parts_sql("([0-9][0-9]?) +(" + _MONTH_PATTERN + ") +([0-9]{4})")} AS dmy,
           {_extract_date_parts_sql("(" + _MONTH_PATTERN + ") +([0-9][0-9]?), +([0-9]{4})")} AS mdy,
           {_extract_date_parts_sql("(" + _MONTH_PATTERN + ") +([0-9][0-9]?) +[0-9]{2}(?::[0-9]{2}){2} +([0-9]{4})")} ctime,
           {_extract_date_parts_sql("([0-9]{4})([0-9]{2})([0-9]{2})")} AS ymd
    FROM shop_orders WHERE coalesce({_DATE_TOKEN}, '') = '')
SELECT order_id,
       CASE WHEN try_cast(dot.a AS INT) > 12 THEN {_build_date_sql("dot.c", "dot.b", "dot.a")}
            WHEN dot.a != '' THEN {_build_date_sql("dot.c", "dot.a", "dot.b")}
            WHEN dmy.a != '' THEN {_build_date_sql("dmy.c", "dmy.b", "dmy.a")}
            WHEN mdy.a != '' THEN {_build_date_sql("mdy.c", "mdy.a", "mdy.b")}
            WHEN ctime.a != '' THEN {_build_date_sql("ctime.c", "ctime.a", "ctime.b")}
            WHEN ymd.a != '' THEN {_build_date_sql("ymd.a", "ymd.b", "ymd.c")} END AS order_date
FROM forms"""

PARSED_ORDERS = f"""
SELECT DISTINCT order_id, dataset, user_id, book_id, order_date, quantity, paid_price, received_at
FROM shop_orders
JOIN ({ORDER_PRICES}) USING (order_id)
JOIN (SELECT order_id, order_date FROM ({ORDER_DATES_TOKEN})
      UNION ALL FROM ({ORDER_DATES_FREE_TEXT})) USING (order_id)"""

IS_FIRST_ORDER = """
order_id = min(order_id) OVER (PARTITION BY dataset, user_id, book_id, order_date)"""

CLEAN_ORDERS = (
    f"SELECT * EXCLUDE received_at FROM ({PARSED_ORDERS}) QUALIFY {IS_FIRST_ORDER}"
)

CUSTOMERS_WITH_MEMBERS = f"""
WITH accounts AS (
    SELECT row_id, dataset, user_id, received_at,
           regexp_replace({_present("phone")}, '[^0-9]', '', 'g') AS phone,
           {_present("full_name")} AS full_name,
           {_present("address")} AS address,
           {_present("email")} AS email
    FROM shop_users)
SELECT min(row_id) AS customer_key, dataset, phone,
       any_value(full_name ORDER BY row_id) AS full_name,
       any_value(address ORDER BY row_id) AS address,
       any_value(email ORDER BY row_id) AS email,
       list(user_id ORDER BY row_id) AS original_ids,
       list({{'row_id': row_id, 'received_at': received_at}} ORDER BY row_id) AS members
FROM accounts GROUP BY dataset, phone, if(phone IS NULL, row_id, NULL)"""

MERGE_USERS = f"SELECT * EXCLUDE members FROM ({CUSTOMERS_WITH_MEMBERS})"

CUSTOMER_ACCOUNTS = f"""
SELECT unnest(members).row_id AS row_id, dataset, unnest(original_ids) AS user_id, customer_key,
       unnest(range(len(members))) AS account_no, len(members) AS account_count
FROM ({CUSTOMERS_WITH_MEMBERS})"""

CLEAN_BOOKS = r"""
SELECT row_id, dataset, book_id, title,
       list_sort([regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                  FOR name IN string_split(author, ',')]) AS authors,
       genre, publisher, pub_year
FROM shop_books
QUALIFY row_id = min(row_id) OVER (PARTITION BY dataset, title, author, pub_year, publisher)"""

_UNITS = "coalesce(sum(quantity), 0)::BIGINT"
_REVENUE = "coalesce(sum(paid_price), 0)::DECIMAL(38,5)"

BOOKS_BY_ID = f"""
FROM ({CLEAN_BOOKS}) QUALIFY row_id = min(row_id) OVER (PARTITION BY dataset, book_id)"""

_CUSTOMERS_BY_USER_ID = f"""
FROM (SELECT *, unnest(original_ids) AS user_id FROM ({MERGE_USERS}))
QUALIFY row_number()
    OVER (PARTITION BY dataset, user_id ORDER BY phone NULLS LAST, customer_key) = 1"""

_SHOPS = """SELECT dataset FROM shop_orders
UNION SELECT dataset FROM shop_users UNION SELECT dataset FROM shop_books"""

UNIQUE_USERS = f"""
SELECT dataset, sum(len(original_ids))::BIGINT AS user_rows, count(*) AS unique_users
FROM ({MERGE_USERS}) GROUP BY dataset"""

UNIQUE_AUTHOR_SETS = f"""
SELECT dataset, count(DISTINCT authors) AS unique_author_sets
FROM ({CLEAN_BOOKS}) GROUP BY dataset"""

DAILY_REVENUE = f"""
SELECT dataset, order_date, count(*) AS order_count, {_REVENUE} AS revenue
FROM ({CLEAN_ORDERS}) WHERE order_date IS NOT NULL GROUP BY dataset, order_date"""

TOP_REVENUE_DAYS = f"""
SELECT dataset,
       (row_number() OVER (PARTITION BY dataset ORDER BY revenue DESC, order_date))::INT AS place,
       order_date, revenue
FROM ({DAILY_REVENUE}) QUALIFY place <= 5"""

RANKED_BOOKS = f"""
SELECT dataset,
       (row_number() OVER (PARTITION BY dataset ORDER BY {_UNITS} DESC, book_id))::INT AS place,
       book_id, {_UNITS} AS units
FROM ({CLEAN_ORDERS}) WHERE book_id IS NOT NULL GROUP BY dataset, book_id"""

BESTSELLER_BOOK = (
    f"SELECT dataset, book_id, units FROM ({RANKED_BOOKS}) WHERE place = 1"
)

TOP_SPENDER = f"""
FROM (SELECT dataset, user_id, {_REVENUE} AS spend
      FROM ({CLEAN_ORDERS}) WHERE user_id IS NOT NULL GROUP BY dataset, user_id)
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY spend DESC, user_id) = 1"""

MOST_POPULAR_AUTHOR = f"""
SELECT dataset, book_id, units, authors
FROM ({BESTSELLER_BOOK}) JOIN ({BOOKS_BY_ID}) USING (dataset, book_id)"""

TOP_CUSTOMER = f"""
SELECT dataset, user_id, spend, full_name, original_ids
FROM ({TOP_SPENDER}) JOIN ({_CUSTOMERS_BY_USER_ID}) USING (dataset, user_id)"""

WAREHOUSE_ROWS = f"""
WITH orders AS ({CLEAN_ORDERS})
SELECT table_name, dataset, count(*) AS stored_rows FROM (
    SELECT 'book_days' AS table_name, dataset FROM orders WHERE book_id IS NOT NULL
    GROUP BY dataset, book_id, order_date
    UNION ALL SELECT 'account_days', dataset FROM orders WHERE user_id IS NOT NULL
    GROUP BY dataset, user_id, order_date
    UNION ALL SELECT 'books', dataset FROM ({BOOKS_BY_ID})
    UNION ALL SELECT 'accounts', dataset FROM ({_CUSTOMERS_BY_USER_ID})
    UNION ALL SELECT 'customers', dataset FROM ({MERGE_USERS}))
GROUP BY ALL"""

ORDER_FACTS = f"""
SELECT order_id, dataset, order_date, quantity, paid_price, customer_key, full_name,
       row_id AS book_row_id, title, authors
FROM ({CLEAN_ORDERS})
LEFT JOIN ({_CUSTOMERS_BY_USER_ID}) USING (dataset, user_id)
LEFT JOIN ({BOOKS_BY_ID}) USING (dataset, book_id)"""

CUSTOMER_SPENDING = f"""
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY spend DESC, customer_key) AS place
FROM (SELECT customer_key, c.dataset, c.full_name,
             count(order_id) AS order_count, {_REVENUE} AS spend,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM ({MERGE_USERS}) c LEFT JOIN ({ORDER_FACTS}) USING (customer_key) GROUP BY ALL)"""

AUTHOR_SET_SALES = f"""
SELECT b.dataset, array_to_string(b.authors, ', ') AS author_set, count(DISTINCT row_id) AS books,
       {_UNITS} AS units, {_REVENUE} AS revenue
FROM ({CLEAN_BOOKS}) b LEFT JOIN ({ORDER_FACTS}) ON row_id = book_row_id
WHERE b.authors IS NOT NULL GROUP BY b.dataset, b.authors"""

AUTHOR_RANKING = f"""
WITH credits AS (SELECT *, unnest(list_distinct(authors)) AS author FROM ({ORDER_FACTS})),
totals AS (SELECT dataset, author, {_UNITS} AS units, {_REVENUE} AS revenue
           FROM credits WHERE author != '' GROUP BY dataset, author)
SELECT dataset,
       (row_number() OVER (PARTITION BY dataset ORDER BY units DESC, author))::INT AS place,
       author, units, revenue
FROM totals QUALIFY place <= 10"""

POOLED_BOOK_SALES = f"""
WITH listings AS (
    SELECT *,
           min(row_id) OVER (PARTITION BY dataset, title, author, pub_year, publisher) AS first_row
    FROM shop_books),
owners AS (SELECT dataset, book_id, arg_min(first_row, row_id) AS row_id
           FROM listings GROUP BY ALL),
sold AS (SELECT row_id, sum(quantity) AS units, sum(paid_price) AS revenue
         FROM ({CLEAN_ORDERS}) JOIN owners USING (dataset, book_id) GROUP BY row_id),
ids AS (SELECT first_row AS row_id, list_sort(list(DISTINCT book_id)) AS listed_ids
        FROM listings GROUP BY first_row)
SELECT row_id, dataset, book_id, title, listed_ids,
       coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0)::DECIMAL(38,5) AS revenue
FROM shop_books JOIN ids USING (row_id) LEFT JOIN sold USING (row_id)"""

SHOP_DATA_QUALITY = f"""
WITH o AS ({CLEAN_ORDERS}), c AS ({MERGE_USERS}), b AS ({CLEAN_BOOKS})
SELECT dataset,
       (SELECT count(*) FROM shop_users WHERE dataset = s.dataset) AS user_rows,
       (SELECT count(*) FROM c WHERE dataset = s.dataset) AS kept_users,
       (SELECT count(*) FROM shop_books WHERE dataset = s.dataset) AS book_rows,
       (SELECT count(*) FROM b WHERE dataset = s.dataset) AS kept_books,
       (SELECT count(*) FROM shop_orders WHERE dataset = s.dataset) AS order_rows,
       (SELECT count(*) - count(DISTINCT order_id) FROM shop_orders
        WHERE dataset = s.dataset) AS copied_orders,
       (SELECT count(*) FROM o WHERE dataset = s.dataset) AS kept_orders,
       (SELECT count(*) FROM o WHERE dataset = s.dataset AND order_date IS NULL) AS no_date,
       (SELECT count(*) FROM o WHERE dataset = s.dataset AND paid_price IS NULL) AS no_price,
       (SELECT count(*) FROM o ANTI JOIN shop_users USING (dataset, user_id)
        WHERE dataset = s.dataset) AS unknown_user,
       (SELECT count(*) FROM o ANTI JOIN b USING (dataset, book_id)
        WHERE dataset = s.dataset) AS unknown_book
FROM ({_SHOPS}) s"""

SALES_REPORT = f"""
WITH days AS (
    SELECT dataset, sum(revenue) AS total_revenue,
           list(order_date ORDER BY revenue DESC, order_date)[1:5] AS top_days,
           list(revenue ORDER BY revenue DESC)[1:5] AS top_revenues
    FROM ({DAILY_REVENUE}) GROUP BY dataset)
SELECT dataset, coalesce(unique_users, 0) AS unique_users,
       coalesce(unique_author_sets, 0) AS unique_author_sets,
       coalesce(top_days, []) AS top_days, coalesce(top_revenues, []) AS top_revenues,
       authors AS popular_authors, full_name AS top_customer_name, original_ids AS top_customer_ids,
       coalesce(total_revenue, 0)::DECIMAL(38,5) AS total_revenue
FROM ({_SHOPS})
LEFT JOIN ({UNIQUE_USERS}) USING (dataset)
LEFT JOIN ({UNIQUE_AUTHOR_SETS}) USING (dataset)
LEFT JOIN days USING (dataset)
LEFT JOIN ({MOST_POPULAR_AUTHOR}) USING (dataset)
LEFT JOIN ({TOP_CUSTOMER}) USING (dataset)"""
