"""Reference SQL (DuckDB dialect) for the data-quality audits."""

DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT visit_id, cookie_id, page_id, event_type, sequence_number, event_time, count(*) AS n
  FROM page_events GROUP BY ALL HAVING count(*) >= 2)
SELECT visit_id, cookie_id, page_id, event_type, sequence_number, event_time,
  CAST(unnest(generate_series(2, n)) AS INTEGER) AS copy_no
FROM g
"""

DUPLICATE_GROUPS_SQL = """
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, CAST(count(*) AS BIGINT) AS copies
FROM pizza_orders GROUP BY ALL HAVING count(*) > 1
"""

MISSING_COUNTS_SQL = """
WITH po AS (SELECT * FROM pizza_orders), ro AS (SELECT * FROM runner_orders),
m AS (
  SELECT 'pizza_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n, 0 AS b, 0 AS t FROM po
  UNION ALL SELECT 'pizza_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0, 0 FROM po
  UNION ALL SELECT 'pizza_orders', 'pizza_id', count(*) FILTER (WHERE pizza_id IS NULL), 0, 0 FROM po
  UNION ALL SELECT 'pizza_orders', 'exclusions', count(*) FILTER (WHERE exclusions IS NULL),
    count(*) FILTER (WHERE trim(exclusions) = ''), count(*) FILTER (WHERE lower(trim(exclusions)) = 'null') FROM po
  UNION ALL SELECT 'pizza_orders', 'extras', count(*) FILTER (WHERE extras IS NULL),
    count(*) FILTER (WHERE trim(extras) = ''), count(*) FILTER (WHERE lower(trim(extras)) = 'null') FROM po
  UNION ALL SELECT 'pizza_orders', 'order_time', count(*) FILTER (WHERE order_time IS NULL), 0, 0 FROM po
  UNION ALL SELECT 'runner_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL), 0, 0 FROM ro
  UNION ALL SELECT 'runner_orders', 'runner_id', count(*) FILTER (WHERE runner_id IS NULL), 0, 0 FROM ro
  UNION ALL SELECT 'runner_orders', 'pickup_time', count(*) FILTER (WHERE pickup_time IS NULL),
    count(*) FILTER (WHERE trim(pickup_time) = ''), count(*) FILTER (WHERE lower(trim(pickup_time)) = 'null') FROM ro
  UNION ALL SELECT 'runner_orders', 'distance', count(*) FILTER (WHERE distance IS NULL),
    count(*) FILTER (WHERE trim(distance) = ''), count(*) FILTER (WHERE lower(trim(distance)) = 'null') FROM ro
  UNION ALL SELECT 'runner_orders', 'duration', count(*) FILTER (WHERE duration IS NULL),
    count(*) FILTER (WHERE trim(duration) = ''), count(*) FILTER (WHERE lower(trim(duration)) = 'null') FROM ro
  UNION ALL SELECT 'runner_orders', 'cancellation', count(*) FILTER (WHERE cancellation IS NULL),
    count(*) FILTER (WHERE trim(cancellation) = ''), count(*) FILTER (WHERE lower(trim(cancellation)) = 'null') FROM ro)
SELECT table_name, column_name, CAST(n AS BIGINT) AS null_count, CAST(b AS BIGINT) AS blank_count,
  CAST(t AS BIGINT) AS null_text_count, CAST(n + b + t AS BIGINT) AS total_missing
FROM m
"""

MISSING_ROWS_SQL = """
SELECT * FROM runner_orders
WHERE pickup_time IS NULL OR lower(trim(pickup_time)) IN ('', 'null')
   OR distance IS NULL OR lower(trim(distance)) IN ('', 'null')
   OR duration IS NULL OR lower(trim(duration)) IN ('', 'null')
   OR cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')
"""

VALUE_BOUNDS_SQL = r"""
WITH wk AS (
  SELECT CASE WHEN regexp_full_match(trim(week_date), '\d{1,2}/\d{1,2}/\d{2}') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(trim(week_date), '/', 3) AS INTEGER) <= 69 THEN 2000 ELSE 1900 END
          + CAST(split_part(trim(week_date), '/', 3) AS INTEGER),
        CAST(split_part(trim(week_date), '/', 2) AS INTEGER),
        CAST(split_part(trim(week_date), '/', 1) AS INTEGER)) AS DATE) END AS v
  FROM weekly_sales),
b AS (
  SELECT 'customer_nodes' AS table_name, 'start_date' AS column_name, min(start_date) AS min_value, max(start_date) AS max_value,
    count(DISTINCT start_date) AS distinct_values, count(*) FILTER (WHERE start_date IS NULL) AS null_count FROM customer_nodes
  UNION ALL SELECT 'customer_nodes', 'end_date', min(end_date), max(end_date), count(DISTINCT end_date),
    count(*) FILTER (WHERE end_date IS NULL) FROM customer_nodes
  UNION ALL SELECT 'customer_transactions', 'txn_date', min(txn_date), max(txn_date), count(DISTINCT txn_date),
    count(*) FILTER (WHERE txn_date IS NULL) FROM customer_transactions
  UNION ALL SELECT 'subscriptions', 'start_date', min(start_date), max(start_date), count(DISTINCT start_date),
    count(*) FILTER (WHERE start_date IS NULL) FROM subscriptions
  UNION ALL SELECT 'page_events', 'event_time', min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)),
    count(DISTINCT CAST(event_time AS DATE)), count(*) FILTER (WHERE event_time IS NULL) FROM page_events
  UNION ALL SELECT 'weekly_sales', 'week_date', min(v), max(v), count(DISTINCT v), count(*) FILTER (WHERE v IS NULL) FROM wk)
SELECT table_name, column_name, min_value, max_value, CAST(distinct_values AS BIGINT) AS distinct_values,
  CAST(null_count AS BIGINT) AS null_count
FROM b
"""

TABLE_GRAIN_SQL = """
SELECT 'page_events' AS table_name, 'visit_id' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT visit_id) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM page_events)) AS BIGINT) AS distinct_rows FROM page_events
UNION ALL SELECT 'page_events', 'cookie_id', count(*), count(DISTINCT cookie_id),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM page_events)) FROM page_events
UNION ALL SELECT 'page_events', 'visit_id,sequence_number', count(*),
  count(DISTINCT (visit_id, sequence_number)) FILTER (WHERE visit_id IS NOT NULL AND sequence_number IS NOT NULL),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM page_events)) FROM page_events
UNION ALL SELECT 'site_users', 'user_id', count(*), count(DISTINCT user_id),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM site_users)) FROM site_users
UNION ALL SELECT 'site_users', 'cookie_id', count(*), count(DISTINCT cookie_id),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM site_users)) FROM site_users
UNION ALL SELECT 'site_users', 'user_id,cookie_id', count(*),
  count(DISTINCT (user_id, cookie_id)) FILTER (WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM site_users)) FROM site_users
UNION ALL SELECT 'customer_transactions', 'customer_id', count(*), count(DISTINCT customer_id),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions)) FROM customer_transactions
UNION ALL SELECT 'customer_transactions', 'customer_id,txn_date', count(*),
  count(DISTINCT (customer_id, txn_date)) FILTER (WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions)) FROM customer_transactions
UNION ALL SELECT 'customer_nodes', 'customer_id', count(*), count(DISTINCT customer_id),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_nodes)) FROM customer_nodes
UNION ALL SELECT 'customer_nodes', 'customer_id,start_date', count(*),
  count(DISTINCT (customer_id, start_date)) FILTER (WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_nodes)) FROM customer_nodes
"""

CATEGORY_VALUES_SQL = """
SELECT 'customer_transactions' AS table_name, 'txn_type' AS column_name, txn_type AS value, CAST(count(*) AS BIGINT) AS rows
  FROM customer_transactions GROUP BY txn_type
UNION ALL SELECT 'weekly_sales', 'region', region, count(*) FROM weekly_sales GROUP BY region
UNION ALL SELECT 'weekly_sales', 'platform', platform, count(*) FROM weekly_sales GROUP BY platform
UNION ALL SELECT 'weekly_sales', 'segment', segment, count(*) FROM weekly_sales GROUP BY segment
UNION ALL SELECT 'weekly_sales', 'customer_type', customer_type, count(*) FROM weekly_sales GROUP BY customer_type
UNION ALL SELECT 'runner_orders', 'cancellation', cancellation, count(*) FROM runner_orders GROUP BY cancellation
"""

ZERO_MEASURES_SQL = r"""
SELECT 'customer_transactions' AS source, CAST(customer_id AS VARCHAR) AS entity, txn_date AS day,
  CAST(txn_amount AS BIGINT) AS measure
FROM customer_transactions WHERE txn_amount = 0
UNION ALL
SELECT 'weekly_sales', region,
  CASE WHEN regexp_full_match(trim(week_date), '\d{1,2}/\d{1,2}/\d{2}') THEN
    TRY_CAST(printf('%04d-%02d-%02d',
      CASE WHEN CAST(split_part(trim(week_date), '/', 3) AS INTEGER) <= 69 THEN 2000 ELSE 1900 END
        + CAST(split_part(trim(week_date), '/', 3) AS INTEGER),
      CAST(split_part(trim(week_date), '/', 2) AS INTEGER),
      CAST(split_part(trim(week_date), '/', 1) AS INTEGER)) AS DATE) END,
  sales
FROM weekly_sales WHERE sales = 0
"""

SEQUENCE_FAULTS_SQL = """
WITH p AS (
  SELECT visit_id, min(sequence_number) AS min_seq, max(sequence_number) AS max_seq, count(*) AS row_count,
    count(DISTINCT sequence_number) AS distinct_seq
  FROM page_events GROUP BY 1)
SELECT visit_id, min_seq, max_seq, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_seq AS BIGINT) AS distinct_seq
FROM p WHERE min_seq <> 1 OR max_seq <> row_count OR distinct_seq <> row_count
"""

KEY_FANOUT_SQL = """
SELECT cookie_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM site_users GROUP BY 1 HAVING count(DISTINCT user_id) > 1
"""

KEY_COVERAGE_SQL = """
WITH ec AS (SELECT DISTINCT cookie_id FROM page_events WHERE cookie_id IS NOT NULL),
uc AS (SELECT DISTINCT cookie_id FROM site_users WHERE cookie_id IS NOT NULL),
a AS (SELECT (SELECT count(*) FROM ec) AS e, (SELECT count(*) FROM uc) AS u,
             (SELECT count(*) FROM ec WHERE cookie_id IN (SELECT cookie_id FROM uc)) AS m)
SELECT CAST(e AS BIGINT) AS event_cookies, CAST(u AS BIGINT) AS user_cookies, CAST(m AS BIGINT) AS matched,
  CAST(e - m AS BIGINT) AS event_only, CAST(u - m AS BIGINT) AS user_only
FROM a
"""

ORPHAN_KEYS_SQL = """
SELECT 'event_cookie' AS "check", cookie_id AS key_value, visit_id || ':' || CAST(sequence_number AS VARCHAR) AS row_ref
FROM page_events pe WHERE NOT EXISTS (SELECT 1 FROM site_users su WHERE su.cookie_id = pe.cookie_id)
UNION ALL
SELECT 'user_cookie', cookie_id, CAST(user_id AS VARCHAR)
FROM site_users su WHERE NOT EXISTS (SELECT 1 FROM page_events pe WHERE pe.cookie_id = su.cookie_id)
UNION ALL
SELECT 'event_page', CAST(page_id AS VARCHAR), visit_id || ':' || CAST(sequence_number AS VARCHAR)
FROM page_events pe WHERE NOT EXISTS (SELECT 1 FROM page_hierarchy ph WHERE ph.page_id = pe.page_id)
UNION ALL
SELECT 'page_unused', CAST(page_id AS VARCHAR), CAST(page_id AS VARCHAR)
FROM page_hierarchy ph WHERE NOT EXISTS (SELECT 1 FROM page_events pe WHERE pe.page_id = ph.page_id)
"""
