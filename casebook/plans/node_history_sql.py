"""Reference SQL (DuckDB dialect) for the node history and the storage demand of nodes.

The history is built day by day and the node of a month end by a lookup per customer and day, unlike in the jobs.
"""

CLEAN_NODE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_nodes WHERE end_date >= start_date),
k AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY customer_id, start_date ORDER BY end_date DESC, region_id DESC, node_id DESC) = 1),
t AS (
  SELECT k.* EXCLUDE (end_date), least(k.end_date, coalesce(
    (SELECT CAST(min(n.start_date) - INTERVAL 1 DAY AS DATE) FROM k n WHERE n.customer_id = k.customer_id AND n.start_date > k.start_date),
    k.end_date)) AS end_date
  FROM k),
-- Days up to 2030 stand for open ends, which only a customer's last assignment can keep.
d AS (
  SELECT customer_id, region_id, node_id,
    CAST(unnest(generate_series(start_date, least(end_date, DATE '2030-01-01'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM t),
i AS (
  SELECT *, date_diff('day', DATE '2000-01-01', day)
    - row_number() OVER (PARTITION BY customer_id, region_id, node_id ORDER BY day) AS island
  FROM d)
SELECT customer_id, region_id, node_id, min(day) AS start_date,
  CASE WHEN max(day) = DATE '2030-01-01' THEN DATE '9999-12-31' ELSE max(day) END AS end_date
FROM i GROUP BY customer_id, region_id, node_id, island
"""

NODE_STORAGE_DEMAND_SQL = """
WITH c AS (
  SELECT customer_id, txn_date, CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS signed
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(txn_date)) FROM c), TIMESTAMP '2022-04-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
b AS (
  SELECT month_start, customer_id, sum(signed) AS balance
  FROM months JOIN c ON c.txn_date <= last_day(month_start) GROUP BY 1, 2),
n AS (
  SELECT b.month_start, b.customer_id, a.region_id, a.node_id
  FROM b JOIN customer_nodes a ON a.customer_id = b.customer_id AND last_day(b.month_start) BETWEEN a.start_date AND a.end_date
  QUALIFY row_number() OVER (PARTITION BY b.month_start, b.customer_id
    ORDER BY a.start_date DESC, a.end_date DESC, a.region_id DESC, a.node_id DESC) = 1)
SELECT b.month_start, n.region_id, n.node_id, count(*) AS customers,
  CAST(sum(greatest(b.balance, 0)) AS BIGINT) AS data_required
FROM b LEFT JOIN n ON n.month_start = b.month_start AND n.customer_id = b.customer_id
GROUP BY 1, 2, 3
"""
