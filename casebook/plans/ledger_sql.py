"""Reference SQL (DuckDB dialect) for the ledger and node-assignment jobs.

Balances here are computed the direct way (a range window, or a sum over all
earlier transactions for every day), independently of the jobs' day-total
windows and interval arithmetic.
"""

_COUNTED = """
c AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
    CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
m AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, sum(signed) AS net_flow
  FROM c GROUP BY 1, 2),
rb AS (
  SELECT c.*, sum(signed) OVER (PARTITION BY customer_id ORDER BY txn_date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM c)
"""

# Every customer-day from the first transaction to the horizon, balance summed over all earlier rows.
_DAYS = """
firsts AS (SELECT customer_id, min(txn_date) AS first_day FROM c WHERE txn_date <= DATE '2022-04-30' GROUP BY 1),
days AS (
  SELECT customer_id, CAST(unnest(generate_series(first_day, DATE '2022-04-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM firsts),
db AS (
  SELECT days.customer_id, days.day, sum(c.signed) AS balance
  FROM days JOIN c ON c.customer_id = days.customer_id AND c.txn_date <= days.day
  GROUP BY 1, 2)
"""

TXN_TYPE_TOTALS_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, CAST(count(*) AS BIGINT) AS txns, CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY 1
"""

DEPOSIT_AVERAGES_SQL = "WITH " + _COUNTED + """,
p AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS total FROM c WHERE txn_type = 'deposit' GROUP BY 1),
a AS (SELECT count(*) AS depositors, sum(n) AS n, sum(total) AS total FROM p)
SELECT CAST(depositors AS BIGINT) AS depositors,
  CAST((n * 2 + depositors) // (2 * depositors) AS INTEGER) AS avg_deposits,
  CAST((total * 2 + depositors) // (2 * depositors) AS INTEGER) AS avg_deposit_total
FROM a
"""

ACTIVE_CUSTOMERS_SQL = "WITH " + _COUNTED + """,
p AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
    count(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
    count(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS spends
  FROM c GROUP BY 1, 2)
SELECT month_start, CAST(count(*) AS BIGINT) AS customers FROM p WHERE deposits > 1 AND spends >= 1 GROUP BY 1
"""

MONTHLY_NET_FLOW_SQL = "WITH " + _COUNTED + """
SELECT customer_id, month_start, CAST(net_flow AS BIGINT) AS net_flow FROM m
"""

CLOSING_BALANCE_SQL = "WITH " + _COUNTED + """,
f AS (SELECT customer_id, min(month_start) AS first_month FROM m WHERE month_start <= DATE '2022-04-01' GROUP BY 1),
months AS (
  SELECT customer_id, CAST(unnest(generate_series(first_month, DATE '2022-04-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM f)
SELECT months.customer_id, months.month_start, CAST(sum(c.signed) AS BIGINT) AS closing_balance
FROM months JOIN c ON c.customer_id = months.customer_id AND c.txn_date <= last_day(months.month_start)
GROUP BY 1, 2
"""

BALANCE_GROWTH_SHARE_SQL = "WITH " + _COUNTED + """,
p AS (SELECT customer_id, arg_min(net_flow, month_start) AS first, arg_max(net_flow, month_start) AS last FROM m GROUP BY 1),
k AS (
  SELECT CASE WHEN first > 0 THEN (last - first) * 100 > 5 * first ELSE (last - first) * 100 < 5 * first END AS grew
  FROM p WHERE first <> 0),
a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE grew) AS grew FROM k)
SELECT CAST(customers AS BIGINT) AS customers, CAST(grew AS BIGINT) AS grew,
  CAST(((grew * 1000 * 2 + customers) // (2 * customers)) / 10 AS DECIMAL(5,1)) AS pct
FROM a
"""

RUNNING_BALANCE_SQL = "WITH " + _COUNTED + """
SELECT customer_id, txn_date, txn_type, txn_amount, CAST(balance AS BIGINT) AS balance FROM rb
"""

BALANCE_STATS_SQL = "WITH " + _COUNTED + """,
a AS (SELECT customer_id, min(balance) AS mn, max(balance) AS mx, sum(balance) AS total, count(*) AS n FROM rb GROUP BY 1)
SELECT customer_id, CAST(mn AS BIGINT) AS min_balance, CAST(mx AS BIGINT) AS max_balance,
  CAST(sign(total) * ((abs(total) * 2 + n) // (2 * n)) AS BIGINT) AS avg_balance
FROM a
"""

ALLOCATION_BY_MONTH_END_SQL = "WITH " + _COUNTED + """
SELECT month_start, CAST(sum(greatest(net_flow, 0)) AS BIGINT) AS data_required FROM m GROUP BY 1
"""

ALLOCATION_BY_AVERAGE_SQL = "WITH " + _COUNTED + """,
a AS (SELECT customer_id, sum(balance) AS total, count(*) AS n FROM rb GROUP BY 1)
SELECT CAST(round(sum(greatest(CAST(total AS DECIMAL(38,10)) / n, 0))) AS BIGINT) AS data_required FROM a
"""

ALLOCATION_BY_ACTIVITY_SQL = "WITH " + _COUNTED + """
SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, CAST(sum(abs(signed)) AS BIGINT) AS activity
FROM c GROUP BY 1, 2
"""

DAILY_BALANCE_SQL = "WITH " + _COUNTED + "," + _DAYS + """
SELECT customer_id, day, CAST(balance AS BIGINT) AS balance FROM db
"""

SIMPLE_INTEREST_SQL = "WITH " + _COUNTED + "," + _DAYS + """,
s AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, sum(balance) AS total FROM db WHERE balance > 0 GROUP BY 1)
SELECT month_start, CAST(((total * 6 * 100 * 2 + 36500) // (2 * 36500)) / 100 AS DECIMAL(18,2)) AS interest FROM s
"""

COMPOUND_INTEREST_SQL = "WITH " + _COUNTED + "," + _DAYS + """,
pos AS (SELECT *, min(day) OVER (PARTITION BY customer_id) AS first_pos FROM db WHERE balance > 0)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start,
  sum(balance * (pow(1 + 0.06 / 365, date_diff('day', first_pos, day)) - 1)) AS interest
FROM pos GROUP BY 1
"""

NODE_COUNT_SQL = """
SELECT CAST(count(DISTINCT node_id) AS BIGINT) AS node_ids,
  CAST(count(DISTINCT (region_id, node_id)) AS BIGINT) AS region_nodes
FROM customer_nodes
"""

REGION_ALLOCATION_SQL = """
SELECT region_id, CAST(count(DISTINCT node_id) AS BIGINT) AS nodes, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_nodes GROUP BY 1
"""

_CLOSED = """
closed AS (
  SELECT region_id, date_diff('day', start_date, end_date) AS days
  FROM (SELECT DISTINCT * FROM customer_nodes) WHERE end_date <> DATE '9999-12-31')
"""

MEAN_TENURE_SQL = "WITH " + _CLOSED + """,
a AS (SELECT count(*) AS n, sum(days) AS total FROM closed)
SELECT CAST(n AS BIGINT) AS assignments, CAST(sign(total) * ((abs(total) * 2 + n) // (2 * n)) AS INTEGER) AS avg_days FROM a
"""

TENURE_PERCENTILES_SQL = "WITH " + _CLOSED + """,
r AS (SELECT region_id, days, percent_rank() OVER (PARTITION BY region_id ORDER BY days) AS pr FROM closed)
SELECT region_id,
  CAST(max(days) FILTER (WHERE pr <= 0.5) AS INTEGER) AS p50,
  CAST(max(days) FILTER (WHERE pr <= 0.8) AS INTEGER) AS p80,
  CAST(max(days) FILTER (WHERE pr <= 0.95) AS INTEGER) AS p95
FROM r GROUP BY 1
"""

SENTINEL_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS BIGINT) AS open_rows,
  CAST(count(DISTINCT customer_id) FILTER (WHERE end_date = DATE '9999-12-31') AS BIGINT) AS open_customers,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_nodes
"""

INVERTED_RANGES_SQL = """
SELECT * FROM customer_nodes WHERE end_date < start_date
"""

OVERLAPPING_RANGES_SQL = """
WITH n AS (
  SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id) AS next_start
  FROM (SELECT DISTINCT * FROM customer_nodes))
SELECT * FROM n WHERE next_start IS NOT NULL AND end_date > next_start
"""

# Each customer-month from the first counted month through April 2022; activity summed within the month,
# the balance over every transaction dated up to the month's last day.
CUSTOMER_MONTHLY_SUMMARY_SQL = "WITH " + _COUNTED + """,
f AS (SELECT customer_id, min(month_start) AS first_month FROM m WHERE month_start <= DATE '2022-04-01' GROUP BY 1),
months AS (
  SELECT customer_id, CAST(unnest(generate_series(first_month, DATE '2022-04-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM f),
a AS (
  SELECT months.customer_id, months.month_start,
    sum(CASE WHEN c.txn_type = 'deposit' AND date_trunc('month', c.txn_date) = months.month_start THEN c.txn_amount ELSE 0 END) AS deposits,
    sum(CASE WHEN c.txn_type = 'purchase' AND date_trunc('month', c.txn_date) = months.month_start THEN c.txn_amount ELSE 0 END) AS purchases,
    sum(CASE WHEN c.txn_type = 'withdrawal' AND date_trunc('month', c.txn_date) = months.month_start THEN c.txn_amount ELSE 0 END) AS withdrawals,
    count(*) FILTER (WHERE date_trunc('month', c.txn_date) = months.month_start) AS txns,
    sum(CASE WHEN date_trunc('month', c.txn_date) = months.month_start THEN c.signed ELSE 0 END) AS net_flow,
    sum(c.signed) AS closing_balance
  FROM months JOIN c ON c.customer_id = months.customer_id AND c.txn_date <= last_day(months.month_start)
  GROUP BY 1, 2)
SELECT customer_id, month_start, CAST(deposits AS BIGINT) AS deposits, CAST(purchases AS BIGINT) AS purchases,
  CAST(withdrawals AS BIGINT) AS withdrawals, CAST(txns AS BIGINT) AS txns, CAST(net_flow AS BIGINT) AS net_flow,
  CAST(closing_balance AS BIGINT) AS closing_balance
FROM a
"""

LOW_BALANCE_ALERTS_SQL = "WITH " + _COUNTED + """,
d AS (SELECT DISTINCT customer_id, txn_date, balance FROM rb),
o AS (
  SELECT * FROM d WHERE balance < 10 AND coalesce(
    (SELECT arg_max(p.balance, p.txn_date) FROM d p WHERE p.customer_id = d.customer_id AND p.txn_date < d.txn_date), 10) >= 10),
closed AS (
  SELECT o.*, (SELECT min(n.txn_date) FROM d n WHERE n.customer_id = o.customer_id AND n.txn_date > o.txn_date AND n.balance >= 10) AS closed_date
  FROM o)
SELECT customer_id, txn_date AS alert_date, CAST(balance AS BIGINT) AS balance,
  CAST((SELECT min(n.balance) FROM d n WHERE n.customer_id = a.customer_id AND n.txn_date >= a.txn_date
        AND (a.closed_date IS NULL OR n.txn_date < a.closed_date)) AS BIGINT) AS lowest_balance, closed_date
FROM closed a
"""
