"""Reference SQL (DuckDB dialect) for the final result of the streaming balance job."""

STREAM_CUSTOMER_BALANCES_SQL = """
SELECT customer_id,
  CAST(sum(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END) AS BIGINT) AS balance,
  CAST(count(*) AS BIGINT) AS txns, max(txn_date) AS last_txn_date
FROM customer_transactions
WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
GROUP BY 1
"""
