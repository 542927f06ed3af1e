"""Reference SQL (DuckDB dialect) for the loaded ledger."""

LOAD_LEDGER_SQL = """
SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
  CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount,
  CAST(date_trunc('month', txn_date) AS DATE) AS month_start
FROM customer_transactions
WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount > 0
"""
