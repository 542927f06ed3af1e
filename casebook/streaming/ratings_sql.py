"""Reference SQL (DuckDB dialect) for the current ratings."""

MERGE_RATINGS_SQL = """
SELECT order_id, max(rating_id) AS rating_id, arg_max(rating, rating_id) AS rating FROM ratings
WHERE rating BETWEEN 1 AND 5 AND order_id IN (
  SELECT order_id FROM runner_orders WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null'))
GROUP BY 1
"""
