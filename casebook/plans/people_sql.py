"""Reference SQL (DuckDB dialect) for the people behind accounts, by a recursive search from every account."""

RESOLVE_PEOPLE_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM site_users a JOIN site_users b ON a.cookie_id = b.cookie_id),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT r.a AS user_id, min(r.b) AS person_id, count(DISTINCT r.b) AS accounts, count(DISTINCT s.cookie_id) AS cookies
FROM r JOIN site_users s ON s.user_id = r.b GROUP BY 1
"""
