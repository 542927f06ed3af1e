"""Reference SQL (DuckDB dialect) for baskets, campaigns and the ordered funnel."""

BASKET_ASSOCIATIONS_SQL = """
WITH b AS (
  SELECT DISTINCT e.visit_id, p.product_id FROM page_events e JOIN page_hierarchy p USING (page_id)
  WHERE e.event_type = 2 AND p.product_id IS NOT NULL
    AND e.visit_id IN (SELECT visit_id FROM page_events WHERE event_type = 3)),
n AS (SELECT count(DISTINCT visit_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS baskets
      FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT t.product_id, t.other_product_id, t.baskets, t.baskets / n.n AS support, t.baskets / c.c AS confidence,
  (t.baskets / c.c) / (o.c / n.n) AS lift
FROM t, n, c, c o WHERE c.product_id = t.product_id AND o.product_id = t.other_product_id
"""

CAMPAIGN_UPLIFT_SQL = """
WITH e AS (SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time FROM page_events),
v AS (
  SELECT visit_id, CAST(min(event_time) AS DATE) AS day, bool_or(event_type = 3) AS bought,
    CASE WHEN bool_or(event_type = 5) THEN 'click' WHEN bool_or(event_type = 4) THEN 'impression' ELSE 'none' END AS exposure
  FROM e GROUP BY 1),
c AS (
  SELECT *, CAST(split_part(products, '-', 1) AS INTEGER) AS low,
    CAST(CASE WHEN contains(products, '-') THEN split_part(products, '-', 2) ELSE products END AS INTEGER) AS high
  FROM campaign_identifier),
cv AS (SELECT c.campaign_id, c.low, c.high, v.* FROM c JOIN v ON v.day BETWEEN c.start_date AND c.end_date),
s AS (SELECT campaign_id, exposure, count(*) AS visits, count(*) FILTER (WHERE bought) AS purchase_visits FROM cv GROUP BY 1, 2),
a AS (
  SELECT cv.campaign_id, cv.exposure, count(*) FILTER (WHERE e.event_type = 1) AS views,
    count(*) FILTER (WHERE e.event_type = 2) AS adds, count(*) FILTER (WHERE e.event_type = 2 AND cv.bought) AS purchased
  FROM cv JOIN e ON e.visit_id = cv.visit_id JOIN page_hierarchy p ON p.page_id = e.page_id AND p.product_id BETWEEN cv.low AND cv.high
  GROUP BY 1, 2),
x AS (SELECT unnest(['click', 'impression', 'none']) AS exposure)
SELECT c.campaign_id, c.campaign_name, x.exposure, CAST(coalesce(s.visits, 0) AS BIGINT) AS visits,
  CAST(coalesce(s.purchase_visits, 0) AS BIGINT) AS purchase_visits,
  CAST(((s.purchase_visits * 10000 * 2 + s.visits) // (2 * s.visits)) / 100 AS DECIMAL(10,2)) AS purchase_pct,
  CAST(coalesce(a.views, 0) AS BIGINT) AS promoted_views, CAST(coalesce(a.adds, 0) AS BIGINT) AS promoted_adds,
  CAST(coalesce(a.purchased, 0) AS BIGINT) AS promoted_purchased
FROM c CROSS JOIN x
LEFT JOIN s ON s.campaign_id = c.campaign_id AND s.exposure = x.exposure
LEFT JOIN a ON a.campaign_id = c.campaign_id AND a.exposure = x.exposure
"""

ORDERED_PRODUCT_FUNNEL_SQL = """
WITH e AS (
  SELECT e.visit_id, p.product_id, e.event_type, e.sequence_number AS moment
  FROM page_events e LEFT JOIN page_hierarchy p USING (page_id)),
v AS (SELECT visit_id, product_id, moment FROM e WHERE event_type = 1 AND product_id IS NOT NULL),
a AS (SELECT DISTINCT v.visit_id, v.product_id, e.moment FROM v JOIN e
      ON e.visit_id = v.visit_id AND e.product_id = v.product_id AND e.event_type = 2 AND e.moment > v.moment),
b AS (SELECT DISTINCT a.visit_id, a.product_id FROM a JOIN e ON e.visit_id = a.visit_id AND e.event_type = 3 AND e.moment > a.moment)
SELECT p.product_id, (SELECT count(DISTINCT visit_id) FROM v WHERE v.product_id = p.product_id) AS viewed,
  (SELECT count(DISTINCT visit_id) FROM a WHERE a.product_id = p.product_id) AS carted,
  (SELECT count(DISTINCT visit_id) FROM b WHERE b.product_id = p.product_id) AS purchased
FROM (SELECT DISTINCT product_id FROM page_hierarchy WHERE product_id IS NOT NULL) p
"""

CART_REMINDERS_SQL = """
WITH v AS (
  SELECT visit_id, min(cookie_id) AS cookie_id, min(event_time) AS moment, bool_or(event_type = 3) AS bought FROM page_events GROUP BY 1),
o AS (SELECT cookie_id, min(user_id) AS user_id FROM site_users GROUP BY 1),
c AS (
  SELECT DISTINCT o.user_id, p.product_id, v.moment, v.bought
  FROM page_events e JOIN page_hierarchy p USING (page_id) JOIN v USING (visit_id) JOIN o ON o.cookie_id = v.cookie_id
  WHERE e.event_type = 2 AND p.product_id IS NOT NULL AND v.moment IS NOT NULL)
SELECT user_id, product_id, (SELECT min(page_name) FROM page_hierarchy p WHERE p.product_id = c.product_id) AS product_name,
  max(moment) AS last_carted
FROM c WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.user_id = c.user_id AND d.product_id = c.product_id AND d.moment > c.moment)
GROUP BY 1, 2 HAVING NOT bool_or(bought)
"""
