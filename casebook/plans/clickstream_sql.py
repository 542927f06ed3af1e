"""Reference SQL (DuckDB dialect) for the clickstream jobs."""

_EVENTS = """
e AS (SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time FROM page_events)
"""

USER_COUNT_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM site_users"

COOKIES_PER_USER_SQL = """
WITH p AS (SELECT user_id, count(DISTINCT cookie_id) AS cookies FROM site_users GROUP BY 1),
a AS (SELECT count(*) AS users, sum(cookies) AS cookies FROM p)
SELECT CAST(users AS BIGINT) AS users, CAST(((cookies * 100 * 2 + users) // (2 * users)) / 100 AS DECIMAL(10,2)) AS avg_cookies
FROM a
"""

VISITS_BY_MONTH_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month_number, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM page_events WHERE event_time IS NOT NULL GROUP BY 1
"""

EVENTS_BY_TYPE_SQL = "WITH " + _EVENTS + """,
names AS (SELECT * FROM (VALUES (1, 'Page View'), (2, 'Add to Cart'), (3, 'Purchase'), (4, 'Ad Impression'),
                               (5, 'Ad Click')) v(event_type, event_name))
SELECT e.event_type, any_value(names.event_name) AS event_name, CAST(count(*) AS BIGINT) AS events
FROM e LEFT JOIN names ON names.event_type = e.event_type GROUP BY e.event_type
"""

PURCHASE_RATE_SQL = "WITH " + _EVENTS + """,
a AS (SELECT count(DISTINCT visit_id) AS visits, count(*) FILTER (WHERE event_type = 3) AS purchases FROM e)
SELECT CAST(visits AS BIGINT) AS visits, CAST(purchases AS BIGINT) AS purchases,
  CAST(((purchases * 10000 * 2 + visits) // (2 * visits)) / 100 AS DECIMAL(10,2)) AS pct
FROM a
"""

CHECKOUT_ABANDONMENT_SQL = "WITH " + _EVENTS + """,
bought AS (SELECT DISTINCT visit_id FROM e WHERE event_type = 3),
a AS (
  SELECT (SELECT count(DISTINCT visit_id) FROM e) AS visits,
         (SELECT count(*) FROM e WHERE event_type = 1 AND page_id = 12
            AND visit_id NOT IN (SELECT visit_id FROM bought)) AS abandoned)
SELECT CAST(visits AS BIGINT) AS visits, CAST(abandoned AS BIGINT) AS abandoned,
  CAST(((abandoned * 10000 * 2 + visits) // (2 * visits)) / 100 AS DECIMAL(10,2)) AS pct
FROM a
"""

TOP_PAGES_SQL = "WITH " + _EVENTS + """,
c AS (SELECT page_id, count(*) AS events FROM e WHERE page_id IS NOT NULL GROUP BY 1
      ORDER BY events DESC, page_id ASC LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY c.events DESC, c.page_id ASC) AS INTEGER) AS position, c.page_id,
  ph.page_name, CAST(c.events AS BIGINT) AS events
FROM c LEFT JOIN page_hierarchy ph ON ph.page_id = c.page_id
"""

CATEGORY_FUNNEL_SQL = "WITH " + _EVENTS + """
SELECT ph.product_category, CAST(count(*) FILTER (WHERE e.event_type = 1) AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE e.event_type = 2) AS BIGINT) AS cart_adds
FROM e JOIN page_hierarchy ph ON ph.page_id = e.page_id WHERE ph.product_category IS NOT NULL GROUP BY 1
"""

TOP_PURCHASED_PRODUCTS_SQL = "WITH " + _EVENTS + """,
carts AS (SELECT e.visit_id, ph.product_id, ph.page_name FROM e JOIN page_hierarchy ph ON ph.page_id = e.page_id
          WHERE e.event_type = 2 AND ph.product_id IS NOT NULL),
buys AS (SELECT visit_id FROM e WHERE event_type = 3),
c AS (SELECT carts.product_id, any_value(carts.page_name) AS page_name, count(*) AS cart_adds
      FROM carts JOIN buys ON buys.visit_id = carts.visit_id GROUP BY 1
      ORDER BY cart_adds DESC, product_id ASC LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY cart_adds DESC, product_id ASC) AS INTEGER) AS position, product_id, page_name,
  CAST(cart_adds AS BIGINT) AS cart_adds
FROM c
"""

VISIT_SUMMARY_SQL = "WITH " + _EVENTS + """,
owners AS (SELECT cookie_id, min(user_id) AS user_id FROM site_users GROUP BY 1),
v AS (
  SELECT e.visit_id, min(e.cookie_id) AS cookie_id, min(e.event_time) AS visit_start,
    count(*) FILTER (WHERE e.event_type = 1) AS page_views,
    count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
    count(*) FILTER (WHERE e.event_type = 3) > 0 AS purchase,
    count(*) FILTER (WHERE e.event_type = 4) AS impressions,
    count(*) FILTER (WHERE e.event_type = 5) AS clicks,
    string_agg(ph.page_name, ', ' ORDER BY e.sequence_number, e.page_id)
      FILTER (WHERE e.event_type = 2 AND ph.page_name IS NOT NULL) AS cart_products
  FROM e LEFT JOIN page_hierarchy ph ON ph.page_id = e.page_id GROUP BY e.visit_id)
SELECT v.visit_id, v.cookie_id, owners.user_id, v.visit_start, CAST(v.page_views AS BIGINT) AS page_views,
  CAST(v.cart_adds AS BIGINT) AS cart_adds, v.purchase, CAST(v.impressions AS BIGINT) AS impressions,
  CAST(v.clicks AS BIGINT) AS clicks, v.cart_products
FROM v LEFT JOIN owners ON owners.cookie_id = v.cookie_id
"""

PRODUCT_FUNNEL_SQL = "WITH " + _EVENTS + """,
bought AS (SELECT DISTINCT visit_id FROM e WHERE event_type = 3),
c AS (
  SELECT page_id, count(*) FILTER (WHERE event_type = 1) AS views, count(*) FILTER (WHERE event_type = 2) AS cart_adds,
    count(*) FILTER (WHERE event_type = 2 AND visit_id IN (SELECT visit_id FROM bought)) AS purchased
  FROM e GROUP BY 1)
SELECT ph.product_id, ph.page_name, ph.product_category, CAST(coalesce(c.views, 0) AS BIGINT) AS views,
  CAST(coalesce(c.cart_adds, 0) AS BIGINT) AS cart_adds, CAST(coalesce(c.purchased, 0) AS BIGINT) AS purchased,
  CAST(coalesce(c.cart_adds, 0) - coalesce(c.purchased, 0) AS BIGINT) AS abandoned
FROM page_hierarchy ph LEFT JOIN c ON c.page_id = ph.page_id WHERE ph.product_id IS NOT NULL
"""

CATEGORY_PURCHASE_FUNNEL_SQL = "WITH " + _EVENTS + """,
bought AS (SELECT DISTINCT visit_id FROM e WHERE event_type = 3),
c AS (
  SELECT ph.product_category,
    count(*) FILTER (WHERE e.event_type = 1) AS views, count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
    count(*) FILTER (WHERE e.event_type = 2 AND e.visit_id IN (SELECT visit_id FROM bought)) AS purchased
  FROM page_hierarchy ph LEFT JOIN e ON e.page_id = ph.page_id
  WHERE ph.product_id IS NOT NULL AND ph.product_category IS NOT NULL
  GROUP BY 1)
SELECT product_category, CAST(views AS BIGINT) AS views, CAST(cart_adds AS BIGINT) AS cart_adds,
  CAST(purchased AS BIGINT) AS purchased, CAST(cart_adds - purchased AS BIGINT) AS abandoned
FROM c
"""
