"""Reference SQL (DuckDB dialect) for the delivery jobs, over the raw tables as views.

Each constant states independently what its job returns; the tests compare
the two.  Ratios are rounded half up in integer arithmetic.
"""

# Typed dispatch rows: distinct raw rows, placeholders as NULL, measures parsed.
_TRIPS = r"""
r AS (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders),
s AS (
  SELECT order_id, runner_id,
    CASE WHEN pickup_time IS NULL OR lower(trim(pickup_time)) IN ('', 'null') THEN NULL ELSE pickup_time END AS p,
    CASE WHEN distance IS NULL OR lower(trim(distance)) IN ('', 'null') THEN NULL ELSE distance END AS dist,
    CASE WHEN duration IS NULL OR lower(trim(duration)) IN ('', 'null') THEN NULL ELSE duration END AS dur,
    CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE trim(cancellation) END AS c
  FROM r),
t AS (
  SELECT order_id, runner_id,
    CASE WHEN c IS NULL AND regexp_full_match(trim(p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(trim(p) AS TIMESTAMP) END AS pickup_time,
    CASE WHEN c IS NULL THEN TRY_CAST(NULLIF(regexp_extract(trim(dist), '^(\d+(\.\d+)?)', 1), '') AS DECIMAL(9,2)) END AS distance_km,
    CASE WHEN c IS NULL THEN TRY_CAST(NULLIF(regexp_extract(trim(dur), '^(\d+)', 1), '') AS INTEGER) END AS duration_min,
    c AS cancellation
  FROM s),
dt AS (SELECT * FROM t WHERE cancellation IS NULL),
delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
di AS (SELECT * FROM pizza_orders WHERE order_id IN (SELECT order_id FROM delivered))
"""

CLEAN_DELIVERIES_SQL = "WITH " + _TRIPS + "SELECT * FROM t"

ORDER_VOLUME_SQL = """
SELECT CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM pizza_orders
"""

DELIVERIES_PER_COURIER_SQL = "WITH " + _TRIPS + """
SELECT runner_id, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered
FROM runner_orders WHERE order_id IN (SELECT order_id FROM delivered)
GROUP BY runner_id
"""

DELIVERED_BY_PRODUCT_SQL = "WITH " + _TRIPS + """
SELECT di.pizza_id, any_value(pr.pizza_name) AS pizza_name, CAST(count(*) AS BIGINT) AS delivered_items
FROM di LEFT JOIN pizza_recipes pr ON pr.pizza_id = di.pizza_id
GROUP BY di.pizza_id
"""

PRODUCT_MIX_SQL = """
SELECT customer_id,
  CAST(count(*) FILTER (WHERE pizza_id = 1) AS BIGINT) AS pizza_1,
  CAST(count(*) FILTER (WHERE pizza_id = 2) AS BIGINT) AS pizza_2,
  CAST(count(*) FILTER (WHERE pizza_id = 3) AS BIGINT) AS pizza_3,
  CAST(count(*) FILTER (WHERE pizza_id = 4) AS BIGINT) AS pizza_4
FROM pizza_orders GROUP BY customer_id
"""

LARGEST_DELIVERY_SQL = "WITH " + _TRIPS + """
SELECT order_id, CAST(count(*) AS BIGINT) AS items FROM di GROUP BY order_id
ORDER BY items DESC, order_id ASC LIMIT 1
"""

# Id lists: split on commas, trim, keep whole numbers only.
_LISTS = r"""
lists AS (
  SELECT *,
    CASE WHEN exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null') THEN []
         ELSE list_filter(list_transform(string_split(exclusions, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')) END AS exc,
    CASE WHEN extras IS NULL OR lower(trim(extras)) IN ('', 'null') THEN []
         ELSE list_filter(list_transform(string_split(extras, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')) END AS ext
  FROM di)
"""

CHANGED_ITEMS_SQL = "WITH " + _TRIPS + "," + _LISTS + """
SELECT customer_id,
  CAST(count(*) FILTER (WHERE len(exc) > 0 OR len(ext) > 0) AS BIGINT) AS changed,
  CAST(count(*) FILTER (WHERE NOT (len(exc) > 0 OR len(ext) > 0)) AS BIGINT) AS unchanged
FROM lists GROUP BY customer_id
"""

DOUBLY_CHANGED_ITEMS_SQL = "WITH " + _TRIPS + "," + _LISTS + """
SELECT CAST(count(*) FILTER (WHERE len(exc) > 0 AND len(ext) > 0) AS BIGINT) AS items FROM lists
"""

VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS items
FROM pizza_orders GROUP BY 1
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS weekday, CAST(count(*) AS BIGINT) AS items FROM pizza_orders GROUP BY 1
"""

PICKUP_DELAY_SQL = "WITH " + _TRIPS + """,
m AS (
  SELECT dt.runner_id, (epoch_us(dt.pickup_time) - epoch_us(po.order_time)) // 60000000 AS minutes
  FROM dt LEFT JOIN pizza_orders po ON po.order_id = dt.order_id),
a AS (SELECT runner_id, sum(minutes) AS total, nullif(count(minutes), 0) AS n FROM m GROUP BY runner_id)
SELECT runner_id,
  CAST((sign(total) * ((abs(total) * 200 + n) // (2 * n))) / 100 AS DECIMAL(10,2)) AS avg_minutes
FROM a
"""

PREP_TIME_BY_SIZE_SQL = "WITH " + _TRIPS + """,
o AS (SELECT order_id, count(*) AS items, max(order_time) AS last_time FROM pizza_orders GROUP BY order_id),
p AS (SELECT order_id, max(pickup_time) AS pickup FROM dt GROUP BY order_id),
m AS (
  SELECT o.items AS item_count, (epoch_us(p.pickup) - epoch_us(o.last_time)) // 60000000 AS minutes
  FROM o JOIN p ON p.order_id = o.order_id WHERE p.pickup IS NOT NULL),
a AS (SELECT item_count, count(*) AS orders, sum(minutes) AS total FROM m GROUP BY item_count)
SELECT CAST(item_count AS BIGINT) AS item_count, CAST(orders AS BIGINT) AS orders,
  CAST((sign(total) * ((abs(total) * 200 + orders) // (2 * orders))) / 100 AS DECIMAL(10,2)) AS avg_minutes,
  CAST((sign(total) * ((abs(total) * 20 + orders * item_count) // (2 * orders * item_count))) / 10 AS DECIMAL(10,1))
    AS minutes_per_item
FROM a
"""

CUSTOMER_DISTANCE_SQL = "WITH " + _TRIPS + """,
m AS (
  SELECT po.customer_id, CAST(dt.distance_km * 100 AS BIGINT) AS d
  FROM pizza_orders po JOIN dt ON dt.order_id = po.order_id),
a AS (SELECT customer_id, sum(d) AS total, count(d) AS n FROM m GROUP BY customer_id)
SELECT customer_id,
  CAST(CASE WHEN n = 0 THEN NULL ELSE ((total * 2 + n) // (2 * n)) / 100 END AS DECIMAL(10,2)) AS avg_km
FROM a
"""

DURATION_SPREAD_SQL = "WITH " + _TRIPS + """
SELECT max(duration_min) AS longest, min(duration_min) AS shortest,
  CAST(max(duration_min) - min(duration_min) AS INTEGER) AS spread
FROM dt WHERE duration_min IS NOT NULL
"""

DELIVERY_SPEED_SQL = "WITH " + _TRIPS + """
SELECT runner_id, order_id, distance_km, duration_min,
  CAST(CASE WHEN duration_min IS NULL OR duration_min = 0 OR distance_km IS NULL THEN NULL
       ELSE ((CAST(distance_km * 100 AS BIGINT) * 60 * 200 + duration_min * 100) // (2 * duration_min * 100)) / 100
       END AS DECIMAL(10,2)) AS kmh
FROM dt
"""

SUCCESS_RATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM runner_orders),
a AS (
  SELECT runner_id, count(*) AS assigned,
    count(*) FILTER (WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM r GROUP BY runner_id)
SELECT runner_id, CAST(assigned AS BIGINT) AS assigned, CAST(delivered AS BIGINT) AS delivered,
  CAST((delivered * 100 * 2 + assigned) // (2 * assigned) AS INTEGER) AS success_pct
FROM a
"""

DELIVERED_REVENUE_SQL = "WITH " + _TRIPS + """
SELECT CAST(coalesce(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS BIGINT) AS revenue FROM di
"""

REVENUE_WITH_EXTRAS_SQL = "WITH " + _TRIPS + r""",
ext AS (
  SELECT unnest(
    CASE WHEN extras IS NULL OR lower(trim(extras)) IN ('', 'null') THEN []
         ELSE list_filter(list_transform(string_split(extras, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')) END) AS e
  FROM pizza_orders),
fee AS (
  SELECT count(*) AS n FROM ext
  WHERE TRY_CAST(e AS INTEGER) IN (
    SELECT topping_id FROM pizza_toppings WHERE lower(trim(topping_name)) LIKE '%cheese%')),
rev AS (SELECT coalesce(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS v FROM di)
SELECT CAST(rev.v AS BIGINT) AS item_revenue, CAST(fee.n AS BIGINT) AS extras_fee,
  CAST(rev.v + fee.n AS BIGINT) AS total
FROM rev, fee
"""

DELIVERY_SUMMARY_SQL = "WITH " + _TRIPS + """,
one AS (
  SELECT order_id, runner_id, pickup_time, duration_min, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY pickup_time IS NULL, pickup_time, runner_id, duration_min NULLS FIRST, distance_km NULLS FIRST) AS rn
    FROM dt) WHERE rn = 1),
o AS (SELECT order_id, count(*) AS items, min(order_time) AS first_time, min(customer_id) AS customer_id
      FROM pizza_orders GROUP BY order_id)
SELECT ra.rating_id, ra.order_id, o.customer_id, one.runner_id, ra.rating,
  o.first_time AS order_time, one.pickup_time,
  CAST((epoch_us(one.pickup_time) - epoch_us(o.first_time)) // 60000000 AS INTEGER) AS delay_min,
  one.duration_min,
  CAST(CASE WHEN one.duration_min IS NULL OR one.duration_min = 0 OR one.distance_km IS NULL THEN NULL
       ELSE ((CAST(one.distance_km * 100 AS BIGINT) * 60 * 200 + one.duration_min * 100) // (2 * one.duration_min * 100)) / 100
       END AS DECIMAL(10,2)) AS kmh,
  CAST(coalesce(o.items, 0) AS BIGINT) AS items
FROM ratings ra JOIN one ON one.order_id = ra.order_id LEFT JOIN o ON o.order_id = ra.order_id
"""

NET_MARGIN_SQL = "WITH " + _TRIPS + """,
rev AS (SELECT coalesce(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS v FROM di),
km AS (SELECT coalesce(sum(coalesce(d, 0)), 0) AS v FROM (SELECT order_id, max(distance_km) AS d FROM dt GROUP BY order_id))
SELECT CAST(rev.v AS DECIMAL(18,2)) AS revenue,
  CAST(round(km.v * 0.30, 2) AS DECIMAL(18,2)) AS courier_pay,
  CAST(rev.v - round(km.v * 0.30, 2) AS DECIMAL(18,2)) AS margin
FROM rev, km
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH ids AS (SELECT rating_id, count(*) AS n FROM ratings GROUP BY rating_id),
ords AS (SELECT order_id, count(*) AS n FROM ratings WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE rating_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM ids
UNION ALL
SELECT 'not_null', CAST(count(*) FILTER (WHERE order_id IS NULL OR rating IS NULL) AS BIGINT) FROM ratings
UNION ALL
SELECT 'range', CAST(count(*) FILTER (WHERE rating < 1 OR rating > 5) AS BIGINT) FROM ratings
UNION ALL
SELECT 'foreign_key', CAST(count(*) AS BIGINT) FROM ratings ra
  WHERE NOT EXISTS (SELECT 1 FROM runner_orders ro WHERE ro.order_id = ra.order_id)
UNION ALL
SELECT 'one_per_order', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM ords
"""

PRUNE_ORPHAN_RATINGS_SQL = """
SELECT rating_id, order_id, rating FROM ratings ra
WHERE EXISTS (SELECT 1 FROM runner_orders ro WHERE ro.order_id = ra.order_id)
"""

COURIER_WEEKLY_PERFORMANCE_SQL = "WITH " + _TRIPS + """,
ot AS (SELECT order_id, min(order_time) AS order_time FROM pizza_orders GROUP BY order_id),
j AS (
  SELECT dt.*, ot.order_time, CAST(date_trunc('week', ot.order_time) AS DATE) AS week_start
  FROM dt JOIN ot ON ot.order_id = dt.order_id WHERE ot.order_time IS NOT NULL),
a AS (
  SELECT runner_id, week_start, count(DISTINCT order_id) AS delivered_orders,
    sum((epoch_us(pickup_time) - epoch_us(order_time)) // 60000000) FILTER (WHERE pickup_time IS NOT NULL) AS mins,
    count(*) FILTER (WHERE pickup_time IS NOT NULL) AS timed,
    sum(CAST(distance_km * 100 AS BIGINT)) FILTER (WHERE distance_km IS NOT NULL AND duration_min > 0) AS hund,
    sum(duration_min) FILTER (WHERE distance_km IS NOT NULL AND duration_min > 0) AS driven
  FROM j GROUP BY runner_id, week_start)
SELECT runner_id, week_start, CAST(delivered_orders AS BIGINT) AS delivered_orders,
  CAST(CASE WHEN timed = 0 THEN NULL ELSE (sign(mins) * ((abs(mins) * 200 + timed) // (2 * timed))) / 100 END
       AS DECIMAL(10,2)) AS avg_pickup_minutes,
  CAST(CASE WHEN coalesce(driven, 0) = 0 THEN NULL
       ELSE ((hund * 60 * 200 + driven * 100) // (2 * driven * 100)) / 100 END AS DECIMAL(10,2)) AS kmh
FROM a
"""

# The most couriers ride at some trip's start, so only those moments and full hours are counted.
COURIERS_NEEDED_SQL = """
WITH r AS (
  SELECT DISTINCT runner_id, try_cast(trim(pickup_time) AS TIMESTAMP) AS s,
    try_cast(regexp_extract(trim(duration), '^([0-9]+)', 1) AS INTEGER) AS d
  FROM runner_orders WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
t AS (SELECT runner_id, s, s + to_minutes(d) AS e FROM r WHERE s IS NOT NULL AND d > 0),
h AS (
  SELECT runner_id, s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM t),
m AS (SELECT DISTINCT hour_start, greatest(s, hour_start) AS at FROM h),
c AS (SELECT m.hour_start, m.at, count(DISTINCT h.runner_id) AS n
      FROM m JOIN h ON h.hour_start = m.hour_start AND h.s <= m.at AND h.e > m.at GROUP BY 1, 2)
SELECT hour_start, (SELECT count(DISTINCT runner_id) FROM h WHERE h.hour_start = c.hour_start) AS couriers, max(n) AS peak_couriers
FROM c GROUP BY 1
"""
