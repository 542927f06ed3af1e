"""Reference SQL (DuckDB dialect) for the recipe jobs."""

# Items with id lists as integer lists, numbered within their order.
_ITEMS = r"""
items AS (
  SELECT order_id, customer_id, pizza_id, order_time,
    CASE WHEN exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null') THEN CAST([] AS INTEGER[])
         ELSE list_filter(list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')), lambda e: TRY_CAST(e AS INTEGER)),
                          lambda e: e IS NOT NULL) END AS exc,
    CASE WHEN extras IS NULL OR lower(trim(extras)) IN ('', 'null') THEN CAST([] AS INTEGER[])
         ELSE list_filter(list_transform(list_filter(list_transform(string_split(extras, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')), lambda e: TRY_CAST(e AS INTEGER)),
                          lambda e: e IS NOT NULL) END AS ext
  FROM pizza_orders),
num AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id, exc, ext, customer_id, order_time) AS INTEGER)
    AS item_no
  FROM items),
rec AS (
  SELECT pizza_id, pizza_name,
    CASE WHEN toppings IS NULL OR lower(trim(toppings)) IN ('', 'null') THEN CAST([] AS INTEGER[])
         ELSE list_filter(list_transform(list_filter(list_transform(string_split(toppings, ','), lambda e: trim(e)),
                          lambda e: regexp_full_match(e, '[0-9]+')), lambda e: TRY_CAST(e AS INTEGER)),
                          lambda e: e IS NOT NULL) END AS recipe
  FROM pizza_recipes),
names AS (SELECT topping_id, trim(topping_name) AS name FROM pizza_toppings)
"""

CLEAN_PIZZA_ORDERS_SQL = "WITH " + _ITEMS + """
SELECT order_id, item_no, customer_id, pizza_id, exc AS exclusions, ext AS extras, order_time FROM num
"""

STANDARD_COMPONENTS_SQL = "WITH " + _ITEMS + """,
x AS (SELECT pizza_id, unnest(recipe) AS tid FROM rec),
n AS (SELECT DISTINCT x.pizza_id, names.name FROM x JOIN names ON names.topping_id = x.tid),
c AS (SELECT pizza_id, string_agg(name, ', ' ORDER BY lower(name), name) AS components FROM n GROUP BY pizza_id)
SELECT rec.pizza_id, rec.pizza_name, c.components FROM rec LEFT JOIN c ON c.pizza_id = rec.pizza_id
"""

POPULAR_EXTRAS_SQL = "WITH " + _ITEMS + """,
x AS (SELECT unnest(ext) AS tid FROM items)
SELECT x.tid AS topping_id, any_value(names.name) AS topping_name, CAST(count(*) AS BIGINT) AS times
FROM x LEFT JOIN names ON names.topping_id = x.tid GROUP BY x.tid
"""

POPULAR_EXCLUSIONS_SQL = "WITH " + _ITEMS + """,
x AS (SELECT unnest(exc) AS tid FROM items)
SELECT x.tid AS topping_id, any_value(names.name) AS topping_name, CAST(count(*) AS BIGINT) AS times
FROM x LEFT JOIN names ON names.topping_id = x.tid GROUP BY x.tid
"""

ITEM_LABEL_SQL = "WITH " + _ITEMS + """,
e AS (
  SELECT order_id, item_no, 0 AS kind, i AS pos, ext[i] AS tid FROM num, generate_series(1, len(ext)) g(i)
  UNION ALL
  SELECT order_id, item_no, 1 AS kind, i AS pos, exc[i] AS tid FROM num, generate_series(1, len(exc)) g(i)),
parts AS (
  SELECT order_id, item_no, kind, string_agg(names.name, ', ' ORDER BY pos) AS txt
  FROM e JOIN names ON names.topping_id = e.tid GROUP BY order_id, item_no, kind)
SELECT num.order_id, num.item_no,
  rec.pizza_name
    || coalesce(' - EXTRA ' || px.txt, '')
    || coalesce(' - EXCLUSIONS ' || pe.txt, '') AS label
FROM num
LEFT JOIN rec ON rec.pizza_id = num.pizza_id
LEFT JOIN parts px ON px.order_id = num.order_id AND px.item_no = num.item_no AND px.kind = 0
LEFT JOIN parts pe ON pe.order_id = num.order_id AND pe.item_no = num.item_no AND pe.kind = 1
"""

ITEM_COMPONENTS_SQL = "WITH " + _ITEMS + """,
j AS (
  SELECT num.order_id, num.item_no, rec.pizza_name, coalesce(rec.recipe, CAST([] AS INTEGER[])) AS recipe, num.exc, num.ext
  FROM num LEFT JOIN rec ON rec.pizza_id = num.pizza_id),
k AS (
  SELECT DISTINCT order_id, item_no, tid FROM (SELECT order_id, item_no, exc, unnest(recipe) AS tid FROM j)
  WHERE NOT list_contains(exc, tid)),
named AS (
  SELECT k.order_id, k.item_no, names.name, list_contains(j.ext, k.tid) AS dbl
  FROM k JOIN names ON names.topping_id = k.tid JOIN j ON j.order_id = k.order_id AND j.item_no = k.item_no),
agg AS (
  SELECT order_id, item_no,
    string_agg(CASE WHEN dbl THEN '2X ' ELSE '' END || name, ', '
               ORDER BY lower(name), name, CASE WHEN dbl THEN '2X ' ELSE '' END || name) AS components
  FROM named GROUP BY order_id, item_no)
SELECT j.order_id, j.item_no, j.pizza_name, coalesce(agg.components, '') AS components
FROM j LEFT JOIN agg ON agg.order_id = j.order_id AND agg.item_no = j.item_no
"""

COMPONENT_USAGE_SQL = "WITH " + _ITEMS + """,
delivered AS (
  SELECT DISTINCT order_id FROM runner_orders
  WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
j AS (
  SELECT row_number() OVER () AS rid, coalesce(rec.recipe, CAST([] AS INTEGER[])) AS recipe, items.exc, items.ext
  FROM items LEFT JOIN rec ON rec.pizza_id = items.pizza_id
  WHERE items.order_id IN (SELECT order_id FROM delivered)),
used AS (
  SELECT unnest(list_distinct(list_filter(recipe, lambda x: NOT list_contains(exc, x)))) AS tid FROM j
  UNION ALL
  SELECT unnest(ext) AS tid FROM j)
SELECT used.tid AS topping_id, any_value(names.name) AS topping_name, CAST(count(*) AS BIGINT) AS units
FROM used LEFT JOIN names ON names.topping_id = used.tid GROUP BY used.tid
"""

APPEND_RECIPE_SQL = """
SELECT pizza_id, pizza_name, toppings FROM pizza_recipes
UNION ALL
SELECT CAST((SELECT max(pizza_id) + 1 FROM pizza_recipes) AS INTEGER), 'Supreme',
  (SELECT string_agg(CAST(topping_id AS VARCHAR), ', ' ORDER BY topping_id)
   FROM (SELECT DISTINCT topping_id FROM pizza_toppings))
"""
