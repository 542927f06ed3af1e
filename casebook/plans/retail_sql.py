"""Reference SQL (DuckDB dialect) for the weekly retail jobs."""

_WEEKLY = r"""
w0 AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(week_date), '\d{1,2}/\d{1,2}/\d{2}') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(trim(week_date), '/', 3) AS INTEGER) <= 69 THEN 2000 ELSE 1900 END
          + CAST(split_part(trim(week_date), '/', 3) AS INTEGER),
        CAST(split_part(trim(week_date), '/', 2) AS INTEGER),
        CAST(split_part(trim(week_date), '/', 1) AS INTEGER)) AS DATE) END AS wd
  FROM weekly_sales),
w1 AS (
  SELECT wd AS week_date, CAST(strftime(wd, '%U') AS INTEGER) AS week_number, CAST(month(wd) AS INTEGER) AS month_number,
    CAST(year(wd) AS INTEGER) AS calendar_year, region, platform,
    CASE WHEN lower(trim(segment)) = 'null' THEN NULL ELSE segment END AS segment,
    customer_type, transactions, sales
  FROM w0),
wall AS (
  SELECT week_date, week_number, month_number, calendar_year, region, platform, segment,
    CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees'
                           WHEN '4' THEN 'Retirees' ELSE 'Unknown' END AS age_band,
    CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'Unknown' END AS demographic,
    customer_type, transactions, sales,
    CAST(CASE WHEN transactions = 0 THEN NULL
         ELSE (sign(sales) * ((abs(sales) * 200 + transactions) // (2 * transactions))) / 100 END AS DECIMAL(18,2))
      AS avg_transaction
  FROM w1),
w AS (SELECT * FROM wall WHERE week_date IS NOT NULL)
"""

CLEAN_WEEKLY_SQL = "WITH " + _WEEKLY + "SELECT * FROM wall"

REPORTING_WEEKDAYS_SQL = "WITH " + _WEEKLY + "SELECT DISTINCT dayname(week_date) AS weekday FROM w"

MISSING_WEEK_RANGES_SQL = "WITH " + _WEEKLY + """,
weeks AS (SELECT CAST(unnest(generate_series(1, 53)) AS INTEGER) AS week),
missing AS (SELECT week FROM weeks WHERE week NOT IN (SELECT week_number FROM w)),
runs AS (SELECT week, week - row_number() OVER (ORDER BY week) AS run FROM missing)
SELECT CAST(min(week) AS INTEGER) AS range_start, CAST(max(week) AS INTEGER) AS range_end,
  min(week) || '-' || max(week) AS label
FROM runs GROUP BY run
"""

TRANSACTIONS_BY_YEAR_SQL = "WITH " + _WEEKLY + """
SELECT calendar_year, CAST(sum(transactions) AS BIGINT) AS transactions FROM w GROUP BY 1
"""

REGION_MONTH_SALES_SQL = "WITH " + _WEEKLY + """
SELECT region, month_number, CAST(sum(sales) AS BIGINT) AS sales FROM w GROUP BY 1, 2
"""

TRANSACTIONS_BY_PLATFORM_SQL = """
SELECT platform, CAST(sum(transactions) AS BIGINT) AS transactions FROM weekly_sales GROUP BY 1
"""

PLATFORM_SHARE_SQL = "WITH " + _WEEKLY + """,
a AS (
  SELECT month_number, sum(sales) AS total,
    coalesce(sum(sales) FILTER (WHERE platform = 'Store'), 0) AS store,
    coalesce(sum(sales) FILTER (WHERE platform = 'Online'), 0) AS online
  FROM w GROUP BY 1)
SELECT month_number,
  CAST(CASE WHEN total = 0 THEN NULL ELSE ((store * 10000 * 2 + total) // (2 * total)) / 100 END AS DECIMAL(5,2)) AS store_pct,
  CAST(CASE WHEN total = 0 THEN NULL ELSE ((online * 10000 * 2 + total) // (2 * total)) / 100 END AS DECIMAL(5,2)) AS online_pct
FROM a
"""

DEMOGRAPHIC_SHARE_SQL = "WITH " + _WEEKLY + """,
a AS (
  SELECT calendar_year, sum(sales) AS total,
    coalesce(sum(sales) FILTER (WHERE demographic = 'Couples'), 0) AS couples,
    coalesce(sum(sales) FILTER (WHERE demographic = 'Families'), 0) AS families,
    coalesce(sum(sales) FILTER (WHERE demographic = 'Unknown'), 0) AS unknown
  FROM w GROUP BY 1)
SELECT calendar_year,
  CAST(CASE WHEN total = 0 THEN NULL ELSE ((couples * 10000 * 2 + total) // (2 * total)) / 100 END AS DECIMAL(5,2)) AS couples_pct,
  CAST(CASE WHEN total = 0 THEN NULL ELSE ((families * 10000 * 2 + total) // (2 * total)) / 100 END AS DECIMAL(5,2)) AS families_pct,
  CAST(CASE WHEN total = 0 THEN NULL ELSE ((unknown * 10000 * 2 + total) // (2 * total)) / 100 END AS DECIMAL(5,2)) AS unknown_pct
FROM a
"""

SEGMENT_CONTRIBUTION_SQL = "WITH " + _WEEKLY + """,
a AS (SELECT age_band, demographic, sum(sales) AS sales FROM w WHERE platform = 'Store' GROUP BY 1, 2)
SELECT age_band, demographic, CAST(sales AS BIGINT) AS sales,
  CAST(dense_rank() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank
FROM a
"""

WEIGHTED_TICKET_SQL = "WITH " + _WEEKLY + """,
a AS (SELECT calendar_year, platform, sum(sales) AS s, sum(transactions) AS t FROM w GROUP BY 1, 2)
SELECT calendar_year, platform,
  CAST(CASE WHEN t = 0 THEN NULL ELSE (sign(s) * ((abs(s) * 200 + t) // (2 * t))) / 100 END AS DECIMAL(18,2)) AS avg_ticket
FROM a
"""

BEFORE_AFTER_SQL = "WITH " + _WEEKLY + """,
n AS (SELECT * FROM (VALUES (4), (12)) v(weeks)),
a AS (
  SELECT n.weeks,
    coalesce(sum(w.sales) FILTER (WHERE w.week_date >= DATE '2020-06-15' - INTERVAL (7 * n.weeks) DAY
                                    AND w.week_date < DATE '2020-06-15'), 0) AS b,
    coalesce(sum(w.sales) FILTER (WHERE w.week_date >= DATE '2020-06-15'
                                    AND w.week_date < DATE '2020-06-15' + INTERVAL (7 * n.weeks) DAY), 0) AS a
  FROM n CROSS JOIN w GROUP BY n.weeks)
SELECT CAST(weeks AS INTEGER) AS weeks, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
  CAST(a - b AS BIGINT) AS change,
  CAST(CASE WHEN b = 0 THEN NULL ELSE (sign(a - b) * ((abs(a - b) * 10000 * 2 + b) // (2 * b))) / 100 END AS DECIMAL(10,2))
    AS pct_change
FROM a
"""

BEFORE_AFTER_BY_YEAR_SQL = "WITH " + _WEEKLY + """,
n AS (SELECT * FROM (VALUES (4), (12)) v(weeks)),
a AS (
  SELECT w.calendar_year, n.weeks,
    sum(w.sales) FILTER (WHERE w.week_number BETWEEN 24 - n.weeks AND 23) AS b,
    sum(w.sales) FILTER (WHERE w.week_number BETWEEN 24 AND 23 + n.weeks) AS a,
    count(*) FILTER (WHERE w.week_number BETWEEN 24 - n.weeks AND 23) AS nb,
    count(*) FILTER (WHERE w.week_number BETWEEN 24 AND 23 + n.weeks) AS na
  FROM n CROSS JOIN w GROUP BY 1, 2)
SELECT calendar_year, CAST(weeks AS INTEGER) AS weeks, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
  CAST(a - b AS BIGINT) AS change,
  CAST(CASE WHEN b = 0 THEN NULL ELSE (sign(a - b) * ((abs(a - b) * 10000 * 2 + b) // (2 * b))) / 100 END AS DECIMAL(10,2))
    AS pct_change
FROM a WHERE nb > 0 AND na > 0
"""

IMPACT_BY_DIMENSION_SQL = "WITH " + _WEEKLY + """,
win AS (
  SELECT *, week_date < DATE '2020-06-15' AS is_before FROM w
  WHERE week_date >= DATE '2020-06-15' - INTERVAL 84 DAY AND week_date < DATE '2020-06-15' + INTERVAL 84 DAY),
pairs AS (
  SELECT 'region' AS dimension, region AS value, is_before, sales FROM win
  UNION ALL SELECT 'platform', platform, is_before, sales FROM win
  UNION ALL SELECT 'age_band', age_band, is_before, sales FROM win
  UNION ALL SELECT 'demographic', demographic, is_before, sales FROM win
  UNION ALL SELECT 'customer_type', customer_type, is_before, sales FROM win),
a AS (
  SELECT dimension, value, sum(sales) FILTER (WHERE is_before) AS b, sum(sales) FILTER (WHERE NOT is_before) AS a,
    count(*) FILTER (WHERE is_before) AS nb, count(*) FILTER (WHERE NOT is_before) AS na
  FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT dimension, value, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
    CAST(CASE WHEN b = 0 THEN NULL ELSE (sign(a - b) * ((abs(a - b) * 10000 * 2 + b) // (2 * b))) / 100 END AS DECIMAL(10,2))
      AS pct_change
  FROM a WHERE nb > 0 AND na > 0)
SELECT *, CAST(dense_rank() OVER (PARTITION BY dimension ORDER BY pct_change ASC NULLS LAST) AS INTEGER) AS impact_rank FROM p
"""
