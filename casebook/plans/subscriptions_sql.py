"""Reference SQL (DuckDB dialect) for the subscription jobs."""

_SUBS = """
s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
plans AS (
  SELECT * FROM (VALUES (0, 'trial', 0.00), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90),
                        (3, 'pro annual', 199.00), (4, 'churn', NULL)) v(plan_id, plan_name, price)),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS pos FROM s)
"""

PLAN_TIMELINE_SQL = "WITH " + _SUBS + """
SELECT s.customer_id, s.plan_id, plans.plan_name, s.start_date, monthname(s.start_date) AS month_name,
  CAST(day(s.start_date) AS INTEGER) AS day_of_month
FROM s LEFT JOIN plans ON plans.plan_id = s.plan_id
"""

JOURNEY_TEXT_SQL = "WITH " + _SUBS + """,
p AS (
  SELECT o.customer_id, o.pos,
    CASE WHEN o.plan_id = 0 THEN 'Customer ' || o.customer_id || ' started their 7-day trial on '
                                  || monthname(o.start_date) || ' ' || day(o.start_date)
         WHEN o.plan_id IN (1, 2, 3) THEN 'upgraded to the ' || plans.plan_name || ' on '
                                  || monthname(o.start_date) || ' ' || day(o.start_date)
         WHEN o.plan_id = 4 THEN 'and eventually churned on ' || monthname(o.start_date) || ' ' || day(o.start_date)
    END AS phrase
  FROM o LEFT JOIN plans ON plans.plan_id = o.plan_id)
SELECT customer_id, coalesce(string_agg(phrase, ', ' ORDER BY pos), '') AS journey FROM p GROUP BY 1
"""

SUBSCRIBER_COUNT_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM subscriptions
"""

TRIAL_STARTS_BY_MONTH_SQL = "WITH " + _SUBS + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS trials
FROM s WHERE plan_id = 0 GROUP BY 1
"""

PLAN_STARTS_SINCE_SQL = "WITH " + _SUBS + """
SELECT s.plan_id, any_value(plans.plan_name) AS plan_name, CAST(count(*) AS BIGINT) AS starts
FROM s LEFT JOIN plans ON plans.plan_id = s.plan_id WHERE s.start_date >= DATE '2021-01-01' GROUP BY 1
"""

CHURN_RATE_SQL = "WITH " + _SUBS + """,
a AS (SELECT count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE plan_id = 4) AS churned FROM s)
SELECT CAST(customers AS BIGINT) AS customers, CAST(churned AS BIGINT) AS churned,
  CAST(((churned * 1000 * 2 + customers) // (2 * customers)) / 10 AS DECIMAL(5,1)) AS churn_pct
FROM a
"""

CHURN_AFTER_TRIAL_SQL = "WITH " + _SUBS + """,
a AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM s) AS customers,
         (SELECT count(*) FROM o WHERE pos = 2 AND plan_id = 4) AS churned)
SELECT CAST(churned AS BIGINT) AS churned, CAST(churned * 100 // customers AS INTEGER) AS pct FROM a
"""

PLAN_AFTER_TRIAL_SQL = "WITH " + _SUBS + """,
t AS (SELECT count(DISTINCT customer_id) AS total FROM s),
c AS (SELECT plan_id, count(*) AS customers FROM o WHERE pos = 2 GROUP BY 1)
SELECT c.plan_id, plans.plan_name, CAST(c.customers AS BIGINT) AS customers,
  CAST(((c.customers * 10000 * 2 + t.total) // (2 * t.total)) / 100 AS DECIMAL(5,2)) AS pct
FROM c CROSS JOIN t LEFT JOIN plans ON plans.plan_id = c.plan_id
"""

PLAN_MIX_AS_OF_SQL = "WITH " + _SUBS + """,
e AS (SELECT * FROM s WHERE start_date <= DATE '2020-12-31'),
l AS (SELECT e.* FROM e JOIN (SELECT customer_id, max(start_date) AS d FROM e GROUP BY 1) x
      ON x.customer_id = e.customer_id AND x.d = e.start_date),
t AS (SELECT count(DISTINCT customer_id) AS total FROM e),
c AS (SELECT plan_id, count(DISTINCT customer_id) AS customers FROM l GROUP BY 1)
SELECT c.plan_id, plans.plan_name, CAST(c.customers AS BIGINT) AS customers,
  CAST(((c.customers * 1000 * 2 + t.total) // (2 * t.total)) / 10 AS DECIMAL(5,1)) AS pct
FROM c CROSS JOIN t LEFT JOIN plans ON plans.plan_id = c.plan_id
"""

ANNUAL_UPGRADES_SQL = "WITH " + _SUBS + """
SELECT CAST(count(*) AS BIGINT) AS annual_starts FROM s WHERE plan_id = 3 AND start_date <= DATE '2020-12-31'
"""

_UPGRADE = """
u AS (
  SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS t0, min(start_date) FILTER (WHERE plan_id = 3) AS t3
  FROM subscriptions GROUP BY 1),
d AS (SELECT date_diff('day', t0, t3) AS days FROM u WHERE t0 IS NOT NULL AND t3 IS NOT NULL)
"""

DAYS_TO_UPGRADE_SQL = "WITH " + _UPGRADE + """,
a AS (SELECT count(*) AS n, sum(days) AS total FROM d)
SELECT CAST(n AS BIGINT) AS customers, CAST(sign(total) * ((abs(total) * 2 + n) // (2 * n)) AS INTEGER) AS avg_days FROM a
"""

UPGRADE_HISTOGRAM_SQL = "WITH " + _UPGRADE + """
SELECT CAST(floor(days / 30) AS INTEGER) AS bucket_no,
  CAST(CAST(floor(days / 30) * 30 AS INTEGER) AS VARCHAR) || ' - ' || CAST(CAST(floor(days / 30) * 30 + 30 AS INTEGER) AS VARCHAR)
    || ' DAYS' AS label,
  CAST(count(*) AS BIGINT) AS customers
FROM d GROUP BY 1, 2
"""

PLAN_TRANSITIONS_SQL = "WITH " + _SUBS + """,
p AS (SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev FROM s)
SELECT 2 AS src_plan, 1 AS dst_plan,
  CAST(count(*) FILTER (WHERE plan_id = 1 AND prev = 2 AND start_date <= DATE '2020-12-31') AS BIGINT) AS transitions
FROM p
"""

MONTHLY_GROWTH_SQL = "WITH " + _SUBS + """,
c AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(DISTINCT customer_id) AS new_paid
      FROM s WHERE plan_id IN (1, 2, 3) GROUP BY 1),
l AS (SELECT *, lag(new_paid) OVER (ORDER BY month_start) AS prev FROM c)
SELECT month_start, CAST(new_paid AS BIGINT) AS new_paid,
  CAST(CASE WHEN prev IS NULL OR prev = 0 THEN NULL
       ELSE (sign(new_paid - prev) * ((abs(new_paid - prev) * 10000 * 2 + prev) // (2 * prev))) / 100 END AS DECIMAL(10,2))
    AS growth_pct
FROM l
"""

MONTHLY_KPIS_SQL = "WITH " + _SUBS + """,
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
ends AS (SELECT month_start, last_day(month_start) AS e FROM months),
cur AS (
  SELECT ends.month_start, o.customer_id, arg_max(o.plan_id, o.pos) AS plan_id
  FROM ends JOIN o ON o.start_date <= ends.e GROUP BY 1, 2),
k AS (
  SELECT month_start,
    sum(CASE plan_id WHEN 1 THEN 11880 WHEN 2 THEN 23880 WHEN 3 THEN 19900 ELSE 0 END) AS units,
    count(*) FILTER (WHERE plan_id IN (0, 1, 2, 3)) AS active
  FROM cur GROUP BY 1),
ch AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(DISTINCT customer_id) AS churned
       FROM s WHERE plan_id = 4 GROUP BY 1),
g AS (
  SELECT months.month_start, coalesce(k.units, 0) AS units, coalesce(k.active, 0) AS active,
    coalesce(ch.churned, 0) AS churned
  FROM months LEFT JOIN k ON k.month_start = months.month_start LEFT JOIN ch ON ch.month_start = months.month_start),
p AS (SELECT *, coalesce(lag(active) OVER (ORDER BY month_start), 0) AS prev_active FROM g)
SELECT month_start, CAST(((units * 100 * 2 + 1200) // (2 * 1200)) / 100 AS DECIMAL(18,2)) AS mrr,
  CAST(active AS BIGINT) AS active, CAST(churned AS BIGINT) AS churned,
  CAST(CASE WHEN prev_active = 0 THEN NULL ELSE ((churned * 10000 * 2 + prev_active) // (2 * prev_active)) / 100 END
       AS DECIMAL(10,2)) AS churn_pct
FROM p
"""

# Each trial customer checked 1, 3, 6 and 12 months after the trial start by looking up the last row started
# on or before the check day; observed up to 2021-12-31.
COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
t AS (SELECT customer_id, min(start_date) AS trial_start FROM s WHERE plan_id = 0 GROUP BY 1),
c AS (
  SELECT t.customer_id, t.trial_start, k.months_after,
    CAST(t.trial_start + to_months(k.months_after) AS DATE) AS check_day
  FROM t CROSS JOIN (SELECT unnest([1, 3, 6, 12]) AS months_after) k),
p AS (
  SELECT c.*, (SELECT s.plan_id FROM s WHERE s.customer_id = c.customer_id AND s.start_date <= c.check_day
               ORDER BY s.start_date DESC, s.plan_id DESC NULLS LAST LIMIT 1) AS plan_id
  FROM c),
a AS (
  SELECT CAST(date_trunc('month', trial_start) AS DATE) AS cohort_month, months_after,
    count(*) AS customers,
    count(*) FILTER (WHERE check_day <= DATE '2021-12-31') AS observed,
    count(*) FILTER (WHERE check_day <= DATE '2021-12-31' AND plan_id IN (1, 2, 3)) AS retained
  FROM p GROUP BY 1, 2)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after, CAST(customers AS BIGINT) AS customers,
  CAST(observed AS BIGINT) AS observed, CAST(retained AS BIGINT) AS retained,
  CAST(CASE WHEN observed = 0 THEN NULL ELSE ((retained * 1000 * 2 + observed) // (2 * observed)) / 10 END
       AS DECIMAL(5,1)) AS retained_pct
FROM a
"""

MRR_MOVEMENTS_SQL = "WITH " + _SUBS + """,
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
people AS (SELECT DISTINCT customer_id FROM s),
v AS (
  SELECT m.month_start, p.customer_id,
    coalesce((SELECT arg_max(o.plan_id, o.pos) FROM o WHERE o.customer_id = p.customer_id AND o.start_date < m.month_start), 4) AS was,
    coalesce((SELECT arg_max(o.plan_id, o.pos) FROM o WHERE o.customer_id = p.customer_id AND o.start_date <= last_day(m.month_start)), 4) AS now
  FROM months m, people p),
u AS (
  SELECT month_start, CASE was WHEN 1 THEN 11880 WHEN 2 THEN 23880 WHEN 3 THEN 19900 ELSE 0 END AS was,
    CASE now WHEN 1 THEN 11880 WHEN 2 THEN 23880 WHEN 3 THEN 19900 ELSE 0 END AS now FROM v),
t AS (
  SELECT month_start, sum(was) AS opening, sum(CASE WHEN was = 0 THEN now ELSE 0 END) AS new_mrr,
    sum(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS expansion,
    sum(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS contraction,
    sum(CASE WHEN now = 0 THEN was ELSE 0 END) AS churned, sum(now) AS closing
  FROM u GROUP BY 1)
SELECT month_start, """ + ", ".join(
    f"CAST((({a} * 200 + 1200) // 2400) / 100 AS DECIMAL(18,2)) AS {a}"
    for a in ("opening", "new_mrr", "expansion", "contraction", "churned", "closing")
) + """
FROM t
"""
