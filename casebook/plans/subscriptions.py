"""Subscriptions: customer journeys, plan mix, churn, upgrades, growth and monthly KPIs.

``subscriptions`` has one row per plan change, valid until the customer's next
row; exact repeated rows count once.  A customer's rows are ordered by start
date, then plan id.  Per-customer windows run over the de-duplicated rows, so
each window partition holds one customer's few plan changes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import half_up_ratio, month_index, month_start
from casebook.functions.dates import month_from_index
from casebook.operators.relational import ordered_string_agg
from casebook.sources import scan_table

# The plan catalogue: id, name and price (churn has no price).
PLANS = [
    (0, "trial", Decimal("0.00")),
    (1, "basic monthly", Decimal("9.90")),
    (2, "pro monthly", Decimal("19.90")),
    (3, "pro annual", Decimal("199.00")),
    (4, "churn", None),
]
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
PAID_PLANS = (BASIC, PRO_MONTHLY, PRO_ANNUAL)
# Monthly recurring revenue of each plan in cents x 12 (the annual plan is spread over 12 months).
MRR_TWELFTH_CENTS = {BASIC: 990 * 12, PRO_MONTHLY: 1990 * 12, PRO_ANNUAL: 19900}


def plans_table(spark: SparkSession) -> DataFrame:
    """The fixed plan catalogue as a DataFrame."""
    return spark.createDataFrame(PLANS, "plan_id int, plan_name string, price decimal(5,2)")


def distinct_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "subscriptions").select("customer_id", "plan_id", "start_date").distinct()


def _customer_order() -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def _with_names(spark: SparkSession, df: DataFrame) -> DataFrame:
    return df.join(F.broadcast(plans_table(spark).select("plan_id", "plan_name")), "plan_id", "left")


def plan_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct plan change with plan name, full month name and day of month."""
    subs = _with_names(spark, distinct_subscriptions(spark, data_dir))
    return subs.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        F.date_format("start_date", "MMMM").alias("month_name"),
        F.dayofmonth("start_date").alias("day_of_month"),
    )


def journey_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per customer: a phrase per plan change in date order."""
    subs = _with_names(spark, distinct_subscriptions(spark, data_dir))
    when = F.concat(F.date_format("start_date", "MMMM"), F.lit(" "), F.dayofmonth("start_date").cast("string"))
    phrase = (
        F.when(
            F.col("plan_id") == TRIAL,
            F.concat(F.lit("Customer "), F.col("customer_id").cast("string"), F.lit(" started their 7-day trial on "), when),
        )
        .when(F.col("plan_id").isin(*PAID_PLANS), F.concat(F.lit("upgraded to the "), F.col("plan_name"), F.lit(" on "), when))
        .when(F.col("plan_id") == CHURN, F.concat(F.lit("and eventually churned on "), when))
    )
    return subs.groupBy("customer_id").agg(
        ordered_string_agg(phrase, [F.col("start_date"), F.col("plan_id")], ", ").alias("journey")
    )


def subscriber_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers ever subscribed."""
    return scan_table(spark, data_dir, "subscriptions").agg(F.count_distinct("customer_id").alias("customers"))


def trial_starts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trial rows per calendar month."""
    subs = distinct_subscriptions(spark, data_dir).filter(F.col("plan_id") == TRIAL)
    return subs.groupBy(month_start("start_date").alias("month_start")).agg(F.count(F.lit(1)).alias("trials"))


def plan_starts_since(spark: SparkSession, data_dir: str, since: str = "2021-01-01") -> DataFrame:
    """Distinct plan changes per plan on or after ``since``."""
    subs = distinct_subscriptions(spark, data_dir).filter(F.col("start_date") >= F.to_date(F.lit(since)))
    counts = subs.groupBy("plan_id").agg(F.count(F.lit(1)).alias("starts"))
    return _with_names(spark, counts).select("plan_id", "plan_name", "starts")


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer total and distinct churn rows as a percentage of it, 1 decimal."""
    subs = distinct_subscriptions(spark, data_dir)
    agg = subs.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("plan_id") == CHURN).cast("bigint").alias("churned"),
    )
    return agg.select("customers", "churned", half_up_ratio(F.col("churned") * 100, "customers", 1, 5).alias("churn_pct"))


def _second_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the plan of their second distinct row (NULL when there is none)."""
    subs = distinct_subscriptions(spark, data_dir)
    ranked = subs.withColumn("pos", F.row_number().over(_customer_order()))
    return ranked.groupBy("customer_id").agg(F.max(F.when(F.col("pos") == 2, F.col("plan_id"))).alias("next_plan"))


def churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose second row is churn, and their floored percentage of all customers."""
    per = _second_plans(spark, data_dir)
    agg = per.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("next_plan") == CHURN).cast("bigint").alias("churned")
    )
    pct = F.floor(F.col("churned") * 100 / F.col("customers")).cast("int")
    return agg.select("churned", pct.alias("pct"))


def plan_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the plan of their second row, as counts and percentages of all customers."""
    per = _second_plans(spark, data_dir)
    counts = per.groupBy("next_plan").agg(F.count(F.lit(1)).alias("customers"))
    # Groups cover every customer (NULL for those with one row), so their sum is the total.
    total = F.sum("customers").over(Window.partitionBy())
    shared = counts.withColumn("all_customers", total).filter(F.col("next_plan").isNotNull())
    out = shared.select(
        F.col("next_plan").alias("plan_id"),
        "customers",
        half_up_ratio(F.col("customers") * 100, "all_customers", 2, 5).alias("pct"),
    )
    return _with_names(spark, out).select("plan_id", "plan_name", "customers", "pct")


def plan_mix_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-12-31") -> DataFrame:
    """Customers by the plan in force on ``as_of``, as counts and percentages of those started."""
    subs = distinct_subscriptions(spark, data_dir).filter(F.col("start_date") <= F.to_date(F.lit(as_of)))
    latest = subs.withColumn("latest", F.max("start_date").over(Window.partitionBy("customer_id"))).filter(
        F.col("start_date") == F.col("latest")
    )
    # One aggregate gives per-plan counts and, in its rollup row, the distinct total.
    counts = latest.rollup("plan_id").agg(
        F.count_distinct("customer_id").alias("customers"), F.grouping("plan_id").alias("is_total")
    )
    total = F.max(F.when(F.col("is_total") == 1, F.col("customers"))).over(Window.partitionBy())
    shared = counts.withColumn("started", total).filter(F.col("is_total") == 0)
    out = shared.select(
        "plan_id", "customers", half_up_ratio(F.col("customers") * 100, "started", 1, 5).alias("pct")
    )
    return _with_names(spark, out).select("plan_id", "plan_name", "customers", "pct")


def annual_upgrades(spark: SparkSession, data_dir: str, until: str = "2020-12-31") -> DataFrame:
    """Distinct annual-plan starts on or before ``until`` (no lower bound)."""
    subs = distinct_subscriptions(spark, data_dir)
    return subs.agg(
        F.count_if((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") <= F.to_date(F.lit(until))))
        .cast("bigint")
        .alias("annual_starts")
    )


def _upgrade_days(spark: SparkSession, data_dir: str, src: int = TRIAL, dst: int = PRO_ANNUAL) -> DataFrame:
    subs = scan_table(spark, data_dir, "subscriptions")
    per = subs.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == src, F.col("start_date"))).alias("src_start"),
        F.min(F.when(F.col("plan_id") == dst, F.col("start_date"))).alias("dst_start"),
    )
    both = per.filter(F.col("src_start").isNotNull() & F.col("dst_start").isNotNull())
    return both.select("customer_id", F.datediff("dst_start", "src_start").alias("days"))


def days_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from trial start to annual-plan start, whole days."""
    d = _upgrade_days(spark, data_dir)
    agg = d.agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("total"))
    return agg.select("customers", half_up_ratio("total", "customers", 0, 18).cast("int").alias("avg_days"))


def upgrade_histogram(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Days from trial to annual plan in half-open buckets of ``width`` days."""
    d = _upgrade_days(spark, data_dir)
    counts = d.groupBy(F.floor(F.col("days") / width).cast("int").alias("bucket_no")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    label = F.concat(
        (F.col("bucket_no") * width).cast("string"),
        F.lit(" - "),
        (F.col("bucket_no") * width + width).cast("string"),
        F.lit(" DAYS"),
    )
    return counts.select("bucket_no", label.alias("label"), "customers")


def plan_transitions(
    spark: SparkSession, data_dir: str, src: int = PRO_MONTHLY, dst: int = BASIC, until: str = "2020-12-31"
) -> DataFrame:
    """Rows of plan ``dst`` up to ``until`` whose customer's preceding row is plan ``src``."""
    subs = distinct_subscriptions(spark, data_dir)
    prev = subs.withColumn("prev_plan", F.lag("plan_id").over(_customer_order()))
    hit = (F.col("plan_id") == dst) & (F.col("prev_plan") == src) & (F.col("start_date") <= F.to_date(F.lit(until)))
    return prev.agg(F.count_if(hit).cast("bigint").alias("transitions")).select(
        F.lit(src).cast("int").alias("src_plan"), F.lit(dst).cast("int").alias("dst_plan"), "transitions"
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New paying customers per month and percent change on the previous month present."""
    subs = distinct_subscriptions(spark, data_dir).filter(F.col("plan_id").isin(*PAID_PLANS))
    counts = subs.groupBy(month_start("start_date").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("new_paid")
    )
    # The window runs over the monthly aggregate only (one row per month).
    prev = F.lag("new_paid").over(Window.orderBy("month_start"))
    return counts.select(
        "month_start",
        "new_paid",
        half_up_ratio((F.col("new_paid") - prev) * 100, prev, 2, 10).alias("growth_pct"),
    )


def monthly_kpis(
    spark: SparkSession, data_dir: str, first_month: str = "2020-01", horizon: str = "2021-12"
) -> DataFrame:
    """Monthly recurring revenue, active customers, churns and churn rate per calendar month.

    A customer's month-end plan is their last row started on or before the
    month's last day.  Each row is in force for a run of month ends, so each
    row contributes +value at its first month end and -value after its last;
    running sums over the month axis give the monthly totals without
    expanding customers by months.
    """
    first_shown = month_index(F.to_date(F.lit(f"{first_month}-01")))
    # One month more at the front, so the first month shown has its previous month's active count.
    lo = first_shown - 1
    hi = month_index(F.to_date(F.lit(f"{horizon}-01")))
    subs = distinct_subscriptions(spark, data_dir)
    rows = subs.withColumn("next_start", F.lead("start_date").over(_customer_order()))
    first = month_index("start_date")
    # The last month end covered is the one before the next row's month.
    last = F.coalesce(month_index("next_start") - 1, hi)
    mrr = F.coalesce(
        F.when(F.col("plan_id") == BASIC, F.lit(MRR_TWELFTH_CENTS[BASIC]))
        .when(F.col("plan_id") == PRO_MONTHLY, F.lit(MRR_TWELFTH_CENTS[PRO_MONTHLY]))
        .when(F.col("plan_id") == PRO_ANNUAL, F.lit(MRR_TWELFTH_CENTS[PRO_ANNUAL])),
        F.lit(0),
    ).cast("bigint")
    active = F.when(F.col("plan_id").isin(TRIAL, *PAID_PLANS), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    spans = rows.select(
        F.greatest(first, lo).alias("m_from"), F.least(last, hi).alias("m_to"), mrr.alias("mrr"), active.alias("active")
    ).filter(F.col("m_from") <= F.col("m_to"))
    deltas = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("m_from").alias("m"), F.col("mrr").alias("mrr"), F.col("active").alias("active")),
                F.struct((F.col("m_to") + 1).alias("m"), (-F.col("mrr")).alias("mrr"), (-F.col("active")).alias("active")),
            )
        ).alias("d")
    ).select("d.*")
    per_month = deltas.groupBy("m").agg(F.sum("mrr").alias("d_mrr"), F.sum("active").alias("d_active"))
    churns = subs.filter(F.col("plan_id") == CHURN).groupBy(month_index("start_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("churned")
    )
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("m"))
    grid = calendar.join(per_month, "m", "left").join(churns, "m", "left")
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = grid.select(
        "m",
        F.sum(F.coalesce("d_mrr", F.lit(0))).over(w).alias("mrr_units"),
        F.sum(F.coalesce("d_active", F.lit(0))).over(w).alias("active"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"),
    )
    prev_active = F.lag("active", 1, 0).over(Window.orderBy("m"))
    return running.select("*", prev_active.alias("prev_active")).filter(F.col("m") >= first_shown).select(
        month_from_index("m").alias("month_start"),
        half_up_ratio("mrr_units", F.lit(1200), 2, 18).alias("mrr"),
        F.col("active").cast("bigint").alias("active"),
        "churned",
        half_up_ratio(F.col("churned") * 100, F.col("prev_active"), 2, 10).alias("churn_pct"),
    )


def _monthly_value(plan: str) -> Column:
    """Monthly recurring revenue of a plan, in twelfths of a cent; 0 without a paid plan."""
    value = F.lit(0)
    for plan_id, units in MRR_TWELFTH_CENTS.items():
        value = F.when(F.col(plan) == plan_id, F.lit(units)).otherwise(value)
    return value.cast("bigint")


def mrr_movements(
    spark: SparkSession, data_dir: str, first_month: str = "2020-01", horizon: str = "2021-12"
) -> DataFrame:
    """Opening and closing recurring revenue per month, and the new, expanded, reduced and lost revenue between them.

    A customer's value at a month's end is that of their last row by then.  It changes only in months with rows of
    theirs, so each such month is compared with the customer's month before it, and customers are never expanded by
    months.  Amounts are summed exactly and rounded at the end.
    """
    last = F.max(F.struct("start_date", "plan_id")).alias("last")
    per_month = distinct_subscriptions(spark, data_dir).groupBy("customer_id", month_index("start_date").alias("m")).agg(last)
    per_month = per_month.select("customer_id", "m", _monthly_value("last.plan_id").alias("now"))
    before = F.lag("now", 1, 0).over(Window.partitionBy("customer_id").orderBy("m"))
    moved = per_month.withColumn("was", before).withColumn("change", F.col("now") - F.col("was"))

    def total(condition: str):
        return F.sum(F.when(F.expr(condition), F.abs("change")).otherwise(0))

    first_shown, last_shown = (month_index(F.to_date(F.lit(f"{m}-01"))) for m in (first_month, horizon))
    # Changes before the first month shown only make up its opening value.
    sums = moved.groupBy(F.greatest("m", first_shown - 1).alias("m")).agg(
        F.sum("change").alias("change"),
        total("was = 0 and now > 0").alias("new_mrr"),
        total("was > 0 and now > was").alias("expansion"),
        total("now > 0 and now < was").alias("contraction"),
        total("was > 0 and now = 0").alias("churned"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(first_shown - 1, last_shown)).alias("m"))
    closing = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("m"))
    months = calendar.join(sums, "m", "left").withColumn("closing", closing)
    months = months.withColumn("opening", F.col("closing") - F.coalesce("change", F.lit(0))).filter(F.col("m") >= first_shown)
    amounts = ("opening", "new_mrr", "expansion", "contraction", "churned", "closing")
    return months.select(
        month_from_index("m").alias("month_start"),
        *[half_up_ratio(F.coalesce(a, F.lit(0)), F.lit(1200), 2, 18).alias(a) for a in amounts],
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, months=(1, 3, 6, 12), as_of: str = "2021-12-31"
) -> DataFrame:
    """Per trial-start month and number of months after the trial began: customers, how many of them
    could be observed by ``as_of``, and how many of those were on a paid plan then.

    A customer's trial start is their earliest trial row; rows without a start date are ignored.
    The plan on a check date is that of the customer's last row started on or before it.  Each row
    is in force until the next row starts, so a check date falls in exactly one row per customer:
    the rows are tagged with every check date they cover, without joining customers to a calendar.
    """
    subs = distinct_subscriptions(spark, data_dir).filter(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
    )
    rows = subs.select(
        "customer_id",
        "plan_id",
        "start_date",
        F.lead("start_date").over(_customer_order()).alias("next_start"),
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date")))
        .over(Window.partitionBy("customer_id"))
        .alias("trial_start"),
    ).filter(F.col("trial_start").isNotNull())
    checks = F.array(
        *[F.struct(F.lit(k).alias("months_after"), F.add_months("trial_start", k).alias("check_day")) for k in months]
    )
    tagged = rows.select("plan_id", "start_date", "next_start", "trial_start", F.inline(checks))
    in_force = (F.col("start_date") <= F.col("check_day")) & (
        F.col("next_start").isNull() | (F.col("check_day") < F.col("next_start"))
    )
    observed = F.col("check_day") <= F.to_date(F.lit(as_of))
    counts = (
        tagged.filter(in_force)
        .groupBy(month_start("trial_start").alias("cohort_month"), F.col("months_after").cast("int").alias("months_after"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(observed).alias("observed"),
            F.count_if(observed & F.col("plan_id").isin(*PAID_PLANS)).alias("retained"),
        )
    )
    return counts.select(
        "cohort_month",
        "months_after",
        "customers",
        "observed",
        "retained",
        half_up_ratio(F.col("retained") * 100, "observed", 1, 5).alias("retained_pct"),
    )
