"""Subscription billing: payment tables built from plan changes.

Both jobs expand each paid plan row into its due dates with ``sequence``
inside the row (no recursion), then number payments per customer with a
window over that customer's payments only.

* :func:`payment_schedule` reproduces the source's recursive statement: a
  monthly plan pays on its start and then every month, each date one month
  after the previous one (so the 31st drifts to the 30th or the 29th and stays
  there), up to and including the next change (or 2020-12-31 when there is
  none); an annual plan pays once; a payment of a different plan than the
  previous payment is reduced by the previous payment's price.
* :func:`payment_schedule_by_rules` builds the 2020 table under the stated
  billing rules (see its docstring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import month_index
from casebook.plans.subscriptions import (
    BASIC,
    PAID_PLANS,
    PLANS,
    PRO_ANNUAL,
    PRO_MONTHLY,
    distinct_subscriptions,
    plans_table,
)
from casebook.session import output_path
from casebook.sources import replace_table

DEFAULT_STOP = "2020-12-31"
BILLING_YEAR = 2020
PAYMENT_COLUMNS = ["customer_id", "plan_id", "plan_name", "payment_date", "amount", "payment_order"]


def _customer_order() -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def _with_prices(spark: SparkSession, df: DataFrame) -> DataFrame:
    return df.join(F.broadcast(plans_table(spark)), "plan_id", "left")


def drifting_due_dates(start, months):
    """Dates ``start``, then each one month after the previous one, for ``months`` + 1 dates.

    Adding a month clips to the month's last day, and the clipped day carries
    on: the day of the k-th date is the smallest of the start day and the
    lengths of months 1..k.
    """
    m0 = F.trunc(start, "month")
    lengths = F.transform(F.sequence(F.lit(1), F.greatest(months, F.lit(1))), lambda j: F.dayofmonth(F.last_day(F.add_months(m0, j))))

    def nth(k):
        day = F.when(k == 0, F.dayofmonth(start)).otherwise(
            F.least(F.dayofmonth(start), F.array_min(F.slice(lengths, 1, k)))
        )
        month = F.add_months(m0, k)
        return F.make_date(F.year(month), F.month(month), day)

    return F.transform(F.sequence(F.lit(0), F.greatest(months, F.lit(0))), nth)


def payment_schedule(spark: SparkSession, data_dir: str, stop: str = DEFAULT_STOP) -> DataFrame:
    """The payments table as the source's recursive billing statement produces it."""
    subs = distinct_subscriptions(spark, data_dir)
    rows = subs.withColumn(
        "next_change", F.coalesce(F.lead("start_date").over(_customer_order()), F.to_date(F.lit(stop)))
    ).filter(F.col("plan_id").isin(*PAID_PLANS))
    span = month_index("next_change") - month_index("start_date") + 1
    months = F.when(F.col("plan_id") == PRO_ANNUAL, F.lit(0)).otherwise(span)
    dates = rows.select(
        "customer_id", "plan_id", "start_date", "next_change",
        F.explode(drifting_due_dates(F.col("start_date"), months)).alias("payment_date"),
    ).filter(F.col("payment_date") <= F.col("next_change"))
    priced = _with_prices(spark, dates)
    w = Window.partitionBy("customer_id").orderBy("payment_date", "start_date")
    prev_plan, prev_price = F.lag("plan_id").over(w), F.lag("price").over(w)
    amount = F.when(prev_plan != F.col("plan_id"), F.col("price") - prev_price).otherwise(F.col("price"))
    return priced.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "payment_date",
        amount.cast("decimal(18,2)").alias("amount"),
        F.row_number().over(w).cast("int").alias("payment_order"),
    )


def _first_due_on_or_after(anchor, day):
    """The first of the dates ``add_months(anchor, k)``, k >= 0, that falls on or after ``day``."""
    k = F.greatest(month_index(day) - month_index(anchor), F.lit(0))
    same_month = F.add_months(anchor, k)
    return F.when(same_month >= day, same_month).otherwise(F.add_months(anchor, k + 1))


def payment_schedule_by_rules(spark: SparkSession, data_dir: str, year: int = BILLING_YEAR) -> DataFrame:
    """Write and return the payments of ``year`` under the stated billing rules.

    * A paid row lasts until the next row takes effect; churn stops payments.
    * Monthly plans pay on the period start and then on the same day of each
      month (clipped to shorter months, anchored on the start day) while
      before the end of the row.
    * An annual plan pays once, when it takes effect.
    * A change from basic to a pro plan takes effect on its start date; its
      first payment is reduced by a basic payment, as the upgrade falls
      inside a paid basic month, unless the date is itself one on which basic
      was due.
    * A change from pro monthly to annual takes effect on the first pro
      monthly due date on or after its start date: pro monthly pays before
      it, the annual plan on it.
    """
    subs = distinct_subscriptions(spark, data_dir)
    w = _customer_order()
    rows = subs.select(
        "*",
        F.lag("plan_id").over(w).alias("prev_plan"),
        F.lag("start_date").over(w).alias("prev_start"),
    )
    deferred = (F.col("plan_id") == PRO_ANNUAL) & (F.col("prev_plan") == PRO_MONTHLY)
    effective = F.when(deferred, _first_due_on_or_after(F.col("prev_start"), F.col("start_date"))).otherwise(
        F.col("start_date")
    )
    rows = rows.withColumn("effective", effective)
    rows = rows.withColumn("until", F.lead("effective").over(w))
    year_end = F.to_date(F.lit(f"{year}-12-31"))
    year_start = F.to_date(F.lit(f"{year}-01-01"))
    last_day = F.least(F.coalesce(F.date_sub("until", 1), year_end), year_end)
    months = F.when(F.col("plan_id") == PRO_ANNUAL, F.lit(0)).otherwise(
        month_index(last_day) - month_index("effective")
    )
    upgraded = (F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL)) & (F.col("prev_plan") == BASIC)
    due = _first_due_on_or_after(F.col("prev_start"), F.col("start_date")) == F.col("start_date")
    reduced = upgraded & ~due
    paid = rows.filter(F.col("plan_id").isin(*PAID_PLANS)).select(
        "customer_id",
        "plan_id",
        "effective",
        "until",
        reduced.alias("reduced"),
        F.explode(F.sequence(F.lit(0), F.greatest(months, F.lit(0)))).alias("k"),
    )
    dates = paid.select(
        "customer_id", "plan_id", "reduced", "k", "until", F.add_months("effective", F.col("k")).alias("payment_date")
    ).filter(
        (F.col("payment_date") >= year_start)
        & (F.col("payment_date") <= year_end)
        & (F.col("until").isNull() | (F.col("payment_date") < F.col("until")))
    )
    priced = _with_prices(spark, dates)
    basic_price = F.lit(next(price for plan, _, price in PLANS if plan == BASIC))
    amount = F.when(F.col("reduced") & (F.col("k") == 0), F.col("price") - basic_price).otherwise(F.col("price"))
    order = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    out = priced.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "payment_date",
        amount.cast("decimal(18,2)").alias("amount"),
        F.row_number().over(order).cast("int").alias("payment_order"),
    )
    return replace_table(out, output_path(spark, "payments", data_dir))
