"""Bank ledger and node assignments: balances, storage allocation options, interest and tenure.

``customer_transactions`` stores unsigned amounts: deposits add, purchases and
withdrawals subtract.  Types are trimmed and lower-cased; other types and NULL
amounts are ignored; repeated rows are separate transactions.

Balances are built from per-customer-day aggregates: transactions are summed
to one row per customer and day (a partial aggregate before the shuffle), the
running balance is a window over those rows, and row-level answers join the
day's balance back.  A customer with a huge share of the rows therefore never
lands in a single task as raw rows; only their day totals are windowed.
Time is expanded by ``sequence`` only where the result has one row per period.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import exact_div, half_up_ratio, month_start
from casebook.operators.relational import expand_series
from casebook.session import output_path
from casebook.sources import replace_table, scan_table

# Transaction types kept by the ledger, after trimming and lower-casing.
DEPOSIT = "deposit"
SPENDING = ("purchase", "withdrawal")
# End date of an open node assignment.
OPEN_END = "9999-12-31"
DEFAULT_HORIZON_DAY = "2022-04-30"
DEFAULT_HORIZON_MONTH = "2022-04"
DEFAULT_RATE = "0.06"


# --------------------------------------------------------------------------- shared steps


def normalised_types(txns: DataFrame) -> DataFrame:
    return txns.select(
        "customer_id", "txn_date", F.lower(F.trim("txn_type")).alias("txn_type"), "txn_amount"
    )


def counted_transactions(txns: DataFrame) -> DataFrame:
    """Transactions the ledger counts, with ``signed`` amount (deposits positive)."""
    t = normalised_types(txns).filter(
        F.col("txn_type").isin(DEPOSIT, *SPENDING) & F.col("txn_amount").isNotNull()
    )
    signed = F.when(F.col("txn_type") == DEPOSIT, F.col("txn_amount")).otherwise(-F.col("txn_amount"))
    return t.withColumn("signed", signed.cast("bigint"))


def daily_balances(counted: DataFrame) -> DataFrame:
    """One row per customer and transaction day: ``flow``, ``txns``, end-of-day ``balance``, ``next_date``."""
    daily = counted.groupBy("customer_id", "txn_date").agg(
        F.sum("signed").alias("flow"), F.count(F.lit(1)).alias("txns")
    )
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "customer_id",
        "txn_date",
        "flow",
        "txns",
        F.sum("flow").over(running).alias("balance"),
        F.lead("txn_date").over(w).alias("next_date"),
    )


def monthly_flows(counted: DataFrame) -> DataFrame:
    """Signed sum per customer and calendar month with counted transactions."""
    return counted.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.sum("signed").alias("net_flow")
    )


def month_end_balances(counted: DataFrame, horizon_month: str) -> DataFrame:
    """Month-end balance per customer from their first month through ``horizon_month``."""
    horizon = F.to_date(F.lit(f"{horizon_month}-01"))
    flows = monthly_flows(counted).filter(F.col("month_start") <= horizon)
    w = Window.partitionBy("customer_id").orderBy("month_start")
    stepped = flows.select(
        "customer_id",
        "month_start",
        F.sum("net_flow").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.lead("month_start").over(w).alias("next_month"),
    )
    last = F.coalesce(F.add_months("next_month", -1), horizon)
    return stepped.select(
        "customer_id",
        expand_series(F.col("month_start"), last, F.expr("INTERVAL 1 MONTH")).alias("month_start"),
        "balance",
    )


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_transactions(scan_table(spark, data_dir, "customer_transactions"))


# --------------------------------------------------------------------------- transactions


def txn_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount per normalised type (every type, NULL amounts counted as rows)."""
    t = normalised_types(scan_table(spark, data_dir, "customer_transactions"))
    return t.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("txn_amount").cast("bigint").alias("total_amount")
    )


def deposit_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deposit count and mean deposit total per depositing customer, whole numbers."""
    deposits = _ledger(spark, data_dir).filter(F.col("txn_type") == DEPOSIT)
    per_customer = deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("total")
    )
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("depositors"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return agg.select(
        "depositors",
        half_up_ratio("n", "depositors", 0, 18).cast("int").alias("avg_deposits"),
        half_up_ratio("total", "depositors", 0, 18).cast("int").alias("avg_deposit_total"),
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, customers with over one deposit and at least one purchase or withdrawal."""
    t = _ledger(spark, data_dir)
    per = t.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.count_if(F.col("txn_type") == DEPOSIT).alias("deposits"),
        F.count_if(F.col("txn_type").isin(*SPENDING)).alias("spends"),
    )
    return (
        per.filter((F.col("deposits") > 1) & (F.col("spends") >= 1))
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits minus spending per customer and active month."""
    return monthly_flows(_ledger(spark, data_dir)).select(
        "customer_id", "month_start", F.col("net_flow").cast("bigint")
    )


def closing_balance(spark: SparkSession, data_dir: str, horizon: str = DEFAULT_HORIZON_MONTH) -> DataFrame:
    """Month-end balance per customer, carried through idle months up to ``horizon`` (``YYYY-MM``)."""
    return month_end_balances(_ledger(spark, data_dir), horizon).select(
        "customer_id", "month_start", F.col("balance").cast("bigint").alias("closing_balance")
    )


def customer_monthly_summary(spark: SparkSession, data_dir: str, horizon: str = DEFAULT_HORIZON_MONTH) -> DataFrame:
    """A customer's month in one row: amounts deposited, spent on purchases and withdrawn, transaction
    count, net flow and month-end balance, from their first counted month through ``horizon``.

    Idle months carry the balance with zero activity.  Activity is aggregated once per customer and
    month; the running balance windows over those rows only, and idle months are filled in by a
    per-row series, so no step holds a customer's raw transactions together.
    """
    counted = _ledger(spark, data_dir)
    horizon_start = F.to_date(F.lit(f"{horizon}-01"))

    def amount_of(kind: str) -> F.Column:
        return F.sum(F.when(F.col("txn_type") == kind, F.col("txn_amount")).otherwise(0)).cast("bigint")

    monthly = (
        counted.withColumn("month_start", month_start("txn_date"))
        .filter(F.col("month_start") <= horizon_start)
        .groupBy("customer_id", "month_start")
        .agg(
            amount_of(DEPOSIT).alias("deposits"),
            amount_of(SPENDING[0]).alias("purchases"),
            amount_of(SPENDING[1]).alias("withdrawals"),
            F.count(F.lit(1)).alias("txns"),
            F.sum("signed").cast("bigint").alias("net_flow"),
        )
    )
    w = Window.partitionBy("customer_id").orderBy("month_start")
    stepped = monthly.select(
        "*",
        F.sum("net_flow").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.lead("month_start").over(w).alias("_next"),
    )
    last = F.coalesce(F.add_months("_next", -1), horizon_start)
    filled = stepped.select(
        "*", expand_series(F.col("month_start"), last, F.expr("INTERVAL 1 MONTH")).alias("_month")
    )
    active = F.col("_month") == F.col("month_start")

    def in_active(name: str) -> F.Column:
        return F.when(active, F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)

    return filled.select(
        "customer_id",
        F.col("_month").alias("month_start"),
        *[in_active(c) for c in ("deposits", "purchases", "withdrawals", "txns", "net_flow")],
        F.col("balance").cast("bigint").alias("closing_balance"),
    )


def balance_growth_share(
    spark: SparkSession, data_dir: str, threshold: str = "5", basis: str = "net_flow"
) -> DataFrame:
    """Share of customers whose last active month's figure grew more than ``threshold`` percent.

    ``basis='net_flow'`` compares the first and last months' signed sums;
    ``'cumulative'`` their month-end balances.  Growth divides by the signed
    first figure; customers whose first figure is 0 are dropped.
    """
    flows = monthly_flows(_ledger(spark, data_dir))
    per = flows.groupBy("customer_id").agg(
        F.min_by("net_flow", "month_start").alias("first"),
        F.max_by("net_flow", "month_start").alias("last_flow"),
        F.sum("net_flow").alias("total"),
    )
    if basis == "net_flow":
        last = F.col("last_flow")
    elif basis == "cumulative":
        # The balance at the end of the last active month is the customer's whole signed total.
        last = F.col("total")
    else:
        raise ValueError(f"basis must be 'net_flow' or 'cumulative', not {basis!r}")
    t = F.lit(threshold).cast("decimal(20,6)")
    first = F.col("first").cast("decimal(38,6)")
    change = (last - F.col("first")).cast("decimal(38,6)") * 100
    # growth x 100 > threshold, multiplied out by the signed base.
    grew = F.when(F.col("first") > 0, change > t * first).otherwise(change < t * first)
    kept = per.filter(F.col("first") != 0).select(grew.alias("grew"))
    agg = kept.agg(F.count(F.lit(1)).alias("customers"), F.count_if("grew").cast("bigint").alias("grew"))
    return agg.select("customers", "grew", half_up_ratio(F.col("grew") * 100, "customers", 1, 5).alias("pct"))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted transaction with its end-of-day balance."""
    counted = _ledger(spark, data_dir)
    days = daily_balances(counted).select("customer_id", "txn_date", "balance")
    return counted.join(days, ["customer_id", "txn_date"]).select(
        "customer_id", "txn_date", "txn_type", "txn_amount", F.col("balance").cast("bigint")
    )


def _balance_summary(counted: DataFrame) -> DataFrame:
    days = daily_balances(counted)
    return days.groupBy("customer_id").agg(
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        # Each transaction row weighs once: a day with k rows counts its balance k times.
        F.sum(F.col("balance") * F.col("txns")).alias("weighted"),
        F.sum("txns").alias("rows"),
    )


def balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and transaction-weighted mean balance per customer."""
    s = _balance_summary(_ledger(spark, data_dir))
    return s.select(
        "customer_id",
        F.col("min_balance").cast("bigint"),
        F.col("max_balance").cast("bigint"),
        half_up_ratio("weighted", "rows", 0, 20).cast("bigint").alias("avg_balance"),
    )


def allocation_by_month_end(spark: SparkSession, data_dir: str, basis: str = "net_flow") -> DataFrame:
    """Storage per month when each customer is provisioned by the month's figure, floored at 0."""
    counted = _ledger(spark, data_dir)
    if basis == "net_flow":
        figures = monthly_flows(counted).withColumnRenamed("net_flow", "figure")
    elif basis == "cumulative":
        figures = month_end_balances(counted, DEFAULT_HORIZON_MONTH).withColumnRenamed("balance", "figure")
    else:
        raise ValueError(f"basis must be 'net_flow' or 'cumulative', not {basis!r}")
    return figures.groupBy("month_start").agg(
        F.sum(F.greatest("figure", F.lit(0))).cast("bigint").alias("data_required")
    )


def allocation_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage when each customer is provisioned by their mean running balance, floored at 0."""
    s = _balance_summary(_ledger(spark, data_dir))
    mean = exact_div("weighted", "rows")
    return s.agg(
        F.round(F.sum(F.greatest(mean, F.lit(0).cast("decimal(38,18)"))), 0).cast("bigint").alias("data_required")
    )


def allocation_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage per customer and month by total transaction volume, whatever the sign."""
    t = _ledger(spark, data_dir)
    return t.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.sum(F.abs("signed")).cast("bigint").alias("activity")
    )


def low_balance_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """One alert per stretch of days with a balance below ``threshold``, with its lowest balance and closing day.

    Balances are those at the end of a day with transactions, so one window over a customer's days finds all alerts.
    An alert without ``closed_date`` is still open.
    """
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    low = F.col("balance") < threshold
    days = daily_balances(_ledger(spark, data_dir)).select("customer_id", "txn_date", "balance", low.alias("low"))
    opens = F.col("low") & ~F.lag("low", 1, False).over(w)
    days = days.withColumn("opens", opens.cast("int")).withColumn("alert", F.sum("opens").over(w)).filter("alert > 0")
    return days.groupBy("customer_id", "alert").agg(
        F.min("txn_date").alias("alert_date"),
        F.min_by("balance", "txn_date").cast("bigint").alias("balance"),
        F.min(F.when(F.col("low"), F.col("balance"))).cast("bigint").alias("lowest_balance"),
        F.min(F.when(~F.col("low"), F.col("txn_date"))).alias("closed_date"),
    ).drop("alert")


def _balance_intervals(counted: DataFrame, horizon: str) -> DataFrame:
    """Constant-balance stretches ``[txn_date, end]`` per customer, clipped at ``horizon``."""
    h = F.to_date(F.lit(horizon))
    days = daily_balances(counted.filter(F.col("txn_date") <= h))
    return days.select(
        "customer_id",
        F.col("txn_date").alias("start"),
        F.coalesce(F.date_sub("next_date", 1), h).alias("end"),
        "balance",
    )


def daily_balance(spark: SparkSession, data_dir: str, horizon: str = DEFAULT_HORIZON_DAY) -> DataFrame:
    """Write and return the end-of-day balance of every customer-day from first transaction to ``horizon``."""
    stretches = _balance_intervals(_ledger(spark, data_dir), horizon)
    out = stretches.select(
        "customer_id",
        expand_series(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY")).alias("day"),
        F.col("balance").cast("bigint"),
    )
    return replace_table(out, output_path(spark, "daily_balance", data_dir))


def _positive_month_segments(counted: DataFrame, horizon: str) -> DataFrame:
    """Positive-balance stretches split at month boundaries, with days since the first positive day."""
    stretches = _balance_intervals(counted, horizon).filter(F.col("balance") > 0)
    first_positive = F.min("start").over(Window.partitionBy("customer_id"))
    stretches = stretches.withColumn("first_positive", first_positive)
    months = F.sequence(month_start("start"), month_start("end"), F.expr("INTERVAL 1 MONTH"))
    seg = stretches.select("*", F.explode(months).alias("month_start"))
    seg_start = F.greatest("start", "month_start")
    seg_end = F.least("end", F.last_day("month_start"))
    return seg.select(
        "customer_id",
        "month_start",
        "balance",
        (F.datediff(seg_end, seg_start) + 1).alias("days"),
        F.datediff(seg_start, "first_positive").alias("n0"),
    )


def simple_interest(
    spark: SparkSession, data_dir: str, rate: str = DEFAULT_RATE, horizon: str = DEFAULT_HORIZON_DAY
) -> DataFrame:
    """Monthly sum of balance x rate / 365 over positive customer-days, 2 decimals after summing."""
    seg = _positive_month_segments(_ledger(spark, data_dir), horizon)
    r = Fraction(rate)
    agg = seg.groupBy("month_start").agg(F.sum(F.col("balance") * F.col("days")).alias("balance_days"))
    return agg.select(
        "month_start",
        half_up_ratio(F.col("balance_days") * r.numerator, F.lit(r.denominator * 365), 2, 18).alias("interest"),
    )


def compound_interest(
    spark: SparkSession, data_dir: str, rate: str = DEFAULT_RATE, horizon: str = DEFAULT_HORIZON_DAY
) -> DataFrame:
    """Monthly sum of balance x ((1 + rate/365)^n - 1) over positive customer-days.

    ``n`` counts days from the customer's first positive day.  Interest
    accrued to date is re-counted every day, so this is not payable interest.
    A stretch of ``d`` days starting at ``n0`` sums the geometric series
    ``q^n0 (q^d - 1) / (q - 1) - d`` instead of expanding days.
    """
    seg = _positive_month_segments(_ledger(spark, data_dir), horizon)
    step = float(Fraction(rate)) / 365.0
    q = F.lit(1.0 + step)
    series = F.pow(q, F.col("n0")) * (F.pow(q, F.col("days")) - 1) / F.lit(step) - F.col("days")
    return seg.groupBy("month_start").agg(
        F.sum(F.col("balance").cast("double") * series).alias("interest")
    )


# --------------------------------------------------------------------------- node assignments


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "customer_nodes")


def _closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = _nodes(spark, data_dir).distinct()
    return nodes.filter(F.col("end_date") != F.to_date(F.lit(OPEN_END))).select(
        "region_id", F.datediff("end_date", "start_date").alias("days")
    )


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node ids, and distinct region and node pairs."""
    n = _nodes(spark, data_dir)
    return n.agg(
        F.count_distinct("node_id").alias("node_ids"),
        F.count_distinct("region_id", "node_id").alias("region_nodes"),
    )


def region_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes and customers per region."""
    n = _nodes(spark, data_dir)
    return n.groupBy("region_id").agg(
        F.count_distinct("node_id").alias("nodes"), F.count_distinct("customer_id").alias("customers")
    )


def mean_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days on a node over closed assignments (stays are not merged), whole days."""
    d = _closed_days(spark, data_dir)
    agg = d.agg(F.count(F.lit(1)).alias("assignments"), F.sum("days").alias("total"))
    return agg.select("assignments", half_up_ratio("total", "assignments", 0, 18).cast("int").alias("avg_days"))


def tenure_percentiles(spark: SparkSession, data_dir: str, percents=(50, 80, 95)) -> DataFrame:
    """Per region, the largest days whose percent rank is at most each percent.

    Percent rank is ``(rank - 1) / (rows - 1)``.  Rows are first counted per
    distinct duration, so the window runs over durations, not assignments.
    """
    d = _closed_days(spark, data_dir)
    counts = d.groupBy("region_id", "days").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("region_id").orderBy("days")
    ranked = counts.select(
        "region_id",
        "days",
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("c") + 1).alias("rank"),
        F.sum("c").over(Window.partitionBy("region_id")).alias("rows"),
    )
    aggs = [
        F.max(F.when((F.col("rank") - 1) * 100 <= p * (F.col("rows") - 1), F.col("days"))).cast("int").alias(f"p{p}")
        for p in percents
    ]
    return ranked.groupBy("region_id").agg(*aggs)


def approx_tenure_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 80th and 95th percentile of closed-assignment days per region."""
    d = _closed_days(spark, data_dir)
    agg = d.groupBy("region_id").agg(F.percentile_approx("days", [0.5, 0.8, 0.95], accuracy).alias("p"))
    return agg.select(
        "region_id",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p80"),
        F.col("p")[2].cast("int").alias("p95"),
    )


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ended assignments (ending on the sentinel date) beside all rows and customers."""
    n = _nodes(spark, data_dir)
    is_open = F.col("end_date") == F.to_date(F.lit(OPEN_END))
    return n.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_open).cast("bigint").alias("open_rows"),
        F.count_distinct(F.when(is_open, F.col("customer_id"))).alias("open_customers"),
        F.count_distinct("customer_id").alias("customers"),
    )


def inverted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments whose end date precedes their start date, repeats included."""
    return _nodes(spark, data_dir).filter(F.col("end_date") < F.col("start_date"))


def overlapping_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments ending strictly after the same customer's next assignment starts."""
    n = _nodes(spark, data_dir).distinct()
    # In (start_date, end_date, region_id, node_id) order, every row but the last of its start day is
    # followed by a row starting that same day; the last is followed by the customer's next start day.
    # The window therefore runs over distinct (customer, start day) rows, which a calendar bounds, not
    # over a customer's raw assignments.
    tail = F.struct("end_date", "region_id", "node_id")
    days = n.groupBy("customer_id", "start_date").agg(F.max(tail).alias("_last"))
    days = days.withColumn(
        "_next_day", F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    ).withColumnsRenamed({"customer_id": "_cid", "start_date": "_sd"})
    same_day = F.col("customer_id").eqNullSafe(F.col("_cid")) & F.col("start_date").eqNullSafe(F.col("_sd"))
    nxt = n.join(days, same_day).withColumn(
        "next_start", F.when(tail.eqNullSafe(F.col("_last")), F.col("_next_day")).otherwise(F.col("start_date"))
    )
    return nxt.filter(F.col("next_start").isNotNull() & (F.col("end_date") > F.col("next_start"))).select(
        "customer_id", "region_id", "node_id", "start_date", "end_date", "next_start"
    )
