"""Data-quality audits of the raw operational tables.

These jobs profile the tables before any analysis: column profiles, repeated
rows, placeholders for missing values, date bounds, key grain, category
values, zero measures, event numbering, and key matches between the event log,
the user table and the page lookup.  Findings are DataFrames; nothing is
removed from the inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import parse_short_date
from casebook.operators import quality
from casebook.sources import lookup_table, scan_table

RAW_TABLES = (
    "page_events",
    "site_users",
    "page_hierarchy",
    "weekly_sales",
    "customer_nodes",
    "customer_transactions",
    "subscriptions",
    "pizza_orders",
    "runner_orders",
    "ratings",
    "pizza_recipes",
    "pizza_toppings",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, NULLs and longest text of every column of every raw table."""
    return _union([quality.profile_columns(scan_table(spark, data_dir, t), t) for t in RAW_TABLES])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later copies of repeated page events, with their copy number."""
    return quality.duplicate_rows(scan_table(spark, data_dir, "page_events"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows that repeat within an order, with how often each repeats."""
    return quality.duplicate_groups(scan_table(spark, data_dir, "pizza_orders"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank and 'null'-text counts in every column of the raw delivery tables."""
    return _union(
        [quality.missing_counts(scan_table(spark, data_dir, t), t) for t in ("pizza_orders", "runner_orders")]
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows holding a placeholder in a measure or the cancellation."""
    ro = scan_table(spark, data_dir, "runner_orders")
    return quality.missing_rows(ro, ["pickup_time", "distance", "duration", "cancellation"])


def value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and distinct counts of each date column of the raw tables."""
    nodes = scan_table(spark, data_dir, "customer_nodes")
    txns = scan_table(spark, data_dir, "customer_transactions")
    subs = scan_table(spark, data_dir, "subscriptions")
    events = scan_table(spark, data_dir, "page_events")
    weekly = scan_table(spark, data_dir, "weekly_sales")
    return _union(
        [
            quality.value_bounds(nodes, "customer_nodes", "start_date", F.col("start_date")),
            quality.value_bounds(nodes, "customer_nodes", "end_date", F.col("end_date")),
            quality.value_bounds(txns, "customer_transactions", "txn_date", F.col("txn_date")),
            quality.value_bounds(subs, "subscriptions", "start_date", F.col("start_date")),
            quality.value_bounds(events, "page_events", "event_time", F.to_date("event_time")),
            quality.value_bounds(weekly, "weekly_sales", "week_date", parse_short_date("week_date")),
        ]
    )


def table_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the event and ledger tables beside distinct counts of candidate keys."""
    specs = {
        "page_events": [["visit_id"], ["cookie_id"], ["visit_id", "sequence_number"]],
        "site_users": [["user_id"], ["cookie_id"], ["user_id", "cookie_id"]],
        "customer_transactions": [["customer_id"], ["customer_id", "txn_date"]],
        "customer_nodes": [["customer_id"], ["customer_id", "start_date"]],
    }
    return _union([quality.table_grain(scan_table(spark, data_dir, t), t, keys) for t, keys in specs.items()])


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored values of the categorical columns, with frequencies."""
    return _union(
        [
            quality.category_values(scan_table(spark, data_dir, "customer_transactions"), "customer_transactions", ["txn_type"]),
            quality.category_values(
                scan_table(spark, data_dir, "weekly_sales"),
                "weekly_sales",
                ["region", "platform", "segment", "customer_type"],
            ),
            quality.category_values(scan_table(spark, data_dir, "runner_orders"), "runner_orders", ["cancellation"]),
        ]
    )


def zero_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with a zero amount and weekly rows with zero sales."""
    txns = scan_table(spark, data_dir, "customer_transactions").filter(F.col("txn_amount") == 0)
    weekly = scan_table(spark, data_dir, "weekly_sales").filter(F.col("sales") == 0)
    return txns.select(
        F.lit("customer_transactions").alias("source"),
        F.col("customer_id").cast("string").alias("entity"),
        F.col("txn_date").alias("day"),
        F.col("txn_amount").cast("bigint").alias("measure"),
    ).unionByName(
        weekly.select(
            F.lit("weekly_sales").alias("source"),
            F.col("region").alias("entity"),
            parse_short_date("week_date").alias("day"),
            F.col("sales").cast("bigint").alias("measure"),
        )
    )


def sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose event numbering does not run 1..n without gaps or repeats.

    The numbers seen are kept as one bit each, 64 to a group, so tasks hold a row per visit and 64 numbers
    instead of a row per event.
    """
    ev = scan_table(spark, data_dir, "page_events")
    number = F.col("sequence_number")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(F.lit(63)))
    blocks = ev.groupBy("visit_id", F.shiftright(number, 6).alias("block")).agg(
        F.min(number).alias("min_seq"),
        F.max(number).alias("max_seq"),
        F.count(F.lit(1)).alias("row_count"),
        F.bit_or(bit).alias("seen"),
    )
    per = blocks.groupBy("visit_id").agg(
        F.min("min_seq").alias("min_seq"),
        F.max("max_seq").alias("max_seq"),
        F.sum("row_count").alias("row_count"),
        F.coalesce(F.sum(F.bit_count("seen").cast("bigint")), F.lit(0)).alias("distinct_seq"),
    )
    bad = (
        (F.col("min_seq") != 1)
        | (F.col("max_seq") != F.col("row_count"))
        | (F.col("distinct_seq") != F.col("row_count"))
    )
    return per.filter(bad)


def key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies that map to more than one person."""
    users = scan_table(spark, data_dir, "site_users")
    per = users.groupBy("cookie_id").agg(F.count_distinct("user_id").alias("users"))
    return per.filter(F.col("users") > 1)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cookies of the event log and the user table, and those on both."""
    ev = scan_table(spark, data_dir, "page_events")
    users = scan_table(spark, data_dir, "site_users")
    cov = quality.key_coverage(ev, users, "cookie_id")
    return cov.select(
        F.col("left_keys").alias("event_cookies"),
        F.col("right_keys").alias("user_cookies"),
        "matched",
        (F.col("left_keys") - F.col("matched")).alias("event_only"),
        (F.col("right_keys") - F.col("matched")).alias("user_only"),
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows both ways between events and users (cookie) and events and pages (page id).

    Events are anti-joined to the raw user rows: adaptive execution can then split a cookie that holds
    a large share of the events over several tasks, which an aggregate below the join would prevent.
    Tasks hold the user cookies in a hash table and stream the events past it, so no events are sorted.
    One more pass over the events collects their distinct cookie and page keys, against which users and
    pages are tested in a single join.
    """
    ev = scan_table(spark, data_dir, "page_events")
    users = scan_table(spark, data_dir, "site_users")
    pages = lookup_table(spark, data_dir, "page_hierarchy")
    event_ref = F.concat_ws(":", F.col("visit_id"), F.col("sequence_number").cast("string")).alias("row_ref")
    no_user = ev.join(users.select("cookie_id").hint("shuffle_hash"), "cookie_id", "left_anti").select(
        F.lit("event_cookie").alias("check"), F.col("cookie_id").alias("key_value"), event_ref
    )
    no_page = ev.join(pages.select("page_id"), "page_id", "left_anti").select(
        F.lit("event_page").alias("check"), F.col("page_id").cast("string").alias("key_value"), event_ref
    )
    event_rows = no_user.unionByName(no_page)

    event_keys = ev.select(
        F.inline(
            F.array(
                F.struct(F.lit("user_cookie").alias("check"), F.col("cookie_id").alias("key_value")),
                F.struct(F.lit("page_unused").alias("check"), F.col("page_id").cast("string").alias("key_value")),
            )
        )
    ).filter(F.col("key_value").isNotNull()).distinct()
    dimension_rows = users.select(
        F.lit("user_cookie").alias("check"), F.col("cookie_id").alias("key_value"), F.col("user_id").cast("string").alias("row_ref")
    ).unionByName(
        pages.select(
            F.lit("page_unused").alias("check"),
            F.col("page_id").cast("string").alias("key_value"),
            F.col("page_id").cast("string").alias("row_ref"),
        )
    )
    # A left join and a NULL test rather than an anti join: the optimizer would push an anti join into
    # both sides of the union and read the events once more for each.
    seen = event_keys.withColumn("_seen", F.lit(True))
    unused = (
        dimension_rows.join(seen, ["check", "key_value"], "left").filter(F.col("_seen").isNull()).drop("_seen")
    )
    return event_rows.unionByName(unused)
