"""Where each customer's data lies: a clean history of node assignments, and the storage each node must provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import month_start
from casebook.operators.relational import expand_series
from casebook.plans.ledger import DEFAULT_HORIZON_MONTH, counted_transactions, month_end_balances
from casebook.session import output_path
from casebook.sources import replace_table, scan_table

ASSIGNMENT = ["customer_id", "region_id", "node_id", "start_date", "end_date"]


def checked_assignments(nodes: DataFrame) -> DataFrame:
    """Distinct assignments with ``reason`` (why one is rejected, or NULL) and ``next_start``.

    Of assignments that start on the same day, the last by end date, region and node stays.  ``next_start`` is the
    customer's next start day.  The window runs over a customer's distinct assignments, whose number the calendar and
    the nodes bound, however often rows repeat.
    """
    rows = nodes.select(*ASSIGNMENT).distinct()
    inverted = F.col("end_date") < F.col("start_date")
    # Inverted rows get a window partition of their own, so they never count as a next assignment.
    order = Window.partitionBy("customer_id", inverted).orderBy("start_date", "end_date", "region_id", "node_id")
    rows = rows.withColumn("next_start", F.lead("start_date").over(order))
    reason = F.when(inverted, "ends before it starts").when(
        F.col("next_start") == F.col("start_date"), "another assignment starts that day"
    )
    return rows.withColumn("reason", reason)


def stays(accepted: DataFrame) -> DataFrame:
    """One row per stay from assignments with different start days and their ``next_start``.

    Assignments end before the next one starts.  Successive ones to the same node without a gap become one.
    """
    end = F.when(F.col("end_date") >= F.col("next_start"), F.date_sub("next_start", 1)).otherwise(F.col("end_date"))
    trimmed = accepted.select("customer_id", "region_id", "node_id", "start_date", end.alias("end_date"))
    order = Window.partitionBy("customer_id").orderBy("start_date")
    node = F.struct("region_id", "node_id")
    continues = (F.datediff("start_date", F.lag("end_date").over(order)) == 1) & node.eqNullSafe(F.lag(node).over(order))
    marked = trimmed.withColumn("opens", (~F.coalesce(continues, F.lit(False))).cast("int"))
    numbered = marked.withColumn("stay", F.sum("opens").over(order))
    merged = numbered.groupBy("customer_id", "stay", "region_id", "node_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    return merged.select(*ASSIGNMENT)


def clean_node_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one history of stays per customer, without overlaps.

    The checked assignments are stored once, in a folder each for accepted and rejected rows; the rejected side, with
    its reasons, is the quarantine.  All tables are replaced on every run.
    """
    checked = checked_assignments(scan_table(spark, data_dir, "customer_nodes"))
    checked = checked.withColumn("rejected", F.col("reason").isNotNull())
    stored = replace_table(checked, output_path(spark, "node_assignments_checked", data_dir), ["rejected"])
    return replace_table(stays(stored.filter("not rejected")), output_path(spark, "node_history", data_dir))


def nodes_at_month_ends(nodes: DataFrame, horizon_month: str) -> DataFrame:
    """The node of each customer on the last day of each month through ``horizon_month``.

    An assignment yields one row for each month end that it covers, and the latest assignment wins.  Customers'
    assignments are so never joined to their days.
    """
    horizon = F.to_date(F.lit(f"{horizon_month}-01"))
    # The last month whose end is covered: that of the end date, if it is a month's last day, or the month before.
    last = F.add_months(month_start(F.date_add(F.least("end_date", F.last_day(horizon)), 1)), -1)
    covered = nodes.select(
        "customer_id",
        expand_series(month_start("start_date"), last, F.expr("INTERVAL 1 MONTH")).alias("month_start"),
        F.struct("start_date", "end_date", "region_id", "node_id").alias("at"),
    )
    latest = covered.groupBy("customer_id", "month_start").agg(F.max("at").alias("at"))
    return latest.select("customer_id", "month_start", "at.region_id", "at.node_id")


def node_storage_demand(spark: SparkSession, data_dir: str, horizon_month: str = DEFAULT_HORIZON_MONTH) -> DataFrame:
    """Customers and the sum of their balances per node and month end; negative balances need no storage.

    Customers without a node on that day form a row with neither region nor node.
    """
    balances = month_end_balances(counted_transactions(scan_table(spark, data_dir, "customer_transactions")), horizon_month)
    nodes = nodes_at_month_ends(scan_table(spark, data_dir, "customer_nodes"), horizon_month)
    return balances.join(nodes, ["customer_id", "month_start"], "left").groupBy("month_start", "region_id", "node_id").agg(
        F.count("*").alias("customers"), F.sum(F.greatest("balance", F.lit(0))).cast("bigint").alias("data_required")
    )
