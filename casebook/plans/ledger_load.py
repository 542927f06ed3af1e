"""Loads raw bank transactions into the stored ledger, one calendar month at a time.

The load table is partitioned by month and holds every received row: corrected transactions, and rejected rows as they
came, with a reason.  Both sides of a month so lie in one partition and are replaced together when the month is loaded
again, even if all its rows turn out to be invalid then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.functions import month_start
from casebook.plans.ledger import DEPOSIT, SPENDING
from casebook.session import output_path
from casebook.sources import replace_partitions, scan_table, typed_load
from casebook.sources.sinks import read_stored

LEDGER_SCHEMA = (
    "customer_id bigint, txn_date date, txn_type string, txn_amount int, signed_amount bigint, month_start date"
)
LOAD_SCHEMA = LEDGER_SCHEMA + ", received_type string, reason string"


def checked_transactions(txns: DataFrame) -> DataFrame:
    """Every received transaction under the ledger's schema, with ``reason``: why it is invalid, or NULL.

    ``txn_type`` is corrected for stray case and spaces; ``received_type`` keeps it as it came.
    """
    kind = F.lower(F.trim("txn_type"))
    reason = (
        F.when(kind.isNull() | ~kind.isin(DEPOSIT, *SPENDING), "unknown txn_type")
        .when(F.col("txn_amount").isNull(), "missing txn_amount")
        .when(F.col("txn_amount") <= 0, "txn_amount not above 0")
    )
    signed = F.when(kind == DEPOSIT, F.col("txn_amount").cast("bigint")).otherwise(-F.col("txn_amount").cast("bigint"))
    checked = txns.select(
        "customer_id", "txn_date", kind.alias("txn_type"), "txn_amount", signed.alias("signed_amount"),
        month_start("txn_date").alias("month_start"), F.col("txn_type").alias("received_type"), reason.alias("reason"),
    )
    return typed_load(checked, LOAD_SCHEMA)


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(spark, output_path(spark, "ledger_loads", data_dir), StructType.fromDDL(LOAD_SCHEMA))


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid transactions of all months loaded so far."""
    return _loads(spark, data_dir).filter("reason is null").select(*StructType.fromDDL(LEDGER_SCHEMA).names)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows set aside in all months loaded so far, as received, with the reason."""
    return _loads(spark, data_dir).filter("reason is not null").select(
        "customer_id", "txn_date", F.col("received_type").alias("txn_type"), "txn_amount", "reason"
    )


def load_ledger(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Load transactions into the stored ledger and return the whole ledger.

    ``months`` (``yyyy-MM``) names the months to load; the filter reaches the scan.  By default every month of the
    input is loaded.  A month that is loaded again replaces what was stored of it, and other months stay.  A month
    without any row in the input isn't touched.  Repeated rows are separate transactions.
    """
    txns = scan_table(spark, data_dir, "customer_transactions")
    if months is not None:
        wanted = F.lit(False)
        for first in (F.to_date(F.lit(f"{m}-01")) for m in months):
            wanted |= (F.col("txn_date") >= first) & (F.col("txn_date") < F.add_months(first, 1))
        txns = txns.filter(wanted)
    replace_partitions(checked_transactions(txns), output_path(spark, "ledger_loads", data_dir), ["month_start"])
    return stored_ledger(spark, data_dir)
