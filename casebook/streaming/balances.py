"""Streaming ledger: each customer's current balance from transactions read as a stream.

Nothing is de-duplicated (repeated rows are separate transactions).  A
streaming aggregation keeps balance, transaction count and latest date per
customer in checkpointed state; each run upserts the customers that changed and
stores the balance table, one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans.ledger import counted_transactions
from casebook.streaming.common import stream_table, upsert_stream, use_rocksdb_state

BALANCE_SCHEMA = "customer_id bigint, balance bigint, txns bigint, last_txn_date date"


def balances(counted: DataFrame) -> DataFrame:
    """Balance, counted rows and latest date per customer (works on batch and streaming input)."""
    return counted.groupBy("customer_id").agg(
        F.sum("signed").alias("balance"),
        F.count(F.lit(1)).alias("txns"),
        F.max("txn_date").alias("last_txn_date"),
    )


def stream_customer_balances(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep current customer balances from ``customer_transactions`` read as a stream."""
    use_rocksdb_state(spark)
    txns = stream_table(spark, data_dir, "customer_transactions", max_files_per_trigger)
    totals = balances(counted_transactions(txns))
    return upsert_stream(spark, totals, "stream_customer_balances", data_dir, ["customer_id"], BALANCE_SCHEMA)
