"""Ratings as they arrive in batches: one current rating per delivered order, and a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.plans.delivery import delivered_order_ids
from casebook.session import checkpoint_path, output_path
from casebook.sources import merge_rows, read_merged, replace_partitions, replace_table, scan_table
from casebook.streaming.common import run_available, stream_table

RATING_SCHEMA = "order_id bigint, rating_id bigint, rating int"


def checked_ratings(ratings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Ratings with ``reason``: why one doesn't count, or NULL."""
    known = delivered.withColumn("delivered", F.lit(True))
    reason = F.when(F.coalesce(~F.col("rating").between(1, 5), F.lit(True)), "rating outside 1-5").when(
        F.col("delivered").isNull(), "order not delivered"
    )
    return ratings.join(known, "order_id", "left").select("order_id", "rating_id", "rating", reason.alias("reason"))


def merge_ratings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge newly arrived ratings into the stored table, and return its current rows, one per order.

    Each batch is reduced to the highest valid rating id per order, which replaces the stored rating if that is older.
    Invalid ratings are stored by batch with their reason.  A batch that is replayed changes neither table.
    """
    # A stored table: orders with very many ratings can then be split over several tasks in the join.
    delivered = replace_table(
        delivered_order_ids(scan_table(spark, data_dir, "runner_orders")), output_path(spark, "delivered_orders", data_dir)
    )
    table = output_path(spark, "merge_ratings", data_dir)
    rejected = output_path(spark, "merge_ratings_quarantine", data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = checked_ratings(batch, delivered)
        bad = checked.filter("reason is not null").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store = replace_table if batch_id == 0 else replace_partitions
        store(bad, rejected, ["batch_id"])
        best = checked.filter("reason is null").groupBy("order_id").agg(F.max(F.struct("rating_id", "rating")).alias("best"))
        merge_rows(best.select("order_id", "best.*"), table, ["order_id"], largest="rating_id", start_over=batch_id == 0)

    run_available(
        stream_table(spark, data_dir, "ratings", max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path(spark, "merge_ratings", data_dir))
    )
    return read_merged(spark, table, StructType.fromDDL(RATING_SCHEMA))
