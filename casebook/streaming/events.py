"""Streaming jobs over the page-event log.

* :func:`stream_page_events` - the ingestion rules of
  :func:`casebook.plans.ingest.ingest_page_events`, applied incrementally:
  file-sink outputs with exactly-once commits, repeats dropped across
  micro-batches by streaming de-duplication state.
* :func:`stream_visit_summary` - the per-visit summary kept up to date by a
  streaming aggregation and stored as a table of one row per visit.
* :func:`stream_hourly_event_counts` - distinct events per hour and type.

No watermark is set: the results must count late rows whatever their arrival
order, so de-duplication state keeps every event key.  State lives in
RocksDB; checkpoints live under the session's checkpoint folder, keyed by the
input location, so a restart resumes exactly where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.plans.clickstream import VISIT_SUMMARY_COLUMNS, finish_visits, store_cookie_owners, visit_rollup
from casebook.plans.ingest import CLEAN_COLUMNS, EVENT_COLUMNS, check_events, clean_events, quarantined_events
from casebook.session import checkpoint_path, output_path
from casebook.sources import lookup_table
from casebook.sources.sinks import path_exists
from casebook.streaming.common import run_available, stream_table, upsert_stream, use_rocksdb_state

CLEAN_SCHEMA = (
    "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
    "event_time timestamp_ntz, event_date date"
)
VISIT_SCHEMA = (
    "visit_id string, cookie_id string, user_id bigint, visit_start timestamp_ntz, page_views bigint, "
    "cart_adds bigint, purchase boolean, impressions bigint, clicks bigint, cart_products string"
)
HOURLY_SCHEMA = "window_start timestamp_ntz, event_type int, events bigint"


def stream_page_events(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, writers_per_date: int = 4
) -> DataFrame:
    """Ingest page events read as a stream; returns the clean event table as committed so far.

    Before the date-partitioned sink, each micro-batch is regrouped so that every event date is
    written by ``writers_per_date`` tasks: a batch then makes a few files per date instead of one per
    date in every de-duplication task, and a busy date is still split over several writers.
    """
    use_rocksdb_state(spark)
    events = stream_table(spark, data_dir, "page_events", max_files_per_trigger)
    pages = lookup_table(spark, data_dir, "page_hierarchy")
    checked = check_events(events, pages)
    clean_path = output_path(spark, "stream_page_events_clean", data_dir)
    quarantine_path = output_path(spark, "stream_page_events_quarantine", data_dir)
    writer = F.pmod(F.xxhash64("visit_id", "sequence_number", "event_time"), F.lit(writers_per_date))
    run_available(
        clean_events(checked)
        .repartition("event_date", writer)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", clean_path)
        .option("checkpointLocation", checkpoint_path(spark, "stream_page_events/clean", data_dir))
        .outputMode("append")
    )
    run_available(
        quarantined_events(checked)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint_path(spark, "stream_page_events/quarantine", data_dir))
        .outputMode("append")
    )
    schema = StructType.fromDDL(CLEAN_SCHEMA)
    if not path_exists(spark, clean_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(clean_path).select(*schema.fieldNames())


def stream_visit_summary(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-visit summary from page events read as a stream; returns the current summary."""
    use_rocksdb_state(spark)
    events = stream_table(spark, data_dir, "page_events", max_files_per_trigger).select(*EVENT_COLUMNS)
    pages = lookup_table(spark, data_dir, "page_hierarchy")
    owners = store_cookie_owners(spark, data_dir, "stream_visit_summary_owners")
    rollup = visit_rollup(events.dropDuplicates(EVENT_COLUMNS), pages)
    finish = lambda visits: finish_visits(visits, owners)
    current = upsert_stream(spark, rollup, "stream_visit_summary", data_dir, ["visit_id"], VISIT_SCHEMA, finish)
    return current.select(*VISIT_SUMMARY_COLUMNS)


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct events per hour window and event type from page events read as a stream."""
    use_rocksdb_state(spark)
    events = (
        stream_table(spark, data_dir, "page_events", max_files_per_trigger)
        .select(*EVENT_COLUMNS)
        .filter(F.col("event_time").isNotNull())
        .dropDuplicates(EVENT_COLUMNS)
    )
    counts = events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    rows = counts.select(F.col("w.start").alias("window_start"), "event_type", "events")
    return upsert_stream(
        spark, rows, "stream_hourly_event_counts", data_dir, ["window_start", "event_type"], HOURLY_SCHEMA
    )


__all__ = ["CLEAN_COLUMNS", "stream_page_events", "stream_visit_summary", "stream_hourly_event_counts"]
