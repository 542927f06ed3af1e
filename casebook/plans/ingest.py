"""Event ingestion: validate raw page events, quarantine the invalid ones, keep exact repeats once.

The clean event table is partitioned by event date, so date-bounded readers
prune whole folders.  Re-running the job overwrites both outputs, which makes
it idempotent.  :mod:`casebook.streaming.events` runs the same rules
incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.session import output_path
from casebook.sources import lookup_table, replace_table, scan_table

EVENT_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]
CLEAN_COLUMNS = EVENT_COLUMNS + ["event_date"]
VALID_EVENT_TYPES = (1, 2, 3, 4, 5)


def check_events(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The six event columns plus ``reason``: why a row is invalid, NULL when it is valid.

    Invalid rows lack an event time or page id, name a page absent from the
    page lookup, carry an event type outside 1-5, or number below 1.
    """
    known = pages.select(F.col("page_id").alias("_page_id")).distinct().withColumn("_known", F.lit(True))
    joined = events.select(*EVENT_COLUMNS).join(known, F.col("page_id") == F.col("_page_id"), "left")
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("missing event_time"))
        .when(F.col("page_id").isNull(), F.lit("missing page_id"))
        .when(F.col("_known").isNull(), F.lit("unknown page_id"))
        .when(~F.col("event_type").isin(*VALID_EVENT_TYPES) | F.col("event_type").isNull(), F.lit("event_type outside 1-5"))
        .when(~(F.col("sequence_number") >= 1) | F.col("sequence_number").isNull(), F.lit("sequence_number below 1"))
    )
    return joined.select(*EVENT_COLUMNS, reason.alias("reason"))


def clean_events(checked: DataFrame) -> DataFrame:
    """Valid rows, exact repeats once, with ``event_date``."""
    valid = checked.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    return valid.withColumn("event_date", F.to_date("event_time"))


def quarantined_events(checked: DataFrame) -> DataFrame:
    """Invalid rows with their reason, every copy kept."""
    return checked.filter(F.col("reason").isNotNull())


def ingest_page_events(spark: SparkSession, data_dir: str, writers_per_date: int = 4) -> DataFrame:
    """Write the quarantine and the clean event table (partitioned by event date) and return the clean rows.

    ``writers_per_date`` tasks write each date.
    """
    events = scan_table(spark, data_dir, "page_events")
    pages = lookup_table(spark, data_dir, "page_hierarchy")
    checked = check_events(events, pages)
    replace_table(quarantined_events(checked), output_path(spark, "page_events_quarantine", data_dir))
    # One shuffle by date and writer serves both steps: repeats of a row meet in one task, and each date
    # is written by a few tasks.  One sort serves both too: it puts repeats side by side and the dates in order.
    # Comparing event times first settles nearly every comparison early.
    writer = F.pmod(F.xxhash64("visit_id", "sequence_number"), F.lit(writers_per_date))
    valid = checked.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS, F.to_date("event_time").alias("event_date"), writer.alias("writer"))
    repeats = Window.partitionBy("event_date", *reversed(EVENT_COLUMNS), "writer").orderBy("event_date")
    numbered = valid.repartition("event_date", "writer").withColumn("copy_no", F.row_number().over(repeats))
    clean = numbered.filter(F.col("copy_no") == 1).select(*CLEAN_COLUMNS)
    return replace_table(clean, output_path(spark, "page_events_clean", data_dir), ["event_date"])
