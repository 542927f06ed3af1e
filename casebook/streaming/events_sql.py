"""Reference SQL (DuckDB dialect) for the final results of the streaming event jobs."""

from casebook.plans import clickstream_sql as _clickstream_sql
from casebook.plans import ingest_sql as _ingest_sql

# Once the whole log is read, the stream's clean table equals batch ingestion.
STREAM_PAGE_EVENTS_SQL = _ingest_sql.INGEST_PAGE_EVENTS_SQL

# Once the whole log is read, the maintained summary equals the batch summary.
STREAM_VISIT_SUMMARY_SQL = _clickstream_sql.VISIT_SUMMARY_SQL

STREAM_HOURLY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time
           FROM page_events WHERE event_time IS NOT NULL)
SELECT date_trunc('hour', event_time) AS window_start, event_type, CAST(count(*) AS BIGINT) AS events FROM e GROUP BY 1, 2
"""
