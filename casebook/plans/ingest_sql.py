"""Reference SQL (DuckDB dialect) for event ingestion."""

INGEST_PAGE_EVENTS_SQL = """
SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time, CAST(event_time AS DATE) AS event_date
FROM page_events
WHERE event_time IS NOT NULL AND page_id IS NOT NULL
  AND page_id IN (SELECT page_id FROM page_hierarchy)
  AND event_type BETWEEN 1 AND 5 AND sequence_number >= 1
"""
