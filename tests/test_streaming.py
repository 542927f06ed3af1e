"""Streaming jobs: a run split over several micro-batches, stopped and resumed, ends with the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from casebook.plans import clickstream, ingest
from casebook.sources import read_merged
from casebook.sources.tables import RAW_SCHEMAS, table_path
from casebook.streaming import balances, events

T0 = dt.datetime(2023, 1, 2, 9, 0, 0)

# Made-up page events: repeats split across files, a late row, and invalid rows.
EVENT_FILES = [
    [
        ("v1", "c1", 1, 1, 1, T0),
        ("v1", "c1", 3, 2, 2, T0 + dt.timedelta(minutes=1)),
        ("v1", "c1", 12, 1, 3, T0 + dt.timedelta(minutes=2)),
        ("v2", "c2", 4, 1, 1, T0 + dt.timedelta(hours=1)),
        ("v2", "c2", 99, 1, 2, T0 + dt.timedelta(hours=1, minutes=1)),
    ],
    [
        ("v1", "c1", 3, 2, 2, T0 + dt.timedelta(minutes=1)),
        ("v1", "c1", 13, 3, 4, T0 + dt.timedelta(minutes=3)),
        ("v2", "c2", 4, 2, 3, T0 + dt.timedelta(hours=1, minutes=2)),
        ("v3", "c3", None, 1, 1, T0),
        ("v3", "c3", 2, 1, 0, None),
    ],
    [
        ("v0", "c9", 5, 2, 1, T0 - dt.timedelta(days=3)),
        ("v2", "c2", 4, 1, 1, T0 + dt.timedelta(hours=1)),
        ("v2", "c2", 6, 7, 4, T0 + dt.timedelta(hours=1, minutes=3)),
    ],
]
PAGES = [
    (1, "Home Page", None, None),
    (2, "All Products", None, None),
    (3, "Basil Starter", "Herbs", 1),
    (4, "Mint Pot", "Herbs", 2),
    (5, "Thyme Tray", "Herbs", 3),
    (6, "Tulip Mix", "Bulbs", 4),
    (12, "Checkout", None, None),
    (13, "Confirmation", None, None),
]
USERS = [(1, "c1", T0), (2, "c2", T0), (3, "c2", T0)]
TXN_FILES = [
    [(1, dt.date(2022, 1, 1), "deposit", 100), (1, dt.date(2022, 1, 1), "deposit", 100), (2, dt.date(2022, 1, 3), " Deposit", 50)],
    [(1, dt.date(2022, 1, 5), "purchase", 30), (2, dt.date(2022, 1, 2), "withdrawal", 20), (2, dt.date(2022, 1, 4), "refund", 5)],
    [(1, dt.date(2021, 12, 30), "deposit", 7), (3, dt.date(2022, 2, 1), "deposit", None)],
]


def _write_part(spark, folder: str, name: str, rows, part: int) -> None:
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(folder, name))


@pytest.fixture()
def folder(spark, tmp_path):
    d = str(tmp_path / "tables")
    spark.createDataFrame(PAGES, RAW_SCHEMAS["page_hierarchy"]).write.parquet(table_path(d, "page_hierarchy"))
    spark.createDataFrame(USERS, RAW_SCHEMAS["site_users"]).write.parquet(table_path(d, "site_users"))
    spark.conf.set("casebook.output.dir", str(tmp_path / "out"))
    yield d
    spark.conf.unset("casebook.output.dir")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_page_events_resume_without_loss_or_doubling(spark, folder):
    for i, rows in enumerate(EVENT_FILES[:2]):
        _write_part(spark, folder, "page_events", rows, i)
    first = events.stream_page_events(spark, folder, max_files_per_trigger=1)
    assert first.count() > 0
    _write_part(spark, folder, "page_events", EVENT_FILES[2], 2)
    resumed = events.stream_page_events(spark, folder, max_files_per_trigger=1)
    again = events.stream_page_events(spark, folder)
    batch = ingest.ingest_page_events(spark, folder)
    assert _rows(resumed) == _rows(batch) == _rows(again)
    # Eleven distinct rows, four of them invalid; copies of valid rows in later files are kept once.
    assert batch.count() == 7



def test_each_streamed_event_date_is_written_by_the_chosen_writers(spark, folder):
    from casebook.session import output_path

    for i, rows in enumerate(EVENT_FILES):
        _write_part(spark, folder, "page_events", rows, i)
    events.stream_page_events(spark, folder, writers_per_date=1)
    clean = output_path(spark, "stream_page_events_clean", folder)
    dates = [d for d in os.listdir(clean) if d.startswith("event_date=")]
    assert len(dates) == 2
    for d in dates:
        files = [f for f in os.listdir(os.path.join(clean, d)) if f.endswith(".parquet")]
        assert len(files) == 1, (d, files)

def test_visit_summary_resume_equals_batch(spark, folder):
    _write_part(spark, folder, "page_events", EVENT_FILES[0], 0)
    events.stream_visit_summary(spark, folder)
    for i, rows in enumerate(EVENT_FILES[1:], start=1):
        _write_part(spark, folder, "page_events", rows, i)
    resumed = events.stream_visit_summary(spark, folder, max_files_per_trigger=1)
    batch = clickstream.visit_summary(spark, folder)
    assert _rows(resumed) == _rows(batch)
    v1 = [r for r in resumed.collect() if r.visit_id == "v1"][0]
    assert (v1.page_views, v1.cart_adds, v1.purchase, v1.cart_products, v1.user_id) == (2, 1, True, "Basil Starter", 1)


def test_hourly_counts_count_late_rows_once(spark, folder):
    for i, rows in enumerate(EVENT_FILES):
        _write_part(spark, folder, "page_events", rows, i)
    counts = {(r.window_start, r.event_type): r.events for r in events.stream_hourly_event_counts(spark, folder, 1).collect()}
    assert counts[(T0 - dt.timedelta(days=3), 2)] == 1
    assert counts[(T0, 2)] == 1
    assert counts[(T0 + dt.timedelta(hours=1), 1)] == 2
    # Ten distinct rows have an event time (invalid pages and types still count here).
    assert sum(counts.values()) == 10


def test_customer_balances_resume(spark, folder):
    _write_part(spark, folder, "customer_transactions", TXN_FILES[0], 0)
    balances.stream_customer_balances(spark, folder)
    for i, rows in enumerate(TXN_FILES[1:], start=1):
        _write_part(spark, folder, "customer_transactions", rows, i)
    out = {r.customer_id: (r.balance, r.txns, r.last_txn_date) for r in balances.stream_customer_balances(spark, folder).collect()}
    assert out == {1: (177, 4, dt.date(2022, 1, 5)), 2: (30, 2, dt.date(2022, 1, 3))}


def test_lost_checkpoint_starts_afresh_over_stored_output(spark, folder, tmp_path, monkeypatch):
    from casebook.session import output_path
    from casebook.streaming import common

    for i, rows in enumerate(TXN_FILES):
        _write_part(spark, folder, "customer_transactions", rows, i)
    want = _rows(balances.stream_customer_balances(spark, folder, max_files_per_trigger=1))
    monkeypatch.setattr(common, "checkpoint_path", lambda _, job, source: str(tmp_path / "new_checkpoints" / job))
    _write_part(spark, folder, "customer_transactions", [(3, dt.date(2022, 3, 1), "deposit", 9)], 3)
    got = _rows(balances.stream_customer_balances(spark, folder))
    assert got == [*want, (3, 9, 1, dt.date(2022, 3, 1))]
    table = output_path(spark, "stream_customer_balances", folder)
    assert _rows(read_merged(spark, table, StructType.fromDDL(balances.BALANCE_SCHEMA))) == got


def test_stored_balances_do_not_grow_with_runs(spark, folder):
    from casebook.session import output_path

    # Made-up transactions: every run changes the same two customers.
    sizes = []
    for day in range(1, 7):
        _write_part(spark, folder, "customer_transactions", [(1, dt.date(2022, 1, day), "deposit", 5), (2, dt.date(2022, 1, day), "deposit", 6)], day)
        got = balances.stream_customer_balances(spark, folder)
        assert _rows(got) == [(1, 5 * day, day, dt.date(2022, 1, day)), (2, 6 * day, day, dt.date(2022, 1, day))]
        table = output_path(spark, "stream_customer_balances", folder)
        sizes.append(spark.read.schema("customer_id bigint").parquet(table).count())  # rows of all stored versions
    assert max(sizes) <= 4
