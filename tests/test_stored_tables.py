"""Jobs that keep a stored table: months loaded in any order, merged ratings, clean node histories."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from casebook.plans import ledger, ledger_load, node_history, subscriptions
from casebook.session import output_path
from casebook.sources import merge_rows, scan_table
from casebook.sources.tables import RAW_SCHEMAS, table_path
from casebook.streaming import ratings
from tests.conftest import odd_dir, sf_dir, write_table

D = dt.date


@pytest.fixture()
def folder(spark, tmp_path):
    spark.conf.set("casebook.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "tables")
    spark.conf.unset("casebook.output.dir")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up transactions: stray case, a repeat that is a second transaction, a late row, and four invalid rows.
TXNS = [
    (1, D(2022, 1, 5), "deposit", 100), (1, D(2022, 1, 5), "deposit", 100), (2, D(2022, 1, 9), " Purchase", 40),
    (1, D(2022, 2, 1), "withdrawal", 7), (2, D(2022, 2, 3), "refund", 7), (2, D(2022, 2, 4), "deposit", None),
    (3, D(2022, 3, 1), "deposit", 0), (3, D(2022, 3, 2), "DEPOSIT", 12), (3, D(2022, 3, 3), "deposit", -4), (1, D(2022, 1, 2), "deposit", 1),
]


def test_months_load_in_any_order_and_again(spark, folder):
    write_table(spark, folder, "customer_transactions", TXNS)
    for months in (["2022-03"], ["2022-01"], ["2022-03"], ["2022-02", "2022-01"]):
        got = ledger_load.load_ledger(spark, folder, months)
    valid = [t for t in TXNS if t[2].strip().lower() in ("deposit", "purchase", "withdrawal") and t[3] and t[3] > 0]
    want = [(c, d, k.strip().lower(), a, a if "dep" in k.lower() else -a, d.replace(day=1)) for c, d, k, a in valid]
    assert _rows(got) == sorted(want, key=repr)
    rejected = ledger_load.rejected_transactions(spark, folder)
    assert _rows(rejected.drop("reason")) == sorted(set(TXNS) - set(valid), key=repr)
    assert {r.reason for r in rejected.collect()} == {"unknown txn_type", "missing txn_amount", "txn_amount not above 0"}


def test_a_month_loaded_again_replaces_only_itself(spark, folder):
    write_table(spark, folder, "customer_transactions", TXNS)
    before = ledger_load.load_ledger(spark, folder).collect()
    # March now holds an invalid row only, so nothing of it may stay in the ledger.
    write_table(spark, folder, "customer_transactions", [(3, D(2022, 3, 9), "refund", 5)])
    after = ledger_load.load_ledger(spark, folder).collect()
    assert sorted(map(repr, after)) == sorted(repr(r) for r in before if r.month_start != D(2022, 3, 1))
    assert ledger_load.rejected_transactions(spark, folder).filter("txn_date >= '2022-03-01'").count() == 1


def _history_by_day(rows):
    """The node of every day, by a plain search over the valid rows."""
    kept = {}
    for c, region, node, start, end in set(rows):
        if end >= start:
            kept[c, start] = max(kept.get((c, start), (end, region, node)), (end, region, node))
    days = {}
    for (c, start), (end, region, node) in sorted(kept.items()):
        later = min((s for o, s in kept if o == c and s > start), default=D(9999, 12, 31))
        day = start
        while day <= min(end, D(2022, 3, 31)) and day < later:
            days[c, day] = (region, node)
            day += dt.timedelta(days=1)
    return days


def test_history_has_the_right_node_on_every_day(spark, folder):
    rng = random.Random(3)  # made-up assignments: overlaps, gaps, repeats, shared start days and inverted rows
    rows = []
    for _ in range(400):
        start = D(2022, 1, 1) + dt.timedelta(days=rng.randrange(60))
        end = start + dt.timedelta(days=rng.randrange(-4, 15)) if rng.random() < 0.95 else D(9999, 12, 31)
        rows.append((rng.randrange(12), rng.randrange(1, 3), rng.randrange(1, 3), start, end))
    write_table(spark, folder, "customer_nodes", rows + rows[:50])
    got = node_history.clean_node_history(spark, folder).collect()
    days = {}
    for r in got:
        day = r.start_date
        while day <= min(r.end_date, D(2022, 3, 31)):
            assert (r.customer_id, day) not in days
            days[r.customer_id, day] = (r.region_id, r.node_id)
            day += dt.timedelta(days=1)
    assert days == _history_by_day(rows)
    checked = spark.read.parquet(output_path(spark, "node_assignments_checked", folder))
    assert checked.count() == len(set(rows))
    # Cleaning the history again changes nothing.
    again = f"{folder}_again"
    write_table(spark, again, "customer_nodes", [tuple(r) for r in got])
    assert _rows(node_history.clean_node_history(spark, again)) == _rows(spark.createDataFrame(got))


@pytest.mark.parametrize("directory", [sf_dir(), odd_dir()])
def test_node_demand_adds_up_to_the_allocation(spark, directory):
    per_month = node_history.node_storage_demand(spark, directory).groupBy("month_start").agg(F.sum("data_required"))
    assert _rows(per_month) == _rows(ledger.allocation_by_month_end(spark, directory, basis="cumulative"))


@pytest.mark.parametrize("directory", [sf_dir(), odd_dir()])
def test_revenue_movements_add_up(spark, directory):
    moved = subscriptions.mrr_movements(spark, directory)
    assert _rows(moved.select("month_start", "closing")) == _rows(subscriptions.monthly_kpis(spark, directory).select("month_start", "mrr"))
    for r in moved.collect():
        assert abs(r.closing - (r.opening + r.new_mrr + r.expansion - r.contraction - r.churned)) <= 3 * r.closing.__class__("0.01")


def test_merge_keeps_other_keys_and_the_largest(spark, tmp_path):
    table, fields = str(tmp_path / "merged"), "k int, n int, v string"
    merge_rows(spark.createDataFrame([(1, 5, "a"), (None, 1, "b"), (3, 1, "c")], fields), table, ["k"], largest="n")
    new = spark.createDataFrame([(1, 4, "older"), (None, 2, "newer"), (4, 1, "d")], fields)
    want = [(1, 5, "a"), (3, 1, "c"), (4, 1, "d"), (None, 2, "newer")]
    for _ in range(3):
        assert _rows(merge_rows(new, table, ["k"], largest="n")) == sorted(want, key=repr)
    assert _rows(merge_rows(new, table, ["k"]))[0] == (1, 4, "older")
    assert _rows(merge_rows(new, table, ["k"], start_over=True)) == _rows(new)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_ratings_in_any_order_of_batches(spark, folder, order):
    # Made-up ratings: a later batch can bring the older rating, and orders 8 (cancelled) and 9 (unknown) don't count.
    batches = [
        [(10, 1, 5), (11, 2, 3), (12, 8, 4)], [(5, 1, 1), (20, 2, 4), (21, 2, 0)], [(20, 2, 4), (30, 9, 2), (31, 3, 1)],
    ]
    orders = [(o, 1, None, None, None, c) for o, c in [(1, None), (1, None), (2, "null"), (3, " "), (8, "Cancelled by kitchen")]]
    write_table(spark, folder, "runner_orders", orders)
    for i in order:
        part = spark.createDataFrame(batches[i], RAW_SCHEMAS["ratings"]).coalesce(1)
        part.write.mode("append").parquet(table_path(folder, "ratings"))
        got = ratings.merge_ratings(spark, folder)
    assert _rows(got) == [(1, 10, 5), (2, 20, 4), (3, 31, 1)]
    rejected = spark.read.parquet(output_path(spark, "merge_ratings_quarantine", folder))
    assert _rows(rejected.select("rating_id", "reason")) == [(12, "order not delivered"), (21, "rating outside 1-5"), (30, "order not delivered")]
    assert scan_table(spark, folder, "ratings").count() == got.count() + rejected.count() + 3
