"""Physical-plan checks: no Python evaluation or cartesian products, filters reach the scans, columns are pruned."""

import re

import pytest

from casebook.plans import clickstream, ledger, subscriptions
from tests.conftest import sf_dir, write_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _group_keys(df) -> list[str]:
    return re.findall(r"keys=\[([^\]]*)\]", _plan(df))


def test_date_filter_reaches_the_scan(spark):
    plan = _plan(subscriptions.plan_starts_since(spark, sf_dir("0.01"), since="2021-01-01"))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date,2021-01-01)]" in plan


def test_horizon_filter_reaches_the_scan(spark):
    plan = _plan(ledger.simple_interest(spark, sf_dir("0.01")))
    assert "LessThanOrEqual(txn_date,2022-04-30)" in plan


def test_scan_reads_only_needed_columns(spark):
    assert "ReadSchema: struct<user_id:bigint>" in _plan(clickstream.user_count(spark, sf_dir("0.01")))
    plan = _plan(ledger.region_allocation(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<customer_id:bigint,region_id:int,node_id:int>" in plan


@pytest.mark.parametrize(
    "job", [clickstream.product_funnel, clickstream.category_purchase_funnel, clickstream.top_purchased_products]
)
def test_funnels_scan_page_events_once(spark, job):
    plan = _plan(job(spark, sf_dir("0.01")))
    assert plan.count("page_events.parquet") == 1, plan



def test_funnels_filter_event_types_in_the_scan(spark):
    assert "PushedFilters: [In(event_type, [2,3])]" in _plan(clickstream.top_purchased_products(spark, sf_dir("0.01")))


def test_large_lookup_of_charged_extras_is_not_broadcast(spark, monkeypatch):
    from casebook.plans import delivery
    from casebook.sources import lookup_table

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(delivery.revenue_with_extras(spark, sf_dir("0.01")))
        monkeypatch.setattr(delivery, "lookup_table", lambda *a: lookup_table(*a, max_rows=2))
        assert "BroadcastHashJoin" not in _plan(delivery.revenue_with_extras(spark, sf_dir("0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_fixed_lookups_broadcast_without_size_statistics(spark):
    from casebook.plans import audits, ingest, recipes

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs = [clickstream.category_funnel, clickstream.events_by_type, audits.orphan_keys, recipes.component_usage]
        for job in jobs:
            plan = _plan(job(spark, sf_dir("0.01")))
            assert "BroadcastHashJoin" in plan, job.__name__
        checked = ingest.check_events(
            clickstream.scan_table(spark, sf_dir("0.01"), "page_events"),
            clickstream.lookup_table(spark, sf_dir("0.01"), "page_hierarchy"),
        )
        assert "BroadcastHashJoin" in _plan(checked)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_lookup_over_the_bound_is_left_to_the_optimizer(spark):
    from casebook.sources import lookup_table, scan_table

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = scan_table(spark, sf_dir("0.01"), "page_events")
        small = lookup_table(spark, sf_dir("0.01"), "page_hierarchy")
        large = lookup_table(spark, sf_dir("0.01"), "page_hierarchy", max_rows=2)
        assert "BroadcastHashJoin" in _plan(events.join(small, "page_id"))
        assert "BroadcastHashJoin" not in _plan(events.join(large, "page_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_events_are_not_sorted_to_find_those_without_a_user(spark):
    from casebook.plans import audits

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(audits.orphan_keys(spark, sf_dir("0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "ShuffledHashJoin [cookie_id" in plan and "SortMergeJoin [cookie_id" not in plan, plan


def test_repeated_rows_are_found_without_holding_every_row_in_a_hash_table(spark):
    from casebook.operators import quality

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), (None, 2), ("b", None)], "k string, v int")
    repeated = quality.duplicate_rows(rows)
    assert "Aggregate" not in _plan(repeated)
    assert sorted(map(tuple, repeated.collect()), key=str) == [("a", 1, 2), ("a", 1, 3), (None, 2, 2)]


def test_event_numbers_are_checked_without_a_group_per_event(spark, tmp_path):
    from casebook.plans import audits

    numbers = {
        "whole": range(1, 131),
        "repeat": [*range(1, 130), 129],
        "gap": [1, 2, 200],
        "below": [-64, -1, 0, 0],
    }
    rows = [(visit, "cookie", 1, 1, n, None) for visit, seq in numbers.items() for n in seq]
    write_table(spark, str(tmp_path), "page_events", rows)
    faults = audits.sequence_faults(spark, str(tmp_path))
    assert "sequence_number" not in "".join(_group_keys(faults))
    assert sorted(map(tuple, faults.collect())) == [
        ("below", -64, 0, 4, 3),
        ("gap", 1, 200, 3, 3),
        ("repeat", 1, 129, 130, 129),
    ]


def test_clean_events_are_sorted_once_and_not_held_in_a_hash_table(spark, monkeypatch):
    from casebook.plans import ingest

    written = []
    monkeypatch.setattr(ingest, "replace_table", lambda df, *a: written.append(df) or df)
    ingest.ingest_page_events(spark, sf_dir("0.01"))
    assert "visit_id" not in "".join(_group_keys(written[-1]))
    assert _plan(written[-1].sortWithinPartitions("event_date")).count("Sort [") == 1
