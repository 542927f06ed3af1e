"""Jobs without reference SQL, checked against exact brute-force versions."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from casebook.plans import audits, clickstream, ledger
from casebook.sources import scan_table
from casebook.sources.tables import table_path
from tests.conftest import odd_dir, sf_dir


def test_approx_cookies_within_five_percent_of_exact(spark):
    ev = scan_table(spark, sf_dir(), "page_events").filter(F.col("event_time").isNotNull())
    exact = {
        r.m: (r.c, r.v)
        for r in ev.groupBy(F.trunc(F.to_date("event_time"), "month").alias("m"))
        .agg(F.countDistinct("cookie_id").alias("c"), F.countDistinct("visit_id").alias("v"))
        .collect()
    }
    approx = {r.month_start: (r.cookies, r.visits) for r in clickstream.approx_cookies_by_month(spark, sf_dir()).collect()}
    assert approx.keys() == exact.keys()
    for m, (c, v) in exact.items():
        assert abs(approx[m][0] - c) <= 0.05 * c and abs(approx[m][1] - v) <= 0.05 * v


def test_approx_tenure_percentiles_rank_within_one_percent(spark):
    nodes = scan_table(spark, sf_dir(), "customer_nodes").distinct().filter(F.col("end_date") != F.lit("9999-12-31").cast("date"))
    days = nodes.select("region_id", F.datediff("end_date", "start_date").alias("d"))
    by_region: dict[int, list[int]] = {}
    for r in days.collect():
        by_region.setdefault(r.region_id, []).append(r.d)
    approx = {r.region_id: r for r in ledger.approx_tenure_percentiles(spark, sf_dir()).collect()}
    assert approx.keys() == by_region.keys()
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        for p, got in ((0.5, approx[region].p50), (0.8, approx[region].p80), (0.95, approx[region].p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_profile_columns_matches_the_files(spark):
    for directory in (sf_dir(), odd_dir()):
        got = {(r.table_name, r.column_name): r for r in audits.profile_columns(spark, directory).collect()}
        for table in audits.RAW_TABLES:
            data = pq.read_table(table_path(directory, table))
            for name in data.column_names:
                col = data.column(name)
                row = got[(table, name)]
                assert row.row_count == data.num_rows
                assert row.null_count == col.null_count
                values = [v for v in col.to_pylist() if v is not None]
                if isinstance(values[0] if values else "", str) and row.data_type == "string":
                    assert row.max_length == (max(len(v) for v in values) if values else None)
                else:
                    assert row.max_length is None
