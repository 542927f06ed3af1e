"""Column expressions on hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from casebook.functions import (
    half_up_ratio,
    id_list,
    is_placeholder,
    leading_decimal,
    leading_integer,
    parse_short_date,
    parse_timestamp,
    sunday_week,
)
from casebook.operators.relational import expand_series, surrogate_key, update_where


def test_sunday_week_matches_strftime_u_over_many_days(spark):
    days = spark.range(0, 11000).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", sunday_week("d").alias("w")).collect()}
    want = dict(
        duckdb.sql(
            "SELECT CAST(d AS DATE), CAST(strftime(d, '%U') AS INTEGER) FROM "
            "(SELECT unnest(generate_series(DATE '1995-01-01', DATE '1995-01-01' + INTERVAL 10999 DAY, INTERVAL 1 DAY)) AS d)"
        ).fetchall()
    )
    assert got == want
    assert got[dt.date(2020, 6, 15)] == 24


def test_short_dates(spark):
    rows = [("26/3/18",), ("1/1/97",), ("31/12/69",), ("31/2/19",), ("x",), (None,), ("05/06/20",), ("5/6/2020",), (" 5/6/20 ",)]
    df = spark.createDataFrame(rows, "s string").select(parse_short_date("s").alias("d"))
    assert [r.d for r in df.collect()] == [
        dt.date(2018, 3, 26), dt.date(1997, 1, 1), dt.date(2069, 12, 31), None, None, None,
        dt.date(2020, 6, 5), None, dt.date(2020, 6, 5),
    ]


def test_id_lists_keep_order_and_repeats(spark):
    rows = [("4, 2",), ("3,10",), ("null",), ("NULL ",), ("",), (None,), ("1,,x, 3 ,99999999999",), ("7, 7, 1",)]
    df = spark.createDataFrame(rows, "s string").select(id_list("s").alias("ids"))
    assert [r.ids for r in df.collect()] == [[4, 2], [3, 10], [], [], [], [], [1, 3], [7, 7, 1]]


def test_placeholders_and_units(spark):
    rows = [("12.4km", "25mins", "2024-01-01 10:00:00"), ("13KM", "25 minute", "null"), (" 13 ", "7", "2024-02-30 10:00:00"),
            ("null", None, ""), ("", "", "  NULL")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = df.select(
        leading_decimal("a").alias("km"), leading_integer("b").alias("mins"), parse_timestamp("c").alias("t"),
        is_placeholder("c").alias("missing"),
    ).collect()
    assert [(r.km, r.mins, r.t, r.missing) for r in out] == [
        (Decimal("12.40"), 25, dt.datetime(2024, 1, 1, 10), False),
        (Decimal("13.00"), 25, None, True),
        (Decimal("13.00"), 7, None, False),
        (None, None, None, True),
        (None, None, None, True),
    ]


def test_half_up_ratio_is_exact(spark):
    rows = [(1, 8), (1, 200), (-1, 200), (5, 3), (2, 3), (7, 0), (None, 3), (1005, 1000), (-7, 2), (10**17, 3)]
    df = spark.createDataFrame(rows, "n bigint, d bigint").select(half_up_ratio("n", "d", 2, 30).alias("r"))
    assert [r.r for r in df.collect()] == [
        Decimal("0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("1.67"), Decimal("0.67"), None, None,
        Decimal("1.01"), Decimal("-3.50"), Decimal("33333333333333333.33"),
    ]


def test_expand_series_is_empty_when_reversed(spark):
    df = spark.createDataFrame([(1, 3), (3, 1), (2, 2)], "a int, b int")
    got = sorted(tuple(r) for r in df.select("a", expand_series(F.col("a"), F.col("b")).alias("v")).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 2)]


def test_surrogate_key_numbers_copies_consecutively(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = sorted((r.k, r.n, r.v) for r in surrogate_key(df, ["k"], ["v"], "n").collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (1, 4, "b"), (2, 1, None), (2, 2, "a")]


def test_update_where(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    got = update_where(df, F.col("a") == 2, {"b": F.lit("z")}).collect()
    assert [tuple(r) for r in got] == [(1, "x"), (2, "z")]
