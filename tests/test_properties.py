"""Laws the jobs must satisfy on the sample tables and on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.plans import delivery, ledger
from casebook.sources import scan_table
from tests.conftest import normalise, sf_dir, write_table


def test_cleaning_deliveries_twice_changes_nothing(spark):
    raw = scan_table(spark, sf_dir(), "runner_orders")
    once = delivery.clean_trip_rows(raw)
    renamed = once.select(
        "order_id", "runner_id", "pickup_time",
        F.col("distance_km").alias("distance"), F.col("duration_min").alias("duration"), "cancellation",
    )
    twice = delivery.clean_trip_rows(renamed)
    assert normalise(once.collect()) == normalise(twice.collect())


def test_last_running_balance_is_the_signed_total(spark):
    rb = ledger.running_balance(spark, sf_dir())
    last = rb.groupBy("customer_id").agg(F.max_by("balance", "txn_date").alias("last"))
    total = ledger.counted_transactions(scan_table(spark, sf_dir(), "customer_transactions")).groupBy(
        "customer_id"
    ).agg(F.sum("signed").alias("total"))
    assert last.join(total, "customer_id").filter(F.col("last") != F.col("total")).count() == 0


def test_daily_balance_has_one_row_per_customer_day(spark, tmp_path):
    spark.conf.set("casebook.output.dir", str(tmp_path))
    try:
        daily = ledger.daily_balance(spark, sf_dir())
        spans = daily.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("day").alias("d"),
            (F.datediff(F.max("day"), F.min("day")) + 1).alias("span"), F.max("day").alias("last"),
        )
        assert spans.filter((F.col("n") != F.col("d")) | (F.col("n") != F.col("span"))).count() == 0
        assert spans.filter(F.col("last") != F.lit(dt.date(2022, 4, 30))).count() == 0
    finally:
        spark.conf.unset("casebook.output.dir")


def test_compound_interest_closed_form_equals_day_by_day_sum(spark, tmp_path):
    spark.conf.set("casebook.output.dir", str(tmp_path))
    try:
        daily = ledger.daily_balance(spark, sf_dir()).filter(F.col("balance") > 0)
        first = F.min("day").over(Window.partitionBy("customer_id"))
        q = 1 + 0.06 / 365
        brute = (
            daily.withColumn("n", F.datediff("day", first))
            .groupBy(F.trunc("day", "month").alias("month_start"))
            .agg(F.sum(F.col("balance") * (F.pow(F.lit(q), F.col("n")) - 1)).alias("interest"))
        )
        closed = ledger.compound_interest(spark, sf_dir())
        got = {r.month_start: r.interest for r in closed.collect()}
        want = {r.month_start: r.interest for r in brute.collect()}
        assert got.keys() == want.keys()
        for k in got:
            assert got[k] == pytest.approx(want[k], rel=1e-9)
    finally:
        spark.conf.unset("casebook.output.dir")


# Made-up delivery rows: repeated items, three kinds of missing text, a unit with no space, a cancelled order,
# a repeated dispatch row and an order that was never dispatched.
ITEMS = [
    (1, 101, 1, "", "", dt.datetime(2024, 1, 1, 18, 5, 2)),
    (2, 101, 1, "", "", dt.datetime(2024, 1, 1, 19, 0, 0)),
    (3, 102, 2, "null", "1, 5", dt.datetime(2024, 1, 2, 13, 0, 0)),
    (3, 102, 2, "null", "1, 5", dt.datetime(2024, 1, 2, 13, 0, 0)),
    (3, 102, 1, "4", None, dt.datetime(2024, 1, 2, 13, 0, 0)),
    (4, 103, 1, None, "NULL", dt.datetime(2024, 1, 3, 20, 0, 0)),
    (5, 104, 2, "2,6", "x, 1", dt.datetime(2024, 1, 4, 21, 0, 0)),
]
TRIPS = [
    (1, 1, "2024-01-01 18:15:37", "20km", "32 minutes", ""),
    (2, 1, "2024-01-01 19:10:54", "20 km", "27minutes", None),
    (3, 2, "2024-01-02 13:26:00", "13.4KM", "20 mins", "null"),
    (3, 2, "2024-01-02 13:26:00", "13.4KM", "20 mins", "null"),
    (4, 2, "null", "null", "null", "Cancelled by customer: the note goes on"),
]


@pytest.fixture()
def deliveries(spark, tmp_path):
    folder = str(tmp_path / "d")
    write_table(spark, folder, "pizza_orders", ITEMS)
    write_table(spark, folder, "runner_orders", TRIPS)
    return folder


def test_hand_worked_delivery_answers(spark, deliveries):
    assert delivery.order_volume(spark, deliveries).collect()[0].asDict() == {"items": 7, "orders": 5}
    assert delivery.delivered_revenue(spark, deliveries).collect()[0].revenue == 12 + 12 + 10 + 10 + 12
    per_runner = {r.runner_id: r.delivered for r in delivery.deliveries_per_courier(spark, deliveries).collect()}
    assert per_runner == {1: 2, 2: 1}
    largest = delivery.largest_delivery(spark, deliveries).collect()[0]
    assert (largest.order_id, largest.items) == (3, 3)
    delay = {r.runner_id: r.avg_minutes for r in delivery.pickup_delay(spark, deliveries).collect()}
    # Runner 1: 10 and 10 whole minutes; runner 2: three items each 26 minutes.
    assert {k: float(v) for k, v in delay.items()} == {1: 10.0, 2: 26.0}
    success = {r.runner_id: (r.assigned, r.delivered, r.success_pct) for r in delivery.success_rate(spark, deliveries).collect()}
    assert success == {1: (2, 2, 100), 2: (2, 1, 50)}
    speed = {r.order_id: float(r.kmh) for r in delivery.delivery_speed(spark, deliveries).collect()}
    assert speed == {1: 37.5, 2: 44.44, 3: 40.2}
    margin = delivery.net_margin(spark, deliveries).collect()[0]
    assert (float(margin.revenue), float(margin.courier_pay), float(margin.margin)) == (56.0, 16.02, 39.98)
    weekly = {
        (r.runner_id, r.week_start): (r.delivered_orders, float(r.avg_pickup_minutes), float(r.kmh))
        for r in delivery.courier_weekly_performance(spark, deliveries).collect()
    }
    # Runner 1: 40 km in 32 + 27 minutes; runner 2: the repeated dispatch row counts once.
    assert weekly == {(1, dt.date(2024, 1, 1)): (2, 10.0, 40.68), (2, dt.date(2024, 1, 1)): (1, 26.0, 40.2)}


def _overlaps_by_brute_force(rows):
    """Each distinct row against its successor in the stated order, per customer."""

    def order(r):
        return tuple((v is not None, v) for v in (r[3], r[4], r[1], r[2]))

    out = []
    for cid in {r[0] for r in rows}:
        mine = sorted({r for r in rows if r[0] == cid}, key=order)
        for cur, nxt in zip(mine, mine[1:]):
            if nxt[3] is not None and cur[4] is not None and cur[4] > nxt[3]:
                out.append((cid, cur[1], cur[2], cur[3], cur[4], nxt[3]))
    return sorted(out, key=repr)


def test_overlapping_ranges_equals_brute_force(spark, tmp_path):
    d = dt.date
    # Made-up assignments: several starting on one day, exact repeats, open ends, NULL dates and customers.
    rows = [
        (1, 1, 1, d(2022, 1, 1), d(2022, 1, 10)),
        (1, 2, 3, d(2022, 1, 1), d(2022, 1, 5)),
        (1, 2, 3, d(2022, 1, 1), d(2022, 1, 5)),
        (1, 1, 2, d(2022, 1, 1), d(9999, 12, 31)),
        (1, 3, 1, d(2022, 1, 8), d(2022, 1, 20)),
        (1, 3, 2, d(2022, 1, 15), d(2022, 1, 14)),
        (2, 1, 1, None, d(2022, 2, 1)),
        (2, 1, 1, d(2022, 1, 20), None),
        (2, 4, 4, d(2022, 1, 20), d(2022, 3, 1)),
        (2, 5, 5, d(2022, 2, 1), d(9999, 12, 31)),
        (3, 1, 1, d(2022, 4, 1), d(9999, 12, 31)),
        (None, 1, 1, d(2022, 1, 1), d(2022, 2, 1)),
        (None, 2, 2, d(2022, 1, 15), d(2022, 3, 1)),
    ]
    folder = str(tmp_path / "nodes")
    write_table(spark, folder, "customer_nodes", rows)
    got = sorted((tuple(r) for r in ledger.overlapping_ranges(spark, folder).collect()), key=repr)
    assert got == _overlaps_by_brute_force(rows)
    assert got


def test_monthly_kpis_later_first_month_keeps_previous_active_count(spark):
    from casebook.plans import subscriptions

    full = subscriptions.monthly_kpis(spark, sf_dir("0.01"))
    later = subscriptions.monthly_kpis(spark, sf_dir("0.01"), first_month="2021-01")
    want = normalise([tuple(r) for r in full.filter(F.col("month_start") >= F.lit(dt.date(2021, 1, 1))).collect()])
    got = normalise([tuple(r) for r in later.collect()])
    assert got == want and len(got) == 12
    assert got[0][4] is not None


def test_revenue_with_extras_charges_by_scope(spark, tmp_path):
    folder = str(tmp_path / "fees")
    # Made-up rows: the hand-worked items plus a cheese extra on the cancelled order.
    write_table(spark, folder, "pizza_orders", ITEMS + [(4, 103, 2, None, "5", dt.datetime(2024, 1, 3, 20, 0, 0))])
    write_table(spark, folder, "runner_orders", TRIPS)
    write_table(spark, folder, "pizza_toppings", [(1, "Bacon"), (5, " CHEESE "), (6, "Mushrooms")])
    every = delivery.revenue_with_extras(spark, folder).collect()[0]
    delivered_only = delivery.revenue_with_extras(spark, folder, scope="delivered").collect()[0]
    assert tuple(every) == (56, 3, 59)
    assert tuple(delivered_only) == (56, 2, 58)
