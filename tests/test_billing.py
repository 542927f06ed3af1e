"""Billing tables on hand-worked plan histories (made-up customers)."""

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import billing
from tests.conftest import write_table

D = dt.date
HISTORY = [
    # Month-end start: drifts as written, stays anchored under the rules; basic to pro inside a paid month;
    # pro monthly to annual deferred to the next pro due date.
    (1, 0, D(2020, 1, 24)), (1, 1, D(2020, 1, 31)), (1, 2, D(2020, 4, 15)), (1, 3, D(2020, 7, 20)),
    # A later change past the horizon.
    (2, 0, D(2020, 11, 20)), (2, 2, D(2020, 11, 27)), (2, 4, D(2021, 1, 10)),
    # Upgrade on a basic due date; the row is repeated.
    (3, 0, D(2020, 3, 1)), (3, 1, D(2020, 3, 8)), (3, 3, D(2020, 4, 8)), (3, 3, D(2020, 4, 8)),
    # Downgrade, then churn.
    (5, 0, D(2020, 1, 1)), (5, 2, D(2020, 1, 31)), (5, 1, D(2020, 5, 10)), (5, 4, D(2020, 8, 1)),
]


@pytest.fixture()
def folder(spark, tmp_path):
    d = str(tmp_path / "tables")
    write_table(spark, d, "subscriptions", HISTORY)
    spark.conf.set("casebook.output.dir", str(tmp_path / "out"))
    yield d
    spark.conf.unset("casebook.output.dir")


def _table(df):
    return [(r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order) for r in df.orderBy("customer_id", "payment_order").collect()]


def test_payment_schedule_as_written(spark, folder):
    rows = _table(billing.payment_schedule(spark, folder))
    c1 = [(p, d, a) for c, p, d, a, _ in rows if c == 1]
    assert [d for p, d, a in c1 if p == 1] == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 29)]
    assert c1[3] == (2, D(2020, 4, 15), Decimal("10.00"))
    assert c1[-1] == (3, D(2020, 7, 20), Decimal("179.10"))
    c3 = [(p, d, a) for c, p, d, a, _ in rows if c == 3]
    assert c3 == [(1, D(2020, 3, 8), Decimal("9.90")), (1, D(2020, 4, 8), Decimal("9.90")), (3, D(2020, 4, 8), Decimal("189.10"))]
    c5 = [(p, d, a) for c, p, d, a, _ in rows if c == 5]
    assert c5[4] == (1, D(2020, 5, 10), Decimal("-10.00")) and len(c5) == 7
    assert [o for c, *_, o in rows if c == 2] == [1, 2]


def test_payment_schedule_by_rules(spark, folder):
    rows = _table(billing.payment_schedule_by_rules(spark, folder))
    c1 = [(p, d, a) for c, p, d, a, _ in rows if c == 1]
    assert [d for p, d, a in c1 if p == 1] == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)]
    assert c1[3] == (2, D(2020, 4, 15), Decimal("10.00"))
    assert c1[-2:] == [(2, D(2020, 7, 15), Decimal("19.90")), (3, D(2020, 8, 15), Decimal("199.00"))]
    c3 = [(p, d, a) for c, p, d, a, _ in rows if c == 3]
    assert c3 == [(1, D(2020, 3, 8), Decimal("9.90")), (3, D(2020, 4, 8), Decimal("199.00"))]
    c5 = [(p, d) for c, p, d, a, _ in rows if c == 5]
    assert c5 == [(2, D(2020, 1, 31)), (2, D(2020, 2, 29)), (2, D(2020, 3, 31)), (2, D(2020, 4, 30)),
                  (1, D(2020, 5, 10)), (1, D(2020, 6, 10)), (1, D(2020, 7, 10))]
    assert all(d.year == 2020 for _, _, d, _, _ in rows)


def test_upgrade_price_depends_on_the_basic_due_date(spark, tmp_path):
    d = str(tmp_path / "tables")
    # Made-up customers who start basic on 31 January and upgrade in late March, when basic is due on the 31st.
    rows = [r for day in (28, 29, 30, 31) for r in ((day, 1, D(2020, 1, 31)), (day, 2, D(2020, 3, day)))]
    write_table(spark, d, "subscriptions", rows)
    got = {c: a for c, p, when, a, _ in _table(billing.payment_schedule_by_rules(spark, d)) if p == 2 and when.month == 3}
    assert got == {28: Decimal("10.00"), 29: Decimal("10.00"), 30: Decimal("10.00"), 31: Decimal("19.90")}
