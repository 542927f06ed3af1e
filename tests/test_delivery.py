"""Courier pickup delay on hand-worked orders."""

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import delivery
from tests.conftest import write_table

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.mark.parametrize(("grain", "mean"), [("item", Decimal("16.67")), ("order", Decimal("15.00"))])
def test_courier_without_pickup_time_has_no_mean(spark, tmp_path, grain, mean):
    # Made-up orders: order 1 has two items and waits 20 minutes, order 2 has one and waits 10.
    write_table(spark, str(tmp_path), "pizza_orders", [(1, 1, 1, None, None, T0)] * 2 + [(o, 1, 1, None, None, T0) for o in (2, 3, 4)])
    dispatched = [
        (1, 1, "2024-01-01 12:20:00", "1km", "5", None),
        (2, 1, "2024-01-01 12:10:59", "1km", "5", "null"),
        (3, 2, None, "1km", "5", None),
        (4, 3, None, None, None, "Cancelled by kitchen"),
    ]
    write_table(spark, str(tmp_path), "runner_orders", dispatched)
    got = {r.runner_id: r.avg_minutes for r in delivery.pickup_delay(spark, str(tmp_path), grain).collect()}
    assert got == {1: mean, 2: None}
