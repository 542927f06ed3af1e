"""People behind accounts, baskets, campaigns and ordered funnels on made-up visits."""

import datetime as dt
import random

import pytest

from casebook.plans import delivery, people, shopping
from casebook.sources.scratch import Scratch
from tests.conftest import write_table

T0 = dt.datetime(2023, 1, 2, 9)
PAGES = [(1, "Home Page", None, None), (3, "Basil", "Herbs", 1), (4, "Mint", "Herbs", 2), (5, "Tulip", "Bulbs", 3), (12, "Checkout", None, None)]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.conf.set("casebook.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "tables")
    spark.conf.unset("casebook.output.dir")


def test_a_long_chain_of_accounts_is_one_person(spark, folder, monkeypatch):
    names = list(range(1, 1001))
    random.Random(5).shuffle(names)
    rows = [(a, f"c{i + j}", T0) for i, a in enumerate(names) for j in (0, 1)]  # each shares a cookie with the next
    rows += [(2000, "own", T0), (2000, "own", T0), (2001, "OWN", T0)]
    # Many accounts on one cookie.
    rows += [(u, "kiosk", T0) for u in range(3000, 3400)] + [(3399, "c-last", T0)]
    write_table(spark, folder, "site_users", rows)
    writes = []
    keep = Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df: writes.append(1) or keep(self, df))
    got = {r.user_id: (r.person_id, r.accounts, r.cookies) for r in people.resolve_people(spark, folder).collect()}
    assert len(got) == 1000 + 2 + 400
    assert {got[a] for a in names} == {(1, 1000, 1001)}
    assert got[2000] == (2000, 1, 1) and got[2001] == (2001, 1, 1)
    assert {got[u] for u in range(3000, 3400)} == {(3000, 400, 2)}
    assert len(writes) < 50  # far fewer steps than the chain is long


def _events(spark, folder, visits):
    """``visits``: per visit, (page, event type, sequence number) of its events; each visit starts a day later."""
    rows = [(v, f"c{v}", page, kind, n, T0 + dt.timedelta(days=day)) for day, (v, events) in enumerate(visits.items()) for page, kind, n in events]
    random.Random(1).shuffle(rows)
    write_table(spark, folder, "page_events", rows + rows[:3])
    write_table(spark, folder, "page_hierarchy", PAGES)


def test_funnel_counts_events_in_order_only(spark, folder):
    _events(spark, folder, {
        "right": [(3, 1, 1), (3, 2, 2), (12, 3, 3)],
        "add before view": [(3, 2, 1), (3, 1, 2), (12, 3, 3)],
        "purchase before add": [(3, 1, 1), (12, 3, 2), (3, 2, 3)],
        "same number": [(3, 1, 1), (3, 2, 1), (12, 3, 2)],
        "second add in time": [(3, 2, 1), (3, 1, 2), (3, 2, 3), (None, 3, 4), (3, 2, 5)],
        "view after all": [(3, 2, 1), (12, 3, 2), (3, 1, 3), (4, 1, 4)],
    })
    got = {r.product_id: (r.viewed, r.carted, r.purchased) for r in shopping.ordered_product_funnel(spark, folder).collect()}
    assert got == {1: (6, 3, 2), 2: (1, 0, 0), 3: (0, 0, 0)}


def test_baskets_need_a_purchase(spark, folder):
    _events(spark, folder, {
        "ab": [(3, 2, 1), (4, 2, 2), (4, 2, 3), (12, 3, 4)], "a": [(3, 2, 1), (12, 3, 2)],
        "left": [(3, 2, 1), (5, 2, 2)], "viewed": [(3, 1, 1), (12, 3, 2)], "b": [(12, 3, 1), (4, 2, 2)],
    })
    got = sorted(map(tuple, shopping.basket_associations(spark, folder).collect()))
    assert got == [(1, 2, 1, pytest.approx(1 / 3), 0.5, pytest.approx(0.75)), (2, 1, 1, pytest.approx(1 / 3), 0.5, pytest.approx(0.75))]


def test_visits_count_for_every_campaign_that_runs(spark, folder):
    _events(spark, folder, {
        "v1": [(3, 1, 1), (3, 5, 2), (3, 2, 3), (4, 2, 4), (12, 3, 5)], "v2": [(3, 4, 1), (5, 1, 2)], "v3": [(4, 1, 1), (4, 2, 2)],
    })
    d = dt.date
    write_table(spark, folder, "campaign_identifier", [
        (1, "1-2", "herbs", d(2023, 1, 1), d(2023, 1, 3)), (2, "3", "bulbs", d(2023, 1, 3), d(2023, 1, 4)), (3, "1", "later", d(2024, 1, 1), d(2024, 1, 1)),
    ])
    got = {(r.campaign_id, r.exposure): tuple(r)[3:5] + tuple(r)[6:] for r in shopping.campaign_uplift(spark, folder).collect()}
    assert len(got) == 9
    assert got[1, "click"] == (1, 1, 1, 2, 2) and got[1, "impression"] == (1, 0, 0, 0, 0) and got[1, "none"] == (0, 0, 0, 0, 0)
    assert got[2, "impression"] == (1, 0, 1, 0, 0) and got[2, "none"] == (1, 0, 0, 0, 0)
    assert all(got[3, e] == (0, 0, 0, 0, 0) for e in shopping.EXPOSURES)


def test_a_courier_with_overlapping_trips_counts_once(spark, folder):
    # Made-up trips: the first courier has two at once; the second starts when the first one's last trip ends.
    trips = [
        (1, 7, "2024-01-01 10:10:00", "5km", "20 minutes", None), (2, 7, "2024-01-01 10:20:00", "5km", "100mins", "null"),
        (3, 8, "2024-01-01 12:00:00", "5km", "5", ""), (4, 9, "2024-01-01 10:15:00", "5km", "1 minute", None),
        (5, 9, "2024-01-01 10:15:00", "5km", "0", None), (6, 9, "2024-01-01 10:15:00", "5km", "9", "Cancelled by customer"),
    ]
    write_table(spark, folder, "runner_orders", trips + trips[:2])
    got = {r.hour_start.hour: (r.couriers, r.peak_couriers) for r in delivery.couriers_needed(spark, folder).collect()}
    assert got == {10: (2, 2), 11: (1, 1), 12: (1, 1)}
