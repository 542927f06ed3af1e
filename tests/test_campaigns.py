"""The visit summary with campaigns: equal to the plain one, and each day's campaign found by a plain search."""

import datetime as dt

import pytest

from casebook.plans import clickstream
from casebook.sources import scan_table
from tests.conftest import normalise, odd_dir, sf_dir


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()])
def test_visits_carry_the_campaign_of_their_day(spark, folder):
    got = clickstream.campaign_visit_summary(spark, folder)
    plain = clickstream.visit_summary(spark, folder)
    assert normalise(got.drop("campaign_id", "campaign_name").collect()) == normalise(plain.collect())
    campaigns = scan_table(spark, folder, "campaign_identifier").collect()
    found = 0
    for row in got.collect():
        day = row.visit_start and row.visit_start.date()
        running = [c for c in campaigns if day and c.start_date and c.end_date and c.start_date <= day <= c.end_date]
        best = max(running, key=lambda c: (c.start_date, -c.campaign_id), default=None)
        assert (row.campaign_id, row.campaign_name) == ((best.campaign_id, best.campaign_name) if best else (None, None))
        found += best is not None
    assert found


def test_overlapping_campaigns(spark):
    d = dt.date
    # Made-up campaigns: the later start wins, then the smaller id; one ends before it starts.
    rows = [
        (1, "a", d(2023, 1, 1), d(2023, 1, 4)), (2, "b", d(2023, 1, 3), d(2023, 1, 3)),
        (3, "c", d(2023, 1, 3), d(2023, 1, 3)), (4, "d", d(2023, 1, 9), d(2023, 1, 8)),
    ]
    campaigns = spark.createDataFrame(rows, "campaign_id bigint, campaign_name string, start_date date, end_date date")
    got = {r.day.day: r.campaign_name for r in clickstream.campaign_days(campaigns).collect()}
    assert got == {1: "a", 2: "a", 3: "b", 4: "a"}


def test_every_promoted_product_has_a_row(spark):
    want = []
    for c in scan_table(spark, sf_dir("0.01"), "campaign_identifier").collect():
        low, _, high = c.products.partition("-")
        want += [(c.campaign_id, p) for p in range(int(low), int(high or low) + 1)]
    assert sorted(map(tuple, clickstream.campaign_products(spark, sf_dir("0.01")).collect())) == sorted(want)
