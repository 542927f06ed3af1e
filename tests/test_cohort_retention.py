"""Cohort retention on made-up plan histories, checked against a plain-Python lookup."""

import datetime as dt

from casebook.plans import subscriptions
from tests.conftest import write_table

D = dt.date

# Made-up plan histories: a trial on a month's last day, a same-day change, churn, repeats,
# a customer with no trial row, and changes after the observation date.
ROWS = [
    (1, 0, D(2020, 1, 31)),
    (1, 1, D(2020, 2, 7)),
    (1, 1, D(2020, 2, 7)),
    (1, 4, D(2020, 4, 30)),
    (2, 0, D(2020, 1, 3)),
    (2, 2, D(2020, 1, 10)),
    (2, 3, D(2020, 1, 10)),
    (3, 0, D(2020, 2, 29)),
    (3, 4, D(2020, 3, 7)),
    (4, 1, D(2020, 1, 5)),
    (5, 0, D(2020, 11, 15)),
    (5, 2, D(2020, 11, 22)),
    (5, 4, D(2021, 6, 1)),
]


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def _expected(as_of: dt.date, months=(1, 3, 6, 12)):
    rows = sorted(set(ROWS), key=lambda r: (r[0], r[2], r[1]))
    out: dict[tuple, list[int]] = {}
    for cid in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == cid]
        trials = [r[2] for r in mine if r[1] == 0]
        if not trials:
            continue
        start = min(trials)
        for k in months:
            day = _add_months(start, k)
            plan = [r for r in mine if r[2] <= day][-1][1]
            cell = out.setdefault((start.replace(day=1), k), [0, 0, 0])
            cell[0] += 1
            if day <= as_of:
                cell[1] += 1
                cell[2] += plan in (1, 2, 3)
    return sorted((m, k, *v) for (m, k), v in out.items())


def test_cohort_retention_equals_lookup(spark, tmp_path):
    folder = str(tmp_path / "subs")
    write_table(spark, folder, "subscriptions", ROWS)
    df = subscriptions.cohort_retention(spark, folder, as_of="2021-06-30")
    got = sorted((r.cohort_month, r.months_after, r.customers, r.observed, r.retained) for r in df.collect())
    assert got == _expected(D(2021, 6, 30))
    # Customer 5's twelve-month check falls after the observation date.
    assert (D(2020, 11, 1), 12, 1, 0, 0) in got
