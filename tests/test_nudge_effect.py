"""Messaged users against equally active ones: by hand, and by a plain count over the given tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from sendlens.operators import outcomes
from sendlens.plans import jobs
from sendlens.plans.outcomes import nudge_effect

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def test_levels_are_compared_apart(spark):
    days = [("a", JAN, "A", 2), ("b", JAN, "A", 2), ("c", JAN, "A", 2), ("d", JAN, "A", 9), ("e", JAN, "A", 1), ("f", JAN, "A", 1),
            ("a", FEB, "A", 6), ("b", FEB, "A", 1), ("c", FEB, "A", 2), ("d", FEB, "A", 9), (None, JAN, "A", 2), ("g", JAN, "Unknown", 2)]
    sent = [("a", FEB, "A"), ("d", FEB, "A"), ("e", FEB, "A"), ("z", FEB, "A"), (None, FEB, "A"), ("g", FEB, "Unknown")]
    found = outcomes.nudge_effect(
        spark.createDataFrame(sent, "user_id string, month date, product string"),
        spark.createDataFrame(days, "user_id string, month date, product string, days long"),
    ).collect()
    # Level 2: a against b and c; level 1: e against f; d has nobody to be compared with.
    assert [tuple(r) for r in found] == [("A", FEB, 2, 3, 3.0, 0.75, 4.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effect_matches_a_plain_count(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    days = {(r.user_id, r.product, r.month): r.days for r in jobs.active_days(spark, tables).collect() if None not in (r.user_id, r.product, r.month) and r.product != "Unknown"}
    sent = {(r.user_id, r.product, r.month) for r in jobs.nudged_users(spark, tables).collect()}
    levels = defaultdict(lambda: ([], []))
    for (user, product, month), level in days.items():
        after = (month + dt.timedelta(days=31)).replace(day=1)
        levels[product, after, level][(user, product, after) not in sent].append(days.get((user, product, after), 0))
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for (product, month, _), (got, others) in levels.items():
        if got and others:
            row = expected[product, month]
            row[:] = [row[0] + len(got), row[1] + len(others), row[2] + sum(got), row[3] + len(got) * sum(others) / len(others)]
    found = {(r.product, r.month): r for r in nudge_effect(spark, tables).collect()}
    assert found.keys() == expected.keys() and found
    for key, (messaged, unmessaged, total, others) in expected.items():
        r = found[key]
        assert (r.messaged, r.unmessaged) == (messaged, unmessaged)
        assert (r.days_messaged, r.days_expected) == pytest.approx((total / messaged, others / messaged))
        assert r.effect_ratio == (pytest.approx(total / others) if others else None)
