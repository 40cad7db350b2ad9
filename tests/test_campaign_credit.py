"""Credited days and shared audiences, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from sendlens.operators import outcomes

FACTS = "product string, campaign string, user_id string, delivered boolean, dispatched_at timestamp_ntz"


def _at(day: int, hour: int = 9, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


def test_a_day_counts_for_the_last_contact_before_it(spark):
    facts = [
        ("A", "old", "u", True, _at(1)), ("A", "new", "u", True, _at(4)), ("A", "new", "u", True, _at(4)),
        ("A", "tie", "u", True, _at(4)), ("A", None, "u", True, _at(4)), ("A", "unread", "u", False, _at(5)),
        ("A", None, "v", True, _at(30)), ("B", "new", "u", True, _at(5)), ("Unknown", "new", "u", True, _at(5)),
        ("A", "old", None, True, _at(5)), ("A", "old", "w", True, None),
    ]
    # u: day 1 has no earlier contact, day 4 counts for 'old', 5 and 11 for 'new', 12 is too late.
    used = [("u", "A", dt.date(2025, 3, d)) for d in (1, 4, 5, 5, 11, 12)]
    used += [("v", "A", dt.date(2025, 4, 2)), ("v", "B", dt.date(2025, 4, 2)), (None, "A", dt.date(2025, 3, 5)), ("u", "A", None)]
    activity = spark.createDataFrame(used, "user_id string, product string, activity_date date")
    found = outcomes.active_day_credit(spark.createDataFrame(facts, FACTS), activity).collect()
    assert {tuple(r)[:5] for r in found} == {
        ("A", "old", 1, 1, 1), ("A", "new", 2, 2, 1), ("A", "tie", 1, 0, 0), ("A", None, 2, 1, 1), ("B", "new", 1, 0, 0)
    }
    assert {r.campaign: r.cost_per_day for r in found if r.product == "A"} == {"old": 0.010328, "new": 0.010328, "tie": None, None: 0.020656}


def test_campaigns_share_people_within_a_month(spark):
    sent = [(c, u, True, _at(5)) for c, people in {"a": "uvw", "b": "uvx", "B": "u", "alone": "z"}.items() for u in people]
    sent += [("a", "x", False, _at(5)), ("b", "w", True, _at(5, month=4)), (None, "u", True, _at(5)), ("b", None, True, _at(5)), ("b", "w", True, None)]
    staged = spark.createDataFrame(sent + sent[:3], "campaign string, user_id string, delivered boolean, dispatched_at timestamp_ntz")
    march = dt.date(2025, 3, 1)
    assert {tuple(r) for r in outcomes.campaign_overlap(staged).collect()} == {
        (march, "a", "b", 3, 3, 2, 66.7), (march, "B", "a", 1, 3, 1, 100.0), (march, "B", "b", 1, 3, 1, 100.0)
    }
    assert outcomes.campaign_overlap(staged.limit(0)).count() == 0
