"""Questions on what messages led to, against results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens.operators import outcomes
from tests.compare import assert_same_rows

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def _facts(spark, rows):
    """(product, campaign, user, receipt, clicks, sent at, exported on)"""
    schema = "product string, campaign string, user_id string, delivered boolean, clicks long, at string, exported string"
    df = spark.createDataFrame(rows, schema)
    at = F.col("at").cast("timestamp_ntz")
    return df.select("*", at.alias("dispatched_at"), F.col("exported").cast("date").alias("dispatch_date"), F.trunc(at, "month").alias("month"))


def _activity(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, product string, day string")
    day = F.col("day").cast("date")
    return df.select("user_id", "product", day.alias("activity_date"), F.trunc(day, "month").alias("month"))


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        ("A", "c", "u1", True, 0, "2025-01-10 08:00", "2025-01-31"),
        ("A", "c", "u1", True, 2, "2025-01-10 09:00", "2025-02-01"),
        ("A", "c", "u2", False, None, "2025-01-31 23:59", "2025-02-02"),
        ("A", None, "u2", True, 0, "2025-02-20 08:00", "2025-02-20"),
        ("A", "c", None, True, 1, "2025-01-05 08:00", "2025-01-05"),
        ("B", "c", None, True, 1, "2025-01-05 08:00", "2025-01-05"),
        ("Unknown", "c", "u1", True, 1, "2025-01-05 08:00", "2025-01-05"),
        ("A", "c", "u3", True, 1, None, "2025-01-05"),
    ]
    return _facts(spark, rows)


def test_late_exports_change_the_funnel(facts):
    expected = [(JAN, "A", 1, 1, 0, 2, 1, 1), (FEB, "A", 1, 1, 0, 1, 1, 0), (JAN, "B", 0, 0, 0, 0, 0, 0)]
    assert_same_rows(outcomes.funnel_restatements(facts).collect(), expected)


def test_cap_keeps_the_earliest_and_then_the_received(spark):
    rows = [("A", "c", "u1", i < 60, i % 2, "2025-01-10 08:00", "2025-01-10") for i in range(100)]
    rows += [("A", "c", "u1", False, None, "2025-01-09 08:00", "2025-01-10")] * 4
    rows += [("A", "c", None, True, 5, "2025-01-09 08:00", "2025-01-10")] * 12 + [("B", "c", "u1", True, 5, None, "2025-01-10")] * 12
    # Kept: the four early ones and six received ones with a click.
    expected = [(JAN, "A", 116, 94, 54, 44, 1), (None, "B", 12, 0, 0, 0, 0)]
    found = outcomes.message_cap_effect(_facts(spark, rows).repartition(7)).collect()
    assert_same_rows([r for r in found if r.month], expected[:1])
    assert [tuple(r)[:2] + tuple(r)[3:6] for r in found if not r.month] == [(None, "B", 0, 0, 0)]


def test_retention_fills_every_month(spark, facts):
    used = [("u1", "A", "2025-01-02"), ("u1", "A", "2025-03-02"), ("u1", "A", "2025-03-03"), ("u2", "A", "2024-12-31"), ("u1", "a", "2025-02-01")]
    found = outcomes.recipient_retention(facts, _activity(spark, used), MAR).collect()
    assert_same_rows(found, [("A", JAN, JAN, 0, 2, 1, 50.0), ("A", JAN, FEB, 1, 2, 0, 0.0), ("A", JAN, MAR, 2, 2, 1, 50.0)])
    assert outcomes.recipient_retention(facts.limit(0), _activity(spark, used), None).count() == 0


def test_activity_a_week_around_messages(spark, facts):
    used = [("u1", "A", "2025-01-17"), ("u1", "A", "2025-01-10"), ("u1", "A", "2025-01-02"), ("u2", "A", "2025-02-13"), ("u2", "A", "2025-02-28")]
    found = outcomes.activity_after_messages(facts, _activity(spark, used + used)).collect()
    assert_same_rows(found, [("A", "c", 1, 0, 1, 1, 100.0), ("A", None, 1, 1, 0, 0, None)])


def test_activity_rows_are_repaired_or_set_apart(spark):
    mapping = spark.createDataFrame([("b1", "Pop"), ("b2", "Pop "), ("b3", "Pop"), ("b4", None)], "business_id string, product string")
    used = [
        (" 123 ", "pOP", "2025-01-01"),
        ("+123", "Pop ", "2025-01-01"),
        ("+123", "Pop ", "2025-01-01"),
        ("123\n", "pop", "2025-01-01"),
        (None, None, None),
        ("12", "Pip", None),
        ("12", "pop", None),
    ]
    repaired = outcomes.repair_activity(_activity(spark, used), mapping)
    day = dt.date(2025, 1, 1)
    expected = [("+123", "Pop", day, None), ("+123", "Pop ", day, None), ("+123", "Pop ", day, None), ("123\n", "pop", day, "user")]
    expected += [(None, None, None, "user"), ("12", "Pip", None, "product"), ("12", "pop", None, "date")]
    assert_same_rows(repaired.collect(), expected)
    usable = repaired.where("reason is null")
    assert_same_rows(outcomes.repair_activity(usable.drop("reason"), mapping).collect(), usable.collect())
