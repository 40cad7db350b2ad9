"""Marts and reports of the hand-built dataset equal their hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest

from sendlens.config import Selection
from sendlens.plans import jobs
from tests import golden
from tests.compare import assert_same_rows

J, F2, JUL = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 7, 1)
JAN_FEB = Selection(months=(J, F2), products=None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_monthly_metrics(spark, tables):
    assert_same_rows(
        jobs.monthly_metrics(spark, tables).collect(),
        [(J, 34, 22, 64.7, 0, 500), (F2, 2, 1, 50.0, 0, 500), (JUL, 1, 1, 100.0, 0, 500)],
    )


def test_funnel_by_product(spark, tables):
    assert_same_rows(
        jobs.funnel_by_product(spark, tables).collect(),
        [
            (J, "Alpha", 4, 3, 2, 75.0, 50.0),
            (J, "Beta", 1, 1, 0, 100.0, 0.0),
            (F2, "Alpha", 2, 1, 1, 50.0, 50.0),
            (JUL, "Beta", 1, 1, 0, 100.0, 0.0),
        ],
    )


def test_nudge_vs_activity(spark, tables):
    assert_same_rows(
        jobs.nudge_vs_activity(spark, tables).collect(),
        [
            (J, "Alpha", "0", 2, 1, 0, 1),
            (J, "Alpha", "1-10", 2, 0, 2, 0),
            (J, "Alpha", ">10", 1, 1, 0, 0),
            (J, "Beta", "0", 1, 1, 0, 0),
            (J, "Unknown", "0", 2, 2, 0, 0),
            (F2, "Alpha", "0", 1, 1, 0, 0),
            (F2, "Alpha", "1-10", 1, 1, 0, 0),
            (JUL, "Beta", "0", 1, 1, 0, 0),
        ],
    )


def _cells(**nonzero):
    names = [f"{a}_{f}" for a in ("inactive", "active", "high") for f in ("low", "med", "high")]
    return tuple(nonzero.get(n, 0.0) for n in names)


def test_campaign_perf(spark, tables):
    expected = [
        (J, "Alpha", "welcome", 2, 2, 4, 11.1, 44.4, 44.4) + _cells(inactive_low=11.1, active_med=44.4, high_low=44.4),
        (J, "Alpha", "promo", 3, 1, 10, 50.0, 50.0, 0.0) + _cells(inactive_high=50.0, active_med=50.0),
        (J, "Beta", "welcome", 1, 1, None, 100.0, 0.0, 0.0) + _cells(inactive_low=100.0),
        (J, "Unknown", "promo", 2, 1, 0, 100.0, 0.0, 0.0) + _cells(inactive_low=100.0),
        (F2, "Alpha", "welcome", 1, 1, 2, 0.0, 100.0, 0.0) + _cells(active_low=100.0),
        (F2, "Alpha", None, 1, 0, 0, 100.0, 0.0, 0.0) + _cells(inactive_low=100.0),
        (JUL, "Beta", "promo", 1, 1, 0, 100.0, 0.0, 0.0) + _cells(inactive_low=100.0),
    ]
    assert_same_rows(jobs.campaign_perf(spark, tables).collect(), expected)


def test_monthly_overview(spark, tables):
    rows = jobs.monthly_overview(spark, tables).collect()
    assert [tuple(r) for r in rows] == [
        (J, "Jan 25", 1000000, 10328, 11570, 1200000),
        (F2, "Feb 25", 200000, 2066, 2714, 200000),
        (JUL, "Jul 25", 0, 0, 500, 0),
    ]


def test_funnel_report(spark, tables):
    rows = jobs.funnel_report(spark, tables, JAN_FEB).collect()
    assert [tuple(r) for r in rows] == [
        ("Alpha", 6, 4, 66.7),
        ("Beta", 1, 1, 100.0),
        ("Total", 7, 5, 71.4),
    ]


def test_engagement_report(spark, tables):
    rows = jobs.engagement_report(spark, tables, JAN_FEB).collect()
    assert [tuple(r) for r in rows] == [
        ("Inactive (0 Days)", 3, 0, 1, 4, 50.0),
        ("Active (1-10 Days)", 1, 2, 0, 3, 37.5),
        ("Highly Active (>10 Days)", 1, 0, 0, 1, 12.5),
    ]


def test_engagement_stack(spark, tables):
    rows = jobs.engagement_stack(spark, tables, JAN_FEB).collect()
    assert [tuple(r) for r in rows] == [
        ("Inactive (0 Days)", "low", 3, 0),
        ("Inactive (0 Days)", "med", 0, 3),
        ("Inactive (0 Days)", "high", 1, 3),
        ("Active (1-10 Days)", "low", 1, 0),
        ("Active (1-10 Days)", "med", 2, 1),
        ("Active (1-10 Days)", "high", 0, 3),
        ("Highly Active (>10 Days)", "low", 1, 0),
        ("Highly Active (>10 Days)", "med", 0, 1),
        ("Highly Active (>10 Days)", "high", 0, 1),
    ]


def test_campaign_report(spark, tables):
    rows = [tuple(r) for r in jobs.campaign_report(spark, tables, JAN_FEB).collect()]
    assert rows == [
        ("welcome", 4, 4, 100.0, 0, 37.0, 48.1, 14.8)
        + _cells(inactive_low=37.0, active_low=33.3, active_med=14.8, high_low=14.8),
        ("promo", 3, 1, 33.3, 0, 50.0, 50.0, 0.0) + _cells(inactive_high=50.0, active_med=50.0),
        (None, 1, 0, 0.0, 0, 100.0, 0.0, 0.0) + _cells(inactive_low=100.0),
    ]


def test_campaign_report_text(spark, tables):
    rows = jobs.campaign_report_text(spark, tables, JAN_FEB).collect()
    assert tuple(rows[0])[:8] == ("welcome", "4", "4", "100.0%", "$0", "37.0%", "48.1%", "14.8%")
    assert rows[2]["campaign"] is None and rows[2]["delivery_rate"] == "0.0%"


def test_available_months_and_products(spark, tables):
    assert [tuple(r) for r in jobs.available_months(spark, tables).collect()] == [
        (J, "Jan 2025"),
        (F2, "Feb 2025"),
        (JUL, "Jul 2025"),
    ]
    assert [r.product for r in jobs.available_products(spark, tables).collect()] == ["Alpha", "Beta"]


def test_product_filter_does_not_touch_funnel_or_overview(spark, tables):
    beta = Selection(months=(J, F2), products=("Beta",))
    rows = [tuple(r) for r in jobs.engagement_report(spark, tables, beta).collect()]
    assert [r[1:5] for r in rows] == [(1, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert [r[5] for r in rows] == [100.0, None, None]
    assert jobs.funnel_report(spark, tables, beta).count() == 3


def test_empty_month_selection(spark, tables):
    none = Selection(months=(), products=None)
    assert [tuple(r) for r in jobs.funnel_report(spark, tables, none).collect()] == [("Total", 0, 0, None)]
    assert [tuple(r)[1:] for r in jobs.engagement_report(spark, tables, none).collect()] == [
        (0, 0, 0, 0, None)
    ] * 3
    assert jobs.campaign_report(spark, tables, none).count() == 0


def test_funnel_month_over_month(spark, tables):
    assert_same_rows(
        jobs.funnel_month_over_month(spark, tables).collect(),
        [
            ("Alpha", J, 3, None, None),
            ("Alpha", F2, 1, 3, -2),
            ("Beta", J, 1, None, None),
            ("Beta", JUL, 1, None, None),
        ],
    )


def test_report_texts(spark, tables):
    funnel = [tuple(r) for r in jobs.funnel_report_text(spark, tables, JAN_FEB).collect()]
    assert funnel == [("Alpha", "6", "4", "66.7%"), ("Beta", "1", "1", "100.0%"), ("Total", "7", "5", "71.4%")]
    eng = [tuple(r) for r in jobs.engagement_report_text(spark, tables, JAN_FEB).collect()]
    assert eng[0] == ("Inactive (0 Days)", "3", "0", "1", "4", "50.0%")
    assert eng[2][-1] == "12.5%"


def test_campaign_click_funnel(spark, tables):
    assert_same_rows(
        jobs.campaign_click_funnel(spark, tables).collect(),
        [
            (J, "Alpha", "welcome", 2, 2, 1, 50.0),
            (J, "Alpha", "promo", 3, 1, 1, 33.3),
            (J, "Beta", "welcome", 1, 1, 0, 0.0),
            (J, "Unknown", "promo", 2, 1, 0, 0.0),
            (F2, "Alpha", "welcome", 1, 1, 1, 100.0),
            (F2, "Alpha", None, 1, 0, 0, 0.0),
            (JUL, "Beta", "promo", 1, 1, 0, 0.0),
        ],
    )
