"""Reports beyond the dashboard: merged campaign names and the product split of monthly volume."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from sendlens.config import Selection
from sendlens.operators import marts, reports
from sendlens.plans import jobs
from tests import golden
from tests.compare import assert_same_rows


def test_product_costs_add_up_to_the_month(spark, data_root):
    tables = f"{data_root}/odd"
    per_month = defaultdict(lambda: [0, 0])
    for r in jobs.product_monthly_costs(spark, tables).collect():
        per_month[r.month][0] += r.sent
        per_month[r.month][1] += r.delivered
    monthly = {r.month: [r.sent, r.delivered] for r in jobs.monthly_metrics(spark, tables).collect()}
    assert dict(per_month) == monthly


def test_merged_names_equal_the_report_when_names_are_clean(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path))
    sel = Selection(months=None, products=None)
    assert_same_rows(
        jobs.campaign_report_by_name(spark, tables, sel).collect(),
        jobs.campaign_report(spark, tables, sel).collect(),
    )


def test_merged_names_count_a_user_once(spark, tmp_path):
    # Made-up messages: one user gets one campaign under three spellings.
    msgs = [
        (1, "u1", "b1", "Spring_Quiz", "2025-03-01 10:00:00", "ok", "0", "0"),
        (1, "u1", "b1", " spring_quiz", "2025-03-02 10:00:00", "ok", "0", "0"),
        (1, "u1", "b1", "spring_quiz ", "2025-03-03 10:00:00", None, "0", "1"),
    ]
    tables = golden.write_tables(spark, str(tmp_path), messages=msgs)
    sel = Selection(months=None, products=None)
    rows = jobs.campaign_report_by_name(spark, tables, sel).collect()
    assert [(r.campaign, r.sent, r.delivered) for r in rows] == [("spring_quiz", 1, 1)]
    assert jobs.campaign_report(spark, tables, sel).agg(F.sum("sent")).first()[0] == 3


def test_reconciliation_shows_conflicting_totals_side_by_side(spark):
    # Made-up figures: account b2 has two products, b3 none; March is reported twice, once repeated.
    month = date(2025, 3, 1)
    sent = datetime(2025, 3, 9, 8)
    staged = spark.createDataFrame(
        [("b1", sent, True), ("b2", sent, True), ("b2", sent, False), ("b3", sent, False), (None, None, True)],
        "business_id string, dispatched_at timestamp_ntz, delivered boolean",
    )
    mapping = spark.createDataFrame([("b1", "P"), ("b2", "P"), ("b2", "Q")], "business_id string, product string")
    overrides = spark.createDataFrame([(month, 10), (date(2025, 12, 1), 7)], "month date, delivered long")
    totals = spark.createDataFrame([(month, 50), (month, 60), (month, 60), (month, None)], "month date, total_sent long")

    counts = marts.monthly_counts(staged, mapping)
    expected = [
        (None, 1, 1, 1, None, None, None),
        (month, 6, 3, 4, 10, None, 7),
        (month, 6, 3, 4, 10, 50, 7),
        (month, 6, 3, 4, 10, 60, 7),
        (date(2025, 12, 1), 0, 0, 0, 7, None, 7),
    ]
    assert_same_rows(reports.delivery_reconciliation(counts, overrides, totals).collect(), expected)
    assert reports.delivery_reconciliation(counts, overrides, None).count() == 3


def test_reconciliation_reads_the_log_once(spark, data_root):
    plan = jobs.delivery_reconciliation(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dispatched_at") and plan.count("Relation [customer_external_id") == 1
