"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sendlens.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _within(est, exact, tol=0.05):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= tol * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_funnel_by_product(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {(r.month, r.product): r for r in jobs.funnel_by_product(spark, tables).collect()}
    est = {(r.month, r.product): r for r in jobs.approx_funnel_by_product(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, e in est.items():
        x = exact[k]
        assert _within(e.sent_est, x.sent) and _within(e.delivered_est, x.delivered)
        assert _within(e.clicked_est, x.clicked)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_campaign_reach(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{tables}/message_log.parquet")
    exact = {
        r.campaign: r
        for r in raw.groupBy(F.col("sendout_name").alias("campaign"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("customer_external_id").alias("recipients"),
            F.count_distinct(F.when(F.col("delivered").isNotNull(), F.col("customer_external_id"))).alias("reached"),
        )
        .collect()
    }
    est = {r.campaign: r for r in jobs.approx_campaign_reach(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, e in est.items():
        assert e.messages == exact[k].messages
        assert _within(e.recipients_est, exact[k].recipients) and _within(e.reached_est, exact[k].reached)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_nudge_quantiles(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    freq = jobs.nudge_frequency(spark, tables).where(F.col("user_id").isNotNull()).collect()
    groups = {}
    for r in freq:
        groups.setdefault((r.month, r.product), []).append(r.nudges)
    got = {(r.month, r.product): r for r in jobs.approx_nudge_quantiles(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].users == n
        slack = 0 if n < 100 else math.floor(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= got[k][col] <= values[hi - 1], (k, col)
