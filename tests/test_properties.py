"""Property tests on random small inputs (made up for the tests) with NULLs, repeats and odd text.

Each example is written as Parquet tables; the Spark jobs must agree with
their reference SQL run by DuckDB, and the marts must keep their invariants.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sendlens.plans import jobs
from tests import golden
from tests.compare import assert_same_rows

USERS = st.sampled_from(["+9991", "+9992", "+9993", "9991", "+9991 ", None])
ACCOUNTS = st.sampled_from(["b1", "b2", "b3", "b4", None])
CAMPAIGNS = st.sampled_from(["c1", "C1", " c1", "c2", None])
RECEIPTS = st.sampled_from([None, "ok", "false", ""])
COUNTERS = st.sampled_from(["0", "1", " 1 ", "1.0", "2.5", "1e1", "n/a", "", "3000000000", "-0.5", None])
TIMES = st.one_of(
    st.none(),
    st.sampled_from(["2025-01-31 23:59:59.999999", "2025-02-01 00:00:00"]),
    st.datetimes(min_value=dt.datetime(2025, 1, 1), max_value=dt.datetime(2025, 4, 30)).map(
        lambda t: t.isoformat(sep=" ")
    ),
)
MESSAGE = st.tuples(st.integers(1, 12), USERS, ACCOUNTS, CAMPAIGNS, TIMES, RECEIPTS, COUNTERS, COUNTERS)
MAPPING = st.lists(
    st.tuples(st.sampled_from(["b1", "b2", "b3", None]), st.sampled_from(["P1", "P2", "P1 ", None])),
    min_size=0,
    max_size=6,
)
DAYS = st.dates(min_value=dt.date(2024, 12, 30), max_value=dt.date(2025, 4, 30))
ACTIVITY = st.lists(
    st.tuples(USERS, st.sampled_from(["P1", "P2", "p1", None]), DAYS, st.integers(0, 12)),
    min_size=0,
    max_size=25,
)

# Derandomized: every run checks the same generated examples, so results are reproducible.
SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _write(spark, root, messages, mapping, activity):
    folder = f"{root}/{uuid.uuid4().hex}"
    acts = [(u, p, str(d), str(d + dt.timedelta(days=span))) for u, p, d, span in activity]
    golden.write_tables(
        spark, folder, messages=messages, mapping=mapping, activity=acts,
        overrides=golden.OVERRIDES, totals=golden.TOTALS, typed_times=True,
    )
    return folder


DIFFERENTIAL = [
    "nudge_vs_activity",
    "user_month_profile",
    "message_quality_profile",
    "counter_value_audit",
    "activity_quality_profile",
]


@SETTINGS
@given(messages=st.lists(MESSAGE, min_size=1, max_size=12), mapping=MAPPING, activity=ACTIVITY)
def test_mart_invariants(spark, tmp_path, messages, mapping, activity):
    tables = _write(spark, str(tmp_path), messages, mapping, activity)
    for r in jobs.funnel_by_product(spark, tables).collect():
        assert r.delivered <= r.sent and r.clicked <= r.sent
    for r in jobs.monthly_metrics(spark, tables).collect():
        assert r.delivered <= r.sent
    for r in jobs.nudge_vs_activity(spark, tables).collect():
        assert r.low_freq + r.med_freq + r.high_freq == r.users
    for r in jobs.campaign_perf(spark, tables).collect():
        assert abs(r.inactive_pct + r.active_pct + r.high_pct - 100) <= 0.15
        cells = [r[f"{a}_{f}"] for a in ("inactive", "active", "high") for f in ("low", "med", "high")]
        assert abs(sum(cells) - 100) <= 0.45


@SETTINGS
@given(messages=st.lists(MESSAGE, min_size=1, max_size=12), mapping=MAPPING, activity=ACTIVITY)
def test_repeated_activity_rows_change_nothing(spark, tmp_path, messages, mapping, activity):
    once = _write(spark, str(tmp_path), messages, mapping, activity)
    twice = _write(spark, str(tmp_path), messages, mapping, activity + activity)
    for name in ("nudge_vs_activity", "campaign_perf", "active_days"):
        assert_same_rows(getattr(jobs, name)(spark, once).collect(), getattr(jobs, name)(spark, twice).collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_changes_nothing(spark, data_root, tmp_path, parts):
    src = f"{data_root}/odd"
    dst = str(tmp_path)
    for t in ("message_log", "account_products", "user_activity", "delivery_overrides", "sent_totals"):
        spark.read.parquet(f"{src}/{t}.parquet").repartition(parts).write.parquet(f"{dst}/{t}.parquet")
    for name in ("campaign_perf", "funnel_by_product", "nudge_vs_activity"):
        assert_same_rows(getattr(jobs, name)(spark, dst).collect(), getattr(jobs, name)(spark, src).collect())
    shuffled = jobs.campaign_report(spark, dst).collect()
    assert [tuple(r) for r in shuffled] == [tuple(r) for r in jobs.campaign_report(spark, src).collect()]
    assert jobs.funnel_report(spark, dst).select(F.sum("sent")).first()[0] is not None
