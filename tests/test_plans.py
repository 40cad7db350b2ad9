"""Plan shape: broadcast of the mapping, pushdown to the scans, no Python in any plan."""

from __future__ import annotations

import contextlib
import io

import pytest

from sendlens import config as C
from sendlens.operators import audience, reports, risk
from sendlens.plans import build, inputs, jobs
from sendlens.sources import readers


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOB_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_any_plan(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, (name, marker)


def test_mapping_join_is_a_broadcast(spark, data_root):
    text = plan(jobs.message_facts(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(jobs.monthly_metrics(spark, f"{data_root}/sf0.01"))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "dispatched_at" in line][0]
    assert "sendout_name" not in scan and "dispatch_date" not in scan


def test_report_filters_reach_the_mart_scan(spark, data_root, tmp_path):
    marts = str(tmp_path / "marts")
    build.build_campaign_marts(spark, f"{data_root}/sf0.001", marts)
    sel = C.STANDARD_SELECTION
    text = plan(reports.campaign_report(readers.read_mart(spark, marts, "campaign_perf"), sel.months, sel.products))
    pruned = [line for line in text.splitlines() if "PartitionFilters" in line][0]
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "month" in pruned and "In(product" in pushed


def test_distinct_counts_need_no_expand(spark, data_root):
    for name in ("funnel_by_product", "campaign_perf", "nudge_vs_activity"):
        assert "Expand" not in plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001")), name


def test_recipients_and_usage_history_copy_no_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert "Expand" not in plan(jobs.recipient_summary(spark, tables))
    totals = audience.user_month_totals(inputs.message_rows(spark, tables))
    assert "Generate" not in plan(risk.usage_history(totals, inputs.days(spark, tables)))


_AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}
# A broadcast side is bounded by its size check; it needs no reduction.
_BOUNDED = _AGGREGATES | {"BroadcastExchange"}
_PASS_THROUGH = {
    "Project", "Filter", "Union", "Sort", "Window", "Generate",
    "BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin",
}


def _tree(df) -> list[tuple[int, str]]:
    lines = plan(df).split("\n\n")[0].splitlines()[1:]
    return [(len(line) - len(line.lstrip(" :+-")), line.strip(" :+-").split(" ")[0]) for line in lines]


def _children(nodes, i):
    depth, kids, child_depth = nodes[i][0], [], None
    for j in range(i + 1, len(nodes)):
        if nodes[j][0] <= depth:
            break
        child_depth = child_depth or nodes[j][0]
        if nodes[j][0] == child_depth:
            kids.append(j)
    return kids


def _reduced(nodes, i) -> bool:
    """Whether every path below node ``i`` reaches an aggregate (or a broadcast) before a scan."""
    kids = _children(nodes, i)
    for k in kids:
        name = nodes[k][1]
        if name in _BOUNDED:
            continue
        if name in _PASS_THROUGH and _reduced(nodes, k):
            continue
        return False
    return bool(kids)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_every_shuffle_moves_aggregated_rows(spark, data_root, name):
    """No job shuffles raw log rows: each exchange sits on a (map-side) aggregate.

    Automatic broadcasts are switched off, as they would be for large
    tables, so joins of the two logs show their shuffles too.
    """
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = _tree(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for i, (_, node) in enumerate(nodes):
        if node == "Exchange":
            assert _reduced(nodes, i), (name, i)


def test_shuffle_check_catches_raw_rows(spark, data_root):
    """The check above flags a plan that shuffles raw facts to join them."""
    tables = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw_join = jobs.message_facts(spark, tables).join(jobs.active_days(spark, tables), ["user_id", "month", "product"])
        nodes = _tree(raw_join)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert not all(_reduced(nodes, i) for i, (_, n) in enumerate(nodes) if n == "Exchange")
