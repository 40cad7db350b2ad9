"""Jobs that write tables: staging, the full build, the snapshot, and partitioned exports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sendlens.plans import build, jobs, snapshot
from sendlens.sources import readers, workspace
from sendlens.sources.store import Store
from tests import golden
from tests.compare import assert_same_rows


def test_build_writes_four_marts_and_replaces_them(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "in"))
    marts = str(tmp_path / "marts")
    first = {r.mart: r.row_count for r in build.build_campaign_marts(spark, tables, marts).collect()}
    assert first == {"monthly_metrics": 3, "funnel_by_product": 4, "nudge_vs_activity": 8, "campaign_perf": 7}
    again = {r.mart: r.row_count for r in build.build_campaign_marts(spark, tables, marts).collect()}
    assert again == first
    for name in first:
        stored = readers.read_mart(spark, marts, name)
        assert_same_rows(stored.collect(), getattr(jobs, name)(spark, tables).collect())
    leftovers = [p for p in os.listdir(workspace.work_root(spark).replace("file:", "") + "/sendlens")
                 if p.startswith("build-scratch")] if os.path.isdir(
        workspace.work_root(spark).replace("file:", "") + "/sendlens") else []
    assert leftovers == []


def test_snapshot_reads_stored_marts_and_keeps_order(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "in"))
    marts, out = str(tmp_path / "marts"), str(tmp_path / "reports")
    build.build_campaign_marts(spark, tables, marts)
    counts = {r.report: r.row_count for r in snapshot.dashboard_snapshot(spark, tables, marts, out).collect()}
    assert counts == {"monthly_overview": 3, "funnel_report": 2, "engagement_report": 3, "campaign_report": 0}
    overview = Store(spark, out).read("monthly_overview").collect()
    assert [r.month for r in overview] == sorted(r.month for r in overview)


def test_snapshot_equals_lazy_reports(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    marts, out = str(tmp_path / "marts"), str(tmp_path / "reports")
    build.build_campaign_marts(spark, tables, marts)
    snapshot.dashboard_snapshot(spark, tables, marts, out)
    for name in snapshot.REPORT_NAMES:
        stored = Store(spark, out).read(name).collect()
        lazy = getattr(jobs, name)(spark, tables).collect()
        assert [tuple(r) for r in stored] == [tuple(r) for r in lazy], name


def test_staging_jobs_write_typed_tables(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    staged = build.stage_messages(spark, tables, str(tmp_path / "m"))
    assert staged.count() == spark.read.parquet(f"{tables}/message_log.parquet").count()
    acts = build.stage_activity(spark, tables, str(tmp_path / "a"))
    assert acts.where(F.col("month") != F.trunc("activity_date", "month")).count() == 0


def test_partitioned_export_reads_only_the_named_file(spark, tmp_path):
    root = str(tmp_path / "export")
    rows = golden.message_rows()
    df = spark.createDataFrame(rows, golden.MESSAGE_SCHEMA).drop("dispatch_date")
    df.coalesce(1).write.parquet(f"{root}/dispatch_date=2025-01-05")
    decoy = str(tmp_path / "decoy")
    df.limit(3).coalesce(1).write.parquet(decoy)
    part = [f for f in os.listdir(f"{root}/dispatch_date=2025-01-05") if f.endswith(".parquet")][0]
    os.link(f"{decoy}/" + [f for f in os.listdir(decoy) if f.endswith(".parquet")][0],
            f"{root}/dispatch_date=2025-01-05/data_1.parquet")
    os.link(f"{root}/dispatch_date=2025-01-05/{part}", f"{root}/dispatch_date=2025-01-05/data_0.parquet")
    only_first = readers.scan_partitioned_messages(spark, root, "data_0.parquet")
    assert only_first.count() == len(rows)
    assert only_first.select("dispatch_date").distinct().first()[0].isoformat() == "2025-01-05"


def test_optional_table_missing_is_none(spark, tmp_path):
    assert readers.read_optional_table(spark, str(tmp_path / "nope.parquet")) is None
