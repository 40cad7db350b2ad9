"""Stored facts and marts, exports in parts, mapping changes, and the size check of broadcasts."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sendlens.operators.joins import broadcast_if_small
from sendlens.config import Selection
from sendlens.plans import build, dashboard, jobs
from sendlens.sources import readers, schemas, workspace
from sendlens.sources.store import Store
from sendlens.streaming import jobs as sj
from tests import golden
from tests.compare import assert_same_rows

JANUARY = Selection(months=(dt.date(2025, 1, 1),), products=None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("written")))


@pytest.mark.parametrize("name", ["message_facts", *schemas.MART_NAMES])
def test_a_rerun_replaces_the_stored_table(spark, tables, name):
    for _ in range(2):
        stored = getattr(build, name)(spark, tables)
    assert_same_rows(stored.collect(), getattr(jobs, name)(spark, tables).collect())


def test_default_folder_belongs_to_the_source(spark):
    folder = lambda source: workspace.default_output_dir(spark, source, "marts")
    assert folder("/a/b/") == folder("/a/b") != folder("/a/c")


def _as_files(folder: Path, pattern: str, decoy: str) -> None:
    """Name a written table's files by a pattern, and put a copy beside each that is not input."""
    for i, part in enumerate(sorted(folder.glob("part-*.parquet"))):
        shutil.copy(part, folder / decoy.format(i))
        part.rename(folder / pattern.format(i))


def test_marts_from_an_export_in_parts(spark, tables, tmp_path):
    messages, activity, out = (tmp_path / n for n in ("messages", "activity", "marts"))
    readers.read_message_log(spark, tables).repartition("dispatch_date").write.partitionBy("dispatch_date").parquet(str(messages))
    for day in messages.glob("dispatch_date=*"):
        _as_files(day, "data_{}.parquet", "data_{}_backup.parquet")
    readers.read_user_activity(spark, tables).repartition(3).write.parquet(str(activity))
    _as_files(activity, "activity_data_{}.parquet", "old_activity_data_{}.parquet")
    for _ in range(2):
        counts = build.build_marts_from_export(spark, str(messages), str(activity), readers.read_account_products(spark, tables), str(out))
    expected = []
    for name in schemas.MART_NAMES:
        mart = getattr(jobs, name)(spark, tables)
        assert_same_rows(readers.read_mart(spark, str(out), name).collect(), mart.collect())
        expected += [(name, *row) for row in mart.groupBy("month").count().collect()]
    assert counts.columns == ["mart", "month", "row_count"]
    assert_same_rows(counts.collect(), expected)


def test_a_failed_rerun_leaves_the_earlier_tables(spark, tables, tmp_path):
    staged, marts = str(tmp_path / "staged"), str(tmp_path / "marts")
    before = build.stage_messages(spark, tables, staged).collect()
    build.build_campaign_marts(spark, tables, marts)
    earlier = {name: readers.read_mart(spark, marts, name).collect() for name in schemas.MART_NAMES}
    broken = golden.write_tables(spark, str(tmp_path / "in"), messages=[*golden.MESSAGES, (1, "u1", "b1", "x", "2025-01-01 99:00:00", None, "0", "0")])
    for job, out in ((build.stage_messages, staged), (build.build_campaign_marts, marts)):
        with pytest.raises(Exception, match="invalid timestamp"):
            job(spark, broken, out)
    assert_same_rows(Store(spark, staged).read("messages").collect(), before)
    for name, rows in earlier.items():
        assert_same_rows(readers.read_mart(spark, marts, name).collect(), rows)


def test_reports_read_stored_marts_until_the_logs_change(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "in"))
    assert dashboard.funnel_report(spark, tables, JANUARY).collect()[-1].sent == jobs.funnel_report(spark, tables, JANUARY).collect()[-1].sent
    marts = Store(spark, build.current_marts(spark, tables))
    again = [f for report in (dashboard.funnel_report, dashboard.campaign_report, dashboard.engagement_stack) for f in report(spark, tables).inputFiles()]
    assert again and not [f for f in again if "message_log" in f or "user_activity" in f]
    assert marts.numbers() == [1]
    spark.createDataFrame([("u9", "Alpha", dt.date(2025, 1, 3))], "user_phone string, product string, activity_date date").write.mode("append").parquet(f"{tables}/user_activity.parquet")
    dashboard.available_months(spark, tables)
    assert marts.numbers() == [1, 2]


def test_new_mapping_applies_without_new_batches(spark, tables, tmp_path):
    source, state, path = (str(tmp_path / n) for n in ("m", "state", "mapping"))
    log = readers.read_message_log(spark, tables)
    log.withColumn("dispatched_at", F.col("dispatched_at").cast("timestamp_ntz")).write.parquet(f"{source}/batch_0")

    def run(products):
        spark.createDataFrame(products, "business_id string, product string").write.mode("overwrite").parquet(path)
        refresher = sj.refreshed_outputs_stream(
            spark, state, lambda: spark.read.parquet(path), ["funnel_by_product"], f"{source}/*", None
        )
        return {row.product for row in refresher.read_output("funnel_by_product").collect()}

    assert run([("b1", "Alpha"), ("b2", "Beta")]) == {"Alpha", "Beta"}
    assert run([("b1", "Gamma"), ("b2", "Beta")]) == {"Gamma", "Beta"}


def test_wide_lookup_is_not_broadcast(spark):
    wide = spark.range(100).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    narrow = wide.select("id")
    assert broadcast_if_small(wide, 500_000) is wide
    assert broadcast_if_small(narrow, 500_000) is not narrow
