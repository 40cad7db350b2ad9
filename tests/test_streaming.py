"""Streaming jobs and the month refresh end equal to the batch jobs, across restarts and replays."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sendlens.plans import jobs
from sendlens.plans.refresh import MonthRefresher
from sendlens.sources import readers
from sendlens.sources.store import Store
from sendlens.streaming import jobs as sj
from tests import golden
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden-stream")))


def _deliver(spark, tables, folder, parts, start, stop):
    """Write message batches ``start..stop`` (cut by send day) into ``folder``."""
    raw = readers.read_message_log(spark, tables)
    raw = raw.withColumn("dispatched_at", F.col("dispatched_at").cast("timestamp_ntz"))
    day = F.dayofyear("dispatched_at") % parts
    for i in range(start, stop):
        raw.where(day == i).write.parquet(f"{folder}/batch_{i:03d}")


def _deliver_activity(spark, tables, folder, parts, start, stop):
    raw = readers.read_user_activity(spark, tables)
    raw = raw.withColumn("activity_date", F.col("activity_date").cast("timestamp_ntz"))
    for i in range(start, stop):
        raw.where(F.dayofmonth("activity_date") % parts == i).write.parquet(f"{folder}/batch_{i:03d}")


def test_staging_stream_survives_restart(spark, tables, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _deliver(spark, tables, src, 4, 0, 2)
    sj.stage_message_stream(spark, f"{src}/*", out, ck)
    _deliver(spark, tables, src, 4, 2, 4)
    sj.stage_message_stream(spark, f"{src}/*", out, ck)
    sj.stage_message_stream(spark, f"{src}/*", out, ck)
    expected = jobs.inputs.staged_messages(spark, tables).collect()
    assert_same_rows(sj.read_staged_messages(spark, out).collect(), expected)


def test_a_file_without_a_required_column_stops_the_stream(spark, tables, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _deliver(spark, tables, src, 2, 0, 1)
    sj.stage_message_stream(spark, f"{src}/*", out, ck)
    before = sj.read_staged_messages(spark, out).collect()
    readers.read_message_log(spark, tables).drop("delivered").write.parquet(f"{src}/batch_bad")
    mapping = readers.read_account_products(spark, tables)
    for start in (
        lambda: sj.stage_message_stream(spark, f"{src}/*", out, ck),
        lambda: sj.refreshed_outputs_stream(spark, f"{out}_marts", mapping, ["monthly_metrics"], f"{src}/*", None),
    ):
        with pytest.raises(Exception, match="missing required column.*delivered"):
            start()
    assert_same_rows(sj.read_staged_messages(spark, out).collect(), before)
    assert Store(spark, f"{out}_marts").numbers() == []


@pytest.mark.parametrize("job,name", [
    (sj.monthly_metrics_stream, "monthly_metrics"),
    (sj.funnel_stream, "funnel_by_product"),
])
def test_stateful_streams_survive_restart(spark, tables, tmp_path, job, name):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    mapping = readers.read_account_products(spark, tables)
    _deliver(spark, tables, src, 3, 0, 1)
    job(spark, f"{src}/*", mapping, out, ck)
    _deliver(spark, tables, src, 3, 1, 3)
    job(spark, f"{src}/*", mapping, out, ck)
    assert_same_rows(Store(spark, out).read(name).collect(), getattr(jobs, name)(spark, tables).collect())


def test_quality_stream(spark, tables, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _deliver(spark, tables, src, 2, 0, 2)
    sj.message_quality_stream(spark, f"{src}/*", out, ck)
    stored = Store(spark, out).read("message_quality_profile")
    assert_same_rows(stored.collect(), jobs.message_quality_profile(spark, tables).collect())


def test_refreshed_marts_equal_full_build_for_any_split(spark, tables, tmp_path):
    msgs, acts, state = (str(tmp_path / n) for n in ("m", "a", "state"))
    mapping = readers.read_account_products(spark, tables)
    outputs = ["monthly_metrics", "funnel_by_product", "nudge_vs_activity", "campaign_perf", "active_days"]
    # Activity first, messages later: late activity must still move users between bands.
    _deliver_activity(spark, tables, acts, 3, 0, 3)
    sj.refreshed_outputs_stream(spark, state, mapping, outputs, f"{msgs}/*", f"{acts}/*")
    _deliver(spark, tables, msgs, 3, 0, 3)
    r = sj.refreshed_outputs_stream(spark, state, mapping, outputs, f"{msgs}/*", f"{acts}/*")
    for name in outputs:
        assert_same_rows(r.read_output(name).collect(), getattr(jobs, name)(spark, tables).collect())


def test_replayed_batch_is_not_double_counted(spark, tables, tmp_path):
    r = MonthRefresher(spark, str(tmp_path / "state"), readers.read_account_products(spark, tables))
    from sendlens.streaming.sources import tagged_union

    union = tagged_union(readers.read_message_log(spark, tables), readers.read_user_activity(spark, tables))
    r.process_batch(union, 0)
    r.process_batch(union, 0)
    assert_same_rows(r.read_output("monthly_metrics").collect(), jobs.monthly_metrics(spark, tables).collect())


def test_mapping_change_recomputes_all_months(spark, tables, tmp_path):
    from sendlens.streaming.sources import tagged_union

    state = str(tmp_path / "state")
    union = tagged_union(readers.read_message_log(spark, tables), None)
    MonthRefresher(spark, state, readers.read_account_products(spark, tables)).process_batch(union, 0)
    changed = spark.createDataFrame([("b1", "Gamma"), ("b2", "Beta")], "business_id string, product string")
    r = MonthRefresher(spark, state, changed)
    r.process_batch(union.limit(0), 1)
    products = {row.product for row in r.read_output("funnel_by_product").collect()}
    assert products == {"Gamma", "Beta"}


def test_each_part_of_the_state_has_its_own_task(spark, scratch):
    def task(frames):
        for frame in frames:
            yield frame.assign(task=TaskContext.get().partitionId())

    handle = sj._replace_each_trigger(lambda df: df.mapInPandas(task, "id long, task long"), scratch, "parts")
    handle(spark.range(0, 8, 1, 8), 0)
    assert sorted(r.task for r in Store(spark, scratch).read("parts").collect()) == list(range(8))
