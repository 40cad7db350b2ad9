"""Versions of the marts, messages landing in batches, reach over several months, and risk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens.operators import risk, staging
from sendlens.plans import jobs, message_store, outcomes, reach, versions
from sendlens.plans.refresh import MOST_PARTS, MonthRefresher
from sendlens.sources import readers, schemas
from sendlens.sources.store import Store
from tests import golden
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The hand-built tables, some messages exported a month late."""
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("in") / "early"), typed_times=True)
    log = readers.read_message_log(spark, folder)
    late = F.when(F.col("customer_external_id") == "u4", F.lit(dt.date(2025, 2, 5))).otherwise(F.col("dispatch_date"))
    log.withColumn("dispatch_date", late).write.parquet(folder.replace("early", "late") + "/message_log.parquet")
    for name in ("account_products", "user_activity"):
        readers.read_table(spark, folder, name).write.parquet(folder.replace("early", "late") + f"/{name}.parquet")
    return folder.replace("early", "late")


def test_each_version_holds_what_was_known_then(spark, tables, tmp_path):
    out = str(tmp_path / "versions")
    changes = versions.publish_mart_versions(spark, tables, out).collect()
    store = Store(spark, out)
    published = versions.published_versions(store)
    assert sorted(published) == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 7, 31)]
    held = {}
    for version, commit in published.items():
        known = str(tmp_path / f"known-{version}")
        readers.read_message_log(spark, tables).where(F.col("dispatch_date") <= version).write.parquet(f"{known}/message_log.parquet")
        readers.read_user_activity(spark, tables).where(F.to_date("activity_date") <= version).write.parquet(f"{known}/user_activity.parquet")
        readers.read_account_products(spark, tables).write.parquet(f"{known}/account_products.parquet")
        for name in schemas.MART_NAMES:
            expected = getattr(jobs, name)(spark, known).collect()
            assert_same_rows(store.read(name, commit).collect(), expected)
            size = len(schemas.MART_KEYS[name])
            held[version, name] = {tuple(r)[:size]: tuple(r)[size:] for r in expected}
    assert len(changes) == 12
    for row in changes:
        now = held[row.version, row.mart]
        then = held.get((max((v for v in published if v < row.version), default=None), row.mart), {})
        changed = sum(now[k] != then[k] for k in now.keys() & then.keys())
        assert tuple(row)[2:] == (len(now), len(now.keys() - then.keys()), len(then.keys() - now.keys()), changed)
    number = store.numbers()[-1]
    assert_same_rows(versions.publish_mart_versions(spark, tables, out).collect(), changes)
    assert store.numbers()[-1] == number


def test_all_versions_come_from_one_pass_over_each_log(spark, tables, tmp_path, monkeypatch):
    passes = []
    for name in ("stage_messages", "stage_activity"):
        stage = getattr(staging, name)
        monkeypatch.setattr(staging, name, lambda raw, name=name, stage=stage: passes.append(name) or stage(raw))
    changes = versions.publish_mart_versions(spark, tables, str(tmp_path / "versions")).collect()
    assert len({row.version for row in changes}) == 3
    assert sorted(passes) == ["stage_activity", "stage_messages"]


def test_new_versions_continue_a_store_that_took_single_batches(spark, tables, tmp_path):
    log, used = readers.read_message_log(spark, tables), readers.read_user_activity(spark, tables)
    mapping, first = readers.read_account_products(spark, tables), dt.date(2025, 1, 31)
    continued, whole = Store(spark, str(tmp_path / "continued")), Store(spark, str(tmp_path / "whole"))
    early = log.where(F.col("dispatch_date") <= first), used.where(F.to_date("activity_date") <= first)
    MonthRefresher(spark, continued.root, mapping).add(*early, 20250131)
    found = versions.publish_versions(log, mapping, used, continued.root)
    expected = versions.publish_versions(log, mapping, used, whole.root)
    assert len(found) == 3 and found.keys() == expected.keys()
    for version in found:
        for name in schemas.MART_NAMES:
            assert_same_rows(continued.read(name, found[version]).collect(), whole.read(name, expected[version]).collect())


def test_landed_messages_stay_whole_in_few_files(spark, tables, tmp_path):
    store, log = Store(spark, str(tmp_path / "store")), readers.read_message_log(spark, tables)
    expected = jobs.inputs.staged_messages(spark, tables).withColumn("month", F.trunc(F.to_date("dispatched_at"), "month"))
    older = None
    for batch in range(26):
        part = log.where(F.pmod(F.xxhash64("customer_external_id", "dispatched_at"), F.lit(26)) == batch)
        for _ in range(2):  # delivered twice, as after a stop
            commit = message_store.land_messages(store, part, batch)
        files: dict[str, int] = {}
        for folder in commit.tables["messages"].folders:
            files[folder.month] = files.get(folder.month, 0) + folder.files
        assert max(files.values(), default=0) <= message_store.SPARE_FILES
        if batch == 12:
            older = store.read("messages"), store.read("messages").collect()
    assert_same_rows(store.read("messages").collect(), expected.select(store.read("messages").columns).collect())
    assert_same_rows(older[0].collect(), older[1])
    months = {r.month: (r.messages, r.delivered) for r in message_store.stored_months(store).collect()}
    counted = expected.groupBy("month").agg(F.count("*").alias("n"), F.count_if("delivered").alias("d")).collect()
    assert months == {r.month: (r.n, r.d) for r in counted}


def test_many_small_batches_equal_a_full_build(spark, tables, tmp_path):
    refresher = MonthRefresher(spark, str(tmp_path / "state"), readers.read_account_products(spark, tables), ["funnel_by_product", "active_days"])
    log, used = readers.read_message_log(spark, tables), readers.read_user_activity(spark, tables)
    count = MOST_PARTS + 3
    for batch in range(count):
        part = lambda df: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(count)) == batch)
        refresher.add(part(log), part(used), batch)
    for name in refresher.outputs:
        assert_same_rows(refresher.read_output(name).collect(), getattr(jobs, name)(spark, tables).collect())
    totals = refresher.store.commit().tables["activity_totals"].folders
    assert max([f.month for f in totals].count(f.month) for f in totals) <= MOST_PARTS


def test_people_count_once_over_several_months(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    facts = jobs.message_facts(spark, tables).where("user_id is not null and month is not null and product <> 'Unknown'")
    sent = facts.select("month", "product", "user_id", "delivered").distinct().collect()
    months = sorted({r.month for r in sent})
    found = {(r.first_month, r.last_month, r.product): (r.users_est, r.reached_est) for r in reach.period_reach(spark, tables).collect()}
    expected = {}
    for i, first in enumerate(months):
        for last in months[i:]:
            within = [r for r in sent if first <= r.month <= last]
            for product in {r.product for r in within} | {None}:
                rows = [r for r in within if product in (None, r.product)]
                expected[first, last, product] = (len({r.user_id for r in rows}), len({r.user_id for r in rows if r.delivered}))
    assert found.keys() == expected.keys()
    for key, exact in expected.items():
        assert found[key] == pytest.approx(exact, rel=0.05, abs=0)
    apart = {r.product: r.users_est for r in reach.reach_in_months(spark, tables, [months[0], months[3]]).collect()}
    exact = len({r.user_id for r in sent if r.month in (months[0], months[3])})
    assert apart[None] == pytest.approx(exact, rel=0.05)


def _ranked(pairs: list[tuple[float, bool]]) -> float:
    """The share of pairs of an inactive and an active user in which the inactive one ranks higher."""
    inactive, active = ([s for s, gone in pairs if gone == kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in inactive for b in active) / (len(inactive) * len(active))


def test_risk_ranks_at_least_as_well_as_active_days(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = outcomes.inactivity_risk(spark, tables).collect()
    days = {(r.user_id, r.product): r.days for r in jobs.active_days(spark, tables).where("month = '2025-06-01'").collect()}
    later = {(r.user_id, r.product) for r in jobs.active_days(spark, tables).where("month = '2025-07-01'").collect()}
    messaged = jobs.nudged_users(spark, tables).where("month = '2025-06-01' and user_id is not null and product <> 'Unknown'")
    assert sorted((r.user_id, r.product) for r in found) == sorted((r.user_id, r.product) for r in messaged.collect())
    assert all(r.inactive == ((r.user_id, r.product) not in later) and 0 <= r.risk <= 1 for r in found)
    by_days = _ranked([(-days.get((r.user_id, r.product), 0), r.inactive) for r in found])
    assert _ranked([(r.risk, r.inactive) for r in found]) >= by_days - 0.02


def test_later_months_do_not_change_the_risk(spark):
    rows = [(f"u{i}", dt.date(2025, m, 1), "A", (i * m) % 5) for i in range(40) for m in range(1, 8)]
    days = spark.createDataFrame([r for r in rows if r[3]], "user_id string, month date, product string, days long")
    totals = spark.createDataFrame([(*r[:3], 1 + r[3], True, False) for r in rows], "user_id string, month date, product string, nudges long, any_delivered boolean, any_clicked boolean")
    june, july = dt.date(2025, 6, 1), F.col("month") == "2025-07-01"
    risks = []
    for used in (days, days.where(~july), days.where(~july).union(days.where(july).withColumn("user_id", F.lit("u1")))):
        risks.append({r.user_id: r.risk for r in risk.inactivity_risk(risk.usage_history(totals, used), june).collect()})
    assert risks[0] == pytest.approx(risks[1], abs=1e-5) and risks[0] == pytest.approx(risks[2], abs=1e-5) and len(risks[0]) == 40


def test_risk_without_earlier_months(spark):
    days = spark.createDataFrame([], "user_id string, month date, product string, days long")
    totals = spark.createDataFrame([("u", dt.date(2025, 6, 1), "A", 2, True, False)], "user_id string, month date, product string, nudges long, any_delivered boolean, any_clicked boolean")
    assert [tuple(r) for r in risk.inactivity_risk(risk.usage_history(totals, days), dt.date(2025, 6, 1)).collect()] == [("u", "A", 0.5, True)]
