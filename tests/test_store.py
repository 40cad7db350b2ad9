"""Stored tables: changes in one step, earlier commits, and what failed or competing jobs leave."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens.sources.store import NO_MONTH, Store

ROWS = "month date, n long"
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture()
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_earlier_commits_stay_readable(spark, store):
    first = store.replace({"a": spark.range(3), "b": spark.range(1)}, {"by": "x"})
    second = store.replace({"a": spark.range(5)})
    assert [store.read("a", c).count() for c in (first, second)] == [3, 5]
    assert store.read("b").count() == 1 and store.commit().notes == {"by": "x"}
    assert store.numbers() == [1, 2] and store.commit(1).tables == first.tables
    assert [p.split("/store/")[1].split("/")[0] for p in store.unused_since(2)] == ["a"]


def test_months_are_replaced_one_by_one(spark, store):
    rows = spark.createDataFrame([(JAN, 1), (FEB, 2), (None, 3)], ROWS)
    before = store.replace({"t": rows}, by_month=True)
    assert {f.month for f in before.tables["t"].folders} == {"2025-01-01", "2025-02-01", NO_MONTH}
    new = store.write("t", spark.createDataFrame([(None, 4), (JAN, 5)], ROWS), by_month=True)
    new.folders += before.tables["t"].outside(f.month for f in new.folders)
    store.publish(before, {"t": new})
    assert _rows(store.read("t")) == sorted([(None, 4), (JAN, 5), (FEB, 2)], key=str)
    assert _rows(store.read("t", before)) == _rows(rows)


def test_a_failed_job_changes_nothing(spark, store):
    store.replace({"t": spark.range(3)})
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        store.replace({"u": spark.range(2), "t": broken})
    assert store.numbers() == [1] and store.read("t").count() == 3 and set(store.commit().tables) == {"t"}


def test_of_two_jobs_only_one_continues_a_commit(spark, store):
    before = store.replace({"t": spark.range(1)})
    table = store.write("t", spark.range(2))
    store.replace({"t": spark.range(3)})
    with pytest.raises(RuntimeError, match="another job"):
        store.publish(before, {"t": table})
    assert store.read("t").count() == 3


def test_empty_and_absent_tables(spark, store):
    schema = spark.createDataFrame([], ROWS).schema
    assert store.read("t", schema=schema).count() == 0
    with pytest.raises(ValueError, match="no table t"):
        store.read("t")
    store.replace({"t": spark.createDataFrame([], ROWS)}, by_month=True)
    assert store.read("t").schema == schema and store.read("t").count() == 0
