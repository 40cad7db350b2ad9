"""How many people messages reached over several months, from sketches stored per month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sendlens.operators import approx
from sendlens.operators.reports import filter_months
from sendlens.plans import inputs
from sendlens.plans.build import source_files
from sendlens.sources import workspace
from sendlens.sources.store import Store


def current_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly sketches of the messages in ``source_dir``, built only if these have changed."""
    store = Store(spark, workspace.default_output_dir(spark, source_dir, "reach"))
    sources = source_files(spark, source_dir, ("message_log", "account_products"))
    if store.commit().notes.get("sources") != sources:
        store.replace({"monthly_reach": approx.monthly_reach(inputs.facts(spark, source_dir)).coalesce(1)}, {"sources": sources})
    return store.read("monthly_reach")


def reach_in_months(spark: SparkSession, source_dir: str, months: Iterable[dt.date]) -> DataFrame:
    """Estimated people messaged and reached in any of the given months, per product and altogether."""
    return approx.merged_reach(filter_months(current_reach(spark, source_dir), list(months)))


def period_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated people messaged and reached over each run of months, per product and altogether."""
    return approx.period_reach(current_reach(spark, source_dir))
