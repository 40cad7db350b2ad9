"""Jobs on what messages led to, each over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.functions import month_start
from sendlens.operators import audience, outcomes, risk
from sendlens.plans import inputs
from sendlens.sources import workspace
from sendlens.sources.store import Store


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.timed_facts(inputs.staged_messages(spark, source_dir), inputs.mapping(spark, source_dir))


def funnel_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late exports changed each month's funnel."""
    return outcomes.funnel_restatements(_facts(spark, source_dir))


def message_cap_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a cap of ten messages per user, month and product would have saved and lost."""
    return outcomes.message_cap_effect(_facts(spark, source_dir))


def recipient_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each cohort use the product in later months."""
    activity = inputs.staged_activity(spark, source_dir)
    sent = inputs.staged_messages(spark, source_dir).select(month_start("dispatched_at").alias("month"))
    last_month = sent.union(activity.select("month")).agg(F.max("month")).first()[0]
    return outcomes.recipient_retention(_facts(spark, source_dir), activity, last_month)


def activity_after_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which campaigns bring users back within a week."""
    return outcomes.activity_after_messages(_facts(spark, source_dir), inputs.staged_activity(spark, source_dir))


def active_day_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a day of product use costs per campaign, each day credited to the last contact before it."""
    return outcomes.active_day_credit(_facts(spark, source_dir), inputs.staged_activity(spark, source_dir))


def campaign_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which campaigns reach the same people in the same month."""
    return outcomes.campaign_overlap(inputs.staged_messages(spark, source_dir))


def nudge_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether messaged users are more active than equally active users without a message."""
    return outcomes.nudge_effect(audience.nudged_users(inputs.facts(spark, source_dir)), inputs.days(spark, source_dir))


def inactivity_risk(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """How likely each user messaged in ``month`` is not to use the product in the month after."""
    totals = audience.user_month_totals(inputs.message_rows(spark, source_dir))
    history = risk.usage_history(totals, inputs.days(spark, source_dir))
    store = Store(spark, workspace.new_work_dir(spark, "usage-history"))
    return risk.inactivity_risk(store.read("history", store.replace({"history": history})), month)


def repair_activity_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the repaired activity rows and, apart from them, the unusable ones; return both.

    The tables are ``repaired`` and ``quarantined`` under ``output_dir``; a rerun replaces both together.
    """
    store = Store(spark, output_dir or workspace.default_output_dir(spark, source_dir, "activity-repair"))
    rows = outcomes.repair_activity(inputs.staged_activity(spark, source_dir), inputs.mapping(spark, source_dir))
    written = store.replace({
        "repaired": rows.where("reason is null").drop("reason"),
        "quarantined": rows.where("reason is not null"),
    })
    repaired = store.read("repaired", written).withColumn("reason", F.lit(None).cast("string"))
    return repaired.union(store.read("quarantined", written))
