"""Audience and sender analyses beyond the four marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.functions import distinct_days_in_month, month_start, percent
from sendlens.operators.audience import K

def _has_user() -> F.Column:
    return F.col("user_id").isNotNull()


def account_delivery_stats(staged: DataFrame) -> DataFrame:
    """Per sending account and month: messages, deliveries, delivery rate and distinct recipients.

    Read straight from the staged log, so repeated mapping rows multiply
    nothing. A NULL account or month is a group of its own.
    """
    g = staged.groupBy("business_id", month_start("dispatched_at").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("delivered").alias("delivered"),
        F.count_distinct("user_id").alias("recipients"),
    )
    return g.select(
        "business_id",
        "month",
        "messages",
        "delivered",
        percent("delivered", "messages").alias("delivery_rate"),
        "recipients",
    )


def campaign_click_funnel(rollup: DataFrame) -> DataFrame:
    """Per month, product and campaign: distinct users messaged, reached and clicking.

    ``rollup`` is the user-campaign rollup, so each row is one user and the
    distinct counts are plain counts.
    """
    g = rollup.groupBy("month", "product", "campaign").agg(
        F.count("user_id").alias("sent"),
        F.count_if(F.col("any_delivered") & _has_user()).alias("delivered"),
        F.count_if(F.col("any_clicked") & _has_user()).alias("clicked"),
    )
    return g.select(
        "month", "product", "campaign", "sent", "delivered", "clicked",
        percent("clicked", "sent").alias("click_rate"),
    )


def over_nudged_users(profile: DataFrame, threshold: int = 10) -> DataFrame:
    """Users with more than ``threshold`` messages for one product in one month.

    ``profile`` is the per-K totals with campaigns and active days.
    """
    return profile.where(_has_user() & (F.col("nudges") > threshold)).select(
        *K, "nudges", "delivered_messages", "campaigns", "days"
    )


def active_day_histogram(profile: DataFrame) -> DataFrame:
    """Per month and product: how many messaged users had each number of active days."""
    return (
        profile.where(_has_user())
        .groupBy("month", "product", "days")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def nudge_histogram(frequency: DataFrame) -> DataFrame:
    """Per month and product: how many users received each number of messages."""
    return (
        frequency.where(_has_user())
        .groupBy("month", "product", "nudges")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def recipient_summary(staged: DataFrame) -> DataFrame:
    """Per recipient over the whole log: volume, deliveries, months, campaigns, accounts, span.

    The three distinct counts are sizes of small sets per recipient, so no row is copied for them.
    """
    different = lambda c: F.size(F.collect_set(c)).cast("long")
    return staged.where(_has_user()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("delivered").alias("delivered"),
        different(month_start("dispatched_at")).alias("months"),
        different("campaign").alias("campaigns"),
        different("business_id").alias("accounts"),
        F.min("dispatched_at").alias("first_sent"),
        F.max("dispatched_at").alias("last_sent"),
    )


def product_activity_summary(activity: DataFrame, nudged: DataFrame) -> DataFrame:
    """Per activity month and product: active users, user-days and how many were messaged.

    ``activity`` is the staged activity log; ``nudged`` the distinct K of the
    message facts. Both are reduced to one row per K before they are joined.
    """
    per_user = (
        activity.where(F.col("user_id").isNotNull() & F.col("product").isNotNull())
        .groupBy(*K)
        .agg(distinct_days_in_month("activity_date").alias("days"))
    )
    flagged = per_user.join(
        nudged.where(_has_user()).select(*K, F.lit(True).alias("messaged")), on=K, how="left"
    )
    return flagged.groupBy("month", "product").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("days").cast("long").alias("user_days"),
        F.count_if(F.col("messaged").isNotNull()).alias("messaged_users"),
    )
