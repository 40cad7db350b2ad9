"""Audience building blocks keyed by K = (user_id, month, product).

The large fact table is reduced before anything is joined: first to one row
per user, month, product and campaign, then to one row per K. Activity is
reduced to one row per K as well, so the only join between the two logs is
between two tables with at most one row per key on each side, and a hot
user or account is collapsed by map-side aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlens.functions import activity_band, clicked_flag, distinct_days_in_month, frequency_band

K = ["user_id", "month", "product"]


def user_campaign_rollup(facts: DataFrame, sender: str = "product") -> DataFrame:
    """One row per (user_id, month, product, campaign) of the facts.

    ``sender`` may name another column to keep apart than the product.

    messages and delivered_messages count fact rows; clicks sums per-fact
    clicks (NULL when all are NULL); any_delivered and any_clicked say whether
    any fact was delivered or had a positive click count. NULL keys form
    their own groups.
    """
    return facts.groupBy("user_id", "month", sender, "campaign").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delivered")).alias("delivered_messages"),
        F.sum("clicks").alias("clicks"),
        F.bool_or(F.col("delivered")).alias("any_delivered"),
        F.bool_or(clicked_flag("clicks")).alias("any_clicked"),
    )


def merged_rollup(rollups: DataFrame, keys: list[str]) -> DataFrame:
    """Rollups of separate messages as one, per ``keys``."""
    return rollups.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.sum("delivered_messages").alias("delivered_messages"),
        F.sum("clicks").alias("clicks"),
        F.bool_or("any_delivered").alias("any_delivered"),
        F.bool_or("any_clicked").alias("any_clicked"),
    )


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct activity days per (user_id, month, product) of the staged activity log.

    Repeated rows and several records on one day count once. NULL keys form
    their own groups. Because K contains the month, the distinct days are the
    set bits of a day-of-month mask: one fixed-width aggregate that combines
    map-side (a user with many records moves one row per task) and needs a
    single shuffle, where a distinct count would need two.
    """
    return activity.groupBy(*K).agg(distinct_days_in_month("activity_date").alias("days"))


def user_month_totals(rows: DataFrame, with_campaigns: bool = False) -> DataFrame:
    """Per K: messages (nudges), delivered messages, clicks and the any-flags.

    ``rows`` are facts as message rows or a user-campaign rollup. With
    ``with_campaigns`` (rollup input only) the number of distinct non-NULL
    campaigns is added.
    """
    aggs = [
        F.sum("messages").alias("nudges"),
        F.sum("delivered_messages").alias("delivered_messages"),
        F.sum("clicks").alias("clicks"),
        F.bool_or("any_delivered").alias("any_delivered"),
        F.bool_or("any_clicked").alias("any_clicked"),
    ]
    if with_campaigns:
        aggs.append(F.count("campaign").alias("campaigns"))
    return rows.groupBy(*K).agg(*aggs)


def with_activity(per_user: DataFrame, days: DataFrame) -> DataFrame:
    """Attach active days (0 when none) and both bands to rows keyed by K.

    A NULL user or month matches no activity. ``days`` has one row per K, so
    this left join neither multiplies rows nor skews on a hot key.
    """
    joined = per_user.join(days.select(*K, "days"), on=K, how="left")
    joined = joined.withColumn("days", F.coalesce(F.col("days"), F.lit(0)).cast("long"))
    band_col = "nudges" if "nudges" in joined.columns else None
    joined = joined.withColumn("active_bucket", activity_band("days"))
    if band_col:
        joined = joined.withColumn("freq_band", frequency_band(band_col))
    return joined


def segmented_rollup(rollup: DataFrame, days: DataFrame) -> DataFrame:
    """The user-campaign rollup with each K's total nudges and active days.

    Nudges come from a window over K rather than a join back, so NULL users
    keep their one group per month and product.
    """
    w = Window.partitionBy(*K)
    with_nudges = rollup.withColumn("nudges", F.sum("messages").over(w))
    return with_activity(with_nudges, days)


def nudged_users(facts: DataFrame) -> DataFrame:
    """The distinct (user_id, month, product) of the facts; NULLs are ordinary values."""
    return facts.select(*K).distinct()


def nudge_frequency(rows: DataFrame) -> DataFrame:
    """Messages per K with the frequency band; a NULL user is one group per month and product."""
    totals = rows.groupBy(*K).agg(F.sum("messages").alias("nudges"))
    return totals.select(*K, "nudges", frequency_band("nudges").alias("freq_band"))


def user_month_profile(rollup: DataFrame, days: DataFrame) -> DataFrame:
    """One profile row per messaged non-NULL user, month and product."""
    totals = user_month_totals(rollup.where(F.col("user_id").isNotNull()))
    prof = with_activity(totals, days)
    return prof.select(
        *K,
        F.col("nudges").alias("messages"),
        "delivered_messages",
        "clicks",
        "days",
        "active_bucket",
        "freq_band",
    )
