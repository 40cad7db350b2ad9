"""Staging: type the raw inputs and derive the message facts every mart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.functions import (
    clicked_flag,
    delivered_flag,
    lenient_int,
    month_start,
    strict_date,
    strict_timestamp,
    total_clicks,
)
from sendlens.operators.joins import broadcast_if_small
from sendlens.sources.schemas import MESSAGE_REQUIRED, require_columns

ACTIVITY_REQUIRED = ("user_phone", "product", "activity_date")


def stage_messages(raw: DataFrame) -> DataFrame:
    """Type the raw message log, one output row per input row.

    The recipient becomes ``user_id`` and the campaign name ``campaign``, both
    as stored. ``dispatched_at`` is a wall-clock timestamp; text that is not a
    valid time fails the job (NULL is kept). ``delivered`` is true whenever a
    receipt is present. The two click counters are parsed leniently to
    integers. The seven message columns are required; ``dispatch_date`` is
    kept when present.
    """
    require_columns(raw, MESSAGE_REQUIRED, "message_log")
    types = {f.name: f.dataType for f in raw.schema.fields}
    dispatch_date = (
        F.col("dispatch_date").cast("date") if "dispatch_date" in types else F.lit(None).cast("date")
    )
    return raw.select(
        F.col("customer_external_id").cast("string").alias("user_id"),
        F.col("business_id").cast("string").alias("business_id"),
        F.col("sendout_name").cast("string").alias("campaign"),
        strict_timestamp("dispatched_at", types["dispatched_at"]).alias("dispatched_at"),
        dispatch_date.alias("dispatch_date"),
        delivered_flag("delivered").alias("delivered"),
        lenient_int("button_responses").alias("button_responses"),
        lenient_int("link_clicks").alias("link_clicks"),
    )


def stage_activity(raw: DataFrame) -> DataFrame:
    """Type the activity log: the user and product as stored, the calendar day and its month.

    No phone or product clean-up happens here: '+999…', '999…' and '+999… '
    stay different users. A value that is not a valid date or time fails the job.
    """
    require_columns(raw, ACTIVITY_REQUIRED, "user_activity")
    types = {f.name: f.dataType for f in raw.schema.fields}
    day = strict_date("activity_date", types["activity_date"])
    return raw.select(
        F.col("user_phone").cast("string").alias("user_id"),
        F.col("product").cast("string").alias("product"),
        day.alias("activity_date"),
        month_start(day).alias("month"),
    )


def attach_product(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left-join each message to every mapping row of its account.

    An account with k mapping rows yields k rows. A message with no mapping
    row, a NULL account or a NULL mapped product gets product 'Unknown'. The
    mapping is broadcast when its size check passes, so the large message
    side is never shuffled for this join and a hot account causes no skew.
    """
    m = mapping.select("business_id", "product")
    joined = staged.join(broadcast_if_small(m), on="business_id", how="left")
    return joined.withColumn("product", F.coalesce(F.col("product"), F.lit(C.UNKNOWN_PRODUCT)))


def message_facts(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """The fact table: month, product, campaign, user, delivery flag and total clicks per message."""
    joined = attach_product(staged, mapping)
    return joined.select(
        month_start("dispatched_at").alias("month"),
        "product",
        "campaign",
        "user_id",
        "delivered",
        total_clicks("button_responses", "link_clicks").alias("clicks"),
    )


def facts_from_raw(raw_messages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Stage the raw message log and derive the facts in one lazy plan."""
    return message_facts(stage_messages(raw_messages), mapping)


def as_message_rows(facts: DataFrame) -> DataFrame:
    """Facts in the shape of a user-campaign rollup, one message per row.

    Mart functions that only add up counts accept either these rows or the
    rolled-up rows of :func:`sendlens.operators.audience.user_campaign_rollup`.
    """
    return facts.select(
        "user_id",
        "month",
        "product",
        "campaign",
        F.lit(1).cast("long").alias("messages"),
        F.col("delivered").cast("long").alias("delivered_messages"),
        F.col("clicks"),
        F.col("delivered").alias("any_delivered"),
        clicked_flag("clicks").alias("any_clicked"),
    )
