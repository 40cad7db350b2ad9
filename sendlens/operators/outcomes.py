"""What messages led to: restated funnels, a message cap's effect, retention and reactivation.

``facts`` are those of :func:`timed_facts`. Each question first reduces them to one row per
user and what it asks about, so that an account or number with many messages is no hot spot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.functions import channel_cost, clicked_flag, month_start, percent, total_clicks
from sendlens.operators.joins import broadcast_if_small
from sendlens.operators.staging import attach_product


def timed_facts(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Message facts with their send time and export date."""
    return attach_product(staged, mapping).select(
        month_start("dispatched_at").alias("month"),
        "product",
        "campaign",
        "user_id",
        "delivered",
        total_clicks("button_responses", "link_clicks").alias("clicks"),
        "dispatched_at",
        "dispatch_date",
    )


def funnel_restatements(facts: DataFrame) -> DataFrame:
    """The funnel per month and known product at the month's end (``first_``) and now."""
    on_time = F.col("dispatch_date") <= F.last_day("month")
    stages = {"sent": F.lit(True), "delivered": F.col("delivered"), "clicked": clicked_flag("clicks")}
    known = facts.where((F.col("product") != C.UNKNOWN_PRODUCT) & F.col("month").isNotNull())
    users = known.groupBy("user_id", "month", "product").agg(
        *[F.bool_or(on_time & reached).alias(f"first_{stage}") for stage, reached in stages.items()],
        *[F.bool_or(reached).alias(stage) for stage, reached in stages.items()],
    )
    counted = [c for c in users.columns if c not in ("user_id", "month", "product")]
    return users.groupBy("month", "product").agg(*[F.count_if(F.col(c) & F.col("user_id").isNotNull()).alias(c) for c in counted])


def message_cap_effect(facts: DataFrame, cap: int = 10) -> DataFrame:
    """Cost saved and clicks lost had each user got at most ``cap`` messages per month and product.

    The earliest messages are kept. What is held back is everything less what is kept, so only
    the first ``cap`` messages of a user in each input task are moved and ranked. Messages without
    a user or a month are never held back.
    """
    capped = F.col("user_id").isNotNull() & F.col("month").isNotNull()
    figures = {"messages": F.lit(1), "delivered": F.col("delivered").cast("long"), "clicks": F.coalesce("clicks", F.lit(0))}
    everything = facts.groupBy("month", "product").agg(
        F.count("*").alias("messages"),
        *[F.sum(F.when(capped, v).otherwise(0)).alias(f"all_{k}") for k, v in figures.items()],
    )
    order = [F.col("dispatched_at"), F.col("delivered").desc(), F.col("clicks").desc_nulls_last()]
    place = F.row_number().over(Window.partitionBy("user_id", "month", "product").orderBy(*order))
    kept = facts.where(capped).withColumn("place", place).where(F.col("place") <= cap)
    kept = kept.groupBy("month", "product").agg(*[F.sum(v).alias(f"kept_{k}") for k, v in figures.items()])
    held = {k: (F.col(f"all_{k}") - F.coalesce(f"kept_{k}", F.lit(0))).cast("long") for k in figures}
    return everything.join(kept, ["month", "product"], "left").select(
        "month",
        "product",
        "messages",
        held["messages"].alias("held_back"),
        held["delivered"].alias("held_back_delivered"),
        held["clicks"].alias("lost_clicks"),
        channel_cost(held["delivered"]).alias("saved_cost"),
    )


def recipient_retention(facts: DataFrame, activity: DataFrame, last_month: dt.date | None) -> DataFrame:
    """Per product and month of users' first message: how many use the product in each month since.

    Every cohort has a row for each month up to ``last_month``.
    """
    known = facts.where((F.col("product") != C.UNKNOWN_PRODUCT) & F.col("user_id").isNotNull())
    first = known.groupBy("user_id", "product").agg(F.min("month").alias("cohort_month")).where("cohort_month is not null")
    cohort = ["product", "cohort_month"]
    months = F.sequence("cohort_month", F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    grid = first.groupBy(*cohort).agg(F.count("*").alias("users")).withColumn("month", F.explode(months))
    used = activity.select("user_id", "product", "month").distinct()
    used = first.join(used, ["user_id", "product"]).where(F.col("month") >= F.col("cohort_month"))
    used = used.groupBy(*cohort, "month").agg(F.count("*").alias("active_users"))
    active = F.coalesce("active_users", F.lit(0))
    return grid.join(used, [*cohort, "month"], "left").select(
        *cohort,
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "users",
        active.alias("active_users"),
        percent(active, "users").alias("retention_pct"),
    )


def activity_after_messages(facts: DataFrame, activity: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign: recipients active in the ``days`` before and after a delivered message.

    A user's active days travel as one list per product, no longer than the calendar.
    """
    sent = facts.where(F.col("delivered") & F.col("user_id").isNotNull() & (F.col("product") != C.UNKNOWN_PRODUCT))
    contacts = sent.select("product", "campaign", "user_id", F.to_date("dispatched_at").alias("day")).where("day is not null").distinct()
    used = activity.where("activity_date is not null").groupBy("user_id", "product").agg(F.collect_set("activity_date").alias("used"))

    def active(low: int, high: int) -> F.Column:
        return F.coalesce(F.exists("used", lambda d: F.datediff(d, "day").between(low, high)), F.lit(False))

    seen = contacts.join(used, ["user_id", "product"], "left").withColumns({"before": active(-days, -1), "after": active(1, days)})
    counts = seen.groupBy("product", "campaign").agg(
        F.count("*").alias("contacts"),
        F.count_if("before").alias("active_before"),
        F.count_if("after").alias("active_after"),
        F.count_if(F.col("after") & ~F.col("before")).alias("reactivated"),
    )
    return counts.withColumn("reactivated_pct", percent("reactivated", F.col("contacts") - F.col("active_before")))


def repair_activity(activity: DataFrame, mapping: DataFrame) -> DataFrame:
    """Activity rows with the phone numbers and product names that messages use.

    ``reason`` says why a row stays unusable ('user', 'product' or 'date'); such rows keep their
    number and product as stored. Repairing usable rows again changes nothing.
    """
    plain = lambda c: F.lower(F.trim(c))
    products = mapping.where("product is not null").select(F.col("product").alias("exact")).distinct()
    similar = products.groupBy(plain("exact").alias("form")).agg(F.min("exact").alias("similar"))
    rows = activity.join(broadcast_if_small(products), F.col("product") == F.col("exact"), "left")
    rows = rows.join(broadcast_if_small(similar), plain("product") == F.col("form"), "left")

    number = F.trim("user_id")
    number = F.when(number.rlike(r"\A[0-9]+\z"), F.concat(F.lit("+"), number)).otherwise(number)
    name = F.coalesce("exact", "similar")
    reason = (
        F.when(~F.coalesce(number.rlike(r"\A\+[0-9]+\z"), F.lit(False)), "user")
        .when(name.isNull(), "product")
        .when(F.col("activity_date").isNull(), "date")
    )
    return rows.select(
        F.when(reason.isNull(), number).otherwise(F.col("user_id")).alias("user_id"),
        F.when(reason.isNull(), name).otherwise(F.col("product")).alias("product"),
        "activity_date",
        reason.alias("reason"),
    )


def nudge_effect(messaged: DataFrame, days: DataFrame) -> DataFrame:
    """Active days of messaged users beside those of equally active users who got no message.

    Both tables have one row per user, month and product; ``days`` with the active days. Users are
    compared within a product and month if they had the same number of active days there the month
    before; numbers that only one kind of user had are left out. ``days_expected`` is what the
    messaged users would have come to, had they behaved like the others of their level.
    """
    keys = ["user_id", "month", "product"]
    known = F.col("user_id").isNotNull() & F.col("month").isNotNull() & (F.col("product") != C.UNKNOWN_PRODUCT)
    used = days.where(known & (F.col("days") > 0))
    before = used.select("user_id", F.add_months("month", 1).alias("month"), "product", F.col("days").alias("level"))
    rows = before.unionByName(used.select(*keys, "days"), allowMissingColumns=True)
    rows = rows.unionByName(messaged.where(known).select(*keys, F.lit(True).alias("sent")), allowMissingColumns=True)
    users = rows.groupBy(*keys).agg(F.max("level").alias("level"), F.coalesce(F.max("days"), F.lit(0)).alias("days"), F.count("sent").alias("sent"))
    sent = F.col("sent") > 0
    levels = users.where("level is not null").groupBy("product", "month", "level").agg(
        F.count_if(sent).alias("messaged"),
        F.count_if(~sent).alias("unmessaged"),
        F.sum(F.when(sent, F.col("days")).otherwise(0)).alias("days_messaged"),
        F.avg(F.when(~sent, F.col("days"))).alias("days_others"),
    )
    effect = levels.where("messaged > 0 and unmessaged > 0").groupBy("product", "month").agg(
        F.sum("messaged").alias("messaged"),
        F.sum("unmessaged").alias("unmessaged"),
        (F.sum("days_messaged") / F.sum("messaged")).alias("days_messaged"),
        (F.sum(F.col("messaged") * F.col("days_others")) / F.sum("messaged")).alias("days_expected"),
    )
    return effect.withColumn("effect_ratio", F.try_divide("days_messaged", "days_expected"))


def active_day_credit(facts: DataFrame, activity: DataFrame, days: int = 7) -> DataFrame:
    """Each active day credited to the campaign that last reached the user in the ``days`` before it.

    A user has at most one row per product and calendar day on either side, so finding the contact
    before a day is a running look-back over few rows, whatever the number of messages. At equal
    send times the campaign first by code point counts, one without a name last.
    """
    key = ["user_id", "product"]
    sent = facts.where(F.col("delivered") & F.col("user_id").isNotNull() & F.col("dispatched_at").isNotNull())
    sent = sent.where(F.col("product") != C.UNKNOWN_PRODUCT)
    latest = sent.groupBy(*key, "dispatched_at").agg(F.min("campaign").alias("campaign"))
    latest = latest.groupBy(*key, F.to_date("dispatched_at").alias("day")).agg(F.max_by("campaign", "dispatched_at").alias("campaign"))
    used = activity.select(*key, F.col("activity_date").alias("day")).dropna().distinct()

    # On the same day use comes before contacts: only earlier days are credited.
    rows = latest.withColumn("contact", F.struct("day", "campaign")).drop("campaign").unionByName(used, allowMissingColumns=True)
    before = Window.partitionBy(*key).orderBy("day", F.col("contact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumn("last", F.last("contact", ignorenulls=True).over(before)).where("contact is null")
    credited = seen.where(F.datediff("day", "last.day") <= days).groupBy(*key, F.col("last.campaign").alias("campaign")).agg(F.count("*").alias("credited_days"))

    campaign = ["product", "campaign"]
    credited = credited.groupBy(*campaign).agg(F.sum("credited_days").alias("credited_days"), F.count("*").alias("credited_users"))
    figures = sent.groupBy(*campaign).agg(F.count("*").alias("contacts")).unionByName(credited, allowMissingColumns=True)
    figures = figures.groupBy(*campaign).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("contacts", "credited_days", "credited_users")])
    cost = F.col("contacts") * F.lit(float(C.CHANNEL_PRICE))
    return figures.withColumn("cost_per_day", F.try_divide(cost, "credited_days"))


def campaign_overlap(staged: DataFrame) -> DataFrame:
    """Pairs of campaigns that reached the same people in a month, with both audiences and the shared one.

    People reached by exactly the same campaigns are counted together first, so a pair is written
    once for each different set of campaigns instead of once per person.
    """
    reached = staged.where(F.col("delivered") & F.col("user_id").isNotNull() & F.col("campaign").isNotNull())
    reached = reached.select(month_start("dispatched_at").alias("month"), "user_id", "campaign").where("month is not null")
    sets = reached.groupBy("month", "user_id").agg(F.sort_array(F.collect_set("campaign")).alias("campaigns"))
    sets = sets.groupBy("month", "campaigns").agg(F.count("*").alias("people"))
    firsts = sets.select("month", "campaigns", "people", F.posexplode("campaigns").alias("place", "campaign_a"))
    # The campaign itself is in its own list of partners, which gives its audience.
    partners = F.slice("campaigns", F.col("place") + 1, F.size("campaigns") - F.col("place"))
    pairs = firsts.select("month", "people", "campaign_a", F.explode(partners).alias("campaign_b"))
    pairs = pairs.groupBy("month", "campaign_a", "campaign_b").agg(F.sum("people").alias("shared"))
    audiences = pairs.where("campaign_a = campaign_b")
    sizes = lambda side: audiences.select("month", f"campaign_{side}", F.col("shared").alias(f"users_{side}"))
    both = pairs.where("campaign_a <> campaign_b").join(sizes("a"), ["month", "campaign_a"]).join(sizes("b"), ["month", "campaign_b"])
    smaller = F.least("users_a", "users_b")
    return both.select("month", "campaign_a", "campaign_b", "users_a", "users_b", "shared", percent("shared", smaller).alias("shared_pct"))
