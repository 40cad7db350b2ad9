"""The four summary marts and the monthly sent total.

Each mart is a grouped aggregate over the fact rows, the per-K totals or the
segmented user-campaign rollup (see :mod:`sendlens.operators.audience`).
All distinct counts are exact; they are computed as counts over rows that
are already unique per user, so no aggregate needs an ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.functions import channel_cost, month_start, percent, platform_cost

def _known() -> F.Column:
    return F.col("product") != F.lit(C.UNKNOWN_PRODUCT)


def _has_user() -> F.Column:
    return F.col("user_id").isNotNull()


def monthly_metrics(rows: DataFrame) -> DataFrame:
    """Per month: messages sent and delivered, delivery rate and the two costs.

    ``rows`` are message rows or a rollup (``messages``, ``delivered_messages``).
    Unknown products are included; a NULL month is a month. Costs are exact
    decimals rounded half away from zero.
    """
    g = rows.groupBy("month").agg(
        F.sum("messages").cast("long").alias("sent"),
        F.sum("delivered_messages").cast("long").alias("delivered"),
    )
    return g.select(
        "month",
        "sent",
        "delivered",
        percent("delivered", "sent").alias("delivery_rate"),
        channel_cost("delivered").alias("channel_cost"),
        platform_cost("delivered").alias("platform_cost"),
    )


def funnel_by_product(per_user: DataFrame) -> DataFrame:
    """Per month and known product: distinct users messaged, reached and clicking, with rates.

    ``per_user`` has one row per K with ``any_delivered`` and ``any_clicked``
    (see ``user_month_totals``). NULL users are skipped in the counts but
    their group still appears; both rates divide by users messaged and are
    NULL when that is 0.
    """
    g = (
        per_user.where(_known())
        .groupBy("month", "product")
        .agg(
            F.count("user_id").alias("sent"),
            F.count_if(F.col("any_delivered") & _has_user()).alias("delivered"),
            F.count_if(F.col("any_clicked") & _has_user()).alias("clicked"),
        )
    )
    return g.select(
        "month",
        "product",
        "sent",
        "delivered",
        "clicked",
        percent("delivered", "sent").alias("delivery_rate"),
        percent("clicked", "sent").alias("click_rate"),
    )


def nudge_vs_activity(profile: DataFrame) -> DataFrame:
    """Messaged K per month, product and activity band, split by frequency band.

    ``profile`` has one row per K (NULL users included) with ``active_bucket``
    and ``freq_band``. Empty bands have no row.
    """
    band = F.col("freq_band")
    return profile.groupBy("month", "product", "active_bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(band == "low").alias("low_freq"),
        F.count_if(band == "med").alias("med_freq"),
        F.count_if(band == "high").alias("high_freq"),
    )


def campaign_perf(segmented: DataFrame) -> DataFrame:
    """Per month, product and campaign: users messaged and reached, clicks and message shares.

    ``segmented`` is the user-campaign rollup with each K's ``active_bucket``
    and ``freq_band`` (see ``segmented_rollup``). Shares are weighted by
    messages (undelivered included): 100 x messages in a band or band cell /
    all messages of the row, to one decimal.
    """
    msgs = F.col("messages")
    bucket, freq = F.col("active_bucket"), F.col("freq_band")
    cells = []
    for code, short in zip(C.ACTIVITY_BANDS, C.ACTIVITY_SHORT):
        cells.append(F.sum(F.when(bucket == code, msgs).otherwise(0)).alias(f"n_{short}_pct"))
    for code, short in zip(C.ACTIVITY_BANDS, C.ACTIVITY_SHORT):
        for f in C.FREQUENCY_BANDS:
            cond = (bucket == code) & (freq == f)
            cells.append(F.sum(F.when(cond, msgs).otherwise(0)).alias(f"n_{short}_{f}"))
    g = segmented.groupBy("month", "product", "campaign").agg(
        F.count("user_id").alias("sent"),
        F.count_if(F.col("any_delivered") & _has_user()).alias("delivered"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum(msgs).alias("n_all"),
        *cells,
    )
    return g.select(
        "month",
        "product",
        "campaign",
        "sent",
        "delivered",
        "clicks",
        *[percent(f"n_{c}", "n_all").alias(c) for c in C.SHARE_COLUMNS],
    )


def product_monthly_costs(rows: DataFrame) -> DataFrame:
    """Per month and product: messages sent and delivered, channel cost and share of the month's deliveries.

    Counts are messages, as in ``monthly_metrics``, and 'Unknown' is kept,
    so the products of a month add up to its row there. The cost is priced
    per product (exact decimal, rounded half away from zero), so rounded
    product costs need not add up to the month's rounded cost.
    """
    g = rows.groupBy("month", "product").agg(
        F.sum("messages").cast("long").alias("sent"),
        F.sum("delivered_messages").cast("long").alias("delivered"),
    )
    month_delivered = F.sum("delivered").over(Window.partitionBy("month"))
    return g.select(
        "month",
        "product",
        "sent",
        "delivered",
        channel_cost("delivered").alias("channel_cost"),
        percent("delivered", month_delivered).alias("delivered_share"),
    )


def monthly_counts(staged_messages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Messages per month in the log itself and in the facts, from one pass over the log.

    The log is counted per month and account first; an account with k mapping
    rows then counts k times in the facts, and one without any counts once.
    """
    accounts = staged_messages.groupBy(month_start("dispatched_at").alias("month"), "business_id").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if("delivered").alias("delivered")
    )
    products = mapping.groupBy("business_id").agg(F.count(F.lit(1)).alias("products"))
    times = F.coalesce("products", F.lit(1))
    return accounts.join(products, "business_id", "left").groupBy("month").agg(
        F.sum(F.col("sent") * times).alias("computed_sent"),
        F.sum(F.col("delivered") * times).alias("computed_delivered"),
        F.sum("sent").alias("logged_sent"),
    )


def monthly_sent_total(staged_messages: DataFrame) -> DataFrame:
    """Messages per calendar month of the log itself, before any product join."""
    return staged_messages.groupBy(month_start("dispatched_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total_sent")
    )
