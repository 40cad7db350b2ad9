"""Dashboard reports computed from the marts.

Reports read only the small marts, filter them by the chosen months and
products (the filters reach the Parquet scan), re-aggregate and order them.
They return DataFrames and leave collecting to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.functions import (
    channel_cost,
    channel_cost_float,
    exact_mean_tenths,
    month_label,
    percent,
    percent_half_even,
    platform_cost_float,
    text_count,
    text_dollars,
    text_millions,
    text_percent,
)
from sendlens.operators.joins import broadcast_if_small


# ---------------------------------------------------------------- filters


def filter_months(df: DataFrame, months: Iterable | None) -> DataFrame:
    """Keep the chosen months (need not be adjacent); None keeps all, [] keeps none."""
    if months is None:
        return df
    return df.where(F.col("month").isin(list(months)))


def filter_products(df: DataFrame, products: Iterable[str] | None) -> DataFrame:
    """Keep the chosen products, compared exactly; None keeps all, [] keeps none.

    None means every product the funnel offers, which never includes
    'Unknown'.
    """
    if products is None:
        return df.where(F.col("product") != F.lit(C.UNKNOWN_PRODUCT))
    return df.where(F.col("product").isin(list(products)))


def unique_by_month(lookup: DataFrame, value: str, table: str) -> DataFrame:
    """One row per month of a monthly lookup table; a repeated month fails the job."""
    n = F.count(F.lit(1))
    return lookup.groupBy("month").agg(
        F.when(n > 1, F.raise_error(F.lit(f"{table} lists a month more than once")))
        .otherwise(F.max(value))
        .alias(value)
    )


# ---------------------------------------------------------------- monthly overview


def monthly_overview(
    monthly: DataFrame, overrides: DataFrame, sent_totals: DataFrame | None
) -> DataFrame:
    """Delivered volume and costs for every month of the monthly mart, ascending, NULL last.

    The delivered figure is the externally reported one, 0 for a month
    without it; costs are priced in double precision and rounded half to
    even. ``sent_total`` falls back to ``delivered`` when the totals table,
    its month or its value is missing. No filter applies.
    """
    base = monthly.select("month")
    ov = unique_by_month(overrides, "delivered", "delivery_overrides")
    df = base.join(broadcast_if_small(ov), on="month", how="left")
    df = df.withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(0)).cast("long"))
    if sent_totals is not None:
        st = unique_by_month(sent_totals, "total_sent", "sent_totals")
        df = df.join(broadcast_if_small(st), on="month", how="left")
    else:
        df = df.withColumn("total_sent", F.lit(None).cast("long"))
    return df.select(
        "month",
        month_label("month", "short").alias("label"),
        "delivered",
        channel_cost_float("delivered").alias("channel_cost"),
        platform_cost_float("delivered").alias("platform_cost"),
        F.coalesce(F.col("total_sent"), F.col("delivered")).cast("long").alias("sent_total"),
    ).orderBy(F.asc_nulls_last("month"))


def monthly_overview_text(overview: DataFrame) -> DataFrame:
    """The monthly overview as chart labels: volumes in millions, costs in dollars; order is kept."""
    return overview.select(
        "month",
        "label",
        text_millions("delivered").alias("delivered"),
        text_dollars("channel_cost").alias("channel_cost"),
        text_dollars("platform_cost").alias("platform_cost"),
        text_millions("sent_total").alias("sent_total"),
    )


# ---------------------------------------------------------------- pickers


def available_months(funnel: DataFrame) -> DataFrame:
    """Distinct months of the funnel mart with their long labels, ascending, NULL last."""
    return (
        funnel.select("month")
        .distinct()
        .select("month", month_label("month", "long").alias("label"))
        .orderBy(F.asc_nulls_last("month"))
    )


def available_products(funnel: DataFrame) -> DataFrame:
    """Distinct products of the funnel mart, ascending by code point."""
    return funnel.select("product").distinct().orderBy(F.asc_nulls_last("product"))


# ---------------------------------------------------------------- funnel report


def funnel_report(funnel: DataFrame, months: Iterable | None) -> DataFrame:
    """Users messaged and reached per product over the chosen months, then a 'Total' row.

    Only the month filter applies. Products are ranked by summed users
    messaged (ties by name); the total row comes last even when a product is
    itself called 'Total'. Product rates round half away from zero; the
    total's rate is a double rounded half to even.
    """
    sel = filter_months(funnel, months).select("product", "sent", "delivered")
    per_product = sel.groupBy("product").agg(
        F.sum("sent").cast("long").alias("sent"), F.sum("delivered").cast("long").alias("delivered")
    )
    per_product = per_product.select(
        "product",
        "sent",
        "delivered",
        percent("delivered", "sent").alias("delivery_rate"),
        F.lit(0).alias("is_total"),
    )
    total = sel.agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("sent"),
        F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("delivered"),
    ).select(
        F.lit(C.TOTAL_LABEL).alias("product"),
        "sent",
        "delivered",
        percent_half_even("delivered", "sent").alias("delivery_rate"),
        F.lit(1).alias("is_total"),
    )
    return (
        per_product.unionByName(total)
        .orderBy("is_total", F.desc("sent"), F.asc_nulls_last("product"))
        .drop("is_total")
    )


# ---------------------------------------------------------------- engagement


def _band_rows(sums: dict[str, dict[str, Column]]) -> Column:
    """An array of one struct per activity band with its three frequency counts."""
    rows = []
    for i, code in enumerate(C.ACTIVITY_BANDS):
        rows.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(C.ACTIVITY_LABELS[i]).alias("band"),
                *[sums[code][f].alias(f"{f}_freq") for f in C.FREQUENCY_BANDS],
            )
        )
    return F.array(*rows)


def _band_sums() -> tuple[list[Column], dict[str, dict[str, Column]]]:
    aggs, refs = [], {}
    for code in C.ACTIVITY_BANDS:
        refs[code] = {}
        for f in C.FREQUENCY_BANDS:
            name = f"s_{C.ACTIVITY_BANDS.index(code)}_{f}"
            aggs.append(
                F.coalesce(
                    F.sum(F.when(F.col("active_bucket") == code, F.col(f"{f}_freq"))), F.lit(0)
                )
                .cast("long")
                .alias(name)
            )
            refs[code][f] = F.col(name)
    return aggs, refs


def _engagement_columns(total_of_all: Column) -> list[Column]:
    total = F.col("low_freq") + F.col("med_freq") + F.col("high_freq")
    return [
        "band",
        "low_freq",
        "med_freq",
        "high_freq",
        total.alias("total"),
        F.when(total > 0, total * F.lit(100.0) / total_of_all).alias("share_pct"),
    ]


def engagement_report(
    nudge_mart: DataFrame, months: Iterable | None, products: Iterable[str] | None
) -> DataFrame:
    """The 3 x 3 table of messaged users by activity band and frequency band.

    Exactly three rows in band order, zero-filled; ``share_pct`` is each
    band's unrounded share of all users, NULL for an empty band.
    """
    sel = filter_products(filter_months(nudge_mart, months), products)
    aggs, refs = _band_sums()
    one = sel.agg(*aggs)
    rows = one.select(F.explode(_band_rows(refs)).alias("r")).select("r.*")
    all_total = F.sum(F.col("low_freq") + F.col("med_freq") + F.col("high_freq")).over(
        Window.partitionBy()
    )
    return rows.select("ordinal", *_engagement_columns(all_total)).orderBy("ordinal").drop("ordinal")


def engagement_stack(
    nudge_mart: DataFrame, months: Iterable | None, products: Iterable[str] | None
) -> DataFrame:
    """Chart data: per activity band and frequency band, users and the users of lower bands."""
    sel = filter_products(filter_months(nudge_mart, months), products)
    aggs, refs = _band_sums()
    one = sel.agg(*aggs)
    rows = []
    for i, code in enumerate(C.ACTIVITY_BANDS):
        below = F.lit(0).cast("long")
        for j, f in enumerate(C.FREQUENCY_BANDS):
            rows.append(
                F.struct(
                    F.lit(i * 3 + j).alias("ordinal"),
                    F.lit(C.ACTIVITY_LABELS[i]).alias("band"),
                    F.lit(f).alias("freq_band"),
                    refs[code][f].alias("users"),
                    below.alias("users_below"),
                )
            )
            below = below + refs[code][f]
    return (
        one.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.*")
        .orderBy("ordinal")
        .drop("ordinal")
    )


def engagement_by_month(nudge_mart: DataFrame) -> DataFrame:
    """The engagement table for every non-NULL month over all known products.

    Three rows per month with data, zero-filled; shares are of the month's users.
    """
    sel = filter_products(nudge_mart.where(F.col("month").isNotNull()), None)
    aggs, refs = _band_sums()
    per_month = sel.groupBy("month").agg(*aggs)
    rows = per_month.select("month", F.explode(_band_rows(refs)).alias("r")).select("month", "r.*")
    month_total = F.sum(F.col("low_freq") + F.col("med_freq") + F.col("high_freq")).over(
        Window.partitionBy("month")
    )
    return rows.select("month", *_engagement_columns(month_total))


# ---------------------------------------------------------------- campaigns


def campaign_report(
    campaign_mart: DataFrame, months: Iterable | None, products: Iterable[str] | None
) -> DataFrame:
    """Per campaign over the selection: users messaged and reached, rate, cost and mean shares.

    Counts are sums of the mart's distinct-user counts. The cost prices the
    users reached at the blended channel tariff, exactly. Each share is the
    unweighted mean of the selected rows' one-decimal shares, computed
    exactly in tenths. Ordered by users messaged descending, then campaign
    name, NULL last.
    """
    sel = filter_products(filter_months(campaign_mart, months), products)
    share_aggs = []
    for c in C.SHARE_COLUMNS:
        share_aggs.append(F.sum(F.round(F.col(c) * 10.0, 0).cast("long")).alias(f"t_{c}"))
        share_aggs.append(F.count(c).alias(f"n_{c}"))
    g = sel.groupBy("campaign").agg(
        F.sum("sent").cast("long").alias("sent"),
        F.sum("delivered").cast("long").alias("delivered"),
        *share_aggs,
    )
    return g.select(
        "campaign",
        "sent",
        "delivered",
        percent("delivered", "sent").alias("delivery_rate"),
        channel_cost("delivered").alias("cost"),
        *[exact_mean_tenths(f"t_{c}", f"n_{c}").alias(c) for c in C.SHARE_COLUMNS],
    ).orderBy(F.desc("sent"), F.asc_nulls_last("campaign"))


def campaign_report_text(report: DataFrame) -> DataFrame:
    """The campaign report with every figure as display text; order is kept."""
    return report.select(
        "campaign",
        text_count("sent").alias("sent"),
        text_count("delivered").alias("delivered"),
        text_percent("delivery_rate").alias("delivery_rate"),
        text_dollars("cost").alias("cost"),
        *[text_percent(c).alias(c) for c in C.SHARE_COLUMNS],
    )


def funnel_report_text(report: DataFrame) -> DataFrame:
    """The funnel report as display text ('1,234', '66.7%'); order is kept."""
    return report.select(
        "product",
        text_count("sent").alias("sent"),
        text_count("delivered").alias("delivered"),
        text_percent("delivery_rate").alias("delivery_rate"),
    )


def engagement_report_text(report: DataFrame) -> DataFrame:
    """The engagement table as display text: counts with separators, shares with one decimal."""
    return report.select(
        "band",
        *[text_count(c).alias(c) for c in ("low_freq", "med_freq", "high_freq", "total")],
        text_percent("share_pct").alias("share_pct"),
    )


# ---------------------------------------------------------------- trends


def funnel_month_over_month(funnel: DataFrame) -> DataFrame:
    """Users reached per product and month beside the previous calendar month's figure."""
    rows = funnel.where(F.col("month").isNotNull()).select("product", "month", "delivered")
    w = Window.partitionBy("product").orderBy("month")
    prev_month, prev_delivered = F.lag("month").over(w), F.lag("delivered").over(w)
    is_adjacent = prev_month == F.add_months(F.col("month"), -1)
    out = rows.select(
        "product",
        "month",
        "delivered",
        F.when(is_adjacent, prev_delivered).alias("prev_delivered"),
    )
    return out.withColumn("delivered_change", F.col("delivered") - F.col("prev_delivered"))


def delivery_reconciliation(
    counts: DataFrame, overrides: DataFrame, sent_totals: DataFrame | None
) -> DataFrame:
    """Computed message and delivery counts per month beside the reported figures.

    ``counts`` has the computed figures per month (see ``marts.monthly_counts``).
    Every month found in any of the tables shows, NULL as one month. A month that
    ``sent_totals`` lists with different values has one row for each of them.
    """
    overrides = unique_by_month(overrides, "delivered", "delivery_overrides")
    if sent_totals is None:
        sent_totals = overrides.select("month", F.lit(None).cast("long").alias("total_sent")).limit(0)
    totals = sent_totals.select(F.col("month").alias("of"), "total_sent").distinct()

    computed = ("computed_sent", "computed_delivered", "logged_sent")
    stacked = (
        counts.unionByName(overrides.withColumnRenamed("delivered", "override_delivered"), allowMissingColumns=True)
        .unionByName(totals.select(F.col("of").alias("month")), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in computed],
            F.max("override_delivered").alias("override_delivered"),
        )
    )
    return stacked.join(totals, F.col("month").eqNullSafe(F.col("of")), "left").select(
        "month",
        *computed,
        "override_delivered",
        "total_sent",
        (F.col("override_delivered") - F.col("computed_delivered")).alias("delivered_gap"),
    )
