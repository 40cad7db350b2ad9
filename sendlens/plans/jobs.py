"""One job per question, each a lazy DataFrame over a folder of input tables.

Every function takes ``(spark, source_dir)`` and returns the result without
collecting it. Jobs that write tables (the full build, the snapshot, the
staging jobs) live in :mod:`sendlens.plans.build` and
:mod:`sendlens.plans.snapshot`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.operators import analysis, approx, audience, audits, marts, reports
from sendlens.plans import inputs
from sendlens.sources import readers

# ---------------------------------------------------------------- staging and building blocks


def message_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each message joined to its account's product, with month, delivery flag and clicks."""
    return inputs.facts(spark, source_dir)


def active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct activity days per user, month and product."""
    return inputs.days(spark, source_dir).select("user_id", "month", "product", "days")


def nudged_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users messaged per month and product."""
    return audience.nudged_users(inputs.facts(spark, source_dir))


def nudge_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per user, month and product with the frequency band."""
    return audience.nudge_frequency(inputs.message_rows(spark, source_dir))


def monthly_sent_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per calendar month on the log itself, before any product join."""
    return marts.monthly_sent_total(inputs.staged_messages(spark, source_dir))


def user_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per messaged user, month and product."""
    return audience.user_month_profile(
        inputs.message_rows(spark, source_dir), inputs.days(spark, source_dir)
    )


# ---------------------------------------------------------------- marts


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: messages sent and delivered, delivery rate and both costs."""
    return marts.monthly_metrics(inputs.message_rows(spark, source_dir))


def funnel_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and known product: distinct users messaged, reached and clicking."""
    per_user = audience.user_month_totals(inputs.message_rows(spark, source_dir))
    return marts.funnel_by_product(per_user)


def nudge_vs_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messaged users per month, product and activity band, split by frequency band."""
    per_user = audience.user_month_totals(inputs.message_rows(spark, source_dir))
    profile = audience.with_activity(per_user, inputs.days(spark, source_dir))
    return marts.nudge_vs_activity(profile)


def campaign_perf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, product and campaign: users, clicks and audience shares."""
    seg = audience.segmented_rollup(
        inputs.rollup(spark, source_dir), inputs.days(spark, source_dir)
    )
    return marts.campaign_perf(seg)


# ---------------------------------------------------------------- analyses


def account_delivery_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: messages, deliveries, rate and recipients."""
    return analysis.account_delivery_stats(inputs.staged_messages(spark, source_dir))


def campaign_click_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, product and campaign: users messaged, reached and clicking."""
    return analysis.campaign_click_funnel(inputs.rollup(spark, source_dir))


def over_nudged_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with more than ten messages for one product in one month."""
    per_user = audience.user_month_totals(inputs.rollup(spark, source_dir), with_campaigns=True)
    profile = audience.with_activity(
        per_user.where(F.col("user_id").isNotNull() & (F.col("nudges") > C.MED_MAX_NUDGES)),
        inputs.days(spark, source_dir),
    )
    return analysis.over_nudged_users(profile, C.MED_MAX_NUDGES)


def active_day_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and product: messaged users by number of active days."""
    per_user = audience.user_month_totals(
        inputs.message_rows(spark, source_dir).where(F.col("user_id").isNotNull())
    )
    profile = audience.with_activity(per_user, inputs.days(spark, source_dir))
    return analysis.active_day_histogram(profile)


def nudge_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and product: users by number of messages received."""
    return analysis.nudge_histogram(
        audience.nudge_frequency(
            inputs.message_rows(spark, source_dir).where(F.col("user_id").isNotNull())
        )
    )


def recipient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recipient: messages, deliveries, months, campaigns, accounts and time span."""
    return analysis.recipient_summary(inputs.staged_messages(spark, source_dir))


def product_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity month and product: active users, user-days and users messaged."""
    return analysis.product_activity_summary(
        inputs.staged_activity(spark, source_dir),
        audience.nudged_users(inputs.facts(spark, source_dir)),
    )


# ---------------------------------------------------------------- approximate


def approx_funnel_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users messaged, reached and clicking per month and product."""
    return approx.approx_funnel_by_product(inputs.facts(spark, source_dir))


def approx_nudge_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and product: approximate percentiles of messages per user."""
    return approx.approx_nudge_quantiles(
        audience.nudge_frequency(
            inputs.message_rows(spark, source_dir).where(F.col("user_id").isNotNull())
        )
    )


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: exact messages and estimated recipients and reached recipients."""
    return approx.approx_campaign_reach(inputs.staged_messages(spark, source_dir))


# ---------------------------------------------------------------- audits


def message_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export date: incomplete, unparseable and late message rows."""
    return audits.message_quality_profile(readers.read_message_log(spark, source_dir))


def counter_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw counter text with its parsed value and count."""
    return audits.counter_value_audit(readers.read_message_log(spark, source_dir))


def repeated_message_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message rows exported more than once, with their number of copies."""
    return audits.repeated_message_rows(readers.read_message_log(spark, source_dir))


def unmapped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose messages end up under product 'Unknown', and why."""
    return audits.unmapped_accounts(
        readers.read_message_log(spark, source_dir), inputs.mapping(spark, source_dir)
    )


def account_product_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts listed more than once in the product mapping."""
    return audits.account_product_conflicts(
        readers.read_message_log(spark, source_dir), inputs.mapping(spark, source_dir)
    )


def late_dispatch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which send months each export month carries."""
    return audits.late_dispatch_summary(readers.read_message_log(spark, source_dir))


def activity_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity month: rows that cannot match messages or are repeated."""
    return audits.activity_quality_profile(
        readers.read_user_activity(spark, source_dir), inputs.mapping(spark, source_dir)
    )


def campaign_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign names that differ only in case or surrounding spaces."""
    return audits.campaign_name_variants(readers.read_message_log(spark, source_dir))


def activity_product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity product names that match no mapped product exactly."""
    return audits.activity_product_variants(
        readers.read_user_activity(spark, source_dir), inputs.mapping(spark, source_dir)
    )


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed monthly counts beside the externally reported figures."""
    return reports.delivery_reconciliation(
        marts.monthly_counts(inputs.staged_messages(spark, source_dir), inputs.mapping(spark, source_dir)),
        readers.read_delivery_overrides(spark, source_dir),
        readers.read_sent_totals(spark, source_dir),
    )


# ---------------------------------------------------------------- reports over the marts in ``marts_dir``, or computed on the spot


def _mart(spark: SparkSession, source_dir: str, name: str, marts_dir: str | None) -> DataFrame:
    return readers.read_mart(spark, marts_dir, name) if marts_dir else globals()[name](spark, source_dir)


def monthly_overview(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Reported delivered volume and costs for every month; no filter applies."""
    return reports.monthly_overview(
        _mart(spark, source_dir, "monthly_metrics", marts_dir),
        readers.read_delivery_overrides(spark, source_dir),
        readers.read_sent_totals(spark, source_dir),
    )


def monthly_overview_text(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """The monthly overview as chart labels ('2.5M', '$1,234')."""
    return reports.monthly_overview_text(monthly_overview(spark, source_dir, marts_dir))


def available_months(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Months a report user can choose, with long labels."""
    return reports.available_months(_mart(spark, source_dir, "funnel_by_product", marts_dir))


def available_products(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Products a report user can choose."""
    return reports.available_products(_mart(spark, source_dir, "funnel_by_product", marts_dir))


def funnel_report(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """Users messaged and reached per product over the chosen months, total last."""
    return reports.funnel_report(_mart(spark, source_dir, "funnel_by_product", marts_dir), selection.months)


def engagement_report(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """Activity band by frequency band for the chosen months and products."""
    return reports.engagement_report(
        _mart(spark, source_dir, "nudge_vs_activity", marts_dir), selection.months, selection.products
    )


def funnel_report_text(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """The funnel report as display text."""
    return reports.funnel_report_text(funnel_report(spark, source_dir, selection, marts_dir))


def engagement_report_text(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """The engagement table as display text."""
    return reports.engagement_report_text(engagement_report(spark, source_dir, selection, marts_dir))


def engagement_stack(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """Stacked-bar data of the engagement table."""
    return reports.engagement_stack(
        _mart(spark, source_dir, "nudge_vs_activity", marts_dir), selection.months, selection.products
    )


def engagement_by_month(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """The engagement table month by month for all known products."""
    return reports.engagement_by_month(_mart(spark, source_dir, "nudge_vs_activity", marts_dir))


def campaign_report(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """Per campaign over the chosen months and products."""
    return reports.campaign_report(
        _mart(spark, source_dir, "campaign_perf", marts_dir), selection.months, selection.products
    )


def campaign_report_text(
    spark: SparkSession,
    source_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
    marts_dir: str | None = None,
) -> DataFrame:
    """The campaign report as display text."""
    return reports.campaign_report_text(campaign_report(spark, source_dir, selection, marts_dir))


def campaign_report_by_name(
    spark: SparkSession, source_dir: str, selection: C.Selection = C.STANDARD_SELECTION
) -> DataFrame:
    """The campaign report with names merged by their trimmed, lower-cased form.

    Exports spell one campaign several ways (case, surrounding spaces). Here
    the facts take the normal form of the name before anything is counted,
    so a user messaged under two spellings counts once per month and product.
    """
    facts = inputs.facts(spark, source_dir).withColumn("campaign", F.lower(F.trim("campaign")))
    seg = audience.segmented_rollup(audience.user_campaign_rollup(facts), inputs.days(spark, source_dir))
    return reports.campaign_report(marts.campaign_perf(seg), selection.months, selection.products)


def product_monthly_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and product: messages, deliveries, channel cost and share of the month's deliveries."""
    return marts.product_monthly_costs(inputs.message_rows(spark, source_dir))


def funnel_month_over_month(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Users reached per product and month against the previous calendar month."""
    return reports.funnel_month_over_month(_mart(spark, source_dir, "funnel_by_product", marts_dir))
