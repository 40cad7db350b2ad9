"""Column expressions shared by every job: parsing, flags, bands, rates, costs, text."""

from sendlens.functions.columns import (
    activity_band,
    activity_label,
    channel_cost,
    channel_cost_float,
    clicked_flag,
    day_bit,
    delivered_flag,
    distinct_days_in_month,
    exact_mean_tenths,
    frequency_band,
    lenient_int,
    month_from_label,
    month_label,
    month_start,
    percent,
    percent_half_even,
    platform_cost,
    platform_cost_float,
    strict_date,
    strict_timestamp,
    text_count,
    text_dollars,
    text_millions,
    text_percent,
    total_clicks,
)

__all__ = [
    "activity_band",
    "activity_label",
    "channel_cost",
    "channel_cost_float",
    "clicked_flag",
    "day_bit",
    "delivered_flag",
    "distinct_days_in_month",
    "exact_mean_tenths",
    "frequency_band",
    "lenient_int",
    "month_from_label",
    "month_label",
    "month_start",
    "percent",
    "percent_half_even",
    "platform_cost",
    "platform_cost_float",
    "strict_date",
    "strict_timestamp",
    "text_count",
    "text_dollars",
    "text_millions",
    "text_percent",
    "total_clicks",
]
