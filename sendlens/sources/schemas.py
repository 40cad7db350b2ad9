"""Declared schemas of the raw inputs, the staged tables and the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sendlens import config as C

S, D, TS, B, L, I, DB = (
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw message log as exported: counters and receipts are text.
MESSAGE_LOG = _schema(
    ("customer_external_id", S),
    ("business_id", S),
    ("sendout_name", S),
    ("dispatched_at", TS),
    ("delivered", S),
    ("button_responses", S),
    ("link_clicks", S),
    ("dispatch_date", D),
)
MESSAGE_REQUIRED = tuple(f.name for f in MESSAGE_LOG.fields[:7])

ACCOUNT_PRODUCTS = _schema(("business_id", S), ("product", S))
ACTIVITY_LOG = _schema(("user_phone", S), ("product", S), ("activity_date", TS))
DELIVERY_OVERRIDES = _schema(("month", D), ("delivered", L))
SENT_TOTALS = _schema(("month", D), ("total_sent", L))

STAGED_MESSAGES = _schema(
    ("user_id", S),
    ("business_id", S),
    ("campaign", S),
    ("dispatched_at", TS),
    ("dispatch_date", D),
    ("delivered", B),
    ("button_responses", I),
    ("link_clicks", I),
)
STAGED_ACTIVITY = _schema(("user_id", S), ("product", S), ("activity_date", D), ("month", D))

MONTHLY_METRICS = _schema(
    ("month", D),
    ("sent", L),
    ("delivered", L),
    ("delivery_rate", DB),
    ("channel_cost", L),
    ("platform_cost", L),
)
FUNNEL_BY_PRODUCT = _schema(
    ("month", D),
    ("product", S),
    ("sent", L),
    ("delivered", L),
    ("clicked", L),
    ("delivery_rate", DB),
    ("click_rate", DB),
)
NUDGE_VS_ACTIVITY = _schema(
    ("month", D),
    ("product", S),
    ("active_bucket", S),
    ("users", L),
    ("low_freq", L),
    ("med_freq", L),
    ("high_freq", L),
)
CAMPAIGN_PERF = _schema(
    ("month", D),
    ("product", S),
    ("campaign", S),
    ("sent", L),
    ("delivered", L),
    ("clicks", L),
    *[(c, DB) for c in C.SHARE_COLUMNS],
)

MART_SCHEMAS = {
    "monthly_metrics": MONTHLY_METRICS,
    "funnel_by_product": FUNNEL_BY_PRODUCT,
    "nudge_vs_activity": NUDGE_VS_ACTIVITY,
    "campaign_perf": CAMPAIGN_PERF,
}
MART_NAMES = tuple(MART_SCHEMAS)
MART_KEYS = {
    "monthly_metrics": ["month"],
    "funnel_by_product": ["month", "product"],
    "nudge_vs_activity": ["month", "product", "active_bucket"],
    "campaign_perf": ["month", "product", "campaign"],
}


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], table: str) -> DataFrame:
    """Fail with a clear message when any required column is missing; return df unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df
