"""A small hand-built dataset whose marts and reports are worked out by hand.

All rows are made up for the tests. Products are 'Alpha' and 'Beta'; the
data covers January, February and July 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

S = T.StringType()
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(n, S)
        for n in (
            "customer_external_id",
            "business_id",
            "sendout_name",
            "dispatched_at",
            "delivered",
            "button_responses",
            "link_clicks",
        )
    ]
    + [T.StructField("dispatch_date", T.DateType())]
)

# (copies, user, account, campaign, sent at, receipt, buttons, links)
MESSAGES = [
    (4, "u1", "b1", "welcome", "2025-01-05 10:00:00", "ok", "1", "0"),
    (1, "u1", "b3", "promo", "2025-01-31 23:59:59", None, "0", "0"),
    (4, "u2", "b1", "welcome", "2025-01-06 10:00:00", "false", "2", None),
    (11, "u3", "b1", "promo", "2025-01-07 10:00:00", "ok", "0", "0"),
    (10, "u4", "b1", "promo", "2025-01-08 10:00:00", None, "0", "1"),
    (1, None, "b1", "welcome", "2025-01-09 10:00:00", "ok", "0", "0"),
    (1, "u1", "b2", "welcome", "2025-01-10 10:00:00", "ok", "n/a", "1"),
    (1, "u5", "b9", "promo", "2025-01-11 10:00:00", "ok", "0", "0"),
    (1, "u6", "b4", "promo", "2025-01-12 10:00:00", None, "0", "0"),
    (1, "u1", "b1", "welcome", "2025-02-01 00:00:00", "ok", "1.0", "1"),
    (1, "u2", "b1", None, "2025-02-02 10:00:00", None, "0", "0"),
    (1, "u3", "b2", "promo", "2025-07-01 10:00:00", "ok", "0", "0"),
]

MAPPING = [("b1", "Alpha"), ("b2", "Beta"), ("b3", "Alpha"), ("b4", None)]

# (user, product, first day, last day): one activity row per day in the range.
ACTIVITY = [
    ("u1", "Alpha", "2025-01-01", "2025-01-10"),
    ("u1", "Alpha", "2025-01-10", "2025-01-10"),
    ("u2", "Alpha", "2025-01-01", "2025-01-11"),
    ("u4", "Alpha", "2025-01-02", "2025-01-02"),
    ("u3", "Beta", "2025-01-03", "2025-01-03"),
    ("u7", "Alpha", "2025-01-05", "2025-01-05"),
    (None, "Alpha", "2025-01-06", "2025-01-06"),
    ("u1", "Alpha", "2025-02-03", "2025-02-03"),
]

OVERRIDES = [(dt.date(2025, 1, 1), 1_000_000), (dt.date(2025, 2, 1), 200_000), (dt.date(2025, 12, 1), 5)]
TOTALS = [(dt.date(2025, 1, 1), 1_200_000), (dt.date(2025, 2, 1), None)]


def message_rows(messages=MESSAGES):
    rows = []
    for copies, user, acct, camp, at, receipt, b, link in messages:
        day = dt.date.fromisoformat(at[:10]) if at else dt.date(2025, 1, 1)
        rows += [(user, acct, camp, at, receipt, b, link, day)] * copies
    return rows


def activity_rows(activity=ACTIVITY):
    rows = []
    for user, product, first, last in activity:
        d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        while d <= end:
            rows.append((user, product, d))
            d += dt.timedelta(days=1)
    return rows


def write_tables(
    spark: SparkSession,
    folder: str,
    messages=MESSAGES,
    mapping=MAPPING,
    activity=ACTIVITY,
    overrides=OVERRIDES,
    totals=TOTALS,
    typed_times: bool = False,
) -> str:
    """Write the five input tables as ``<folder>/<name>.parquet``; returns ``folder``.

    With ``typed_times`` send and activity times are stored as timestamps
    without zone, as real exports store them; otherwise send times are text.
    """
    msgs = spark.createDataFrame(message_rows(messages), MESSAGE_SCHEMA)
    if typed_times:
        msgs = msgs.withColumn("dispatched_at", msgs["dispatched_at"].cast("timestamp_ntz"))
    msgs.write.parquet(f"{folder}/message_log.parquet")
    spark.createDataFrame(mapping, "business_id string, product string").write.parquet(
        f"{folder}/account_products.parquet"
    )
    acts = spark.createDataFrame(activity_rows(activity), "user_phone string, product string, activity_date date")
    if typed_times:
        acts = acts.withColumn("activity_date", acts["activity_date"].cast("timestamp_ntz"))
    acts.write.parquet(f"{folder}/user_activity.parquet")
    spark.createDataFrame(overrides, "month date, delivered long").write.parquet(f"{folder}/delivery_overrides.parquet")
    if totals is not None:
        spark.createDataFrame(totals, "month date, total_sent long").write.parquet(f"{folder}/sent_totals.parquet")
    return folder
