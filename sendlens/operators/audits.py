"""Data-quality audits of the raw inputs.

Each audit is a grouped aggregate over a raw table; lookups against the
product mapping use a size-checked broadcast, so the large logs are never
shuffled to meet the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.functions import lenient_int, month_start
from sendlens.operators.joins import broadcast_if_small

MESSAGE_COLUMNS = [
    "customer_external_id",
    "business_id",
    "sendout_name",
    "dispatched_at",
    "delivered",
    "button_responses",
    "link_clicks",
    "dispatch_date",
]
_COUNTERS = ("button_responses", "link_clicks")


def _lag_days() -> F.Column:
    return F.datediff(F.col("dispatch_date"), F.to_date(F.col("dispatched_at")))


def _bad_counter(name: str) -> F.Column:
    return F.col(name).isNotNull() & lenient_int(name).isNull()


def message_quality_profile(raw: DataFrame) -> DataFrame:
    """Per export date: rows, NULL counts, receipts, unparseable counters and the largest lag."""
    return raw.groupBy("dispatch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_external_id").isNull()).alias("null_user"),
        F.count_if(F.col("business_id").isNull()).alias("null_account"),
        F.count_if(F.col("sendout_name").isNull()).alias("null_campaign"),
        F.count_if(F.col("dispatched_at").isNull()).alias("null_time"),
        F.count(F.col("delivered")).alias("receipts"),
        F.count_if(_bad_counter("button_responses")).alias("bad_buttons"),
        F.count_if(_bad_counter("link_clicks")).alias("bad_links"),
        F.max(_lag_days()).cast("int").alias("max_lag_days"),
    )


def counter_value_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw text of both click counters with its parsed value and row count.

    Both counters are stacked in one pass and grouped once; parsing happens
    after grouping, on the distinct texts only.
    """
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("raw")) for c in _COUNTERS])
        ).alias("s")
    ).select("s.counter", "s.raw")
    g = stacked.groupBy("counter", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("counter", "raw", lenient_int("raw").alias("parsed"), "rows")


def repeated_message_rows(raw: DataFrame) -> DataFrame:
    """Groups of message rows identical in all eight columns that occur at least twice."""
    return (
        raw.groupBy(*MESSAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unmapped_accounts(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sending accounts whose messages get product 'Unknown', with the reason and volume.

    Reasons: 'null_account' (NULL business_id), 'no_mapping' (no mapping row),
    'null_product' (every mapping row has a NULL product).
    """
    per_account = raw.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("dispatched_at").alias("first_sent"),
        F.max("dispatched_at").alias("last_sent"),
    )
    mapped = mapping.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("mapping_rows"), F.count("product").alias("products")
    )
    j = per_account.join(broadcast_if_small(mapped), on="business_id", how="left")
    reason = (
        F.when(F.col("business_id").isNull(), F.lit("null_account"))
        .when(F.col("mapping_rows").isNull(), F.lit("no_mapping"))
        .when(F.col("products") == 0, F.lit("null_product"))
    )
    return (
        j.select("business_id", reason.alias("reason"), "messages", "first_sent", "last_sent")
        .where(F.col("reason").isNotNull())
    )


def account_product_conflicts(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Accounts listed more than once in the mapping, and the fact rows the repeats add.

    Messages are counted per account before they meet the mapping. Accounts
    without messages show 0, and a NULL account is a value of its own.
    """
    conflicts = (
        mapping.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("mapping_rows"),
            F.array_sort(F.collect_set("product")).alias("products"),
        )
        .where(F.col("mapping_rows") >= 2)
        .withColumnRenamed("business_id", "account")
    )
    counts = raw.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    joined = conflicts.join(counts, F.col("account").eqNullSafe(F.col("business_id")), "left")
    messages = F.coalesce("n", F.lit(0).cast("long"))
    return joined.select(
        F.col("account").alias("business_id"),
        "mapping_rows",
        "products",
        F.size("products").cast("long").alias("distinct_products"),
        messages.alias("messages"),
        (messages * (F.col("mapping_rows") - 1)).alias("extra_facts"),
    )


def late_dispatch_summary(raw: DataFrame) -> DataFrame:
    """Per export month and send month: messages and the largest send-to-export lag in days."""
    return raw.groupBy(
        month_start("dispatch_date").alias("export_month"),
        month_start("dispatched_at").alias("send_month"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(_lag_days()).cast("int").alias("max_lag_days"),
    )


def activity_quality_profile(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per activity month: rows, NULLs, odd phones, unmapped products, repeats and users.

    Rows are first grouped by all three columns (repeats collapse there, NULL
    equal to NULL), then by month, so repeated rows and distinct users come
    out of one two-level aggregation.
    """
    products = mapping.where(F.col("product").isNotNull()).select(
        F.col("product").alias("mapped_product"), F.lit(True).alias("is_mapped")
    ).distinct()
    per_row = raw.groupBy("user_phone", "product", "activity_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_row = per_row.join(
        broadcast_if_small(products), per_row["product"] == products["mapped_product"], "left"
    )
    phone, product, n = F.col("user_phone"), F.col("product"), F.col("n")
    odd_phone = phone.isNotNull() & ~phone.rlike(r"^\+[0-9]+\z")
    unknown = product.isNotNull() & F.col("is_mapped").isNull()
    return per_row.groupBy(month_start("activity_date").alias("month")).agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(phone.isNull(), n)), F.lit(0)).alias("null_user"),
        F.coalesce(F.sum(F.when(product.isNull(), n)), F.lit(0)).alias("null_product"),
        F.coalesce(F.sum(F.when(odd_phone, n)), F.lit(0)).alias("odd_phone"),
        F.coalesce(F.sum(F.when(unknown, n)), F.lit(0)).alias("unknown_product"),
        F.sum(n - 1).alias("repeated_rows"),
        F.count_distinct(phone).alias("users"),
    )


def campaign_name_variants(raw: DataFrame) -> DataFrame:
    """Campaign names equal after trimming spaces and lower-casing, when spelled two or more ways."""
    names = (
        raw.where(F.col("sendout_name").isNotNull())
        .groupBy("sendout_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return (
        names.groupBy(F.lower(F.trim(F.col("sendout_name"))).alias("norm_name"))
        .agg(
            F.array_sort(F.collect_list("sendout_name")).alias("names"),
            F.count(F.lit(1)).alias("spellings"),
            F.sum("messages").alias("messages"),
        )
        .where(F.col("spellings") >= 2)
    )


def activity_product_variants(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Activity products that match no mapped product exactly, with the one they probably mean."""
    mapped = mapping.where(F.col("product").isNotNull()).select("product").distinct()
    canon = mapped.groupBy(F.lower(F.trim("product")).alias("norm")).agg(
        F.count(F.lit(1)).alias("candidates"), F.max("product").alias("candidate")
    )
    used = (
        raw.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    unmatched = used.join(broadcast_if_small(mapped), on="product", how="left_anti")
    j = unmatched.join(
        broadcast_if_small(canon), F.lower(F.trim(unmatched["product"])) == canon["norm"], "left"
    )
    return j.select(
        "product",
        "rows",
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("canonical"),
    )
