"""Readers for the raw inputs (Parquet) and for stored marts.

Raw inputs are read with the schema stored in the files, so that a missing
column is detected instead of being filled with NULLs; the staging step then
checks the required columns and casts them to the declared types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sendlens.sources import schemas
from sendlens.sources.store import Store


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_message_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw outbound message log, one row per message."""
    return read_table(spark, source_dir, "message_log")


def read_account_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account-to-product mapping (not unique on business_id)."""
    df = read_table(spark, source_dir, "account_products")
    schemas.require_columns(df, ("business_id", "product"), "account_products")
    return df.select("business_id", "product")


def read_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw product activity log, one row per activity record."""
    return read_table(spark, source_dir, "user_activity")


def read_delivery_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Externally reported delivered volume per month."""
    df = read_table(spark, source_dir, "delivery_overrides")
    schemas.require_columns(df, ("month", "delivered"), "delivery_overrides")
    return df.select(df["month"].cast("date"), df["delivered"].cast("long"))


def read_optional_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table that may not exist; None when the path is missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_sent_totals(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Externally reported sent volume per month, or None when the table is absent."""
    df = read_optional_table(spark, f"{source_dir.rstrip('/')}/sent_totals.parquet")
    if df is None:
        return None
    schemas.require_columns(df, ("month", "total_sent"), "sent_totals")
    return df.select(df["month"].cast("date"), df["total_sent"].cast("long"))


def scan_partitioned_messages(spark: SparkSession, root: str, file_name: str = "data_0.parquet") -> DataFrame:
    """Read a message export laid out as ``<root>/dispatch_date=<date>/<file>``.

    Only the file of that name in each folder is input (a pattern takes several); ``dispatch_date``
    becomes a column and filters on it skip whole folders.
    """
    root = root.rstrip("/")
    return spark.read.option("basePath", root).parquet(f"{root}/dispatch_date=*/{file_name}")


def scan_activity_files(spark: SparkSession, root: str, file_name: str = "activity_data_*.parquet") -> DataFrame:
    """Read an activity export that lies in several files ``<root>/<file>``; other files are not input."""
    return spark.read.parquet(f"{root.rstrip('/')}/{file_name}")


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """Read a stored mart by name with its declared schema."""
    return Store(spark, marts_dir).read(name, schema=schemas.MART_SCHEMAS[name])
