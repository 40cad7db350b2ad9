"""The typed inputs every job starts from, read from a folder of Parquet tables.

The folder holds ``message_log``, ``account_products``, ``user_activity``,
``delivery_overrides`` and (optionally) ``sent_totals``, one
``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendlens.operators import audience, staging
from sendlens.sources import readers


def staged_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_messages(readers.read_message_log(spark, source_dir))


def staged_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_activity(readers.read_user_activity(spark, source_dir))


def mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.read_account_products(spark, source_dir)


def facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.message_facts(staged_messages(spark, source_dir), mapping(spark, source_dir))


def message_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.as_message_rows(facts(spark, source_dir))


def rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.user_campaign_rollup(facts(spark, source_dir))


def days(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.active_days(staged_activity(spark, source_dir))
