"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, source_dir, "documents")
