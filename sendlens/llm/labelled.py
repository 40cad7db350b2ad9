"""Labelled documents for training, kept apart from held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, never teaches a classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label) of the rows that may be learnt from; ids with contradicting labels are left out."""
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return known.groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("other")).where("label = other").drop("other")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: int, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` documents with this training label, picked by hash of the id."""
    chosen = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
