"""Streaming sources: export batches dropped as Parquet files into a folder.

Schemas are declared, so a stream keeps its shape whatever arrives. Spark
fills a column that a file lacks with NULLs, which would pass for real ones;
:class:`FileCheck` stops the stream at such a file instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.sources import schemas, workspace


class FileCheck:
    """Fails if a Parquet file that has arrived in ``folder`` lacks a required column.

    Each file's own schema is read once, from its footer. Streams call the check before they
    handle a batch, so nothing of a batch with such a file is written.
    """

    def __init__(self, spark: SparkSession, folder: str, required: Iterable[str], table: str):
        self.spark, self.folder, self.required, self.table = spark, folder, tuple(required), table
        self.passed: set[str] = set()

    def __call__(self) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in workspace.matching_files(self.spark, self.folder):
            if path in self.passed or not path.endswith(".parquet"):
                continue
            source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
            reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
            try:
                schema = reader.getFileMetaData().getSchema()
                missing = [c for c in self.required if not schema.containsField(c)]
            finally:
                reader.close()
            if missing:
                raise ValueError(f"{self.table} is missing required column(s): {', '.join(missing)} in {path}")
            self.passed.add(path)


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw message rows from the Parquet files arriving in ``folder``.

    A batch takes all files that are there, unless ``files_per_batch`` limits them.
    """
    reader = spark.readStream.schema(schemas.MESSAGE_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def activity_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw activity rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.ACTIVITY_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# Columns of the tagged union of both logs: one stream carrying either kind of row.
_UNION_FIELDS = [f.name for f in schemas.MESSAGE_LOG.fields] + ["user_phone", "product", "activity_date"]


def tagged_union(messages: DataFrame | None, activity: DataFrame | None) -> DataFrame:
    """Both raw logs as one stream; ``kind`` is 'message' or 'activity'."""
    types = {f.name: f.dataType for f in schemas.MESSAGE_LOG.fields + schemas.ACTIVITY_LOG.fields}
    parts = []
    for kind, df in (("message", messages), ("activity", activity)):
        if df is None:
            continue
        cols = [
            (F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c)
            for c in _UNION_FIELDS
        ]
        parts.append(df.select(F.lit(kind).alias("kind"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
