"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from sendlens.sources.workspace import new_work_dir, remove_own_dir


class Scratch:
    """Tables written by one run, so that later steps read them instead of recomputing.

    A written table also cuts lineage: when an executor is lost, its work is redone
    from the files. ``drop`` deletes a table that no returned DataFrame reads any more.
    """

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._numbers = count()
        self._paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        path = f"{self.root}/t{next(self._numbers)}"
        self._paths.append(path)
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        remove_own_dir(self.spark, stored.scratch_path)

    def keep_only(self, *stored: DataFrame) -> None:
        """Delete this run's other tables."""
        for path in set(self._paths) - {s.scratch_path for s in stored}:
            remove_own_dir(self.spark, path)
        self._paths = [p for p in self._paths if p in {s.scratch_path for s in stored}]
