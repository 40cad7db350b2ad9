"""Stored tables that change in one step.

A store is a folder with one subfolder per table and ``commits``, a row of small files numbered
from 1. Each commit names the folders that hold every table's rows from then on. New rows always go
to a new folder, which nobody reads before its commit is there, so

- several tables change together or not at all, and a failed job leaves all of them as they were;
- a reader keeps the rows it began with, and every earlier commit stays readable;
- of two jobs that start from the same commit only one can add the next; the other fails.

Nothing is deleted. :meth:`Store.unused_since` lists folders that only old commits name, for
whoever keeps house.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sendlens.sources import workspace

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL key


def in_few_files(rows: DataFrame, *keys: str) -> DataFrame:
    """Gather the rows of each ``month`` (and further keys), so that small months take one file and large ones a few."""
    return rows.hint("rebalance", *keys, "month")


@dataclass(frozen=True)
class Folder:
    """A folder with some of a table's rows; ``month`` is None unless the table is kept by month."""

    path: str
    month: str | None
    files: int
    bytes: int


@dataclass
class Table:
    schema: dict
    folders: list[Folder]

    def outside(self, months: Iterable[str]) -> list[Folder]:
        """The folders of all other months."""
        months = set(months)
        return [f for f in self.folders if f.month not in months]


@dataclass
class Commit:
    """What the store held after ``number`` changes; ``notes`` are the writer's own."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Store:
    """The tables under one folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._last = Commit()  # the last commit that this object has seen

    def numbers(self) -> list[int]:
        """All commits so far, oldest first."""
        names = workspace.file_sizes(self.spark, f"{self.root}/commits")
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith("."))

    def commit(self, number: int | None = None) -> Commit:
        """The given commit, or the last one; an empty one before the first."""
        if number is None:
            number = self._last.number or max(self.numbers(), default=0)
            while number and workspace.path_exists(self.spark, self._file(number + 1)):
                number += 1
        if number == self._last.number:
            return self._last
        held = json.loads(workspace.read_file(self.spark, self._file(number)))
        tables = {name: Table(t["schema"], [Folder(**f) for f in t["folders"]]) for name, t in held["tables"].items()}
        found = Commit(number, tables, held["notes"])
        self._last = max(self._last, found, key=lambda c: c.number)
        return found

    def _file(self, number: int) -> str:
        return f"{self.root}/commits/{number:010d}.json"

    def write(self, name: str, rows: DataFrame, by_month: bool = False) -> Table:
        """Write rows that become part of a table only with a commit.

        ``by_month`` keeps them in a folder per value of ``month``, so that months can be
        replaced one by one and readers skip those they do not need.
        """
        return Table(rows.schema.jsonValue(), self._write(name, rows, ["month"] if by_month else []))

    def write_batches(self, name: str, rows: DataFrame) -> dict[int, Table]:
        """:meth:`write` by month for many commits at once: a table per value of ``batch``."""
        schema, out = rows.drop("batch").schema.jsonValue(), {}
        for folder in self._write(name, rows, ["batch", "month"]):
            batch = int(folder.path.split("/batch=")[1].split("/")[0])
            out.setdefault(batch, Table(schema, [])).folders.append(folder)
        return out

    def _write(self, name: str, rows: DataFrame, keys: list[str]) -> list[Folder]:
        path = f"{name}/version=v{uuid.uuid4().hex[:16]}"
        writer = rows.write.partitionBy(*keys) if keys else rows.write
        try:
            writer.parquet(f"{self.root}/{path}")
        except Exception:
            workspace.remove_own_dir(self.spark, f"{self.root}/{path}")
            raise
        sizes = workspace.file_sizes(self.spark, f"{self.root}/{path}", deep=True)
        found: dict[str, list[int]] = {}
        for file, size in sizes.items():
            folder, _, part = file.rpartition("/")
            if not part.startswith(("_", ".")):
                found.setdefault(folder, []).append(size)
        return [
            Folder(f"{path}/{folder}".rstrip("/"), folder.rpartition("month=")[2] if keys else None, len(s), sum(s))
            for folder, s in sorted(found.items())
        ]

    def write_all(self, tables: dict[str, DataFrame], by_month: bool = False) -> dict[str, Table]:
        """:meth:`write` for several tables at once; small ones leave cores idle when written in turn."""
        with ThreadPoolExecutor(4) as pool:
            return dict(zip(tables, pool.map(lambda name: self.write(name, tables[name], by_month), tables)))

    def publish(self, before: Commit, tables: dict[str, Table], notes: dict | None = None) -> Commit:
        """Make ``tables`` visible, in one step; other tables and notes stay as in ``before``."""
        after = Commit(before.number + 1, before.tables | tables, before.notes | (notes or {}))
        try:
            workspace.write_new_file(self.spark, self._file(after.number), json.dumps(asdict(after)))
        except FileExistsError:
            raise RuntimeError(f"another job has changed {self.root} in the meantime; run this one again") from None
        self._last = after
        return after

    def replace(self, tables: dict[str, DataFrame], notes: dict | None = None, by_month: bool = False) -> Commit:
        """Replace whole tables together."""
        before = self.commit()
        return self.publish(before, self.write_all(tables, by_month), notes)

    def read(self, name: str, commit: Commit | None = None, schema: T.StructType | None = None) -> DataFrame:
        """A table as of a commit (default: now). An absent table is empty if ``schema`` is given."""
        table = (commit or self.commit()).tables.get(name)
        if table is None and schema is None:
            raise ValueError(f"{self.root} holds no table {name}")
        schema = schema or T.StructType.fromJson(table.schema)
        if table is None or not table.folders:
            return self.spark.createDataFrame([], schema)
        paths: dict[int, list[str]] = {}  # by depth: one read takes only folders with the same keys
        for folder in table.folders:
            paths.setdefault(folder.path.count("/"), []).append(f"{self.root}/{folder.path}")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reduce(DataFrame.unionByName, (reader.parquet(*p).select(*schema.fieldNames()) for p in paths.values()))

    def unused_since(self, number: int) -> list[str]:
        """Folders that only commits before ``number`` name."""
        named = [{f.path for t in self.commit(n).tables.values() for f in t.folders} for n in self.numbers()]
        kept = set().union(*(f for n, f in zip(self.numbers(), named) if n >= number))
        return sorted(f"{self.root}/{path}" for path in set().union(*named) - kept)
