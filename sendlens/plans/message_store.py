"""Stored messages that keep arriving in small batches, in few and large files.

A reader's cost grows with the number of files. Every batch adds at least one to each month it
has messages of, so a month with too many has its smallest ones merged. That happens in the commit
that brings the batch, so readers see the batch as a whole and never an overfull month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlens.functions import month_start
from sendlens.operators import staging
from sendlens.sources.store import NO_MONTH, Commit, Folder, Store, Table, in_few_files

TABLE = "messages"
SPARE_FILES = 10
FULL_BYTES = 64 << 20


def _crowded(folders: list[Folder]) -> list[Folder]:
    """The smallest folders of a month that has too many files, so that half of the spare ones stay free."""
    files, most = sum(f.files for f in folders), SPARE_FILES + sum(f.bytes for f in folders) // FULL_BYTES
    merged: list[Folder] = []
    if files > most:
        for folder in sorted(folders, key=lambda f: f.bytes / f.files):
            merged.append(folder)
            files -= folder.files
            if files < most - SPARE_FILES // 2:
                break
    return merged


def _merge(store: Store, table: Table, folders: list[Folder]) -> Table:
    """Write the rows of some folders anew, in as many files per month as are full ones."""
    size: dict[str, int] = {}
    for folder in folders:
        size[folder.month] = size.get(folder.month, 0) + folder.bytes
    rows = store.read(TABLE, Commit(tables={TABLE: Table(table.schema, folders)}))
    files = F.lit(1)
    for month, held in size.items():
        if held >= 2 * FULL_BYTES:
            files = F.when(F.coalesce(F.col("month").cast("string"), F.lit(NO_MONTH)) == month, held // FULL_BYTES).otherwise(files)
    # Equal rows give equal places, so a repeated task writes the same file again.
    place = F.pmod(F.xxhash64(*rows.columns), files)
    tasks = sum(max(1, held // FULL_BYTES) for held in size.values())
    return store.write(TABLE, rows.repartition(tasks, "month", place), by_month=True)


def land_messages(store: Store, raw: DataFrame, batch: int) -> Commit:
    """Add one export batch of the message log, typed, and merge files where a month has too many.

    Batches come in ascending order of their number. One that is there already is not added again,
    so a job that was stopped is simply run again.
    """
    before = store.commit()
    if before.notes.get("batch", -1) >= batch:
        return before
    rows = staging.stage_messages(raw).withColumn("month", month_start("dispatched_at"))
    table = store.write(TABLE, in_few_files(rows), by_month=True)
    touched = {f.month for f in table.folders}
    if TABLE in before.tables:
        table.folders += before.tables[TABLE].folders
    crowded = [f for month in sorted(touched) for f in _crowded([f for f in table.folders if f.month == month])]
    if crowded:
        merged = _merge(store, table, crowded)
        table.folders = merged.folders + [f for f in table.folders if f not in crowded]
    return store.publish(before, {TABLE: table}, {"batch": batch})


def stored_months(store: Store) -> DataFrame:
    """Per month: stored and delivered messages, and the files a reader of that month reads."""
    commit = store.commit()
    rows = store.read(TABLE, commit).groupBy("month").agg(F.count("*").alias("messages"), F.count_if("delivered").alias("delivered"))
    files = store.spark.createDataFrame(
        [(None if f.month == NO_MONTH else f.month, f.files, f.bytes) for f in commit.tables[TABLE].folders], "month string, files long, bytes long"
    )
    files = files.groupBy(F.col("month").cast("date").alias("held")).agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    return rows.join(F.broadcast(files), F.col("month").eqNullSafe(F.col("held"))).drop("held")
