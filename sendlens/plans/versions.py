"""The marts as published at each month end.

Exports arrive late, so figures that were published for a month change afterwards. Here every month
end gets its own version of the four marts, built from what had been exported by then. Versions are
commits of one store: a version appears as a whole, and earlier ones stay readable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.plans.refresh import MonthRefresher
from sendlens.sources import readers, schemas, workspace
from sendlens.sources.store import Commit, Store


def published_versions(store: Store) -> dict[dt.date, Commit]:
    """The commit of each published version, by date."""
    out: dict[int, Commit] = {}
    for commit in map(store.commit, store.numbers()):
        out.setdefault(commit.notes["batch"], commit)
    return {dt.datetime.strptime(str(day), "%Y%m%d").date(): commit for day, commit in out.items()}


def publish_versions(messages: DataFrame, mapping: DataFrame, activity: DataFrame, store_dir: str) -> dict[dt.date, Commit]:
    """Publish the version of every month in which messages were exported, unless it is there already.

    A version holds the marts of all messages exported, and all activity dated, up to its day. Both
    logs are read once for all new versions together, and in each version only the months that its
    rows touch are computed again.
    """
    refresher = MonthRefresher(messages.sparkSession, store_dir, mapping)
    done = published_versions(refresher.store)
    month_end = F.last_day(F.col("dispatch_date").cast("date"))
    month_ends = messages.select(month_end.alias("day")).where("day is not null").distinct()
    days = sorted(row.day for row in month_ends.collect())  # one per calendar month
    if days and days[-1] > max(done, default=dt.date.min):
        number = {day: F.lit(int(day.strftime("%Y%m%d"))) for day in days}
        exported = F.coalesce(*(F.when(month_end == day, number[day]) for day in days))
        dated = F.coalesce(*(F.when(F.col("activity_date") <= day, number[day]) for day in days))
        refresher.add_in_turn(messages, activity, exported, dated)
    return published_versions(refresher.store)


def version_changes(store: Store, versions: dict[dt.date, Commit]) -> DataFrame:
    """Per version and mart: its rows, and how many keys came, went or changed since the version before."""
    spark, days = store.spark, sorted(versions)
    numbered = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "place int, version date")
    out = []
    for name in schemas.MART_NAMES:
        keys = schemas.MART_KEYS[name]
        rest = [c for c in schemas.MART_SCHEMAS[name].fieldNames() if c not in keys]
        rows = reduce(DataFrame.unionByName, (
            store.read(name, versions[day], schemas.MART_SCHEMAS[name]).withColumn("place", F.lit(i)) for i, day in enumerate(days)
        )).select("place", *keys, F.struct(*rest).alias("now"))
        earlier = rows.select((F.col("place") + 1).alias("place_"), *[F.col(k).alias(f"{k}_") for k in keys], F.col("now").alias("then"))
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in ("place", *keys)))
        counts = rows.join(earlier, same, "full").groupBy(F.coalesce("place", "place_").alias("place")).agg(
            F.count("now").alias("row_count"),
            F.count_if(F.col("then").isNull()).alias("added"),
            F.count_if(F.col("now").isNull()).alias("removed"),
            F.count_if(F.col("now").isNotNull() & F.col("then").isNotNull() & ~F.col("now").eqNullSafe(F.col("then"))).alias("changed"),
        )
        found = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "added", "removed", "changed")]
        out.append(numbered.join(F.broadcast(counts), "place", "left").select("version", F.lit(name).alias("mart"), *found))
    return reduce(DataFrame.unionByName, out)


def publish_mart_versions(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the marts as of each month end and show what each version changed."""
    store_dir = store_dir or workspace.default_output_dir(spark, source_dir, "mart-versions")
    versions = publish_versions(
        readers.read_message_log(spark, source_dir),
        readers.read_account_products(spark, source_dir),
        readers.read_user_activity(spark, source_dir),
        store_dir,
    )
    return version_changes(Store(spark, store_dir), versions)
