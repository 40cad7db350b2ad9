"""Jobs that write tables: staging, the facts, each mart, and the full rebuild of all four.

Outputs go to a :class:`~sendlens.sources.store.Store` in the folder the caller
names, or by default in one under the shared work root (``spark.checkpoint.dir``)
that belongs to the source folder. A rerun replaces the earlier output once it has
succeeded; a table returned before stays readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.operators import audience, marts, staging
from sendlens.plans import inputs, jobs
from sendlens.sources import readers, schemas, workspace
from sendlens.sources.store import Store, in_few_files


def _store(spark: SparkSession, source_dir: str, output_dir: str | None, purpose: str) -> Store:
    return Store(spark, output_dir or workspace.default_output_dir(spark, source_dir, purpose))


def _replaced(store: Store, name: str, rows: DataFrame, by_month: bool = False) -> DataFrame:
    return store.read(name, store.replace({name: rows}, by_month=by_month))


def stage_messages(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and type the message log and write the staged messages table.

    Returns the written table. A missing required column or an invalid
    ``dispatched_at`` fails the job and leaves the earlier table as it was.
    """
    store = _store(spark, source_dir, output_dir, "staged-messages")
    return _replaced(store, "messages", inputs.staged_messages(spark, source_dir))


def stage_activity(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the activity log to calendar days and months and write the staged activity table."""
    store = _store(spark, source_dir, output_dir, "staged-activity")
    return _replaced(store, "activity", inputs.staged_activity(spark, source_dir))


def compute_marts(segmented: DataFrame) -> dict[str, DataFrame]:
    """The four marts from one segmented user-campaign rollup.

    The rollup holds one row per user, month, product and campaign with that
    user's nudges and active days, so every mart is a further aggregate of
    it and the raw logs are read only once.
    """
    per_user = segmented.groupBy(*audience.K).agg(
        F.sum("messages").alias("nudges"),
        F.bool_or("any_delivered").alias("any_delivered"),
        F.bool_or("any_clicked").alias("any_clicked"),
        F.max("active_bucket").alias("active_bucket"),
        F.max("freq_band").alias("freq_band"),
    )
    return {
        "monthly_metrics": marts.monthly_metrics(segmented),
        "funnel_by_product": marts.funnel_by_product(per_user),
        "nudge_vs_activity": marts.nudge_vs_activity(per_user),
        "campaign_perf": marts.campaign_perf(segmented),
    }


def segmented_inputs(messages_raw: DataFrame, mapping: DataFrame, activity_raw: DataFrame) -> DataFrame:
    """Stage both logs and reduce them to the segmented user-campaign rollup."""
    facts = staging.facts_from_raw(messages_raw, mapping)
    days = audience.active_days(staging.stage_activity(activity_raw))
    return audience.segmented_rollup(audience.user_campaign_rollup(facts), days)


def row_counts(spark: SparkSession, marts_dir: str, names=schemas.MART_NAMES) -> DataFrame:
    """(mart, row_count) of stored marts, counted from the written files."""
    store = Store(spark, marts_dir)
    commit = store.commit()
    parts = [
        store.read(n, commit).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def build_marts(
    spark: SparkSession,
    messages_raw: DataFrame,
    mapping: DataFrame,
    activity_raw: DataFrame,
    marts_dir: str,
    notes: dict | None = None,
) -> DataFrame:
    """Full rebuild of the four marts into ``marts_dir``; returns (mart, row_count).

    The segmented rollup is written once to a scratch folder under the work
    root, which cuts the lineage (a lost executor recomputes from it, not
    from the raw logs) and lets all four marts read it instead of the raw
    logs. The marts replace their previous output together, so a job that
    fails or stops at any point leaves the earlier four. They are kept by
    month, so report month filters prune whole folders. The scratch folder
    is removed at the end.
    """
    scratch = workspace.new_work_dir(spark, "build-scratch")
    try:
        segmented_inputs(messages_raw, mapping, activity_raw).write.parquet(scratch)
        built = compute_marts(spark.read.parquet(scratch))
        Store(spark, marts_dir).replace({n: in_few_files(df) for n, df in built.items()}, notes, by_month=True)
    finally:
        workspace.remove_own_dir(spark, scratch)
    return row_counts(spark, marts_dir)


def source_files(spark: SparkSession, source_dir: str, names=("message_log", "account_products", "user_activity")) -> str:
    """Changes whenever one of the raw tables does."""
    return workspace.fingerprint(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in names])


def build_campaign_marts(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Stage the three raw inputs in ``source_dir``, rebuild the four marts, report row counts."""
    sources = source_files(spark, source_dir)  # before reading, so that a change meanwhile is noticed later
    return build_marts(
        spark,
        readers.read_message_log(spark, source_dir),
        readers.read_account_products(spark, source_dir),
        readers.read_user_activity(spark, source_dir),
        marts_dir or workspace.default_output_dir(spark, source_dir, "marts"),
        {"sources": sources},
    )


def current_marts(spark: SparkSession, source_dir: str) -> str:
    """The folder of the marts of the tables in ``source_dir``, built only if these have changed.

    The store notes which files the marts were built from. As long as the tables consist of the
    same files, nobody reads them again.
    """
    marts_dir = workspace.default_output_dir(spark, source_dir, "marts")
    if Store(spark, marts_dir).commit().notes.get("sources") != source_files(spark, source_dir):
        build_campaign_marts(spark, source_dir, marts_dir)
    return marts_dir


def build_marts_from_export(
    spark: SparkSession, messages_dir: str, activity_dir: str, mapping: DataFrame, marts_dir: str
) -> DataFrame:
    """Rebuild the marts from an export in parts and return their rows per month.

    Messages lie in a folder per dispatch date, each with one file ``data_0.parquet``, activity in
    files ``activity_data_*.parquet``. Other files there are not read. Returns
    (mart, month, row_count) for each month that a mart holds.
    """
    messages = readers.scan_partitioned_messages(spark, messages_dir)
    build_marts(spark, messages, mapping, readers.scan_activity_files(spark, activity_dir), marts_dir)
    counts = [
        readers.read_mart(spark, marts_dir, name).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("mart"), "month", "row_count")
        for name in schemas.MART_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- one table at a time


def message_facts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fact table, kept by month, and return it."""
    store = _store(spark, source_dir, output_dir, "message-facts")
    return _replaced(store, "message_facts", jobs.message_facts(spark, source_dir), by_month=True)


def _write_mart(spark: SparkSession, source_dir: str, marts_dir: str | None, name: str, mart: DataFrame) -> DataFrame:
    store = _store(spark, source_dir, marts_dir, "single-marts")
    return _replaced(store, name, in_few_files(mart), by_month=True)


def monthly_metrics(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Write the monthly metrics mart and return it."""
    return _write_mart(spark, source_dir, marts_dir, "monthly_metrics", jobs.monthly_metrics(spark, source_dir))


def funnel_by_product(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Write the product funnel mart and return it."""
    return _write_mart(spark, source_dir, marts_dir, "funnel_by_product", jobs.funnel_by_product(spark, source_dir))


def nudge_vs_activity(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Write the mart of messaging frequency against activity and return it."""
    return _write_mart(spark, source_dir, marts_dir, "nudge_vs_activity", jobs.nudge_vs_activity(spark, source_dir))


def campaign_perf(spark: SparkSession, source_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Write the campaign performance mart and return it."""
    return _write_mart(spark, source_dir, marts_dir, "campaign_perf", jobs.campaign_perf(spark, source_dir))
