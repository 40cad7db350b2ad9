"""Streaming jobs over folders of export batches.

Each job reads the raw batches with declared schemas and keeps its output
current with exactly-once semantics: progress and aggregation state live in
a checkpoint folder, and every sink write is idempotent per micro-batch, so
a stop and restart at any point neither loses nor repeats a row.

Small outputs (one row per month, export date or month and product) are
kept as Structured Streaming aggregations in the state store and replaced
on each trigger (see :class:`~sendlens.sources.store.Store`); the exact funnel keeps one state row per user, stage,
month and product and adds each trigger's newly seen users. Outputs keyed by user, or whose rows move between
bands as rows arrive, are maintained by :class:`MonthRefresher`, which adds
each micro-batch to stored totals and recomputes only the months it touched.

Without ``available_now`` a job keeps running and processes batches as they
arrive; with it, a job processes what is there and stops, which is how a
scheduled run catches up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendlens import config as C
from sendlens.functions import clicked_flag, percent
from sendlens.operators import audits, marts, staging
from sendlens.plans import message_store
from sendlens.plans.refresh import MonthRefresher, batch_handler
from sendlens.sources import schemas
from sendlens.sources.store import Commit, Store
from sendlens.streaming import sources


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- staging


def _messages_checked(spark: SparkSession, messages_dir: str, handle):
    """``handle`` for batches of a message stream, after a look at the files that have arrived."""
    check = sources.FileCheck(spark, messages_dir, schemas.MESSAGE_REQUIRED, "message_log")

    def checked(batch: DataFrame, batch_id: int) -> None:
        check()
        handle(batch, batch_id)

    return checked


def stage_message_stream(
    spark: SparkSession,
    messages_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed message rows to the staged messages table as batches arrive.

    Each micro-batch becomes visible in one commit that carries its number, so
    readers of ``output_dir`` see every row exactly once, in few files however
    many batches arrive (see :mod:`sendlens.plans.message_store`).
    """
    store = Store(spark, output_dir)
    land = _messages_checked(spark, messages_dir, lambda batch, batch_id: message_store.land_messages(store, batch, batch_id))
    writer = sources.message_stream(spark, messages_dir).writeStream.foreachBatch(land)
    return _run(_start(writer, checkpoint_dir, available_now), available_now)


def read_staged_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    return Store(spark, output_dir).read(message_store.TABLE, schema=schemas.STAGED_MESSAGES)


# ---------------------------------------------------------------- small stateful aggregations


def _replace_each_trigger(finish, output_dir: str, name: str):
    # Only finished rows move to one task; each part of the state keeps a task, and its memory, to itself.
    def handle(batch: DataFrame, batch_id: int) -> None:
        Store(batch.sparkSession, output_dir).replace({name: finish(batch).repartition(1)})

    return handle


def monthly_metrics_stream(
    spark: SparkSession,
    messages_dir: str,
    mapping: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the monthly_metrics table current: per-month counts live in the state store."""
    facts = staging.message_facts(
        staging.stage_messages(sources.message_stream(spark, messages_dir)), mapping
    )
    counts = staging.as_message_rows(facts).groupBy("month").agg(
        F.sum("messages").alias("messages"), F.sum("delivered_messages").alias("delivered_messages")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _messages_checked(spark, messages_dir, _replace_each_trigger(marts.monthly_metrics, output_dir, "monthly_metrics"))
    )
    return _run(_start(writer, checkpoint_dir, available_now), available_now)


def message_quality_stream(
    spark: SparkSession,
    messages_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-export-date quality profile current; late rows update their date."""
    profile = audits.message_quality_profile(sources.message_stream(spark, messages_dir))
    writer = profile.writeStream.outputMode("complete").foreachBatch(
        _messages_checked(spark, messages_dir, _replace_each_trigger(lambda df: df, output_dir, "message_quality_profile"))
    )
    return _run(_start(writer, checkpoint_dir, available_now), available_now)


_STAGES = ("sent", "delivered", "clicked")


def _funnel_from_stage_counts(counts: DataFrame) -> DataFrame:
    g = counts.groupBy("month", "product").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("users"))), F.lit(0))
            .cast("long")
            .alias(s)
            for s in _STAGES
        ]
    )
    return g.select(
        "month",
        "product",
        *_STAGES,
        percent("delivered", "sent").alias("delivery_rate"),
        percent("clicked", "sent").alias("click_rate"),
    )


def funnel_stream(
    spark: SparkSession,
    messages_dir: str,
    mapping: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep funnel_by_product current with exact distinct counts.

    Each fact becomes one row per funnel stage it reaches (messaged, reached,
    clicked). A streaming aggregation keyed by month, product, stage and user
    keeps, in the state store, the trigger time at which each key was first
    and last seen; like any aggregation it combines rows map-side before its
    shuffle, so a hot user or account moves one row per task, not its rows.
    In update mode a trigger emits only the keys it touched, and a key is new
    exactly when it was first seen in this trigger. Each trigger's new users
    are added to the users counted per month, product and stage before, and
    the trigger's number is stored in the same step, so a replayed trigger
    counts once. To start over, name a new output folder along with a new
    checkpoint. A NULL user keeps its group present but is not counted.
    """
    store = Store(spark, output_dir)
    facts = staging.message_facts(
        staging.stage_messages(sources.message_stream(spark, messages_dir)), mapping
    )
    stages = F.array(
        F.lit("sent"),
        F.when(F.col("delivered"), F.lit("delivered")),
        F.when(clicked_flag("clicks"), F.lit("clicked")),
    )
    seen = (
        facts.where(F.col("product") != F.lit(C.UNKNOWN_PRODUCT))
        .select("month", "product", "user_id", F.explode(stages).alias("stage"))
        .where(F.col("stage").isNotNull())
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("month", "product", "stage", "user_id")
        .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = store.commit()
        if before.notes.get("batch", -1) >= batch_id:
            return
        new = (
            batch.where(F.col("first_seen") == F.col("last_seen"))
            .groupBy("month", "product", "stage")
            .agg(F.count("user_id").alias("users"))
        )
        known = store.read("stage_users", before, new.schema).unionByName(new)
        totals = known.groupBy("month", "product", "stage").agg(F.sum("users").alias("users"))
        stage_users = store.write("stage_users", totals.repartition(1))
        funnel = _funnel_from_stage_counts(store.read("stage_users", Commit(tables={"stage_users": stage_users})))
        funnel = store.write("funnel_by_product", funnel.repartition(1))
        store.publish(before, {"stage_users": stage_users, "funnel_by_product": funnel}, {"batch": batch_id})

    writer = seen.writeStream.outputMode("update").foreachBatch(_messages_checked(spark, messages_dir, handle))
    return _run(_start(writer, checkpoint_dir, available_now), available_now)


# ---------------------------------------------------------------- month-refreshed outputs


def refreshed_outputs_stream(
    spark: SparkSession,
    state_dir: str,
    mapping: DataFrame | Callable[[], DataFrame],
    outputs,
    messages_dir: str | None,
    activity_dir: str | None,
    available_now: bool = True,
) -> MonthRefresher:
    """Keep month-partitioned outputs current from message and/or activity batches.

    Both logs arrive as one tagged stream; each micro-batch is counted and its
    months recomputed (see :class:`MonthRefresher`). Progress is checkpointed
    under ``state_dir``. A mapping that changed since the last run is applied
    at once, new batches or not; ``mapping`` may be a function that reads it
    anew for every batch. The returned refresher reads the outputs; its
    ``query`` attribute is the streaming query.
    """
    refresher = MonthRefresher(spark, state_dir, mapping, outputs)
    if refresher.has_landed():
        refresher.apply_mapping_change()
    msgs = sources.message_stream(spark, messages_dir) if messages_dir else None
    acts = sources.activity_stream(spark, activity_dir) if activity_dir else None
    union = sources.tagged_union(msgs, acts)
    handle = batch_handler(refresher)
    if messages_dir:
        handle = _messages_checked(spark, messages_dir, handle)
    writer = union.writeStream.foreachBatch(handle)
    # The running query stays reachable (to await or stop it) as ``refresher.query``.
    refresher.query = _run(_start(writer, f"{state_dir}/checkpoint", available_now), available_now)
    return refresher
