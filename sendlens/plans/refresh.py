"""Incremental refresh: keep month-partitioned outputs current as batches arrive.

Each arriving batch is reduced to totals that can be added to others: message counts, clicks and
flags per user, month, account and campaign, and a mask of active days per user, month and product.
They join the totals of earlier batches, and every month the batch touched is recomputed from these
totals alone. So a late batch reads its own rows and one row per user and campaign of its months,
never the messages of a whole month again.

Accounts are kept apart in the totals, and products are attached afterwards. A change to the
product mapping therefore recomputes all months from the totals too.

A batch's totals, all outputs and the batch's number become visible in one commit. After the last
batch the outputs equal a full rebuild for any batch split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens.functions import day_bit, month_start, total_clicks
from sendlens.operators import audience, staging
from sendlens.plans.build import compute_marts
from sendlens.sources import schemas, workspace
from sendlens.sources.store import Commit, Store, Table, in_few_files


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


ACTIVE_DAYS = _schema(user_id=T.StringType(), month=T.DateType(), product=T.StringType(), days=T.LongType())
OUTPUT_SCHEMAS = {**schemas.MART_SCHEMAS, "active_days": ACTIVE_DAYS}
_MART_SET = set(schemas.MART_NAMES)

ACCOUNTS = ["user_id", "month", "business_id", "campaign"]
TOTALS = {
    "message_totals": _schema(
        **dict.fromkeys(("user_id", "business_id", "campaign"), T.StringType()), month=T.DateType(),
        **dict.fromkeys(("messages", "delivered_messages", "clicks"), T.LongType()),
        **dict.fromkeys(("any_delivered", "any_clicked"), T.BooleanType()),
    ),
    "activity_totals": _schema(user_id=T.StringType(), month=T.DateType(), product=T.StringType(), day_mask=T.LongType()),
}
#: A month's totals are merged into one part once so many batches have touched it.
MOST_PARTS = 16


def as_of(batch: Column | int, month: Column) -> Column:
    """A month as it stood after a batch; in place of ``month`` it keeps such states apart."""
    batch = batch if isinstance(batch, Column) else F.lit(batch)
    return F.struct(batch.cast("long").alias("batch"), month.alias("month"))


def message_totals(staged: DataFrame, batch: Column | None = None) -> DataFrame:
    """Staged messages per user, month, account and campaign; with ``batch``, per batch too."""
    month = month_start("dispatched_at")
    month = month if batch is None else as_of(batch, month)
    timed = staged.withColumns({"month": month, "clicks": total_clicks("button_responses", "link_clicks")})
    return audience.user_campaign_rollup(timed, "business_id")


def activity_totals(staged: DataFrame, batch: Column | None = None) -> DataFrame:
    """The active days of each user, month and product as a mask of days of the month; with ``batch``, per batch too."""
    if batch is not None:
        staged = staged.withColumn("month", as_of(batch, F.col("month")))
    return staged.groupBy(*audience.K).agg(F.bit_or(day_bit("activity_date")).alias("day_mask"))


class MonthRefresher:
    """Adds batches to stored totals and recomputes the touched months of the chosen outputs.

    ``state_dir`` (on shared storage) is a :class:`~sendlens.sources.store.Store` with the totals
    and the outputs, so reports read it like the marts of a full build. It must have received
    every batch of a month for that month to be whole.

    ``mapping`` is a table or a function that reads it. Give a function where
    the mapping's files may be replaced while batches arrive: it is called
    for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        mapping: DataFrame | Callable[[], DataFrame],
        outputs: Iterable[str] = schemas.MART_NAMES,
    ):
        self.spark = spark
        self.store = Store(spark, state_dir)
        self._mapping = mapping
        self.outputs = tuple(outputs)
        self.query = None
        unknown = set(self.outputs) - set(OUTPUT_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")

    @property
    def mapping(self) -> DataFrame:
        """The product mapping as it is now."""
        mapping = self._mapping() if callable(self._mapping) else self._mapping
        return mapping.select("business_id", "product")

    def read_output(self, name: str) -> DataFrame:
        return self.store.read(name, schema=OUTPUT_SCHEMAS[name])

    def has_landed(self) -> bool:
        """Whether any batch has arrived yet."""
        return self.store.commit().number > 0

    def _mapping_fingerprint(self) -> str:
        h = F.xxhash64(F.coalesce("business_id", F.lit("\u0000")), F.coalesce("product", F.lit("\u0000")))
        return str(tuple(self.mapping.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)"))).first()))

    # ------------------------------------------------------------ batches

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of the tagged union of both logs."""
        self.add(*(batch.where(F.col("kind") == kind).drop("kind") for kind in ("message", "activity")), batch_id)

    def add(self, messages: DataFrame | None, activity: DataFrame | None, batch_id: int) -> None:
        """Count one batch of raw rows of either log and refresh what it touched.

        Batches come in ascending order of ``batch_id``; one that is delivered again changes nothing.
        """
        before = self.store.commit()
        if before.notes.get("batch", -1) >= batch_id:
            return
        arrived = {}
        if messages is not None:
            arrived["message_totals"] = message_totals(staging.stage_messages(messages))
        if activity is not None:
            arrived["activity_totals"] = activity_totals(staging.stage_activity(activity))
        new = self.store.write_all({name: in_few_files(rows) for name, rows in arrived.items()}, by_month=True)
        touched = {f.month for table in new.values() for f in table.folders}
        for name, table in new.items():
            table.folders += before.tables[name].folders if name in before.tables else []
        self._refresh(before, new, touched, {"batch": batch_id})

    def add_in_turn(self, messages: DataFrame, activity: DataFrame, message_batch: Column, activity_batch: Column) -> None:
        """Count many batches, with a commit for each, as if :meth:`add` had taken them one by one.

        Both logs are read once and the states of all outputs are computed together, so the work
        hardly depends on the number of batches. ``message_batch`` and ``activity_batch`` give the
        batch of a staged row; rows without one, or of batches counted before, are left out.
        """
        before, mapping = self.store.commit(), self._mapping_fingerprint()
        arrived = {
            "message_totals": message_totals(staging.stage_messages(messages), message_batch),
            "activity_totals": activity_totals(staging.stage_activity(activity), activity_batch),
        }
        fresh = F.col("month.batch") > before.notes.get("batch", -1)
        new = self._write_states({name: rows.where(fresh) for name, rows in arrived.items()})
        totals = {name: table for name, table in before.tables.items() if name in TOTALS}
        states: dict[int, tuple[dict[str, Table], set[str]]] = {}  # the totals after each batch, and the months to compute
        for batch in sorted(set().union(*new.values())):
            added = {name: tables[batch] for name, tables in new.items() if batch in tables}
            touched = {f.month for table in added.values() for f in table.folders}
            totals = totals | {
                name: Table(table.schema, table.folders + (totals[name].folders if name in totals else []))
                for name, table in added.items()
            }
            if not states and before.notes.get("mapping") != mapping:
                touched = {f.month for table in totals.values() for f in table.folders}
            states[batch] = totals, touched
        if not states:
            return

        def parts(name: str) -> DataFrame:
            return reduce(DataFrame.unionByName, (
                self._read_parts(held, name, months).withColumn("month", as_of(batch, F.col("month")))
                for batch, (held, months) in states.items()
            ))

        scratch = workspace.new_work_dir(self.spark, "refresh-scratch")
        try:
            outputs = self._write_states(self._outputs(parts("message_totals"), parts("activity_totals"), scratch))
            merged = self._merged_parts(totals, touched)
            for batch, (held, months) in states.items():
                changed = held | (merged if batch == max(states) else {})
                for name, tables in outputs.items():
                    now = tables[batch].folders if batch in tables else []
                    kept = before.tables[name].outside(months) if name in before.tables else []
                    changed[name] = Table(OUTPUT_SCHEMAS[name].jsonValue(), now + kept)
                before = self.store.publish(before, changed, {"batch": batch, "mapping": mapping})
        finally:
            workspace.remove_own_dir(self.spark, scratch)

    def _write_states(self, tables: dict[str, DataFrame]) -> dict[str, dict[int, Table]]:
        """Write tables whose months are states (see :func:`as_of`); returns each one's tables by batch."""
        def write(name: str) -> dict[int, Table]:
            rows = tables[name]
            rows = rows.select("month.*", *[c for c in rows.columns if c != "month"])
            return self.store.write_batches(name, in_few_files(rows, "batch"))

        with ThreadPoolExecutor(4) as pool:
            return dict(zip(tables, pool.map(write, tables)))

    def apply_mapping_change(self) -> bool:
        """Recompute every month if the mapping is not the one last applied; returns whether it was not."""
        before = self.store.commit()
        if before.notes.get("mapping") == self._mapping_fingerprint():
            return False
        self._refresh(before, {}, set(), {})
        return True

    def _refresh(self, before: Commit, new: dict[str, Table], touched: set[str], notes: dict) -> None:
        """Commit new totals, and the outputs of the touched months, or of all if the mapping has changed."""
        # Taken before the mapping is applied, so that a change during the refresh is caught the next time.
        mapping = self._mapping_fingerprint()
        totals = {name: table for name, table in before.tables.items() if name in TOTALS} | new
        if before.notes.get("mapping") != mapping:
            touched = {f.month for table in totals.values() for f in table.folders}
        scratch = workspace.new_work_dir(self.spark, "refresh-scratch")
        try:
            changed = self._merged_parts(totals, touched)
            outputs = self.compute(totals | changed, touched, scratch) if touched else {}
            for name, table in self.store.write_all({n: in_few_files(rows) for n, rows in outputs.items()}, by_month=True).items():
                table.folders += before.tables[name].outside(touched) if name in before.tables else []
                changed[name] = table
            self.store.publish(before, new | changed, notes | {"mapping": mapping})
        finally:
            workspace.remove_own_dir(self.spark, scratch)

    def _read_parts(self, totals: dict[str, Table], name: str, months: set[str]) -> DataFrame:
        """The totals of some months as they were written, with a row per key and batch."""
        held = [f for f in totals[name].folders if f.month in months] if name in totals else []
        return self.store.read(name, Commit(tables={name: Table(TOTALS[name].jsonValue(), held)}), TOTALS[name])

    def _merged(self, name: str, parts: DataFrame) -> DataFrame:
        """One row per key."""
        if name == "message_totals":
            return audience.merged_rollup(parts, ACCOUNTS)
        return parts.groupBy(*audience.K).agg(F.bit_or("day_mask").alias("day_mask"))

    def _merged_parts(self, totals: dict[str, Table], touched: set[str]) -> dict[str, Table]:
        """Tables in which touched months with many parts have one each."""
        out = {}
        for name, table in totals.items():
            parts = [f.month for f in table.folders]
            crowded = {month for month in touched if parts.count(month) > MOST_PARTS}
            if crowded:
                out[name] = self.store.write(name, in_few_files(self._merged(name, self._read_parts(totals, name, crowded))), by_month=True)
                out[name].folders += table.outside(crowded)
        return out

    def compute(self, totals: dict[str, Table], months: set[str], scratch: str) -> dict[str, DataFrame]:
        """The chosen outputs for ``months``."""
        return self._outputs(*(self._read_parts(totals, name, months) for name in TOTALS), scratch)

    def _outputs(self, accounts: DataFrame, activity: DataFrame, scratch: str) -> dict[str, DataFrame]:
        """The chosen outputs from parts of both totals; what the marts share is computed once, in ``scratch``."""
        days = self._merged("activity_totals", activity)
        days = days.select(*audience.K, F.coalesce(F.bit_count("day_mask"), F.lit(0)).cast("long").alias("days"))
        out: dict[str, DataFrame] = {}
        if _MART_SET & set(self.outputs):
            # All that follows is per user, month and product, so the rows move only once.
            sent = staging.attach_product(accounts, self.mapping).repartition(*audience.K)
            rollup = audience.merged_rollup(sent, [*audience.K, "campaign"])
            audience.segmented_rollup(rollup, days).write.parquet(scratch)
            marts = compute_marts(self.spark.read.parquet(scratch))
            out.update({name: df for name, df in marts.items() if name in self.outputs})
        if "active_days" in self.outputs:
            out["active_days"] = days.select(*ACTIVE_DAYS.fieldNames())
        return out

    def row_counts(self) -> DataFrame:
        """(mart, row_count) of the stored outputs."""
        parts = [
            self.read_output(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart"), "row_count")
            for n in self.outputs
        ]
        return reduce(DataFrame.unionByName, parts)


def batch_handler(refresher: MonthRefresher) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each micro-batch to ``refresher``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresher.process_batch(batch, batch_id)

    return handle
