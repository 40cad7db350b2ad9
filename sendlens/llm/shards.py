"""Balanced shards by sampled splitters."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlens.llm.tables import read_documents


def copies_together(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A 52-bit sort key that puts equal texts side by side, yet can split a large group of them."""
    high = F.shiftrightunsigned(F.xxhash64(text), 12).bitwiseAND(F.lit(~0xFFF))
    return high.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(0xFFF)))


def _long_array(values: list[int]) -> Column:
    """An array literal; parsing it beats building one expression per element."""
    return F.expr(f"array({','.join(f'{v}L' for v in values)})").cast("array<bigint>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    table = _long_array(splitters)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))])
    if not splitters:
        return F.lit(0)
    fits = lambda at, step: F.coalesce(F.get(table, at + step - 1) <= key, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(fits(at, step), at + step).otherwise(at))


def balanced_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    key: Column,
    ranges_per_shard: int = 16,
    range_bytes: int = 1 << 30,
    samples_per_range: int = 32,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in each shard) to every row.

    Shards follow the order of ``key`` (a long of at most 53 bits, as quantiles are doubles) and their total sizes differ by about one row's
    size. Keys are sampled in proportion to size, the sample's quantiles cut the key space into
    ranges, and ranges that still turn out over twice their share are cut again until they hold
    a single key. Rows then move once, to their range; running sizes within it and the ranges'
    totals place each row. The driver sees only the totals: one entry per range, at most
    ``ranges_per_shard`` a shard or one per ``range_bytes``.

    Null sizes count as 0. Rows with equal keys are ordered by their contents, so reruns agree
    and only identical rows are interchangeable. An empty table gives an empty result. Existing
    columns called ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    sized = F.coalesce(size.cast("long"), F.lit(0))
    keyed = df.select(*[df[c].alias(f"c{i}") for i, c in enumerate(columns)], sized.alias("size"), key.alias("key"))
    narrow = keyed.select("key", "size")
    rows, total = narrow.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    count = max(shards * ranges_per_shard, ceil(total / range_bytes))

    # Size-weighted sample: a row is drawn with a chance proportional to its size.
    chance = F.col("size") * F.lit(samples_per_range * count / max(total, 1))
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    fractions = F.lit([i / count for i in range(1, count)])
    quantiles = narrow.where(draw < chance).agg(F.percentile_approx("key", fractions, 20 * count)).first()[0]
    splitters = sorted(set(quantiles or []))

    while True:
        ranged = keyed.withColumn("range", _range_of(F.col("key"), splitters))
        loads = ranged.groupBy("range").agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key")).collect()
        overfull = [r[0] for r in loads if r[1] > 2 * total / count and r[3] < r[4]]
        if not overfull:
            break
        inner = F.percentile_approx("key", F.lit([i / 16 for i in range(17)]), 1000)
        found = ranged.where(F.col("range").isin(overfull)).groupBy("range").agg(inner).collect()
        # Cutting on both sides of a key sets it apart from its neighbours.
        cuts = {k + d for r in found for k in r[1] for d in (0, 1)}
        splitters = sorted(cuts.union(splitters))

    by_range = {r[0]: (r[1], r[2]) for r in loads}
    filled = [by_range.get(i, (0, 0)) for i in range(len(splitters) + 1)]
    sizes_before = list(accumulate((s for s, _ in filled), initial=0))
    rows_before = list(accumulate((n for _, n in filled), initial=0))

    order = Window.partitionBy("range").orderBy("key", "size", "tie")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.get(_long_array(sizes_before), F.col("range")) + running - F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(float(max(total, 1))))).cast("int")

    def placed(frame: DataFrame) -> DataFrame:
        tie = F.xxhash64(*[c for c in frame.columns if c.startswith("c")])
        row = F.get(_long_array(rows_before), F.col("range")) + F.row_number().over(order) - 1
        return frame.withColumn("tie", tie).select("*", shard.alias("shard"), row.alias("row"))

    # Shard s begins in the first range that ends at or after its share; only those ranges need a look.
    begins_in = [bisect_left(sizes_before[1:], total * s, key=lambda end: end * shards) for s in range(shards)]
    inside = placed(ranged.where(F.col("range").isin(begins_in))).groupBy("range", "shard").count().collect()
    starts = [rows_before[r] + sum(n for at, other, n in inside if at == r and other < s) for s, r in enumerate(begins_in)]
    first_rows = _long_array(starts)
    return placed(ranged).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)],
        "shard",
        (F.col("row") - F.get(first_rows, F.col("shard"))).alias("slot"),
    )


def sharded_documents(spark, source_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard by text bytes, without moving the texts themselves."""
    docs = read_documents(spark, source_dir)
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        copies_together().alias("key"),
    )
    placed = balanced_shards(narrow, shards, F.col("size"), F.col("key"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
