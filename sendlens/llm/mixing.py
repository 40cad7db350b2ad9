"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt in turn to the distinct values of ``source`` by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.lit([float(w) for w in weights]), (place % len(weights)).cast("int")))


def _horizon(totals: DataFrame, budget: float, repeats: int) -> float:
    """The virtual time at which the queues have together served the budget.

    A source is exhausted after ``repeats`` rounds; what it leaves goes to the others by weight.
    """
    exhausted, horizon = -1, 0.0
    while True:
        done = F.col("source_size") * repeats <= F.col("weight") * horizon
        count, spent, weight = totals.agg(
            F.count_if(done),
            F.sum(F.when(done, F.col("source_size") * repeats).otherwise(0)),
            F.sum(F.when(done, 0.0).otherwise(F.col("weight"))),
        ).first()
        if count == exhausted or not weight:
            return horizon
        exhausted, horizon = count, (budget - spent) / weight


def fair_queue(docs: DataFrame, size: Column, weigh=cyclic_weights, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """Queue every document of each ``source`` and say how often the mix takes it.

    Adds ``size``, ``source_size``, ``target`` (the source's share of the budget), ``copies``
    (0 to ``repeats``) and ``finish``, the virtual finish time of the first copy: the source's
    sizes up to and with this document, in shuffled order, divided by the source's weight. Copy k
    finishes one full round of the source later. The mix ends when the budget, ``share`` of all
    sizes, is served; a copy is in if at least half of it is served by then.

    ``weigh`` adds ``weight`` to a table with one row per source. Each source is dealt into about
    the square root of its row count of buckets by hash, so that running sums never gather a
    large source in one task. Null is a source like any other; null sizes count as 0; copies of
    a document queue one by one. An empty table gives an empty result. Existing columns with the
    added names are replaced.
    """
    added = ("size", "source_size", "target", "copies", "finish")
    sized = F.coalesce(size.cast("long"), F.lit(0))
    keep = [c for c in docs.columns if c not in added and c != "source"]
    queue = docs.select(
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(keep)],
        "source",
        sized.alias("size"),
        F.xxhash64("doc_id", F.lit("shuffle")).alias("place"),
    )
    scratch = Scratch(docs.sparkSession, "mixing")
    totals = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    totals = scratch.write(weigh(totals))
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    horizon = _horizon(totals, budget, repeats)

    target = F.least(F.col("source_size") * F.lit(float(repeats)), F.col("weight") * horizon)
    totals = totals.select(F.col("source").alias("of"), "source_size", "weight", "rows", target.alias("target"))
    bucket = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("rows")))
    queue = queue.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("bucket", bucket)

    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    served = queue.groupBy(F.col("source").alias("of"), F.col("bucket").alias("at")).agg(F.sum("size").alias("held"))
    served = served.select("of", "at", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.join(served, same).withColumn("upto", F.col("before") + F.sum("size").over(within))
    middle = F.col("upto") - F.col("size") / 2
    copies = sum((F.when(middle + F.col("source_size") * k <= F.col("target"), 1).otherwise(0) for k in range(repeats)), F.lit(0))
    return queue.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)],
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("upto") / F.col("weight")).alias("finish"),
        (F.col("source_size") / F.col("weight")).alias("lap"),
    )


def mixed(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: each taken copy of a document as a row, sorted by virtual finish time.

    Has the columns of ``docs``. Options and edge cases are those of ``fair_queue``.
    """
    queue = fair_queue(docs, size, **options).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    played = queue.select("*", copy).withColumn("finish", F.col("finish") + F.col("copy") * F.col("lap"))
    return played.orderBy("finish", "doc_id").select(*[c for c in docs.columns])


def mixed_documents(spark, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    docs = read_documents(spark, source_dir).select("doc_id", "source", word_count().alias("words"))
    queue = fair_queue(docs, F.col("words"))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")
