"""Near-duplicate texts: a set similarity join with grouped prefixes.

A text is the set of its word runs (shingles). In one fixed order, rare shingles first, two
sets that are similar enough must share a shingle among the first few of each. Sets with the
same size and the same such prefix form a group, groups that share a prefix shingle are
paired, pairs that share too few are dropped, and the members of the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendlens.llm.components import connected_components, merge_labels
from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents
from sendlens.llm.words import NON_SPACE, hashed_words, mix, shingles

TOP = np.uint64(1 << 63)


def frequent_shingles(docs: DataFrame, width: int, most: int = 500_000) -> np.ndarray:
    """The shingles that recur most, ``most`` at the most, the most frequent last.

    They only decide which shingles count as rare, so counts may be rough: each slice of the texts,
    some thousand documents, reports what it holds more than once.
    """
    scratch = Scratch(docs.sparkSession, "frequent-shingles")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in batches:
            for words in hashed_words(batch.column("text"), NON_SPACE):
                held.append(shingles(words, width)[1])
                size += len(held[-1])
                if size > 4_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = scratch.write(counts.where("n > 3"))
    steps = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("shingles")).toPandas().sort_values("n", ascending=False)
    fitting = steps["n"][steps["shingles"].cumsum() <= most]
    often = counts.where(F.col("n") >= int(fitting.min())).toPandas() if len(fitting) else pd.DataFrame({"shingle": [], "n": []})
    scratch.keep_only()
    return often.sort_values(["n", "shingle"])["shingle"].to_numpy().astype(np.int64).view(np.uint64)


class ShingleSets:
    """Texts as sorted arrays of shingle keys; sorting by key puts frequent shingles last."""

    def __init__(self, width: int, percent: int, frequent: np.ndarray):
        self.width, self.percent = width, percent
        order = np.argsort(frequent)
        self.frequent, self.place = frequent[order], order.astype(np.uint64)

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, edges, keys): the set of text i is keys[edges[i]:edges[i + 1]]."""
        for words in hashed_words(texts, NON_SPACE):
            owner, found = shingles(words, self.width)
            keys = found >> np.uint64(1)
            if len(self.frequent):
                at = np.minimum(np.searchsorted(self.frequent, found), len(self.frequent) - 1)
                keys = np.where(self.frequent[at] == found, TOP | self.place[at], keys)
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
            owner, keys = owner[new], keys[new]
            yield words.first_doc, np.searchsorted(owner, np.arange(len(words.counts) + 1)), keys

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        return np.where(sizes > 0, sizes + (-sizes * self.percent) // 100 + 1, 0)

    def prefixes(self, edges: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ends, keys): the prefix of set i is keys[ends[i]:ends[i + 1]]."""
        lengths = self.prefix_length(np.diff(edges))
        taken = np.repeat(edges[:-1] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.concatenate([[0], np.cumsum(lengths)]), keys[taken]

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: set size, two checksums of the set and one of its prefix."""
        for batch in batches:
            for first, edges, keys in self.of(batch.column("text")):
                columns = [
                    batch.column("doc_id").slice(first, len(edges) - 1),
                    pa.array(np.diff(edges)),
                    _checksums(keys, edges),
                    _checksums(keys ^ np.uint64(977), edges),
                    _checksums(*self.prefixes(edges, keys)[::-1]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "sum1", "sum2", "prefix_sum"])

    def leading_keys(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Per document: set size, the checksum of its prefix, and the prefix."""
        for first, edges, keys in self.of(batch.column("text")):
            ends, prefixes = self.prefixes(edges, keys)
            held = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefixes.view(np.int64)))
            columns = [batch.column("id").slice(first, len(edges) - 1), pa.array(np.diff(edges)), _checksums(prefixes, ends), held]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "prefix_sum", "prefix"])

    def similar(self, left: int | np.ndarray, right: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (left + right - shared)


def _checksums(keys: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One order-free checksum for each run keys[edges[i]:edges[i + 1]]."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys), dtype=np.uint64)])
    return pa.array(np.diff(sums[edges]).view(np.int64))


def from_texts_of(docs: DataFrame, ids: DataFrame, derive: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``derive`` makes of the documents named in ``ids``, and of a few others.

    A bit field of hashed ids, 8 MB at most, keeps most other texts from being split and moved.
    Callers join the result with ``ids``.
    """
    bits = 1 << min(26, max(10, int(ids.count() * 16).bit_length()))
    slot = F.pmod(F.xxhash64("id"), F.lit(bits)).alias("slot")
    packed = ids.select(slot).groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    field = np.zeros(bits // 64, np.int64)
    field[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            yield from derive(batch.filter(pa.array((shared.value[slots >> 6] >> (slots & 63)) & 1 == 1)))

    return docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text").select("id", "text", slot).mapInArrow(split, schema)


def near_text_links(docs: DataFrame, width: int, percent: int, list_size: int = 64, part_rows: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Sets of shingles, and edges that connect all similar texts.

    Two texts are similar if the shared shingles are at least ``percent`` percent of all shingles
    of both. Returns ``(doc_id, n, id)``, where ``id`` stands for all documents with the same set,
    and edges ``(a, b)`` between such ids. Texts without words, and null ones, have an empty set
    and link with nothing; rows that share a ``doc_id`` count as one document; rows with a null
    ``doc_id`` keep their size and have no ``id`` of their own.

    Shingles that bring together more than ``list_size`` sets of about one size give no pairs, only
    connections. Connected sets are compared in place, in parts of ``part_rows``, and only edges come out.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-texts")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = ShingleSets(width, percent, frequent_shingles(docs, width))
    summary = scratch.write(docs.mapInArrow(sets.summarise, "doc_id long, n long, sum1 long, sum2 long, prefix_sum long"))

    same, alike = ["n", "sum1", "sum2"], ["n", "prefix_sum"]
    distinct = scratch.write(summary.where("n > 0 and doc_id is not null").groupBy(*same, "prefix_sum").agg(F.min("doc_id").alias("id")))
    members = summary.select("doc_id", *same).join(distinct.select(*same, "id"), same, "left").select("doc_id", "n", "id")
    # One document under several sets connects them.
    repeated = members.where("id is not null").groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("a", "b")

    # Prefixes are long, so only the first document of each group gives its own, from its text.
    groups = scratch.write(distinct.groupBy(*alike).agg(F.min("id").alias("id"), F.count("*").alias("sets")))
    prefixes = from_texts_of(docs, groups, sets.leading_keys, "id long, n long, prefix_sum long, prefix array<long>")
    prefixes = prefixes.groupBy("id", *alike).agg(F.first("prefix").alias("prefix"))
    postings = prefixes.join(groups, ["id", *alike]).select(F.col("id").alias("group"), "n", "sets", F.explode("prefix").alias("shingle"))
    postings = postings.withColumn("weight", F.sum("sets").over(Window.partitionBy("shingle"))).where("weight > 1")

    # Similar sets have similar sizes, so long lists are cut by size. A set also joins the next
    # size class; two similar ones then meet in the larger of their classes. All rows of a shingle
    # are in one place by now, so the totals of its classes move nothing.
    step = np.log(100 / percent) + 1e-6
    postings = postings.withColumn("size", F.floor(F.log("n") / F.lit(float(step))))
    classes = F.when(F.col("weight") > list_size, F.array("size", F.col("size") + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    slot = ["shingle", "class"]
    whole = Window.partitionBy(*slot)
    postings = postings.withColumn("class", F.explode(classes)).withColumn("weight", F.sum("sets").over(whole))
    postings = scratch.write(postings.withColumn("least", F.min("group").over(whole)).where("weight > 1"))
    columns = [*slot, "group", "n", "sets", "size"]
    short = postings.where(F.col("weight") <= list_size).select(columns)

    # Groups in lists that are still long: connected first, then compared within each component.
    crowded = postings.where(F.col("weight") > list_size).select(F.col("group").alias("a"), F.col("least").alias("b"))
    alone = crowded.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component_id"))
    crowded = connected_components(crowded).union(alone)
    crowded = scratch.write(crowded.groupBy("id").agg(F.min("component_id").alias("crowd")).withColumnRenamed("id", "group"))

    # Other pairs of groups: enough of their prefixes must be the same.
    short = short.join(crowded, "group", "left").select(*columns, "crowd")
    other = short.select(*slot, *[F.col(c).alias(f"{c}2") for c in ("group", "n", "sets", "size", "crowd")])
    meet = (F.col("group") < F.col("group2")) | ((F.col("group") == F.col("group2")) & (F.col("sets") > 1))
    fits = (F.col("n") * 100 >= F.col("n2") * percent) & (F.col("n2") * 100 >= F.col("n") * percent)
    apart = F.coalesce(F.col("crowd") != F.col("crowd2"), F.lit(True))
    once = (F.col("class") < 0) | (F.col("class") == F.greatest("size", "size2"))
    pairs = short.join(other, slot).where(meet & fits & apart & once).groupBy("group", "group2", "n", "n2").agg(F.count("*").alias("shared"))
    overlap = F.ceil((F.col("n") + F.col("n2")) * percent / (100 + percent) - 1e-9)
    needed = F.least(*[overlap - F.ceil(F.col(n) * percent / 100 - 1e-9) + 1 for n in ("n", "n2")])
    pairs = pairs.where(F.col("shared") >= needed).select("group", "group2")

    held = distinct.join(groups.select(*alike, F.col("id").alias("group")), alike).select("id", "group")
    held = scratch.write(held.join(postings.select("group").distinct(), "group"))
    left, right = held.withColumnRenamed("id", "a"), held.select(F.col("id").alias("b"), F.col("group").alias("group2"))
    pairs = pairs.join(left, "group").join(right, "group2").where((F.col("group") != F.col("group2")) | (F.col("a") < F.col("b")))
    pairs = scratch.write(pairs.select("a", "b"))
    crowds = scratch.write(held.join(crowded, "group").select("id", "crowd"))

    # Each set travels once, to the component that its possible partners form.
    possible = pairs.union(crowds.select(F.col("id").alias("a"), F.col("crowd").alias("b")))
    crowds = connected_components(possible).union(crowds.select("id", F.col("id").alias("component_id")))
    crowds = scratch.write(crowds.groupBy("id").agg(F.min("component_id").alias("crowd")))

    parts = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    places = crowds.join(parts, "crowd").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    # Texts are much shorter than their sets, so texts travel and sets are made where they meet.
    texts = from_texts_of(docs, crowds, lambda batch: [batch.select(["id", "text"])], "id long, text string").join(places, "id")

    def compare_crowd(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, texts = table["id"].to_numpy(), table["text"].cast(pa.large_string())
        held = [keys[begin:end] for _, edges, keys in sets.of(texts) for begin, end in zip(edges[:-1], edges[1:])]
        return pa.table({"a": ids, "b": ids[connect_sets(held, sets)]})

    dealt = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("id", "text", "crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    inside = dealt.groupBy("crowd", "low", "high").applyInArrow(compare_crowd, "a long, b long").where("a <> b")
    members, edges = scratch.write(members), scratch.write(inside.union(repeated))
    scratch.keep_only(members, edges)
    return members, edges


def connect_sets(arrays: list[np.ndarray], sets: ShingleSets) -> np.ndarray:
    """For each set, the index of the smallest one it is connected with by similarity.

    Shared shingles are counted through an inverted index, one set against all, until either
    every set has had its turn or all are connected.
    """
    sizes = np.array([len(a) for a in arrays])
    owner = np.repeat(np.arange(len(arrays)), sizes)
    _, token, count = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    lists, ends = owner[order], np.cumsum(count)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    labels = np.arange(len(arrays))
    for i in range(len(arrays)):
        mine = token[edges[i] : edges[i + 1]]
        mine = mine[count[mine] > 1]
        lengths = count[mine]
        at = np.repeat(ends[mine] - lengths - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(lists[at], minlength=len(arrays))
        near = np.flatnonzero(sets.similar(sizes[i], sizes, shared) & (shared > 0))
        merge_labels(labels, np.full(len(near), i), near)
        if not labels.any():
            break
    return labels


def near_text_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id connected with each document by similarity."""
    members, edges = near_text_links(docs, width, percent)
    groups = connected_components(edges)
    joined = members.join(groups, "id", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: the smallest id of each group stays, as one row.

    Of rows that share an id one stays; documents with a null id all stay.
    """
    groups = near_text_groups(docs, width, percent)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    # Only texts of repeated ids are brought together.
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(single.select("row.*"))


def near_text_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return near_text_groups(read_documents(spark, source_dir), width=3, percent=90)
