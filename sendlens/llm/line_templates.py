"""Removal of lines that recur across documents, variable fields aside.

Lines go down a tree of fixed depth: first by their number of words, then by their leading
words. Where many documents meet in a leaf, its lines are generalised: a word that few of
the leaf's lines have at its place becomes a field. A template that many documents share is
boilerplate, and its lines go. A line that stays the same, numbers aside, is boilerplate from a
few documents on if it is long, as long as these are not copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.near_texts import from_texts_of
from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents
from sendlens.llm.words import NON_SPACE, hashed_words, mix, shingles, text_slices

FIELD = "<*>"
SKETCH = 16  # numbers that stand for a text; two texts are copies if ALIKE of them agree
ALIKE = 10


def _words(line: Column) -> Column:
    """The words of a line; those with a digit are fields from the start."""
    words = F.split(F.trim(F.regexp_replace(line, r"[ \t\r\f\x0B]+", " ")), " ")
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))


def _surroundings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Per line: a sketch of the rest of its document, the smallest hashes of its word pairs."""
    texts, none = batch.column("text").fill_null(""), np.uint32(0xFFFFFFFF)
    for first, _, offsets in text_slices(texts):
        lines = pc.split_pattern(texts.slice(first, len(offsets) - 1), "\n")
        owner, flat = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
        least = np.full((len(flat), SKETCH), none)
        for words in hashed_words(flat, NON_SPACE):
            line, pairs = shingles(words, 2)
            line, begin = np.unique(line, return_index=True)
            for k in range(SKETCH if len(line) else 0):
                hashes = (mix(pairs ^ np.uint64(k)) >> np.uint64(32)).astype(np.uint32)
                least[words.first_doc + line, k] = np.minimum.reduceat(hashes, begin)
        begin = np.searchsorted(owner, np.arange(len(lines)))
        lowest = np.minimum.reduceat(least, begin)[owner]
        own = least == lowest
        alone = own & (np.add.reduceat(own.astype(np.int64), begin)[owner] == 1)
        rest = np.where(alone, np.minimum.reduceat(np.where(own, none, least), begin)[owner], lowest)
        sketch = pa.FixedSizeListArray.from_arrays(pa.array(rest.view(np.int32).ravel()), SKETCH).cast(pa.list_(pa.int32()))
        columns = [batch.column("id").take(pa.array(owner + first)), pa.array((np.arange(len(owner)) - begin[owner]).astype(np.int32)), sketch]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "rest"])


def _as_they_are(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield batch.select(["id", "text"])


def _different(rests: Column) -> Column:
    """How many of the sketches are no copy of an earlier one."""
    alike = lambda x, y: F.size(F.filter(F.zip_with(x, y, lambda a, b: a == b), lambda same: same)) >= ALIKE
    copies = F.transform(rests, lambda x, i: F.exists(F.slice(rests, F.lit(1), i), lambda y: alike(x, y)))
    return F.size(F.filter(copies, lambda copy: ~copy))


def recurring_lines(docs: DataFrame, depth: int = 3, documents: int = 20, constant: float = 0.6, fewest: int = 3) -> DataFrame:
    """Lines that recur in enough documents.

    A template is enough in ``documents`` documents. It keeps at least a share ``constant`` of its
    words as they are; otherwise the line only counts as itself. A line as itself, numbers aside,
    needs fewer documents the longer it is: ``documents`` divided by its words, ``fewest`` at least.
    These must differ in the rest of their text, so that a text with a few copies keeps its lines.

    Returns ``(line_hash, template, documents)`` for each such line. Blank lines, null texts and
    rows with a null ``doc_id`` do not count.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where("trim(line) <> ''")
    # Only the leading words are needed to find the leaf; most leaves hold a single document.
    leading = rf"^[ \t\r\f\x0B]*((?:[^ \t\r\f\x0B]++[ \t\r\f\x0B]*+){{0,{depth}}})"
    lead = F.transform(F.split(F.rtrim(F.regexp_extract("line", leading, 1)), r"[ \t\r\f\x0B]+"), lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    size = F.regexp_count("line", F.lit(r"[^ \t\r\f\x0B]+"))
    placed = scratch.write(lines.select("doc_id", "place", size.alias("size"), F.xxhash64(size, lead).alias("leaf"), F.xxhash64("line").alias("line_hash")))
    enough = F.least(F.lit(documents), F.greatest(F.lit(fewest), F.ceil(documents / F.greatest("size", F.lit(1))))).alias("enough")
    crowded = placed.select("leaf", "size", "doc_id").distinct().groupBy("leaf", "size").agg(F.count("*").alias("held"))
    crowded = scratch.write(crowded.select("leaf", "held", enough).where("held >= enough"))

    # One row per different line from here on: how many documents have it, and one spot where it stands.
    spot = F.xxhash64("doc_id", "place")
    different = placed.groupBy("leaf", "line_hash", "doc_id").agg(F.min(spot).alias("spot"))
    different = different.groupBy("leaf", "line_hash").agg(F.count("*").alias("n"), F.min("spot").alias("spot"))
    different = scratch.write(different.join(crowded, "leaf"))
    # Only the text at that spot is moved.
    texts = from_texts_of(lines.select(spot.alias("doc_id"), F.col("line").alias("text")), different.select(F.col("spot").alias("id")), _as_they_are, "id long, text string")
    texts = texts.groupBy(F.col("id").alias("spot"), F.xxhash64("text").alias("line_hash")).agg(F.first("text").alias("line"))
    different = scratch.write(different.join(texts, ["spot", "line_hash"]).withColumn("words", _words(F.col("line"))).drop("line", "spot"))
    spots = different.where(F.col("held") >= documents).select("leaf", "line_hash", "n", F.posexplode("words").alias("place", "word"))
    usual = spots.groupBy("leaf", "place", "word").agg(F.sum("n").alias("have")).where(F.col("have") >= documents).drop("have")
    fixed = spots.join(usual, ["leaf", "place", "word"]).where(F.col("word") != FIELD).groupBy("leaf", "line_hash").agg(F.collect_set("place").alias("fixed"))
    general = F.transform("words", lambda w, i: F.when(F.array_contains("fixed", i), w).otherwise(FIELD))
    constant_enough = F.coalesce(F.size("fixed") >= constant * F.size("words"), F.lit(False))
    itself = F.concat_ws(" ", "words")
    templates = F.array_distinct(F.array(F.when(constant_enough, F.concat_ws(" ", general)).otherwise(itself), itself))
    named = different.join(fixed, ["leaf", "line_hash"], "left").select("leaf", "enough", "line_hash", itself.alias("itself"), F.explode(templates).alias("template"))
    named = named.select("leaf", "enough", "line_hash", "template", F.xxhash64("template").alias("key"), (F.col("template") == F.col("itself")).alias("same"))
    named = scratch.write(named)

    # A document counts once for a template, however many of its lines have it.
    seen = placed.select("doc_id", "place", "leaf", "line_hash").join(named.drop("template"), ["leaf", "line_hash"])
    seen = seen.groupBy("leaf", "key", "enough", "doc_id").agg(F.min(F.when(F.col("same"), F.col("place"))).alias("place"))
    seen = scratch.write(seen)
    common = seen.groupBy("leaf", "key", "enough").agg(F.count("*").alias("documents"), F.count("place").alias("as_itself"))
    common = scratch.write(common.where((F.col("documents") >= documents) | (F.col("as_itself") >= F.col("enough"))))

    few = common.where(F.col("documents") < documents).select("leaf", "key", F.col("as_itself").alias("documents"))
    where = scratch.write(seen.where("place is not null").join(few, ["leaf", "key"]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rests = from_texts_of(docs, where.select(F.col("doc_id").alias("id")).distinct(), _surroundings, f"doc_id {id_type}, place int, rest array<int>")
    # Rows that share a doc_id are one document.
    rests = where.join(rests, ["doc_id", "place"]).groupBy("leaf", "key", "enough", "documents", "doc_id").agg(F.min("rest").alias("rest"))
    rests = rests.groupBy("leaf", "key", "enough", "documents").agg(F.sort_array(F.collect_list("rest")).alias("rests"))
    few = rests.where(_different(F.col("rests")) >= F.col("enough")).select("leaf", "key", "documents", F.lit(True).alias("only_same"))

    many = common.where(F.col("documents") >= documents).select("leaf", "key", "documents", F.lit(False).alias("only_same"))
    found = named.join(many.union(few), ["leaf", "key"]).where("same or not only_same")
    found = found.groupBy("line_hash").agg(F.max(F.struct("documents", "template")).alias("most"))
    found = scratch.write(found.select("line_hash", "most.template", "most.documents"))
    scratch.keep_only(found)
    return found


def drop_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without lines that recur across documents, and ``dropped_lines``, how many went.

    Every document stays, if need be with an empty text; null texts stay null. Options are those
    of ``recurring_lines``. An existing column ``dropped_lines`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    gone = recurring_lines(docs, **options).select("line_hash")
    lines = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    drops = lines.select("key", "place", F.xxhash64("line").alias("line_hash")).join(gone, "line_hash")
    drops = drops.groupBy("key").agg(F.collect_set("place").alias("places"))
    joined = docs.withColumn("key", F.xxhash64("doc_id", "text")).join(drops, "key", "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.coalesce(F.size("places"), F.lit(0))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], F.greatest(count, F.lit(0)).alias("dropped_lines"))


def documents_without_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_documents(spark, source_dir).select("doc_id", "text"))
