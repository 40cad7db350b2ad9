"""Passages that stand more than once in a corpus, found length by length.

A passage can only repeat if its parts do. So short runs of words are compared first, and only
around those that repeat are runs of twice the length looked at, up to the wanted length or until
none is left. Of the short runs, each longer one names a single one, that with the smallest hash;
equal runs name equal parts, so one part in six is enough to miss nothing.

A document is known by its id and the hash of its text, so rows that repeat both are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents
from sendlens.llm.words import NON_SPACE, WordSlice, hashed_words, mix, ranges

SHORTEST = 10  # words; runs of fewer repeat by chance
HOT_SHARE = 1000  # a key with more than one row in this many gets help; there are fewer such keys
_ODD = np.uint64(0x9E3779B97F4A7C15)
DOCUMENT = ["owner", "version"]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, made from those of runs half as long."""
    if length == 1:
        return words
    half, count = run_hashes(words, length // 2), max(len(words) - length + 1, 0)
    hashes = mix(half[:count] * _ODD + half[length // 2 : length // 2 + count])
    return mix(hashes * _ODD + words[length - 1 : length - 1 + count]) if length % 2 else hashes


def named_parts(hashes: np.ndarray, length: int, longer: int) -> np.ndarray:
    """For each run of ``longer`` words, where its part of ``length`` words with the smallest hash begins."""
    count = max(len(hashes) - (longer - length), 0)
    least, at = hashes[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, longer - length + 1):
        smaller = hashes[k : k + count] < least
        np.copyto(least, hashes[k : k + count], where=smaller)
        np.copyto(at, k, where=smaller)
    return np.arange(count) + at


def _whole_runs(words: WordSlice, length: int) -> np.ndarray:
    """Where runs of ``length`` words begin that stay within one document."""
    return ranges(words.starts[:-1], np.maximum(words.counts - length + 1, 0))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[WordSlice, np.ndarray]]:
    """Slices of hashed words, each with a mark at the words where the batch's ``spots`` point."""
    if "spots" in batch.schema.names:
        rows, spots = pc.list_parent_indices(batch.column("spots")).to_numpy(), batch.column("spots").flatten().to_numpy()
    for words in hashed_words(batch.column("text"), NON_SPACE, fold=False):
        alive = np.ones(len(words.hashes), bool)
        if "spots" in batch.schema.names:
            own = (rows >= words.first_doc) & (rows < words.first_doc + len(words.counts))
            alive[:] = False
            alive[words.starts[rows[own] - words.first_doc] + spots[own]] = True
        yield words, alive


def _places(batch: pa.RecordBatch, words: WordSlice, at: np.ndarray) -> list[pa.Array]:
    """The document and the place in it of some words of a slice."""
    row = np.searchsorted(words.starts, at, "right") - 1
    documents = pa.array(row + words.first_doc)
    return [*(batch.column(c).take(documents) for c in DOCUMENT), pa.array((at - words.starts[row]).astype(np.int32))]


def _parts_of(shorter: int, length: int, longer: int):
    """Runs of ``length`` words that runs of ``longer`` words name, if their own parts repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, alive in _slices(batch):
                hashes = run_hashes(words.hashes, length)
                at = np.unique(named_parts(hashes, length, longer)[_whole_runs(words, longer)])
                if shorter:
                    at = at[alive[named_parts(run_hashes(words.hashes, shorter), shorter, length)[at]]]
                columns = [pa.array(hashes[at].view(np.int64)), *_places(batch, words, at)]
                yield pa.RecordBatch.from_arrays(columns, ["key", *DOCUMENT, "start"])

    return find


def _stretches(shorter: int, length: int):
    """Neighbouring runs of ``length`` words that name the same repeated part, as one row.

    Equal keys mean equal words over the whole stretch.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, alive in _slices(batch):
                at, hashes = _whole_runs(words, length), run_hashes(words.hashes, length)
                parts = named_parts(run_hashes(words.hashes, shorter), shorter, length)[at]
                at, parts = at[alive[parts]], parts[alive[parts]]
                first = np.flatnonzero(np.diff(parts, prepend=-1))
                edges = np.append(first, len(at))
                begin, end = at[first], at[edges[1:] - 1]
                keys = mix(mix(hashes[begin] * _ODD + hashes[end]) + (end - begin).astype(np.uint64))
                runs = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes[at].view(np.int64)))
                columns = [pa.array(keys.view(np.int64)), *_places(batch, words, begin), runs]
                yield pa.RecordBatch.from_arrays(columns, ["key", *DOCUMENT, "start", "runs"])

    return find


def _join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Join on ``key``; ``keys`` holds each key once, with its number ``n`` of rows.

    The few keys that hold much of all rows are sent to every task instead of having all their
    rows sent to one. No more than ``HOT_SHARE`` keys can be that frequent.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = keys.where(F.col("n") * HOT_SHARE > total)
    others = rows.join(F.broadcast(hot.select("key")), "key", "left_anti").join(keys.where(F.col("n") * HOT_SHARE <= total), "key")
    return rows.join(F.broadcast(hot), "key").unionByName(others)


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """The words that runs of ``width`` words cover which began earlier in the corpus.

    ``docs`` has ``owner``, ``version`` and ``text``. Earlier means a smaller owner, then version,
    then place. Returns a row per document that has such words: owner, version and ``spans``, an
    array of (start, end) in words, which may overlap.
    """
    scratch, lengths = Scratch(docs.sparkSession, "repeats"), [width]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    if len(lengths) == 1:
        lengths.insert(0, width)  # a short run names itself
    place = F.struct(*DOCUMENT, "start")

    held, shorter = docs, 0
    for length, longer in zip(lengths, lengths[1:]):
        parts = scratch.write(held.mapInArrow(_parts_of(shorter, length, longer), "key long, owner long, version long, start int"))
        repeated = scratch.write(parts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
        spots = _join_keys(parts, repeated).groupBy(*DOCUMENT).agg(F.collect_list("start").alias("spots"))
        spots = scratch.write(spots)
        scratch.keep_only(spots)
        held, shorter = docs.join(spots, DOCUMENT), length

    schema = "key long, owner long, version long, start int, runs array<long>"
    stretches = scratch.write(held.mapInArrow(_stretches(lengths[-2], width), schema))
    # All copies of a stretch but the first go as a whole. Only the first is looked at run by run.
    firsts = scratch.write(stretches.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    known = _join_keys(stretches, firsts)
    end = F.col("start") + F.size("runs") + F.lit(width - 1)
    copies = known.where(place != F.col("first")).select(*DOCUMENT, "start", end.alias("end"))

    runs = known.where(place == F.col("first")).select(*DOCUMENT, "start", F.posexplode("runs").alias("k", "key"))
    runs = scratch.write(runs.select("key", *DOCUMENT, (F.col("start") + F.col("k")).alias("start")))
    firsts = scratch.write(runs.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = _join_keys(runs, firsts).where(place != F.col("first"))
    spans = copies.unionByName(later.select(*DOCUMENT, "start", (F.col("start") + width).alias("end")))
    spans = scratch.write(spans.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    scratch.keep_only(spans)
    return spans


def joined_words(words: WordSlice, keep: np.ndarray) -> pa.Array:
    """The kept words of each document with one space in between."""
    kept = np.flatnonzero(keep)
    row = np.searchsorted(words.starts, kept, "right") - 1
    followed = np.append(row[1:] == row[:-1], False)[: len(row)]
    lengths = words.end[kept] - words.begin[kept] + followed
    data = words.data[ranges(words.begin[kept], lengths)]
    data[np.cumsum(lengths)[followed] - 1] = ord(" ")
    edges = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(row, np.arange(len(words.counts) + 1))]
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        rows, (begins, ends) = pc.list_parent_indices(spans).to_numpy(), (a.to_numpy() for a in spans.flatten().flatten())
        for words in hashed_words(batch.column("text"), NON_SPACE, fold=False):
            own = (rows >= words.first_doc) & (rows < words.first_doc + len(words.counts))
            base, steps = words.starts[rows[own] - words.first_doc], np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(steps, base + begins[own], 1)
            np.add.at(steps, base + ends[own], -1)
            keep = np.cumsum(steps)[:-1] == 0
            removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.starts])
            doc_ids = batch.column("doc_id").slice(words.first_doc, len(words.counts))
            columns = [doc_ids, joined_words(words, keep), pa.array(words.counts), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in a run
    of ``width`` words that also begins earlier: in a document with a smaller id, or further up in
    the same one. All runs are judged on the texts as given. Returns doc_id, the remaining words
    joined by one space, and how many words there were and went.

    Null texts count as empty ones. Null ids come before all others. Rows with equal id and text
    are one document, so neither loses words to the other; rows with equal id and different text
    come in a fixed order.
    """
    first = F.lit(-(1 << 63)).cast("long")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumns({"owner": F.coalesce("doc_id", first), "version": F.xxhash64("text")})
    spans = repeated_spans(docs.select(*DOCUMENT, "text"), width)
    joined = docs.join(spans, DOCUMENT, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat 20 words from earlier on, and a hash of the rest."""
    kept = without_repeats(read_documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
