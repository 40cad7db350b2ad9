"""Benchmark decontamination with a positional inverted index.

The index holds every word of the corpus: for each block of documents (a *segment*) and
each word, the places where the word stands. Phrases are found by intersecting these
lists, each shifted by the word's offset in the phrase, from the phrase's rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents, read_table
from sendlens.llm.words import ALPHANUMERIC, hashed_words

BUCKETS = 64  # of words by hash; one index row each
INDEX = "kind int, segment string, bucket int, words array<long>, counts array<int>, places array<int>, doc_ids array<long>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of each slice of documents: its documents, then its words by bucket."""
    from pyspark import TaskContext

    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64())
        for piece in hashed_words(batch.column("text"), ALPHANUMERIC):
            # One place stays empty between documents, so that no phrase runs across.
            gaps = np.repeat(np.arange(len(piece.counts)), piece.counts)
            places = (np.arange(len(piece.hashes)) + gaps).astype(np.int32)
            order = np.argsort(piece.hashes, kind="stable")
            words, first, counts = np.unique(piece.hashes[order], return_index=True, return_counts=True)
            places = places[order]
            edges = np.searchsorted(words, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(58))
            word_edges = np.append(edges, len(words)).astype(np.int32)
            place_edges = np.append(first, len(places))[word_edges].astype(np.int32)
            held = ids.slice(piece.first_doc, len(piece.counts))
            segment = f"{part}-{number}"
            number += 1
            n = BUCKETS + 1
            lists = lambda edges, values, lead, kind: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], edges + lead]).astype(np.int32)), values.cast(kind)
            )
            docs = len(piece.counts)
            every_count = np.concatenate([piece.counts, counts])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[0, np.ones(BUCKETS)].astype(np.int32)),
                    pa.array([segment] * n),
                    pa.array(np.r_[-1, np.arange(BUCKETS)].astype(np.int32)),
                    lists(word_edges, pa.array(words.view(np.int64)), 0, pa.int64()),
                    lists(word_edges, pa.array(every_count), docs, pa.int32()),
                    lists(place_edges, pa.array(places), 0, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.full(n, docs)].astype(np.int32)), held),
                ],
                names=["kind", "segment", "bucket", "words", "counts", "places", "doc_ids"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text); write it to use it more than once.

    One row per segment lists its documents and their word counts; the others hold the words of
    one bucket, how often each occurs, and its places. Null texts have no words.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_segments, INDEX)


class Phrases:
    """The phrases to look for: every run of ``window`` words of each item.

    An item with fewer words, but not none, is one phrase. Repeated phrases are looked up once.
    """

    def __init__(self, item_ids: list, texts: list[str | None], window: int):
        self.items = [str(i) for i in item_ids]
        seen: dict[bytes, tuple[np.ndarray, set[int]]] = {}
        for piece in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC):
            for doc, (begin, count) in enumerate(zip(piece.starts, piece.counts)):
                words = piece.hashes[begin : begin + count]
                for at in range(max(count - window, 0) + 1 if count else 0):
                    phrase = words[at : at + window]
                    seen.setdefault(phrase.tobytes(), (phrase, set()))[1].add(piece.first_doc + doc)
        self.phrases = [(words.view(np.int64).tolist(), sorted(items)) for words, items in seen.values()]
        self.words = sorted({w for words, _ in self.phrases for w in words})


def find_phrase(lists: dict[int, np.ndarray], words: list[int], slop: int = 0) -> np.ndarray:
    """Sorted places where ``words`` stand in a row; with ``slop``, each up to so many places later.

    Starts from the rarest word and drops candidates with each further list.
    """
    if any(w not in lists for w in words):
        return np.zeros(0, np.int32)
    order = sorted(range(len(words)), key=lambda k: len(lists[words[k]]))
    starts = lists[words[order[0]]] - order[0]
    if slop:
        starts = np.unique(starts[:, None] - np.arange(slop + 1))
    for k in order if slop else order[1:]:
        if not len(starts):
            break
        places = lists[words[k]]
        at = np.searchsorted(places, starts + k)
        found = places[np.minimum(at, len(places) - 1)] - (starts + k)
        starts = starts[(at < len(places)) & (found >= 0) & (found <= slop)]
    return starts


HITS = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<item:string,start:int,end:int>>"


def search_index(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Where the phrases occur, with one row per document, hit or not.

    ``items`` are the items with a phrase in the document, ``spans`` the runs of words each item
    covers, and ``n_hit`` the words inside any of them. Each segment is searched by itself, with
    only the lists of words that some phrase has. ``slop`` finds phrases whose words stand up to
    so many places late (proximity matches). Phrases go to every task: the benchmark's size bounds
    them, not the corpus's; split a very large benchmark and search once per part.
    """
    wanted = index.sparkSession.sparkContext.broadcast(phrases)

    def keep_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.array(wanted.value.words, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                if one.column("kind")[0].as_py() == 0:
                    yield one
                    continue
                held, counts, places = (one.column(c)[0].values.to_numpy() for c in ("words", "counts", "places"))
                keep = np.isin(held, words)
                if keep.any():
                    arrays = [held[keep], counts[keep], places[np.repeat(keep, counts)]]
                    arrays = [pa.array([a], t.type) for a, t in zip(arrays, (one.schema.field(c) for c in ("words", "counts", "places")))]
                    yield pa.RecordBatch.from_arrays([*one.columns[:3], *arrays, one.column("doc_ids")], schema=one.schema)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        lists: dict[int, np.ndarray] = {}
        for words, counts, places in rows.loc[rows.kind == 1, ["words", "counts", "places"]].itertuples(index=False):
            lists.update(zip(words.tolist(), np.split(places, np.cumsum(counts)[:-1])))
        top = rows[rows.kind == 0].iloc[0]
        counts, ids = np.asarray(top["counts"], np.int64), top["doc_ids"]
        first = np.concatenate([[0], np.cumsum(counts + 1)])  # each document's first place
        hit = np.zeros(first[-1] + 1, np.int32)
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for words, items in wanted.value.phrases:
            starts = find_phrase(lists, words, slop)
            starts = starts[starts >= 0]
            if slop and len(starts):
                last = np.searchsorted(first, starts + len(words) - 1 + slop, "right")
                starts = starts[np.searchsorted(first, starts, "right") == last]
            if len(starts):
                np.add.at(hit, starts, 1)
                np.add.at(hit, starts + len(words) + slop, -1)
                for item in items:
                    found.setdefault(item, []).append((starts, len(words) + slop))
        inside = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
        spans: list[list] = [[] for _ in ids]
        for item, runs in found.items():
            cover = np.zeros(first[-1] + 1, np.int32)
            for starts, length in runs:
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + length, -1)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(cover) > 0, [False]]).astype(np.int8)))
            for begin, end in edges.reshape(-1, 2):
                doc = int(np.searchsorted(first, begin, "right")) - 1
                spans[doc].append({"item": wanted.value.items[item], "start": int(begin - first[doc]), "end": int(end - first[doc])})
        n_hit = inside[first[1:]] - inside[first[:-1]]
        items = [sorted({s["item"] for s in each}) for each in spans]
        return pd.DataFrame({"doc_id": ids, "n_words": counts, "n_hit": n_hit, "items": items, "spans": spans})

    small = index.mapInArrow(keep_wanted, index.schema)
    return small.groupBy("segment").applyInPandas(search, HITS)


def benchmark_phrases(benchmark: DataFrame, window: int = 10) -> Phrases:
    """The phrases of a benchmark table (item_id, text), which must fit the driver."""
    rows = benchmark.select("item_id", "text").collect()
    return Phrases([r[0] for r in rows], [r[1] for r in rows], window)


def contaminated_documents(spark: SparkSession, source_dir: str, window: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    index = Scratch(spark, "passages").write(build_index(read_documents(spark, source_dir)))
    hits = search_index(index, benchmark_phrases(read_table(spark, source_dir, "benchmark"), window))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
