"""Token ids in compact binary files.

A folder of token files holds documents in ascending ``doc_id`` order. Ids are replaced by
their rank in the corpus (0 is the most frequent), and a rank takes one to four bytes. The
byte counts stand apart from the data, as 2-bit codes with four to a control byte, so that
numpy can decode a file with table lookups. A file is laid out as follows (little-endian):

    magic "RANKIDS1" | documents int64 | ids int64
    doc_ids int64[documents] | ids per document int64[documents]
    control uint8[sum of ceil(ids / 4) over the documents] | data bytes

Beside the files, ``manifest`` (Parquet) names them with the number of ids before each, and
``ranks`` (Parquet) gives the id of each rank. A file counts only if the manifest names it, so
a task that is lost and repeated leaves no wrong data behind.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_documents
from sendlens.llm.words import NON_SPACE, hashed_words
from sendlens.sources.workspace import new_work_dir

MAGIC = b"RANKIDS1"
IDS_PER_FILE = 8_000_000
CACHED_WORDS = 2_000_000
_BYTES = np.array([[(code >> 2 * k & 3) + 1 for k in range(4)] for code in range(256)], np.uint8)


class WordEncoder:
    """Encodes texts with a tokenizer whose ids do not depend on white space.

    Each distinct word between ASCII white space is encoded once and remembered, up to
    ``CACHED_WORDS`` words; then the memory starts afresh.
    """

    _loaded: dict[str, "WordEncoder"] = {}

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        """The process's encoder for a tokenizer file; Spark reuses its Python workers."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {str(t): i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._forget()

    def _forget(self) -> None:
        self.known, self.edges, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the words, their ids in it, and how many each has.

        Words go in groups with a special token between them, so that few calls encode many. Those
        that hold such a token themselves come last, one by one.
        """
        between, mark = next(iter(self.special.items()), ("", None))
        alone = [i for i, w in enumerate(words) if mark is None or "<" in w and any(s in w for s in self.special)]
        plain = np.setdiff1d(np.arange(len(words)), alone)
        groups = [between.join(words[i] for i in plain[k : k + 64]) for k in range(0, len(plain), 64)]
        ids = [i for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False) for i in (*e.ids, mark)]
        ids = np.array(ids, np.uint32)
        marks = ids == mark if groups else np.zeros(0, bool)
        single = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        lengths = np.concatenate([np.diff(np.flatnonzero(marks), prepend=-1) - 1, np.fromiter(map(len, single), np.int64, len(single))])
        flat = np.concatenate([ids[~marks], np.array([i for own in single for i in own], np.uint32)])
        return np.concatenate([plain, np.array(alone, np.int64)]), flat, lengths

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words."""
        place, ids, counts = self._encode_words(words)
        all_hashes = np.concatenate([self.known, hashes[place]])
        lengths = np.concatenate([np.diff(self.edges), counts])
        flat = np.concatenate([self.ids, ids])
        order = np.argsort(all_hashes)
        self.ids = flat[_ranges(np.cumsum(lengths)[order] - lengths[order], lengths[order])]
        self.known, self.edges = all_hashes[order], np.concatenate([[0], np.cumsum(lengths[order])])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, ids, ids per text) for each slice of texts; null is an empty text."""
        for piece in hashed_words(texts, NON_SPACE, fold=False):
            distinct, first, inverse = np.unique(piece.hashes, return_index=True, return_inverse=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if len(self.known) + new.sum() > CACHED_WORDS:
                self._forget()
                new[:] = True
            if new.any():
                raw = piece.data.tobytes()
                spans = zip(piece.begin[first[new]].tolist(), piece.end[first[new]].tolist())
                self._learn(distinct[new], [raw[b:e].decode() for b, e in spans])
            at = np.searchsorted(self.known, distinct)
            starts, lengths = self.edges[at][inverse], np.diff(self.edges)[at][inverse]
            totals = np.concatenate([[0], np.cumsum(lengths)])[piece.starts]
            yield piece.first_doc, self.ids[_ranges(starts, lengths)], np.diff(totals)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def pack(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of each document's numbers, both with edges between documents.

    ``counts`` says how many of the numbers each document has; each begins a new control byte.
    """
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control_edges = np.concatenate([[0], np.cumsum(-(-counts // 4))])
    codes = np.zeros(control_edges[-1] * 4, np.uint8)
    codes[_ranges(control_edges[:-1] * 4, counts)] = extra
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ends = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])
    return control, control_edges, data, ends[np.concatenate([[0], np.cumsum(counts)])]


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    held = -(-counts // 4)
    lengths = _BYTES[control].reshape(-1)[_ranges((np.cumsum(held) - held) * 4, counts)]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    out = data[starts].astype(np.uint32)
    for k in range(1, 4):
        long = np.flatnonzero(lengths > k)
        out[long] |= data[starts[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _binary(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value between each two edges."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """doc_id, the ids as bytes, and their number; the end id closes each document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer)
        for batch in batches:
            for first, ids, counts in encoder.encode(batch.column("text")):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(kind)
                held = _binary(ids, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * ids.itemsize)
                doc_ids = batch.column("doc_id").slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([doc_ids, held, pa.array(counts + 1)], ["doc_id", "ids", "n"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(encode, "doc_id long, ids binary, n long")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every document and write the files, the manifest and the ranks to ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read. Null texts hold only the end
    id; documents with equal or null ids are all kept, nulls first. The files go wherever pyarrow
    can write: a mounted folder, HDFS or an object store.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "tokens")
    kind = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    encoded = scratch.write(_encoded(docs, tokenizer, end_id, kind))

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            counts[: len(total)] += total
            total = counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary at most.
    ranked = [(r.id, r.n) for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(k, i) for k, (i, _) in enumerate(ranked)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max((i for i, _ in ranked), default=0) + 1, np.uint32)
    ranks[[i for i, _ in ranked]] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(ranks)
    files = max(1, -(-sum(n for _, n in ranked) // IDS_PER_FILE))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                some = batch.slice(row, 500)
                ids = np.frombuffer(b"".join(some.column("ids").to_pylist()), kind)
                control, control_edges, data, data_edges = pack(shared.value[ids], some.column("n").to_numpy())
                columns = [some.column("doc_id"), some.column("n"), _binary(control, control_edges), _binary(data, data_edges)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        doc_ids, counts, controls, parts = [], [], [], []
        for batch in batches:
            doc_ids.append(batch.column("doc_id")), counts.append(batch.column("n").to_numpy())
            controls.append(b"".join(batch.column("control").to_pylist()))
            parts.append(b"".join(batch.column("data").to_pylist()))
        if not doc_ids:
            return
        lengths = np.concatenate(counts).astype("<i8")
        keys = pa.chunked_array(doc_ids)
        # The smallest long stands for a null id.
        keys = keys.fill_null(-(1 << 63)).to_numpy().astype("<i8")
        name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.bin"
        store, folder = _store(path)
        with store.open_output_stream(f"{folder}/{name}") as out:
            out.write(MAGIC + np.array([len(keys), lengths.sum()], "<i8").tobytes() + keys.tobytes() + lengths.tobytes())
            for chunk in [*controls, *parts]:
                out.write(chunk)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n": [int(lengths.sum())]})

    packed = encoded.mapInArrow(compress, "doc_id long, n long, control binary, data binary")
    ordered = packed.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("control", "data"))
    written = scratch.write(ordered.mapInArrow(write, "part long, file string, n long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = written.select("part", "file", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    manifest.write.parquet(f"{path}/manifest")
    scratch.drop(encoded)


def read_token_file(store: fs.FileSystem, path: str, id_of_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, ids per document, all ids) of one file."""
    with store.open_input_stream(path) as source:
        raw = np.frombuffer(source.read(), np.uint8)
    if raw[:8].tobytes() != MAGIC:
        raise ValueError(f"{path} is not a token file")
    docs, _ = np.frombuffer(raw, "<i8", 2, 8).tolist()
    doc_ids, lengths = np.frombuffer(raw, "<i8", 2 * docs, 24).reshape(2, docs)
    control = 24 + 16 * docs
    data = control + int((-(-lengths // 4)).sum())
    return doc_ids, lengths, id_of_rank[unpack(raw[control:data], raw[data:], lengths)]


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: each document's place, length and checksum of its ids."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r.id for r in ranks], np.uint32))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        for batch in batches:
            for file in batch.to_pylist():
                doc_ids, lengths, ids = read_token_file(store, f"{folder}/{file['file']}", shared.value)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * b : 4 * e]) for b, e in zip(edges[:-1].tolist(), edges[1:].tolist())]
                keys = pa.array(doc_ids, mask=doc_ids == -(1 << 63))
                columns = [keys, pa.array(edges[:-1] + file["start"]), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{path}/manifest")
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared work folder and check them by reading them back.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is the folder in ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), tokenizer, path, end_id=2)
    return token_digests(spark, path)
