"""Text quality by learning from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sendlens.llm.labelled import held_out, labelled_sample, training_labels
from sendlens.llm.tables import read_documents, read_table
from sendlens.llm.words import NON_SPACE, hashed_words, shingles

#: Kinds of bytes whose frequencies and neighbourhoods describe a text's layout.
_KINDS = np.zeros(256, np.int64)
for _kind, _members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"()-", "!?"], 1):
    _KINDS[list(_members.encode())] = _kind
_KINDS[128:] = 8
N_KINDS = 9
N_FEATURES = N_KINDS**2 + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of layout and repetition features per text, from the whole text."""
    out = np.zeros((len(texts), N_FEATURES))
    for piece in hashed_words(texts, NON_SPACE, fold=False):
        n, docs = len(piece.counts), slice(piece.first_doc, piece.first_doc + len(piece.counts))
        sizes = piece.sizes.astype(float)
        owner = np.repeat(np.arange(n), piece.sizes)
        kinds = _KINDS[piece.data]
        pairs = owner[1:] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:]
        pairs = pairs[owner[1:] == owner[:-1]]
        layout = np.bincount(pairs, minlength=n * N_KINDS**2).reshape(n, -1)
        out[docs, : N_KINDS**2] = np.sqrt(layout / np.maximum(sizes, 1)[:, None])
        words = np.maximum(piece.counts, 1)
        holder = np.repeat(np.arange(n), piece.counts)
        runs, run_hashes = shingles(piece, 3)
        lengths = (piece.end - piece.begin).astype(float)
        mean = np.bincount(holder, lengths, n) / words
        out[docs, N_KINDS**2 :] = np.column_stack(
            [
                np.log1p(sizes),
                np.log1p(piece.counts),
                mean,
                np.sqrt(np.maximum(np.bincount(holder, lengths**2, n) / words - mean**2, 0)),
                _distinct(holder, piece.hashes, n) / words,
                _distinct(runs, run_hashes, n) / np.maximum(np.bincount(runs, minlength=n), 1),
                sizes == 0,
                piece.counts < 20,
            ]
        )
    return out


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Different hashes per owner."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owner[new], minlength=n)


@dataclass
class Network:
    """A small network with one hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        a, b, _, _ = self.weights
        return np.maximum(np.clip((x - self.centre) / self.scale, -6, 6) @ a + b, 0)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        _, _, c, d = self.weights
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ c + d, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, width: int = 32) -> Network:
    """Minimise the non-negative unbiased risk of telling good texts from bad ones.

    The unlabelled texts are a mix with a share ``prior`` of good ones. The risk on bad texts is
    the risk of calling unlabelled texts bad, less what good texts add to it; when a step would
    push that difference below zero, which only overfitting can, the step goes the other way.
    """
    rng = np.random.default_rng(7)
    every = np.vstack([good, unlabelled])
    centre, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    n = every.shape[1]
    weights = [rng.normal(0, n**-0.5, (n, width)), np.zeros(width), rng.normal(0, width**-0.5, width), np.zeros(1)]
    net, first, second = Network(centre, scale, weights), [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 512)]
        x = np.vstack([p, u])
        h, s = net.hidden(x), net.score(x)
        sp, su = s[:512], s[512:]
        bad_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        # Derivatives of the logistic losses by the output.
        if bad_risk >= 0:
            slope = np.concatenate([prior * (sp - 1) - prior * sp, su]) / 512
        else:
            slope = np.concatenate([prior * sp, -su]) / 512
        back = slope[:, None] * weights[2] * (h > 0)
        scaled = np.clip((x - centre) / scale, -6, 6)
        slopes = [scaled.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]
        rate = 3e-3 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def mixture_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the scores of both.

    Above any score, unlabelled texts are at least as frequent as the good ones in them. The
    smallest ratio of the two frequencies therefore bounds the share, and meets it if some score
    separates good from bad. Only scores that nine in ten good texts reach are looked at.
    """
    cuts = np.quantile(good, np.linspace(0, 0.1, 101))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    return float(np.clip((above(unlabelled) / above(good)).min(), 0.01, 0.99))


def _features(texts: DataFrame) -> np.ndarray:
    """The features of a bounded sample of texts, worked out in tasks."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text")).astype(np.float32)
            flat = pa.array(rows.reshape(-1))
            yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(flat, N_FEATURES).cast(pa.list_(pa.float32()))], ["x"])

    held = texts.select(F.col("text").cast("string")).mapInArrow(extract, "x array<float>").toArrow()["x"]
    return held.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Network:
    """Learn from at most ``sample`` good documents and about as many of any kind.

    ``labels`` (doc_id, quality) marks good documents with 1; held-out rows are not used. The
    class prior is first the share of good ones among the labels, then the estimate that a first
    network's scores give. Without good labels, or without documents, every text gets the prior.
    """
    known = training_labels(labels, "quality")
    prior = known.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    good = _features(labelled_sample(docs, known, 1, sample))
    share = sample / max(docs.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    unlabelled = _features(docs.where(draw < share))
    if not len(good) or not len(unlabelled):
        flat = [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])]
        return Network(np.zeros(N_FEATURES), np.ones(N_FEATURES), flat)
    first = fit_positive_unlabelled(good, unlabelled, prior)
    return fit_positive_unlabelled(good, unlabelled, mixture_prior(first.score(good), first.score(unlabelled)))


def score_quality(docs: DataFrame, model: Network, column: str = "quality_score") -> DataFrame:
    """Add the probability that each whole text is good. Null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_features(batch.column("text")))
            yield batch.append_column(column, pa.array(scores))

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(column, DoubleType())]))


def quality_scores(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether it reaches the threshold."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, source_dir, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
