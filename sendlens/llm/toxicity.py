"""Toxicity from insulting terms, misspelt ones included, and the words around them.

A trie of terms is crossed with Levenshtein automata into one table of states and letters.
Every word of a text runs through that table, all words of a slice at once.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sendlens.llm.labelled import held_out, labelled_sample, training_labels
from sendlens.llm.tables import read_documents, read_table
from sendlens.llm.words import text_slices

#: Signs that a term is quoted or reported rather than thrown at someone.
QUOTING = re.compile(r"[\"“”„«»]|\b(said|says|called|quote|quoted|wrote|term|word)\b")
WINDOW = 48  # characters looked at on either side of a term
STEM_LENGTHS = range(4, 9)


def _fold(char: str) -> str:
    """A lower-case letter without accents; characters that stand in for letters become them."""
    char = unicodedata.normalize("NFD", char.lower())[:1]
    return {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "$": "s", "@": "a"}.get(char, char)


@cache
def _characters() -> tuple[list[str], np.ndarray]:
    """For every code point of any script: its letter, and whether it is part of a word."""
    chars = list(map(chr, range(sys.maxunicode + 1)))
    inside = np.array([c.isalnum() or c in "$@" or unicodedata.category(c)[0] == "M" for c in chars])
    chars, inside = chars[: np.flatnonzero(inside)[-1] + 2], inside[: np.flatnonzero(inside)[-1] + 2]
    return [_fold(c) if i else "" for c, i in zip(chars, inside)], inside


@dataclass
class Matcher:
    """Finds terms in texts, up to one edit away.

    ``step[state, letter]`` is the next state (0: no term can follow) and ``kind[state]`` tells
    what a word that ends there is: 0 nothing, 1 a term, 2 a misspelt term.
    """

    letters: np.ndarray
    step: np.ndarray
    kind: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[str]) -> "Matcher":
        """Terms are words; one that ends in ``*`` also matches with anything after it.

        Whole words of five letters or more may be misspelt; stems and short words are too easy to hit by chance.
        """
        terms = [(t.removesuffix("*"), t.endswith("*")) for t in terms]
        terms = [("".join(map(_fold, word)), stem) for word, stem in terms]
        alphabet = sorted({c for word, _ in terms for c in word})
        code = {c: i + 2 for i, c in enumerate(alphabet)}  # 0 separates words, 1 is any other letter
        folded, inside = _characters()
        letters = np.where(inside, [code.get(c, 1) for c in folded], 0).astype(np.min_scalar_type(len(alphabet) + 2))

        children: list[dict[int, int]] = [{}]
        ends, stems, lenient, loose = set(), set(), set(), set()  # lenient: on the way to a term that may be misspelt (loose)
        for word, stem in terms:
            at, way = 0, [0]
            for c in word:
                if code[c] not in children[at]:
                    children[at][code[c]] = len(children)
                    children.append({})
                at = children[at][code[c]]
                way.append(at)
            ends.add(at)
            if stem:
                stems.add(at)
            elif len(word) >= 5:
                lenient.update(way)
                loose.add(at)

        def state(pairs: Iterable[tuple[int, int]]) -> tuple:
            best: dict[int, int] = {}
            for node, edits in pairs:
                best[node] = min(edits, best.get(node, 2))
            for node, edits in list(best.items()):  # a letter of the term may be missing
                if edits == 0:
                    for child in children[node].values():
                        best[child] = min(best.get(child, 1), 1)
            return tuple(sorted((n, e) for n, e in best.items() if e == 0 or e == 1 and n in lenient))

        first = state([(0, 0)])
        numbers, todo, table = {(): 0, first: 1}, [(), first], []
        for current in todo:
            row = []
            for letter in range(len(alphabet) + 2):
                after = []
                for node, edits in current if letter else ():
                    after.append((node, edits if node in stems and edits == 0 else edits + 1))  # a letter too many
                    after.extend((child, edits + (c != letter)) for c, child in children[node].items())
                target = state(after)
                if target not in numbers:
                    numbers[target] = len(todo)
                    todo.append(target)
                row.append(numbers[target])
            table.append(row)
        kind = [min((e for n, e in s if n in (loose if e else ends)), default=-1) + 1 for s in todo]
        return cls(letters, np.array(table, np.int32), np.array(kind, np.uint8))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first character, end, kind of every match, word starts) in an array of code points."""
        letters = self.letters[np.minimum(codes, len(self.letters) - 1)]
        inside = np.concatenate([[False], letters > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        live, states, found = np.arange(len(begin)), np.ones(len(begin), np.int32), []
        place = begin.copy()
        while len(live):
            over = place >= end[live]
            if over.any():
                kinds = self.kind[states[over]]
                found.append(np.stack([live[over][kinds > 0], kinds[kinds > 0]]))
            states = self.step[states, letters[np.minimum(place, len(letters) - 1)]]
            stay = ~over & (states > 0)
            live, states, place = live[stay], states[stay], place[stay] + 1
        which, kinds = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        order = np.argsort(which)
        return begin[which[order]], end[which[order]], kinds[order], begin


N_FEATURES = 7


def toxicity_features(texts: pa.Array, matcher: Matcher) -> np.ndarray:
    """Per text: matches by kind (term, misspelt term) and context (plain, quoted), their share of words."""
    out = np.zeros((len(texts), N_FEATURES))
    for first, data, offsets in text_slices(texts):
        text = data.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        # Character offsets of the documents; a word at a document's end stops there.
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        docs = len(offsets) - 1
        spaced = np.insert(codes, starts[1:-1], 32)
        starts = starts + np.minimum(np.arange(docs + 1), docs - 1)
        begin, end, kinds, words = matcher.find(spaced)
        text = spaced.tobytes().decode("utf-32-le") if len(begin) else ""
        owner = np.searchsorted(starts, begin, "right") - 1
        counts = np.zeros((docs, 4))
        for b, e, kind, doc in zip(begin.tolist(), end.tolist(), kinds.tolist(), owner.tolist()):
            before, after = text[max(b - WINDOW, starts[doc]) : b], text[e : min(e + WINDOW, starts[doc + 1])]
            quoted = bool(QUOTING.search(before.lower()) and QUOTING.search(after.lower())) or before.endswith(('"', "“", "„", "«"))
            counts[doc, 2 * quoted + kind - 1] += 1
        n_words = np.diff(np.searchsorted(words, starts))
        share = counts / np.maximum(n_words, 1)[:, None]
        out[first : first + docs] = np.column_stack(
            [np.log1p(counts), np.sqrt(share[:, :2]), counts[:, :2].sum(axis=1) > 0]
        )
    return out


@dataclass
class ToxicityModel:
    matcher: Matcher
    terms: list[str]
    weights: np.ndarray  # one per feature, then the constant

    def score(self, texts: pa.Array) -> np.ndarray:
        x = toxicity_features(texts, self.matcher)
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def _terms_of(text: str | None) -> set[str]:
    """The words of a text, and their beginnings as stems."""
    words = set(re.findall(r"[^\W_]{2,}", (text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}


def _document_counts(texts: DataFrame) -> DataFrame:
    """(term, n): in how many texts each term stands."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(_terms_of(text))
        yield pd.DataFrame({"term": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

    counts = texts.select("text").mapInPandas(count, "term string, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def learn_terms(toxic: DataFrame, clean: DataFrame, size: int | None = None, odds: float = 30.0, least: int = 10) -> list[str]:
    """Terms that mark toxic texts (all, or the ``size`` most frequent ones): at least ``odds`` times as frequent there as in clean ones.

    A term must stand in ``least`` different toxic texts, or in 2% of them if that is less, but always in three.
    Equal texts count once. Frequent terms come first.
    A stem joins the words that begin with it if the texts that it adds to theirs are as telling; the words stay, as only they may be misspelt.
    """
    toxic, clean = toxic.select("text").distinct(), clean.select("text").distinct()
    bad, good = toxic.count(), clean.count()
    often = _document_counts(toxic).where(F.col("n") >= max(3, min(least, 0.02 * bad)))
    counts = often.join(_document_counts(clean).withColumnRenamed("n", "clean"), "term", "left").fillna(0, "clean")
    # Only telling terms leave the executors, so that no rare one is lost among many plain words.
    counts = counts.where((F.col("n") + 0.5) / (bad + 1) >= odds * (F.col("clean") + 0.5) / (good + 1)).collect()
    seen, elsewhere = {r.term: r.n for r in counts}, {r.term: r.clean for r in counts}

    def tells(toxic_texts: int, clean_texts: int) -> bool:
        return (toxic_texts + 0.5) / (bad + 1) >= odds * (clean_texts + 0.5) / (good + 1)

    chosen = [t for t in seen if not t.endswith("*")]
    for stem in sorted((t for t in seen if t.endswith("*")), key=lambda t: (-len(t), t)):
        body = stem[:-1]
        longer = [c for c in chosen if c.startswith(body) and c != body]
        most = max(longer, key=lambda c: (seen[c], c), default=None)
        if most is None or tells(seen[stem] - seen[most], max(elsewhere[stem] - elsewhere[most], 0)):
            chosen = [c for c in chosen if not (c in longer and c.endswith("*"))] + [stem]
    return sorted(chosen, key=lambda t: (-seen[t], t))[:size]


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and constant of a lightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - 0.5 * w), -3, 3)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4_000) -> ToxicityModel:
    """Learn terms and weights from at most ``sample`` toxic and twice as many clean documents.

    ``labels`` (doc_id, toxic) marks toxic documents with 1; held-out rows are not used. Without
    labels of both kinds no term is learnt and every text gets the same score.
    """
    known = training_labels(labels, "toxic").cache()
    toxic, clean = labelled_sample(docs, known, 1, sample), labelled_sample(docs, known, 0, 2 * sample)
    terms = learn_terms(toxic, clean)
    matcher = Matcher.build(terms)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = toxicity_features(batch.column("text"), matcher)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    held = toxic.union(clean).select("text", F.col("label").cast("long")).mapInArrow(extract, "x array<double>, label long").toPandas()
    shares = known.groupBy("label").count().collect()
    known.unpersist()
    x, y = np.array(held["x"].tolist()).reshape(-1, N_FEATURES), held["label"].to_numpy()
    # Toxic texts teach a second time, as if every term in them were misspelt.
    x, y = np.vstack([x, x[y == 1][:, [1, 0, 3, 2, 5, 4, 6]]]), np.concatenate([y, y[y == 1]])
    return ToxicityModel(matcher, terms, _fit_logistic(x, y) if len(shares) == 2 else np.zeros(N_FEATURES + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic. Null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, pa.array(shared.value.score(batch.column("text"))))

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(column, DoubleType())]))


def toxicity_scores(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """The toxicity score of every document, and whether it reaches the threshold."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, source_dir, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
