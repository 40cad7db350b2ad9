"""Removal of repeated passages against a plain search through all runs of words."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendlens.llm import repeats

COLUMNS = "doc_id long, text string, spans string, owner string"


def _expected(rows: list[tuple], width: int) -> list[tuple]:
    """Each run is judged by its first place in the order of ids, then of the texts' hashes."""
    split = [(key, doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, doc_id, text in rows]
    first: dict[tuple, tuple] = {}
    for key, _, words in split:
        for i in range(len(words) - width + 1):
            run = tuple(words[i : i + width])
            first[run] = min(first.get(run, (key, i)), (key, i))
    out = []
    for key, doc_id, words in split:
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < (key, i):
                gone.update(range(i, i + width))
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def _texts(seed: int) -> list[tuple]:
    """Made-up texts: shared passages, copies, periodic and very long texts, and rows that repeat."""
    rng = np.random.default_rng(seed)
    words = lambda n: [str(rng.choice(["ab", "Ab", "cé", "d,", "e f"])) + str(rng.integers(9)) for _ in range(n)]
    passages = [words(n) for n in (5, 19, 20, 21, 33, 60, 130)]
    rows = []
    for i in range(80):
        parts = [w for _ in range(rng.integers(1, 5)) for w in (*words(rng.integers(0, 30)), *passages[rng.integers(7)])]
        rows.append((int(rng.integers(1000)), str(rng.choice([" ", "\n", " \t "])).join(parts)))
    rows += [(2000 + i, " ".join(passages[6])) for i in range(30)] + [(5000, "la " * 300), (5001, "la la li " * 100), (5002, "  la " * 19)]
    rows += [(None, " ".join(passages[5])), (None, None), (6000, None), (6001, ""), (6002, " \n"), (6003, "one")]
    rows += [rows[3], rows[3], (rows[3][0], " ".join(passages[4] + passages[4]))]
    return rows + [(3, " ".join(words(20_000) + passages[6]))]


@pytest.mark.parametrize("width", [7, 20, 45, 90])
def test_removed_words_match_a_plain_search(spark, width):
    rows = _texts(width)
    table = spark.createDataFrame([(i, t, "x", None) for i, t in rows], COLUMNS).repartition(6)
    keyed = table.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("k"), F.xxhash64("text").alias("v"), "doc_id", "text").collect()
    expected = _expected([((r.k, r.v), r.doc_id, r.text) for r in keyed], width)
    found = repeats.without_repeats(table, width).collect()
    assert sorted(map(tuple, found), key=str) == expected
    assert any(n for *_, n in expected)


def test_a_frequent_passage_goes_from_all_but_the_first(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_SHARE", 3)  # most keys take the ordinary way, some the other
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [(i, f"start{i} {passage} end{i}") for i in range(200)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, f"start{i} end{i}" if i else rows[0][1]) for i in range(200)}


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
