"""Held-out accuracy of both classifiers, and odd characters, headers and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sendlens.llm import line_templates, quality, revisits, toxicity


def _held_out(spark, scores, tables, label):
    """(precision, recall) on the rows that no model has learnt from."""
    known = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label)
    r = scores.where("held_out").join(known, "doc_id").agg(
        F.count_if((F.col("predicted") == 1) & (F.col(label) == 1)).alias("hit"), F.sum("predicted").alias("said"), F.sum(label).alias("true")
    ).first()
    return r.hit / r.said, r.hit / r.true


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    precision, recall = _held_out(spark, toxicity.toxicity_scores(spark, tables), tables, "toxic")
    assert precision >= 0.79 and recall >= 0.9


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    precision, recall = _held_out(spark, quality.quality_scores(spark, tables), tables, "quality")
    assert precision >= 0.95 and recall >= 0.95


@pytest.mark.parametrize("text, plain, quoted", [
    ("rascal, go away", 1, 0),
    ("“rascal” he wrote", 0, 1),
    ("go away—rascal—now", 1, 0),
    ("уходи, негодяй!", 1, 0),
    ("", 0, 0),
    (None, 0, 0),
])
def test_terms_among_any_characters(text, plain, quoted):
    """Made-up insults: at the start of a text, in curly quotes, between dashes, in Cyrillic."""
    features = toxicity.toxicity_features(pa.array(["rascal", text], pa.string()), toxicity.Matcher.build(["rascal", "негодяй"]))
    assert np.expm1(features[1, [0, 2]]).round().tolist() == [plain, quoted]


def test_headers_that_differ_only_in_case(spark):
    """The crawl records are made up for the test."""
    rows = [
        (1, "response", "http://a.org/", 10, {"ETag": "1", "Set-Cookie": "a=1", "set-cookie": "b=2"}, "body"),
        (2, "revisit", "http://a.org/", 20, {"etag": "1", "Age": "1", "AGE": "2"}, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, type string, url string, at long, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("date", F.timestamp_seconds("at"))).collect()}
    assert found[1].headers == rows[0][4] and found[2].body == "body"
    assert found[2].headers == {"etag": "1", "age": "2, 1", "set-cookie": "a=1, b=2"}


def test_indented_copies_of_a_line_go_too(spark):
    line = "this line of ten plain words stands in four texts"
    rows = [(i, f"a text about topic{i} alone\n{' ' * (i % 2 * 4)}{line}\nits end is {'xyzw'[i] * 5}") for i in range(4)]
    rows.append((9, f"{'w' * 500} two three four\nsomething else"))
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(line in text for text in kept.values()) and kept[9] == rows[4][1]
