"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, source string"


def test_benchmark_texts_go_whatever_their_id(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("i1", passage), ("i2", "brief item"), ("i3", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"so {passage} it is", "a"), (1, "a clean row of the same id", "a"), (None, f"{passage}!", "a"), (None, "clean", "a"),
            (2, "A Brief Item too", None), (3, None, "a"), (4, "", "a"), (5, passage[:-4], "a"), (6, "clean", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = pipeline.drop_benchmark_texts(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(rows[i] for i in (1, 3, 5, 6, 7, 8))
    assert pipeline.drop_benchmark_texts(spark, docs.limit(0), scratch).count() == 0


def test_shards_are_stretches_of_the_mix(spark, scratch):
    """Source a is taken once in part, b and c up to three times; each shard has about their shares."""
    source = F.when(F.col("id") < 5000, "a").when(F.col("id") < 5600, "b").otherwise("c")
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(9)]).alias("text"), source.alias("source"))
    pipeline.mix_sources(spark, docs, scratch).write.parquet(f"{scratch}/mix")
    mix = spark.read.parquet(f"{scratch}/mix")
    rows = pipeline.deal_shards(spark, mix, scratch).collect()
    assert len(rows) == mix.count()
    shares, places = Counter(r.source for r in rows), defaultdict(list)
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) < 0.05 * max(sizes.values())
    for shard in sizes:
        mine = Counter(r.source for r in rows if r.shard == shard)
        assert all(abs(mine[s] / sizes[shard] - shares[s] / len(rows)) < 0.1 for s in shares)
    for place, row in enumerate(sorted(rows, key=lambda r: (r.shard, r.slot))):
        places[row.doc_id].append(place)
    repeated = [p for p in places.values() if len(p) > 1]
    assert repeated and min(b - a for p in repeated for a, b in zip(p, p[1:])) > len(rows) / 10
