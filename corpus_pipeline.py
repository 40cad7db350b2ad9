"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. Stages are written as
Parquet and read again in between, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.mixing import mixed, word_count
from sendlens.llm.near_texts import keep_one_of_each
from sendlens.llm.passages import benchmark_phrases, build_index, search_index
from sendlens.llm.quality import score_quality, train_quality
from sendlens.llm.scratch import Scratch
from sendlens.llm.shards import balanced_shards
from sendlens.llm.tables import read_documents, read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than 0.3."""
    model = train_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs, model, "quality_score").where("quality_score >= 0.3").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent."""
    return keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or a whole shorter item, of the benchmark.

    Texts are known by their hash here, so rows without a ``doc_id``, or with one that another row
    has too, are judged by their own text. Null texts stay.
    """
    scratch, text_hash = Scratch(spark, "passages"), F.xxhash64("text")
    index = scratch.write(build_index(docs.select(text_hash.alias("doc_id"), "text")))
    phrases = benchmark_phrases(read_table(spark, source_dir, "benchmark"))
    hits = scratch.write(search_index(index, phrases).where("n_hit > 0").select(F.col("doc_id").alias("hit")).distinct())
    scratch.keep_only(hits)
    return docs.join(hits, text_hash == F.col("hit"), "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents of each source by its weight, some repeatedly, in mixed order."""
    return mixed(docs, word_count())


def deal_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the mix into 24 shards of equal size, in the order in which it was written.

    Each shard is thus a stretch of the mix, with the sources in their proportions and the repeats
    of a document as far apart as the mix put them. ``docs`` is a stored table; a row's place is the
    number of its file, then its place in that file.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.shiftleft(F.coalesce(file, F.lit(0)), 32) + F.col("_metadata.row_index")
    return balanced_shards(docs, 24, F.octet_length("text") + 8, place)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch, docs = Scratch(spark, "pipeline"), read_documents(spark, source_dir)
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, source_dir))
    return docs
