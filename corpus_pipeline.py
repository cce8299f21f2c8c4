"""Prepare a training corpus: quality, near duplicates, benchmark passages, source weights, shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps; ``run`` writes them
as Parquet and reads them again as the next stage's input. ``docs`` has the columns of the
``documents`` table; ``labels`` and ``benchmark`` are read from ``sf_dir``. All stages but the last
return those columns, the last one adds ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_benchmark_passages
from contrail.llm.mixing import repeat_documents
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.quality import GOOD, quality_scorer
from contrail.llm.sharding import deal_into_shards
from contrail.plans.tables import table_file
from contrail.session import pin


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects; it scores null as an empty text."""
    score = quality_scorer(docs, spark.read.parquet(table_file(sf_dir, "labels")))
    return docs.filter(score(F.col("text")) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one of repeated rows.

    A row without an id gets one from its text, below all others, so it takes part as well.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), -F.abs(F.shiftright(F.xxhash64("text"), 1)) - 1)
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), own.alias("key"), "text")
    kept = near_duplicates(keyed, id_column="key").filter("kept").select("key").distinct()
    return keyed.join(kept, "key").dropDuplicates(["key", "text"]) \
        .select(*(F.col(f"document.`{c}`") for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; equal texts share the verdict.

    Benchmark texts of fewer than six words, such as "yes", stand in many documents by chance and drop only
    those that consist of nothing else. Null and empty texts stay.
    """
    by_text = docs.select(F.md5("text").alias("text_key"), "text")
    found = find_benchmark_passages(by_text, spark.read.parquet(table_file(sf_dir, "benchmark")), id_column="text_key",
                                    whole_below=6)
    passages = found.select("text_key").distinct()
    return docs.join(passages, F.md5(docs["text"]) == passages["text_key"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources, weighing 5, 2, 1 in turn, reach their targets.

    Null and empty texts, which have no words, are repeated and sampled like the others of their source.
    """
    return repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents, null and empty texts included, into 16 shards of nearly equal bytes.

    The number of the shard is in ``shard``; a column of that name is replaced.
    """
    return deal_into_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to everything that its predecessor kept."""
    docs = spark.read.parquet(table_file(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
