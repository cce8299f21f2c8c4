"""Deal documents into shards of nearly equal bytes with sampled splitters.

Every document has a 64-bit key from its text, so equal texts lie side by side. A
sample of keys, drawn in proportion to size, gives splitters that cut the keys into
ranges of similar size. A text whose copies would overfill a range is subdivided: its
copies get keys of their own within a narrow interval. Running sums of bytes over the
ranges then tell the shard of every key.

Equal texts share a shard unless they make up more than a hundredth of one. The shards'
bytes differ by little more than that.

Defined results: a null text counts as an empty one, which has size 1. Rows repeated
in full are spread like other copies. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.tables import table_file
from contrail.session import pin

#: Rows that one range holds on average, and sampled keys per range.
RANGE_ROWS = 200_000
SAMPLED = 32
#: A text is subdivided when its copies exceed this part of a shard.
GROUP_SHARE = 0.01
#: Low bits of a key that tell the copies of a subdivided text apart.
COPY_BITS = 40


class Ranges(NamedTuple):
    """How keys fall into shards: ``last_keys[i]`` is the largest key of shard ``i``."""

    large: DataFrame
    last_keys: list[int]


def _keyed(sized: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``key``: the text's hash; for copies of a large text, its high bits and low bits of their own."""
    copy = F.shiftrightunsigned(F.xxhash64("row"), 64 - COPY_BITS)
    high = F.shiftleft(F.shiftright("text_group", COPY_BITS), COPY_BITS)
    return sized.join(F.broadcast(large), "text_group", "left").withColumn(
        "key", F.when(F.col("large"), high.bitwiseOR(copy)).otherwise(F.col("text_group"))).drop("large", "text_group")


def _sized(documents: DataFrame, text: Column, *columns: Column | str) -> DataFrame:
    text = F.coalesce(text, F.lit(""))
    return documents.select(*columns, (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.xxhash64(text).alias("text_group"), F.monotonically_increasing_id().alias("row"))


def _large_texts(sized: DataFrame, total: int, shards: int) -> DataFrame:
    """Texts whose copies are subdivided; at most ``shards / GROUP_SHARE``, whatever the input."""
    return sized.groupBy("text_group").agg(F.sum("size").alias("group_size")) \
        .filter(F.col("group_size") > total * GROUP_SHARE / shards).select("text_group", F.lit(True).alias("large"))


def place_documents(documents: DataFrame, shards: int = 16, id_column: str = "doc_id",
                    text_column: str = "text") -> tuple[DataFrame, Ranges]:
    """Shard of every document, ``(id, size, text_crc32, shard, slot)``, and the key ranges behind it.

    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    text = F.col(text_column)
    sized = pin(_sized(documents, text, F.col(id_column).alias("id"),
                       F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32")))
    totals = sized.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    total = totals["size"] or 1
    large = pin(_large_texts(sized, total, shards))
    keyed = _keyed(sized, large)

    ranges = math.ceil(totals["rows"] / RANGE_ROWS) + shards
    drawn = keyed.filter(F.rand(seed=7) < F.col("size") * (ranges * SAMPLED / total))
    sample = np.sort(drawn.select("key").toPandas()["key"].to_numpy())
    splitters = np.unique(sample[SAMPLED::SAMPLED])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy()).astype(np.int32))

    ranged = keyed.withColumn("range", range_of("key"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range").orderBy("key")
    # Equal keys count with their common middle, so they share a shard and each cut is the nearest possible.
    through = F.sum("size").over(within.rangeBetween(Window.unboundedPreceding, 0))
    middle = F.col("bytes_before") + through - F.sum("size").over(within.rangeBetween(0, 0)) / 2
    place = F.col("rows_before") + F.row_number().over(Window.partitionBy("range").orderBy("key", "row")) - 1
    placed = pin(ranged.join(sums, "range").withColumn("place", place)
                 .withColumn("shard", F.floor(middle * shards / F.lit(total)).cast("int")))

    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"), F.max("key").alias("last_key"))
    last_keys = {row["shard"]: row["last_key"] for row in firsts.collect()}  # one row per shard
    found = placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
    return found, Ranges(large, [last_keys[shard] for shard in sorted(last_keys)])


def deal_into_shards(documents: DataFrame, shards: int = 16, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents with their ``shard``, range-partitioned so that every file belongs to few shards."""
    _, ranges = place_documents(documents, shards, id_column, text_column)
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    keyed = _keyed(_sized(documents, F.col(text_column), whole), ranges.large)
    shard = sum((F.when(F.col("key") > last, 1).otherwise(0) for last in ranges.last_keys[:-1]), F.lit(0))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(max(shards, partitions), "key") \
        .select(*(F.col(f"document.`{c}`") for c in documents.columns if c != "shard"), shard.alias("shard"))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed, _ = place_documents(spark.read.parquet(table_file(tables_dir, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
