"""Near-duplicate documents by circulant MinHash, confirmed on the full shingle sets.

A document's set holds its distinct runs of ``shingle`` words. Two documents
are linked when their sets' Jaccard similarity reaches the threshold, and a
component is a group that links connect. The work is ordered so that a group
of copies of any size stays cheap:

1. One pass over the texts gives each document the size and a 128-bit
   fingerprint of its set and its band keys. Documents with equal sets become
   one class, so exact copies are never compared.
2. The classes in a bucket (equal band key) are each compared with one leader
   of that bucket. Every band draws other leaders, and only differing classes
   within the possible size ratio are looked at.
3. What is still apart inside a bucket is compared completely: every class
   outside the bucket's largest component against all others, in blocks of
   bounded size, reporting joined components instead of pairs.

So no pair of similar documents that shares a bucket is left out. The number
of bands is chosen so that a pair exactly at the threshold shares none with a
probability of at most ``MISS``.

Defined results: a null or empty text has an empty set and is linked with
nothing. Rows repeated in full stay alike. A row without an id is linked with
nothing, has a null component and is kept. An id belongs to one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.bits import bit_table, may_be_in
from contrail.operators.graph import connected_components
from contrail.plans.tables import table_file
from contrail.session import pin, unpin

#: Signature coordinates per band.
ROWS = 5
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-5
#: Shingles in one block of the complete comparison, which bounds a task's memory.
BLOCK_SHINGLES = 1 << 20


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def signatures(sets: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets: one row per set, one column per coordinate.

    A first permutation scatters the shingles. A second one, shifted by one
    more place for every coordinate, gives the values whose minimum counts.
    """
    scattered = words.mix(sets, 2)
    out = np.empty((len(bounds) - 1, coordinates), dtype=np.uint64)
    for shift in range(coordinates):
        out[:, shift] = np.minimum.reduceat(words.mix(scattered + np.uint64(shift), 3), bounds[:-1])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each run of ``ROWS`` coordinates; equal keys mean equal runs of the same band."""
    bands = signature.reshape(len(signature), -1, ROWS)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for row in range(ROWS):
        keys = words.mix(keys ^ bands[:, :, row], 4)
    return keys


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in words.pieces(texts):
        found = words.split_words(data, offsets)
        yield words.distinct_sets(*words.shingles(words.word_hashes(found), found.bounds, shingle))


def _sketch(shingle: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets, bounds in _sets(batch["text"], shingle):
                sizes = np.diff(bounds)
                full = sizes > 0
                low, high = np.zeros((2, len(sizes)), dtype=np.uint64)
                keys = np.zeros((0, bands), dtype=np.uint64)
                if full.any():
                    edges = np.append(bounds[:-1][full], bounds[-1])
                    low[full] = np.add.reduceat(words.mix(sets, 5), edges[:-1])
                    high[full] = np.add.reduceat(words.mix(sets, 6), edges[:-1])
                    keys = band_keys(signatures(sets, edges, bands * ROWS))
                offsets = np.concatenate(([0], np.cumsum(full * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(done, len(sizes)), pa.array(sizes), pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n", "low", "high", "bands"])
                done += len(sizes)
    return run


def _shingle_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets, bounds in _sets(batch["text"], shingle):
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(done, len(bounds) - 1),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(sets.view(np.int64)))],
                    ["id", "shingles"])
                done += len(bounds) - 1
    return run


def _joined_components(percent: int):
    """Within one block: pairs of components that a link between a tested class and a member joins."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        members, tested = block[~block["tested"]], block[block["tested"]]
        found = set()
        if len(members) and len(tested):
            sizes = members["shingles"].map(len).to_numpy()
            known, at = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            components = members["component"].to_numpy()
            marked = np.zeros(len(known), dtype=np.int64)
            for component, shingles in zip(tested["component"], tested["shingles"]):
                where = np.searchsorted(known, shingles)
                where = where[(where < len(known)) & (known[np.minimum(where, len(known) - 1)] == shingles)]
                marked[where] = 1
                shared = np.add.reduceat(marked[at], starts)
                marked[where] = 0
                linked = 100 * shared >= percent * (sizes + len(shingles) - shared)
                found |= {(component, int(other)) for other in np.unique(components[linked]) if other != component}
        return pd.DataFrame(sorted(found), columns=["src", "dst"], dtype="int64")
    return run


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Component of every document: ``(id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id that links reach, the document's own
    included; ``kept`` marks the document with that id. ``percent`` is the
    similarity, in hundredths, from which two documents are linked.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketch = pin(texts.mapInArrow(_sketch(shingle, band_count(percent)),
                                  "id long, n long, low long, high long, bands array<long>"))
    classes = pin(sketch.filter("n > 0 and id is not null").groupBy("n", "low", "high")
                  .agg(F.min("id").alias("class"), F.first("bands").alias("bands")))

    entries = classes.select("class", "n", F.explode("bands").alias("key"))
    leaders = pin(entries.groupBy("key").agg(
        F.count("*").alias("members"), F.min(F.struct(F.xxhash64("class", "key"), "class", "n")).alias("leader"))
        .filter("members > 1").select("key", "members", F.col("leader.class").alias("leader"),
                                      F.col("leader.n").alias("leader_n")))
    shared = pin(entries.join(leaders, "key"))
    unpin(leaders)
    alike = F.least("n", "leader_n") * 100 >= F.greatest("n", "leader_n") * percent
    pairs = shared.filter(alike & (F.col("class") != F.col("leader"))).select("class", "leader").distinct()

    # Most documents share no bucket with another; the bit table drops their texts before the shuffle.
    compared = pin(shared.select(F.col("class").alias("id")).distinct())
    possible = texts.filter(may_be_in(bit_table(compared.select(F.xxhash64("id"))), F.xxhash64("id")))
    sets = pin(possible.join(compared, "id", "left_semi").mapInArrow(_shingle_sets(shingle), "id long, shingles array<long>"))
    unpin(compared)
    ours, theirs = sets.toDF("class", "ours"), sets.toDF("leader", "theirs")
    common = F.size(F.array_intersect("ours", "theirs"))
    links = pairs.join(ours, "class").join(theirs, "leader") \
        .select("class", "leader", common.alias("common"), (F.size("ours") + F.size("theirs")).alias("both")) \
        .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
    near = connected_components(links.select(F.col("class").alias("src"), F.col("leader").alias("dst"))) \
        .toDF("class", "component")

    rest = connected_components(_rest(shared, near, sets, percent)).toDF("component", "joined")
    unpin(shared, sets)
    component = near.join(rest, "component", "full").select(
        F.coalesce("class", "component").alias("class"), F.coalesce("joined", "component").alias("component_id"))
    found = sketch.join(classes.drop("bands"), ["n", "low", "high"], "left").join(component, "class", "left")
    component_id = F.coalesce("component_id", "class", "id")
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                        component_id.alias("component_id"),
                        F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"))


def _rest(shared: DataFrame, near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that are still apart inside a bucket, as ``(src, dst)`` of component ids."""
    # A leader was compared with all others of its bucket, so two members leave nothing open.
    members = shared.filter("members > 2").join(near, "class", "left") \
        .select("key", "class", "n", F.coalesce("component", "class").alias("component"))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("size"), F.sum("n").alias("n"))
    buckets = parts.groupBy("key").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"), F.sum("n").alias("n"),
        (F.sum("n") - F.max(F.struct("size", "component", "n"))["n"]).alias("n_tested")).filter("parts > 1") \
        .select("key", F.col("largest.component").alias("largest"),
                F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                F.ceil(F.col("n_tested") / BLOCK_SHINGLES).cast("int").alias("test_blocks"))
    open_members = members.join(buckets, "key").join(sets.withColumnRenamed("id", "class"), "class")
    spread = F.xxhash64("class")
    own = F.pmod(spread, F.col("blocks")).cast("int")
    own_test = F.pmod(spread, F.col("test_blocks")).cast("int")
    each = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    as_member = open_members.select(
        "key", own.alias("block"), F.explode(each("test_blocks")).alias("test_block"), F.lit(False).alias("tested"),
        "component", "shingles")
    as_tested = open_members.filter(F.col("component") != F.col("largest")).select(
        "key", F.explode(each("blocks")).alias("block"), own_test.alias("test_block"), F.lit(True).alias("tested"),
        "component", "shingles")
    return as_member.unionByName(as_tested).groupBy("key", "block", "test_block") \
        .applyInPandas(_joined_components(percent), "src long, dst long").distinct()


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents by runs of three words, linked from a similarity of 0.85."""
    documents = spark.read.parquet(table_file(tables_dir, "documents"))
    return near_duplicates(documents, shingle=3, percent=85)
