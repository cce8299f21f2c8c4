"""Exact k-means over integer vectors, with dictionaries of their subvectors.

Components are scaled and rounded down to integers, so every sum and distance is exact and a
result does not depend on how the rows are dealt out. Vectors are stored in chunks. In each,
blocks of dimensions are encoded by a dictionary of the distinct subvectors that occur there.
A round works out the distance of every dictionary entry from every centroid once, and a
vector's distances are the sums of those that its codes name. Blocks are widened as long as a
chunk has far fewer distinct subvectors than vectors, as with coarse values or many copies.

Only the sums of each chunk and cluster leave a task, so a round shuffles a few rows per task.

Defined results: vectors that are null, of another length than asked for, or that hold a null
or non-finite component take no part, nor do those with a component beyond ``LARGEST``, whose
distances could not be counted in 64 bits, nor rows without an id. With fewer vectors than clusters, each has a
centroid. Rows repeated in full count each time. Without vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.tables import table_file
from contrail.session import pin

#: Vectors encoded together, which bounds a task's memory.
CHUNK_ROWS = 16384
#: Largest scaled component.
LARGEST = 1 << 27


class Chunk(NamedTuple):
    """``subvectors[block][codes[block, row]]`` gives back a block of dimensions of a row."""

    codes: np.ndarray
    subvectors: list[np.ndarray]


def encode(vectors: np.ndarray) -> Chunk:
    """Encode a chunk without loss, in the widest blocks with at most half as many subvectors as rows."""
    found = [np.unique(column, return_inverse=True) for column in vectors.T]
    chunk = Chunk(np.stack([codes for _, codes in found]), [values[:, None] for values, _ in found])
    while len(chunk.codes) % 2 == 0:
        codes, subvectors = [], []
        for block in range(0, len(chunk.codes), 2):
            left, right = chunk.subvectors[block:block + 2]
            both, own = np.unique(chunk.codes[block] * len(right) + chunk.codes[block + 1], return_inverse=True)
            if 2 * len(both) > len(vectors):
                return chunk
            codes.append(own)
            subvectors.append(np.hstack((left[both // len(right)], right[both % len(right)])))
        chunk = Chunk(np.stack(codes), subvectors)
    return chunk


def nearest_centroid(chunk: Chunk, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest centroid, the first of equals, and its squared distance."""
    total, first = np.zeros((chunk.codes.shape[1], len(centroids)), dtype=np.int64), 0
    for codes, subvectors in zip(chunk.codes, chunk.subvectors):
        last = first + subvectors.shape[1]
        partial = ((subvectors[:, None, :] - centroids[None, :, first:last]) ** 2).sum(axis=2)
        total += partial[codes]
        first = last
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(chunk: Chunk, cluster: np.ndarray, count: int) -> np.ndarray:
    """Componentwise sums of each cluster's rows, from how often it has each subvector."""
    sums = []
    for codes, subvectors in zip(chunk.codes, chunk.subvectors):
        often = np.bincount(cluster * len(subvectors) + codes, minlength=count * len(subvectors))
        sums.append(often.reshape(count, -1) @ subvectors)
    return np.hstack(sums)


_CHUNK = "ids array<{id}>, codes array<int>, widths array<int>, sizes array<int>, subvectors array<long>"


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            vectors = part["vector"].flatten().to_numpy().reshape(len(part), -1)
            chunk = encode(vectors)
            arrays = (chunk.codes.ravel().astype(np.int32), np.array([s.shape[1] for s in chunk.subvectors], dtype=np.int32),
                      np.array([len(s) for s in chunk.subvectors], dtype=np.int32),
                      np.concatenate([s.ravel() for s in chunk.subvectors]))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"]),
                 *(pa.array([values]) for values in arrays)], ["ids", "codes", "widths", "sizes", "subvectors"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Chunk]]:
    for batch in batches:
        for row in range(len(batch)):
            codes, widths, sizes, values = (batch[name][row].values.to_numpy()
                                            for name in ("codes", "widths", "sizes", "subvectors"))
            cuts = np.cumsum(widths.astype(np.int64) * sizes)[:-1]
            subvectors = [part.reshape(size, width) for part, size, width in zip(np.split(values, cuts), sizes, widths)]
            yield batch["ids"][row].values, Chunk(codes.reshape(len(widths), -1), subvectors)


def _round(centroids: np.ndarray):
    """Members and sums of every cluster that a chunk has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in _chunks(batches):
            cluster, _ = nearest_centroid(chunk, centroids)
            members = np.bincount(cluster, minlength=len(centroids))
            sums = cluster_sums(chunk, cluster, len(centroids))
            there = np.flatnonzero(members)
            yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(members[there]),
                                              pa.array(list(sums[there]))], ["cluster", "members", "sums"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            cluster, distance = nearest_centroid(chunk, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    return run


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, dimensions: int = 64, rounds: int = 10, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Nearest centroid of every vector after some rounds: ``(id, cluster, distance, centroid)``.

    Distances are squared, in scaled components, and so is ``centroid``. The first centroids are
    the vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``.
    """
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col(vector_column).cast("array<double>"), lambda x: F.coalesce(
        F.abs(x) <= LARGEST / scale, F.lit(False)))  # NaN is larger than any number, null is not in range
    rows = embeddings.filter(F.col(id_column).isNotNull() & (F.size(vector_column) == dimensions) & fits) \
        .select(F.col(id_column).alias("id"), scaled.alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    chunks = pin(rows.mapInArrow(_encoded, _CHUNK.format(id=id_type)))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([row["vector"] for row in first.select("vector").collect()], dtype=np.int64).reshape(-1, dimensions)

    # Sums of a component over all members: one row for each cluster and dimension comes back.
    for _ in range(rounds if len(centroids) else 0):
        parts = chunks.mapInArrow(_round(centroids), "cluster int, members long, sums array<long>")
        sums = parts.select("cluster", "members", F.posexplode("sums")).groupBy("cluster", "pos") \
            .agg(F.sum("col").alias("total"), F.sum("members").alias("members"))
        for row in sums.collect():
            centroids[row["cluster"], row["pos"]] = row["total"] // row["members"]

    spark = embeddings.sparkSession
    final = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return chunks.mapInArrow(_assigned(centroids), f"id {id_type}, cluster int, distance long") \
        .join(F.broadcast(final), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "centroid")


def run_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, with their inertia and a digest of their centroids."""
    found = cluster_vectors(spark.read.parquet(table_file(tables_dir, "embeddings")))
    named = found.select("vec_id", "cluster", "distance",
                         F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    # One row per cluster, so the total over all of them is a window over a few rows.
    inertia = named.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")) \
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    return named.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
