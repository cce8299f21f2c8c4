"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and get one more component that completes them to
length 1, so that the largest inner product is the smallest distance. Gaussian (2-stable)
projections, cut into cells of fixed width, give each vector one bucket in every table. A
query visits its own bucket and the perturbed ones around it, in the order of their
estimated success, which falls with the distance from the query's projection to the cell.
How far it goes is fitted on a bounded sample; every vector is indexed.

Buckets are worked on in blocks of bounded size, so a bucket that holds a third of all
vectors is spread over many tasks. Each block returns the best few per query, all equal
scores weighed, so ties are exact. Equal vectors in a block are scored once.

Vectors of very unequal length, or very few of them, can leave a query with too few buckets
that hold anything. Queries that found less than they asked for are compared with all vectors.

Defined results: vectors that are null, zero, of another length than most, or that hold a
null or non-finite component take no part, neither as query nor as neighbour. Ties go to the
smaller id. With fewer other vectors than asked for, a query gets all of them. Rows repeated
in full count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.tables import table_file
from contrail.session import pin

#: Vectors that fit the search radius, and the part of their neighbours it must reach.
SAMPLE = 4096
REACHED = 0.97
#: Most vectors and most queries in one block.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096


class Index(NamedTuple):
    """``projections[table]`` maps unit vectors to cells of width 1; ``radius`` is how far probes go."""

    projections: np.ndarray
    offsets: np.ndarray
    scale: float
    radius: float

    def places(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """Real-valued cell coordinates by table: ``(tables, vectors, projections)``."""
        lengths = np.linalg.norm(vectors, axis=1)
        unit = vectors / (lengths if as_query else np.full(len(vectors), self.scale))[:, None]
        rest = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(0, 1 - (lengths / self.scale) ** 2))
        return np.column_stack((unit, rest)) @ self.projections + self.offsets[:, None, :]


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the cell coordinates in the last axis."""
    total = np.zeros(cells.shape[:-1], dtype=np.int64)
    for k in range(cells.shape[-1]):
        total = total * 1_000_003 + cells[..., k].astype(np.int64)
    return total


def _steps(places: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets to visit as ``(query, bucket)`` arrays, for each query the likeliest first."""
    reach = int(np.ceil(radius)) + 1
    moves = np.array(list(itertools.product(range(-reach, reach + 1), repeat=places.shape[-1])))
    own = np.floor(places)
    inside = (places - own)[:, None, :]
    gap = np.where(moves > 0, moves - inside, np.where(moves < 0, inside - moves - 1, 0.0))
    distance = (gap ** 2).sum(axis=-1)
    query, move = np.nonzero(distance <= radius ** 2)
    order = np.lexsort((distance[query, move], query))
    query, move = query[order], move[order]
    return query, _bucket(own[query] + moves[move])


def fit_index(sample: np.ndarray, scale: float, count: int, tables: int = 2, projections: int = 4, width: float = 2.0,
              seed: int = 11) -> Index:
    """Draw the projections and fit the radius so that probes reach the sample's own ``count`` neighbours."""
    random = np.random.default_rng(seed)
    index = Index(random.standard_normal((tables, sample.shape[1] + 1, projections)) / width,
                  random.random((tables, projections)), scale, 0.0)
    queries = np.arange(min(len(sample), 256))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :max(1, min(count, len(sample) - 1))]
    asked, cells = index.places(sample[queries], True), np.floor(index.places(sample, False))
    lower = cells[:, near] - asked[:, :, None, :]
    gap = np.maximum(0, np.maximum(lower, -lower - 1))
    distance = np.sqrt((gap ** 2).sum(axis=-1)).min(axis=0)
    return index._replace(radius=float(np.quantile(distance, REACHED)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _indexed(index: Index):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                buckets = _bucket(np.floor(index.places(_matrix(batch["vector"]), False)))
                for table, own in enumerate(buckets):
                    yield batch.assign(table=table, bucket=own)
    return run


def _probes(index: Index):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start:start + 512]
                for table, places in enumerate(index.places(_matrix(part["vector"]), True)):
                    query, bucket = _steps(places, index.radius)
                    yield part.iloc[query].assign(table=table, bucket=bucket)
    return run


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best rows of a block for each query, without the query itself."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id", kind="stable")
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
        distinct, kind = np.unique(vectors, axis=0, return_inverse=True)
        by_kind = np.argsort(kind.ravel(), kind="stable")  # ids ascend within a kind
        repeated = (np.diff(kind.ravel()[by_kind]) == 0) & (np.diff(ids[by_kind]) == 0)
        by_kind = by_kind[np.concatenate(([True], ~repeated))]
        starts = np.searchsorted(kind.ravel()[by_kind], np.arange(len(distinct) + 1))
        asked = _matrix(queries["vector"])
        # Rounding in the fast product must not decide who is kept, so what may reach the last place is scored exactly.
        last_place = len(distinct) - min(len(distinct), count + 1)
        rounding = 1e-13 * len(asked[0]) * np.linalg.norm(distinct, axis=1).max()
        for first in range(0, len(asked), 256):
            part = asked[first:first + 256]
            scores = part @ distinct.T
            reached = np.partition(scores, last_place, axis=1)[:, last_place] - rounding * np.linalg.norm(part, axis=1)
            for own, vector, row, least in zip(queries["id"].to_numpy()[first:first + 256], part, scores, reached):
                kinds = np.flatnonzero(row >= least)
                exact = (distinct[kinds] * vector).sum(axis=1)
                members = [by_kind[starts[k]:min(starts[k + 1], starts[k] + count + 1)] for k in kinds]
                sizes = [len(m) for m in members]
                near, score = ids[np.concatenate(members)], np.repeat(exact, sizes)
                near, score = near[near != own], score[near != own]
                order = np.lexsort((near, -score))[:count]
                found.append((own, near[order], score[order]))
    return pd.DataFrame(found, columns=["query_id", "ids", "scores"])


def _best(queries: DataFrame, rows: DataFrame, blocks: list[str], count: int) -> DataFrame:
    """The ``count`` best over all blocks: ``(query_id, rank, id, score)``."""
    found = queries.groupBy(*blocks).cogroup(rows.groupBy(*blocks)).applyInPandas(
        lambda q, r: best_in_block(q, r, count), "query_id long, ids array<long>, scores array<double>")
    merged = found.select("query_id", F.inline(F.arrays_zip("ids", "scores"))).toDF("query_id", "id", "score").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count) \
        .select("query_id", "rank", "id", "score")


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(embeddings: DataFrame, queries: Column, count: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest found for the rows where ``queries`` holds: ``(query_id, rank, id, score)``."""
    result = f"query_id long, rank int, {id_column} long, score double"
    vector = F.col(vector_column).cast("array<double>")
    rows = embeddings.filter(usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), queries.alias("asked")).filter("id is not null")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return embeddings.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == length["length"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = rows.agg(F.max(norm).alias("norm"), F.count("*").alias("rows")).first()
    sample = rows.filter(F.rand(seed=5) < 2 * SAMPLE / size["rows"]).limit(SAMPLE).select("vector").toPandas()
    index = fit_index(_matrix(sample["vector"]) if len(sample) else np.ones((1, length["length"])), size["norm"], count)

    schema = "id long, vector array<double>, table int, bucket long"
    stored = pin(rows.select("id", "vector").mapInPandas(_indexed(index), schema))
    probes = pin(rows.filter("asked").select("id", "vector").mapInPandas(_probes(index), schema))
    key = ["table", "bucket"]
    sizes = stored.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).join(
        probes.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), key)
    each = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    one_of = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    row_blocks, query_blocks = F.col("blocks"), F.col("query_blocks")
    ours = stored.join(sizes, key).select("id", "vector", *key, one_of(row_blocks).alias("block"),
                                          each(query_blocks).alias("query_block"))
    asked = probes.join(sizes, key).select("id", "vector", *key, each(row_blocks).alias("block"),
                                           one_of(query_blocks).alias("query_block"))
    best = pin(_best(asked, ours, [*key, "block", "query_block"], count))

    served = best.groupBy("query_id").count().filter(F.col("count") >= min(count, size["rows"] - 1))
    short = rows.filter("asked").join(served, F.col("id") == F.col("query_id"), "left_anti").select("id", "vector")
    lacking = short.count()
    if lacking:
        row_blocks, query_blocks = F.lit(-(-size["rows"] // BLOCK_ROWS)), F.lit(-(-lacking // BLOCK_QUERIES))
        ours = stored.filter("table = 0").select("id", "vector", one_of(row_blocks).alias("block"),
                                                 each(query_blocks).alias("query_block"))
        asked = short.select("id", "vector", each(row_blocks).alias("block"), one_of(query_blocks).alias("query_block"))
        best = best.join(served, "query_id", "left_semi").unionByName(_best(asked, ours, ["block", "query_block"], count))
    return best.withColumnRenamed("id", id_column)


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(table_file(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
