"""Joins, aggregations, window ranks, sorts and top-k.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(statically from file statistics, or at run time from shuffle statistics),
and beyond that the join falls back to a shuffle join. The one explicit
broadcast is in ``semi_join_in`` for a key set whose size is bounded by
construction (a top-k result).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.scalars import coalesce_key


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on a shared key column; rows seen on one side only stay.

    Joining by column name makes Spark emit one key column holding the first
    non-null of the two sides.
    """
    return left.join(right, on=key, how="full")


def join_on_coalesced_key(df: DataFrame, dim: DataFrame, key_cols: Sequence[str], dim_key: str) -> DataFrame:
    """Inner join to ``dim`` on the first non-null of ``key_cols``."""
    return df.join(dim, coalesce_key(*key_cols) == dim[dim_key], "inner")


def dimension_lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Inner join that attaches dimension attributes; unmatched rows drop."""
    return df.join(dim, df[key] == dim[dim_key], "inner")


def semi_join_in(df: DataFrame, keys: DataFrame, col: str, key_col: str, bounded: bool = False) -> DataFrame:
    """Keep rows whose ``col`` is in ``keys[key_col]``, without multiplying rows.

    ``bounded`` states that ``keys`` has a small size fixed by construction
    (such as a top-k), so it is broadcast and the large side is not shuffled.
    """
    right = keys.select(F.col(key_col).alias("__key")).distinct()
    if bounded:
        right = F.broadcast(right)
    return df.join(right, df[col] == right["__key"], "left_semi")


def count_by_key(df: DataFrame, key: str, alias: str, key_alias: str | None = None) -> DataFrame:
    """Rows per key value (a null key forms its own group)."""
    return df.groupBy(F.col(key).alias(key_alias or key)).agg(F.count(F.lit(1)).alias(alias))


def avg_by_keys(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of the non-null ``value`` per key combination, as double, unrounded.

    Integer sums stay exact, so the result does not depend on partitioning.
    """
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(alias))


def avg_by_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per key value (see ``avg_by_keys``)."""
    return avg_by_keys(df, [key], value, alias)


def rank_in_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], alias: str) -> DataFrame:
    """Number rows 1, 2, 3... within each group in ``order``, without ties.

    Call it on aggregated rows (one per group member), so each group holds a
    bounded number of rows however large the fact table is.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w))


def best_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order``, even on a tie.

    Spark plans the rank filter as a group limit, so each task keeps one row
    per group before the final sort.
    """
    tmp = "__rank"
    return rank_in_group(df, partition, order, tmp).filter(F.col(tmp) == 1).drop(tmp)


def sort_multi_key(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """Global sort on several keys given as ordered columns."""
    return df.orderBy(*cols)


def sort_by_aggregate(df: DataFrame, col: str) -> DataFrame:
    """Descending by an aggregate, a null before any number."""
    return df.orderBy(F.desc_nulls_first(col))


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the order ``by`` (include a tie-break key).

    Sort and limit stay adjacent, so Spark keeps only ``k`` rows per task.
    """
    return df.orderBy(*by).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], alias: str = "position") -> DataFrame:
    """Add 1..n in ``order`` without gaps.

    This ranks across the whole input in one task, so use it only on results
    whose size is bounded by a dimension (airports, carriers), never on facts.
    """
    return df.withColumn(alias, F.row_number().over(Window.orderBy(*order)))
