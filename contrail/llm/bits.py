"""A bit table of fixed size that tells which keys may be in a set.

It drops most rows that a join would drop, before they are shuffled. It lets some through by
chance, more of them the larger the set, but never drops a row that belongs to the set. So the
exact join after it gives the same result for sets of every size. Keys are evenly spread
numbers, such as hashes; each marks two places, which its bits from 0 and from ``second`` on name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB, for any set.
TABLE_BITS = 26


def bit_table(keys: DataFrame, second: int = 32) -> np.ndarray:
    """Mark the keys in the only column; at most 2**(TABLE_BITS - 6) rows of 64 bits come back."""
    size = 1 << TABLE_BITS
    key = F.col(keys.columns[0])
    places = F.array(key.bitwiseAND(size - 1), F.shiftrightunsigned(key, second).bitwiseAND(size - 1))
    marks = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(size >> 6, dtype="<i8")
    table[marks["word"].to_numpy(dtype=np.int64)] = marks["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def known(table: np.ndarray, keys: np.ndarray, second: int = 32) -> np.ndarray:
    """Whether each unsigned key may be in the set."""
    found = np.ones(len(keys), dtype=bool)
    for places in (keys, keys >> np.uint64(second)):
        places = places & np.uint64((1 << TABLE_BITS) - 1)
        found &= (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def may_be_in(table: np.ndarray, key: Column) -> Column:
    """``known`` for a column of signed keys without nulls; only the keys travel to Python."""
    @F.arrow_udf("boolean")
    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(known(table, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return look_up(key)
