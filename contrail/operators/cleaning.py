"""Row and column cleaning operators.

Generic DataFrame steps: status filters, projections, null removal,
validation flags with a quarantine split, de-duplication and stacking.
Column names are parameters; nothing here knows about flights.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.scalars import reads_as

FLAG = "is_valid"


def filter_completed(df: DataFrame, flag_cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Keep rows where every status flag reads as the number 0.

    ``"0"`` and ``"0.0"`` both pass; a null flag drops the row; text that is
    not a number fails the job (with ``strict=False`` it drops the row).
    """
    cond = reduce(lambda a, b: a & b, [reads_as(c, 0, strict) for c in flag_cols])
    return df.filter(cond)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns by name; names that are absent are ignored."""
    return df.drop(*cols)


def project_role(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select one role's columns under shared names: ``{"origin": "id", ...}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def stack_roles(df: DataFrame, roles: Sequence[Mapping[str, str]], keep: Sequence[str] = (),
                role_col: str | None = None) -> DataFrame:
    """Emit one row per role from every input row, in a single scan.

    Each role maps input columns to shared output names, as in
    ``project_role``. This equals ``union_all`` of the role projections but
    reads the input once instead of once per role. ``keep`` columns are
    carried along unchanged; ``role_col`` names a column holding the role's
    position-independent label (the first output name's source column).
    """
    out_names = list(roles[0].values())
    structs = []
    for mapping in roles:
        if list(mapping.values()) != out_names:
            raise ValueError("every role must produce the same output names in the same order")
        fields = [F.col(src).alias(dst) for src, dst in mapping.items()]
        if role_col:
            fields.insert(0, F.lit(next(iter(mapping))).alias(role_col))
        structs.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*structs)))


def fence(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged behind a one-row-per-row generator.

    Catalyst infers constraints through every aliased column of a projection.
    With many computed columns (18 typed fields, each a parse with a check)
    and a filter above a later aggregate, that inference grows combinatorially
    and planning takes minutes. A generator's output carries no constraints
    from its input, so planning stays linear; execution is unchanged (the
    generator is code-generated and emits each row once).
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns: ``{"origin": "origin_airport_id"}``."""
    return df.withColumnsRenamed(dict(mapping))


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop a row with a null in any of ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def non_negative_rule(cols: Iterable[str]) -> Column:
    """AND of ``col >= 0``; null when a column is null and none is negative."""
    return reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in cols])


def flag_valid(df: DataFrame, non_negative_cols: Iterable[str], flag: str = FLAG) -> DataFrame:
    """Add boolean ``is_valid``: every listed column is zero or more.

    A null in a listed column makes the row invalid, so the valid and the
    quarantined halves always cover every row.
    """
    return df.withColumn(flag, F.coalesce(non_negative_rule(non_negative_cols), F.lit(False)))


def keep_valid(flagged: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows that pass validation, without the flag."""
    return flagged.filter(F.col(flag)).drop(flag)


def quarantine_invalid(flagged: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows that fail validation, flag included."""
    return flagged.filter(~F.col(flag))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows; a partial aggregate on each partition shrinks the shuffle."""
    return df.distinct()


def drop_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows equal on ``cols`` (all columns by default); nulls compare equal."""
    return df.dropDuplicates(list(cols) if cols else None)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
