"""Column expressions used by the cleaning and reporting plans.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` (so it
stays inside whole-stage code generation), except ``cast_int_columns`` and
``fill_zero``, which take and return a DataFrame.

Parsing is strict by default: a value that is present but cannot be parsed
stops the job with an error naming the column and the value. This does not
depend on the session's ANSI setting. With ``strict=False`` such a value
becomes null instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c) -> str:
    return c if isinstance(c, str) else "value"


def _checked(text: Column, parsed: Column, label: str, strict: bool) -> Column:
    """Return ``parsed``; where ``text`` is present but ``parsed`` is null, fail."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"cannot parse {label}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_guard(pairs) -> Column:
    """One predicate that fails the job if any ``(name, text, parsed)`` triple failed.

    Put it in a filter before projecting the leniently parsed values: it is
    true for rows where every present text parsed, and raises otherwise,
    naming the first failing column and its value. Checking all columns in
    one predicate keeps generated code small, which is several times faster
    than guarding each parsed column on its own.
    """
    pairs = list(pairs)
    failed = [text.isNotNull() & parsed.isNull() for _, text, parsed in pairs]
    any_failed = failed[0]
    for f in failed[1:]:
        any_failed = any_failed | f
    message = F.coalesce(*[F.when(f, F.concat(F.lit(f"cannot parse {name}: '"), text, F.lit("'")))
                           for f, (name, text, _) in zip(failed, pairs)])
    return F.when(any_failed, F.raise_error(message)).otherwise(F.lit(True))


def first_token(col, sep: str = ",") -> Column:
    """Text before the first ``sep``, untrimmed; text without ``sep`` stays whole.

    ``"Port Alder, QA"`` gives ``"Port Alder"``; null stays null.
    """
    return F.substring_index(_col(col), sep, 1)


def parse_date(col, fmt: str = "yyyy-MM-dd", strict: bool = True) -> Column:
    """Parse text to a date with ``fmt``; unparseable text fails (or nulls)."""
    text = _col(col)
    return _checked(text, F.try_to_date(text, fmt), _name(col), strict)


def parse_number(col, strict: bool = True) -> Column:
    """Parse numeric text (``"12"``, ``"12.5"``, ``"-5.9"``) to a double."""
    text = _col(col)
    number = text.try_cast("double")
    if strict:
        # NaN and infinities parse as doubles but are not measures.
        number = F.when(F.isnan(number) | (F.abs(number) == float("inf")), F.lit(None)).otherwise(number)
    return _checked(text, number, _name(col), strict)


def to_int(col, strict: bool = True) -> Column:
    """Numeric text to INT, truncating toward zero: ``"-5.9"`` gives -5.

    The step through double accepts float-formatted text such as ``"12.0"``.
    Out-of-range values, NaN and non-numeric text fail (or become null).
    """
    text = _col(col)
    value = text.try_cast("double").try_cast("int")
    return _checked(text, value, _name(col), strict)


def normalize_code(col, strict: bool = True) -> Column:
    """Float-formatted code to integer text: ``"2470.0"`` gives ``"2470"``.

    The number is truncated toward zero and leading zeros are lost. Doubles
    keep every integer up to 2**53 exact, so large codes are not altered.
    """
    text = _col(col)
    value = text.try_cast("double").try_cast("bigint").cast("string")
    return _checked(text, value, _name(col), strict)


def cast_int_columns(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Convert text measures to INT in one projection (see ``to_int``)."""
    return df.withColumns({c: to_int(c, strict) for c in cols})


def threshold_flag(col, threshold: int = 0) -> Column:
    """1 when the value is strictly above ``threshold``, else 0; null gives 0."""
    return F.when(_col(col) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def coalesce_key(*cols) -> Column:
    """First non-null of the given key columns, for the keys of an outer join."""
    return F.coalesce(*[_col(c) for c in cols])


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace a missing count by 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in cols})


def concat_label(*cols, sep: str = ", ") -> Column:
    """Join the parts with ``sep``; null when any part is null (never skips)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def reads_as(col, number: float, strict: bool = True) -> Column:
    """True when the text parses to ``number`` (``"0"`` and ``"0.0"`` both read as 0).

    Null text gives null, which a filter treats as false. Non-numeric text
    fails the job, or with ``strict=False`` reads as null.
    """
    return parse_number(col, strict) == F.lit(float(number))
