"""Column expressions: parsing, casting, flags and labels."""

from contrail.functions.scalars import (
    cast_int_columns,
    coalesce_key,
    concat_label,
    fill_zero,
    first_token,
    normalize_code,
    parse_date,
    parse_number,
    reads_as,
    threshold_flag,
    to_int,
)

__all__ = [
    "cast_int_columns",
    "coalesce_key",
    "concat_label",
    "fill_zero",
    "first_token",
    "normalize_code",
    "parse_date",
    "parse_number",
    "reads_as",
    "threshold_flag",
    "to_int",
]
