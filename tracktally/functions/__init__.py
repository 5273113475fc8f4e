"""Column expressions shared by the operators (all built-in Spark functions)."""

from tracktally.functions.expressions import (
    fips5,
    literal_map,
    name_key,
    safe_divide,
    sig_round,
    strip_ws,
    sum_or_zero,
    year_sequence,
)
from tracktally.functions.headers import snake_case, snake_case_column

__all__ = [
    "fips5",
    "literal_map",
    "name_key",
    "safe_divide",
    "sig_round",
    "snake_case",
    "snake_case_column",
    "strip_ws",
    "sum_or_zero",
    "year_sequence",
]
