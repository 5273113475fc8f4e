"""Small column expressions used across the operators.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends.

    Spark's ``trim`` removes only spaces; delivered names carry tabs too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def name_key(col: Column | str) -> Column:
    """Lower-case name with surrounding white space removed, for matching."""
    return F.lower(strip_ws(col))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0 or null (ANSI-safe)."""
    return F.try_divide(num, F.when(den != 0, den))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that gives 0 rather than null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))


def fips5(col: Column | str) -> Column:
    """County code as 5-digit text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), 5, "0")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A literal ``MapType`` column built from a Python dict."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def year_sequence(first: Column | int, last: Column | int) -> Column:
    """Array of years ``first..last``; empty when ``last < first``.

    ``sequence`` counts down when the end is below the start, so the range
    is guarded.
    """
    f = F.lit(first) if isinstance(first, int) else first
    la = F.lit(last) if isinstance(last, int) else last
    return F.when(la >= f, F.sequence(f, la)).otherwise(F.array().cast("array<int>"))


def sig_round(col: Column | str, digits: int = 9) -> Column:
    """Round a double to ``digits`` significant digits.

    Sums of doubles depend on the order of addition; rounding published
    figures to significant digits makes results comparable across engines
    and partitionings. The value is scaled by an exact power of ten,
    rounded half to even, and scaled back; zero, null, NaN and infinities
    pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    k = F.lit(digits - 1) - F.floor(F.log10(F.abs(c)))
    p = F.pow(F.lit(10.0), F.abs(k))
    scaled = F.when(k >= 0, F.rint(c * p) / p).otherwise(F.rint(c / p) * p)
    finite = c.isNotNull() & ~F.isnan(c) & (c != 0) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, scaled).otherwise(c)
