"""Shaping of published query results.

A published table has a declared column list and types. Doubles are
rounded to significant digits: sums of doubles depend on the order of
addition, which depends on partitioning, so unrounded last digits are not
part of a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally.functions.expressions import sig_round

SIGNIFICANT_DIGITS = 9


def publish(df: DataFrame, columns: str, digits: int | None = SIGNIFICANT_DIGITS) -> DataFrame:
    """Select ``columns`` ("name type, ...") in order, cast, and round doubles.

    Delivered values are not sums: tables of them pass ``digits=None`` and keep every digit.
    """
    out = []
    for spec in columns.split(","):
        name, typ = spec.strip().rsplit(" ", 1)
        c = F.col(f"`{name}`").cast(typ)
        if typ == "double" and digits is not None:
            c = sig_round(c, digits)
        out.append(c.alias(name))
    return df.select(*out)


def sig_sql(expr: str, digits: int = SIGNIFICANT_DIGITS) -> str:
    """DuckDB text of the same significant-digit rounding, for test SQL."""
    x = f"CAST({expr} AS DOUBLE)"
    k = f"({digits - 1} - floor(log10(abs({x}))))"
    p = f"pow(10.0, abs({k}))"
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} = 0 OR isinf({x}) THEN {x} "
        f"WHEN {k} >= 0 THEN round_even({x} * {p}, 0) / {p} "
        f"ELSE round_even({x} / {p}, 0) * {p} END"
    )
