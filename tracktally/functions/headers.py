"""Header normalisation: delivered column names to lower snake case.

Rule: insert ``_`` between an upper-case run and an upper-case letter that
starts a capitalised word, and between a lower-case letter or digit and a
following upper-case letter; turn ``-`` into ``_``; lower-case; turn every
run of characters other than letters, digits and ``_`` into ``_``.
Leading and trailing ``_`` stay (``EPA Tool?`` becomes ``epa_tool_``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER_RUN = r"([A-Z]+)([A-Z][a-z])"
_LOWER_UPPER = r"([a-z0-9])([A-Z])"
_NON_WORD = r"[^a-z0-9_]+"


def snake_case(name: str) -> str:
    """Normalise one header (used for the schema of a table being read)."""
    s = re.sub(_UPPER_RUN, r"\1_\2", name)
    s = re.sub(_LOWER_UPPER, r"\1_\2", s)
    s = s.replace("-", "_").lower()
    return re.sub(_NON_WORD, "_", s)


def snake_case_column(col: Column | str) -> Column:
    """The same rule as a Spark expression, for headers held as data."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c, _UPPER_RUN, "$1_$2")
    s = F.regexp_replace(s, _LOWER_UPPER, "$1_$2")
    s = F.lower(F.regexp_replace(s, "-", "_"))
    return F.regexp_replace(s, _NON_WORD, "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to lower snake case."""
    return df.toDF(*[snake_case(c) for c in df.columns])
