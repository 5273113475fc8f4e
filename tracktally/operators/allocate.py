"""General operators that most of the inventory is made of.

* Totals within a group, joined back to the rows: the skew-safe form of
  ``sum(x).over(Window.partitionBy(keys))``. A partitioned window sends a
  whole group to one task, and the hot county and the two large carriers
  hold a large part of all links; a grouped aggregate combines map-side
  instead, and its result has one row per group.
* Expansion over a year range.

Broadcasts. A table is broadcast explicitly only when its size is bounded
by fixed domains rather than by the data: its key is made of counties of
one state, carriers, fuel categories, analysis years, source categories,
pollutants or grant regions, so it has at most the product of those
domain sizes in rows whatever the size of the network. The largest are
the factor table (5 SCCs x 54 pollutants x 40 years, at most 10,800
rows) and the county grant table (6 regions x 254 counties x 40 years,
at most 60,960 rows).
Tables that grow with the data (links, yards, register rows) are joined
without a hint; adaptive execution measures the materialised side at run
time and turns the join into a broadcast only when it is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the shuffle
join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import safe_divide, year_sequence


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast; its key must lie in fixed domains (see above)."""
    return F.broadcast(df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` where null keys match each other (as in a group)."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def group_totals(
    df: DataFrame, keys: Sequence[str], value: str | Column, name: str
) -> DataFrame:
    """One row per group of ``keys`` with ``sum(value)`` as ``name``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v).alias(name))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = the total of ``value`` over each group of ``keys``.

    Null keys form their own group, as in a window partition. ``keys``
    must come from fixed domains, so the totals are broadcast.
    """
    totals = bounded_broadcast(group_totals(df, keys, value, name))
    return null_safe_join(df, totals, keys, "left")


def with_share(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    total_name: str,
    share_name: str,
) -> DataFrame:
    """Add the group total of ``value`` and the row's share of it.

    The share is null where the total is 0 or null.
    """
    out = with_group_total(df, keys, value, total_name)
    return out.withColumn(share_name, safe_divide(F.col(value), F.col(total_name)))


def expand_years(
    df: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR, name: str = "year"
) -> DataFrame:
    """Repeat each row once for every year ``first..last``."""
    return df.withColumn(name, F.explode(year_sequence(first, last)))
