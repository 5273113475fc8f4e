"""Fuel allocation: statewide base-year fuel spread over track links.

Class I line-haul fuel is pooled statewide, split over counties by the
county shares, and spread over the county's Class I line-haul links by
track miles (all Class I carriers together). Every other carrier's line-haul
and switching fuel is spread over its own links statewide by track miles.

All operators take and return DataFrames with lower snake-case columns, as
produced by :func:`tracktally.sources.tables.read_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import literal_map, safe_divide
from tracktally.operators.allocate import bounded_broadcast, with_share

LINK_COLUMNS = [
    "fraarcid",
    "frfranode",
    "tofranode",
    "stateab",
    "stcntyfips",
    "net",
    "miles",
    "yardname",
    *C.OPERATOR_COLUMNS,
    "geometry",
]


def split_valid_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split links into (valid, quarantined).

    A link is valid when its county, network code and miles are present and
    its miles are not negative. Quarantined rows keep every column and add
    ``reason``. Both outputs come from one pass over the same rows, so their
    union is the input.
    """
    reason = (
        F.when(F.col("stcntyfips").isNull(), F.lit("null county"))
        .when(F.col("net").isNull(), F.lit("null network code"))
        .when(F.col("miles").isNull(), F.lit("null miles"))
        .when(F.col("miles") < 0, F.lit("negative miles"))
    )
    tagged = links.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def classify_links(
    links: DataFrame,
    state: str = C.STATE_AB,
    groups: dict[str, str] = C.NETWORK_GROUPS,
    kept: list[str] = C.KEPT_NETWORK_GROUPS,
) -> DataFrame:
    """Keep in-state links on kept network groups; add group and fuel category.

    Adds ``rr_netgrp`` (from ``net``) and ``friylab`` (``Fcat`` for Freight,
    ``IYcat`` otherwise); every input column is kept.
    """
    grp = F.try_element_at(literal_map(groups), F.col("net"))
    return (
        links.filter(F.col("stateab") == state)
        .withColumn("rr_netgrp", grp)
        .filter(F.col("rr_netgrp").isin(kept))
        .withColumn(
            "friylab",
            F.when(F.col("rr_netgrp") == "Freight", F.lit(C.LINE_HAUL)).otherwise(F.lit(C.SWITCHING)),
        )
    )


def explode_operators(
    links: DataFrame,
    renames: dict[str, str] | None = None,
    operator_columns: list[str] = C.OPERATOR_COLUMNS,
) -> DataFrame:
    """One row per link and distinct carrier of its operator columns.

    Null and empty values are skipped; values are compared exactly.
    ``renames`` is applied before duplicates are removed, so a link naming
    both the old and the new code of a carrier counts it once. Each row
    carries the link's full miles; operator columns are dropped.
    """
    vals = []
    for c in operator_columns:
        v = F.col(c)
        for old, new in (renames or {}).items():
            v = F.when(v == old, F.lit(new)).otherwise(v)
        vals.append(v)
    carriers = F.array_distinct(F.filter(F.array(*vals), lambda x: x.isNotNull() & (x != "")))
    return links.withColumn("carrier", F.explode(carriers)).drop(*operator_columns)


def apply_carrier_rules(
    links: DataFrame,
    carrier_groups: DataFrame,
    renames: dict[str, str] = C.CARRIER_RENAMES,
    dropped: list[str] = C.DROPPED_CARRIERS,
    dart_county: int = C.DART_COUNTY,
) -> DataFrame:
    """Link x carrier rows of classified links, with carrier rules applied.

    Old carrier codes are renamed before de-duplication; dropped carriers go;
    DART stays only in its county and AMTK only on Freight track. The carrier
    group is attached by exact carrier (null when the carrier has none).
    """
    rows = explode_operators(classify_links(links), renames)
    rows = (
        rows.filter(~F.col("carrier").isin(dropped))
        .filter((F.col("carrier") != "DART") | (F.col("stcntyfips") == dart_county))
        .filter((F.col("carrier") != "AMTK") | (F.col("rr_netgrp") == "Freight"))
    )
    groups = carrier_groups.select("carrier", "rr_group").dropDuplicates(["carrier"])
    return rows.join(groups, "carrier", "left")


def fill_yard_names(links: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply manual yard-name fixes on (link id, network code).

    ``yardname_v1`` is the fix where one matches (the smallest name if
    several do), else the link's own name; ``fixed`` says whether a fix
    matched. Every input column is kept.
    """
    best = fixes.groupBy("fraarcid", "net").agg(F.min("yardname_filled_arcmap").alias("__fix"))
    out = links.join(best, ["fraarcid", "net"], "left")
    return out.withColumn("yardname_v1", F.coalesce("__fix", "yardname")).withColumn(
        "fixed", F.col("__fix").isNotNull()
    ).drop("__fix")


def unpivot_fuel(fuel_usage: DataFrame) -> DataFrame:
    """Per-carrier ``LineHaul``/``Yard`` gallons as (carrier, friylab) rows.

    Null amounts stay as rows with a null ``st_fuel_consmp``.
    """
    return fuel_usage.select(
        F.col("rr_carrier").alias("carrier"),
        F.inline(
            F.array(
                F.struct(F.lit(C.LINE_HAUL).alias("friylab"), F.col("line_haul").alias("st_fuel_consmp")),
                F.struct(F.lit(C.SWITCHING).alias("friylab"), F.col("yard").alias("st_fuel_consmp")),
            )
        ),
    )


def class1_pool(fuel_usage: DataFrame, carrier_groups: DataFrame) -> DataFrame:
    """One row: ``pool`` = summed line-haul gallons of Class I carriers."""
    cls1 = carrier_groups.filter(F.col("rr_group") == C.CLASS_I).select("carrier").distinct()
    fuel = fuel_usage.select(F.col("rr_carrier").alias("carrier"), "line_haul")
    return fuel.join(cls1, "carrier", "left_semi").agg(F.sum("line_haul").alias("pool"))


def county_control_totals(
    fuel_usage: DataFrame, carrier_groups: DataFrame, county_shares: DataFrame
) -> DataFrame:
    """County Class I line-haul gallons = pooled Class I fuel x county share.

    Shares are used as delivered (not renormalised).
    """
    pool = class1_pool(fuel_usage, carrier_groups)
    shares = county_shares.select(F.col("fips").alias("stcntyfips"), F.col("county_pct"))
    return shares.crossJoin(F.broadcast(pool)).select(
        "stcntyfips", "county_pct", (F.col("pool") * F.col("county_pct")).alias("county_gallons")
    )


def mile_mix(carrier_rows: DataFrame) -> DataFrame:
    """Class I link-carrier share of the Class I track miles of its county.

    ``totnetmiles`` sums miles over all Class I rows of the same (county,
    fuel category); a link with two Class I carriers counts twice.
    ``milemx`` is null where miles are null or the total is 0 or null.
    """
    cls1 = carrier_rows.filter(F.col("rr_group") == C.CLASS_I)
    return with_share(cls1, ["stcntyfips", "friylab"], "miles", "totnetmiles", "milemx")


def allocate_class1(mix_rows: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Class I line-haul gallons per link and carrier.

    Gallons = the county control total x the row's mile mix; null where the
    county has no share. Fuel of share counties without Class I track is
    lost, not moved (reported by the coverage audit).
    """
    lh = mix_rows.filter((F.col("friylab") == C.LINE_HAUL) & F.col("stcntyfips").isNotNull())
    totals = control_totals.select("stcntyfips", "county_pct", "county_gallons")
    out = lh.join(bounded_broadcast(totals), "stcntyfips", "left")
    return out.withColumn("link_fuel_consmp", F.col("county_gallons") * F.col("milemx"))


def allocate_by_carrier(carrier_rows: DataFrame, fuel: DataFrame) -> DataFrame:
    """Gallons of every row except Class I line haul, by carrier mile share.

    ``totnetmiles`` sums miles over the carrier's rows of the same fuel
    category statewide; gallons = the carrier's statewide amount x miles /
    ``totnetmiles``. Rows of carriers without a group, without fuel or with
    a null amount are dropped.
    """
    rows = carrier_rows.filter(F.col("rr_group").isNotNull()).filter(
        ~((F.col("rr_group") == C.CLASS_I) & (F.col("friylab") == C.LINE_HAUL))
    )
    amounts = fuel.filter(F.col("st_fuel_consmp").isNotNull()).select("carrier", "friylab", "st_fuel_consmp")
    rows = rows.join(bounded_broadcast(amounts), ["carrier", "friylab"], "inner")
    rows = with_share(rows, ["carrier", "friylab"], "miles", "totnetmiles", "milemx")
    return rows.withColumn(
        "link_fuel_consmp",
        safe_divide(F.col("st_fuel_consmp") * F.col("miles"), F.col("totnetmiles")),
    )


LINK_FUEL_COLUMNS = [
    "fraarcid",
    "stcntyfips",
    "carrier",
    "rr_group",
    "rr_netgrp",
    "friylab",
    "miles",
    "totnetmiles",
    "milemx",
    "county_pct",
    "link_fuel_consmp",
]


def link_fuel(
    links: DataFrame,
    carrier_groups: DataFrame,
    fuel_usage: DataFrame,
    county_shares: DataFrame,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Base-year gallons per link and carrier, both allocation branches.

    ``links`` are the links to allocate over (normally the valid links).
    Carriers without a group are dropped. ``county_pct`` is null on rows of
    the per-carrier branch. ``extra_columns`` are link columns to carry
    along (for example ``yardname_v1`` or ``geometry``).
    """
    return link_fuel_from_rows(
        allocation_rows(links, carrier_groups, extra_columns), carrier_groups, fuel_usage, county_shares, extra_columns
    )


def allocation_rows(links: DataFrame, carrier_groups: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """The narrow link x carrier rows that both allocation branches start from.

    Carrier rules applied, carriers without a group dropped, only the
    columns the allocation needs (plus ``extra_columns``).
    """
    extra = extra_columns or []
    rows = apply_carrier_rules(links, carrier_groups).filter(F.col("rr_group").isNotNull())
    return rows.select("fraarcid", "stcntyfips", "carrier", "rr_group", "rr_netgrp", "friylab", "miles", *extra)


def link_fuel_from_rows(
    rows: DataFrame,
    carrier_groups: DataFrame,
    fuel_usage: DataFrame,
    county_shares: DataFrame,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Both allocation branches over prepared :func:`allocation_rows`.

    Each branch reads the rows twice (group totals, then the rows joined
    to the broadcast totals), so a caller that stores the rows once reads
    the wide link table only once.
    """
    extra = extra_columns or []
    totals = county_control_totals(fuel_usage, carrier_groups, county_shares)
    class1 = allocate_class1(mile_mix(rows), totals).select(*LINK_FUEL_COLUMNS, *extra)
    others = allocate_by_carrier(rows, unpivot_fuel(fuel_usage)).withColumn(
        "county_pct", F.lit(None).cast("double")
    ).select(*LINK_FUEL_COLUMNS, *extra)
    return class1.unionByName(others)


def fuel_per_mile(carrier_rows: DataFrame, fuel: DataFrame) -> DataFrame:
    """Statewide gallons per track mile by fuel category (ratio of sums).

    Miles are summed per (carrier, fuel category) of the surveyed carriers,
    also where the amount is missing; both sides are then summed per category.
    """
    miles = carrier_rows.groupBy("carrier", "friylab").agg(F.sum("miles").alias("miles"))
    both = miles.join(fuel, ["carrier", "friylab"], "inner")
    out = both.groupBy("friylab").agg(
        F.sum("st_fuel_consmp").alias("gallons"), F.sum("miles").alias("miles")
    )
    return out.withColumn("gal_per_mile", safe_divide(F.col("gallons"), F.col("miles")))
