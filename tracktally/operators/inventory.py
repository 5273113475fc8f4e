"""Activity and emission quantities per year, county, SCC, yard and pollutant.

Base-year link gallons are projected over the analysis years by the growth
factor of the carrier group, rolled up to counties, given their source
category, and the yard category is re-spread statewide over external yards
by their fuel weights. Grams are factor x gallons.

The county roll-up is taken *before* the projection: every growth factor
is constant within a (carrier group, year), so summing links first and
multiplying afterwards gives the same totals while the expanded table has
one row per county group and year instead of one per link and year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import literal_map, sum_or_zero
from tracktally.operators.allocate import bounded_broadcast, expand_years
from tracktally.operators.factors import SCC_ATTRIBUTES

GROUP_KEYS = ["stcntyfips", "carrier", "friylab", "rr_netgrp", "rr_group"]


def projection_factors(
    series: DataFrame,
    freight_groups: list[str] = C.FREIGHT_SERIES_GROUPS,
    passenger_groups: list[str] = C.PASSENGER_SERIES_GROUPS,
) -> DataFrame:
    """(rr_group, year, proj_fac) from the (year, series, factor) table."""
    groups = F.create_map(
        F.lit("Freight"),
        F.array(*[F.lit(g) for g in freight_groups]),
        F.lit("Passenger"),
        F.array(*[F.lit(g) for g in passenger_groups]),
    )
    return series.select(
        F.explode(F.try_element_at(groups, F.col("series"))).alias("rr_group"),
        "year",
        F.col("factor").alias("proj_fac"),
    )


def county_dimension(counties: DataFrame) -> DataFrame:
    """County FIPS and name."""
    return counties.select(
        F.col("fips_st_cnty_cd").alias("stcntyfips"), F.col("cnty_nm").alias("county_name")
    ).dropDuplicates(["stcntyfips"])


def project_fuel(link_fuel: DataFrame, proj: DataFrame) -> DataFrame:
    """Link-carrier gallons for every analysis year.

    gallons = base-year gallons x the group's growth factor of the year; a
    missing or null factor gives 0 gallons and the row is kept. Miles are
    not scaled.
    """
    rows = expand_years(link_fuel)
    out = rows.join(F.broadcast(proj), ["rr_group", "year"], "left")
    return out.withColumn(
        "gallons", F.col("link_fuel_consmp") * F.coalesce(F.col("proj_fac"), F.lit(0.0))
    )


def county_fuel(
    link_fuel: DataFrame, proj: DataFrame, counties: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Projected gallons and miles per year, county, carrier, category and groups.

    Links are summed to county groups first, then expanded over the given
    years (all analysis years by default) and scaled (see the module note).
    Sums of nulls give 0.
    """
    base = link_fuel.groupBy(*GROUP_KEYS).agg(
        sum_or_zero("link_fuel_consmp").alias("base_gallons"), sum_or_zero("miles").alias("miles")
    )
    expanded = expand_years(base) if years is None else base.withColumn("year", F.explode(F.lit(list(years))))
    yearly = expanded.join(F.broadcast(proj), ["rr_group", "year"], "left")
    yearly = yearly.withColumn(
        "gallons", F.col("base_gallons") * F.coalesce(F.col("proj_fac"), F.lit(0.0))
    )
    named = yearly.join(F.broadcast(county_dimension(counties)), "stcntyfips", "left")
    return named.select("year", *GROUP_KEYS[:1], "county_name", *GROUP_KEYS[1:], "gallons", "miles")


def assign_scc(county_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Attach the source category by (carrier group, network group).

    Rows without a crosswalk entry are dropped.
    """
    cw = crosswalk.select("rr_group", "rr_netgrp", "scc_description_level_4")
    code = F.try_element_at(literal_map({v: k for k, v in C.SCC_CATEGORIES.items()}), F.col("scc_description_level_4"))
    return county_rows.join(F.broadcast(cw), ["rr_group", "rr_netgrp"], "inner").withColumn("scc", code)


def yard_weights(yards: DataFrame, state_fips: int = C.STATE_FIPS) -> DataFrame:
    """In-state external yards whose fuel weight is not 0 (null weights stay)."""
    return yards.filter(
        (F.col("state_id") == state_fips) & ~F.col("final_2016_fuel_use").eqNullSafe(0.0)
    ).select(
        "eis_facility_id",
        F.col("fips").alias("stcntyfips"),
        "yard_name",
        "site_latitude",
        "site_longitude",
        F.col("final_2016_fuel_use").alias("weight"),
    )


def redistribute_yard_fuel(scc_rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Yard-category gallons pooled statewide per year and split by yard weight.

    Eligible yards have a non-null weight and lie in a county that has
    yard-category rows that year. Every table here is bounded by years x
    yards, so the shares are computed with broadcast joins.
    """
    yard = scc_rows.filter(F.col("scc") == C.SCC_YARD)
    pool = yard.groupBy("year").agg(F.sum("gallons").alias("pool"))
    present = yard.select("year", "stcntyfips").distinct()
    w = weights.filter(F.col("weight").isNotNull())
    eligible = bounded_broadcast(present).join(w, "stcntyfips", "inner")
    wsum = eligible.groupBy("year").agg(F.sum("weight").alias("wsum"))
    out = eligible.join(F.broadcast(pool), "year").join(F.broadcast(wsum), "year")
    return out.withColumn("gallons", F.col("pool") * F.col("weight") / F.col("wsum")).select(
        "year",
        "eis_facility_id",
        "stcntyfips",
        "yard_name",
        "site_latitude",
        "site_longitude",
        "weight",
        "gallons",
    )


ACTIVITY_COLUMNS = [
    "year",
    "stcntyfips",
    "county_name",
    "carrier",
    "friylab",
    "rr_netgrp",
    "rr_group",
    "scc",
    "scc_description_level_4",
    "eis_facility_id",
    "yardname_v1",
    "site_latitude",
    "site_longitude",
    "gallons",
    "miles",
]


def activity(scc_rows: DataFrame, yards: DataFrame, counties: DataFrame) -> DataFrame:
    """Non-yard county rows plus redistributed yard rows, one schema.

    Yard rows have no carrier, carrier group or miles; non-yard rows have
    no yard id, name or position.
    """
    non_yard = (
        scc_rows.filter(F.col("scc") != C.SCC_YARD)
        .withColumn("eis_facility_id", F.lit(None).cast("bigint"))
        .withColumn("yardname_v1", F.lit(None).cast("string"))
        .withColumn("site_latitude", F.lit(None).cast("double"))
        .withColumn("site_longitude", F.lit(None).cast("double"))
        .select(*ACTIVITY_COLUMNS)
    )
    yard_rows = (
        yards.join(F.broadcast(county_dimension(counties)), "stcntyfips", "left")
        .withColumn("carrier", F.lit(None).cast("string"))
        .withColumn("friylab", F.lit(C.SWITCHING))
        .withColumn("rr_netgrp", F.lit("Yard"))
        .withColumn("rr_group", F.lit(None).cast("string"))
        .withColumn("scc", F.lit(C.SCC_YARD))
        .withColumn("scc_description_level_4", F.lit(C.YARD_CATEGORY))
        .withColumn("yardname_v1", F.col("yard_name"))
        .withColumn("miles", F.lit(None).cast("double"))
        .select(*ACTIVITY_COLUMNS)
    )
    return non_yard.unionByName(yard_rows)


def emissions_detail(activity_rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Activity rows x the factors of their SCC and year; grams = factor x gallons.

    The factor table is bounded by SCCs x pollutants x years, so it is broadcast.
    """
    f = factors.withColumnRenamed("anals_yr", "year").drop("scc_description_level_4")
    out = activity_rows.join(bounded_broadcast(f), ["scc", "year"], "inner")
    return out.withColumn("em_quant", F.col("em_fac") * F.col("gallons"))


INVENTORY_KEYS = [
    "year",
    "stcntyfips",
    "county_name",
    "dat_cat_code",
    "sector_description",
    "scc_description_level_1",
    "scc_description_level_2",
    "scc_description_level_3",
    "scc",
    "scc_description_level_4",
    "eis_facility_id",
    "yardname_v1",
    "pol_type",
    "pollutant",
    "pol_desc",
]


CELL_KEYS = ["year", "stcntyfips", "county_name", "scc", "scc_description_level_4", "eis_facility_id", "yardname_v1"]


def emissions_inventory_from_activity(activity_rows: DataFrame, factors: DataFrame) -> DataFrame:
    """The inventory, summing activity over carriers before applying factors.

    A factor depends only on (SCC, year, pollutant), so the carriers of an
    inventory cell share it: the cell's grams are factor x the cell's
    summed gallons, its mean factor is the factor, and its gallons and
    miles are the cell's sums, repeated on each pollutant row. Summing
    first shrinks the table before it is multiplied by the pollutants.
    Yard rows come one per (year, yard) from the redistribution and are
    not summed. Equal to :func:`emissions_inventory` of
    :func:`emissions_detail`.
    """
    non_yard = activity_rows.filter(F.col("scc") != C.SCC_YARD)
    yard = activity_rows.filter(F.col("scc") == C.SCC_YARD)
    summed = non_yard.groupBy(*CELL_KEYS).agg(
        sum_or_zero("gallons").alias("gallons"),
        sum_or_zero("miles").alias("miles"),
        F.min("site_latitude").alias("site_latitude"),
        F.min("site_longitude").alias("site_longitude"),
    )
    # Redistributed yard rows are already one per (year, yard): no carriers
    # to sum, so they skip the shuffle (they are the rows that grow with
    # the number of yards).
    single = yard.select(
        *CELL_KEYS,
        F.coalesce(F.col("gallons"), F.lit(0.0)).alias("gallons"),
        F.coalesce(F.col("miles"), F.lit(0.0)).alias("miles"),
        "site_latitude",
        "site_longitude",
    )
    cells = summed.unionByName(single)
    f = factors.withColumnRenamed("anals_yr", "year").drop("scc_description_level_4")
    out = cells.join(bounded_broadcast(f), ["scc", "year"], "inner")
    out = out.withColumn("em_quant", F.coalesce(F.col("em_fac") * F.col("gallons"), F.lit(0.0)))
    return out.select(*INVENTORY_KEYS, "em_fac", "em_quant", "gallons", "miles", "site_latitude", "site_longitude")


def emissions_inventory(detail: DataFrame) -> DataFrame:
    """Sum the detail over carriers on the 15 inventory keys.

    Mean factor; summed grams, gallons and miles (0 when all null); yard
    position (constant per yard).
    """
    return detail.groupBy(*INVENTORY_KEYS).agg(
        F.avg("em_fac").alias("em_fac"),
        sum_or_zero("em_quant").alias("em_quant"),
        sum_or_zero("gallons").alias("gallons"),
        sum_or_zero("miles").alias("miles"),
        F.min("site_latitude").alias("site_latitude"),
        F.min("site_longitude").alias("site_longitude"),
    )
