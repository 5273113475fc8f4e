"""Published queries of the fuel-allocation stage.

Each function takes a Spark session and the folder holding the delivered
tables and returns the published DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import fuel as FU
from tracktally.operators import layers as LY
from tracktally.plans.publish import publish
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST
from tracktally.sources.tables import Tables

LINK_FUEL_SCHEMA = (
    "fraarcid bigint, stcntyfips int, carrier string, rr_group string, rr_netgrp string, "
    "friylab string, miles double, totnetmiles double, milemx double, county_pct double, "
    "link_fuel_consmp double"
)

INGEST_SCHEMA = (
    "fraarcid bigint, frfranode bigint, tofranode bigint, stateab string, stcntyfips int, "
    "net string, miles double, yardname string, rrowner1 string, rrowner2 string, "
    "rrowner3 string, trkrghts1 string, trkrghts2 string, trkrghts3 string, trkrghts4 string, "
    "trkrghts5 string, trkrghts6 string, trkrghts7 string, trkrghts8 string, trkrghts9 string, "
    "geometry string"
)


def valid_links(t: Tables) -> DataFrame:
    return FU.split_valid_links(t.rail_links)[0]


def base_link_fuel(t: Tables, links: DataFrame | None = None) -> DataFrame:
    """Link fuel over the valid links (unrounded, for later stages)."""
    return FU.link_fuel(
        links if links is not None else valid_links(t), t.carrier_groups, t.fuel_usage, t.county_shares
    )


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read links under the declared schema, write the valid and quarantined ones, return the valid.

    Both tables are written as new versions under the job's folder; the
    quarantined rows keep every column and add ``reason``.
    """
    valid, quarantined = FU.split_valid_links(Tables(spark, data_dir).rail_links)
    out = job_folder(spark, "links", data_dir)
    v = ST.replace_table(valid, f"{out}/valid_links")
    ST.write_findings(quarantined, f"{out}/quarantined_links")
    return publish(ST.read_table_version(spark, f"{out}/valid_links", v), INGEST_SCHEMA)


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state Freight, Industrial and Yard links with group and fuel category."""
    t = Tables(spark, data_dir)
    return publish(
        FU.classify_links(t.rail_links),
        "fraarcid bigint, stcntyfips int, net string, rr_netgrp string, friylab string, miles double",
    )


def explode_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link x distinct carrier rows of every link, with full link miles."""
    t = Tables(spark, data_dir)
    return publish(
        FU.explode_operators(t.rail_links),
        "fraarcid bigint, carrier string, stcntyfips int, net string, miles double",
    )


def fill_yard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with manual yard-name fixes applied."""
    t = Tables(spark, data_dir)
    return publish(
        FU.fill_yard_names(t.rail_links, t.yard_name_fixes),
        "fraarcid bigint, net string, yardname_v1 string, fixed boolean",
    )


def apply_carrier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link x carrier rows after the carrier rules, with carrier group."""
    t = Tables(spark, data_dir)
    return publish(
        FU.apply_carrier_rules(t.rail_links, t.carrier_groups),
        "fraarcid bigint, carrier string, rr_group string, stcntyfips int, rr_netgrp string, "
        "friylab string, miles double",
    )


def unpivot_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statewide gallons per carrier and fuel category."""
    t = Tables(spark, data_dir)
    return publish(FU.unpivot_fuel(t.fuel_usage), "carrier string, friylab string, st_fuel_consmp double")


def county_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County Class I line-haul gallons from the pool and the county shares."""
    t = Tables(spark, data_dir)
    return publish(
        FU.county_control_totals(t.fuel_usage, t.carrier_groups, t.county_shares),
        "stcntyfips int, county_pct double, county_gallons double",
    )


def mile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class I link-carrier mile mix within county and fuel category."""
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    return publish(
        FU.mile_mix(rows),
        "fraarcid bigint, carrier string, stcntyfips int, friylab string, miles double, "
        "totnetmiles double, milemx double",
    )


def allocate_class1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class I line-haul gallons per link and carrier."""
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    totals = FU.county_control_totals(t.fuel_usage, t.carrier_groups, t.county_shares)
    return publish(
        FU.allocate_class1(FU.mile_mix(rows), totals),
        "fraarcid bigint, carrier string, stcntyfips int, milemx double, county_pct double, "
        "link_fuel_consmp double",
    )


def flow_weighted_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class I line-haul gallons of each link by freight ton-miles and by track miles; links without a flow are findings."""
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    totals = FU.county_control_totals(t.fuel_usage, t.carrier_groups, t.county_shares)
    flows = LY.link_flows(t.rail_links.select("fraarcid", "miles"), t.freight_flows)
    out = LY.flow_weighted_fuel(FU.allocate_class1(FU.mile_mix(rows), totals), flows).checkpoint()
    missing = out.filter(~F.col("has_flow")).select("fraarcid", "stcntyfips")
    ST.write_findings(missing, f"{job_folder(spark, 'findings', data_dir)}/links_without_flow")
    return publish(
        out,
        "fraarcid bigint, stcntyfips int, ton_miles double, gallons_by_miles double, gallons_by_flow double, has_flow boolean",
    )


def allocate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gallons of the per-carrier branch per link and carrier."""
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    return publish(
        FU.allocate_by_carrier(rows, FU.unpivot_fuel(t.fuel_usage)),
        "fraarcid bigint, carrier string, rr_group string, friylab string, miles double, "
        "totnetmiles double, milemx double, link_fuel_consmp double",
    )


def link_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-year gallons per valid link and carrier (computed, not written)."""
    return publish(base_link_fuel(Tables(spark, data_dir)), LINK_FUEL_SCHEMA)


def fuel_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statewide gallons per track mile by fuel category."""
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    return publish(
        FU.fuel_per_mile(rows, FU.unpivot_fuel(t.fuel_usage)),
        "friylab string, gallons double, miles double, gal_per_mile double",
    )


def class1_county_co2_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-year CO2 tons of Class I line haul per county.

    Gallons are the county's allocated Class I line-haul fuel; the growth
    factor of the base year is 1, so no projection is needed.
    """
    t = Tables(spark, data_dir)
    rows = FU.apply_carrier_rules(t.rail_links, t.carrier_groups)
    totals = FU.county_control_totals(t.fuel_usage, t.carrier_groups, t.county_shares)
    alloc = FU.allocate_class1(FU.mile_mix(rows), totals).filter(F.col("link_fuel_consmp").isNotNull())
    out = alloc.groupBy("stcntyfips").agg(F.sum("link_fuel_consmp").alias("gallons"))
    out = out.withColumn("co2_tons", F.col("gallons") * F.lit(C.CO2_G_PER_GAL) / F.lit(C.GRAMS_PER_US_TON))
    return publish(out, "stcntyfips int, gallons double, co2_tons double")
