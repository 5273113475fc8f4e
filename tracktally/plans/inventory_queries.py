"""Published queries of the activity, inventory and control-scenario stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import controls as CT
from tracktally.operators import inventory as IN
from tracktally.plans.pipeline import Pipeline
from tracktally.functions.expressions import sig_round
from tracktally.plans.publish import SIGNIFICANT_DIGITS, publish
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST

INVENTORY_SCHEMA = (
    "year int, stcntyfips int, county_name string, dat_cat_code string, sector_description string, "
    "scc_description_level_1 string, scc_description_level_2 string, scc_description_level_3 string, "
    "scc string, scc_description_level_4 string, eis_facility_id bigint, yardname_v1 string, "
    "pol_type string, pollutant string, pol_desc string, em_fac double, em_quant double, "
    "gallons double, miles double, site_latitude double, site_longitude double"
)


def projection_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth factor per carrier group and year."""
    return publish(Pipeline(spark, data_dir).projection, "rr_group string, year int, proj_fac double")


def county_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """County FIPS and name."""
    return publish(Pipeline(spark, data_dir).counties, "stcntyfips int, county_name string")


def project_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-carrier gallons for every analysis year.

    Miles are the same in every year, so they are rounded before the rows are repeated for the years.
    """
    p = Pipeline(spark, data_dir)
    link_fuel = p.link_fuel.withColumn("miles", sig_round("miles", SIGNIFICANT_DIGITS))
    rows = IN.project_fuel(link_fuel, p.projection)
    return publish(
        rows.withColumn("gallons", sig_round("gallons", SIGNIFICANT_DIGITS)),
        "fraarcid bigint, carrier string, year int, stcntyfips int, rr_group string, "
        "rr_netgrp string, friylab string, miles double, gallons double",
        digits=None,
    )


def county_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected gallons and miles per year and county group, named."""
    return publish(
        Pipeline(spark, data_dir).county_fuel,
        "year int, stcntyfips int, county_name string, carrier string, friylab string, "
        "rr_netgrp string, rr_group string, gallons double, miles double",
    )


def assign_scc(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-fuel rows with their source category."""
    return publish(
        Pipeline(spark, data_dir).scc_rows,
        "year int, stcntyfips int, carrier string, friylab string, rr_netgrp string, "
        "rr_group string, scc string, scc_description_level_4 string, gallons double, miles double",
    )


def yard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state external yards usable as allocation weights."""
    return publish(
        Pipeline(spark, data_dir).yard_weights,
        "eis_facility_id bigint, stcntyfips int, yard_name string, site_latitude double, "
        "site_longitude double, weight double",
    )


def redistribute_yard_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statewide yard gallons per year split over eligible yards by weight."""
    return publish(
        Pipeline(spark, data_dir).yard_fuel,
        "year int, eis_facility_id bigint, stcntyfips int, yard_name string, weight double, gallons double",
    )


def county_yard_fuel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yard gallons and yard count per county and year after redistribution."""
    y = Pipeline(spark, data_dir).yard_fuel
    out = y.groupBy("stcntyfips", "year").agg(
        F.sum("gallons").alias("gallons"), F.count("eis_facility_id").alias("n_yards")
    )
    return publish(out, "stcntyfips int, year int, gallons double, n_yards bigint")


def statewide_fuel_of(p: Pipeline, year: int) -> DataFrame:
    non_yard = p.scc_rows.filter((F.col("scc") != C.SCC_YARD) & (F.col("year") == year)).select("scc", "gallons")
    yard = p.yard_fuel.filter(F.col("year") == year).select(F.lit(C.SCC_YARD).alias("scc"), "gallons")
    return non_yard.unionByName(yard).groupBy("scc").agg(F.sum("gallons").alias("gallons"))


def statewide_fuel(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """Statewide gallons per source category for one year."""
    return publish(statewide_fuel_of(Pipeline(spark, data_dir, years=[year]), year), "scc string, gallons double")


def emissions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grams per activity row and pollutant."""
    return publish(
        Pipeline(spark, data_dir).detail,
        "year int, stcntyfips int, county_name string, carrier string, friylab string, "
        "rr_netgrp string, rr_group string, scc string, eis_facility_id bigint, yardname_v1 string, "
        "pollutant string, pol_type string, em_fac double, gallons double, miles double, em_quant double",
    )


def emissions_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory by year, county, SCC, yard and pollutant."""
    return publish(Pipeline(spark, data_dir).inventory, INVENTORY_SCHEMA)


def fuel_programme_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOX factor per county of the fuel programme.

    Listed names that match no county are written as findings.
    """
    p = Pipeline(spark, data_dir)
    unmatched = CT.unmatched_programme_names(p.counties, p.programme_names)
    ST.write_findings(unmatched, f"{job_folder(spark, 'findings', data_dir)}/unmatched_programme_names")
    return publish(
        p.programme,
        "stcntyfips int, county_name string, pollutant string, listed boolean, txled_fac double",
    )


def controlled_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory with the fuel-programme NOX cut, in grams and tons."""
    return publish(
        Pipeline(spark, data_dir).controlled,
        INVENTORY_SCHEMA + ", txled_fac double, controlled_em_quant double, controlled_em_quant_ton double",
    )


def amortize_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant NOX tons per region and year."""
    return publish(Pipeline(spark, data_dir).amortized, "region string, year int, nox_tons double")


def grants_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional grant tons repeated on each member county."""
    return publish(
        Pipeline(spark, data_dir).county_grants,
        "region string, county_name string, year int, pollutant string, scc string, nox_tons double",
    )


def uncontrolled_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory in tons with the grant NOX added back to yards."""
    return publish(
        Pipeline(spark, data_dir).uncontrolled,
        INVENTORY_SCHEMA
        + ", grant_tons double, em_quant_ton double, uncontrolled_em_quant_ton double",
    )


def grant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yards that grant regions credit in each year, with region and yard tons."""
    p = Pipeline(spark, data_dir, pollutants=["NOX"])
    return publish(
        CT.grant_summary(p.uncontrolled, p.yard_credits).orderBy("year", "region", "stcntyfips", "yardname_v1", "eis_facility_id"),
        "year int, region string, stcntyfips int, county_name string, yardname_v1 string, eis_facility_id bigint, "
        "n_yards bigint, region_tons double, yard_tons double, uncontrolled_em_quant_ton double",
    )


def scenario_tons(p: Pipeline) -> DataFrame:
    """Both scenarios stacked: (scenario, inventory keys..., tons)."""
    keys = IN.INVENTORY_KEYS
    c = p.scenario("controlled").select(F.lit("controlled").alias("scenario"), *keys, "em_fac", "tons")
    u = p.scenario("uncontrolled").select(F.lit("uncontrolled").alias("scenario"), *keys, "em_fac", "tons")
    return c.unionByName(u)


def nox_scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controlled against uncontrolled NOX tons by county and year."""
    p = Pipeline(spark, data_dir, pollutants=["NOX"])
    c = (
        p.controlled.filter(F.col("pollutant") == "NOX")
        .groupBy("stcntyfips", "year")
        .agg(F.sum("controlled_em_quant_ton").alias("controlled_tons"))
    )
    u = (
        p.uncontrolled.filter(F.col("pollutant") == "NOX")
        .groupBy("stcntyfips", "year")
        .agg(F.sum("uncontrolled_em_quant_ton").alias("uncontrolled_tons"))
    )
    out = c.join(u, ["stcntyfips", "year"], "full").join(F.broadcast(p.counties), "stcntyfips", "left")
    # The difference is taken between the published (rounded) totals: in
    # counties without programme or grants both sides are the same sum, and
    # their raw difference would be rounding noise.
    out = out.withColumn("controlled_tons", sig_round("controlled_tons", SIGNIFICANT_DIGITS)).withColumn(
        "uncontrolled_tons", sig_round("uncontrolled_tons", SIGNIFICANT_DIGITS)
    )
    out = out.withColumn("difference", F.col("uncontrolled_tons") - F.col("controlled_tons")).withColumn(
        "pct_difference", F.try_divide(F.col("difference") * 100, F.col("uncontrolled_tons"))
    )
    return publish(
        out,
        "stcntyfips int, county_name string, year int, controlled_tons double, "
        "uncontrolled_tons double, difference double, pct_difference double",
    )


def county_emission_trend(spark: SparkSession, data_dir: str, scenario: str = "controlled") -> DataFrame:
    """Tons per county, pollutant and year for one scenario."""
    p = Pipeline(spark, data_dir)
    inv = p.scenario(scenario)
    out = inv.groupBy("stcntyfips", "county_name", "pollutant", "year").agg(F.sum("tons").alias("tons"))
    out = out.withColumn("scenario", F.lit(scenario))
    return publish(out, "scenario string, stcntyfips int, county_name string, pollutant string, year int, tons double")
