"""Published queries of the reports and map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import sig_round
from tracktally.operators import layers as LY
from tracktally.operators import reports as RP
from tracktally.plans.pipeline import Pipeline
from tracktally.plans.publish import SIGNIFICANT_DIGITS, publish
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST

SCENARIOS = ["controlled", "uncontrolled"]
POLLUTANT_COLUMNS = [RP.pollutant_column_name(p) for p in C.REPORT_POLLUTANTS]


def rollup_of(p: Pipeline, scenario: str, year: int | None) -> DataFrame:
    return RP.county_scc_rollup(p.scenario(scenario), year).withColumn("scenario", F.lit(scenario))


def county_scc_rollup(
    spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR, scenario: str = "controlled"
) -> DataFrame:
    """Tons per county, SCC and pollutant of one year and scenario, with daily tons."""
    out = rollup_of(Pipeline(spark, data_dir, years=[year]), scenario, year)
    return publish(
        out,
        "scenario string, year int, stcntyfips int, county_name string, scc string, "
        "scc_description_level_4 string, pol_type string, pollutant string, pol_desc string, "
        "em_fac double, tons double, tons_daily double",
    )


def _report_pipeline(spark: SparkSession, data_dir: str, year: int) -> Pipeline:
    """What the pivot reports show: one year and their pollutants (lead is named, not coded, in the report)."""
    codes = [C.LEAD_CODE if p == "Lead" else p for p in C.REPORT_POLLUTANTS]
    return Pipeline(spark, data_dir, years=[year], pollutants=codes)


PIVOT_SCHEMA = ", ".join(f"{c} double" for c in POLLUTANT_COLUMNS)


def county_pivot_of(p: Pipeline, year: int) -> DataFrame:
    parts = [
        RP.county_pivot(rollup_of(p, s, year)).withColumn("scenario", F.lit(s)) for s in SCENARIOS
    ]
    return parts[0].unionByName(parts[1])


def county_pivot(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """County x SCC x eight pollutants, annual and daily, both scenarios."""
    return publish(
        county_pivot_of(_report_pipeline(spark, data_dir, year), year),
        "scenario string, period string, year int, stcntyfips int, county_name string, scc string, "
        "scc_description_level_4 string, " + PIVOT_SCHEMA,
    )


def statewide_pivot_of(p: Pipeline, year: int) -> DataFrame:
    parts = [RP.statewide_pivot(rollup_of(p, s, year)).withColumn("scenario", F.lit(s)) for s in SCENARIOS]
    return parts[0].unionByName(parts[1]).orderBy("scenario", "year", "category_order")


def statewide_pivot(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """Source category x eight pollutants statewide, in report order, both scenarios."""
    return publish(
        statewide_pivot_of(_report_pipeline(spark, data_dir, year), year),
        "scenario string, year int, category_order int, scc_description_level_4 string, " + PIVOT_SCHEMA,
    )


def dense_trend_report(
    spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR, scenario: str = "uncontrolled"
) -> DataFrame:
    """Full county x SCC x pollutant grid, annual tons to 2 places and ozone-day tons."""
    p = Pipeline(spark, data_dir, years=[year])
    rollup = RP.county_scc_rollup(p.scenario(scenario), year)
    out = RP.dense_trend_report(rollup, p.counties, p.factors)
    out = out.withColumn("scenario", F.lit(scenario)).withColumn("year", F.lit(year))
    return publish(
        out,
        "scenario string, year int, fips string, county_name string, scc string, pollutant string, "
        "annual_tons double, o3d_tons double",
    )


def county_carrier_report(spark: SparkSession, data_dir: str, county: int = C.HOT_COUNTY) -> DataFrame:
    """Controlled grams and tons at carrier grain for one county and eight pollutants."""
    p = Pipeline(spark, data_dir, pollutants=C.CARRIER_REPORT_POLLUTANTS)
    out = RP.county_carrier_report(p.detail, p.programme, county)
    return publish(
        out,
        "year int, stcntyfips int, county_name string, carrier string, rr_group string, rr_netgrp string, "
        "scc string, eis_facility_id bigint, yardname_v1 string, site_latitude double, site_longitude double, "
        "pollutant string, pol_type string, em_fac double, gallons double, miles double, em_quant double, txled_fac double, controlled_em_quant double, "
        "controlled_em_quant_ton double",
    )


def publish_county_reports(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """Write the county and statewide pivot reports, one CSV partition per sheet.

    Sheets are (scenario, period) for the county report and scenario for
    the statewide one. Returns the written county report read back.
    """
    root = job_folder(spark, "county_reports", data_dir)
    p = _report_pipeline(spark, data_dir, year)
    county = county_pivot_of(p, year)
    ST.write_report(county, f"{root}/county", ["scenario", "period"], ["stcntyfips", "scc"])
    ST.write_report(statewide_pivot_of(p, year), f"{root}/statewide", ["scenario"], ["year", "category_order"])
    back = spark.read.option("header", True).option("inferSchema", False).csv(f"{root}/county")
    return publish(
        back,
        "scenario string, period string, year int, stcntyfips int, county_name string, scc string, "
        "scc_description_level_4 string, " + PIVOT_SCHEMA,
    )


# --- Map layers -------------------------------------------------------------


def _layer_pipeline(
    spark: SparkSession, data_dir: str, years: Sequence[int], pollutants: Sequence[str], stage_root: str | None = None
) -> Pipeline:
    return Pipeline(spark, data_dir, stage_root, years=years, pollutants=pollutants)


def class1_link_emissions(
    spark: SparkSession, data_dir: str, years: Sequence[int] = C.LAYER_YEARS, pollutants: Sequence[str] = C.LAYER_POLLUTANTS
) -> DataFrame:
    """Class I line-haul controlled tons spread from county to link by mile mix."""
    p = _layer_pipeline(spark, data_dir, years, pollutants)
    return publish(
        LY.class1_link_emissions(p.link_fuel, p.controlled, years, pollutants),
        "fraarcid bigint, carrier string, stcntyfips int, year int, scc string, pollutant string, "
        "pol_type string, milemx double, em_fac double, tons double",
    )


def carrier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of line-haul gallons within its group."""
    p = Pipeline(spark, data_dir)
    return publish(LY.carrier_shares(p.link_fuel), "rr_group string, carrier string, gallons double, share double")


def other_link_emissions(
    spark: SparkSession, data_dir: str, years: Sequence[int] = C.LAYER_YEARS, pollutants: Sequence[str] = C.LAYER_POLLUTANTS
) -> DataFrame:
    """Statewide non-Class I line-haul tons spread to links."""
    p = _layer_pipeline(spark, data_dir, years, pollutants)
    return publish(
        LY.other_link_emissions(p.link_fuel, p.controlled, years, pollutants),
        "fraarcid bigint, rr_group string, stcntyfips int, year int, scc string, pollutant string, "
        "pol_type string, tons double",
    )


def _rounded(values: str) -> F.Column:
    return F.transform_values(values, lambda _, v: sig_round(v, SIGNIFICANT_DIGITS)).alias(values)


def link_layer_of(p: Pipeline, years: Sequence[int], pollutants: Sequence[str]) -> DataFrame:
    """The link layer with its numbers rounded for publication."""
    layer = LY.link_layer(p.link_fuel, p.controlled, p.links, p.counties, years, pollutants)
    maps = ("em_fac", "tons", "tons_per_mile", "statewide_tons")
    numbers = {c: sig_round(c, SIGNIFICANT_DIGITS) for c in ("miles", "milemx")}
    return layer.withColumns(numbers | {c: _rounded(c) for c in maps})


def link_layer(
    spark: SparkSession, data_dir: str, years: Sequence[int] = C.LAYER_YEARS, pollutants: Sequence[str] = C.LAYER_POLLUTANTS
) -> DataFrame:
    """Link map layer: tons by pollutant with geometry, owners, names, tons per mile and totals."""
    return link_layer_of(_layer_pipeline(spark, data_dir, years, pollutants), years, pollutants)


YARD_LAYER_SCHEMA = (
    "year int, stcntyfips int, county_name string, scc string, eis_facility_id bigint, yardname_v1 string, "
    "pollutant string, em_fac double, site_latitude double, site_longitude double, tons double, "
    "geometry_wkt string"
)


def yard_layer(
    spark: SparkSession, data_dir: str, years: Sequence[int] = C.LAYER_YEARS, pollutants: Sequence[str] = C.LAYER_POLLUTANTS
) -> DataFrame:
    """Yard map layer: controlled yard tons per pollutant with a WKT point."""
    p = _layer_pipeline(spark, data_dir, years, pollutants)
    return publish(LY.yard_layer(p.controlled, years, pollutants), YARD_LAYER_SCHEMA)


def publish_map_layers(
    spark: SparkSession, data_dir: str, years: Sequence[int] = C.LAYER_YEARS, pollutants: Sequence[str] = C.LAYER_POLLUTANTS
) -> DataFrame:
    """Replace the link and yard map tables with new versions; returns a summary of both read back.

    The link table is also written as gzipped CSV for map tools, one folder per year
    and a column per pollutant, under labels made from the column names. The
    returned frame has one row per (layer, pollutant, year) with the rows and
    tons of the published version.
    """
    root = job_folder(spark, "map_layers", data_dir)
    p = _layer_pipeline(spark, data_dir, years, pollutants, f"{root}/stages")
    links_v = ST.replace_table(link_layer_of(p, years, pollutants), f"{root}/link_layer")
    yards_v = ST.replace_table(LY.yard_layer(p.controlled, years, pollutants), f"{root}/yard_layer")
    links = ST.read_table_version(spark, f"{root}/link_layer", links_v)
    yards = ST.read_table_version(spark, f"{root}/yard_layer", yards_v)
    sheet = LY.layer_sheet(links, pollutants)
    labels = {c: c.replace("_", " ").capitalize() for c in sheet.columns}
    ST.write_report(sheet, f"{root}/link_layer_labelled/version={links_v}", ["year"], ["fraarcid"], labels, compression="gzip")
    totals = lambda rows, layer: rows.groupBy(F.lit(layer).alias("layer"), "pollutant", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("tons").alias("tons")
    )
    link_tons = links.select("year", F.explode("tons").alias("pollutant", "tons"))
    return publish(
        totals(link_tons, "link").unionByName(totals(yards, "yard")),
        "layer string, pollutant string, year int, n_rows bigint, tons double",
    )


def link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled freight flow of every link, and whether the model covers it."""
    t = Pipeline(spark, data_dir).t
    links = t.rail_links.select("fraarcid", "stcntyfips", "net", "miles")
    return publish(
        LY.link_flows(links, t.freight_flows),
        "fraarcid bigint, stcntyfips int, net string, miles double, ab_flow double, ba_flow double, has_flow boolean",
        digits=None,
    )
