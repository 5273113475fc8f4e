"""Published queries of the audits and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import audits as AU
from tracktally.operators import fuel as FU
from tracktally.plans.pipeline import Pipeline
from tracktally.plans.publish import publish
from tracktally.plans.submission_queries import prior_records
from tracktally.sources import text_files as TF


def audit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per allocation group: mile mixes sum to 1, gallons to the control total."""
    p = Pipeline(spark, data_dir)
    totals = FU.county_control_totals(p.t.fuel_usage, p.t.carrier_groups, p.t.county_shares)
    out = AU.audit_shares(p.link_fuel, totals, FU.unpivot_fuel(p.t.fuel_usage))
    return publish(
        out,
        "group_kind string, group_value string, friylab string, mix_sum double, gallons double, "
        "target double, ok boolean",
    )


def audit_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals before and after the yard redistribution and the grant add-back."""
    p = Pipeline(spark, data_dir)
    out = AU.audit_conservation(p.scc_rows, p.yard_fuel, p.amortized, p.regions, p.yard_weights, p.counties)
    return publish(out, "check string, year int, before double, after double, diff double, ok boolean")


def audit_grant_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether yards are credited exactly the tons that grants gave their region, by region and year."""
    p = Pipeline(spark, data_dir, pollutants=["NOX"])
    out = AU.audit_grant_credit(p.amortized, p.regions, p.counties, p.uncontrolled)
    return publish(
        out, "region string, year int, granted double, credited double, n_yards bigint, diff double, ok boolean"
    )


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found on one side only: carriers, share counties, links."""
    p = Pipeline(spark, data_dir)
    rows = FU.apply_carrier_rules(p.t.rail_links, p.t.carrier_groups)
    out = AU.audit_coverage(
        rows, p.t.carrier_groups, p.t.fuel_usage, p.t.county_shares, p.t.rail_links
    )
    return publish(out, "kind string, value string")


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids listed more than once in the facility register."""
    p = Pipeline(spark, data_dir)
    return publish(AU.audit_unique(p.t.facility_register, ["eis_facility_id"]), "eis_facility_id bigint, n_rows bigint")


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network groups used per special carrier against the expected sets."""
    p = Pipeline(spark, data_dir)
    rows = FU.apply_carrier_rules(p.t.rail_links, p.t.carrier_groups)
    return publish(AU.audit_domains(rows), "carrier string, used array<string>, expected array<string>, ok boolean")


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected-count checks of the factor grid, projections and counties."""
    p = Pipeline(spark, data_dir)
    series = TF.scan_projection(p.t.source_files)[0]
    out = AU.audit_completeness(p.factors, series, p.t.counties, p.programme)
    return publish(out, "check string, subject string, expected bigint, found bigint, ok boolean")


def implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor, growth and county share recovered from the inventory."""
    p = Pipeline(spark, data_dir)
    return publish(
        AU.implied_rates(p.inventory),
        "year int, stcntyfips int, scc string, pollutant string, em_fac double, grams double, "
        "gallons double, implied_fac double, growth double, county_share double, factor_ok boolean",
    )


def fuel_from_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gallons per SCC recovered from the earlier submission's CO2, against raw fuel.

    The raw fuel is that of the submission's own year.
    """
    p = Pipeline(spark, data_dir)
    sub = prior_records(p)
    year = sub.agg(F.max("year").alias("year"))
    raw = _statewide_fuel_for(p, year)
    out = AU.fuel_from_submission(sub, raw)
    return publish(out, "scc string, gallons_sub double, gallons_raw double, ratio double, ok boolean")


def _statewide_fuel_for(p: Pipeline, year_df: DataFrame) -> DataFrame:
    """Statewide gallons per SCC for the year held in a one-row frame."""
    non_yard = p.scc_rows.filter(F.col("scc") != C.SCC_YARD).select("year", "scc", "gallons")
    yard = p.yard_fuel.select("year", F.lit(C.SCC_YARD).alias("scc"), "gallons")
    rows = non_yard.unionByName(yard).join(F.broadcast(year_df), "year", "left_semi")
    return rows.groupBy("scc").agg(F.sum("gallons").alias("gallons"))


def compare_inventories(spark: SparkSession, data_dir: str, scenario: str = "uncontrolled") -> DataFrame:
    """Current against the earlier submission's tons by county, SCC, period and pollutant.

    Current tons are the scenario's county rollup of the submission's
    year; ozone-day tons are annual / 365, as submitted.
    """
    from tracktally.operators import reports as RP

    p = Pipeline(spark, data_dir)
    prior = prior_records(p)
    years = prior.select("year").distinct()
    roll = RP.county_scc_rollup(p.scenario(scenario)).join(F.broadcast(years), "year", "left_semi")
    cur = roll.select(
        "year",
        "stcntyfips",
        "scc",
        "pollutant",
        F.inline(
            F.array(
                F.struct(F.lit("A").alias("period"), F.col("tons").alias("tons")),
                F.struct(F.lit("O3D").alias("period"), F.col("tons_daily").alias("tons")),
            )
        ),
    )
    o3d = prior.filter(F.col("period") == "O3D").select("pollutant").distinct()
    cur = cur.filter(F.col("period") == "A").unionByName(
        cur.filter(F.col("period") == "O3D").join(F.broadcast(o3d), "pollutant", "left_semi")
    )
    out = AU.compare_inventories(cur, prior, ["year", "stcntyfips", "scc", "period", "pollutant"])
    return publish(
        out,
        "year int, stcntyfips int, scc string, period string, pollutant string, current double, prior double, "
        "diff double, pct_diff double, within_tolerance boolean",
    )


def carrier_county_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """County x Class I carrier link counts beside county shares, with totals."""
    p = Pipeline(spark, data_dir)
    rows = FU.apply_carrier_rules(p.t.rail_links, p.t.carrier_groups)
    return publish(
        AU.carrier_county_matrix(rows, p.t.county_shares),
        "stcntyfips int, n_bnsf bigint, n_kcs bigint, n_up bigint, county_pct double, no_track boolean",
    )


def reconcile_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network yard names matched with external yards by county and name."""
    p = Pipeline(spark, data_dir)
    links = FU.fill_yard_names(p.t.rail_links, p.t.yard_name_fixes).filter(
        (F.col("stateab") == C.STATE_AB) & (F.col("net") == "Y")
    )
    return publish(
        AU.reconcile_yards(links, p.yard_weights),
        "stcntyfips int, name_key string, found_network boolean, found_external boolean, "
        "fraarcid bigint, eis_facility_id bigint",
    )


def compare_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link fuel of today's network beside that of the earlier delivery, per carrier and fuel category."""
    t = Pipeline(spark, data_dir).t
    new, old = (
        FU.link_fuel(FU.split_valid_links(links)[0], t.carrier_groups, t.fuel_usage, t.county_shares)
        for links in (t.rail_links.drop("geometry"), t.rail_links_prior)
    )
    return publish(
        AU.compare_networks(new, old),
        "carrier string, friylab string, gal_new double, gal_old double, miles_new double, miles_old double, "
        "mix_new double, mix_old double, equal boolean",
    )


def network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links added, retired or changed since the earlier delivery of the network."""
    t = Pipeline(spark, data_dir).t
    return publish(
        AU.network_changes(t.rail_links, t.rail_links_prior),
        "fraarcid bigint, change string, changed_columns array<string>, miles_old double, miles_new double",
        digits=None,
    )


def reconcile_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yards beside the facility register's county and position, to find wrong matches."""
    p = Pipeline(spark, data_dir)
    return publish(
        AU.reconcile_register(p.yard_weights, p.t.facility_register, p.counties),
        "eis_facility_id bigint, stcntyfips int, yard_name string, eis_unit_id bigint, found boolean, "
        "register_county string, register_latitude double, register_longitude double, county_agrees boolean",
        digits=None,
    )
