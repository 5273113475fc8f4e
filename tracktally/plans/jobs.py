"""Jobs that write the stage tables of the inventory.

Each job computes its stage from the delivery, writes it under the job's
folder in the shared work folder (see :func:`tracktally.session.job_folder`),
writes its findings beside it, and returns what it wrote read back.
Writing the upstream stages first and reading them back cuts the plan, so
later stages read files rather than recomputing the allocation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import audits as AU
from tracktally.operators import factors as FA
from tracktally.operators import fuel as FU
from tracktally.operators import submissions as SB
from tracktally.plans.fuel_queries import LINK_FUEL_SCHEMA
from tracktally.plans.inventory_queries import INVENTORY_SCHEMA, scenario_tons
from tracktally.plans.pipeline import Pipeline
from tracktally.plans.publish import publish
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST


def link_fuel_job(spark: SparkSession, data_dir: str, out: str, run_date: str | None = None) -> str:
    """Write the dated link-fuel table and its findings under ``out``.

    ``out/link_fuel`` holds link fuel by run date (only that date is
    replaced); ``out/lost_fuel`` the control totals and carrier amounts
    that no link receives; ``out/coverage`` carriers without group or fuel
    and other one-sided keys. Returns the run date.
    """
    p = Pipeline(spark, data_dir)
    fuel = FU.unpivot_fuel(p.t.fuel_usage)
    totals = FU.county_control_totals(p.t.fuel_usage, p.t.carrier_groups, p.t.county_shares)
    day = ST.write_snapshot(p.link_fuel, f"{out}/link_fuel", run_date)
    written = ST.read_snapshot(spark, f"{out}/link_fuel", day)
    ST.write_snapshot(AU.lost_fuel(written, totals, fuel), f"{out}/lost_fuel", day)
    rows = FU.apply_carrier_rules(p.t.rail_links, p.t.carrier_groups)
    coverage = AU.audit_coverage(
        rows, p.t.carrier_groups, p.t.fuel_usage, p.t.county_shares, p.t.rail_links
    )
    ST.write_snapshot(coverage, f"{out}/coverage", day)
    return day


def build_link_fuel(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Allocate base-year fuel to links, publish it under a run date, read it back."""
    out = job_folder(spark, "link_fuel", data_dir)
    day = link_fuel_job(spark, data_dir, out, run_date)
    back = ST.read_snapshot(spark, f"{out}/link_fuel", day)
    return publish(back, LINK_FUEL_SCHEMA)


def build_emission_factors(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Write the factor table and the cells without a factor; return the factors."""
    out = job_folder(spark, "emission_factors", data_dir)
    p = Pipeline(spark, data_dir)
    day = ST.write_snapshot(p.factors, f"{out}/factors", run_date)
    back = ST.read_snapshot(spark, f"{out}/factors", day)
    ST.write_snapshot(FA.missing_factor_cells(back, FA.expected_pollutants(p.t.source_files)), f"{out}/missing_factors", day)
    return publish(
        back,
        "scc string, scc_description_level_4 string, pollutant string, pol_type string, anals_yr int, em_fac double",
    )


def build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write link fuel, factors and the inventory as stage tables; return the inventory."""
    out = job_folder(spark, "inventory", data_dir)
    p = Pipeline(spark, data_dir, stage_root=f"{out}/stages")
    return publish(p.inventory, INVENTORY_SCHEMA)


SCENARIO_SCHEMA = "scenario string, " + INVENTORY_SCHEMA.split(", em_fac double")[0] + ", em_fac double, tons double"


def build_control_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the controlled and uncontrolled inventories; return both read back."""
    out = job_folder(spark, "control_scenarios", data_dir)
    p = Pipeline(spark, data_dir, stage_root=f"{out}/stages")
    v = ST.replace_table(scenario_tons(p), f"{out}/scenarios")
    return publish(ST.read_table_version(spark, f"{out}/scenarios", v), SCENARIO_SCHEMA)


def snapshot_stage_output(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Publish link fuel under a run date (replacing only that date) and read back the latest."""
    out = job_folder(spark, "snapshots", data_dir)
    p = Pipeline(spark, data_dir)
    ST.write_snapshot(p.link_fuel, f"{out}/link_fuel", run_date)
    return publish(ST.read_snapshot(spark, f"{out}/link_fuel"), LINK_FUEL_SCHEMA)


def replace_table(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Replace the nonpoint staging table with a new version and read it back."""
    out = job_folder(spark, "staging", data_dir)
    p = Pipeline(spark, data_dir, years=[year or C.BASE_YEAR])
    staging = SB.nonpoint_staging(p.scenario("controlled"), year or C.BASE_YEAR)
    v = ST.replace_table(staging, f"{out}/nonpoint_emissions")
    back = ST.read_table_version(spark, f"{out}/nonpoint_emissions", v)
    return publish(
        back,
        "year int, state_and_county_fips string, scc string, period string, pollutant string, "
        "total_emissions double, unit string, method string",
    )
