"""The inventory pipeline wired to one delivery.

:class:`Pipeline` builds each stage lazily from the delivered tables and
keeps it, so every query and job that needs a stage shares one logical
plan for it. Stages that several others read are computed when they are
first used, and stored: the link rows, link fuel, factors and county rows.
The inventory itself is not, so that a query's own filters reach it.

``years`` and ``pollutants`` say what a query needs. Fuel is projected to
those years only, and multiplied by the factors of those pollutants only.

With ``stage_root`` the stored stages and the inventory are written there as
tables and read back, those with years in one folder a year. A job that
derives several outputs from the inventory reads the years it needs from
storage, and a lost executor re-reads a file instead of re-running the
upstream stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators import controls as CT
from tracktally.operators import factors as FA
from tracktally.operators import fuel as FU
from tracktally.operators import inventory as IN
from tracktally.session import work_root
from tracktally.sources import stage_tables as ST
from tracktally.sources import text_files as TF
from tracktally.sources.tables import Tables


class Pipeline:
    """Lazily built stages of the inventory for one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stage_root: str | None = None,
        years: Sequence[int] | None = None,
        pollutants: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.stage_root = stage_root
        self.years = years
        self.pollutants = pollutants
        self.t = Tables(spark, data_dir)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """A shared stage computed once.

        With a stage root, a new written version of ``df`` read back;
        otherwise ``df`` checkpointed into the session's checkpoint folder.
        Either way later stages and every branch that uses the stage read
        the stored rows instead of recomputing the plan above it.
        """
        if not self.stage_root:
            work_root(self.spark)
            return df.checkpoint(eager=True)
        path = f"{self.stage_root}/{name}"
        version = ST.replace_table(df, path, partition_by=["year"] if "year" in df.columns else [])
        return ST.read_table_version(self.spark, path, version)

    # Fuel allocation.
    @cached_property
    def links(self) -> DataFrame:
        return FU.split_valid_links(self.t.rail_links)[0]

    @cached_property
    def allocation_rows(self) -> DataFrame:
        return self.stage("allocation_rows", FU.allocation_rows(self.links, self.t.carrier_groups))

    @cached_property
    def link_fuel(self) -> DataFrame:
        return self.stage(
            "link_fuel",
            FU.link_fuel_from_rows(
                self.allocation_rows, self.t.carrier_groups, self.t.fuel_usage, self.t.county_shares
            ),
        )

    # Factors.
    @cached_property
    def factors(self) -> DataFrame:
        return self.stage(
            "factors", FA.emission_factors(self.t.speciation, self.t.emission_rates, self.t.source_files)
        )

    # Activity.
    @cached_property
    def projection(self) -> DataFrame:
        return IN.projection_factors(TF.scan_projection(self.t.source_files)[0])

    @cached_property
    def counties(self) -> DataFrame:
        return IN.county_dimension(self.t.counties)

    @cached_property
    def county_fuel(self) -> DataFrame:
        return IN.county_fuel(self.link_fuel, self.projection, self.t.counties, self.years)

    @cached_property
    def scc_rows(self) -> DataFrame:
        return self.stage("scc_rows", IN.assign_scc(self.county_fuel, TF.scc_crosswalk(self.t.source_files)))

    @cached_property
    def yard_weights(self) -> DataFrame:
        return IN.yard_weights(self.t.ertac_yards)

    @cached_property
    def yard_fuel(self) -> DataFrame:
        return IN.redistribute_yard_fuel(self.scc_rows, self.yard_weights)

    @cached_property
    def activity(self) -> DataFrame:
        return IN.activity(self.scc_rows, self.yard_fuel, self.t.counties)

    @cached_property
    def wanted_factors(self) -> DataFrame:
        if self.pollutants is None:
            return self.factors
        return self.factors.filter(F.col("pollutant").isin(*self.pollutants))

    @cached_property
    def detail(self) -> DataFrame:
        return IN.emissions_detail(self.activity, self.wanted_factors)

    @cached_property
    def inventory(self) -> DataFrame:
        rows = IN.emissions_inventory_from_activity(self.activity, self.wanted_factors)
        return self.stage("inventory", rows) if self.stage_root else rows

    # Control scenarios.
    @cached_property
    def programme_names(self) -> DataFrame:
        return TF.programme_county_names(self.t.source_files)

    @cached_property
    def programme(self) -> DataFrame:
        return CT.fuel_programme_factors(self.counties, self.programme_names)

    @cached_property
    def controlled(self) -> DataFrame:
        return CT.controlled_emissions(self.inventory, self.programme)

    @cached_property
    def regions(self) -> DataFrame:
        return TF.grant_region_counties(self.t.source_files)

    @cached_property
    def amortized(self) -> DataFrame:
        return CT.amortize_grants(self.t.grants, self.regions)

    @cached_property
    def county_grants(self) -> DataFrame:
        return CT.grants_by_county(self.amortized, self.regions)

    @cached_property
    def yard_credits(self) -> DataFrame:
        return CT.yard_credits(self.county_grants, self.yard_fuel, self.counties)

    @cached_property
    def uncontrolled(self) -> DataFrame:
        return CT.uncontrolled_emissions(self.inventory, self.yard_credits)

    # Submissions.
    @cached_property
    def prior_submission(self) -> DataFrame:
        """Records of the earlier nonpoint submission delivered with the data."""
        from tracktally import config as C
        from tracktally.sources import xml_submission as XS

        lines = TF.file_lines(self.t.source_files, C.PRIOR_SUBMISSION_FILE)
        return self.stage("prior_submission", XS.scan_nonpoint_submission(lines))

    @cached_property
    def pollutant_periods(self) -> DataFrame:
        """(period, pollutant, added) lists of a new submission."""
        from tracktally.operators import submissions as SB

        return self.stage("pollutant_periods", SB.reconcile_pollutants(self.factors, self.prior_submission))

    def scenario(self, name: str) -> DataFrame:
        """The inventory of one scenario with its tons as ``tons``."""
        if name == "controlled":
            return self.controlled.withColumnRenamed("controlled_em_quant_ton", "tons")
        if name == "uncontrolled":
            return self.uncontrolled.withColumnRenamed("uncontrolled_em_quant_ton", "tons")
        raise ValueError(f"unknown scenario {name!r}")
