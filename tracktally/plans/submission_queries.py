"""Published queries of the regulatory submissions."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import audits as AU
from tracktally.operators import reports as RP
from tracktally.operators import submissions as SB
from tracktally.plans.pipeline import Pipeline
from tracktally.plans.publish import publish
from tracktally.plans.report_queries import SCENARIOS
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST
from tracktally.sources import xml_submission as XS
from tracktally.sources.tables import Tables

SCANNED_SCHEMA = (
    "year int, stcntyfips int, scc string, period string, pollutant string, tons double, unit string, method string"
)


def prior_records(p: Pipeline) -> DataFrame:
    """Records of the earlier nonpoint submission delivered with the data."""
    return p.prior_submission


def scan_prior_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier nonpoint submission as tons by county, SCC, period and pollutant."""
    return publish(prior_records(Pipeline(spark, data_dir)), SCANNED_SCHEMA)


def nonpoint_staging(
    spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR, scenario: str = "controlled"
) -> DataFrame:
    """Nonpoint staging rows for one year and scenario."""
    p = Pipeline(spark, data_dir, years=[year])
    out = SB.nonpoint_staging(p.scenario(scenario), year).withColumn("scenario", F.lit(scenario))
    return publish(
        out,
        "scenario string, year int, state_and_county_fips string, scc string, period string, "
        "pollutant string, total_emissions double, unit string, method string",
    )


def yard_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state yards with register unit and process ids; repeated register ids are written as findings."""
    p = Pipeline(spark, data_dir)
    ids, repeated = SB.yard_identifiers(p.yard_weights, p.t.facility_register)
    ST.write_findings(repeated, f"{job_folder(spark, 'findings', data_dir)}/repeated_register_ids")
    return publish(
        ids,
        "eis_facility_id bigint, stcntyfips int, yard_name string, eis_unit_id bigint, "
        "eis_process_id bigint, dup_in_register boolean",
    )


def facility_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facility site rows of the point submission."""
    p = Pipeline(spark, data_dir)
    return publish(
        SB.facility_sites(p.yard_weights),
        "state_and_county_fips string, eis_facility_id bigint, facility_site_name string, "
        "latitude double, longitude double",
    )


POINT_SCHEMA = (
    "scenario string, year int, state_and_county_fips string, eis_facility_id bigint, eis_unit_id bigint, "
    "eis_process_id bigint, period string, operating_type string, pollutant string, total_emissions double, "
    "unit string, method string"
)


def point_staging_of(p: Pipeline, year: int, scenario: str) -> DataFrame:
    ids, _ = SB.yard_identifiers(p.yard_weights, p.t.facility_register)
    return SB.point_staging(p.scenario(scenario), ids, year).withColumn("scenario", F.lit(scenario))


def point_staging(
    spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR, scenario: str = "controlled"
) -> DataFrame:
    """Yard emission staging rows with register ids for one year and scenario."""
    return publish(point_staging_of(Pipeline(spark, data_dir, years=[year]), year, scenario), POINT_SCHEMA)


def stage_yard_submission(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """Write the point staging tables (facility sites, yard emissions) for both scenarios.

    Each table is written as a new version; the repeated register ids are
    written beside them as findings. Returns the yard emissions read back.
    """
    root = job_folder(spark, "yard_submission", data_dir)
    p = Pipeline(spark, data_dir, stage_root=f"{root}/stages", years=[year])
    ids, repeated = SB.yard_identifiers(p.yard_weights, p.t.facility_register)
    ST.replace_table(SB.facility_sites(p.yard_weights), f"{root}/facility_sites")
    ST.replace_table(repeated, f"{root}/repeated_register_ids")
    rows = [SB.point_staging(p.scenario(s), ids, year).withColumn("scenario", F.lit(s)) for s in SCENARIOS]
    v = ST.replace_table(rows[0].unionByName(rows[1]), f"{root}/emissions")
    return publish(ST.read_table_version(spark, f"{root}/emissions", v), POINT_SCHEMA)


def control_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control measure rows for each programme county and non-yard SCC."""
    p = Pipeline(spark, data_dir)
    return publish(
        SB.control_measures(p.programme),
        "state_and_county_fips string, scc string, control_measure_code string, pollutant string, efficiency_pct double",
    )


def pollutant_periods(p: Pipeline, requested_o3d: list[str] | None = None) -> DataFrame:
    """Pollutant lists per period; the pipeline's shared stage for the default request."""
    if requested_o3d is None:
        return p.pollutant_periods
    return SB.reconcile_pollutants(p.factors, prior_records(p), requested_o3d)


def reconcile_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant lists per reporting period of a new submission."""
    return publish(pollutant_periods(Pipeline(spark, data_dir)), "period string, pollutant string, added boolean")


GRID_SCHEMA = (
    "scenario string, year int, stcntyfips int, scc string, period string, pollutant string, "
    "total_emissions double, missing boolean, method string"
)


def grid_of(p: Pipeline, scenario: str, year: int | None) -> DataFrame:
    """Submission grid of one scenario; with ``year`` None, of every analysis year."""
    rollup = RP.county_scc_rollup(p.scenario(scenario), year)
    periods = pollutant_periods(p)
    if year is not None:
        out = SB.submission_grid(rollup, p.counties, periods).withColumn("year", F.lit(year))
    else:
        years = p.spark.range(C.FIRST_YEAR, C.LAST_YEAR + 1).select(F.col("id").cast("int").alias("year"))
        per_year = rollup.select("year", "stcntyfips", "scc", "pollutant", "tons")
        dims = periods.crossJoin(F.broadcast(years))
        out = _grid_all_years(per_year, p.counties, dims)
    return out.withColumn("scenario", F.lit(scenario))


def _grid_all_years(rollup: DataFrame, counties: DataFrame, dims: DataFrame) -> DataFrame:
    """The submission grid for every year at once (years are a grid dimension)."""
    spark = rollup.sparkSession
    scc_df = spark.createDataFrame([(s,) for s in C.SCC_CATEGORIES], "scc string")
    small = scc_df.crossJoin(dims)
    grid = counties.select("stcntyfips").crossJoin(F.broadcast(small))
    cells = rollup.groupBy("year", "stcntyfips", "scc", "pollutant").agg(F.sum("tons").alias("tons"))
    out = grid.join(cells, ["year", "stcntyfips", "scc", "pollutant"], "left")
    annual = F.coalesce(F.col("tons"), F.lit(0.0))
    value = F.when(F.col("period") == "A", annual).otherwise(annual / F.lit(C.DAYS_PER_YEAR))
    return out.select(
        "year", "stcntyfips", "scc", "period", "pollutant", value.alias("total_emissions"),
        F.col("tons").isNull().alias("missing"), SB.method_code(F.col("pollutant")).alias("method"),
    )


def submission_grid(
    spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR, scenario: str = "controlled"
) -> DataFrame:
    """Every county x five SCCs x submission pollutant, absent cells 0."""
    return publish(grid_of(Pipeline(spark, data_dir, years=[year]), scenario, year), GRID_SCHEMA)


DOC_KEYS = ["scenario", "year"]


def report_unknown_methods(p: Pipeline, path: str) -> None:
    """Write the submission's pollutants that have no calculation method code.

    Their records are written without a code, so a document is never left
    incomplete; the regulator's intake rejects them, and this table says
    which.
    """
    unknown = SB.method_codes(p.pollutant_periods.select("pollutant").distinct()).filter("error")
    ST.write_findings(unknown, f"{path}/pollutants_without_method")


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def both_grids(p: Pipeline, year: int | None) -> DataFrame:
    grids = [grid_of(p, s, year) for s in SCENARIOS]
    return grids[0].unionByName(grids[1])


def write_nonpoint_documents(grid: DataFrame, path: str, doc_keys: list[str]) -> None:
    """Write the grid as documents named by ``doc_keys``; each has a block for every year it holds."""
    locations = SB.location_fragments(grid, ["scenario", "year"]).withColumn("block", F.col("year"))
    SB.write_documents(SB.document_rows(locations, doc_keys, _now()), doc_keys, path, mode="error")


def nonpoint_documents(p: Pipeline, year: int) -> DataFrame:
    """Writes one document per scenario for ``year`` to a new folder and returns their records, read back from it."""
    root = job_folder(p.spark, "nonpoint_submission", p.data_dir)
    report_unknown_methods(p, f"{root}/findings")
    path = f"{root}/run={ST.new_version()}"
    write_nonpoint_documents(both_grids(p, year), path, DOC_KEYS)
    return XS.nonpoint_records(XS.written_locations(p.spark, path))


def produce_nonpoint_submission(spark: SparkSession, data_dir: str, year: int = C.BASE_YEAR) -> DataFrame:
    """Render and write one nonpoint XML document per scenario for ``year``.

    Documents go to ``<job folder>/<run>/scenario=<s>/year=<y>/``; the
    result is the written documents scanned back, so it can be compared
    with the submission grid.
    """
    records = nonpoint_documents(Pipeline(spark, data_dir, years=[year]), year)
    return publish(records, "scenario string, " + SCANNED_SCHEMA)


def verify_nonpoint_submission(spark: SparkSession, data_dir: str, year: int = C.VERIFIED_YEAR) -> DataFrame:
    """Writes both nonpoint documents, reads them back and compares every cell with the inventory."""
    p = Pipeline(spark, data_dir, years=[year])
    written = nonpoint_documents(p, year)
    periods = p.pollutant_periods.select("period", "pollutant")
    day = F.when(F.col("period") == "A", 1.0).otherwise(C.DAYS_PER_YEAR)
    tons = [RP.county_scc_rollup(p.scenario(s), year).withColumn("scenario", F.lit(s)) for s in SCENARIOS]
    inventory = tons[0].unionByName(tons[1]).join(F.broadcast(periods), "pollutant").withColumn("tons", F.col("tons") / day)
    groups = F.explode(F.lit(SCENARIOS)).alias("scenario"), "*"
    cells = periods.select(*groups).select("*", F.explode(F.lit(list(C.SCC_CATEGORIES))).alias("scc"))
    return publish(
        SB.compare_cells(written, inventory, cells),
        "scenario string, scc string, period string, pollutant string, n_counties bigint, tons_document double, "
        "tons_inventory double, n_differ bigint, ok boolean",
    )


#: Years whose documents a trend run writes before it records them as finished.
TREND_BATCH = 10


def produce_trend_submissions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = C.FIRST_YEAR,
    last_year: int = C.LAST_YEAR,
    path: str | None = None,
) -> DataFrame:
    """Write nonpoint documents for every year and both scenarios, resuming.

    Each finished document is recorded under ``path`` with a checksum of the
    cells that it was made from, some years at a time. The next run writes
    those documents that have no such record or whose cells have changed
    since; what a stopped run left unrecorded is ignored. Returns one row for
    each document: its place, the number of locations and records in it, and
    whether this run wrote it.
    """
    job = job_folder(spark, "trend_submissions", data_dir)
    root = path or f"{job}/documents"
    p = Pipeline(spark, data_dir, years=range(first_year, last_year + 1))
    report_unknown_methods(p, f"{job}/findings")
    grid = both_grids(p, None).filter(F.col("year").between(first_year, last_year)).checkpoint()
    wanted = SB.grid_checksums(grid, DOC_KEYS)
    finished = f"{root}/{ST.FINISHED}_documents"

    def current() -> DataFrame:
        """The newest record of each document that still fits its cells."""
        try:
            records = spark.read.parquet(finished)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            records = spark.createDataFrame([], "scenario string, year int, checksum string, run bigint")
        return records.join(F.broadcast(wanted), [*DOC_KEYS, "checksum"]).groupBy(*DOC_KEYS).agg(F.max("run").alias("run"))

    missing = [tuple(r) for r in wanted.join(current(), DOC_KEYS, "left_anti").select(*DOC_KEYS, "checksum").collect()]
    years = sorted({year for _, year, _ in missing})  # at most scenarios x years
    started = ST.new_version()
    for at in range(0, len(years), TREND_BATCH):
        batch = [m for m in missing if m[1] in years[at : at + TREND_BATCH]]
        todo = spark.createDataFrame(batch, "scenario string, year int, checksum string")
        run = started + at
        write_nonpoint_documents(grid.join(F.broadcast(todo), DOC_KEYS, "left_semi"), f"{root}/run={run}", DOC_KEYS)
        todo.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(finished)

    text = spark.read.text(root)
    summary = text.groupBy(*DOC_KEYS, "run").agg(
        F.min("_metadata.file_path").alias("location"),
        F.count_if(F.col("value").contains("<cer:Location>")).alias("locations"),
        F.count_if(F.col("value").contains("<cer:ReportingPeriodEmissions>")).alias("records"),
    )
    summary = summary.join(F.broadcast(current()), [*DOC_KEYS, "run"]).withColumn("written_now", F.col("run") >= started)
    return publish(
        summary, "scenario string, year int, location string, locations bigint, records bigint, written_now boolean"
    )


def produce_combined_submission(
    spark: SparkSession, data_dir: str, first_year: int = C.FIRST_YEAR, last_year: int = C.LAST_YEAR
) -> DataFrame:
    """Write one nonpoint document per scenario with a block for every year.

    Returns one row for each block, counted and summed from the documents
    read back.
    """
    root = job_folder(spark, "combined_submission", data_dir)
    p = Pipeline(spark, data_dir, years=range(first_year, last_year + 1))
    report_unknown_methods(p, f"{root}/findings")
    path = f"{root}/run={ST.new_version()}"
    grid = both_grids(p, None).filter(F.col("year").between(first_year, last_year))
    write_nonpoint_documents(grid, path, ["scenario"])
    return publish(
        XS.block_totals(XS.written_locations(spark, path)),
        "scenario string, year int, location string, n_counties bigint, n_annual bigint, n_o3d bigint, nox_tons double",
    )


def scan_point_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier yard (facility) submission as tons by county, facility, SCC, period and pollutant.

    One row per emission record: a yard with two units has two rows for a pollutant.
    """
    lines = Pipeline(spark, data_dir).t.yard_submission_files.dropDuplicates(["path", "line_no"])
    return publish(
        XS.scan_point_submission(lines),
        "year int, stcntyfips int, eis_facility_id bigint, scc string, period string, pollutant string, "
        "tons double, unit string, method string",
        digits=None,
    )


def produce_yard_submission(spark: SparkSession, data_dir: str, year: int = C.VERIFIED_YEAR) -> DataFrame:
    """Write the yard documents of ``year``, one per scenario and with each yard once, and read them back.

    The documents are built from the point staging rows, and hold the same
    tons.
    """
    p = Pipeline(spark, data_dir, years=[year])
    rows = [point_staging_of(p, year, s) for s in SCENARIOS]
    sites = SB.facility_fragments(rows[0].unionByName(rows[1]), SB.facility_sites(p.yard_weights), DOC_KEYS)
    documents = SB.document_rows(sites.withColumn("block", F.col("year")), DOC_KEYS, _now(), category="Point")
    path = f"{job_folder(spark, 'yard_documents', data_dir)}/run={ST.new_version()}"
    SB.write_documents(documents, DOC_KEYS, path, mode="error")
    return publish(
        XS.point_records(XS.written_elements(spark, path, "FacilitySite", XS.FACILITY_SITE)),
        "scenario string, eis_facility_id bigint, period string, pollutant string, stcntyfips int, yard_name string, tons double",
    )


def compare_yard_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yard's current controlled tons beside those of the earlier yard submission, in the years that it reports."""
    lines = Tables(spark, data_dir).yard_submission_files.dropDuplicates(["path", "line_no"])
    submitted = XS.scan_point_submission(lines).filter(F.col("period") == "A").checkpoint()
    years = [r[0] for r in submitted.select("year").distinct().collect() if r[0] is not None]  # one for each reported year
    p = Pipeline(spark, data_dir, years=years)
    now = p.scenario("controlled").filter((F.col("scc") == C.SCC_YARD) & F.col("year").isin(*years))
    return publish(
        AU.compare_yards(submitted, now),
        "year int, eis_facility_id bigint, pollutant string, tons_submitted double, tons_now double, diff double, pct_diff double",
    )
