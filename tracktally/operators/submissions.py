"""Regulatory submissions: staging tables, pollutant lists and XML documents.

Staging tables hold one row per reported value, in the regulator's field
order. XML documents are rendered on the executors: each county's
``Location`` element is built by nested aggregation (pollutant records
into reporting periods, periods into processes, processes into the
location) and becomes one text row; header and footer are text rows with
sort keys before and after the locations. A document is then written by
repartitioning on its key and sorting within the partition, so no
document passes through the driver. A document is bounded by counties x
SCCs x pollutants, which do not grow with the link network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import fips5, literal_map, sig_round
from tracktally.operators.allocate import bounded_broadcast


def method_code(pollutant: F.Column) -> F.Column:
    """Calculation method code of a pollutant; null when it is not accepted."""
    return (
        F.when(pollutant.isin(*C.METHOD_13_POLLUTANTS), F.lit("13"))
        .when(pollutant.isin(*C.METHOD_8_POLLUTANTS), F.lit("8"))
        .when(pollutant.isin(*C.METHOD_5_POLLUTANTS), F.lit("5"))
    )


def source_comment(pollutant: F.Column) -> F.Column:
    """The source of a pollutant's factor; null where there is no method code."""
    known = literal_map(C.SOURCES)
    return (
        F.when(F.map_contains_key(known, pollutant), F.try_element_at(known, pollutant))
        .when(method_code(pollutant) == "5", F.lit(C.SOURCE_OF_SPECIATION))
        .when(method_code(pollutant).isNotNull(), F.lit(C.SOURCE_OF_FACTORS))
    )


def method_codes(pollutants: DataFrame) -> DataFrame:
    """(pollutant, method, error) for a table of pollutants.

    Lead and NH3 use method 13, the criteria pollutants and CO2 method 8,
    the listed HAPs method 5; any other pollutant is an error.
    """
    return pollutants.select(
        "pollutant",
        method_code(F.col("pollutant")).alias("method"),
        method_code(F.col("pollutant")).isNull().alias("error"),
    )


def _periods(o3d_pollutants: list[str]) -> F.Column:
    """Annual period always; ozone-day (annual / 365) for the listed pollutants."""
    return F.filter(
        F.array(
            F.struct(F.lit("A").alias("period"), F.col("tons").alias("total_emissions")),
            F.struct(F.lit("O3D").alias("period"), (F.col("tons") / F.lit(C.DAYS_PER_YEAR)).alias("total_emissions")),
        ),
        lambda s: (s["period"] == "A") | F.col("pollutant").isin(*o3d_pollutants),
    )


def nonpoint_staging(
    scenario_rows: DataFrame,
    year: int,
    o3d_pollutants: list[str] = C.NONPOINT_O3D_POLLUTANTS,
) -> DataFrame:
    """Nonpoint staging rows of one year: non-yard rows, A plus O3D for seven.

    One row per inventory row of the year outside the yard category and
    period; unit TON and method 8 as the staging tables expect.
    """
    rows = scenario_rows.filter((F.col("year") == year) & (F.col("scc") != C.SCC_YARD))
    out = rows.select(
        "year", "stcntyfips", "county_name", "scc", "pollutant", "tons", F.inline(_periods(o3d_pollutants))
    )
    return out.select(
        "year",
        fips5("stcntyfips").alias("state_and_county_fips"),
        "scc",
        "period",
        "pollutant",
        "total_emissions",
        F.lit(C.SUBMISSION_UNIT).alias("unit"),
        F.lit(C.STAGING_METHOD).alias("method"),
    )


def yard_identifiers(weights: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Yards with the register's unit and process ids, and the repeated ids.

    Returns ``(yards, repeated)``. Every yard gives one row per register
    row of its facility id (one row with null ids when it has none);
    ``dup_in_register`` marks facilities listed more than once, which
    ``repeated`` lists with their row counts.
    """
    counts = register.groupBy("eis_facility_id").agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = counts.filter(F.col("n_rows") > 1)
    reg = register.select("eis_facility_id", "eis_unit_id", "eis_process_id")
    yards = weights.select("eis_facility_id", "stcntyfips", "yard_name").distinct()
    out = yards.join(reg, "eis_facility_id", "left").join(
        repeated.select("eis_facility_id", F.lit(True).alias("__dup")), "eis_facility_id", "left"
    )
    out = out.withColumn("dup_in_register", F.coalesce(F.col("__dup"), F.lit(False))).drop("__dup")
    return out, repeated


def facility_sites(weights: DataFrame) -> DataFrame:
    """Distinct facility site rows: county, id, name and position."""
    return weights.select(
        fips5("stcntyfips").alias("state_and_county_fips"),
        "eis_facility_id",
        F.col("yard_name").alias("facility_site_name"),
        F.col("site_latitude").alias("latitude"),
        F.col("site_longitude").alias("longitude"),
    ).distinct()


def point_staging(
    scenario_rows: DataFrame,
    identifiers: DataFrame,
    year: int,
    o3d_pollutants: list[str] = C.POINT_O3D_POLLUTANTS,
) -> DataFrame:
    """Yard staging rows of one year with register ids: A, plus O3D for three.

    Operating type R, unit TON, method 8. A yard listed more than once in the
    register reports its tons once, on its first unit and process.
    """
    rows = scenario_rows.filter((F.col("year") == year) & (F.col("scc") == C.SCC_YARD))
    first = F.min(F.struct("eis_unit_id", "eis_process_id")).alias("first")
    ids = identifiers.groupBy("eis_facility_id").agg(first).select("eis_facility_id", "first.*")
    rows = rows.join(ids, "eis_facility_id", "left")
    out = rows.select(
        "year", "stcntyfips", "eis_facility_id", "eis_unit_id", "eis_process_id", "pollutant", "tons",
        F.inline(_periods(o3d_pollutants)),
    )
    return out.select(
        "year",
        fips5("stcntyfips").alias("state_and_county_fips"),
        "eis_facility_id",
        "eis_unit_id",
        "eis_process_id",
        "period",
        F.lit(C.POINT_OPERATING_TYPE).alias("operating_type"),
        "pollutant",
        "total_emissions",
        F.lit(C.SUBMISSION_UNIT).alias("unit"),
        F.lit(C.STAGING_METHOD).alias("method"),
    )


def control_measures(
    programme: DataFrame,
    sccs: list[str] = C.NON_YARD_SCCS,
    measure_code: str = C.PROGRAMME_MEASURE_CODE,
) -> DataFrame:
    """Control measure rows for every programme county and non-yard SCC.

    ``efficiency_pct`` = (1 - factor) x 100; counties with factor 1 give
    nothing.
    """
    listed = programme.filter(F.col("txled_fac") != 1.0)
    out = listed.select(
        fips5("stcntyfips").alias("state_and_county_fips"),
        F.explode(F.array(*[F.lit(s) for s in sccs])).alias("scc"),
        F.lit(measure_code).alias("control_measure_code"),
        "pollutant",
        ((F.lit(1.0) - F.col("txled_fac")) * F.lit(100.0)).alias("efficiency_pct"),
    )
    return out


def reconcile_pollutants(
    computed: DataFrame, prior: DataFrame, requested_o3d: list[str] = C.POINT_O3D_POLLUTANTS
) -> DataFrame:
    """Pollutant list per reporting period of a new submission.

    Annual: every computed pollutant, ``added`` when the prior annual list
    lacks it. Ozone-day: pollutants both in the prior ozone-day list and in
    ``requested_o3d``.
    """
    comp = computed.select("pollutant").distinct()
    prior_a = prior.filter(F.col("period") == "A").select("pollutant").distinct()
    prior_o3d = prior.filter(F.col("period") == "O3D").select("pollutant").distinct()
    added = comp.subtract(prior_a).withColumn("__added", F.lit(True))
    annual = comp.join(added, "pollutant", "left").select(
        F.lit("A").alias("period"), "pollutant", F.coalesce(F.col("__added"), F.lit(False)).alias("added")
    )
    requested = comp.sparkSession.createDataFrame([(p,) for p in requested_o3d], "pollutant string")
    o3d = prior_o3d.intersect(requested).select(F.lit("O3D").alias("period"), "pollutant", F.lit(False).alias("added"))
    return annual.unionByName(o3d)


def submission_grid(
    rollup: DataFrame,
    county_dim: DataFrame,
    pollutant_periods: DataFrame,
    sccs: list[str] = list(C.SCC_CATEGORIES),
) -> DataFrame:
    """Every county x SCC x (period, pollutant) cell with its tons; absent cells 0.

    ``rollup`` is a one-year county rollup (``tons``). Annual cells carry
    the tons, ozone-day cells tons / 365. ``missing`` marks cells that the
    inventory does not have and that were written as 0.
    """
    scc_df = rollup.sparkSession.createDataFrame([(s,) for s in sccs], "scc string")
    dims = scc_df.crossJoin(pollutant_periods.select("period", "pollutant"))
    grid = county_dim.select("stcntyfips").crossJoin(bounded_broadcast(dims))
    cells = rollup.groupBy("stcntyfips", "scc", "pollutant").agg(F.sum("tons").alias("tons"))
    out = grid.join(cells, ["stcntyfips", "scc", "pollutant"], "left")
    annual = F.coalesce(F.col("tons"), F.lit(0.0))
    value = F.when(F.col("period") == "A", annual).otherwise(annual / F.lit(C.DAYS_PER_YEAR))
    return out.select(
        "stcntyfips",
        "scc",
        "period",
        "pollutant",
        value.alias("total_emissions"),
        F.col("tons").isNull().alias("missing"),
        method_code(F.col("pollutant")).alias("method"),
    )


# --- XML rendering -------------------------------------------------------

HEADER_NS = "http://www.exchangenetwork.net/schema/header/2"
CER_NS = "http://www.exchangenetwork.net/schema/cer/2"


def xml_escape(col: F.Column) -> F.Column:
    """Escape text for an XML element (``&`` first)."""
    out = F.regexp_replace(col, "&", "&amp;")
    out = F.regexp_replace(out, "<", "&lt;")
    return F.regexp_replace(out, ">", "&gt;")


def decimal_text(col: F.Column) -> F.Column:
    """A double as text in full precision: plain decimals, trailing zeros removed.

    Values below a millionth have an exponent, which keeps all their digits. Java's ``%f`` prints the shortest digits that identify the double and
    pads with zeros, so stripping the zeros leaves the value's own digits.
    """
    plain = F.format_string("%.18f", col)
    trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", "")
    tiny = (F.abs(col) < 1e-6) & (col != 0)
    return F.when(col.isNull(), F.lit(None)).when(tiny, col.cast("string")).when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def _el(tag: str, value: F.Column, indent: int) -> F.Column:
    """An element on a line of its own; null, and so left out by ``concat_ws``, where the value is null."""
    pad = " " * indent
    return F.concat(F.lit(f"{pad}<cer:{tag}>"), value, F.lit(f"</cer:{tag}>"))


def location_fragments(grid: DataFrame, doc_keys: list[str], emissions_type: str = C.EMISSIONS_TYPE) -> DataFrame:
    """One ``Location`` element per document and county, as text.

    ``grid`` has the document keys, ``stcntyfips``, ``scc``, ``period``,
    ``pollutant``, ``total_emissions`` and ``method``. Records are sorted
    by pollutant within a period, periods (A before O3D) within a process,
    processes by SCC within a location.
    """
    rec = grid.select(
        *doc_keys,
        "stcntyfips",
        "scc",
        "period",
        "pollutant",
        F.concat_ws(
            "\n",
            F.lit("            <cer:ReportingPeriodEmissions>"),
            _el("PollutantCode", xml_escape(F.col("pollutant")), 14),
            _el("TotalEmissions", decimal_text(F.col("total_emissions")), 14),
            _el("EmissionsUnitofMeasureCode", F.lit(C.SUBMISSION_UNIT), 14),
            _el("EmissionCalculationMethodCode", F.col("method"), 14),
            _el("EmissionsComment", xml_escape(source_comment(F.col("pollutant"))), 14),
            F.lit("            </cer:ReportingPeriodEmissions>"),
        ).alias("xml"),
    )
    periods = rec.groupBy(*doc_keys, "stcntyfips", "scc", "period").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pollutant", "xml"))), lambda s: s["xml"]), "\n").alias("body")
    )
    periods = periods.select(
        *doc_keys,
        "stcntyfips",
        "scc",
        "period",
        F.concat_ws(
            "\n",
            F.lit("          <cer:ReportingPeriod>"),
            _el("ReportingPeriodTypeCode", F.col("period"), 12),
            F.col("body"),
            F.lit("          </cer:ReportingPeriod>"),
        ).alias("xml"),
    )
    procs = periods.groupBy(*doc_keys, "stcntyfips", "scc").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("period", "xml"))), lambda s: s["xml"]), "\n").alias("body")
    )
    procs = procs.select(
        *doc_keys,
        "stcntyfips",
        "scc",
        F.concat_ws(
            "\n",
            F.lit("        <cer:LocationEmissionsProcess>"),
            _el("SourceClassificationCode", F.col("scc"), 10),
            _el("EmissionsTypeCode", F.lit(emissions_type), 10),
            F.col("body"),
            F.lit("        </cer:LocationEmissionsProcess>"),
        ).alias("xml"),
    )
    locs = procs.groupBy(*doc_keys, "stcntyfips").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("scc", "xml"))), lambda s: s["xml"]), "\n").alias("body")
    )
    return locs.select(
        *doc_keys,
        fips5("stcntyfips").alias("sort_key"),
        F.concat_ws(
            "\n",
            F.lit("      <cer:Location>"),
            _el("StateAndCountyFIPSCode", fips5("stcntyfips"), 8),
            F.col("body"),
            F.lit("      </cer:Location>"),
        ).alias("text"),
    )


def document_rows(
    elements: DataFrame,
    doc_keys: list[str],
    created: str,
    user: str = "tracktally",
    category: str = C.SUBMISSION_CATEGORY,
) -> DataFrame:
    """Text rows of whole documents: a header, one block for each year, and a footer.

    ``elements`` has the document keys, ``block`` (the emissions year),
    ``sort_key`` and ``text`` of every location or facility. A document's id
    is made of its keys. Rows are in document order when sorted by keys,
    ``block``, ``part`` and ``sort_key``. ``created`` is the creation time
    written in the header.
    """
    blocks = elements.select(*doc_keys, "block").distinct()
    documents = blocks.select(*doc_keys).distinct()

    def rows(of: DataFrame, block: F.Column | str, part: int, *lines: F.Column) -> DataFrame:
        place = [block if isinstance(block, str) else block.cast("int").alias("block"), F.lit(part).alias("part"), F.lit("").alias("sort_key")]
        return of.select(*doc_keys, *place, F.concat_ws("\n", *lines).alias("text"))

    doc_id = F.concat_ws("-", F.lit(category.lower()), *[F.col(k).cast("string") for k in doc_keys])
    header = rows(
        documents,
        F.lit(None),
        0,
        F.lit('<?xml version="1.0" encoding="UTF-8"?>'),
        F.concat(F.lit(f'<hdr:Document xmlns:hdr="{HEADER_NS}" xmlns:cer="{CER_NS}" id="'), xml_escape(doc_id), F.lit('">')),
        F.lit("  <hdr:Header>"),
        F.lit(f"    <hdr:CreationDateTime>{created}</hdr:CreationDateTime>"),
        F.lit(
            "    <hdr:Property><hdr:PropertyName>SubmissionCategory</hdr:PropertyName>"
            f"<hdr:PropertyValue>{category}</hdr:PropertyValue></hdr:Property>"
        ),
        F.lit("  </hdr:Header>"),
        F.lit("  <hdr:Payload>"),
    )
    opening = rows(
        blocks,
        "block",
        0,
        F.lit("    <cer:CERS>"),
        F.lit(f"      <cer:UserIdentifier>{user}</cer:UserIdentifier>"),
        _el("EmissionsYear", F.col("block").cast("string"), 6),
    )
    body = elements.select(*doc_keys, "block", F.lit(1).alias("part"), "sort_key", "text")
    closing = rows(blocks, "block", 2, F.lit("    </cer:CERS>"))
    footer = rows(documents, F.lit(2**31 - 1), 0, F.lit("  </hdr:Payload>\n</hdr:Document>"))
    return header.unionByName(opening).unionByName(body).unionByName(closing).unionByName(footer)


def write_documents(rows: DataFrame, doc_keys: list[str], path: str, mode: str = "append") -> None:
    """Write each document as one text file under ``path/<key>=<value>/``.

    Rows are repartitioned by document and sorted within the partition, so
    each document is written by one task in document order.
    """
    (
        rows.repartition(*doc_keys)
        .sortWithinPartitions(*doc_keys, "block", "part", "sort_key")
        .select(*doc_keys, "text")
        .write.mode(mode)
        .partitionBy(*doc_keys)
        .text(path)
    )


def grid_checksums(grid: DataFrame, doc_keys: list[str]) -> DataFrame:
    """(keys..., checksum): one number for all cells that a document is made from.

    Tons count with six significant digits: the order in which they were
    summed changes their last ones.
    """
    cell = F.xxhash64("stcntyfips", "scc", "period", "pollutant", sig_round("total_emissions", 6), "method")
    return grid.groupBy(*doc_keys).agg(F.sum(cell.cast("decimal(38,0)")).cast("string").alias("checksum"))


def compare_cells(written: DataFrame, inventory: DataFrame, cells: DataFrame, rel: float = C.DOCUMENT_TOLERANCE) -> DataFrame:
    """Compares a document's records with the inventory, county by county.

    ``written`` and ``inventory`` have ``scenario``, ``stcntyfips``, ``scc``,
    ``period``, ``pollutant`` and ``tons``. There is one row for each
    (scenario, scc, period, pollutant) of ``cells``, with the counties that
    the document holds, both sums, and the number of counties that differ by
    more than ``rel`` of the inventory's tons. A county missing on one side
    has 0 tons there.
    """
    cell = ["scenario", "scc", "period", "pollutant"]
    keys = [*cell, "stcntyfips"]
    doc = written.groupBy(*keys).agg(F.sum("tons").alias("in_document"))
    both = doc.join(inventory.groupBy(*keys).agg(F.sum("tons").alias("in_inventory")), keys, "full")
    a, b = F.coalesce("in_document", F.lit(0.0)), F.coalesce("in_inventory", F.lit(0.0))
    # A document's NaN or missing number is a difference, not a zero.
    differs = ~F.coalesce(F.abs(a - b) <= F.lit(rel) * F.abs(b), F.lit(False))
    found = both.groupBy(*cell).agg(
        F.count("in_document").alias("n_counties"),
        F.sum(a).alias("tons_document"),
        F.sum(b).alias("tons_inventory"),
        F.count_if(differs).alias("n_differ"),
    )
    out = cells.select(*cell).distinct().join(found, cell, "left").fillna(0)
    return out.withColumn("ok", F.col("n_differ") == 0)


# --- Point (facility) documents -----------------------------------------


def facility_fragments(staging: DataFrame, sites: DataFrame, doc_keys: list[str]) -> DataFrame:
    """One ``FacilitySite`` element per document and yard, as text.

    ``staging`` is point staging (with document keys); ``sites`` the
    facility site rows. A site has its identification, its name, and for each
    unit the records nested in reporting periods, sorted by pollutant, period
    and unit. Elements of null values are left out.
    """

    def nested(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(*order, "xml")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda s: s["xml"]), "\n").alias("body"))

    def element(tag: str, indent: int, *content: Column) -> Column:
        pad = " " * indent
        return F.concat_ws("\n", F.lit(f"{pad}<cer:{tag}>"), *content, F.lit(f"{pad}</cer:{tag}>")).alias("xml")

    site_keys = [*doc_keys, "eis_facility_id", "state_and_county_fips"]
    unit_keys = [*site_keys, "eis_unit_id", "eis_process_id"]
    record = element(
        "ReportingPeriodEmissions",
        14,
        _el("PollutantCode", xml_escape(F.col("pollutant")), 16),
        _el("TotalEmissions", decimal_text(F.col("total_emissions")), 16),
        _el("EmissionsUnitofMeasureCode", F.col("unit"), 16),
        _el("EmissionCalculationMethodCode", F.col("method"), 16),
    )
    records = staging.select(*unit_keys, "period", "operating_type", "pollutant", record)
    period = element(
        "ReportingPeriod",
        12,
        _el("ReportingPeriodTypeCode", F.col("period"), 14),
        _el("EmissionOperatingTypeCode", F.col("operating_type"), 14),
        F.col("body"),
    )
    periods = nested(records, [*unit_keys, "period", "operating_type"], "pollutant").select(*unit_keys, "period", period)
    process = element(
        "UnitEmissionsProcess",
        10,
        _el("ProcessIdentifier", F.col("eis_process_id").cast("string"), 12),
        _el("SourceClassificationCode", F.lit(C.POINT_SCC), 12),
        F.col("body"),
    )
    unit = element("EmissionsUnit", 8, _el("UnitIdentifier", F.col("eis_unit_id").cast("string"), 10), process)
    units = nested(periods, unit_keys, "period").select(*unit_keys, unit)
    names = sites.select("eis_facility_id", "facility_site_name").dropDuplicates(["eis_facility_id"])
    identification = element(
        "FacilityIdentification",
        8,
        _el("FacilitySiteIdentifier", F.col("eis_facility_id").cast("string"), 10),
        _el("StateAndCountyFIPSCode", F.col("state_and_county_fips"), 10),
    )
    site = element("FacilitySite", 6, identification, _el("FacilitySiteName", xml_escape(F.col("facility_site_name")), 8), F.col("body"))
    found = nested(units, site_keys, "eis_unit_id", "eis_process_id").join(names, "eis_facility_id", "left")
    return found.select(*doc_keys, F.lpad(F.col("eis_facility_id").cast("string"), 20, "0").alias("sort_key"), site.alias("text"))
