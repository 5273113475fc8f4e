"""Flatten regulator XML submissions into emission records.

A submission is one XML document of many ``Location`` or ``FacilitySite``
elements. Each element is parsed on its own by Spark's XML parser, so no
task holds a document:

* documents delivered as lines are cut into elements first. The cut only
  looks for where elements start and end, wherever that is within a line;
* documents on disk are read with Spark's XML reader, one row per element.

Namespace prefixes are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracktally.session import work_root

BLOCK_LINES = 8192

#: A malformed element is an error: it would otherwise be a row of nulls.
XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "true", "mode": "FAILFAST"}

_PROCESSES = (
    "array<struct<SourceClassificationCode: string, ReportingPeriod: array<struct<ReportingPeriodTypeCode: string, "
    "ReportingPeriodEmissions: array<struct<PollutantCode: string, TotalEmissions: string, "
    "EmissionsUnitofMeasureCode: string, EmissionCalculationMethodCode: string, EmissionsComment: string>>>>>>"
)
LOCATION = f"StateAndCountyFIPSCode: string, LocationEmissionsProcess: {_PROCESSES}"
#: Identification and processes stand in elements of their own or directly in the site.
FACILITY_SITE = (
    "FacilityIdentification struct<FacilitySiteIdentifier: string, StateAndCountyFIPSCode: string>, "
    "FacilitySiteIdentifier string, StateAndCountyFIPSCode string, FacilitySiteName string, "
    f"EmissionsUnit array<struct<UnitEmissionsProcess: {_PROCESSES}>>, UnitEmissionsProcess {_PROCESSES}"
)


def _with_latest(pieces: DataFrame, marks: dict[str, F.Column]) -> DataFrame:
    """Add, for each mark, the place of the latest marked piece at or before each piece of a document.

    Windows run over blocks of lines, and over one row per block.
    """
    out = pieces.withColumns({name: F.when(mark, F.col("at")) for name, mark in marks.items()})
    blocks = out.groupBy("path", "block").agg(*[F.max(name).alias(f"__{name}") for name in marks])
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("path", "block", *[F.max(f"__{name}").over(earlier).alias(f"__{name}") for name in marks])
    within = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumns({name: F.max(name).over(within) for name in marks}).join(carried, ["path", "block"])
    return out.withColumns({name: F.coalesce(name, f"__{name}") for name in marks}).drop(*[f"__{name}" for name in marks])


def elements(lines: DataFrame, tag: str) -> DataFrame:
    """(path, year, xml): each ``tag`` element of the documents as text, with the emissions year stated before it.

    ``lines`` has (path, line_no, line). Tags in comments and CDATA sections do not count.
    The lines are read at once, and their pieces stored in the checkpoint folder.
    """
    name = rf"(?:[\w.-]+:)?(?:{tag}|EmissionsYear)(?=[\s/>]|$)"
    cuts = rf"(?=</?{name}|<!--|-->|<!\[CDATA\[|\]\]>)"
    text = F.col("text")
    pieces = lines.select(
        "path", F.col("line_no").cast("long").alias("line_no"), F.posexplode(F.split("line", cuts)).alias("pos", "text")
    ).select("path", F.struct("line_no", "pos").alias("at"), (F.col("line_no") / BLOCK_LINES).cast("long").alias("block"), "text")
    # Several steps below read the pieces, and each would cut the lines again.
    work_root(lines.sparkSession)
    pieces = pieces.checkpoint()
    pieces = _with_latest(pieces, {"hidden": text.rlike(r"^<!(--|\[CDATA\[)"), "shown": text.rlike(r"^(-->|\]\]>)")})
    seen = ~F.coalesce(F.col("hidden") > F.col("shown"), F.col("hidden").isNotNull())
    pieces = _with_latest(pieces, {
        "start": seen & text.rlike(f"^<{name}"),
        "end": seen & text.rlike(f"^</{name}"),
        "year_at": seen & text.rlike(r"^<(?:[\w.-]+:)?EmissionsYear(?=[\s/>]|$)"),
    })
    closing = F.col("end") == F.col("at")
    inside = pieces.where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") < F.col("start")) | closing))
    # What follows an end tag is not part of the element.
    part = F.when(closing, F.concat(F.regexp_extract("text", r"^</[\w.:-]+", 0), F.lit(">"))).otherwise(text)
    part = F.when(F.col("at.pos") == 0, F.concat(F.lit("\n"), part)).otherwise(part)
    parts = F.array_sort(F.collect_list(F.struct("at", part.alias("part"))))
    found = inside.groupBy("path", "start").agg(
        F.max("year_at").alias("year_at"), F.trim(F.array_join(F.transform(parts, lambda p: p["part"]), ""), F.lit("\n")).alias("xml")
    )
    is_year = F.coalesce(F.col("start") == F.col("year_at"), F.lit(False))
    year = F.from_xml("xml", "_VALUE string", XML_OPTIONS)["_VALUE"].try_cast("int")
    years = found.where(is_year).select("path", "year_at", year.alias("year"))
    return found.where(~is_year).join(years, ["path", "year_at"], "left").select("path", "year", "xml")


def written_elements(spark: SparkSession, path: str, tag: str, schema: str) -> DataFrame:
    """(partition columns..., year, element): each ``tag`` element of the documents under ``path``.

    Each document has one emissions year; it is taken from the document, not
    from its folder. Spaces around texts are kept.
    """
    read = spark.read.options(**XML_OPTIONS | {"ignoreSurroundingSpaces": "false"})
    file = F.col("_metadata.file_path").alias("__file")
    years = read.schema("_VALUE string").option("rowTag", "EmissionsYear").xml(path)
    years = years.select(file, F.col("_VALUE").try_cast("int").alias("year"))
    found = read.schema(schema).option("rowTag", tag).xml(path)
    fields = StructType.fromDDL(schema).names
    folders = [c for c in found.columns if c not in (*fields, "year")]
    return found.select(*folders, file, F.struct(*fields).alias("element")).join(years, "__file", "left").drop("__file")


def written_locations(spark: SparkSession, path: str | list[str], base: str | None = None) -> DataFrame:
    """(folders..., document, year, element): each ``Location`` of the documents under ``path``.

    Documents are read by their blocks, so each location has the year of its
    own block, however many a document holds. A block is bounded by counties,
    source categories and pollutants. ``base`` is the folder above those
    that name the documents, if ``path`` lies below it.
    """
    block = f"EmissionsYear string, Location array<struct<{LOCATION}>>"
    read = spark.read.options(**XML_OPTIONS, rowTag="CERS").options(**({"basePath": base} if base else {}))
    found = read.schema(block).xml(path)
    folders = [c for c in found.columns if c not in ("EmissionsYear", "Location", "year")]
    year = F.col("EmissionsYear").try_cast("int").alias("year")
    return found.select(*folders, F.col("_metadata.file_path").alias("document"), year, F.explode("Location").alias("element"))


def block_totals(locations: DataFrame) -> DataFrame:
    """What each block of the written documents holds: counties, records of each period, and annual NOX tons."""
    keys = ["scenario", "year", F.col("document").alias("location")]
    records = nonpoint_records(locations)
    annual, ozone = F.col("period") == "A", F.col("period") == "O3D"
    return records.groupBy(*keys).agg(
        F.count_distinct("stcntyfips").alias("n_counties"),
        F.count_if(annual).alias("n_annual"),
        F.count_if(ozone).alias("n_o3d"),
        F.sum(F.when(annual & (F.col("pollutant") == "NOX"), F.col("tons"))).alias("nox_tons"),
    )


def _records(found: DataFrame, keys: list[str], processes: F.Column) -> DataFrame:
    """One row per emission record of the elements' processes."""
    out = found.select(*keys, F.explode(processes).alias("p"))
    out = out.select(*keys, F.col("p.SourceClassificationCode").alias("scc"), F.explode("p.ReportingPeriod").alias("r"))
    keys = [*keys, "scc"]
    out = out.select(*keys, F.col("r.ReportingPeriodTypeCode").alias("period"), F.explode("r.ReportingPeriodEmissions").alias("e"))
    return out.select(
        *keys,
        "period",
        F.col("e.PollutantCode").alias("pollutant"),
        F.col("e.TotalEmissions").try_cast("double").alias("tons"),
        F.col("e.EmissionsUnitofMeasureCode").alias("unit"),
        F.col("e.EmissionCalculationMethodCode").alias("method"),
        F.col("e.EmissionsComment").alias("comment"),
    )


def nonpoint_records(found: DataFrame) -> DataFrame:
    """(..., year, stcntyfips, scc, period, pollutant, tons, unit, method, comment) of ``Location`` elements."""
    keys = [c for c in found.columns if c != "element"]
    county = F.col("element.StateAndCountyFIPSCode").try_cast("int").alias("stcntyfips")
    return _records(found.select(*keys, county, "element"), [*keys, "stcntyfips"], F.col("element.LocationEmissionsProcess"))


def point_records(found: DataFrame) -> DataFrame:
    """(..., year, stcntyfips, eis_facility_id, yard_name, scc, period, pollutant, tons, ...) of ``FacilitySite`` elements.

    A site with several units has a record for each; a site without units has none.
    """
    keys = [c for c in found.columns if c != "element"]

    def identity(name: str) -> F.Column:
        return F.coalesce(F.col(f"element.FacilityIdentification.{name}"), F.col(f"element.{name}"))

    none = F.from_json(F.lit("[]"), _PROCESSES)
    in_units = F.flatten(F.transform("element.EmissionsUnit", lambda u: F.coalesce(u["UnitEmissionsProcess"], none)))
    return _records(
        found.select(
            *keys,
            identity("StateAndCountyFIPSCode").try_cast("int").alias("stcntyfips"),
            identity("FacilitySiteIdentifier").try_cast("bigint").alias("eis_facility_id"),
            F.col("element.FacilitySiteName").alias("yard_name"),
            "element",
        ),
        [*keys, "stcntyfips", "eis_facility_id", "yard_name"],
        F.concat(F.coalesce(in_units, none), F.coalesce("element.UnitEmissionsProcess", none)),
    )


def scan_nonpoint_submission(lines: DataFrame) -> DataFrame:
    """Emission records of nonpoint documents held as (path, line_no, line)."""
    found = elements(lines, "Location")
    return nonpoint_records(found.select("path", "year", F.from_xml("xml", f"struct<{LOCATION}>", XML_OPTIONS).alias("element")))


def scan_point_submission(lines: DataFrame) -> DataFrame:
    """Emission records of point documents held as (path, line_no, line)."""
    found = elements(lines, "FacilitySite")
    return point_records(found.select("path", "year", F.from_xml("xml", FACILITY_SITE, XML_OPTIONS).alias("element")))
