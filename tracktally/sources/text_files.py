"""Readers for the small delivered text files.

The delivery holds its CSV and JSON side files as rows of a source-file
table: (path, line_no, line). These readers turn those rows into typed
DataFrames with built-in expressions, line by line, so nothing is pulled
to the driver. Only the region JSON, a single configuration object, is
assembled into one value per file before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import strip_ws

# A comma outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_lines(source_files: DataFrame, name: str) -> DataFrame:
    """Lines of one delivered file, each line once."""
    return (
        source_files.filter(F.col("path") == name)
        .select("path", "line_no", "line")
        .dropDuplicates(["path", "line_no"])
    )


def csv_fields(line: str = "line") -> "F.Column":
    """Split a CSV line into its fields, honouring double quotes."""
    raw = F.split(F.col(line), _CSV_SPLIT, -1)
    return F.transform(
        raw,
        lambda x: F.regexp_replace(F.regexp_replace(x, r'^"|"$', ""), '""', '"'),
    )


def csv_rows(source_files: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Data lines (after the header line) of a CSV file, by field position."""
    lines = file_lines(source_files, name).filter(F.col("line_no") > 1)
    f = lines.select("line_no", csv_fields().alias("f"))
    return f.select(
        "line_no",
        *[F.try_element_at("f", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)],
    )


def csv_headers(source_files: DataFrame) -> DataFrame:
    """(source, original) for every header cell of every CSV file."""
    first = (
        source_files.filter(F.col("path").endswith(".csv"))
        .filter(F.col("line_no") == 1)
        .dropDuplicates(["path", "line_no"])
    )
    return first.select(
        F.col("path").alias("source"), F.explode(csv_fields()).alias("original")
    )


def programme_county_names(source_files: DataFrame, name: str = C.PROGRAMME_COUNTIES_FILE) -> DataFrame:
    """Distinct clean lower-case county names of the fuel-programme list.

    The list is headerless and ragged: any number of names per line,
    trailing commas, tabs and mixed case.
    """
    lines = file_lines(source_files, name)
    cells = lines.select(F.explode(F.split("line", ",", -1)).alias("cell"))
    return (
        cells.select(F.lower(strip_ws("cell")).alias("county_name"))
        .filter(F.col("county_name") != "")
        .distinct()
    )


_REGION_SCHEMA = "map<string, struct<region: string, counties: array<string>>>"


def grant_region_counties(source_files: DataFrame, name: str = C.GRANT_REGIONS_FILE) -> DataFrame:
    """One row per (region, member county) of the grant-region JSON.

    Each entry names its region in a ``region`` field, or by its key when
    the field is absent. ``n_counties`` counts the counties listed for the
    region.
    """
    doc = (
        file_lines(source_files, name)
        .groupBy("path")
        .agg(
            F.concat_ws(
                "\n",
                F.transform(
                    F.sort_array(F.collect_list(F.struct("line_no", "line"))),
                    lambda x: x["line"],
                ),
            ).alias("doc")
        )
    )
    entries = doc.select(F.explode(F.from_json("doc", _REGION_SCHEMA)).alias("key", "entry"))
    regions = entries.select(
        F.coalesce(F.col("entry.region"), F.col("key")).alias("region"),
        F.coalesce(F.col("entry.counties"), F.array().cast("array<string>")).alias("counties"),
    )
    return regions.select(
        "region",
        F.explode("counties").alias("county_name"),
        F.size("counties").cast("int").alias("n_counties"),
    )


def scan_projection(source_files: DataFrame, name: str = C.PROJECTION_FILE) -> tuple[DataFrame, DataFrame]:
    """Parse the growth projection CSV under its declared schema.

    Schema: ``Year int, Freight double, Passenger double``. Returns
    ``(factors, rejected)``: factors has one row per (year, series) with
    ``factor`` null for a blank cell; rejected holds lines that do not
    parse (wrong field count, a bad year, or a non-numeric cell).
    """
    lines = file_lines(source_files, name).filter(F.col("line_no") > 1)
    f = lines.select("line_no", "line", F.split(strip_ws("line"), ",", -1).alias("f"))
    cells = f.select(
        "line_no",
        "line",
        F.size("f").alias("n"),
        strip_ws(F.try_element_at("f", F.lit(1))).alias("y"),
        strip_ws(F.try_element_at("f", F.lit(2))).alias("a"),
        strip_ws(F.try_element_at("f", F.lit(3))).alias("b"),
    )
    parsed = cells.select(
        "line_no",
        "line",
        "n",
        "y",
        "a",
        "b",
        F.expr("try_cast(y AS INT)").alias("year"),
        F.when(F.col("a") == "", F.lit(None).cast("double"))
        .otherwise(F.expr("try_cast(a AS DOUBLE)"))
        .alias("freight"),
        F.when(F.col("b") == "", F.lit(None).cast("double"))
        .otherwise(F.expr("try_cast(b AS DOUBLE)"))
        .alias("passenger"),
    )
    reason = (
        F.when(strip_ws("line") == "", F.lit("blank line"))
        .when(F.col("n") != 3, F.lit("expected 3 fields"))
        .when(F.col("year").isNull(), F.lit("year is not an integer"))
        .when((F.col("a") != "") & F.col("freight").isNull(), F.lit("Freight is not a number"))
        .when((F.col("b") != "") & F.col("passenger").isNull(), F.lit("Passenger is not a number"))
    )
    checked = parsed.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    good = checked.filter(F.col("reason").isNull())
    factors = good.select(
        "year",
        F.inline(
            F.array(
                F.struct(F.lit("Freight").alias("series"), F.col("freight").alias("factor")),
                F.struct(F.lit("Passenger").alias("series"), F.col("passenger").alias("factor")),
            )
        ),
    ).distinct()
    return factors, rejected


def pollutant_labels(source_files: DataFrame, name: str = C.POLLUTANT_LABELS_FILE) -> DataFrame:
    """Pollutant labels: pollutant, poltype, poldesc, polcat, group."""
    rows = csv_rows(source_files, name, ["pollutant", "poltype", "poldesc", "polcat", "group"])
    return rows.drop("line_no").filter(F.col("pollutant").isNotNull()).dropDuplicates(["pollutant"])


def scc_crosswalk(source_files: DataFrame, name: str = C.SCC_CROSSWALK_FILE) -> DataFrame:
    """(category, carrier group, network group) with every cell stripped."""
    rows = csv_rows(source_files, name, ["scc_description_level_4", "rr_group", "rr_netgrp"])
    return rows.select(
        *[strip_ws(c).alias(c) for c in ["scc_description_level_4", "rr_group", "rr_netgrp"]]
    ).distinct()


def expected_pollutant_markers(
    source_files: DataFrame,
    name: str = C.EXPECTED_POLLUTANTS_FILE,
    sector: str = C.LOCOMOTIVE_SECTOR,
) -> DataFrame:
    """(scc, pollutant) for every non-blank marker of the chosen sector.

    The matrix has one marker column per pollutant after the descriptive
    columns ``SCC``, ``SCC Description``, ``Sector`` and ``EPA Tool?``.
    """
    lines = file_lines(source_files, name)
    header = lines.filter(F.col("line_no") == 1).select(csv_fields().alias("h"))
    data = lines.filter(F.col("line_no") > 1).select(csv_fields().alias("f"))
    wide = data.crossJoin(F.broadcast(header))
    scc_pos = F.array_position("h", "SCC")
    sector_pos = F.array_position("h", "Sector")
    descriptive = F.array(F.lit("SCC"), F.lit("SCC Description"), F.lit("Sector"), F.lit("EPA Tool?"))
    rows = wide.select(
        F.element_at("f", scc_pos.cast("int")).alias("scc"),
        F.element_at("f", sector_pos.cast("int")).alias("sector"),
        F.arrays_zip(F.col("h").alias("name"), F.col("f").alias("mark")).alias("cells"),
        descriptive.alias("descriptive"),
    ).filter(F.col("sector") == sector)
    cells = rows.select("scc", "descriptive", F.explode("cells").alias("cell"))
    return (
        cells.filter(~F.array_contains("descriptive", F.col("cell.name")))
        .filter(strip_ws(F.coalesce(F.col("cell.mark"), F.lit(""))) != "")
        .select(strip_ws("scc").alias("scc"), F.col("cell.name").alias("pollutant"))
        .distinct()
    )
