"""Emission factors in grams per gallon, per SCC, pollutant and year.

Criteria pollutants come from closed-form formulas (CO2, CO, NH3, SO2) or
from published fleet rates (NOX, PM10-PRI, and PM25-PRI and VOC by fixed
ratios). Hazardous pollutants and lead are speciated from a parent factor
by the multipliers of the speciation table. Every table here is bounded by
SCCs x pollutants x years, independent of the link network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import literal_map, year_sequence
from tracktally.sources import text_files as TF

SCC_ATTRIBUTES = [
    "dat_cat_code",
    "scc",
    "scc_description_level_1",
    "scc_description_level_2",
    "scc_description_level_3",
    "scc_description_level_4",
    "sector_description",
]

FACTOR_COLUMNS = [*SCC_ATTRIBUTES, "pollutant", "pol_type", "pol_desc", "anals_yr", "em_units", "em_fac"]


def expected_pollutants(source_files: DataFrame) -> DataFrame:
    """(scc, pollutant, pol_type, pol_desc) expected for each locomotive SCC.

    Markers come from the expected-pollutant matrix (locomotive sector
    only); labels from the pollutant label file, null when absent. Xylenes
    named in words carry their numeric code.
    """
    markers = TF.expected_pollutant_markers(source_files)
    labels = TF.pollutant_labels(source_files).select(
        "pollutant", F.col("poltype").alias("pol_type"), F.col("poldesc").alias("pol_desc")
    )
    out = markers.join(F.broadcast(labels), "pollutant", "left")
    code = F.when(F.col("pollutant") == C.XYLENES_NAME, F.lit(C.XYLENES_CODE)).otherwise(F.col("pollutant"))
    return out.select("scc", code.alias("pollutant"), "pol_type", "pol_desc")


def speciation_profiles(speciation: DataFrame) -> DataFrame:
    """Speciation rows under normalised names, each distinct row once."""
    return speciation.select(
        F.col("data_category_code").alias("dat_cat_code"),
        F.col("scc_assignment").alias("scc"),
        "scc_description_level_1",
        "scc_description_level_2",
        "scc_description_level_3",
        "scc_description_level_4",
        "sector_description",
        "input_pollutant_code",
        "input_pollutant_description",
        "output_pollutant_code",
        "output_pollutant_description",
        "multiplication_factor",
    ).distinct()


def scc_attributes(profiles: DataFrame) -> DataFrame:
    """One row of SCC attributes per SCC of the speciation profiles."""
    return profiles.groupBy("scc").agg(
        *[F.min(c).alias(c) for c in SCC_ATTRIBUTES if c != "scc"]
    ).select(*SCC_ATTRIBUTES)


def lead_profile(profiles: DataFrame) -> DataFrame:
    """One lead profile per SCC: lead = 8.405e-05 x PM10-PRI."""
    return scc_attributes(profiles).select(
        *SCC_ATTRIBUTES,
        F.lit("PM10-PRI").alias("input_pollutant_code"),
        F.lit(C.PM10_DESCRIPTION).alias("input_pollutant_description"),
        F.lit(C.LEAD_CODE).alias("output_pollutant_code"),
        F.lit("Lead").alias("output_pollutant_description"),
        F.lit(C.LEAD_PER_PM10).alias("multiplication_factor"),
        F.lit("CAP").alias("pol_type"),
    )


def extend_rates(
    rates: DataFrame,
    fleets: dict[str, list[str]] = C.FLEET_CATEGORIES,
    last_rate_year: int = C.LAST_RATE_YEAR,
    last_year: int = C.LAST_YEAR,
) -> DataFrame:
    """Published fleet rates by SCC category, extended past the last rate year.

    Each fleet maps to its categories (unknown fleets are dropped); the
    rate of ``last_rate_year`` is repeated for every later year up to
    ``last_year``.
    """
    cats = F.create_map(
        *[x for k, v in fleets.items() for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))]
    )
    mapped = rates.select(
        F.explode(F.try_element_at(cats, F.col("carriers"))).alias("scc_description_level_4"),
        "pollutant",
        "year",
        "em_fac",
    )
    ext = mapped.filter(F.col("year") == last_rate_year).withColumn(
        "year", F.explode(year_sequence(last_rate_year + 1, last_year))
    )
    return mapped.unionByName(ext).distinct()


def _with_years(df: DataFrame) -> DataFrame:
    return df.withColumn("anals_yr", F.explode(year_sequence(C.FIRST_YEAR, C.LAST_YEAR)))


def co_factor(scc: F.Column) -> F.Column:
    """CO grams per gallon by SCC; null for other SCCs."""
    return (
        F.when(scc.isin(C.SCC_CLASS_I, C.SCC_PASSENGER, C.SCC_COMMUTER), F.lit(C.CO_LINE_HAUL))
        .when(scc == C.SCC_CLASS_III, F.lit(C.CO_SMALL_RR))
        .when(scc == C.SCC_YARD, F.lit(C.CO_YARD))
        .otherwise(F.lit(None).cast("double"))
    )


def so2_factor(year: F.Column) -> F.Column:
    """SO2 grams per gallon from the sulfur content of the year's fuel."""
    ppm = F.when(year < C.SULFUR_SWITCH_YEAR, F.lit(C.SULFUR_PPM_BEFORE)).otherwise(F.lit(C.SULFUR_PPM_AFTER))
    return F.lit(C.SO2_FUEL_DENSITY_TERM * C.SO2_CONVERSION * C.SO2_PER_S) * ppm * F.lit(1e-6)


def closed_form(rows: DataFrame) -> DataFrame:
    """Add ``em_fac`` to (scc, pollutant, anals_yr) rows of CO2, CO, NH3, SO2."""
    p = F.col("pollutant")
    fac = (
        F.when(p == "CO2", F.lit(C.CO2_G_PER_GAL))
        .when(p == "CO", co_factor(F.col("scc")))
        .when(p == "NH3", F.lit(C.NH3_G_PER_GAL))
        .when(p == "SO2", so2_factor(F.col("anals_yr")))
    )
    return rows.withColumn("em_fac", fac)


RATE_PARENTS = {"NOX": ("NOX", 1.0), "PM10-PRI": ("PM10-PRI", 1.0), "PM25-PRI": ("PM10-PRI", C.PM25_PER_PM10), "VOC": ("HC", C.VOC_PER_HC)}


def rate_based(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``em_fac`` to rows of NOX, PM10-PRI, PM25-PRI and VOC.

    The factor is the extended fleet rate of the row's category, parent
    pollutant and year times a fixed ratio (0.97 PM2.5 per PM10, 1.053 VOC
    per HC); a missing rate gives null.
    """
    parent = F.try_element_at(literal_map({k: v[0] for k, v in RATE_PARENTS.items()}), F.col("pollutant"))
    ratio = F.try_element_at(
        F.create_map(*[x for k, v in RATE_PARENTS.items() for x in (F.lit(k), F.lit(v[1]))]), F.col("pollutant")
    )
    keyed = rows.withColumn("__parent", parent).withColumn("__ratio", ratio)
    r = rates.select(
        "scc_description_level_4",
        F.col("pollutant").alias("__parent"),
        F.col("year").alias("anals_yr"),
        F.col("em_fac").alias("__rate"),
    )
    out = keyed.join(F.broadcast(r), ["scc_description_level_4", "__parent", "anals_yr"], "left")
    return out.withColumn("em_fac", F.col("__rate") * F.col("__ratio")).drop("__parent", "__ratio", "__rate")


def pollutant_rows(attrs: DataFrame, pollutants: list[str], pol_types: dict[str, str]) -> DataFrame:
    """SCC attribute rows x the given pollutants x analysis years."""
    pols = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.lit(pol_types[p]).alias("pol_type")) for p in pollutants])
    return _with_years(attrs.select("*", F.inline(pols)))


def speciate(parents: DataFrame, profiles: DataFrame, pol_type: str = "HAP") -> DataFrame:
    """Child factors = parent factor x multiplier.

    A profile row matches a parent on SCC, parent code, parent description
    and year; rows matching no parent give nothing, a null parent factor
    gives a null child.
    """
    p = parents.select(
        "scc",
        F.col("pollutant").alias("input_pollutant_code"),
        F.col("pol_desc").alias("input_pollutant_description"),
        "anals_yr",
        F.col("em_fac").alias("__parent_fac"),
    )
    prof = profiles.select(
        *SCC_ATTRIBUTES,
        "input_pollutant_code",
        "input_pollutant_description",
        "output_pollutant_code",
        "output_pollutant_description",
        "multiplication_factor",
    )
    out = prof.join(p, ["scc", "input_pollutant_code", "input_pollutant_description"], "inner")
    return out.select(
        *SCC_ATTRIBUTES,
        F.col("output_pollutant_code").alias("pollutant"),
        F.col("input_pollutant_code").alias("parent_pollutant"),
        F.lit(pol_type).alias("pol_type"),
        F.col("output_pollutant_description").alias("pol_desc"),
        "anals_yr",
        F.lit("g/gal").alias("em_units"),
        (F.col("__parent_fac") * F.col("multiplication_factor")).alias("em_fac"),
    )


def factor_template(attrs: DataFrame, expected: DataFrame) -> DataFrame:
    """SCC attributes x the CAP pollutants expected for the SCC."""
    cap = expected.filter(F.col("pol_type") == "CAP").select("scc", "pollutant", "pol_desc")
    return attrs.join(cap, "scc", "inner")


def emission_factors(speciation: DataFrame, rates: DataFrame, source_files: DataFrame) -> DataFrame:
    """The full factor table: every family stacked, one row per cell.

    Columns: the seven SCC attributes, pollutant, pol_type, pol_desc,
    anals_yr, em_units, em_fac.
    """
    profiles = speciation_profiles(speciation)
    attrs = scc_attributes(profiles)
    expected = expected_pollutants(source_files)
    template = _with_years(factor_template(attrs, expected)).withColumn("pol_type", F.lit("CAP"))
    labels = TF.pollutant_labels(source_files)
    co2_desc = labels.filter(F.col("pollutant") == "CO2").groupBy("pollutant").agg(F.min("poldesc").alias("__co2_desc"))

    closed = template.filter(F.col("pollutant").isin("CO", "NH3", "SO2"))
    co2 = (
        template.filter(F.col("pollutant") == "CO")
        .withColumn("pollutant", F.lit("CO2"))
        .withColumn("pol_type", F.lit("GHG"))
        .join(F.broadcast(co2_desc), "pollutant", "left")
        .withColumn("pol_desc", F.col("__co2_desc"))
        .drop("__co2_desc")
    )
    closed = closed_form(closed.unionByName(co2))
    rated = rate_based(template.filter(F.col("pollutant").isin(*RATE_PARENTS)), extend_rates(rates))
    cap = closed.unionByName(rated).withColumn("em_units", F.lit("g/gal"))

    haps = speciate(cap.filter(F.col("pollutant").isin("PM25-PRI", "VOC")), profiles, "HAP")
    lead = speciate(cap.filter(F.col("pollutant") == "PM10-PRI"), lead_profile(profiles), "CAP")
    return cap.select(*FACTOR_COLUMNS).unionByName(haps.select(*FACTOR_COLUMNS)).unionByName(
        lead.select(*FACTOR_COLUMNS)
    )


def missing_factor_cells(factors: DataFrame, expected: DataFrame) -> DataFrame:
    """Cells (SCC, pollutant, year) without a factor: expected but absent, or null."""
    grid = _with_years(expected.select("scc", "pollutant").distinct()).select("scc", "pollutant", "anals_yr")
    found = factors.filter(F.col("em_fac").isNotNull()).select("scc", "pollutant", "anals_yr")
    null = factors.filter(F.col("em_fac").isNull()).select("scc", "pollutant", "anals_yr")
    return grid.unionByName(null).distinct().join(found, ["scc", "pollutant", "anals_yr"], "left_anti")
