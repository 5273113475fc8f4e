"""Published queries of the emission-factor stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracktally.operators import factors as FA
from tracktally.plans.publish import publish
from tracktally.session import job_folder
from tracktally.sources import stage_tables as ST
from tracktally.sources import text_files as TF
from tracktally.sources.tables import Tables

FACTOR_SCHEMA = "scc string, pollutant string, pol_type string, anals_yr int, em_fac double"


def all_factors(t: Tables) -> DataFrame:
    """The full factor table (unrounded, all columns)."""
    return FA.emission_factors(t.speciation, t.emission_rates, t.source_files)


def expected_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutants expected for each locomotive SCC, with labels."""
    t = Tables(spark, data_dir)
    return publish(FA.expected_pollutants(t.source_files), "scc string, pollutant string, pol_type string, pol_desc string")


def speciation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised speciation profiles."""
    t = Tables(spark, data_dir)
    return publish(
        FA.speciation_profiles(t.speciation).withColumnRenamed("dat_cat_code", "data_category_code"),
        "scc string, data_category_code string, scc_description_level_4 string, "
        "sector_description string, input_pollutant_code string, input_pollutant_description string, "
        "output_pollutant_code string, output_pollutant_description string, multiplication_factor double",
        digits=None,
    )


def lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lead profile per SCC."""
    t = Tables(spark, data_dir)
    return publish(
        FA.lead_profile(FA.speciation_profiles(t.speciation)),
        "scc string, input_pollutant_code string, input_pollutant_description string, "
        "output_pollutant_code string, multiplication_factor double, pol_type string",
    )


def extend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet rates by SCC category, extended to the last analysis year."""
    t = Tables(spark, data_dir)
    return publish(
        FA.extend_rates(t.emission_rates),
        "scc_description_level_4 string, pollutant string, year int, em_fac double",
    )


def factor_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """SCC x expected CAP pollutant grid."""
    t = Tables(spark, data_dir)
    attrs = FA.scc_attributes(FA.speciation_profiles(t.speciation))
    return publish(
        FA.factor_template(attrs, FA.expected_pollutants(t.source_files)),
        "scc string, scc_description_level_4 string, pollutant string, pol_desc string",
    )


def _attrs(t: Tables) -> DataFrame:
    return FA.scc_attributes(FA.speciation_profiles(t.speciation))


def closed_form_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2, CO, NH3 and SO2 factors for every SCC and year."""
    t = Tables(spark, data_dir)
    rows = FA.pollutant_rows(_attrs(t), ["CO2", "CO", "NH3", "SO2"], {"CO2": "GHG", "CO": "CAP", "NH3": "CAP", "SO2": "CAP"})
    return publish(FA.closed_form(rows), FACTOR_SCHEMA)


def tabulated_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOX and PM10-PRI factors looked up from the extended rates."""
    t = Tables(spark, data_dir)
    rows = FA.pollutant_rows(_attrs(t), ["NOX", "PM10-PRI"], {"NOX": "CAP", "PM10-PRI": "CAP"})
    return publish(FA.rate_based(rows, FA.extend_rates(t.emission_rates)), FACTOR_SCHEMA)


def _derived(t: Tables) -> DataFrame:
    rows = FA.pollutant_rows(_attrs(t), ["PM25-PRI", "VOC"], {"PM25-PRI": "CAP", "VOC": "CAP"})
    return FA.rate_based(rows, FA.extend_rates(t.emission_rates))


def derived_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM25-PRI and VOC factors by fixed ratios from PM10-PRI and HC rates."""
    return publish(_derived(Tables(spark, data_dir)), FACTOR_SCHEMA)


def speciate_haps(spark: SparkSession, data_dir: str) -> DataFrame:
    """HAP factors speciated from the PM25-PRI and VOC factors."""
    t = Tables(spark, data_dir)
    labels = TF.pollutant_labels(t.source_files).select("pollutant", F.col("poldesc").alias("pol_desc"))
    parents = _derived(t).join(F.broadcast(labels), "pollutant", "left")
    haps = FA.speciate(parents, FA.speciation_profiles(t.speciation), "HAP")
    return publish(
        haps,
        "scc string, pollutant string, parent_pollutant string, pol_type string, anals_yr int, em_fac double",
    )


def method_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculation method code of every pollutant of the factor table."""
    from tracktally.operators.submissions import method_codes as codes

    pols = all_factors(Tables(spark, data_dir)).select("pollutant").distinct()
    return publish(codes(pols), "pollutant string, method string, error boolean")


def scan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projection CSV read under its declared schema; rejected lines are written as findings."""
    t = Tables(spark, data_dir)
    factors, rejected = TF.scan_projection(t.source_files)
    ST.write_findings(rejected, f"{job_folder(spark, 'findings', data_dir)}/rejected_projection_lines")
    return publish(factors, "year int, series string, factor double")


def programme_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lower-case names of the fuel-programme county list."""
    t = Tables(spark, data_dir)
    return publish(TF.programme_county_names(t.source_files), "county_name string")


def grant_region_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region x member county rows of the grant-region file."""
    t = Tables(spark, data_dir)
    return publish(TF.grant_region_counties(t.source_files), "region string, county_name string, n_counties int")


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered headers and their lower snake-case form."""
    from tracktally.functions.headers import snake_case_column

    t = Tables(spark, data_dir)
    csv = TF.csv_headers(t.source_files)
    names = []
    for table in ["fuel_usage", "county_shares", "counties"]:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        names.extend((table, c) for c in df.columns)
    tables = spark.createDataFrame(names, "source string, original string")
    both = csv.unionByName(tables).distinct()
    out = both.withColumn("normalised", snake_case_column("original"))
    return publish(out, "source string, original string, normalised string")

