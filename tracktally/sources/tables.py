"""Declared schemas of the delivered tables and a reader for them.

Each table is read with its declared schema (no inference) and its headers
are normalised to lower snake case, so every operator sees the same names
whatever casing the delivery used. A missing required column fails at read
time rather than deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracktally.functions.headers import normalize_columns


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t(), True) for n, t in fields])


S, I, L, D = StringType, IntegerType, LongType, DoubleType

SCHEMAS: dict[str, StructType] = {
    "rail_links": _schema(
        ("FRAARCID", L),
        ("FRFRANODE", L),
        ("TOFRANODE", L),
        ("STATEAB", S),
        ("STCNTYFIPS", I),
        ("NET", S),
        ("MILES", D),
        ("YARDNAME", S),
        ("RROWNER1", S),
        ("RROWNER2", S),
        ("RROWNER3", S),
        ("TRKRGHTS1", S),
        ("TRKRGHTS2", S),
        ("TRKRGHTS3", S),
        ("TRKRGHTS4", S),
        ("TRKRGHTS5", S),
        ("TRKRGHTS6", S),
        ("TRKRGHTS7", S),
        ("TRKRGHTS8", S),
        ("TRKRGHTS9", S),
        ("GEOMETRY", S),
    ),
    "yard_name_fixes": _schema(("fraarcid", L), ("net", S), ("yardname_filled_arcmap", S)),
    "fuel_usage": _schema(("RRCarrier", S), ("LineHaul", D), ("Yard", D)),
    "carrier_groups": _schema(("carrier", S), ("rr_group", S)),
    "counties": _schema(("FIPS_ST_CNTY_CD", I), ("CNTY_NM", S)),
    "county_shares": _schema(("FIPS", I), ("CountyPCT", D)),
    "ertac_yards": _schema(
        ("eis_facility_id", L),
        ("state_id", I),
        ("fips", I),
        ("yard_name", S),
        ("site_latitude", D),
        ("site_longitude", D),
        ("final_2016_fuel_use", D),
    ),
    "facility_register": _schema(
        ("eis_facility_id", L),
        ("state", S),
        ("county", S),
        ("eis_unit_id", L),
        ("eis_process_id", L),
        ("site_latitude", D),
        ("site_longitude", D),
    ),
    "grants": _schema(
        ("area", S),
        ("year", I),
        ("bnefits_expiry_year", I),
        ("activity_life", I),
        ("total_nox_reduction_tons_", D),
    ),
    "emission_rates": _schema(("carriers", S), ("pollutant", S), ("year", I), ("em_fac", D)),
    "speciation": _schema(
        ("data_category_code", S),
        ("scc_assignment", S),
        ("scc_description_level_1", S),
        ("scc_description_level_2", S),
        ("scc_description_level_3", S),
        ("scc_description_level_4", S),
        ("sector_description", S),
        ("input_pollutant_code", S),
        ("input_pollutant_description", S),
        ("output_pollutant_code", S),
        ("output_pollutant_description", S),
        ("multiplication_factor", D),
    ),
    "source_files": _schema(("path", S), ("line_no", I), ("line", S)),
    "yard_submission_files": _schema(("path", S), ("line_no", I), ("line", S)),
    "freight_flows": _schema(("ID1", L), ("AB_FLOW", D), ("BA_FLOW", D)),
}
SCHEMAS["rail_links_prior"] = StructType([f for f in SCHEMAS["rail_links"] if f.name != "GEOMETRY"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Headers come back in lower snake case (``FRAARCID`` -> ``fraarcid``,
    ``RRCarrier`` -> ``rr_carrier``).
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return normalize_columns(df)


class Tables:
    """Lazy access to the delivered tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
