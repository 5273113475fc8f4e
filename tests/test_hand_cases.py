"""Small cases worked by hand from the inventory's formulas.

Every table here is made up for the test; the carriers, counties, yards
and grants do not describe real data.
"""

import pytest
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import fuel as FU
from tracktally.operators import inventory as IN
from tracktally.operators import reports as RP
from tracktally.operators import submissions as SB


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _links(spark, rows):
    """Link rows with only the first owner and first trackage-right columns set."""
    cols = ["fraarcid", "stateab", "stcntyfips", "net", "miles", "rrowner1", "trkrghts1"]
    df = spark.createDataFrame(rows, "fraarcid bigint, stateab string, stcntyfips int, net string, miles double, rrowner1 string, trkrghts1 string")
    for c in C.OPERATOR_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


@pytest.fixture
def class1_case(spark):
    groups = spark.createDataFrame(
        [("UP", "Class I"), ("BNSF", "Class I"), ("SL1", "Class III")], "carrier string, rr_group string"
    )
    fuel = spark.createDataFrame(
        [("UP", 600.0, None), ("BNSF", 400.0, None), ("SL1", 90.0, None)],
        "rr_carrier string, line_haul double, yard double",
    )
    shares = spark.createDataFrame([(1, 0.75), (2, 0.25)], "fips int, county_pct double")
    return groups, fuel, shares


def test_class1_allocation(spark, class1_case):
    groups, fuel, shares = class1_case
    links = _links(
        spark,
        [
            (1, "TX", 1, "M", 10.0, "UP", "BNSF"),
            (2, "TX", 1, "M", 20.0, "UP", None),
            (3, "TX", 2, "M", 5.0, "BNSF", None),
        ],
    )
    rows = FU.apply_carrier_rules(links, groups)
    totals = FU.county_control_totals(fuel, groups, shares)
    out = FU.allocate_class1(FU.mile_mix(rows), totals)
    got = _rows(out, "fraarcid", "carrier", "link_fuel_consmp")
    assert got == [(1, "BNSF", 187.5), (1, "UP", 187.5), (2, "UP", 375.0), (3, "BNSF", 250.0)]
    per_carrier = dict(_rows(out.groupBy("carrier").agg(F.sum("link_fuel_consmp").alias("g")), "carrier", "g"))
    assert per_carrier["UP"] == 562.5  # pooled fuel: not the carrier's own 600


def test_class1_county_without_track_loses_its_share(spark, class1_case):
    groups, fuel, shares = class1_case
    links = _links(spark, [(1, "TX", 1, "M", 10.0, "UP", "BNSF"), (2, "TX", 1, "M", 20.0, "UP", None)])
    rows = FU.apply_carrier_rules(links, groups)
    totals = FU.county_control_totals(fuel, groups, shares)
    out = FU.allocate_class1(FU.mile_mix(rows), totals)
    assert out.agg(F.sum("link_fuel_consmp")).first()[0] == 750.0


def test_allocation_by_carrier(spark, class1_case):
    groups, fuel, _ = class1_case
    links = _links(spark, [(7, "TX", 1, "M", 1.0, "SL1", None), (8, "TX", 1, "M", 2.0, "SL1", None)])
    rows = FU.apply_carrier_rules(links, groups)
    out = FU.allocate_by_carrier(rows, FU.unpivot_fuel(fuel))
    assert _rows(out, "fraarcid", "link_fuel_consmp") == [(7, 30.0), (8, 60.0)]


def test_carrier_rules(spark):
    groups = spark.createDataFrame(
        [("UP", "Class I"), ("TREX", "Commuter"), ("DART", "Commuter"), ("AMTK", "Passenger")],
        "carrier string, rr_group string",
    )
    links = _links(
        spark,
        [
            (1, "TX", 48113, "M", 1.0, "TRE", "TREX"),  # both spellings count once
            (2, "TX", 48113, "M", 1.0, "NS", "UP"),  # NS dropped
            (3, "TX", 48113, "M", 1.0, "DART", None),  # DART outside its county
            (4, "TX", C.DART_COUNTY, "M", 1.0, "DART", None),
            (5, "TX", 48113, "Y", 1.0, "AMTK", ""),  # AMTK on yard track; empty carrier
            (6, "OK", 48113, "M", 1.0, "UP", None),  # out of state
            (7, "TX", 48113, "Z", 1.0, "UP", None),  # transit: not kept
            (8, "TX", 48113, "M", 1.0, "XX", None),  # carrier without a group
        ],
    )
    out = FU.apply_carrier_rules(links, groups)
    assert _rows(out, "fraarcid", "carrier") == [(1, "TREX"), (2, "UP"), (4, "DART"), (8, "XX")]
    assert out.filter(F.col("carrier") == "XX").first()["rr_group"] is None


def test_zero_mile_group_gives_null_mix(spark):
    groups = spark.createDataFrame([("UP", "Class I")], "carrier string, rr_group string")
    links = _links(spark, [(1, "TX", 1, "M", 0.0, "UP", None)])
    out = FU.mile_mix(FU.apply_carrier_rules(links, groups))
    assert out.first()["milemx"] is None


def test_yard_redistribution(spark):
    scc_rows = spark.createDataFrame(
        [(2019, 1, C.SCC_YARD, 60.0), (2019, 2, C.SCC_YARD, 40.0)], "year int, stcntyfips int, scc string, gallons double"
    )
    weights = spark.createDataFrame(
        [(11, 1, "a", 1.0), (12, 1, "b", 3.0), (13, 3, "c", 6.0), (14, 1, "d", None)],
        "eis_facility_id bigint, stcntyfips int, yard_name string, weight double",
    ).withColumn("site_latitude", F.lit(30.0)).withColumn("site_longitude", F.lit(-97.0))
    out = IN.redistribute_yard_fuel(scc_rows, weights)
    assert _rows(out, "eis_facility_id", "gallons") == [(11, 25.0), (12, 75.0)]


def test_dense_report_rounding(spark):
    rollup = spark.createDataFrame([(1, "2285002010", "NOX", 0.125)], "stcntyfips int, scc string, pollutant string, tons double")
    counties = spark.createDataFrame([(1, "A"), (3, "B")], "stcntyfips int, county_name string")
    pairs = spark.createDataFrame([("2285002010", "NOX")], "scc string, pollutant string")
    out = RP.dense_trend_report(rollup, counties, pairs)
    assert _rows(out, "fips", "annual_tons", "o3d_tons") == [("00001", 0.12, 0.0003), ("00003", 0.0, 0.0)]


def test_method_codes(spark):
    pols = spark.createDataFrame([("7439921",), ("NOX",), ("71432",), ("HC",)], "pollutant string")
    got = _rows(SB.method_codes(pols), "pollutant", "method", "error")
    assert got == [("71432", "5", False), ("7439921", "13", False), ("HC", None, True), ("NOX", "8", False)]


def test_xml_text_escapes_ampersand(spark):
    df = spark.createDataFrame([("a & b <c>",)], "t string")
    assert df.select(SB.xml_escape(F.col("t"))).first()[0] == "a &amp; b &lt;c&gt;"
