"""Hand-worked cases of the reports and staging tables.

Every table here is made up for the test.
"""

import gzip

import pytest
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import factors as FA
from tracktally.operators import fuel as FU
from tracktally.operators import reports as RP
from tracktally.operators import submissions as SB
from tracktally.sources import stage_tables as ST

ROLLUP = (
    "year int, stcntyfips int, county_name string, scc string, scc_description_level_4 string, "
    "pol_type string, pollutant string, tons double"
)


def _rollup(spark, rows):
    return spark.createDataFrame(rows, ROLLUP)


def test_county_pivot_drops_all_zero_rows_but_keeps_nulls(spark):
    yard, c1 = "Yard Locomotives", "Line Haul Locomotives: Class I Operations"
    rows = [
        (2019, 1, "A", "2285002010", yard, "CAP", p, 0.0) for p in ["VOC", "CO", "NOX", "SO2", "NH3", "PM10-PRI", "PM25-PRI"]
    ] + [(2019, 1, "A", "2285002010", yard, "CAP", C.LEAD_CODE, 0.0)]
    rows += [(2019, 2, "B", "2285002006", c1, "CAP", "NOX", 0.0)]  # other seven missing: null cells keep the row
    rows += [(2019, 3, "C", "2285002006", c1, "CAP", "NOX", 3.65), (2019, 3, "C", "2285002006", c1, "HAP", "71432", 9.0)]
    out = RP.county_pivot(_rollup(spark, rows))
    got = sorted((r["period"], r["stcntyfips"], r["nox"], r["lead"]) for r in out.collect())
    assert got == [("annual", 2, 0.0, None), ("annual", 3, 3.65, None), ("daily", 2, 0.0, None), ("daily", 3, 0.01, None)]


def test_statewide_pivot_follows_category_order(spark):
    rows = [
        (2019, 1, "A", "2285002010", "Yard Locomotives", "CAP", "CO", 1.0),
        (2019, 1, "A", "2285002006", "Line Haul Locomotives: Class I Operations", "CAP", "CO", 2.0),
        (2019, 1, "A", "2285002009", "Line Haul Locomotives: Commuter Lines", "CAP", C.LEAD_CODE, 3.0),
    ]
    out = RP.statewide_pivot(_rollup(spark, rows)).collect()
    assert [r["category_order"] for r in out] == [1, 4, 5]
    assert out[1]["lead"] == 3.0 and out[0]["co"] == 2.0


def _scenario_rows(spark):
    return spark.createDataFrame(
        [
            (2019, 48001, "A", "2285002006", "NOX", 365.0, None),
            (2019, 48001, "A", "2285002006", "71432", 1.0, None),
            (2019, 48001, "A", "2285002010", "NOX", 730.0, 7),
            (2019, 48001, "A", "2285002010", "SO2", 1.0, 7),
            (2020, 48001, "A", "2285002006", "NOX", 5.0, None),
        ],
        "year int, stcntyfips int, county_name string, scc string, pollutant string, tons double, eis_facility_id bigint",
    )


def test_nonpoint_staging_rows(spark):
    out = SB.nonpoint_staging(_scenario_rows(spark), 2019)
    got = sorted((r["state_and_county_fips"], r["period"], r["pollutant"], r["total_emissions"]) for r in out.collect())
    assert got == [("48001", "A", "71432", 1.0), ("48001", "A", "NOX", 365.0), ("48001", "O3D", "NOX", 1.0)]
    assert {r["unit"] for r in out.collect()} == {"TON"}


def test_point_staging_reports_a_yard_once(spark):
    ids = spark.createDataFrame([(7, 70, 700), (7, 71, 701)], "eis_facility_id bigint, eis_unit_id bigint, eis_process_id bigint")
    out = SB.point_staging(_scenario_rows(spark), ids, 2019)
    got = sorted((r["eis_unit_id"], r["period"], r["pollutant"], r["total_emissions"]) for r in out.collect())
    assert got == [(70, "A", "NOX", 730.0), (70, "A", "SO2", 1.0), (70, "O3D", "NOX", 2.0)]
    assert {r["operating_type"] for r in out.collect()} == {"R"}


def test_control_measures_only_for_programme_counties(spark):
    prog = spark.createDataFrame(
        [(48001, "NOX", C.PROGRAMME_FACTOR), (48003, "NOX", 1.0)], "stcntyfips int, pollutant string, txled_fac double"
    )
    out = SB.control_measures(prog).collect()
    assert sorted(r["scc"] for r in out) == C.NON_YARD_SCCS
    assert {r["state_and_county_fips"] for r in out} == {"48001"}
    assert all(abs(r["efficiency_pct"] - 6.2) < 1e-9 for r in out)


def test_submission_grid_fills_absent_cells_with_zero(spark):
    rollup = spark.createDataFrame([(1, "2285002006", "NOX", 365.0)], "stcntyfips int, scc string, pollutant string, tons double")
    counties = spark.createDataFrame([(1,), (2,)], "stcntyfips int")
    periods = spark.createDataFrame([("A", "NOX"), ("O3D", "NOX"), ("A", "CO")], "period string, pollutant string")
    out = SB.submission_grid(rollup, counties, periods, sccs=["2285002006", "2285002010"])
    assert out.count() == 2 * 2 * 3
    got = {(r["stcntyfips"], r["scc"], r["period"], r["pollutant"]): (r["total_emissions"], r["missing"]) for r in out.collect()}
    assert got[(1, "2285002006", "A", "NOX")] == (365.0, False)
    assert got[(1, "2285002006", "O3D", "NOX")] == (1.0, False)
    assert got[(2, "2285002010", "A", "CO")] == (0.0, True)
    assert out.filter(F.col("method").isNull()).count() == 0


def test_fuel_per_mile_keeps_miles_of_a_carrier_without_an_amount(spark):
    rows = spark.createDataFrame([("A", "Fcat", 3.0), ("B", "Fcat", 1.0)], "carrier string, friylab string, miles double")
    fuel = spark.createDataFrame([("A", "Fcat", 8.0), ("B", "Fcat", None)], "carrier string, friylab string, st_fuel_consmp double")
    assert [tuple(r) for r in FU.fuel_per_mile(rows, fuel).collect()] == [("Fcat", 8.0, 4.0, 2.0)]


def test_expected_factor_without_any_row_is_reported(spark):
    factors = spark.createDataFrame([("1", "CO", 2011, 2.0), ("1", "CO", 2012, None)], "scc string, pollutant string, anals_yr int, em_fac double")
    expected = spark.createDataFrame([("1", "CO"), ("1", "PB")], "scc string, pollutant string")
    missing = {(r.pollutant, r.anals_yr) for r in FA.missing_factor_cells(factors, expected).collect()}
    years = range(C.FIRST_YEAR, C.LAST_YEAR + 1)
    assert missing == {("PB", y) for y in years} | {("CO", y) for y in years if y != 2011}


def test_empty_snapshot_replaces_its_date(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "a int")
    ST.write_snapshot(rows, f"{tmp_path}/t", "2019-12-31")
    ST.write_snapshot(rows, f"{tmp_path}/t", "2020-01-01")
    ST.write_snapshot(rows.limit(0), f"{tmp_path}/t", "2020-01-01")
    assert ST.read_snapshot(spark, f"{tmp_path}/t", "2020-01-01").count() == 0
    assert ST.read_snapshot(spark, f"{tmp_path}/t").columns == ["a"]
    assert ST.read_snapshot(spark, f"{tmp_path}/t").count() == 0  # not the rows of an older date
    assert ST.read_snapshot(spark, f"{tmp_path}/t", "2019-12-31").count() == 1


def test_versions_of_stopped_jobs_are_never_read(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2019), (2, 2020)], "a int, year int")
    path = f"{tmp_path}/t"
    with pytest.raises(ValueError):
        ST.read_table_version(spark, path)
    ST.replace_table(rows, path, 1, partition_by=["year"])
    rows.union(rows).write.parquet(f"{path}/version=2")  # complete files, but the job was stopped before it said so
    assert sorted(map(tuple, ST.read_table_version(spark, path).select("a", "year").collect())) == [(1, 2019), (2, 2020)]
    with pytest.raises(ValueError):
        ST.read_table_version(spark, path, 2)


def test_large_sheets_have_many_files_in_order(spark, tmp_path):
    rows = spark.range(3000).selectExpr("IF(id < 2800, 'a', 'b') AS sheet", "CAST(hash(id) AS int) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ST.write_report(rows, f"{tmp_path}/r", ["sheet"], ["key"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted((tmp_path / "r" / "sheet=a").glob("*.csv"))
    keys = [int(line) for f in files for line in f.read_text().splitlines()[1:]]
    assert len(files) > 1 and len(keys) == 2800 and keys == sorted(keys)


def test_rows_of_one_key_travel_together_to_compressed_sheets(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id % 2 AS sheet", "id DIV 2 AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ST.write_report(rows, f"{tmp_path}/r", ["sheet"], ["key"], compression="gzip")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    task = {}
    for file in (tmp_path / "r").glob("sheet=*/*.csv.gz"):
        for key in gzip.decompress(file.read_bytes()).decode().splitlines()[1:]:
            task.setdefault(int(key), []).append(file.name.split("-")[1])
    assert len(task) == 1000 and len({t[0] for t in task.values()}) > 1
    # Only a key at the border between two tasks may be in both.
    assert sum(a != b for a, b in task.values()) < 4
