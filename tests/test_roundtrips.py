"""Write and read-back round trips: snapshots, versioned tables, XML documents."""

import os
import tempfile

from pyspark.sql import functions as F

from tracktally.operators import submissions as SB
from tracktally.plans import submission_queries as SQ
from tracktally.sources import stage_tables as ST
from tracktally.sources import xml_submission as XS


def _scratch():
    return tempfile.mkdtemp(prefix="tracktally-test-")


def test_snapshot_replaces_only_its_date(spark):
    root = os.path.join(_scratch(), "snap")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    ST.write_snapshot(a, root, "2024-01-01")
    ST.write_snapshot(a, root, "2024-01-02")
    ST.write_snapshot(b, root, "2024-01-02")
    assert sorted(r.x for r in ST.read_snapshot(spark, root).collect()) == [3]
    old = ST.read_snapshot(spark, root, "2024-01-01")
    assert sorted(r.x for r in old.collect()) == [1, 2]


def test_replace_table_reads_latest_version(spark):
    root = os.path.join(_scratch(), "table")
    v1 = ST.replace_table(spark.createDataFrame([(1,)], "x int"), root, 1)
    v2 = ST.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), root, 2)
    assert [r.x for r in ST.read_table_version(spark, root, v1).collect()] == [1]
    assert sorted(r.x for r in ST.read_table_version(spark, root).collect()) == [2, 3]
    assert v2 == 2


def test_nonpoint_documents_scan_back_to_the_grid(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scanned = SQ.produce_nonpoint_submission(spark, folder)
    grid = SQ.submission_grid(spark, folder, scenario="uncontrolled")
    s = scanned.filter(F.col("scenario") == "uncontrolled").select(
        "stcntyfips", "scc", "period", "pollutant", F.col("tons").alias("s")
    )
    g = grid.select("stcntyfips", "scc", "period", "pollutant", F.col("total_emissions").alias("g"))
    both = s.join(g, ["stcntyfips", "scc", "period", "pollutant"], "full")
    assert both.count() == g.count() > 0
    bad = both.filter(
        F.col("s").isNull() | F.col("g").isNull() | (F.abs(F.col("s") - F.col("g")) > 1e-9 * F.abs(F.col("g")) + 1e-15)
    )
    assert bad.count() == 0
    assert scanned.filter(F.col("unit") != "TON").count() == 0


def _written(rows):
    return sorted((r["scenario"], r["year"]) for r in rows if r["written_now"])


def test_trend_submissions_resume_and_notice_changed_data(spark, data_root, tmp_path):
    data, path = tmp_path / "data", str(tmp_path / "docs")
    data.mkdir()
    for table in os.listdir(f"{data_root}/sf0.001"):
        os.symlink(f"{data_root}/sf0.001/{table}", data / table)
    # What a stopped run leaves behind: a document that no record names.
    stopped = tmp_path / "docs" / "run=1" / "scenario=controlled" / "year=2019"
    stopped.mkdir(parents=True)
    (stopped / "part-0.txt").write_text("<hdr:Document>")
    every = [(s, y) for s in ("controlled", "uncontrolled") for y in (2019, 2020)]
    first = SQ.produce_trend_submissions(spark, str(data), 2019, 2020, path=path).collect()
    assert _written(first) == every and len({r["locations"] for r in first}) == 1

    again = SQ.produce_trend_submissions(spark, str(data), 2019, 2021, path=path).collect()
    assert _written(again) == [("controlled", 2021), ("uncontrolled", 2021)]
    assert {r["location"] for r in first} < {r["location"] for r in again}

    # A corrected growth factor of 2021 reaches the documents of that year only.
    line = "CASE WHEN path LIKE '%projection.csv' AND line LIKE '2021,%' THEN '2021,2.5,2.5' ELSE line END"
    spark.read.parquet(str(data / "source_files.parquet")).withColumn("line", F.expr(line)).write.parquet(str(tmp_path / "files"))
    os.unlink(data / "source_files.parquet")
    os.symlink(tmp_path / "files", data / "source_files.parquet")
    third = SQ.produce_trend_submissions(spark, str(data), 2019, 2021, path=path).collect()
    assert _written(third) == [("controlled", 2021), ("uncontrolled", 2021)]
    assert len(third) == 6


def test_combined_blocks_equal_the_documents_of_their_years(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    combined = SQ.produce_combined_submission(spark, folder, 2019, 2021).collect()
    single = SQ.produce_trend_submissions(spark, folder, 2019, 2021, path=str(tmp_path)).collect()
    assert sorted((r["scenario"], r["year"]) for r in combined) == sorted((r["scenario"], r["year"]) for r in single)
    text = {(r["scenario"], r["year"]): r["location"].removeprefix("file:") for r in single}
    for r in combined:
        with open(r["location"].removeprefix("file:")) as both, open(text[r["scenario"], r["year"]]) as one:
            blocks, alone = (f.read().split("<cer:CERS>")[1:] for f in (both, one))
        assert len(blocks) == 3
        assert blocks[r["year"] - 2019].split("</cer:CERS>")[0] == alone[0].split("</cer:CERS>")[0]
    assert "<cer:EmissionCalculationMethodCode></" not in blocks[0] and "<cer:EmissionsComment>" in blocks[0]


def test_verification_finds_changed_cells(spark, data_root):
    cells = "scenario string, stcntyfips int, scc string, period string, pollutant string, tons double"
    good = [("controlled", county, "1", "A", p, 1e-9 * county) for county in (1, 2, 3) for p in ("NOX", "CO", "SO2")]
    wrong = [(*r[:5], r[5] * 1.001) if r[1:5] == (2, "1", "A", "NOX") else r for r in good if r[1:5] != (3, "1", "A", "CO")]
    inventory = spark.createDataFrame(good, cells)
    wanted = inventory.union(inventory.withColumn("period", F.lit("O3D")).limit(1))
    out = SB.compare_cells(spark.createDataFrame(wrong, cells), inventory, wanted)
    got = {(r["period"], r["pollutant"]): (r["n_counties"], r["n_differ"], r["ok"]) for r in out.collect()}
    assert {got.pop(("A", p)) for p in ("NOX", "SO2")} == {(3, 1, False), (3, 0, True)}
    assert got.pop(("A", "CO")) == (2, 1, False)
    assert list(got.values()) == [(0, 0, True)]
    documents = SQ.verify_nonpoint_submission(spark, f"{data_root}/sf0.001").collect()
    assert documents and all(r["ok"] and r["n_counties"] == 254 for r in documents)


def test_point_documents_scan_back_to_staging(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scanned = SQ.produce_yard_submission(spark, folder)
    staged = SQ.point_staging(spark, folder, 2020, "controlled").groupBy("eis_facility_id", "period", "pollutant").agg(
        F.sum("total_emissions").alias("g")
    )
    s = (
        scanned.filter(F.col("scenario") == "controlled")
        .groupBy("eis_facility_id", "period", "pollutant")
        .agg(F.sum("tons").alias("s"))
    )
    both = s.join(staged, ["eis_facility_id", "period", "pollutant"], "full")
    assert both.count() > 0
    assert both.filter(F.col("s").isNull() | F.col("g").isNull()).count() == 0
    assert both.filter(F.abs(F.col("s") - F.col("g")) > 1e-9 * F.abs(F.col("g")) + 1e-12).count() == 0


def test_yard_names_come_back_unchanged(spark, tmp_path):
    names = ["Smith & Sons <East>", "Río Peñón ", "  two  spaces", 'a "b" \'c\' &amp;']  # made up for this test
    staged = "scenario string, year int, state_and_county_fips string, eis_facility_id bigint, eis_unit_id bigint, eis_process_id bigint, period string, operating_type string, pollutant string, total_emissions double, unit string, method string"
    rows = [("controlled", 2020, "48001", i, None if i else 5, None, p, "R", "NOX", 1e-9 + i, "TON", "8") for i in range(4) for p in ("A", "O3D")]
    sites = spark.createDataFrame(list(enumerate(names)), "eis_facility_id bigint, facility_site_name string")
    keys = ["scenario", "year"]
    found = SB.facility_fragments(spark.createDataFrame(rows, staged), sites, keys).withColumn("block", F.col("year"))
    SB.write_documents(SB.document_rows(found, keys, "2020-01-01T00:00:00", category="Point"), keys, str(tmp_path / "d"))
    back = XS.point_records(XS.written_elements(spark, str(tmp_path / "d"), "FacilitySite", XS.FACILITY_SITE)).collect()
    assert sorted((r["eis_facility_id"], r["period"], r["yard_name"], r["tons"]) for r in back) == [
        (i, p, names[i], 1e-9 + i) for i in range(4) for p in ("A", "O3D")
    ]


def test_prior_submission_decodes_entities(spark, data_root):
    from tracktally.sources import text_files as TF
    from tracktally.sources import xml_submission as XS
    from tracktally.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    lines = TF.file_lines(t.source_files, "prior_submission_2019.xml")
    rec = XS.scan_nonpoint_submission(lines)
    comments = {r.comment for r in rec.select("comment").distinct().collect()}
    assert comments and all("&amp;" not in (c or "") for c in comments)


def test_submission_layout_does_not_matter(spark):
    from tracktally.sources import xml_submission as XS

    def location(i):
        return (
            f"<c:Location><c:StateAndCountyFIPSCode>{48001 + i}</c:StateAndCountyFIPSCode><c:LocationEmissionsProcess>"
            "<c:ReportingPeriod><c:ReportingPeriodEmissions><c:PollutantCode>NOX</c:PollutantCode>"
            f"<c:TotalEmissions>{i}</c:TotalEmissions></c:ReportingPeriodEmissions></c:ReportingPeriod>"
            "</c:LocationEmissionsProcess></c:Location>"
        )

    # A document made up for this test: two years, and an element that is commented out.
    blocks = [
        f"<c:CERS><c:EmissionsYear>{year}</c:EmissionsYear><!-- {location(999)} -->"
        + "".join(location(i) for i in range(400)) + "</c:CERS>"
        for year in (2018, 2019)
    ]
    text = "<h:Document>" + "".join(blocks) + "</h:Document>"
    want = sorted((year, 48001 + i, float(i)) for year in (2018, 2019) for i in range(400))
    for lines in ([text], text.replace(">", ">\n").replace("</", "\n</").split("\n")):
        df = spark.createDataFrame([("a.xml", i, line) for i, line in enumerate(lines, 1)], "path string, line_no int, line string")
        got = XS.scan_nonpoint_submission(df.repartition(3)).select("year", "stcntyfips", "tons").collect()
        assert sorted(map(tuple, got)) == want


def test_submission_lines_are_cut_once(spark, capsys):
    # A document made up for this test, with lines that lost their path, number or text.
    site = (
        "<FacilitySite><FacilitySiteIdentifier>7</FacilitySiteIdentifier><UnitEmissionsProcess><ReportingPeriod>"
        "<ReportingPeriodEmissions><PollutantCode>NOX</PollutantCode><TotalEmissions>2</TotalEmissions>"
        "</ReportingPeriodEmissions></ReportingPeriod></UnitEmissionsProcess></FacilitySite>"
    )
    rows = [("a.xml", 1, "<EmissionsYear>2019</EmissionsYear>"), ("a.xml", 2, site), ("a.xml", 3, None), (None, 1, site), ("a.xml", None, site)]
    records = XS.scan_point_submission(spark.createDataFrame(rows, "path string, line_no int, line string"))
    assert [tuple(r) for r in records.select("year", "eis_facility_id", "tons").collect()] == [(2019, 7, 2.0)]
    records.explain()
    assert "posexplode" not in capsys.readouterr().out
