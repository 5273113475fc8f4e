import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duck
from tracktally.plans import audit_queries as AQ
from tracktally.plans import jobs as JOBS
from tracktally.plans import report_queries as RQ
from tracktally.plans import report_sql as S
from tracktally.plans import submission_queries as SQ

CASES = [
    (SQ.nonpoint_staging, S.NONPOINT_STAGING_SQL),
    (JOBS.replace_table, S.REPLACE_TABLE_SQL),
    (SQ.point_staging, S.POINT_STAGING_SQL),
    (SQ.submission_grid, S.SUBMISSION_GRID_SQL),
    (RQ.county_pivot, S.COUNTY_PIVOT_SQL),
    (RQ.statewide_pivot, S.STATEWIDE_PIVOT_SQL),
    (RQ.dense_trend_report, S.DENSE_TREND_REPORT_SQL),
    (RQ.class1_link_emissions, S.CLASS1_LINK_EMISSIONS_SQL),
    (AQ.implied_rates, S.IMPLIED_RATES_SQL),
    (AQ.audit_grant_credit, S.AUDIT_GRANT_CREDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)


def test_grant_summary_matches_reference_sql(spark, data_root):
    from tracktally.plans import inventory_queries as IQ

    d = f"{data_root}/sf0.001"
    compare(IQ.grant_summary(spark, d), duck(d), S.GRANT_SUMMARY_SQL)


MORE = [
    (JOBS.build_control_scenarios, S.BUILD_CONTROL_SCENARIOS_SQL),
    (RQ.county_carrier_report, S.COUNTY_CARRIER_REPORT_SQL),
    (RQ.yard_layer, S.YARD_LAYER_SQL),
    (RQ.other_link_emissions, S.OTHER_LINK_EMISSIONS_SQL),
    (AQ.compare_inventories, S.COMPARE_INVENTORIES_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
def test_more_match_reference_sql(spark, data_root, query, sql):
    d = f"{data_root}/sf0.001"
    compare(query(spark, d), duck(d), sql)


def test_emissions_detail_matches_reference_sql(spark, data_root):
    from tracktally.plans import inventory_queries as IQ

    d = f"{data_root}/odd"
    compare(IQ.emissions_detail(spark, d), duck(d), S.EMISSIONS_DETAIL_SQL)


JOBS_CASES = [
    (RQ.publish_county_reports, S.COUNTY_PIVOT_SQL),
    (SQ.stage_yard_submission, S.STAGE_YARD_SUBMISSION_SQL),
    (SQ.produce_yard_submission, S.PRODUCE_YARD_SUBMISSION_SQL),
    (SQ.compare_yard_submission, S.COMPARE_YARD_SUBMISSION_SQL),
]


@pytest.mark.parametrize("query,sql", JOBS_CASES, ids=[q.__name__ for q, _ in JOBS_CASES])
def test_written_tables_match_reference_sql(spark, data_root, query, sql):
    d = f"{data_root}/sf0.001"
    compare(query(spark, d), duck(d), sql)


LAYERS = [
    (SQ.produce_nonpoint_submission, S.PRODUCE_NONPOINT_SUBMISSION_SQL),
    (RQ.publish_map_layers, S.PUBLISH_MAP_LAYERS_SQL),
]


@pytest.mark.parametrize("query,sql", LAYERS, ids=[q.__name__ for q, _ in LAYERS])
def test_layers_and_documents_match_reference_sql(spark, data_root, query, sql):
    d = f"{data_root}/sf0.001"
    compare(query(spark, d), duck(d), sql)


def test_link_layer_matches_reference_sql(spark, data_root):
    d = f"{data_root}/sf0.001"
    layer = RQ.link_layer(spark, d).select("*", F.explode("tons").alias("pollutant", "amount"))
    value = lambda name: F.col(name)[F.col("pollutant")].alias(name)
    keys = ["fraarcid", "stcntyfips", "county_name", "rr_group", "carrier", "net", "miles", "milemx", "year", "scc", "scc_description_level_4"]
    rows = layer.select(
        *keys, "pollutant", value("em_fac"), F.col("amount").alias("tons"), value("tons_per_mile"), value("statewide_tons"), "geometry"
    )
    compare(rows, duck(d), S.LINK_LAYER_SQL)
