import pytest

from tests.oracle import compare, duck
from tracktally.plans import audit_queries as AQ
from tracktally.plans import audit_sql as S
from tracktally.plans import factor_queries as FQ2
from tracktally.plans import factor_sql as FS
from tracktally.plans import jobs as JOBS
from tracktally.plans import inventory_queries as IQ
from tracktally.plans import report_queries as RQ
from tracktally.plans import submission_queries as SQ

CASES = [
    (AQ.audit_unique, S.AUDIT_UNIQUE_SQL),
    (IQ.yard_weights, S.YARD_WEIGHTS_SQL),
    (IQ.county_dimension, S.COUNTY_DIMENSION_SQL),
    (SQ.facility_sites, S.FACILITY_SITES_SQL),
    (SQ.yard_identifiers, S.YARD_IDENTIFIERS_SQL),
    (RQ.carrier_shares, S.CARRIER_SHARES_SQL),
    (AQ.audit_domains, S.AUDIT_DOMAINS_SQL),
    (AQ.carrier_county_matrix, S.CARRIER_COUNTY_MATRIX_SQL),
    (AQ.audit_coverage, S.AUDIT_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)


MORE = [
    (AQ.audit_shares, S.AUDIT_SHARES_SQL),
    (AQ.reconcile_yards, S.RECONCILE_YARDS_SQL),
    (FQ2.snake_case_headers, S.SNAKE_CASE_HEADERS_SQL),
    (FQ2.method_codes, FS.METHOD_CODES_SQL),
    (JOBS.build_emission_factors, FS.BUILD_EMISSION_FACTORS_SQL),
    (AQ.audit_completeness, S.AUDIT_COMPLETENESS_SQL),
    (AQ.audit_conservation, S.AUDIT_CONSERVATION_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_match_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)
