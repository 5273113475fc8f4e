import pytest

from tests.oracle import compare, duck
from tracktally.plans import audit_queries as AQ
from tracktally.plans import submission_queries as SQ
from tracktally.plans import submission_sql as S

CASES = [
    (SQ.scan_prior_submission, S.SCAN_PRIOR_SUBMISSION_SQL),
    (SQ.scan_point_submission, S.SCAN_POINT_SUBMISSION_SQL),
    (AQ.fuel_from_submission, S.FUEL_FROM_SUBMISSION_SQL),
    (SQ.reconcile_pollutants, S.RECONCILE_POLLUTANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)


def test_every_delivered_yard_record_has_tons(spark, data_root):
    yards = SQ.scan_point_submission(spark, f"{data_root}/sf0.01")
    assert yards.count() == 348 and yards.where("tons IS NULL OR year <> 2017").count() == 0
