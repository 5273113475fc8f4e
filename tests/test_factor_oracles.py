import pytest

from tests.oracle import compare, duck
from tracktally.plans import factor_queries as FQ
from tracktally.plans import factor_sql as S
from tracktally.plans import inventory_queries as IQ
from tracktally.plans import submission_queries as SQ

CASES = [
    (FQ.expected_pollutants, S.EXPECTED_POLLUTANTS_SQL),
    (FQ.factor_template, S.FACTOR_TEMPLATE_SQL),
    (FQ.speciation_profiles, S.SPECIATION_PROFILES_SQL),
    (FQ.lead_profile, S.LEAD_PROFILE_SQL),
    (FQ.extend_rates, S.EXTEND_RATES_SQL),
    (FQ.closed_form_factors, S.CLOSED_FORM_FACTORS_SQL),
    (FQ.tabulated_factor, S.TABULATED_FACTOR_SQL),
    (FQ.derived_rate_factors, S.DERIVED_RATE_FACTORS_SQL),
    (FQ.speciate_haps, S.SPECIATE_HAPS_SQL),
    (FQ.programme_county_names, S.PROGRAMME_COUNTY_NAMES_SQL),
    (FQ.grant_region_counties, S.GRANT_REGION_COUNTIES_SQL),
    (IQ.amortize_grants, S.AMORTIZE_GRANTS_SQL),
    (IQ.grants_by_county, S.GRANTS_BY_COUNTY_SQL),
    (IQ.fuel_programme_factors, S.FUEL_PROGRAMME_FACTORS_SQL),
    (SQ.control_measures, S.CONTROL_MEASURES_SQL),
    (FQ.scan_projection, S.SCAN_PROJECTION_SQL),
    (IQ.projection_factors, S.PROJECTION_FACTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)
