import pytest

from tests.oracle import compare, duck
from tracktally.plans import inventory_queries as IQ
from tracktally.plans import inventory_sql as S
from tracktally.plans import report_queries as RQ

CASES = [
    (IQ.project_fuel, S.PROJECT_FUEL_SQL),
    (IQ.county_fuel, S.COUNTY_FUEL_SQL),
    (IQ.assign_scc, S.ASSIGN_SCC_SQL),
    (IQ.redistribute_yard_fuel, S.REDISTRIBUTE_YARD_FUEL_SQL),
    (IQ.county_yard_fuel_trend, S.COUNTY_YARD_FUEL_TREND_SQL),
    (IQ.statewide_fuel, S.STATEWIDE_FUEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)


EMISSIONS = [
    (IQ.emissions_inventory, S.EMISSIONS_INVENTORY_SQL),
    (IQ.controlled_emissions, S.CONTROLLED_EMISSIONS_SQL),
    (IQ.uncontrolled_emissions, S.UNCONTROLLED_EMISSIONS_SQL),
    (IQ.nox_scenario_comparison, S.NOX_SCENARIO_COMPARISON_SQL),
    (IQ.county_emission_trend, S.COUNTY_EMISSION_TREND_SQL),
    (RQ.county_scc_rollup, S.COUNTY_SCC_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", EMISSIONS, ids=[q.__name__ for q, _ in EMISSIONS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_emissions_match_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)
