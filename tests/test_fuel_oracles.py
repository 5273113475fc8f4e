import pytest

from tracktally.plans import fuel_queries as Q
from tracktally.plans import fuel_sql as S
from tests.oracle import compare, duck

CASES = [
    (Q.ingest_links, S.INGEST_LINKS_SQL),
    (Q.classify_links, S.CLASSIFY_LINKS_SQL),
    (Q.explode_operators, S.EXPLODE_OPERATORS_SQL),
    (Q.fill_yard_names, S.FILL_YARD_NAMES_SQL),
    (Q.apply_carrier_rules, S.APPLY_CARRIER_RULES_SQL),
    (Q.unpivot_fuel, S.UNPIVOT_FUEL_SQL),
    (Q.county_control_totals, S.COUNTY_CONTROL_TOTALS_SQL),
    (Q.mile_mix, S.MILE_MIX_SQL),
    (Q.allocate_class1, S.ALLOCATE_CLASS1_SQL),
    (Q.flow_weighted_fuel, S.FLOW_WEIGHTED_FUEL_SQL),
    (Q.allocate_by_carrier, S.ALLOCATE_BY_CARRIER_SQL),
    (Q.link_fuel, S.BUILD_LINK_FUEL_SQL),
    (Q.fuel_per_mile, S.FUEL_PER_MILE_SQL),
    (Q.class1_county_co2_2019, S.CLASS1_COUNTY_CO2_2019_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)
