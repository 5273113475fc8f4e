"""Reference SQL (DuckDB) of reports, staging tables, layers and rate recovery.

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns with its default
parameters (year 2019 and the scenario the query names).
"""

from __future__ import annotations

from tracktally import config as C
from tracktally.plans.inventory_sql import EMISSIONS_CTE
from tracktally.plans.publish import sig_sql as r
from tracktally.plans.submission_sql import PRIOR_CTE, SCAN_POINT_SUBMISSION_SQL


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _fips(x: str) -> str:
    return f"lpad(CAST({x} AS VARCHAR), 5, '0')"


_SEVEN_O3D = _quoted(C.NONPOINT_O3D_POLLUTANTS)
_THREE_O3D = _quoted(C.POINT_O3D_POLLUTANTS)

_NONPOINT_BODY = f"""
staged AS (
  SELECT year, stcntyfips, scc, 'A' AS period, pollutant, controlled_em_quant_ton AS total_emissions
  FROM controlled WHERE year = 2019 AND scc <> '2285002010'
  UNION ALL
  SELECT year, stcntyfips, scc, 'O3D', pollutant, controlled_em_quant_ton / 365.0
  FROM controlled WHERE year = 2019 AND scc <> '2285002010' AND pollutant IN ({_SEVEN_O3D})
)"""

NONPOINT_STAGING_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _NONPOINT_BODY
    + f"""
SELECT 'controlled' AS scenario, year, {_fips('stcntyfips')} AS state_and_county_fips, scc, period, pollutant,
       {r('total_emissions')} AS total_emissions, 'TON' AS unit, '8' AS method
FROM staged"""
)

REPLACE_TABLE_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _NONPOINT_BODY
    + f"""
SELECT year, {_fips('stcntyfips')} AS state_and_county_fips, scc, period, pollutant,
       {r('total_emissions')} AS total_emissions, 'TON' AS unit, '8' AS method
FROM staged"""
)

POINT_STAGING_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
yard_ids AS (
  SELECT y.eis_facility_id, f.eis_unit_id, f.eis_process_id
  FROM (SELECT DISTINCT eis_facility_id FROM weights) y
  LEFT JOIN (
    SELECT DISTINCT ON (eis_facility_id) eis_facility_id, eis_unit_id, eis_process_id FROM facility_register
    ORDER BY eis_facility_id, eis_unit_id NULLS FIRST, eis_process_id NULLS FIRST
  ) f ON f.eis_facility_id = y.eis_facility_id
),
yard_rows AS (
  SELECT c.year, c.stcntyfips, c.eis_facility_id, i.eis_unit_id, i.eis_process_id, c.pollutant,
         c.controlled_em_quant_ton AS tons
  FROM controlled c LEFT JOIN yard_ids i ON i.eis_facility_id = c.eis_facility_id
  WHERE c.year = 2019 AND c.scc = '2285002010'
),
staged AS (
  SELECT *, 'A' AS period, tons AS total_emissions FROM yard_rows
  UNION ALL
  SELECT *, 'O3D', tons / 365.0 FROM yard_rows WHERE pollutant IN ({_THREE_O3D})
)
SELECT 'controlled' AS scenario, year, {_fips('stcntyfips')} AS state_and_county_fips, eis_facility_id, eis_unit_id,
       eis_process_id, period, 'R' AS operating_type, pollutant, {r('total_emissions')} AS total_emissions,
       'TON' AS unit, '8' AS method
FROM staged"""
)

_METHOD = (
    f"CASE WHEN pollutant IN ({_quoted(C.METHOD_13_POLLUTANTS)}) THEN '13' "
    f"WHEN pollutant IN ({_quoted(C.METHOD_8_POLLUTANTS)}) THEN '8' "
    f"WHEN pollutant IN ({_quoted(C.METHOD_5_POLLUTANTS)}) THEN '5' END"
)

SUBMISSION_GRID_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + PRIOR_CTE
    + f""",
periods AS (
  SELECT 'A' AS period, pollutant FROM (SELECT DISTINCT pollutant FROM factors)
  UNION ALL
  SELECT DISTINCT 'O3D', pollutant FROM prior WHERE period = 'O3D' AND pollutant IN ({_THREE_O3D})
),
sccs(scc) AS (VALUES ('2285002006'), ('2285002007'), ('2285002008'), ('2285002009'), ('2285002010')),
rollup AS (
  SELECT stcntyfips, scc, pollutant, sum(t) AS tons FROM (
    SELECT stcntyfips, scc, pollutant, coalesce(sum(controlled_em_quant_ton), 0) AS t FROM controlled
    WHERE year = 2019
    GROUP BY year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
             scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, pol_type, pollutant,
             pol_desc
  ) GROUP BY stcntyfips, scc, pollutant
),
grid AS (
  SELECT c.FIPS_ST_CNTY_CD AS stcntyfips, s.scc, p.period, p.pollutant FROM counties c, sccs s, periods p
)
SELECT 'controlled' AS scenario, 2019 AS year, g.stcntyfips, g.scc, g.period, g.pollutant,
       {r("CASE WHEN g.period = 'A' THEN coalesce(x.tons, 0) ELSE coalesce(x.tons, 0) / 365.0 END")} AS total_emissions,
       x.tons IS NULL AS missing, {_METHOD.replace('pollutant', 'g.pollutant')} AS method
FROM grid g LEFT JOIN rollup x ON x.stcntyfips = g.stcntyfips AND x.scc = g.scc AND x.pollutant = g.pollutant"""
)

GRANT_SUMMARY_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT i.year, p.region, i.stcntyfips, i.county_name, i.yardname_v1, i.eis_facility_id, p.n_yards,
       {r('p.region_tons')} AS region_tons, {r('p.region_tons / p.n_yards')} AS yard_tons,
       {r('i.uncontrolled_em_quant_ton')} AS uncontrolled_em_quant_ton
FROM uncontrolled i JOIN yard_parts p ON p.eis_facility_id = i.eis_facility_id AND p.year = i.year
WHERE i.pollutant = 'NOX' AND p.region_tons <> 0"""
)

AUDIT_GRANT_CREDIT_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
credited AS (
  SELECT m.region, u.year, sum(u.uncontrolled_em_quant_ton - u.em_quant / 907185.0) AS credited,
         count(DISTINCT u.eis_facility_id) AS n_yards
  FROM uncontrolled u JOIN member_counties m ON m.stcntyfips = u.stcntyfips
  WHERE u.scc = '2285002010' AND u.pollutant = 'NOX' GROUP BY ALL
)
SELECT a.region, a.year, {r('a.nox_tons')} AS granted, {r('coalesce(c.credited, 0)')} AS credited,
       coalesce(c.n_yards, 0) AS n_yards, {r('coalesce(c.credited, 0)')} - {r('a.nox_tons')} AS diff,
       abs(coalesce(c.credited, 0) - a.nox_tons) <= 1e-6 * abs(a.nox_tons) AS ok
FROM amortized a LEFT JOIN credited c ON c.region = a.region AND c.year = a.year"""
)

_REPORT = [("VOC", "voc"), ("CO", "co"), ("NOX", "nox"), ("SO2", "so2"), ("NH3", "nh3"), ("PM10-PRI", "pm10_pri"),
           ("PM25-PRI", "pm25_pri"), ("Lead", "lead")]

_SCENARIO_ROLLUPS = """
scenario_rows AS (
  SELECT 'controlled' AS scenario, year, stcntyfips, county_name, dat_cat_code, sector_description,
         scc_description_level_1, scc_description_level_2, scc_description_level_3, scc, scc_description_level_4,
         pol_type, pollutant, pol_desc, controlled_em_quant_ton AS tons FROM controlled WHERE year = 2019
  UNION ALL
  SELECT 'uncontrolled', year, stcntyfips, county_name, dat_cat_code, sector_description,
         scc_description_level_1, scc_description_level_2, scc_description_level_3, scc, scc_description_level_4,
         pol_type, pollutant, pol_desc, uncontrolled_em_quant_ton FROM uncontrolled WHERE year = 2019
),
rollups AS (
  SELECT scenario, year, stcntyfips, county_name, scc, scc_description_level_4, pol_type,
         CASE WHEN pollutant = '7439921' THEN 'Lead' ELSE pollutant END AS pollutant,
         coalesce(sum(tons), 0) AS tons
  FROM scenario_rows
  GROUP BY scenario, year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
           scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, pol_type, pollutant, pol_desc
)"""

_WIDE = ",\n".join(f"  sum(tons) FILTER (WHERE pollutant = '{p}') AS {c}" for p, c in _REPORT)

COUNTY_PIVOT_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _SCENARIO_ROLLUPS
    + f""",
wide AS (
  SELECT scenario, year, stcntyfips, county_name, scc, scc_description_level_4,
{_WIDE}
  FROM rollups WHERE pol_type IN ('CAP', 'GHG')
  GROUP BY scenario, year, stcntyfips, county_name, scc, scc_description_level_4
),
kept AS (
  SELECT * FROM wide
  WHERE NOT ({' AND '.join(f'{c} IS NOT DISTINCT FROM 0.0' for _, c in _REPORT)})
),
periods(period, scale) AS (VALUES ('annual', CAST(1.0 AS DOUBLE)), ('daily', CAST(1.0 AS DOUBLE) / CAST(365.0 AS DOUBLE)))
SELECT k.scenario, p.period, k.year, k.stcntyfips, k.county_name, k.scc, k.scc_description_level_4,
       {', '.join(f"{r(f'k.{c} * p.scale')} AS {c}" for _, c in _REPORT)}
FROM kept k, periods p"""
)

_ORDER = ", ".join(f"'{c}'" for c in C.CATEGORY_ORDER)

STATEWIDE_PIVOT_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _SCENARIO_ROLLUPS
    + f""",
wide AS (
  SELECT scenario, year, scc_description_level_4,
{_WIDE}
  FROM rollups WHERE pol_type IN ('CAP', 'GHG')
  GROUP BY scenario, year, scc_description_level_4
)
SELECT scenario, year, CAST(coalesce(list_position([{_ORDER}], scc_description_level_4), 0) AS INTEGER)
         AS category_order,
       scc_description_level_4, {', '.join(f"{r(c)} AS {c}" for _, c in _REPORT)}
FROM wide"""
)

DENSE_TREND_REPORT_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
report_cells AS (
  SELECT stcntyfips, scc, pollutant, sum(t) AS tons FROM (
    SELECT stcntyfips, scc, pollutant, coalesce(sum(uncontrolled_em_quant_ton), 0) AS t FROM uncontrolled
    WHERE year = 2019
    GROUP BY year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
             scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, pol_type, pollutant,
             pol_desc
  ) GROUP BY stcntyfips, scc, pollutant
),
grid AS (
  SELECT c.FIPS_ST_CNTY_CD AS stcntyfips, c.CNTY_NM AS county_name, p.scc, p.pollutant
  FROM counties c, (SELECT DISTINCT scc, pollutant FROM factors) p
),
valued AS (
  SELECT g.*, round_even(coalesce(x.tons, 0) * 100, 0) / 100 AS annual_tons
  FROM grid g LEFT JOIN report_cells x ON x.stcntyfips = g.stcntyfips AND x.scc = g.scc AND x.pollutant = g.pollutant
)
SELECT 'uncontrolled' AS scenario, 2019 AS year, {_fips('stcntyfips')} AS fips, county_name, scc, pollutant,
       {r('annual_tons')} AS annual_tons, {r('round_even(annual_tons / 365.0 * 10000, 0) / 10000')} AS o3d_tons
FROM valued"""
)

_LAYER_POLLUTANTS = _quoted(C.LAYER_POLLUTANTS)

CLASS1_LINK_EMISSIONS_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
county_tons AS (
  SELECT stcntyfips, county_name, year, scc, scc_description_level_4, pol_type, pollutant, pol_desc,
         avg(em_fac) AS em_fac, sum(controlled_em_quant_ton) AS county_tons
  FROM controlled
  WHERE year IN (2019, 2020) AND pollutant IN ({_LAYER_POLLUTANTS})
    AND scc_description_level_4 = 'Line Haul Locomotives: Class I Operations'
  GROUP BY stcntyfips, county_name, year, scc, scc_description_level_4, pol_type, pollutant, pol_desc
)
SELECT l.fraarcid, l.carrier, l.stcntyfips, t.year, t.scc, t.pollutant, t.pol_type, {r('l.milemx')} AS milemx,
       {r('t.em_fac')} AS em_fac, {r('t.county_tons * l.milemx')} AS tons
FROM link_fuel l JOIN county_tons t ON t.stcntyfips = l.stcntyfips
WHERE l.rr_group = 'Class I' AND l.friylab = 'Fcat'"""
)

IMPLIED_RATES_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
cell AS (
  SELECT year, stcntyfips, scc, pollutant, sum(em_quant) AS grams, sum(gallons) AS gallons, avg(em_fac) AS em_fac
  FROM inventory GROUP BY year, stcntyfips, scc, pollutant
),
base AS (SELECT stcntyfips, scc, pollutant, grams AS base_grams FROM cell WHERE year = 2019),
state AS (SELECT year, scc, pollutant, sum(grams) AS state_grams FROM cell GROUP BY year, scc, pollutant),
rates AS (
  SELECT c.*, c.grams / nullif(c.gallons, 0) AS implied_fac, c.grams / nullif(b.base_grams, 0) AS growth,
         c.grams / nullif(s.state_grams, 0) AS county_share
  FROM cell c
  LEFT JOIN base b ON b.stcntyfips = c.stcntyfips AND b.scc = c.scc AND b.pollutant = c.pollutant
  LEFT JOIN state s ON s.year = c.year AND s.scc = c.scc AND s.pollutant = c.pollutant
)
SELECT year, stcntyfips, scc, pollutant, {r('em_fac')} AS em_fac, {r('grams')} AS grams, {r('gallons')} AS gallons,
       {r('implied_fac')} AS implied_fac, {r('growth')} AS growth, {r('county_share')} AS county_share,
       CASE WHEN implied_fac IS NULL THEN NULL
            ELSE coalesce(abs(implied_fac - em_fac) <= 1e-12 + 1e-9 * abs(em_fac), false) END AS factor_ok
FROM rates"""
)


_KEYS = """year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
       scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, eis_facility_id, yardname_v1,
       pol_type, pollutant, pol_desc"""

BUILD_CONTROL_SCENARIOS_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT 'controlled' AS scenario, {_KEYS}, {r('em_fac')} AS em_fac, {r('controlled_em_quant_ton')} AS tons
FROM controlled
UNION ALL
SELECT 'uncontrolled', {_KEYS}, {r('em_fac')}, {r('uncontrolled_em_quant_ton')} FROM uncontrolled"""
)

_DETAIL_CTE = """
detail_activity AS (
  SELECT year, stcntyfips, county_name, carrier, friylab, rr_netgrp, rr_group, scc,
         CAST(NULL AS BIGINT) AS eis_facility_id, CAST(NULL AS VARCHAR) AS yardname_v1, gallons, miles
  FROM scc_rows WHERE scc <> '2285002010'
  UNION ALL
  SELECT y.year, y.stcntyfips, n.county_name, NULL, 'IYcat', 'Yard', NULL, '2285002010', y.eis_facility_id,
         y.yard_name, y.gallons, CAST(NULL AS DOUBLE)
  FROM yard_fuel y LEFT JOIN county_names n ON n.stcntyfips = y.stcntyfips
),
detail AS (
  SELECT a.*, f.pollutant, f.pol_type, f.em_fac, f.em_fac * a.gallons AS em_quant
  FROM detail_activity a JOIN factors f ON f.scc = a.scc AND f.anals_yr = a.year
)"""

EMISSIONS_DETAIL_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _DETAIL_CTE
    + f"""
SELECT year, stcntyfips, county_name, carrier, friylab, rr_netgrp, rr_group, scc, eis_facility_id, yardname_v1,
       pollutant, pol_type, {r('em_fac')} AS em_fac, {r('gallons')} AS gallons, {r('miles')} AS miles,
       {r('em_quant')} AS em_quant
FROM detail"""
)

COUNTY_CARRIER_REPORT_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _DETAIL_CTE
    + f""",
picked AS (
  SELECT d.*, coalesce(p.txled_fac, 1.0) AS txled_fac FROM detail d
  LEFT JOIN programme_factors p ON p.stcntyfips = d.stcntyfips AND p.pollutant = d.pollutant
  WHERE d.stcntyfips = {C.HOT_COUNTY} AND d.pollutant IN ({_quoted(C.CARRIER_REPORT_POLLUTANTS)})
)
SELECT year, stcntyfips, county_name, carrier, rr_group, rr_netgrp, scc, eis_facility_id, yardname_v1,
       {r('e.site_latitude')} AS site_latitude, {r('e.site_longitude')} AS site_longitude, pollutant,
       pol_type, {r('em_fac')} AS em_fac, {r('gallons')} AS gallons, {r('miles')} AS miles, {r('em_quant')} AS em_quant,
       {r('txled_fac')} AS txled_fac, {r('em_quant * txled_fac')} AS controlled_em_quant,
       {r('em_quant * txled_fac / CAST(907185.0 AS DOUBLE)')} AS controlled_em_quant_ton
FROM picked LEFT JOIN ertac_yards e USING (eis_facility_id)"""
)

YARD_LAYER_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT year, stcntyfips, county_name, scc, eis_facility_id, yardname_v1, pollutant, {r('em_fac')} AS em_fac,
       {r('site_latitude')} AS site_latitude, {r('site_longitude')} AS site_longitude,
       {r('controlled_em_quant_ton')} AS tons,
       CASE WHEN site_longitude IS NOT NULL AND site_latitude IS NOT NULL
            THEN 'POINT (' || CAST(site_longitude AS VARCHAR) || ' ' || CAST(site_latitude AS VARCHAR) || ')' END
         AS geometry_wkt
FROM controlled
WHERE year IN (2019, 2020) AND pollutant IN ({_LAYER_POLLUTANTS}) AND scc = '2285002010'"""
)

OTHER_LINK_EMISSIONS_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
groups(rr_group, scc_description_level_4) AS (
  VALUES ('Class III', 'Line Haul Locomotives: Class II / III Operations'),
         ('Passenger', 'Line Haul Locomotives: Passenger Trains (Amtrak)'),
         ('Commuter', 'Line Haul Locomotives: Commuter Lines')
),
other_links AS (
  SELECT * FROM link_fuel WHERE friylab = 'Fcat' AND rr_group IN ('Class III', 'Passenger', 'Commuter')
),
carrier_gallons AS (SELECT rr_group, carrier, sum(link_fuel_consmp) AS gallons FROM other_links GROUP BY 1, 2),
shares AS (
  SELECT rr_group, carrier, gallons / nullif(sum(gallons) OVER (PARTITION BY rr_group), 0) AS share
  FROM carrier_gallons
),
state AS (
  SELECT g.rr_group, c.year, c.scc, c.scc_description_level_4, c.pol_type, c.pollutant, c.pol_desc,
         sum(c.controlled_em_quant_ton) AS state_tons
  FROM controlled c JOIN groups g ON g.scc_description_level_4 = c.scc_description_level_4
  WHERE c.year IN (2019, 2020) AND c.pollutant IN ({_LAYER_POLLUTANTS})
  GROUP BY g.rr_group, c.year, c.scc, c.scc_description_level_4, c.pol_type, c.pollutant, c.pol_desc
)
SELECT l.fraarcid, l.rr_group, l.stcntyfips, t.year, t.scc, t.pollutant, t.pol_type,
       {r('sum(t.state_tons * s.share * l.milemx)')} AS tons
FROM other_links l JOIN shares s ON s.rr_group = l.rr_group AND s.carrier = l.carrier
JOIN state t ON t.rr_group = l.rr_group
GROUP BY l.fraarcid, l.rr_group, l.stcntyfips, t.year, t.scc, t.scc_description_level_4, t.pol_type, t.pollutant,
         t.pol_desc"""
)

COMPARE_INVENTORIES_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + PRIOR_CTE
    + f""",
rolled AS (
  SELECT year, stcntyfips, scc, pollutant, coalesce(sum(uncontrolled_em_quant_ton), 0) AS tons
  FROM uncontrolled WHERE year IN (SELECT year FROM prior)
  GROUP BY year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
           scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, pol_type, pollutant, pol_desc
),
current_rows AS (
  SELECT year, stcntyfips, scc, 'A' AS period, pollutant, tons FROM rolled
  UNION ALL
  SELECT year, stcntyfips, scc, 'O3D', pollutant, tons / 365.0 FROM rolled
  WHERE pollutant IN (SELECT pollutant FROM prior WHERE period = 'O3D')
),
cur AS (SELECT year, stcntyfips, scc, period, pollutant, sum(tons) AS current FROM current_rows GROUP BY 1, 2, 3, 4, 5),
pri AS (SELECT year, stcntyfips, scc, period, pollutant, sum(tons) AS prior FROM prior GROUP BY 1, 2, 3, 4, 5)
SELECT coalesce(c.year, p.year) AS year, coalesce(c.stcntyfips, p.stcntyfips) AS stcntyfips,
       coalesce(c.scc, p.scc) AS scc, coalesce(c.period, p.period) AS period,
       coalesce(c.pollutant, p.pollutant) AS pollutant, {r('c.current')} AS current, {r('p.prior')} AS prior,
       {r('c.current - p.prior')} AS diff, {r('(c.current - p.prior) * 100 / nullif(p.prior, 0)')} AS pct_diff,
       coalesce(abs(c.current - p.prior) <= 0.01 * abs(p.prior), false) AS within_tolerance
FROM cur c FULL JOIN pri p ON p.year = c.year AND p.stcntyfips = c.stcntyfips AND p.scc = c.scc
     AND p.period = c.period AND p.pollutant = c.pollutant"""
)

_POINT_BOTH_CTE = f"""
yard_ids AS (
  SELECT y.eis_facility_id, f.eis_unit_id, f.eis_process_id
  FROM (SELECT DISTINCT eis_facility_id FROM weights) y
  LEFT JOIN (
    SELECT DISTINCT ON (eis_facility_id) eis_facility_id, eis_unit_id, eis_process_id FROM facility_register
    ORDER BY eis_facility_id, eis_unit_id NULLS FIRST, eis_process_id NULLS FIRST
  ) f ON f.eis_facility_id = y.eis_facility_id
),
yard_rows AS (
  SELECT 'controlled' AS scenario, year, stcntyfips, eis_facility_id, pollutant, controlled_em_quant_ton AS tons
  FROM controlled WHERE year = 2019 AND scc = '2285002010'
  UNION ALL
  SELECT 'uncontrolled', year, stcntyfips, eis_facility_id, pollutant, uncontrolled_em_quant_ton
  FROM uncontrolled WHERE year = 2019 AND scc = '2285002010'
),
point_rows AS (
  SELECT r.*, i.eis_unit_id, i.eis_process_id FROM yard_rows r LEFT JOIN yard_ids i ON i.eis_facility_id = r.eis_facility_id
),
point_staged AS (
  SELECT *, 'A' AS period, tons AS total_emissions FROM point_rows
  UNION ALL
  SELECT *, 'O3D', tons / 365.0 FROM point_rows WHERE pollutant IN ({_THREE_O3D})
)"""

STAGE_YARD_SUBMISSION_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _POINT_BOTH_CTE
    + f"""
SELECT scenario, year, {_fips('stcntyfips')} AS state_and_county_fips, eis_facility_id, eis_unit_id, eis_process_id,
       period, 'R' AS operating_type, pollutant, {r('total_emissions')} AS total_emissions, 'TON' AS unit,
       '8' AS method
FROM point_staged"""
)

PRODUCE_YARD_SUBMISSION_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + _POINT_BOTH_CTE.replace("year = 2019", "year = 2020")
    + f"""
SELECT scenario, eis_facility_id, period, pollutant, stcntyfips, e.yard_name, {r('total_emissions')} AS tons
FROM point_staged JOIN ertac_yards e USING (eis_facility_id)"""
)

COMPARE_YARD_SUBMISSION_SQL = (
    SCAN_POINT_SUBMISSION_SQL.replace("SELECT CAST(year AS INTEGER)", ", submitted AS (SELECT CAST(year AS INTEGER)", 1)
    + "),"
    + EMISSIONS_CTE
    + f""",
before AS (
  SELECT year, eis_facility_id, pollutant, sum(tons) AS tons FROM submitted WHERE period = 'A' GROUP BY ALL
),
now AS (
  SELECT year, eis_facility_id, pollutant, sum(controlled_em_quant_ton) AS tons FROM controlled
  WHERE scc = '2285002010' AND year IN (SELECT year FROM before) GROUP BY ALL
)
SELECT year, eis_facility_id, pollutant, {r('b.tons')} AS tons_submitted, {r('n.tons')} AS tons_now,
       {r('n.tons - b.tons')} AS diff, {r('100 * (n.tons - b.tons) / nullif(b.tons, 0)')} AS pct_diff
FROM before b FULL JOIN now n USING (year, eis_facility_id, pollutant)"""
)

PRODUCE_NONPOINT_SUBMISSION_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + ","
    + PRIOR_CTE
    + f""",
periods AS (
  SELECT 'A' AS period, pollutant FROM (SELECT DISTINCT pollutant FROM factors)
  UNION ALL
  SELECT DISTINCT 'O3D', pollutant FROM prior WHERE period = 'O3D' AND pollutant IN ({_THREE_O3D})
),
sccs(scc) AS (VALUES ('2285002006'), ('2285002007'), ('2285002008'), ('2285002009'), ('2285002010')),
both_rows AS (
  SELECT 'controlled' AS scenario, stcntyfips, scc, pollutant, controlled_em_quant_ton AS tons FROM controlled
  WHERE year = 2019
  UNION ALL
  SELECT 'uncontrolled', stcntyfips, scc, pollutant, uncontrolled_em_quant_ton FROM uncontrolled WHERE year = 2019
),
rollup AS (SELECT scenario, stcntyfips, scc, pollutant, sum(tons) AS tons FROM both_rows GROUP BY 1, 2, 3, 4),
grid AS (
  SELECT x.scenario, c.FIPS_ST_CNTY_CD AS stcntyfips, s.scc, p.period, p.pollutant
  FROM (VALUES ('controlled'), ('uncontrolled')) x(scenario), counties c, sccs s, periods p
)
SELECT g.scenario, 2019 AS year, g.stcntyfips, g.scc, g.period, g.pollutant,
       {r("CASE WHEN g.period = 'A' THEN coalesce(x.tons, 0) ELSE coalesce(x.tons, 0) / 365.0 END")} AS tons,
       'TON' AS unit, {_METHOD.replace('pollutant', 'g.pollutant')} AS method
FROM grid g LEFT JOIN rollup x ON x.scenario = g.scenario AND x.stcntyfips = g.stcntyfips AND x.scc = g.scc
     AND x.pollutant = g.pollutant"""
)

LINK_LAYER_CTE = (
    EMISSIONS_CTE
    + f""",
layer_groups(rr_group, scc_description_level_4) AS (
  VALUES ('Class III', 'Line Haul Locomotives: Class II / III Operations'),
         ('Passenger', 'Line Haul Locomotives: Passenger Trains (Amtrak)'),
         ('Commuter', 'Line Haul Locomotives: Commuter Lines')
),
layer_county AS (
  SELECT stcntyfips, year, scc, scc_description_level_4, pollutant, avg(em_fac) AS em_fac,
         sum(controlled_em_quant_ton) AS county_tons
  FROM controlled
  WHERE year IN (2019, 2020) AND pollutant IN ({_LAYER_POLLUTANTS})
    AND scc_description_level_4 = 'Line Haul Locomotives: Class I Operations'
  GROUP BY stcntyfips, county_name, year, scc, scc_description_level_4, pol_type, pollutant, pol_desc
),
layer_c1 AS (
  SELECT l.fraarcid, l.stcntyfips, 'Class I' AS rr_group, l.carrier, l.milemx, t.year, t.scc,
         t.scc_description_level_4, t.pollutant, t.em_fac, t.county_tons * l.milemx AS tons
  FROM link_fuel l JOIN layer_county t ON t.stcntyfips = l.stcntyfips
  WHERE l.rr_group = 'Class I' AND l.friylab = 'Fcat'
),
layer_other_links AS (
  SELECT * FROM link_fuel WHERE friylab = 'Fcat' AND rr_group IN ('Class III', 'Passenger', 'Commuter')
),
layer_shares AS (
  SELECT rr_group, carrier, gallons / nullif(sum(gallons) OVER (PARTITION BY rr_group), 0) AS share
  FROM (SELECT rr_group, carrier, sum(link_fuel_consmp) AS gallons FROM layer_other_links GROUP BY 1, 2)
),
layer_state AS (
  SELECT g.rr_group, c.year, c.scc, c.scc_description_level_4, c.pollutant, sum(c.controlled_em_quant_ton) AS state_tons
  FROM controlled c JOIN layer_groups g ON g.scc_description_level_4 = c.scc_description_level_4
  WHERE c.year IN (2019, 2020) AND c.pollutant IN ({_LAYER_POLLUTANTS})
  GROUP BY g.rr_group, c.year, c.scc, c.scc_description_level_4, c.pol_type, c.pollutant, c.pol_desc
),
layer_other AS (
  SELECT l.fraarcid, l.stcntyfips, l.rr_group, CAST(NULL AS VARCHAR) AS carrier, CAST(NULL AS DOUBLE) AS milemx,
         t.year, t.scc, t.scc_description_level_4, t.pollutant, CAST(NULL AS DOUBLE) AS em_fac,
         sum(t.state_tons * s.share * l.milemx) AS tons
  FROM layer_other_links l JOIN layer_shares s ON s.rr_group = l.rr_group AND s.carrier = l.carrier
  JOIN layer_state t ON t.rr_group = l.rr_group
  GROUP BY l.fraarcid, l.stcntyfips, l.rr_group, t.year, t.scc, t.scc_description_level_4, t.pollutant
),
layer AS (
  SELECT x.*, v.NET AS net, v.MILES AS miles, v.GEOMETRY AS geometry, n.county_name,
         x.tons / nullif(v.MILES, 0) AS tons_per_mile,
         sum(x.tons) OVER (PARTITION BY x.scc_description_level_4, x.pollutant, x.year) AS statewide_tons
  FROM (SELECT * FROM layer_c1 UNION ALL SELECT * FROM layer_other) x
  JOIN valid_links v ON v.FRAARCID = x.fraarcid
  LEFT JOIN county_names n ON n.stcntyfips = x.stcntyfips
)"""
)

LINK_LAYER_SQL = (
    "WITH"
    + LINK_LAYER_CTE
    + f"""
SELECT fraarcid, stcntyfips, county_name, rr_group, carrier, net, {r('miles')} AS miles, {r('milemx')} AS milemx,
       year, scc, scc_description_level_4, pollutant, {r('em_fac')} AS em_fac, {r('tons')} AS tons,
       {r('tons_per_mile')} AS tons_per_mile, {r('statewide_tons')} AS statewide_tons, geometry
FROM layer"""
)

PUBLISH_MAP_LAYERS_SQL = (
    "WITH"
    + LINK_LAYER_CTE
    + f"""
SELECT 'link' AS layer, pollutant, year, count(*) AS n_rows, {r('sum(tons)')} AS tons FROM layer GROUP BY 1, 2, 3
UNION ALL
SELECT 'yard', pollutant, year, count(*), {r('sum(controlled_em_quant_ton)')} FROM controlled
WHERE year IN (2019, 2020) AND pollutant IN ({_LAYER_POLLUTANTS}) AND scc = '2285002010'
GROUP BY 1, 2, 3"""
)
