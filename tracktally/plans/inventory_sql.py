"""Reference SQL (DuckDB) of the activity queries: projection, county roll-up, yards.

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns.
"""

from __future__ import annotations

from tracktally.plans.factor_sql import AMORTIZED_CTE, FACTORS_CTE, PROGRAMME_FACTORS_CTE, PROJECTION_CTE, YEARS_CTE
from tracktally.plans.fuel_sql import LINK_FUEL_CTE
from tracktally.plans.publish import sig_sql as r

ACTIVITY_CTE = (
    LINK_FUEL_CTE
    + ","
    + PROJECTION_CTE
    + ","
    + YEARS_CTE
    + """,
county_names AS (SELECT FIPS_ST_CNTY_CD AS stcntyfips, CNTY_NM AS county_name FROM counties),
county_base AS (
  SELECT stcntyfips, carrier, friylab, rr_netgrp, rr_group,
         coalesce(sum(link_fuel_consmp), 0) AS base_gallons, coalesce(sum(miles), 0) AS miles
  FROM link_fuel GROUP BY stcntyfips, carrier, friylab, rr_netgrp, rr_group
),
county_fuel AS (
  SELECT y.year, b.stcntyfips, n.county_name, b.carrier, b.friylab, b.rr_netgrp, b.rr_group,
         b.base_gallons * coalesce(p.proj_fac, 0) AS gallons, b.miles
  FROM county_base b CROSS JOIN years y
  LEFT JOIN projection p ON p.rr_group = b.rr_group AND p.year = y.year
  LEFT JOIN county_names n ON n.stcntyfips = b.stcntyfips
),
crosswalk_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'scc_crosswalk.csv' AND line_no > 1
),
crosswalk AS (
  SELECT DISTINCT regexp_replace(string_split(line, ',')[1], '^\\s+|\\s+$', '', 'g') AS scc_description_level_4,
         regexp_replace(string_split(line, ',')[2], '^\\s+|\\s+$', '', 'g') AS rr_group,
         regexp_replace(string_split(line, ',')[3], '^\\s+|\\s+$', '', 'g') AS rr_netgrp
  FROM crosswalk_lines
),
codes(scc, scc_description_level_4) AS (
  VALUES ('2285002006', 'Line Haul Locomotives: Class I Operations'),
         ('2285002007', 'Line Haul Locomotives: Class II / III Operations'),
         ('2285002008', 'Line Haul Locomotives: Passenger Trains (Amtrak)'),
         ('2285002009', 'Line Haul Locomotives: Commuter Lines'),
         ('2285002010', 'Yard Locomotives')
),
scc_rows AS (
  SELECT f.*, c.scc_description_level_4, k.scc
  FROM county_fuel f JOIN crosswalk c ON c.rr_group = f.rr_group AND c.rr_netgrp = f.rr_netgrp
  LEFT JOIN codes k ON k.scc_description_level_4 = c.scc_description_level_4
),
weights AS (
  SELECT eis_facility_id, fips AS stcntyfips, yard_name, final_2016_fuel_use AS weight FROM ertac_yards
  WHERE state_id = 48 AND final_2016_fuel_use IS DISTINCT FROM 0
),
yard_pool AS (SELECT year, sum(gallons) AS pool FROM scc_rows WHERE scc = '2285002010' GROUP BY year),
eligible AS (
  SELECT p.year, w.* FROM (SELECT DISTINCT year, stcntyfips FROM scc_rows WHERE scc = '2285002010') p
  JOIN weights w ON w.stcntyfips = p.stcntyfips WHERE w.weight IS NOT NULL
),
yard_fuel AS (
  SELECT e.year, e.eis_facility_id, e.stcntyfips, e.yard_name, e.weight,
         p.pool * e.weight / sum(e.weight) OVER (PARTITION BY e.year) AS gallons
  FROM eligible e JOIN yard_pool p ON p.year = e.year
)"""
)

PROJECT_FUEL_SQL = (
    "WITH"
    + LINK_FUEL_CTE
    + ","
    + PROJECTION_CTE
    + ","
    + YEARS_CTE
    + f"""
SELECT l.fraarcid, l.carrier, y.year, l.stcntyfips, l.rr_group, l.rr_netgrp, l.friylab, {r('l.miles')} AS miles,
       {r('l.link_fuel_consmp * coalesce(p.proj_fac, 0)')} AS gallons
FROM link_fuel l CROSS JOIN years y
LEFT JOIN projection p ON p.rr_group = l.rr_group AND p.year = y.year"""
)

COUNTY_FUEL_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + f"""
SELECT year, stcntyfips, county_name, carrier, friylab, rr_netgrp, rr_group, {r('gallons')} AS gallons,
       {r('miles')} AS miles
FROM county_fuel"""
)

ASSIGN_SCC_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + f"""
SELECT year, stcntyfips, carrier, friylab, rr_netgrp, rr_group, scc, scc_description_level_4,
       {r('gallons')} AS gallons, {r('miles')} AS miles
FROM scc_rows"""
)

REDISTRIBUTE_YARD_FUEL_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + f"""
SELECT year, eis_facility_id, stcntyfips, yard_name, {r('weight')} AS weight, {r('gallons')} AS gallons
FROM yard_fuel"""
)

COUNTY_YARD_FUEL_TREND_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + f"""
SELECT stcntyfips, year, {r('sum(gallons)')} AS gallons, count(eis_facility_id) AS n_yards
FROM yard_fuel GROUP BY stcntyfips, year"""
)

STATEWIDE_FUEL_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + f"""
SELECT scc, {r('sum(gallons)')} AS gallons FROM (
  SELECT scc, gallons FROM scc_rows WHERE scc <> '2285002010' AND year = 2019
  UNION ALL
  SELECT '2285002010', gallons FROM yard_fuel WHERE year = 2019
) GROUP BY scc"""
)

# --- Inventory and control scenarios ---------------------------------------

_STRIP = "'^\\s+|\\s+$'"

EMISSIONS_CTE = (
    ACTIVITY_CTE
    + ","
    + FACTORS_CTE.replace(YEARS_CTE + ",", "", 1)
    + ","
    + PROGRAMME_FACTORS_CTE
    + ","
    + AMORTIZED_CTE
    + f""",
inventory_cells AS (
  SELECT year, stcntyfips, county_name, scc, scc_description_level_4, CAST(NULL AS BIGINT) AS eis_facility_id,
         CAST(NULL AS VARCHAR) AS yardname_v1, coalesce(sum(gallons), 0) AS gallons, coalesce(sum(miles), 0) AS miles,
         CAST(NULL AS DOUBLE) AS site_latitude, CAST(NULL AS DOUBLE) AS site_longitude
  FROM scc_rows WHERE scc <> '2285002010'
  GROUP BY year, stcntyfips, county_name, scc, scc_description_level_4
  UNION ALL
  SELECT y.year, y.stcntyfips, n.county_name, '2285002010', 'Yard Locomotives', y.eis_facility_id, y.yard_name,
         coalesce(y.gallons, 0), 0.0, e.site_latitude, e.site_longitude
  FROM yard_fuel y LEFT JOIN county_names n ON n.stcntyfips = y.stcntyfips
  JOIN ertac_yards e ON e.eis_facility_id = y.eis_facility_id
),
inventory AS (
  SELECT c.year, c.stcntyfips, c.county_name, f.dat_cat_code, f.sector_description, f.scc_description_level_1,
         f.scc_description_level_2, f.scc_description_level_3, c.scc, c.scc_description_level_4, c.eis_facility_id,
         c.yardname_v1, f.pol_type, f.pollutant, f.pol_desc, f.em_fac, coalesce(f.em_fac * c.gallons, 0) AS em_quant,
         c.gallons, c.miles, c.site_latitude, c.site_longitude
  FROM inventory_cells c JOIN factors f ON f.scc = c.scc AND f.anals_yr = c.year
),
controlled AS (
  SELECT i.*, coalesce(p.txled_fac, 1.0) AS txled_fac, coalesce(p.txled_fac, 1.0) * i.em_quant AS controlled_em_quant,
         coalesce(p.txled_fac, 1.0) * i.em_quant / CAST(907185.0 AS DOUBLE) AS controlled_em_quant_ton
  FROM inventory i LEFT JOIN programme_factors p ON p.stcntyfips = i.stcntyfips AND p.pollutant = i.pollutant
),
member_counties AS (
  SELECT DISTINCT m.region, n.stcntyfips FROM members m
  JOIN county_names n ON lower(regexp_replace(n.county_name, {_STRIP}, '', 'g')) = lower(regexp_replace(m.county_name, {_STRIP}, '', 'g'))
),
yard_parts AS (
  SELECT a.region, a.year, a.nox_tons AS region_tons, m.stcntyfips, y.eis_facility_id,
         count(*) OVER (PARTITION BY a.region, a.year) AS n_yards
  FROM amortized a JOIN member_counties m ON m.region = a.region
  JOIN yard_fuel y ON y.stcntyfips = m.stcntyfips AND y.year = a.year
),
uncontrolled AS (
  SELECT i.*, coalesce(c.grant_tons, 0) AS grant_tons, i.em_quant / CAST(907185.0 AS DOUBLE) AS em_quant_ton,
         i.em_quant / CAST(907185.0 AS DOUBLE) + coalesce(c.grant_tons, 0) AS uncontrolled_em_quant_ton
  FROM inventory i LEFT JOIN (
    SELECT eis_facility_id, year, sum(region_tons / n_yards) AS grant_tons FROM yard_parts GROUP BY ALL
  ) c ON c.eis_facility_id = i.eis_facility_id AND c.year = i.year AND i.scc = '2285002010' AND i.pollutant = 'NOX'
)"""
)

_INVENTORY_COLUMNS = f"""year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
       scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, eis_facility_id, yardname_v1,
       pol_type, pollutant, pol_desc, {r('em_fac')} AS em_fac, {r('em_quant')} AS em_quant, {r('gallons')} AS gallons,
       {r('miles')} AS miles, {r('site_latitude')} AS site_latitude, {r('site_longitude')} AS site_longitude"""

EMISSIONS_INVENTORY_SQL = "WITH" + EMISSIONS_CTE + f"\nSELECT {_INVENTORY_COLUMNS} FROM inventory"

CONTROLLED_EMISSIONS_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT {_INVENTORY_COLUMNS}, {r('txled_fac')} AS txled_fac, {r('controlled_em_quant')} AS controlled_em_quant,
       {r('controlled_em_quant_ton')} AS controlled_em_quant_ton
FROM controlled"""
)

UNCONTROLLED_EMISSIONS_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT {_INVENTORY_COLUMNS}, {r('grant_tons')} AS grant_tons, {r('em_quant_ton')} AS em_quant_ton,
       {r('uncontrolled_em_quant_ton')} AS uncontrolled_em_quant_ton
FROM uncontrolled"""
)

NOX_SCENARIO_COMPARISON_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f""",
c AS (SELECT stcntyfips, year, sum(controlled_em_quant_ton) AS t FROM controlled WHERE pollutant = 'NOX' GROUP BY 1, 2),
u AS (SELECT stcntyfips, year, sum(uncontrolled_em_quant_ton) AS t FROM uncontrolled WHERE pollutant = 'NOX' GROUP BY 1, 2),
both_sides AS (
  SELECT coalesce(c.stcntyfips, u.stcntyfips) AS stcntyfips, coalesce(c.year, u.year) AS year,
         c.t AS controlled_tons, u.t AS uncontrolled_tons
  FROM c FULL JOIN u ON u.stcntyfips = c.stcntyfips AND u.year = c.year
),
rounded AS (
  SELECT stcntyfips, year, {r('controlled_tons')} AS controlled_tons, {r('uncontrolled_tons')} AS uncontrolled_tons
  FROM both_sides
)
SELECT x.stcntyfips, n.county_name, x.year, x.controlled_tons, x.uncontrolled_tons,
       {r('x.uncontrolled_tons - x.controlled_tons')} AS difference,
       {r('(x.uncontrolled_tons - x.controlled_tons) * 100 / nullif(x.uncontrolled_tons, 0)')} AS pct_difference
FROM rounded x LEFT JOIN county_names n ON n.stcntyfips = x.stcntyfips"""
)

COUNTY_EMISSION_TREND_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT 'controlled' AS scenario, stcntyfips, county_name, pollutant, year, {r('sum(controlled_em_quant_ton)')} AS tons
FROM controlled GROUP BY stcntyfips, county_name, pollutant, year"""
)

COUNTY_SCC_ROLLUP_SQL = (
    "WITH"
    + EMISSIONS_CTE
    + f"""
SELECT 'controlled' AS scenario, year, stcntyfips, county_name, scc, scc_description_level_4, pol_type, pollutant,
       pol_desc, {r('avg(em_fac)')} AS em_fac, {r('coalesce(sum(controlled_em_quant_ton), 0)')} AS tons,
       {r('coalesce(sum(controlled_em_quant_ton), 0) / 365.0')} AS tons_daily
FROM controlled WHERE year = 2019
GROUP BY year, stcntyfips, county_name, dat_cat_code, sector_description, scc_description_level_1,
         scc_description_level_2, scc_description_level_3, scc, scc_description_level_4, pol_type, pollutant, pol_desc"""
)
