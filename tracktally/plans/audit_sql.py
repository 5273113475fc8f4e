"""Reference SQL (DuckDB) of audit, yard and map-layer queries with fixed columns.

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns. The tests run
both and compare.
"""

from __future__ import annotations

from tracktally.plans.factor_sql import AMORTIZED_CTE, FACTORS_CTE, PROGRAMME_FACTORS_CTE, PROJECTION_CTE
from tracktally.plans.fuel_sql import LINK_FUEL_CTE, RULES_CTE
from tracktally.plans.inventory_sql import ACTIVITY_CTE
from tracktally.plans.publish import sig_sql as r

AUDIT_UNIQUE_SQL = """
SELECT eis_facility_id, count(*) AS n_rows FROM facility_register
GROUP BY eis_facility_id HAVING count(*) > 1"""

YARD_WEIGHTS_SQL = f"""
SELECT eis_facility_id, fips AS stcntyfips, yard_name, {r('site_latitude')} AS site_latitude,
       {r('site_longitude')} AS site_longitude, {r('final_2016_fuel_use')} AS weight
FROM ertac_yards WHERE state_id = 48 AND final_2016_fuel_use IS DISTINCT FROM 0"""

COUNTY_DIMENSION_SQL = """
SELECT FIPS_ST_CNTY_CD AS stcntyfips, CNTY_NM AS county_name FROM counties"""

FACILITY_SITES_SQL = f"""
SELECT DISTINCT lpad(CAST(fips AS VARCHAR), 5, '0') AS state_and_county_fips, eis_facility_id,
       yard_name AS facility_site_name, {r('site_latitude')} AS latitude, {r('site_longitude')} AS longitude
FROM ertac_yards WHERE state_id = 48 AND final_2016_fuel_use IS DISTINCT FROM 0"""

YARD_IDENTIFIERS_SQL = """
WITH yards AS (
  SELECT DISTINCT eis_facility_id, fips AS stcntyfips, yard_name FROM ertac_yards
  WHERE state_id = 48 AND final_2016_fuel_use IS DISTINCT FROM 0
),
repeated AS (
  SELECT eis_facility_id FROM facility_register GROUP BY 1 HAVING count(*) > 1
)
SELECT y.eis_facility_id, y.stcntyfips, y.yard_name, f.eis_unit_id, f.eis_process_id,
       y.eis_facility_id IN (SELECT eis_facility_id FROM repeated) AS dup_in_register
FROM yards y LEFT JOIN facility_register f ON f.eis_facility_id = y.eis_facility_id"""

CARRIER_SHARES_SQL = (
    "WITH"
    + LINK_FUEL_CTE
    + f""",
per AS (
  SELECT rr_group, carrier, sum(link_fuel_consmp) AS gallons FROM link_fuel
  WHERE friylab = 'Fcat' AND rr_group IN ('Class III', 'Passenger', 'Commuter')
  GROUP BY 1, 2
)
SELECT rr_group, carrier, {r('gallons')} AS gallons,
       {r('gallons / nullif(sum(gallons) OVER (PARTITION BY rr_group), 0)')} AS share
FROM per"""
)

AUDIT_DOMAINS_SQL = (
    "WITH"
    + RULES_CTE.format(links="rail_links")
    + """,
expected(carrier, expected) AS (
  VALUES ('AMTK', ['Freight']), ('DART', ['Freight']), ('TREX', ['Freight', 'Industrial', 'Yard'])
),
used AS (
  SELECT carrier, list_sort(list_distinct(list(rr_netgrp))) AS used FROM rules
  WHERE carrier IN ('AMTK', 'DART', 'TREX') GROUP BY carrier
)
SELECT e.carrier, coalesce(u.used, CAST([] AS VARCHAR[])) AS used, e.expected,
       coalesce(u.used, CAST([] AS VARCHAR[])) = e.expected AS ok
FROM expected e LEFT JOIN used u ON u.carrier = e.carrier"""
)

CARRIER_COUNTY_MATRIX_SQL = (
    "WITH"
    + RULES_CTE.format(links="rail_links")
    + f""",
counts AS (
  SELECT stcntyfips,
         count(*) FILTER (WHERE carrier = 'BNSF') AS n_bnsf,
         count(*) FILTER (WHERE carrier = 'KCS') AS n_kcs,
         count(*) FILTER (WHERE carrier = 'UP') AS n_up
  FROM rules WHERE rr_group = 'Class I' AND friylab = 'Fcat' AND stcntyfips IS NOT NULL
  GROUP BY stcntyfips
),
by_county AS (
  SELECT coalesce(c.stcntyfips, s.FIPS) AS stcntyfips, coalesce(c.n_bnsf, 0) AS n_bnsf,
         coalesce(c.n_kcs, 0) AS n_kcs, coalesce(c.n_up, 0) AS n_up, s.CountyPCT AS county_pct
  FROM counts c FULL JOIN county_shares s ON s.FIPS = c.stcntyfips
),
with_total AS (
  SELECT * FROM by_county
  UNION ALL
  SELECT NULL, sum(n_bnsf), sum(n_kcs), sum(n_up), sum(county_pct) FROM by_county
)
SELECT CAST(stcntyfips AS INTEGER) AS stcntyfips, CAST(n_bnsf AS BIGINT) AS n_bnsf,
       CAST(n_kcs AS BIGINT) AS n_kcs, CAST(n_up AS BIGINT) AS n_up, {r('county_pct')} AS county_pct,
       coalesce(county_pct IS NOT NULL AND n_bnsf = 0 AND n_kcs = 0 AND n_up = 0, false) AS no_track
FROM with_total"""
)

AUDIT_COVERAGE_SQL = (
    "WITH"
    + RULES_CTE.format(links="rail_links")
    + """,
carriers AS (SELECT DISTINCT carrier FROM rules),
with_fuel AS (SELECT RRCarrier AS carrier FROM fuel_usage WHERE LineHaul IS NOT NULL OR Yard IS NOT NULL),
c1_counties AS (SELECT DISTINCT stcntyfips FROM rules WHERE rr_group = 'Class I' AND friylab = 'Fcat')
SELECT 'carrier_no_group' AS kind, carrier AS value FROM carriers
WHERE carrier NOT IN (SELECT carrier FROM carrier_groups)
UNION ALL
SELECT 'carrier_no_fuel', carrier FROM carriers
WHERE carrier IN (SELECT carrier FROM carrier_groups) AND carrier NOT IN (SELECT carrier FROM with_fuel)
UNION ALL
SELECT 'fuel_no_track', RRCarrier FROM fuel_usage WHERE RRCarrier NOT IN (SELECT carrier FROM carriers)
UNION ALL
SELECT 'share_no_track', CAST(FIPS AS VARCHAR) FROM county_shares
WHERE NOT EXISTS (SELECT 1 FROM c1_counties c WHERE c.stcntyfips = county_shares.FIPS)
UNION ALL
SELECT 'link_no_county', CAST(fraarcid AS VARCHAR) FROM grouped WHERE stcntyfips IS NULL"""
)

AUDIT_SHARES_SQL = (
    "WITH"
    + LINK_FUEL_CTE
    + f""",
keyed AS (
  SELECT CASE WHEN rr_group = 'Class I' AND friylab = 'Fcat' THEN 'county' ELSE 'carrier' END AS group_kind,
         CASE WHEN rr_group = 'Class I' AND friylab = 'Fcat' THEN CAST(stcntyfips AS VARCHAR) ELSE carrier END
           AS group_value,
         friylab, milemx, link_fuel_consmp
  FROM link_fuel
),
sums AS (
  SELECT group_kind, group_value, friylab, sum(milemx) AS mix_sum, sum(link_fuel_consmp) AS gallons
  FROM keyed GROUP BY 1, 2, 3
),
targets AS (
  SELECT 'county' AS group_kind, CAST(stcntyfips AS VARCHAR) AS group_value, 'Fcat' AS friylab,
         county_gallons AS target FROM control
  UNION ALL
  SELECT 'carrier', carrier, friylab, st_fuel_consmp FROM fuel
)
SELECT s.group_kind, s.group_value, s.friylab, {r('s.mix_sum')} AS mix_sum, {r('s.gallons')} AS gallons,
       {r('t.target')} AS target,
       coalesce(abs(s.mix_sum - 1.0) <= 1e-9, false) AND coalesce(abs(s.gallons - t.target) <= 1e-6 * abs(t.target), false)
         AS ok
FROM sums s LEFT JOIN targets t
  ON t.group_kind = s.group_kind AND t.group_value = s.group_value AND t.friylab = s.friylab"""
)

RECONCILE_YARDS_SQL = """
WITH fix AS (
  SELECT fraarcid, net, min(yardname_filled_arcmap) AS name FROM yard_name_fixes GROUP BY 1, 2
),
named AS (
  SELECT l.FRAARCID AS fraarcid, l.STCNTYFIPS AS stcntyfips,
         lower(regexp_replace(coalesce(f.name, l.YARDNAME), '^\\s+|\\s+$', '', 'g')) AS name_key
  FROM rail_links l LEFT JOIN fix f ON f.fraarcid = l.FRAARCID AND f.net = l.NET
  WHERE l.STATEAB = 'TX' AND l.NET = 'Y'
),
network AS (
  SELECT name_key, stcntyfips, fraarcid FROM (
    SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY fraarcid) AS rn
    FROM named WHERE name_key IS NOT NULL AND name_key <> ''
  ) WHERE rn = 1
),
external AS (
  SELECT eis_facility_id, fips AS stcntyfips, lower(regexp_replace(yard_name, '^\\s+|\\s+$', '', 'g')) AS name_key
  FROM ertac_yards WHERE state_id = 48 AND final_2016_fuel_use IS DISTINCT FROM 0
)
SELECT coalesce(n.stcntyfips, e.stcntyfips) AS stcntyfips, coalesce(n.name_key, e.name_key) AS name_key,
       n.name_key IS NOT NULL AS found_network, e.name_key IS NOT NULL AS found_external,
       n.fraarcid, e.eis_facility_id
FROM network n FULL JOIN external e ON e.stcntyfips = n.stcntyfips AND e.name_key = n.name_key"""


def _snake(x: str) -> str:
    s = f"regexp_replace({x}, '([A-Z]+)([A-Z][a-z])', '\\1_\\2', 'g')"
    s = f"regexp_replace({s}, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')"
    s = f"lower(replace({s}, '-', '_'))"
    return f"regexp_replace({s}, '[^a-z0-9_]+', '_', 'g')"


SNAKE_CASE_HEADERS_SQL = f"""
WITH csv_headers AS (
  SELECT DISTINCT path AS source, unnest(string_split(line, ',')) AS original
  FROM source_files WHERE line_no = 1 AND path LIKE '%.csv'
),
table_headers AS (
  SELECT 'fuel_usage' AS source, column_name AS original FROM (DESCRIBE fuel_usage)
  UNION ALL
  SELECT 'county_shares', column_name FROM (DESCRIBE county_shares)
  UNION ALL
  SELECT 'counties', column_name FROM (DESCRIBE counties)
),
headers AS (SELECT * FROM csv_headers UNION SELECT * FROM table_headers)
SELECT source, original, {_snake('original')} AS normalised FROM headers"""

AUDIT_COMPLETENESS_SQL = (
    "WITH"
    + FACTORS_CTE
    + ","
    + PROJECTION_CTE
    + ","
    + PROGRAMME_FACTORS_CTE
    + """,
checks AS (
  SELECT 'factor_cells' AS "check", 'all' AS subject,
         (SELECT count(*) FROM (SELECT DISTINCT scc, pollutant FROM factors)) * 40 AS expected,
         (SELECT count(em_fac) FROM factors) AS found
  UNION ALL
  SELECT 'projection_years', series, 40, count(factor) FROM series GROUP BY series
  UNION ALL
  SELECT 'counties', 'all', 254, (SELECT count(*) FROM counties)
  UNION ALL
  SELECT 'programme_counties', 'all', 110, (SELECT count(*) FROM programme_factors WHERE listed)
)
SELECT "check", subject, CAST(expected AS BIGINT) AS expected, CAST(found AS BIGINT) AS found,
       expected = found AS ok
FROM checks"""
)

AUDIT_CONSERVATION_SQL = (
    "WITH"
    + ACTIVITY_CTE
    + ","
    + AMORTIZED_CTE
    + f""",
pool_before AS (SELECT year, sum(gallons) AS before FROM scc_rows WHERE scc = '2285002010' GROUP BY year),
pool_after AS (SELECT year, sum(gallons) AS after FROM yard_fuel GROUP BY year),
yard_keys AS (
  SELECT DISTINCT lower(regexp_replace(c.CNTY_NM, '^\\s+|\\s+$', '', 'g')) AS key
  FROM (SELECT DISTINCT stcntyfips FROM weights) w JOIN counties c ON c.FIPS_ST_CNTY_CD = w.stcntyfips
),
reached AS (
  SELECT DISTINCT region FROM members
  WHERE lower(regexp_replace(county_name, '^\\s+|\\s+$', '', 'g')) IN (SELECT key FROM yard_keys)
),
grant_before AS (SELECT year, sum(nox_tons) AS before FROM amortized GROUP BY year),
grant_after AS (
  SELECT year, sum(nox_tons) AS after FROM amortized WHERE region IN (SELECT region FROM reached) GROUP BY year
),
rows AS (
  SELECT 'yard_pool' AS "check", coalesce(b.year, a.year) AS year, b.before, a.after
  FROM pool_before b FULL JOIN pool_after a ON a.year = b.year
  UNION ALL
  SELECT 'grant_total', b.year, b.before, coalesce(a.after, 0)
  FROM grant_before b LEFT JOIN grant_after a ON a.year = b.year
)
SELECT "check", year, {r('before')} AS before, {r('after')} AS after, {r(r('after') + ' - ' + r('before'))} AS diff,
       coalesce(abs(after - before) <= 1e-6 * abs(before), false) AS ok
FROM rows"""
)


def _network_side(links: str) -> str:
    return (
        "(WITH"
        + LINK_FUEL_CTE.replace("SELECT * FROM rail_links", f"SELECT * FROM {links}", 1)
        + """
SELECT carrier, friylab, avg(link_fuel_consmp) AS gal, avg(totnetmiles) AS miles, sum(milemx) AS mix
FROM link_fuel GROUP BY carrier, friylab)"""
    )


COMPARE_NETWORKS_SQL = f"""
WITH new_side AS {_network_side('rail_links')}, old_side AS {_network_side('rail_links_prior')}
SELECT coalesce(n.carrier, o.carrier) AS carrier, coalesce(n.friylab, o.friylab) AS friylab,
       {r('n.gal')} AS gal_new, {r('o.gal')} AS gal_old, {r('n.miles')} AS miles_new, {r('o.miles')} AS miles_old,
       {r('n.mix')} AS mix_new, {r('o.mix')} AS mix_old, coalesce(abs(n.mix - o.mix) <= 0.2, false) AS equal
FROM new_side n FULL JOIN old_side o ON o.carrier = n.carrier AND o.friylab = n.friylab"""

LINK_FLOWS_SQL = """
SELECT FRAARCID AS fraarcid, STCNTYFIPS AS stcntyfips, NET AS net, MILES AS miles, AB_FLOW AS ab_flow,
       BA_FLOW AS ba_flow, ID1 IS NOT NULL AS has_flow
FROM rail_links LEFT JOIN freight_flows ON ID1 = FRAARCID"""

RECONCILE_REGISTER_SQL = r"""
SELECT y.eis_facility_id, y.fips AS stcntyfips, y.yard_name, f.eis_unit_id, f.eis_facility_id IS NOT NULL AS found,
       f.county AS register_county, f.site_latitude AS register_latitude, f.site_longitude AS register_longitude,
       lower(regexp_replace(f.county, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.CNTY_NM, '^\s+|\s+$', '', 'g')) AS county_agrees
FROM ertac_yards y LEFT JOIN facility_register f ON f.eis_facility_id = y.eis_facility_id AND f.state = 'TX'
LEFT JOIN counties c ON c.FIPS_ST_CNTY_CD = y.fips
WHERE y.state_id = 48 AND y.final_2016_fuel_use IS DISTINCT FROM 0"""
