"""Reference SQL (DuckDB) of the fuel-allocation queries.

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns. The tests run
both and compare. The SQL is written independently of the Spark code: it
uses UNION-based carrier lists and window totals where the Spark operators
use array functions and broadcast totals.
"""

from __future__ import annotations

from tracktally.plans.publish import sig_sql as r

VALID_LINKS_CTE = """
valid_links AS (
  SELECT * FROM rail_links
  WHERE stcntyfips IS NOT NULL AND net IS NOT NULL AND miles IS NOT NULL AND miles >= 0
)"""

CLASSIFIED_CTE = """
grouped AS (
  SELECT *, CASE WHEN net IN ('M', 'I', 'S') THEN 'Freight' WHEN net = 'O' THEN 'Industrial'
                 WHEN net = 'Y' THEN 'Yard' WHEN net = 'Z' THEN 'Transit'
                 WHEN net IN ('R', 'A', 'X', 'F', 'T') THEN 'Other' END AS rr_netgrp
  FROM {links} WHERE stateab = 'TX'
),
classified AS (
  SELECT *, CASE WHEN rr_netgrp = 'Freight' THEN 'Fcat' ELSE 'IYcat' END AS friylab
  FROM grouped WHERE rr_netgrp IN ('Freight', 'Industrial', 'Yard')
)"""

_OPS = ["rrowner1", "rrowner2", "rrowner3"] + [f"trkrghts{i}" for i in range(1, 10)]


def _operator_union(source: str, rename: bool) -> str:
    parts = []
    for c in _OPS:
        v = f"CASE WHEN {c} = 'TRE' THEN 'TREX' ELSE {c} END" if rename else c
        parts.append(
            f"SELECT fraarcid, {v} AS carrier FROM {source} WHERE {c} IS NOT NULL AND {c} <> ''"
        )
    return "\n  UNION\n  ".join(parts)


RULES_CTE = (
    CLASSIFIED_CTE
    + """,
link_carriers AS (
  """
    + _operator_union("classified", True)
    + """
),
rules AS (
  SELECT c.fraarcid AS fraarcid, lc.carrier AS carrier, g.rr_group AS rr_group,
         c.stcntyfips AS stcntyfips, c.rr_netgrp AS rr_netgrp, c.friylab AS friylab, c.miles AS miles
  FROM classified c JOIN link_carriers lc ON lc.fraarcid = c.fraarcid
  LEFT JOIN carrier_groups g ON g.carrier = lc.carrier
  WHERE lc.carrier <> 'NS'
    AND (lc.carrier <> 'DART' OR c.stcntyfips = 48121)
    AND (lc.carrier <> 'AMTK' OR c.rr_netgrp = 'Freight')
)"""
)

FUEL_CTE = """
fuel AS (
  SELECT RRCarrier AS carrier, 'Fcat' AS friylab, LineHaul AS st_fuel_consmp FROM fuel_usage
  UNION ALL
  SELECT RRCarrier, 'IYcat', Yard FROM fuel_usage
),
pool AS (
  SELECT sum(f.LineHaul) AS pool FROM fuel_usage f
  WHERE f.RRCarrier IN (SELECT carrier FROM carrier_groups WHERE rr_group = 'Class I')
),
control AS (
  SELECT s.FIPS AS stcntyfips, s.CountyPCT AS county_pct, p.pool * s.CountyPCT AS county_gallons
  FROM county_shares s, pool p
)"""

MIX_CTE = """
mix AS (
  SELECT *, sum(miles) OVER (PARTITION BY stcntyfips, friylab) AS totnetmiles,
         miles / nullif(sum(miles) OVER (PARTITION BY stcntyfips, friylab), 0) AS milemx
  FROM {rules} WHERE rr_group = 'Class I'
),
class1 AS (
  SELECT m.*, c.county_pct, c.county_gallons, c.county_gallons * m.milemx AS link_fuel_consmp
  FROM mix m LEFT JOIN control c ON c.stcntyfips = m.stcntyfips
  WHERE m.friylab = 'Fcat' AND m.stcntyfips IS NOT NULL
),
by_carrier AS (
  SELECT r.*, f.st_fuel_consmp,
         sum(r.miles) OVER (PARTITION BY r.carrier, r.friylab) AS totnetmiles,
         r.miles / nullif(sum(r.miles) OVER (PARTITION BY r.carrier, r.friylab), 0) AS milemx,
         f.st_fuel_consmp * r.miles
           / nullif(sum(r.miles) OVER (PARTITION BY r.carrier, r.friylab), 0) AS link_fuel_consmp
  FROM {rules} r JOIN fuel f ON f.carrier = r.carrier AND f.friylab = r.friylab
  WHERE r.rr_group IS NOT NULL AND NOT (r.rr_group = 'Class I' AND r.friylab = 'Fcat')
    AND f.st_fuel_consmp IS NOT NULL
)"""

LINK_FUEL_CTE = (
    VALID_LINKS_CTE
    + ","
    + CLASSIFIED_CTE.format(links="valid_links")
    + """,
link_carriers AS (
  """
    + _operator_union("classified", True)
    + """
),
rules AS (
  SELECT c.fraarcid AS fraarcid, lc.carrier AS carrier, g.rr_group AS rr_group,
         c.stcntyfips AS stcntyfips, c.rr_netgrp AS rr_netgrp, c.friylab AS friylab, c.miles AS miles
  FROM classified c JOIN link_carriers lc ON lc.fraarcid = c.fraarcid
  JOIN carrier_groups g ON g.carrier = lc.carrier
  WHERE lc.carrier <> 'NS'
    AND (lc.carrier <> 'DART' OR c.stcntyfips = 48121)
    AND (lc.carrier <> 'AMTK' OR c.rr_netgrp = 'Freight')
),"""
    + FUEL_CTE
    + ","
    + MIX_CTE.format(rules="rules")
    + """,
link_fuel AS (
  SELECT fraarcid, stcntyfips, carrier, rr_group, rr_netgrp, friylab, miles, totnetmiles, milemx,
         county_pct, link_fuel_consmp FROM class1
  UNION ALL
  SELECT fraarcid, stcntyfips, carrier, rr_group, rr_netgrp, friylab, miles, totnetmiles, milemx,
         CAST(NULL AS DOUBLE), link_fuel_consmp FROM by_carrier
)"""
)

RAW_CTE = RULES_CTE.format(links="rail_links") + "," + FUEL_CTE + "," + MIX_CTE.format(rules="rules")

INGEST_LINKS_SQL = (
    "WITH"
    + VALID_LINKS_CTE
    + f"""
SELECT FRAARCID AS fraarcid, FRFRANODE AS frfranode, TOFRANODE AS tofranode, STATEAB AS stateab,
       STCNTYFIPS AS stcntyfips, NET AS net, {r('MILES')} AS miles, YARDNAME AS yardname,
       RROWNER1 AS rrowner1, RROWNER2 AS rrowner2, RROWNER3 AS rrowner3,
       TRKRGHTS1 AS trkrghts1, TRKRGHTS2 AS trkrghts2, TRKRGHTS3 AS trkrghts3,
       TRKRGHTS4 AS trkrghts4, TRKRGHTS5 AS trkrghts5, TRKRGHTS6 AS trkrghts6,
       TRKRGHTS7 AS trkrghts7, TRKRGHTS8 AS trkrghts8, TRKRGHTS9 AS trkrghts9,
       GEOMETRY AS geometry
FROM valid_links"""
)

CLASSIFY_LINKS_SQL = (
    "WITH"
    + CLASSIFIED_CTE.format(links="rail_links")
    + f"""
SELECT fraarcid AS fraarcid, stcntyfips AS stcntyfips, net AS net, rr_netgrp, friylab,
       {r('miles')} AS miles FROM classified"""
)

EXPLODE_OPERATORS_SQL = f"""
WITH link_carriers AS (
  {_operator_union("rail_links", False)}
)
SELECT l.fraarcid AS fraarcid, lc.carrier, l.stcntyfips AS stcntyfips, l.net AS net, {r('l.miles')} AS miles
FROM rail_links l JOIN link_carriers lc ON lc.fraarcid = l.fraarcid"""

FILL_YARD_NAMES_SQL = """
WITH fix AS (
  SELECT fraarcid, net, min(yardname_filled_arcmap) AS name FROM yard_name_fixes GROUP BY 1, 2
)
SELECT l.fraarcid AS fraarcid, l.net AS net, coalesce(f.name, l.yardname) AS yardname_v1, f.name IS NOT NULL AS fixed
FROM rail_links l LEFT JOIN fix f ON f.fraarcid = l.fraarcid AND f.net = l.net"""

APPLY_CARRIER_RULES_SQL = (
    "WITH"
    + RULES_CTE.format(links="rail_links")
    + f"""
SELECT fraarcid, carrier, rr_group, stcntyfips, rr_netgrp, friylab, {r('miles')} AS miles FROM rules"""
)

UNPIVOT_FUEL_SQL = (
    "WITH"
    + FUEL_CTE
    + f"""
SELECT carrier, friylab, {r('st_fuel_consmp')} AS st_fuel_consmp FROM fuel"""
)

COUNTY_CONTROL_TOTALS_SQL = (
    "WITH"
    + FUEL_CTE
    + f"""
SELECT stcntyfips, {r('county_pct')} AS county_pct, {r('county_gallons')} AS county_gallons
FROM control"""
)

MILE_MIX_SQL = (
    "WITH"
    + RAW_CTE
    + f"""
SELECT fraarcid, carrier, stcntyfips, friylab, {r('miles')} AS miles,
       {r('totnetmiles')} AS totnetmiles, {r('milemx')} AS milemx
FROM mix"""
)

ALLOCATE_CLASS1_SQL = (
    "WITH"
    + RAW_CTE
    + f"""
SELECT fraarcid, carrier, stcntyfips, {r('milemx')} AS milemx, {r('county_pct')} AS county_pct,
       {r('link_fuel_consmp')} AS link_fuel_consmp
FROM class1"""
)

ALLOCATE_BY_CARRIER_SQL = (
    "WITH"
    + RAW_CTE
    + f"""
SELECT fraarcid, carrier, rr_group, friylab, {r('miles')} AS miles,
       {r('totnetmiles')} AS totnetmiles, {r('milemx')} AS milemx,
       {r('link_fuel_consmp')} AS link_fuel_consmp
FROM by_carrier"""
)

BUILD_LINK_FUEL_SQL = (
    "WITH"
    + LINK_FUEL_CTE
    + f"""
SELECT fraarcid, stcntyfips, carrier, rr_group, rr_netgrp, friylab, {r('miles')} AS miles,
       {r('totnetmiles')} AS totnetmiles, {r('milemx')} AS milemx, {r('county_pct')} AS county_pct,
       {r('link_fuel_consmp')} AS link_fuel_consmp
FROM link_fuel"""
)

FUEL_PER_MILE_SQL = (
    "WITH"
    + RAW_CTE
    + f""",
carrier_miles AS (SELECT carrier, friylab, sum(miles) AS miles FROM rules GROUP BY 1, 2),
matched AS (
  SELECT m.friylab, m.miles, f.st_fuel_consmp FROM carrier_miles m
  JOIN fuel f ON f.carrier = m.carrier AND f.friylab = m.friylab
)
SELECT friylab, {r('sum(st_fuel_consmp)')} AS gallons, {r('sum(miles)')} AS miles,
       {r('sum(st_fuel_consmp) / nullif(sum(miles), 0)')} AS gal_per_mile
FROM matched GROUP BY friylab"""
)

CLASS1_COUNTY_CO2_2019_SQL = (
    "WITH"
    + RAW_CTE
    + f"""
SELECT stcntyfips, {r('sum(link_fuel_consmp)')} AS gallons,
       {r('sum(link_fuel_consmp) * CAST(10084.14 AS DOUBLE) / CAST(907185 AS DOUBLE)')} AS co2_tons
FROM class1 WHERE link_fuel_consmp IS NOT NULL GROUP BY stcntyfips"""
)

FLOW_WEIGHTED_FUEL_SQL = (
    "WITH"
    + RAW_CTE
    + f""",
flow_links AS (
  SELECT fraarcid, any_value(stcntyfips) AS stcntyfips, coalesce(sum(link_fuel_consmp), 0) AS gallons FROM class1 GROUP BY fraarcid
),
flowing AS (
  SELECT l.*, coalesce((coalesce(f.AB_FLOW, 0) + coalesce(f.BA_FLOW, 0)) * n.MILES, 0) AS ton_miles, f.ID1 IS NOT NULL AS has_flow
  FROM flow_links l JOIN rail_links n ON n.FRAARCID = l.fraarcid LEFT JOIN freight_flows f ON f.ID1 = l.fraarcid
),
flow_counties AS (SELECT stcntyfips, sum(gallons) AS g, sum(ton_miles) AS t FROM flowing GROUP BY stcntyfips)
SELECT fraarcid, stcntyfips, {r('ton_miles')} AS ton_miles, {r('gallons')} AS gallons_by_miles,
       {r('CASE WHEN t = 0 THEN gallons ELSE g * ton_miles / t END')} AS gallons_by_flow, has_flow
FROM flowing JOIN flow_counties USING (stcntyfips)"""
)
