"""Reference SQL (DuckDB) of the emission-factor and side-file queries.

Each constant states, over the delivered tables registered as views under
their own names, what the query of the same name returns. CSV side files
are split with list functions; the one quoted field of the pollutant
matrix (the SCC description, never used) is blanked before splitting.
"""

from __future__ import annotations

from tracktally import config as C
from tracktally.plans.publish import sig_sql as r

# White space removed at both ends (spaces, tabs, line breaks).
def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


YEARS_CTE = """
years AS (SELECT CAST(y AS INTEGER) AS year FROM range(2011, 2051) t(y))"""

LABELS_CTE = """
label_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'pollutant_labels.csv' AND line_no > 1
),
labels AS (
  SELECT string_split(line, ',')[1] AS pollutant, string_split(line, ',')[2] AS poltype,
         string_split(line, ',')[3] AS poldesc
  FROM label_lines WHERE string_split(line, ',')[1] IS NOT NULL
)"""

EXPECTED_CTE = (
    LABELS_CTE
    + """,
matrix_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'expected_pollutants.csv'
),
header AS (SELECT string_split(line, ',') AS h FROM matrix_lines WHERE line_no = 1),
body AS (
  SELECT string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',') AS f
  FROM matrix_lines WHERE line_no > 1
),
cells AS (
  SELECT f, h, unnest(range(1, len(h) + 1)) AS i FROM body, header
),
markers AS (
  SELECT DISTINCT """
    + _strip("f[list_position(h, 'SCC')]")
    + """ AS scc, h[i] AS pollutant
  FROM cells
  WHERE f[list_position(h, 'Sector')] = 'Mobile - Locomotives'
    AND h[i] NOT IN ('SCC', 'SCC Description', 'Sector', 'EPA Tool?')
    AND """
    + _strip("coalesce(f[i], '')")
    + """ <> ''
),
expected AS (
  SELECT m.scc, CASE WHEN m.pollutant = 'Xylenes' THEN '1330207' ELSE m.pollutant END AS pollutant,
         l.poltype AS pol_type, l.poldesc AS pol_desc
  FROM markers m LEFT JOIN labels l ON l.pollutant = m.pollutant
)"""
)

EXPECTED_POLLUTANTS_SQL = "WITH" + EXPECTED_CTE + "\nSELECT scc, pollutant, pol_type, pol_desc FROM expected"

ATTRS_CTE = """
attrs AS (
  SELECT scc_assignment AS scc, min(scc_description_level_4) AS scc_description_level_4
  FROM speciation GROUP BY scc_assignment
)"""

FACTOR_TEMPLATE_SQL = (
    "WITH"
    + EXPECTED_CTE
    + ","
    + ATTRS_CTE
    + """
SELECT a.scc, a.scc_description_level_4, e.pollutant, e.pol_desc
FROM attrs a JOIN expected e ON e.scc = a.scc WHERE e.pol_type = 'CAP'"""
)

SPECIATION_PROFILES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM speciation)
SELECT scc_assignment AS scc, data_category_code, scc_description_level_4, sector_description,
       input_pollutant_code, input_pollutant_description, output_pollutant_code,
       output_pollutant_description, multiplication_factor
FROM rows"""

LEAD_PROFILE_SQL = f"""
SELECT DISTINCT scc_assignment AS scc, 'PM10-PRI' AS input_pollutant_code,
       'PM10 Primary (Filt + Cond)' AS input_pollutant_description, '7439921' AS output_pollutant_code,
       {r('CAST(8.405e-05 AS DOUBLE)')} AS multiplication_factor, 'CAP' AS pol_type
FROM speciation"""

# Published fleets and the source categories they describe.
FLEETS_CTE = """
fleets(carriers, scc_description_level_4) AS (
  VALUES ('large_line_haul', 'Line Haul Locomotives: Class I Operations'),
         ('small_rr', 'Line Haul Locomotives: Class II / III Operations'),
         ('passenger_commuter', 'Line Haul Locomotives: Passenger Trains (Amtrak)'),
         ('passenger_commuter', 'Line Haul Locomotives: Commuter Lines'),
         ('large_switch', 'Yard Locomotives')
),
mapped AS (
  SELECT f.scc_description_level_4, e.pollutant, e.year, e.em_fac
  FROM emission_rates e JOIN fleets f ON f.carriers = e.carriers
),
extended AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM mapped
    UNION ALL
    SELECT m.scc_description_level_4, m.pollutant, CAST(y AS INTEGER), m.em_fac
    FROM mapped m, range(2041, 2051) t(y) WHERE m.year = 2040
  )
)"""

EXTEND_RATES_SQL = (
    "WITH"
    + FLEETS_CTE
    + f"""
SELECT scc_description_level_4, pollutant, year, {r('em_fac')} AS em_fac FROM extended"""
)

CLOSED_FORM_FACTORS_SQL = (
    "WITH"
    + YEARS_CTE
    + ","
    + ATTRS_CTE
    + """,
pols(pollutant, pol_type) AS (VALUES ('CO2', 'GHG'), ('CO', 'CAP'), ('NH3', 'CAP'), ('SO2', 'CAP')),
cells AS (SELECT a.scc, p.pollutant, p.pol_type, y.year AS anals_yr FROM attrs a, pols p, years y),
valued AS (
  SELECT *, CASE
    WHEN pollutant = 'CO2' THEN CAST(2778.0 AS DOUBLE) * CAST(0.99 AS DOUBLE) * (CAST(44.0 AS DOUBLE) / CAST(12.0 AS DOUBLE))
    WHEN pollutant = 'CO' AND scc IN ('2285002006', '2285002008', '2285002009')
      THEN CAST(1.28 AS DOUBLE) * CAST(20.8 AS DOUBLE)
    WHEN pollutant = 'CO' AND scc = '2285002007' THEN CAST(1.28 AS DOUBLE) * CAST(18.2 AS DOUBLE)
    WHEN pollutant = 'CO' AND scc = '2285002010' THEN CAST(1.83 AS DOUBLE) * CAST(15.2 AS DOUBLE)
    WHEN pollutant = 'NH3' THEN CAST(1.83e-04 AS DOUBLE) * CAST(453.592 AS DOUBLE)
    WHEN pollutant = 'SO2' THEN CAST(0.1346 AS DOUBLE) * CAST(23809.5 AS DOUBLE) * CAST(0.97 AS DOUBLE)
      * (CAST(64.0 AS DOUBLE) / CAST(32.0 AS DOUBLE))
      * CASE WHEN anals_yr < 2012 THEN CAST(500.0 AS DOUBLE) ELSE CAST(15.0 AS DOUBLE) END * CAST(1e-6 AS DOUBLE)
  END AS em_fac FROM cells
)
"""
    + f"SELECT scc, pollutant, pol_type, anals_yr, {r('em_fac')} AS em_fac FROM valued"
)

RATE_CELLS_CTE = (
    FLEETS_CTE
    + ","
    + YEARS_CTE
    + ","
    + ATTRS_CTE
    + """,
rated(pollutant, parent, ratio) AS (
  VALUES ('NOX', 'NOX', CAST(1.0 AS DOUBLE)), ('PM10-PRI', 'PM10-PRI', CAST(1.0 AS DOUBLE)),
         ('PM25-PRI', 'PM10-PRI', CAST(0.97 AS DOUBLE)), ('VOC', 'HC', CAST(1.053 AS DOUBLE))
),
rate_cells AS (
  SELECT a.scc, a.scc_description_level_4, p.pollutant, 'CAP' AS pol_type, y.year AS anals_yr,
         x.em_fac * p.ratio AS em_fac
  FROM attrs a CROSS JOIN rated p CROSS JOIN years y
  LEFT JOIN extended x ON x.scc_description_level_4 = a.scc_description_level_4
       AND x.pollutant = p.parent AND x.year = y.year
)"""
)

TABULATED_FACTOR_SQL = (
    "WITH"
    + RATE_CELLS_CTE
    + f"""
SELECT scc, pollutant, pol_type, anals_yr, {r('em_fac')} AS em_fac FROM rate_cells
WHERE pollutant IN ('NOX', 'PM10-PRI')"""
)

DERIVED_RATE_FACTORS_SQL = (
    "WITH"
    + RATE_CELLS_CTE
    + f"""
SELECT scc, pollutant, pol_type, anals_yr, {r('em_fac')} AS em_fac FROM rate_cells
WHERE pollutant IN ('PM25-PRI', 'VOC')"""
)

SPECIATE_HAPS_SQL = (
    "WITH"
    + RATE_CELLS_CTE
    + ","
    + LABELS_CTE
    + f""",
parents AS (
  SELECT c.scc, c.pollutant, l.poldesc AS pol_desc, c.anals_yr, c.em_fac
  FROM rate_cells c LEFT JOIN labels l ON l.pollutant = c.pollutant
  WHERE c.pollutant IN ('PM25-PRI', 'VOC')
),
profiles AS (SELECT DISTINCT * FROM speciation)
SELECT s.scc_assignment AS scc, s.output_pollutant_code AS pollutant, s.input_pollutant_code AS parent_pollutant,
       'HAP' AS pol_type, p.anals_yr, {r('p.em_fac * s.multiplication_factor')} AS em_fac
FROM profiles s JOIN parents p ON p.scc = s.scc_assignment AND p.pollutant = s.input_pollutant_code
     AND p.pol_desc = s.input_pollutant_description"""
)

PROGRAMME_CTE = (
    """
programme_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'programme_counties.csv'
),
programme AS (
  SELECT DISTINCT lower("""
    + _strip("cell")
    + """) AS county_name
  FROM (SELECT unnest(string_split(line, ',')) AS cell FROM programme_lines)
  WHERE """
    + _strip("cell")
    + """ <> ''
)"""
)

PROGRAMME_COUNTY_NAMES_SQL = "WITH" + PROGRAMME_CTE + "\nSELECT county_name FROM programme"

REGIONS_CTE = """
region_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'grant_regions.json'
),
region_doc AS (SELECT CAST(string_agg(line, chr(10) ORDER BY line_no) AS JSON) AS doc FROM region_lines),
entries AS (
  SELECT k AS entry_key, json_extract(doc, '$."' || k || '"') AS entry
  FROM region_doc, (SELECT unnest(json_keys(doc)) AS k FROM region_doc)
),
regions AS (
  SELECT coalesce(json_extract_string(entry, '$.region'), entry_key) AS region,
         coalesce(CAST(json_extract(entry, '$.counties') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS counties
  FROM entries
),
members AS (
  SELECT region, unnest(counties) AS county_name, CAST(len(counties) AS INTEGER) AS n_counties FROM regions
)"""

GRANT_REGION_COUNTIES_SQL = "WITH" + REGIONS_CTE + "\nSELECT region, county_name, n_counties FROM members"

AMORTIZED_CTE = (
    REGIONS_CTE
    + """,
yearly AS (
  SELECT """
    + _strip("g.area")
    + """ AS region, CAST(y AS INTEGER) AS year,
         g.total_nox_reduction_tons_ / g.activity_life AS tons
  FROM grants g, range(g.year, g.bnefits_expiry_year) t(y)
  WHERE g.activity_life IS NOT NULL AND g.activity_life <> 0
),
amortized AS (
  SELECT region, year, sum(tons) AS nox_tons FROM yearly
  WHERE region IN (SELECT region FROM regions) AND year BETWEEN 2011 AND 2050
  GROUP BY region, year
)"""
)

AMORTIZE_GRANTS_SQL = "WITH" + AMORTIZED_CTE + f"\nSELECT region, year, {r('nox_tons')} AS nox_tons FROM amortized"

GRANTS_BY_COUNTY_SQL = (
    "WITH"
    + AMORTIZED_CTE
    + f"""
SELECT a.region, m.county_name, a.year, 'NOX' AS pollutant, '2285002010' AS scc, {r('a.nox_tons')} AS nox_tons
FROM amortized a JOIN (SELECT DISTINCT region, county_name FROM members) m ON m.region = a.region"""
)

PROGRAMME_FACTORS_CTE = (
    PROGRAMME_CTE
    + """,
programme_factors AS (
  SELECT c.FIPS_ST_CNTY_CD AS stcntyfips, c.CNTY_NM AS county_name, 'NOX' AS pollutant,
         p.county_name IS NOT NULL AS listed,
         CASE WHEN p.county_name IS NOT NULL THEN CAST(1.0 AS DOUBLE) - CAST(6.2 AS DOUBLE) / CAST(100.0 AS DOUBLE)
              ELSE CAST(1.0 AS DOUBLE) END AS txled_fac
  FROM counties c LEFT JOIN programme p ON p.county_name = lower("""
    + _strip("c.CNTY_NM")
    + """)
)"""
)

FUEL_PROGRAMME_FACTORS_SQL = (
    "WITH"
    + PROGRAMME_FACTORS_CTE
    + f"\nSELECT stcntyfips, county_name, pollutant, listed, {r('txled_fac')} AS txled_fac FROM programme_factors"
)

CONTROL_MEASURES_SQL = (
    "WITH"
    + PROGRAMME_FACTORS_CTE
    + f"""
SELECT lpad(CAST(stcntyfips AS VARCHAR), 5, '0') AS state_and_county_fips, s.scc, '30' AS control_measure_code,
       pollutant, {r('(CAST(1.0 AS DOUBLE) - txled_fac) * CAST(100.0 AS DOUBLE)')} AS efficiency_pct
FROM programme_factors,
     (VALUES ('2285002006'), ('2285002007'), ('2285002008'), ('2285002009')) s(scc)
WHERE txled_fac <> 1.0"""
)

PROJECTION_CTE = """
projection_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'projection.csv' AND line_no > 1
),
projection_cells AS (
  SELECT string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS f FROM projection_lines
),
projection_parsed AS (
  SELECT TRY_CAST(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) AS year,
         regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS a, regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS b,
         len(f) AS n
  FROM projection_cells
),
projection_good AS (
  SELECT year, CASE WHEN a = '' THEN NULL ELSE TRY_CAST(a AS DOUBLE) END AS freight,
         CASE WHEN b = '' THEN NULL ELSE TRY_CAST(b AS DOUBLE) END AS passenger
  FROM projection_parsed
  WHERE n = 3 AND year IS NOT NULL AND (a = '' OR TRY_CAST(a AS DOUBLE) IS NOT NULL)
    AND (b = '' OR TRY_CAST(b AS DOUBLE) IS NOT NULL)
),
series AS (
  SELECT DISTINCT * FROM (
    SELECT year, 'Freight' AS series, freight AS factor FROM projection_good
    UNION ALL
    SELECT year, 'Passenger', passenger FROM projection_good
  )
),
projection AS (
  SELECT g.rr_group, s.year, s.factor AS proj_fac FROM series s
  JOIN (VALUES ('Freight', 'Class I'), ('Freight', 'Class III'), ('Passenger', 'Passenger'),
               ('Passenger', 'Commuter')) g(series, rr_group) ON g.series = s.series
)"""

SCAN_PROJECTION_SQL = "WITH" + PROJECTION_CTE + f"\nSELECT year, series, {r('factor')} AS factor FROM series"

PROJECTION_FACTORS_SQL = "WITH" + PROJECTION_CTE + f"\nSELECT rr_group, year, {r('proj_fac')} AS proj_fac FROM projection"

FACTORS_CTE = (
    RATE_CELLS_CTE
    + ","
    + EXPECTED_CTE
    + """,
scc_attrs AS (
  SELECT scc_assignment AS scc, min(data_category_code) AS dat_cat_code,
         min(scc_description_level_1) AS scc_description_level_1,
         min(scc_description_level_2) AS scc_description_level_2,
         min(scc_description_level_3) AS scc_description_level_3,
         min(scc_description_level_4) AS scc_description_level_4, min(sector_description) AS sector_description
  FROM speciation GROUP BY scc_assignment
),
template AS (
  SELECT a.*, e.pollutant, e.pol_desc, y.year AS anals_yr
  FROM scc_attrs a JOIN expected e ON e.scc = a.scc CROSS JOIN years y WHERE e.pol_type = 'CAP'
),
closed AS (
  SELECT t.scc, t.dat_cat_code, t.scc_description_level_1, t.scc_description_level_2, t.scc_description_level_3,
         t.scc_description_level_4, t.sector_description, t.pollutant, 'CAP' AS pol_type, t.pol_desc, t.anals_yr
  FROM template t WHERE t.pollutant IN ('CO', 'NH3', 'SO2')
  UNION ALL
  SELECT t.scc, t.dat_cat_code, t.scc_description_level_1, t.scc_description_level_2, t.scc_description_level_3,
         t.scc_description_level_4, t.sector_description, 'CO2', 'GHG',
         (SELECT min(poldesc) FROM labels WHERE pollutant = 'CO2'), t.anals_yr
  FROM template t WHERE t.pollutant = 'CO'
),
closed_valued AS (
  SELECT *, CASE
    WHEN pollutant = 'CO2' THEN CAST(2778.0 AS DOUBLE) * CAST(0.99 AS DOUBLE) * (CAST(44.0 AS DOUBLE) / CAST(12.0 AS DOUBLE))
    WHEN pollutant = 'CO' AND scc IN ('2285002006', '2285002008', '2285002009')
      THEN CAST(1.28 AS DOUBLE) * CAST(20.8 AS DOUBLE)
    WHEN pollutant = 'CO' AND scc = '2285002007' THEN CAST(1.28 AS DOUBLE) * CAST(18.2 AS DOUBLE)
    WHEN pollutant = 'CO' AND scc = '2285002010' THEN CAST(1.83 AS DOUBLE) * CAST(15.2 AS DOUBLE)
    WHEN pollutant = 'NH3' THEN CAST(1.83e-04 AS DOUBLE) * CAST(453.592 AS DOUBLE)
    WHEN pollutant = 'SO2' THEN CAST(0.1346 AS DOUBLE) * CAST(23809.5 AS DOUBLE) * CAST(0.97 AS DOUBLE)
      * (CAST(64.0 AS DOUBLE) / CAST(32.0 AS DOUBLE))
      * CASE WHEN anals_yr < 2012 THEN CAST(500.0 AS DOUBLE) ELSE CAST(15.0 AS DOUBLE) END * CAST(1e-6 AS DOUBLE)
  END AS em_fac FROM closed
),
rated_valued AS (
  SELECT t.scc, t.dat_cat_code, t.scc_description_level_1, t.scc_description_level_2, t.scc_description_level_3,
         t.scc_description_level_4, t.sector_description, t.pollutant, 'CAP' AS pol_type, t.pol_desc, t.anals_yr,
         c.em_fac
  FROM template t JOIN rate_cells c ON c.scc = t.scc AND c.pollutant = t.pollutant AND c.anals_yr = t.anals_yr
),
cap AS (SELECT * FROM closed_valued UNION ALL SELECT * FROM rated_valued),
profiles AS (SELECT DISTINCT * FROM speciation),
haps AS (
  SELECT s.scc_assignment AS scc, s.data_category_code AS dat_cat_code, s.scc_description_level_1,
         s.scc_description_level_2, s.scc_description_level_3, s.scc_description_level_4, s.sector_description,
         s.output_pollutant_code AS pollutant, 'HAP' AS pol_type, s.output_pollutant_description AS pol_desc,
         c.anals_yr, c.em_fac * s.multiplication_factor AS em_fac
  FROM profiles s JOIN cap c ON c.scc = s.scc_assignment AND c.pollutant = s.input_pollutant_code
       AND c.pol_desc = s.input_pollutant_description
  WHERE c.pollutant IN ('PM25-PRI', 'VOC')
),
lead AS (
  SELECT a.*, '7439921' AS pollutant, 'CAP' AS pol_type, 'Lead' AS pol_desc, c.anals_yr,
         c.em_fac * CAST(8.405e-05 AS DOUBLE) AS em_fac
  FROM cap c JOIN scc_attrs a ON a.scc = c.scc
  WHERE c.pollutant = 'PM10-PRI' AND c.pol_desc = 'PM10 Primary (Filt + Cond)'
),
factors AS (SELECT * FROM cap UNION ALL SELECT * FROM haps UNION ALL SELECT * FROM lead)"""
)

BUILD_EMISSION_FACTORS_SQL = (
    "WITH"
    + FACTORS_CTE
    + f"""
SELECT scc, scc_description_level_4, pollutant, pol_type, anals_yr, {r('em_fac')} AS em_fac FROM factors"""
)


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def method_codes_sql(method_13: list[str], method_8: list[str], method_5: list[str]) -> str:
    """Method code per distinct pollutant of the factor table, for the given code lists."""
    code = (
        f"CASE WHEN pollutant IN ({_quoted(method_13)}) THEN '13' "
        f"WHEN pollutant IN ({_quoted(method_8)}) THEN '8' "
        f"WHEN pollutant IN ({_quoted(method_5)}) THEN '5' END"
    )
    return (
        "WITH"
        + FACTORS_CTE
        + f"""
SELECT pollutant, {code} AS method, ({code}) IS NULL AS error FROM (SELECT DISTINCT pollutant FROM factors)"""
    )

METHOD_CODES_SQL = method_codes_sql(C.METHOD_13_POLLUTANTS, C.METHOD_8_POLLUTANTS, C.METHOD_5_POLLUTANTS)
