"""Reference SQL (DuckDB) of the queries that read the earlier submissions.

The nonpoint submission's lines are split into tags with regular expressions, and
each record takes the latest county, SCC, period and year seen before it
(``last_value ... IGNORE NULLS`` over the document order).
"""

from __future__ import annotations

from tracktally.plans.factor_sql import FACTORS_CTE
from tracktally.plans.inventory_sql import ACTIVITY_CTE
from tracktally.plans.publish import sig_sql as r


def _decoded(x: str) -> str:
    out = x
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")]:
        out = f"replace({out}, '{ent}', '{ch}')"
    return f"regexp_replace({out}, '^\\s+|\\s+$', '', 'g')"


PRIOR_CTE = f"""
prior_lines AS (
  SELECT DISTINCT line_no, line FROM source_files WHERE path = 'prior_submission_2019.xml'
),
prior_tag_lists AS (
  SELECT line_no, regexp_extract_all(line, '<[^>]+>[^<]*') AS toks FROM prior_lines
),
prior_tags AS (
  SELECT CAST(line_no AS BIGINT) * 1000 + (i - 1) AS ord,
         regexp_extract(toks[i], '^</?(?:[A-Za-z0-9_.-]+:)?([A-Za-z0-9_.-]+)', 1) AS name,
         {_decoded("regexp_extract(toks[i], '>([^<]*)$', 1)")} AS text
  FROM prior_tag_lists, range(1, len(toks) + 1) t(i)
  WHERE NOT starts_with(toks[i], '</')
),
prior_kept AS (
  SELECT * FROM prior_tags
  WHERE name IN ('ReportingPeriodEmissions', 'EmissionsYear', 'StateAndCountyFIPSCode', 'SourceClassificationCode',
                 'ReportingPeriodTypeCode', 'PollutantCode', 'TotalEmissions', 'EmissionsUnitofMeasureCode',
                 'EmissionCalculationMethodCode')
),
prior_carried AS (
  SELECT *,
    last_value(CASE WHEN name = 'ReportingPeriodEmissions' THEN ord END IGNORE NULLS) OVER w AS record,
    last_value(CASE WHEN name = 'EmissionsYear' THEN text END IGNORE NULLS) OVER w AS year,
    last_value(CASE WHEN name = 'StateAndCountyFIPSCode' THEN text END IGNORE NULLS) OVER w AS county,
    last_value(CASE WHEN name = 'SourceClassificationCode' THEN text END IGNORE NULLS) OVER w AS scc,
    last_value(CASE WHEN name = 'ReportingPeriodTypeCode' THEN text END IGNORE NULLS) OVER w AS period
  FROM prior_kept
  WINDOW w AS (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
prior AS (
  SELECT TRY_CAST(min(year) AS INTEGER) AS year, TRY_CAST(min(county) AS INTEGER) AS stcntyfips, min(scc) AS scc,
         min(period) AS period,
         max(CASE WHEN name = 'PollutantCode' THEN text END) AS pollutant,
         TRY_CAST(max(CASE WHEN name = 'TotalEmissions' THEN text END) AS DOUBLE) AS tons,
         max(CASE WHEN name = 'EmissionsUnitofMeasureCode' THEN text END) AS unit,
         max(CASE WHEN name = 'EmissionCalculationMethodCode' THEN text END) AS method
  FROM prior_carried
  WHERE record IS NOT NULL
    AND name IN ('ReportingPeriodEmissions', 'PollutantCode', 'TotalEmissions', 'EmissionsUnitofMeasureCode',
                 'EmissionCalculationMethodCode')
  GROUP BY record
)"""

SCAN_PRIOR_SUBMISSION_SQL = (
    "WITH"
    + PRIOR_CTE
    + f"""
SELECT year, stcntyfips, scc, period, pollutant, {r('tons')} AS tons, unit, method FROM prior"""
)



def _each(text: str, tag: str) -> str:
    return f"unnest(regexp_extract_all({text}, '(?s)<(?:\\w+:)?{tag}>.*?</(?:\\w+:)?{tag}>'))"


def _value(text: str, tag: str) -> str:
    return f"nullif(regexp_extract({text}, '<(?:\\w+:)?{tag}>\\s*([^<]*?)\\s*</', 1), '')"


SCAN_POINT_SUBMISSION_SQL = f"""WITH
yard_lines AS (SELECT DISTINCT path, line_no, line FROM yard_submission_files),
docs AS (SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS doc FROM yard_lines GROUP BY path),
sites AS (SELECT {_value('doc', 'EmissionsYear')} AS year, {_each('doc', 'FacilitySite')} AS site FROM docs),
processes AS (SELECT year, site, {_each('site', 'UnitEmissionsProcess')} AS process FROM sites),
periods AS (SELECT year, site, process, {_each('process', 'ReportingPeriod')} AS period FROM processes),
records AS (SELECT year, site, process, period, {_each('period', 'ReportingPeriodEmissions')} AS record FROM periods)
SELECT CAST(year AS INTEGER) AS year, CAST({_value('site', 'StateAndCountyFIPSCode')} AS INTEGER) AS stcntyfips,
       CAST({_value('site', 'FacilitySiteIdentifier')} AS BIGINT) AS eis_facility_id,
       {_value('process', 'SourceClassificationCode')} AS scc, {_value('period', 'ReportingPeriodTypeCode')} AS period,
       {_value('record', 'PollutantCode')} AS pollutant, CAST({_value('record', 'TotalEmissions')} AS DOUBLE) AS tons,
       {_value('record', 'EmissionsUnitofMeasureCode')} AS unit,
       {_value('record', 'EmissionCalculationMethodCode')} AS method
FROM records"""

FUEL_FROM_SUBMISSION_SQL = (
    "WITH"
    + PRIOR_CTE
    + ","
    + ACTIVITY_CTE
    + f""",
sub AS (
  SELECT scc, sum(tons) * CAST(907185.0 AS DOUBLE)
           / (CAST(2778.0 AS DOUBLE) * CAST(0.99 AS DOUBLE) * (CAST(44.0 AS DOUBLE) / CAST(12.0 AS DOUBLE)))
           AS gallons_sub
  FROM prior WHERE period = 'A' AND pollutant = 'CO2' GROUP BY scc
),
sub_year AS (SELECT max(year) AS year FROM prior),
raw AS (
  SELECT scc, sum(gallons) AS gallons_raw FROM (
    SELECT scc, year, gallons FROM scc_rows WHERE scc <> '2285002010'
    UNION ALL
    SELECT '2285002010', year, gallons FROM yard_fuel
  ) WHERE year IN (SELECT year FROM sub_year) GROUP BY scc
)
SELECT coalesce(s.scc, w.scc) AS scc, {r('s.gallons_sub')} AS gallons_sub, {r('w.gallons_raw')} AS gallons_raw,
       {r('s.gallons_sub / nullif(w.gallons_raw, 0)')} AS ratio,
       coalesce(abs(s.gallons_sub / nullif(w.gallons_raw, 0) - 1) <= 0.1, false) AS ok
FROM sub s FULL JOIN raw w ON w.scc = s.scc"""
)

RECONCILE_POLLUTANTS_SQL = (
    "WITH"
    + PRIOR_CTE
    + ","
    + FACTORS_CTE
    + """,
computed AS (SELECT DISTINCT pollutant FROM factors),
prior_a AS (SELECT DISTINCT pollutant FROM prior WHERE period = 'A'),
prior_o3d AS (SELECT DISTINCT pollutant FROM prior WHERE period = 'O3D')
SELECT 'A' AS period, pollutant, pollutant NOT IN (SELECT pollutant FROM prior_a WHERE pollutant IS NOT NULL) AS added
FROM computed
UNION ALL
SELECT 'O3D', pollutant, false FROM prior_o3d WHERE pollutant IN ('NOX', 'CO', 'VOC')"""
)
