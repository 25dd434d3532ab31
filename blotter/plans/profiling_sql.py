"""DuckDB reference queries for testing the data profiling reports."""

from blotter.plans.common_sql import (
    CASES,
    INCIDENT_COLUMNS,
    STORED_INCIDENTS,
    parse_timestamp,
    is_usable,
)
from blotter.schemas import CSV_DATASETS

INCIDENT_QUALITY_PROFILE = f"""
SELECT period, count(report_no) AS total_rows,
       count(report_no) FILTER (reported_at IS NULL) AS bad_date,
       count(report_no) FILTER (age IS NULL) AS bad_age,
       count(report_no) FILTER (age < 0) AS negative_age,
       count(report_no) FILTER (status IS NULL) AS null_status,
       count(report_no) FILTER (len(tokens) = 0) AS no_codes,
       count(report_no) FILTER (lat = 0 AND lon = 0) AS zero_point,
       count(report_no) FILTER (NOT {is_usable("lat", "lon")}) AS unusable_point,
       count(report_no) FILTER (area_name <> trimmed_name) AS padded_name
FROM unnest(['2010s', '2020s']) AS periods(period) LEFT JOIN {CASES} USING (period) GROUP BY 1
"""

REPORT_YEAR_COVERAGE = f"""
SELECT report_year, min(reported_at) AS first_reported, max(reported_at) AS last_reported,
       count(DISTINCT reported_at::DATE)::INTEGER AS report_days
FROM {CASES} WHERE reported_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REPORT_DELAY_BY_AREA = f"""
SELECT area, count(*) AS incidents, avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(incidents + 1) // 2]::INTEGER AS median_days,
       list(delay ORDER BY delay)[(9 * incidents + 9) // 10]::INTEGER AS p90_days
FROM (SELECT area, reported_at::DATE - ({parse_timestamp("date_occ")})::DATE AS delay FROM {CASES})
WHERE delay >= 0 GROUP BY 1
"""

AREA_NAME_AUDIT = f"""
WITH spellings AS (
    SELECT area, area_name, count(*) AS incidents FROM {STORED_INCIDENTS} GROUP BY ALL
), trimmed AS (
    SELECT area, trim(area_name, ' ') AS spelling, sum(incidents) AS uses
    FROM spellings WHERE area_name IS NOT NULL GROUP BY ALL
), names AS (
    SELECT area, lower(spelling) AS folded, sum(uses) AS all_uses,
           first(spelling ORDER BY uses DESC, spelling) AS commonest
    FROM trimmed GROUP BY 1, 2
), usual AS (
    SELECT area, first(commonest ORDER BY all_uses DESC, folded) AS usual_name
    FROM names GROUP BY 1
)
SELECT *, CASE WHEN area IS NULL THEN 'no_number' WHEN area_name IS NULL THEN 'no_name'
               WHEN area_name = usual_name THEN 'usual'
               WHEN trim(area_name, ' ') = usual_name THEN 'padded'
               WHEN lower(trim(area_name, ' ')) = lower(usual_name) THEN 'other_case'
               ELSE 'other_name' END AS verdict
FROM spellings LEFT JOIN usual USING (area)
"""

REPEATED_REPORTS = f"""
SELECT report_no, count(*) FILTER (period = '2010s') AS rows_2010s,
       count(*) FILTER (period = '2020s') AS rows_2020s,
       count(DISTINCT ({INCIDENT_COLUMNS})) AS versions,
       count(DISTINCT closed) = 2 AS closure_differs
FROM {CASES} GROUP BY 1 HAVING count(*) > 1
"""

_SOURCES = {
    **{name: name for name in CSV_DATASETS},
    "incidents_all": f"(SELECT {INCIDENT_COLUMNS} FROM {STORED_INCIDENTS})",
    "census_income": "zip_census JOIN zip_income USING (zip_code)",
}

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, (SELECT count(*) FROM {relation}) AS total_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS distinct_rows"""
    for source, relation in _SOURCES.items()
)
