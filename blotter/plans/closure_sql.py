"""DuckDB reference queries for testing the closure reports."""

from blotter.plans.common_sql import CASES, STORED_INCIDENTS, cases


def closure_rates(incidents: str = STORED_INCIDENTS, name: str = "trimmed_name") -> str:
    """Build a query for the case count, closed case count and closure rate per year and area."""
    return f"""
SELECT report_year, {name} AS area_name, count(*) AS incidents,
       count(*) FILTER (closed) AS closed_cases, closed_cases / incidents AS closed_rate
FROM {cases(incidents)} GROUP BY 1, 2
"""


def ranked_areas(rates_sql: str) -> str:
    """Build a query that ranks areas by closure rate within each year."""
    return f"""
SELECT report_year, area_name, closed_rate,
       row_number() OVER (PARTITION BY report_year
                          ORDER BY closed_rate DESC, area_name NULLS FIRST)::INTEGER AS area_rank
FROM ({rates_sql})
"""


def top_areas(rates_sql: str) -> str:
    """Build a query for the top three areas per year."""
    return f"{ranked_areas(rates_sql)} QUALIFY area_rank <= 3 ORDER BY 1 NULLS FIRST, 4"


CLOSURE_RATE_BY_AREA_YEAR = closure_rates()

CLOSURE_TOP_AREAS = top_areas(closure_rates())

CLOSURE_TOP_AREAS_RAW_NAMES = top_areas(closure_rates(name="area_name"))

CLOSURE_TOP_AREAS_ROUNDED = top_areas(rf"""
WITH lenient AS (
    SELECT split_part(regexp_extract(date_rptd, '[^ \t-\r]+'), '/', 3) AS piece,
           regexp_replace(area_name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS area_name,
           status IS NULL OR status NOT IN ('UNK', 'IC') AS closed
    FROM {STORED_INCIDENTS}
), totals AS (
    SELECT CASE WHEN regexp_full_match(piece, '[0-9]{{1,9}}') THEN piece::INT END AS report_year,
           area_name, count(*) AS cases, 100000 * count(*) FILTER (closed) AS scaled
    FROM lenient GROUP BY 1, 2
)
SELECT report_year, area_name, scaled // cases AS whole, 2 * (scaled % cases) AS twice_rest,
       (whole + CASE WHEN twice_rest = cases THEN whole % 2 ELSE (twice_rest > cases)::INTEGER END)
           / 100000 AS closed_rate
FROM totals
""")

CLOSURE_TOP_AREAS_CONFIDENT = f"""
WITH bounded AS (
    SELECT *, if(closed_cases = 0, 0,
                 (2 * closed_cases + 1.96 ** 2
                  - 1.96 * sqrt(1.96 ** 2 + 4 * closed_cases * (1 - closed_rate)))
                 / (2 * (incidents + 1.96 ** 2))) AS rate_floor
    FROM ({closure_rates()})
)
SELECT *, row_number() OVER (PARTITION BY report_year
                             ORDER BY rate_floor DESC, area_name NULLS FIRST)::INTEGER AS area_rank
FROM bounded QUALIFY area_rank <= 3
"""

CLOSURE_RATE_MIX_ADJUSTED = f"""
SELECT trimmed_name AS area_name, count(*) AS incidents, count(*) FILTER (closed) AS closed_cases,
       sum(chance) AS expected_closed, closed_cases / nullif(expected_closed, 0) AS closure_ratio
FROM (SELECT *, avg(closed::INTEGER) OVER (PARTITION BY crm_cd_desc) AS chance FROM {CASES})
GROUP BY 1
"""

CLOSURE_RATE_CHANGE = f"""
WITH ranked AS ({ranked_areas(closure_rates())})
SELECT present.*, present.closed_rate - past.closed_rate AS rate_change,
       past.area_rank AS previous_rank
FROM ranked present LEFT JOIN ranked past
  ON past.report_year = present.report_year - 1
 AND past.area_name IS NOT DISTINCT FROM present.area_name
WHERE present.report_year IS NOT NULL
"""

TOP_OFFENCES_PER_AREA = f"""
SELECT trimmed_name AS area_name,
       row_number() OVER (PARTITION BY trimmed_name
                          ORDER BY count(*) DESC, crm_cd_desc)::INTEGER AS offence_rank,
       crm_cd_desc, count(*) AS incidents, avg(closed::INTEGER) AS closed_rate
FROM {CASES} WHERE length(crm_cd_desc) > 0
GROUP BY trimmed_name, crm_cd_desc QUALIFY offence_rank <= 3
"""

STATUS_COUNTS = f"""
SELECT status, count(*) AS incidents, closed AS is_closed FROM {CASES} GROUP BY ALL
"""
