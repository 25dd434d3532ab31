"""DuckDB reference queries for testing the incident history and closure totals."""

from blotter.plans.common_sql import (
    CASES,
    INCIDENT_COLUMNS,
    LATEST_MESSAGES,
    STORED_INCIDENTS,
    cases,
)

INCIDENT_HISTORY = (
    f"SELECT period, reported_at, report_year, {INCIDENT_COLUMNS} FROM {CASES}"
)

MERGED_HISTORY = f"""
SELECT {INCIDENT_COLUMNS}, NULL::BIGINT AS message_id, 'kept' AS origin
FROM {STORED_INCIDENTS} WHERE report_no NOT IN (SELECT report_no FROM incident_feed)
UNION ALL
SELECT {INCIDENT_COLUMNS}, message_id,
       if(report_no IN (SELECT report_no FROM {STORED_INCIDENTS}), 'updated', 'inserted')
FROM {LATEST_MESSAGES}
"""

REFRESHED_CLOSURE_RATES = f"""
SELECT report_year, trimmed_name AS area_name,
       count(*) FILTER (NOT merged) AS incidents_before,
       count(*) FILTER (NOT merged AND closed) AS closed_before,
       count(*) FILTER (merged) AS incidents,
       count(*) FILTER (merged AND closed) AS closed_cases,
       avg(closed::INTEGER) FILTER (merged) AS closed_rate
FROM (
    SELECT report_year, trimmed_name, closed, false AS merged FROM {CASES}
    UNION ALL
    SELECT report_year, trimmed_name, closed, true FROM {cases(f"({MERGED_HISTORY})")}
)
GROUP BY 1, 2
"""
