"""DuckDB reference queries for testing the raw CSV data quality checks."""

from blotter.plans.common_sql import decimal, integer, parse_timestamp
from blotter.plans.staging_sql import HEADERS, SPLIT_LINES, field_text
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_TABLES

CSV_SCHEMA_INFERENCE = f"""
WITH headings AS (
    SELECT file_id, generate_subscripts(headings, 1)::INTEGER AS column_no,
           unnest(headings) AS column_name
    FROM {HEADERS}
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM {SPLIT_LINES} WHERE line_no <> 1 AND readable
)
SELECT headings.*, count(cell) AS value_count,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count({integer("cell", "INTEGER")}) THEN 'int'
                        WHEN count({integer("cell")}) THEN 'bigint'
                        WHEN count({decimal("cell")}) THEN 'double'
                        ELSE 'string' END AS inferred_type
FROM headings LEFT JOIN (FROM cells WHERE cell <> '') USING (file_id, column_no)
GROUP BY 1, 2, 3
"""

CSV_HEADER_AUDIT = f"""
WITH files AS (
    SELECT file_id, coalesce(names, []) AS found, {list(INCIDENT_COLUMNS)} AS expected
    FROM csv_lines LEFT JOIN {HEADERS} USING (file_id)
    WHERE line_no = 1 AND dataset IN {INCIDENT_TABLES}
)
SELECT DISTINCT file_id, column_name,
       list_position(expected, column_name) AS expected_no,
       list_position(found, column_name) AS found_no,
       CASE WHEN found_no = expected_no THEN 'in_place' WHEN found_no <> expected_no THEN 'moved'
            WHEN found_no IS NULL THEN 'missing' ELSE 'extra' END AS verdict
FROM (SELECT *, unnest(expected || found) AS column_name FROM files)
WHERE column_name <> ''
"""

INCIDENT_CSV_VALIDATION = f"""
SELECT line_id, file_id,
       CASE WHEN blank THEN 'blank'
            WHEN headings IS NULL THEN 'no_header'
            WHEN NOT readable THEN 'bad_quotes'
            WHEN len(fields) <> len(headings) THEN 'field_count'
            WHEN {integer(field_text("report_no", spaced_only=True))} IS NULL THEN 'bad_report_no'
            WHEN {integer(field_text("area", spaced_only=True))} IS NULL THEN 'bad_area'
            WHEN {parse_timestamp(field_text("date_rptd", spaced_only=True))} IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM {SPLIT_LINES} LEFT JOIN {HEADERS} USING (file_id)
WHERE line_no <> 1 AND dataset IN {INCIDENT_TABLES}
"""
