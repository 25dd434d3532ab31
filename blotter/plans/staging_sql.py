"""DuckDB reference queries for testing the staged tables."""

from blotter.plans.common_sql import CODES, decimal, integer
from blotter.schemas import CSV_DATASETS, INCIDENT_TABLES, TABLES

_FIELD = '"(?:[^"]|"")*"|[^",]*'

SPLIT_LINES = f"""(
    SELECT *, regexp_full_match(line, ' *') AS blank,
           NOT blank AND regexp_full_match(line, '({_FIELD})(,({_FIELD}))*') AS readable,
           list_transform(
               regexp_extract_all(',' || line, ',({_FIELD})', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields
    FROM csv_lines
)"""

HEADERS = f"""(
    SELECT file_id, fields AS headings,
           list_transform(fields, lambda f: lower(trim(f, ' '))) AS spaced_names,
           list_transform(fields, lambda f: replace(lower(trim(f, ' ')), ' ', '_')) AS names
    FROM {SPLIT_LINES} WHERE line_no = 1 AND readable
)"""


def field_text(column: str, spaced_only: bool = False) -> str:
    """Build a SQL expression that extracts a column's raw text from a line joined to its header."""
    header_col, header_name = (
        ("spaced_names", column.replace("_", " ")) if spaced_only else ("names", column)
    )
    return f"nullif(fields[list_position({header_col}, '{header_name}')], '')"


def records(dataset: str, spaced_only: bool = False) -> str:
    """Build a query that parses a dataset's CSV lines into typed records."""
    parsers = {"bigint": integer, "double": decimal, "string": str}
    columns = ",\n".join(
        f"{parsers[field.dataType.simpleString()](field_text(field.name, spaced_only))}"
        f" AS {field.name}"
        for field in TABLES[dataset]
    )
    return f"""
SELECT line_id, {columns} FROM {SPLIT_LINES} JOIN {HEADERS} USING (file_id)
WHERE dataset = '{dataset}' AND line_no <> 1 AND readable
"""


STAGED_INCIDENTS = " UNION ALL ".join(
    f"SELECT line_id, '{name}' AS dataset, * EXCLUDE (line_id) FROM ({records(name)})"
    for name in INCIDENT_TABLES
)

STAGED_STATIONS = records("stations")

STAGED_INCOME = records("zip_income")

STAGED_CENSUS = records("zip_census")

STAGED_CODES = f"SELECT * FROM {CODES}"

STAGING_COUNTS = f"""
SELECT source, count(line_id) AS lines_read,
       count(headings) FILTER (line_no <> 1 AND readable) AS rows_written
FROM unnest({list(CSV_DATASETS)}) AS sources(source)
LEFT JOIN ({SPLIT_LINES} LEFT JOIN {HEADERS} USING (file_id)) ON dataset = source
GROUP BY source
UNION ALL
SELECT 'mo_codes', count(*), count(*) FROM mo_code_lines
"""
