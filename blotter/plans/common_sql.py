"""DuckDB fragments shared by the ``*_sql`` modules.

They restate the rules by other means than the jobs use, so that the tests compare two
independent readings. Upper-case names are subqueries; the functions build expressions.
"""

INCIDENT_COLUMNS = """report_no, date_rptd, date_occ, area, area_name, crm_cd_desc, mocodes,
    vict_age, vict_sex, premis_desc, status, address, lat, lon"""

STORED_INCIDENTS = f"""(
    SELECT '2010s' AS period, {INCIDENT_COLUMNS} FROM incidents_2010s
    UNION ALL
    SELECT '2020s' AS period, {INCIDENT_COLUMNS} FROM incidents_2020s
)"""

LATEST_MESSAGES = """(
    SELECT * FROM incident_feed
    QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY revised_at DESC, message_id DESC) = 1
)"""

CODES = """(
    SELECT line_no, split_part(line, ' ', 1) AS code,
           CASE WHEN contains(line, ' ') THEN substr(line, strpos(line, ' ') + 1) END AS description
    FROM mo_code_lines
)"""


def integer(text: str, data_type: str = "BIGINT") -> str:
    """A strictly parsed whole number."""
    digits = f"regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {digits} THEN TRY_CAST({text} AS {data_type}) END"


def decimal(text: str) -> str:
    """A strictly parsed decimal number."""
    digits = rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    return f"CASE WHEN {digits} THEN TRY_CAST({text} AS DOUBLE) END"


def parse_timestamp(text: str) -> str:
    """A time that, written out again, is the text it was parsed from."""
    layout = "'%m/%d/%Y %I:%M:%S %p'"
    parsed = f"try_strptime(upper({text}), {layout})"
    faithful = f"strftime({parsed}, {layout}) = upper({text}) AND year({parsed}) > 0"
    return f"CASE WHEN {faithful} THEN {parsed} END"


def is_usable(lat: str, lon: str) -> str:
    """Whether a position is finite and on the city's side of the globe."""
    finite = f"isfinite({lat}) AND isfinite({lon})"
    return f"coalesce({finite} AND {lat} > 10 AND {lon} < -100, false)"


def is_mappable(lat: str, lon: str) -> str:
    """Whether a usable position is a real coordinate."""
    return f"({is_usable(lat, lon)} AND {lat} <= 90 AND {lon} >= -180)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle kilometres; null unless all coordinates are finite."""
    finite = " AND ".join(f"isfinite({value})" for value in (lat1, lon1, lat2, lon2))
    spread = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return f"CASE WHEN {finite} THEN 2 * 6371 * asin(sqrt(least(1, greatest(0, {spread})))) END"


def cases(incidents: str = STORED_INCIDENTS) -> str:
    """Incident rows with what the rules make of them."""
    age = integer(r"regexp_replace(vict_age, '[\t-\r]', ' ', 'g')", "INTEGER")
    return rf"""(
    SELECT *, {parse_timestamp("date_rptd")} AS reported_at,
           year(reported_at)::INTEGER AS report_year,
           trim(area_name, ' ') AS trimmed_name,
           coalesce(status <> 'UNK' AND status <> 'IC', false) AS closed,
           coalesce(crm_cd_desc LIKE '%AGGRAVATED ASSAULT%', false) AS assault,
           {age} AS age,
           list_distinct(regexp_extract_all(coalesce(mocodes, ''), '[^ \t-\r]+')) AS tokens
    FROM {incidents}
)"""


def flagged_cases(incidents: str = STORED_INCIDENTS) -> str:
    """Cases with their number of distinct weapon codes."""
    listed = f"""SELECT coalesce(list(code), []) FROM {CODES}
        WHERE description ILIKE '%weapon%' OR description ILIKE '%gun%'"""
    return f"""(
    SELECT *, len(list_intersect(tokens, listed))::INTEGER AS weapon_code_count,
           list_has_any(tokens, listed) AS armed
    FROM (SELECT *, ({listed}) AS listed FROM {cases(incidents)})
)"""


CASES = cases()
FLAGGED_CASES = flagged_cases()
