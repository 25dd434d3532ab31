"""DuckDB reference queries used to test the weapon reports."""

from blotter.plans.common_sql import (
    CODES,
    FLAGGED_CASES,
    STORED_INCIDENTS,
    flagged_cases,
    haversine,
    is_mappable,
    is_usable,
)
from blotter.plans.stations_sql import BOTH_USABLE, KM_TO_STATION


def station_distances(
    incidents: str = STORED_INCIDENTS, stations: str = "stations"
) -> str:
    """Build a subquery joining weapon incidents to their area's stations.

    Both the incident and the station must have usable coordinates.
    """
    return f"""(
    SELECT area, trimmed_name, {KM_TO_STATION} AS km
    FROM {flagged_cases(incidents)} JOIN {stations} ON area = prec WHERE armed AND {BOTH_USABLE}
)"""


def mean_distances(pairs: str) -> str:
    """Build a query for the incident-station pair count and mean distance per area name."""
    return f"""
SELECT trimmed_name AS area_name, avg(km) AS mean_km, count(*) AS incidents
FROM {pairs} GROUP BY 1 ORDER BY 3 DESC
"""


WEAPON_STATION_DISTANCE = mean_distances(station_distances())

WEAPON_STATION_DISTANCE_UNFILTERED = f"""
SELECT area_name, avg({KM_TO_STATION}) AS mean_km, count(*) AS incidents
FROM {FLAGGED_CASES} JOIN stations ON area = prec WHERE armed GROUP BY 1 ORDER BY 3 DESC
"""

WEAPON_CODES = f"""
SELECT code, bool_or(description ILIKE '%weapon%') AS mentions_weapon,
       bool_or(description ILIKE '%gun%') AS mentions_gun
FROM {CODES} GROUP BY 1 HAVING mentions_weapon OR mentions_gun
"""

WEAPON_FLAG_INCIDENTS = f"""
SELECT report_no, mocodes, armed::INTEGER AS weapon_involved, weapon_code_count FROM {FLAGGED_CASES}
"""

AREA_YEAR_SCORECARD = f"""
SELECT report_year, area, count(*) AS incidents, avg(closed::INTEGER) AS closed_rate,
       count(*) FILTER (assault) AS assaults, count(*) FILTER (armed) AS weapon_incidents,
       avg(closed::INTEGER) FILTER (armed) AS weapon_closed_rate
FROM {FLAGGED_CASES} GROUP BY 1, 2
"""

NEAREST_STATION_DISTANCE = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS incident, area, lat, lon FROM {FLAGGED_CASES} WHERE armed
), nearest AS (
    SELECT station_id, area, {KM_TO_STATION} AS km FROM numbered, stations WHERE {BOTH_USABLE}
    QUALIFY row_number() OVER (PARTITION BY incident ORDER BY km, station_id) = 1
)
SELECT station_id, count(km) AS incidents, avg(km) AS mean_km,
       count(km) - count(km) FILTER (area = prec) AS other_area
FROM stations LEFT JOIN nearest USING (station_id) WHERE {is_usable("y", "x")} GROUP BY 1
"""

WEAPON_NEAR_REPEATS = f"""
WITH kept AS MATERIALIZED (
    SELECT row_number() OVER () AS incident, report_no, area, lat, lon, reported_at::DATE AS filed
    FROM {FLAGGED_CASES} WHERE armed AND reported_at IS NOT NULL AND {is_mappable("lat", "lon")}
), repeats AS (
    SELECT DISTINCT a.incident
    FROM kept a JOIN kept b ON b.filed BETWEEN a.filed - 7 AND a.filed - 1
    WHERE a.report_no <> b.report_no AND {haversine("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.2
)
SELECT area, count(*) AS incidents, count(repeats.incident) AS near_repeats
FROM kept LEFT JOIN repeats USING (incident) GROUP BY 1
"""

WEAPON_HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT floor(256 * lat)::INTEGER AS cell_row, floor(256 * lon)::INTEGER AS cell_col,
           count(*) AS incidents
    FROM {FLAGGED_CASES} WHERE armed AND {is_mappable("lat", "lon")} GROUP BY 1, 2
), hot AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_row, cell_col) AS cell
    FROM cells WHERE incidents >= 2 * (SELECT avg(incidents) FROM cells)
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM hot a JOIN hot b
      ON b.cell_row BETWEEN a.cell_row - 1 AND a.cell_row + 1 AND abs(a.cell_col - b.cell_col) <= 1
), reachable AS (
    SELECT * FROM touching
    UNION
    SELECT reachable.cell, touching.other FROM reachable JOIN touching
      ON reachable.other = touching.cell
)
SELECT hot.cell_row, hot.cell_col, hot.incidents,
       arg_min(member.cell_row, member.cell) AS cluster_row,
       arg_min(member.cell_col, member.cell) AS cluster_col,
       sum(member.incidents)::BIGINT AS cluster_incidents
FROM hot JOIN reachable USING (cell) JOIN hot member ON member.cell = reachable.other
GROUP BY 1, 2, 3
"""
