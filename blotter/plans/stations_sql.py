"""DuckDB reference queries for testing the station reports."""

from blotter.plans.common_sql import (
    CASES,
    STORED_INCIDENTS,
    haversine,
    is_mappable,
    is_usable,
)

KM_TO_STATION = haversine("lat", "lon", "y", "x")
BOTH_USABLE = f"{is_usable('lat', 'lon')} AND {is_usable('y', 'x')}"

INCIDENT_STATION_DISTANCES = f"""
SELECT report_no, station_id, {KM_TO_STATION} AS distance_km, {BOTH_USABLE} AS in_bounds
FROM {STORED_INCIDENTS} JOIN stations ON area = prec
"""

CLOSURE_BY_DISTANCE_BAND = f"""
WITH distances AS (
    SELECT closed,
           (SELECT min({KM_TO_STATION}) FROM stations WHERE prec = area AND {BOTH_USABLE}) AS km
    FROM {CASES}
)
SELECT CASE WHEN km >= 5 THEN '5_up' WHEN km >= 2 THEN '2_to_5' WHEN km >= 1 THEN '1_to_2'
            WHEN km >= 0 THEN 'under_1' ELSE 'unknown' END AS distance_band,
       count(*) AS incidents, avg(closed::INTEGER) AS closed_rate
FROM distances GROUP BY 1
"""

STATION_MATCH_AUDIT = f"""
WITH areas AS (
    SELECT number AS area,
           (SELECT count(*) FROM {STORED_INCIDENTS} i WHERE i.area IS NOT DISTINCT FROM number)
               AS incidents,
           (SELECT count(*) FROM stations WHERE prec IS NOT DISTINCT FROM number) AS station_count,
           (SELECT count(*) FROM stations
            WHERE prec IS NOT DISTINCT FROM number AND {is_usable("y", "x")}) AS usable_stations
    FROM (SELECT area AS number FROM {STORED_INCIDENTS} UNION SELECT prec FROM stations)
)
SELECT *, if(area IS NULL, 0, incidents * station_count) AS matched_rows,
       CASE WHEN area IS NULL THEN 'null_key' WHEN station_count = 0 THEN 'no_station'
            WHEN incidents = 0 THEN 'no_incidents' WHEN station_count > 1 THEN 'multiplied'
            WHEN usable_stations = 0 THEN 'bad_position' ELSE 'ok' END AS verdict
FROM areas
"""


def _relocation_step(step: int) -> str:
    return f"""sites_{step + 1} AS MATERIALIZED (
    SELECT station_id, coalesce(sum(lat * weight) / sum(weight), y) AS y,
           coalesce(sum(lon * weight) / sum(weight), x) AS x,
           coalesce(sum(weight), 0)::BIGINT AS incidents
    FROM sites_{step} LEFT JOIN (
        SELECT lat, lon, weight,
               first(station_id ORDER BY {KM_TO_STATION}, station_id) AS station_id
        FROM places, sites_{step} GROUP BY lat, lon, weight
    ) USING (station_id)
    GROUP BY station_id, y, x
)"""


STATION_RELOCATION = f"""
WITH places AS MATERIALIZED (
    SELECT lat, lon, count(*) AS weight FROM {STORED_INCIDENTS}
    WHERE {is_mappable("lat", "lon")} GROUP BY ALL
), sites_0 AS (
    SELECT station_id, y, x FROM stations WHERE {is_mappable("y", "x")}
), {", ".join(map(_relocation_step, range(10)))}
SELECT station_id, y AS site_lat, x AS site_lon, incidents FROM sites_10
"""
