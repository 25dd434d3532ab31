"""DuckDB reference queries for testing the streaming jobs' results at the end of the feed."""

from blotter.plans.assaults_sql import build_age_group_counts_sql, build_victims_sql
from blotter.plans.closure_sql import closure_rates, top_areas
from blotter.plans.common_sql import INCIDENT_COLUMNS, LATEST_MESSAGES, cases
from blotter.plans.weapons_sql import mean_distances, station_distances

_MESSAGES = cases("(SELECT DISTINCT ON (message_id) * FROM incident_feed)")

LANDED_MESSAGES = f"""
SELECT message_id, revised_at, received_at, {INCIDENT_COLUMNS}, reported_at FROM {_MESSAGES}
"""

LIVE_ASSAULT_AGE_GROUPS = build_age_group_counts_sql(build_victims_sql(LATEST_MESSAGES))

LIVE_CLOSURE_TOP_AREAS = top_areas(closure_rates(LATEST_MESSAGES))

LIVE_WEAPON_STATION_DISTANCE = mean_distances(station_distances(LATEST_MESSAGES))

DAILY_AREA_ACTIVITY = f"""
SELECT revised_at::DATE AS revised_day, area, count(*) AS messages,
       count(DISTINCT report_no) AS reports, count(*) FILTER (closed) AS closed_messages,
       count(*) FILTER (received_at > revised_at + INTERVAL 48 HOUR) AS late_messages
FROM {_MESSAGES} GROUP BY 1, 2
"""

CASE_HISTORY = f"""
SELECT report_no, count(*) AS messages, last(status ORDER BY revised_at, message_id) AS status,
       min(revised_at) AS first_revised_at, min(revised_at) FILTER (closed) AS first_closed_at,
       count(*) FILTER (was_closed AND NOT closed) AS reopenings
FROM (
    SELECT *,
           lag(closed) OVER (PARTITION BY report_no ORDER BY revised_at, message_id) AS was_closed
    FROM {_MESSAGES}
)
GROUP BY 1
"""

MONTHLY_PARTS = f"""
SELECT date_trunc('month', received_at)::DATE AS received_month,
       count(DISTINCT received_at::DATE) AS deliveries, count(*) AS messages,
       count(DISTINCT report_no) AS reports, min(revised_at) AS first_revised_at,
       max(revised_at) AS last_revised_at
FROM {_MESSAGES} GROUP BY 1
"""
