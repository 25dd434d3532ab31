"""DuckDB reference queries for testing the spike alerts and the open case backlog."""

from blotter.plans.common_sql import CASES, cases

OFFENCE_SPIKE_ALERTS = f"""
WITH weekly AS MATERIALIZED (
    SELECT area, crm_cd_desc, date_trunc('week', reported_at)::DATE AS week_start,
           count(DISTINCT report_no) AS reports
    FROM {CASES} WHERE reported_at IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT own.*, coalesce(sum(past.reports), 0) AS total,
           coalesce(sum(past.reports * past.reports), 0) AS squares
    FROM weekly own LEFT JOIN weekly past
        ON own.area IS NOT DISTINCT FROM past.area
        AND own.crm_cd_desc IS NOT DISTINCT FROM past.crm_cd_desc
        AND own.week_start - past.week_start BETWEEN 7 AND 364
    WHERE own.reports >= 3 AND own.week_start - 364 >= (SELECT min(week_start) FROM weekly)
    GROUP BY ALL
)
SELECT area, crm_cd_desc, week_start, reports, total / 52 AS baseline_mean,
       sqrt(52 * squares - total * total) / 52 AS baseline_sd
FROM sums WHERE 52 * reports - total > 3 * sqrt(52 * squares - total * total)
"""

OPEN_CASE_BACKLOG = f"""
WITH days AS (SELECT DISTINCT revised_at::DATE AS backlog_day FROM incident_feed),
stored AS MATERIALIZED (SELECT report_no, area, closed, reported_at FROM {CASES}),
revised AS MATERIALIZED (
    SELECT backlog_day, report_no, area, closed, reported_at
    FROM days JOIN {cases("incident_feed")} ON revised_at::DATE <= backlog_day
    QUALIFY row_number() OVER (
        PARTITION BY backlog_day, report_no ORDER BY revised_at DESC, message_id DESC) = 1
), states AS (
    FROM revised
    UNION ALL FROM (FROM days, stored) ANTI JOIN revised USING (backlog_day, report_no)
    UNION ALL SELECT backlog_day, NULL, area, true, NULL
    FROM days, (SELECT area FROM stored UNION SELECT area FROM incident_feed)
)
SELECT backlog_day, area, count(*) FILTER (NOT closed) AS open_cases,
       avg(backlog_day - reported_at::DATE) FILTER (NOT closed) AS mean_age_days
FROM states GROUP BY 1, 2
"""
