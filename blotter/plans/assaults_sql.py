"""DuckDB reference queries for testing the assault reports."""

from blotter.plans.common_sql import STORED_INCIDENTS, cases


def build_victims_sql(incidents: str = STORED_INCIDENTS, kept: str = "age >= 0") -> str:
    """The aggravated assaults with their victim's age group."""
    return f"""(
    SELECT *, CASE WHEN age >= 65 THEN 'Elderly' WHEN age >= 25 THEN 'Adults'
                   WHEN age >= 18 THEN 'Youngsters' ELSE 'Children' END AS age_group
    FROM {cases(incidents)} WHERE assault AND {kept}
)"""


def build_age_group_counts_sql(victims_sql: str) -> str:
    """Build a query that counts victims per age group."""
    return f"SELECT age_group, count(*) AS incidents FROM {victims_sql} GROUP BY ALL ORDER BY 2 DESC"


ASSAULT_AGE_GROUPS = build_age_group_counts_sql(build_victims_sql())

ASSAULT_AGE_GROUPS_SIGNED = build_age_group_counts_sql(
    build_victims_sql(kept="age IS NOT NULL")
)

ASSAULT_VICTIMS_LABELLED = (
    f"SELECT report_no, crm_cd_desc, age, age_group FROM {build_victims_sql()}"
)

ASSAULT_AGE_TREND = f"""
SELECT report_year, age_group, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY report_year) AS year_share
FROM {build_victims_sql()} GROUP BY report_year, age_group
"""
