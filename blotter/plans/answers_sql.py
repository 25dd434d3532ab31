"""DuckDB reference queries used to test the combined results of the four analysis questions."""

from blotter.plans.assaults_sql import build_age_group_counts_sql, build_victims_sql
from blotter.plans.closure_sql import closure_rates, top_areas
from blotter.plans.common_sql import STORED_INCIDENTS
from blotter.plans.income_sql import matched_incomes
from blotter.plans.staging_sql import (
    STAGED_CENSUS,
    STAGED_INCIDENTS,
    STAGED_INCOME,
    STAGED_STATIONS,
)
from blotter.plans.weapons_sql import mean_distances, station_distances


def _answers(incidents: str, stations: str, census: str, income: str) -> str:
    return f"""
SELECT 'assault_age_groups' AS question, age_group AS label, NULL::INTEGER AS report_year,
       NULL::INTEGER AS area_rank, incidents, NULL::DOUBLE AS measure
FROM ({build_age_group_counts_sql(build_victims_sql(incidents))})
UNION ALL
SELECT 'closure_top_areas', area_name, report_year, area_rank, NULL, closed_rate
FROM ({top_areas(closure_rates(incidents))})
UNION ALL
SELECT 'income_per_person', zip_code::VARCHAR, NULL, NULL, NULL, income_per_person
FROM {matched_incomes(census, income)}
UNION ALL
SELECT 'weapon_station_distance', area_name, NULL, NULL, incidents, mean_km
FROM ({mean_distances(station_distances(incidents, stations))})
"""


ALL_ANSWERS = _answers(STORED_INCIDENTS, "stations", "zip_census", "zip_income")

ANSWERS_FROM_RAW_FILES = f"""
WITH staged_incidents AS MATERIALIZED ({STAGED_INCIDENTS}), staged_stations AS ({STAGED_STATIONS}),
     staged_census AS ({STAGED_CENSUS}), staged_income AS ({STAGED_INCOME})
{_answers("staged_incidents", "staged_stations", "staged_census", "staged_income")}
"""
