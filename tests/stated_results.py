"""Maps each job with an exact expected result to its DuckDB reference query."""

from blotter.plans import (
    answers,
    answers_sql,
    assaults,
    assaults_sql,
    caseload,
    caseload_sql,
    closure,
    closure_sql,
    csv_audits,
    csv_audits_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    income,
    income_sql,
    method_codes,
    method_codes_sql,
    profiling,
    profiling_sql,
    staging,
    staging_sql,
    stations,
    stations_sql,
    weapons,
    weapons_sql,
)
from blotter.streaming import activity, case_history, landing, live_reports, results_sql

REFERENCE_QUERIES = {
    staging.ingest_all_sources: staging_sql.STAGING_COUNTS,
    staging.ingest_incident_csv: staging_sql.STAGED_INCIDENTS,
    staging.ingest_station_csv: staging_sql.STAGED_STATIONS,
    staging.ingest_income_csv: staging_sql.STAGED_INCOME,
    staging.ingest_census_csv: staging_sql.STAGED_CENSUS,
    staging.ingest_mo_codes: staging_sql.STAGED_CODES,
    answers.raw_files_to_answers: answers_sql.ANSWERS_FROM_RAW_FILES,
    answers.answer_all_questions: answers_sql.ALL_ANSWERS,
    csv_audits.csv_schema_inference: csv_audits_sql.CSV_SCHEMA_INFERENCE,
    csv_audits.csv_header_audit: csv_audits_sql.CSV_HEADER_AUDIT,
    csv_audits.incident_csv_validation: csv_audits_sql.INCIDENT_CSV_VALIDATION,
    assaults.assault_age_groups: assaults_sql.ASSAULT_AGE_GROUPS,
    assaults.assault_age_groups_signed: assaults_sql.ASSAULT_AGE_GROUPS_SIGNED,
    assaults.assault_age_groups_python_rule: assaults_sql.ASSAULT_AGE_GROUPS,
    assaults.assault_victims_labelled: assaults_sql.ASSAULT_VICTIMS_LABELLED,
    assaults.assault_age_trend: assaults_sql.ASSAULT_AGE_TREND,
    closure.closure_top_areas: closure_sql.CLOSURE_TOP_AREAS,
    closure.closure_top_areas_sql: closure_sql.CLOSURE_TOP_AREAS_RAW_NAMES,
    closure.closure_top_areas_rounded: closure_sql.CLOSURE_TOP_AREAS_ROUNDED,
    closure.closure_top_areas_confident: closure_sql.CLOSURE_TOP_AREAS_CONFIDENT,
    closure.closure_rate_mix_adjusted: closure_sql.CLOSURE_RATE_MIX_ADJUSTED,
    closure.closure_rate_by_area_year: closure_sql.CLOSURE_RATE_BY_AREA_YEAR,
    closure.closure_rate_change: closure_sql.CLOSURE_RATE_CHANGE,
    closure.top_offences_per_area: closure_sql.TOP_OFFENCES_PER_AREA,
    closure.status_counts: closure_sql.STATUS_COUNTS,
    caseload.offence_spike_alerts: caseload_sql.OFFENCE_SPIKE_ALERTS,
    caseload.open_case_backlog: caseload_sql.OPEN_CASE_BACKLOG,
    income.income_per_person: income_sql.INCOME_PER_PERSON,
    income.income_per_person_rounded: income_sql.INCOME_PER_PERSON_ROUNDED,
    income.income_per_person_from_csv: income_sql.INCOME_PER_PERSON_FROM_CSV,
    income.zip_income_lookup: income_sql.ZIP_INCOME_LOOKUP,
    income.top_income_zips: income_sql.TOP_INCOME_ZIPS,
    income.income_bands: income_sql.INCOME_BANDS,
    income.zip_match_audit: income_sql.ZIP_MATCH_AUDIT,
    weapons.weapon_station_distance: weapons_sql.WEAPON_STATION_DISTANCE,
    weapons.weapon_station_distance_unfiltered: weapons_sql.WEAPON_STATION_DISTANCE_UNFILTERED,
    weapons.weapon_codes: weapons_sql.WEAPON_CODES,
    weapons.weapon_flag_incidents: weapons_sql.WEAPON_FLAG_INCIDENTS,
    weapons.area_year_scorecard: weapons_sql.AREA_YEAR_SCORECARD,
    weapons.nearest_station_distance: weapons_sql.NEAREST_STATION_DISTANCE,
    weapons.weapon_near_repeats: weapons_sql.WEAPON_NEAR_REPEATS,
    weapons.weapon_hotspot_clusters: weapons_sql.WEAPON_HOTSPOT_CLUSTERS,
    method_codes.mo_code_frequency: method_codes_sql.MO_CODE_FREQUENCY,
    method_codes.mo_code_pairs: method_codes_sql.MO_CODE_PAIRS,
    method_codes.mo_code_frequent_sets: method_codes_sql.MO_CODE_FREQUENT_SETS,
    method_codes.open_case_leads: method_codes_sql.OPEN_CASE_LEADS,
    method_codes.keyword_class_closure: method_codes_sql.KEYWORD_CLASS_CLOSURE,
    stations.incident_station_distances: stations_sql.INCIDENT_STATION_DISTANCES,
    stations.closure_by_distance_band: stations_sql.CLOSURE_BY_DISTANCE_BAND,
    stations.station_match_audit: stations_sql.STATION_MATCH_AUDIT,
    stations.station_relocation: stations_sql.STATION_RELOCATION,
    profiling.incident_quality_profile: profiling_sql.INCIDENT_QUALITY_PROFILE,
    profiling.report_year_coverage: profiling_sql.REPORT_YEAR_COVERAGE,
    profiling.report_delay_by_area: profiling_sql.REPORT_DELAY_BY_AREA,
    profiling.area_name_audit: profiling_sql.AREA_NAME_AUDIT,
    profiling.repeated_reports: profiling_sql.REPEATED_REPORTS,
    profiling.table_row_counts: profiling_sql.TABLE_ROW_COUNTS,
    estimates.approx_busiest_addresses: estimates_sql.BUSIEST_ADDRESSES,
    history.incident_history: history_sql.INCIDENT_HISTORY,
    history.incident_upsert: history_sql.MERGED_HISTORY,
    history.closure_rate_refresh: history_sql.REFRESHED_CLOSURE_RATES,
    landing.stream_incident_landing: results_sql.LANDED_MESSAGES,
    live_reports.stream_assault_age_groups: results_sql.LIVE_ASSAULT_AGE_GROUPS,
    live_reports.stream_closure_top_areas: results_sql.LIVE_CLOSURE_TOP_AREAS,
    live_reports.stream_weapon_station_distance: results_sql.LIVE_WEAPON_STATION_DISTANCE,
    activity.stream_daily_area_activity: results_sql.DAILY_AREA_ACTIVITY,
    case_history.stream_case_history: results_sql.CASE_HISTORY,
}
