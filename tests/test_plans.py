"""Check that physical plans have the properties required to scale."""

import re

import pytest

from blotter.plans import (
    assaults,
    caseload,
    closure,
    csv_audits,
    estimates,
    history,
    income,
    method_codes,
    profiling,
    staging,
    stations,
    weapons,
)
from blotter.runtime.workspace import checkpoint
from tests.builders import incident
from tests.compare import assert_matches_sql, get_physical_plan
from tests.stated_results import REFERENCE_QUERIES


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_assault_filter_is_pushed_down_to_both_scans(spark, small_city):
    plan = get_physical_plan(assaults.assault_age_groups(spark, small_city))
    assert plan.count("StringContains(crm_cd_desc,AGGRAVATED ASSAULT)") == 2
    assert extract_scanned_columns(plan) == {"crm_cd_desc", "vict_age"}
    assert plan.count("RLIKE(vict_age") == 1
    assert "Python" not in plan


def test_python_udf_runs_once_after_filter(spark, small_city):
    plan = get_physical_plan(assaults.assault_age_groups_python_rule(spark, small_city))
    assert extract_operators(plan).count("ArrowEvalPython") == 1
    assert plan.count("StringContains(crm_cd_desc,AGGRAVATED ASSAULT)") == 2
    assert extract_scanned_columns(plan) == {"crm_cd_desc", "vict_age"}


@pytest.mark.parametrize(
    "job", [closure.closure_top_areas, closure.closure_top_areas_sql]
)
def test_ranking_aggregates_and_limits_before_window_shuffle(spark, small_city, job):
    plan = get_physical_plan(job(spark, small_city))
    operators = extract_operators(plan)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("WindowGroupLimit")
    )
    assert operators.count("WindowGroupLimit") == 2
    assert extract_scanned_columns(plan) == {"date_rptd", "area_name", "status"}


@pytest.mark.parametrize(
    "job, parse",
    [
        (closure.closure_rate_change, "RLIKE(date_rptd"),
        (profiling.report_year_coverage, "RLIKE(date_rptd"),
        (profiling.report_delay_by_area, "RLIKE(date_occ"),
        (income.income_per_person_from_csv, "regexp_extract_all("),
    ],
)
def test_text_is_parsed_once_per_scan(spark, small_city, job, parse):
    assert get_physical_plan(job(spark, small_city)).count(parse) == 2


def test_zip_filter_is_pushed_down_to_both_scans(spark, small_city):
    plan = get_physical_plan(income.zip_income_lookup(spark, small_city))
    assert plan.count("In(zip_code, [90002,90011])") == 2


@pytest.mark.parametrize(
    "job",
    [
        weapons.weapon_station_distance,
        weapons.area_year_scorecard,
        weapons.nearest_station_distance,
        method_codes.keyword_class_closure,
    ],
)
def test_incidents_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, small_city, job
):
    plan = get_physical_plan(job(spark, small_city))
    assert extract_operators(plan).index("HashAggregate") < extract_operators(
        plan
    ).index("Exchange")
    assert plan.count("incidents_2010s.parquet") == 1
    assert "address" not in extract_scanned_columns(plan)


@pytest.mark.parametrize(
    "job",
    [
        weapons.weapon_flag_incidents,
        stations.incident_station_distances,
        history.incident_upsert,
    ],
)
def test_row_level_results_need_no_shuffle(spark, small_city, job):
    assert "Exchange" not in extract_operators(
        get_physical_plan(job(spark, small_city))
    )


def test_alerts_shuffle_report_numbers_in_bounded_sets(spark, make_city, monkeypatch):
    plans, set_sizes = [], []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        set_sizes.extend(row.reports for row in df.collect())
        return checkpoint(df)

    monkeypatch.setattr(caseload, "checkpoint", checkpoint_spy)
    skewed_city = make_city(incidents_2010s=map(incident, range(250_000)))
    operators = extract_operators(
        get_physical_plan(caseload.offence_spike_alerts(spark, skewed_city))
    )
    [count_plan] = plans
    assert not re.search(r"hashpartitioning\(.*report_no", count_plan)
    assert "ObjectHashAggregate" not in count_plan
    assert sum(set_sizes) == 250_000 and max(set_sizes) <= 100_000
    assert operators.count("Exchange") == operators.count("Sort") == 1


def test_city_estimate_reuses_area_sketches(spark, small_city):
    result = estimates.approx_distinct_locations(spark, small_city)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job",
    [
        staging.ingest_incident_csv,
        csv_audits.incident_csv_validation,
        weapons.weapon_station_distance,
        weapons.weapon_near_repeats,
        stations.closure_by_distance_band,
        profiling.repeated_reports,
    ],
)
def test_results_are_the_same_without_broadcasts(spark, awkward_city, job):
    result = job(spark, awkward_city)
    assert "Broadcast" not in get_physical_plan(result)
    assert_matches_sql(result, REFERENCE_QUERIES[job], awkward_city)


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_partitions_skewed_by_file_id_and_zip_code(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    ids = spark.range(1, 20_000, numPartitions=8)
    lines = ids.selectExpr(
        "id AS line_id",
        "id div 19990 AS file_id",
        "id AS line_no",
        "'zip_income' AS dataset",
        "if(id = 1, 'Zip Code', string(id)) AS line",
    )
    first_lines = lines.filter("line_no = 1")
    records = staging.parse_datasets(lines, first_lines, ["zip_income"])["zip_income"]
    joined = income.match_incomes(
        spark.range(100).selectExpr("id AS zip_code", "2D AS average_household_size"),
        ids.selectExpr(
            "id div 19990 AS zip_code", "string(id) AS estimated_median_income"
        ),
    )
    for result in (records, joined):
        result.collect()
        assert "skew=true" in get_physical_plan(result)
