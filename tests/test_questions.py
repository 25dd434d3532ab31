"""Test the four analytical queries against hand-computed expected results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from blotter.functions.labels import make_udf_label_rule
from blotter.plans import (
    assaults,
    caseload,
    closure,
    income,
    method_codes,
    profiling,
    weapons,
)
from tests.builders import code_lines, incident, message
from tests.compare import assert_rows_equal

KM_PER_DEGREE = math.pi * 6371 / 180


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


class TestAssaults:
    @pytest.fixture
    def folder(self, make_city):
        ages = ["-1", "0", "17", "18", "25", "64", " 034", "40", "65", "99", "70"]
        ages += ["x", "12.5", None]
        rows = [
            incident(crm_cd_desc="AN AGGRAVATED ASSAULT", vict_age=age) for age in ages
        ]
        other_descriptions = ("aggravated assault", None)
        other_rows = [
            incident(crm_cd_desc=text, vict_age="30") for text in other_descriptions
        ]
        return make_city(
            incidents_2010s=rows[:5] + other_rows, incidents_2020s=rows[5:]
        )

    def test_sorts_groups_by_count_descending(self, spark, folder):
        expected = [("Adults", 4), ("Elderly", 3), ("Children", 2), ("Youngsters", 1)]
        assert collect_tuples(assaults.assault_age_groups(spark, folder)) == expected
        assert (
            collect_tuples(assaults.assault_age_groups_python_rule(spark, folder))
            == expected
        )

    def test_signed_variant_counts_negative_ages_as_children(self, spark, folder):
        assert (
            dict(assaults.assault_age_groups_signed(spark, folder).collect())[
                "Children"
            ]
            == 3
        )

    def test_rows_without_a_label_are_dropped(self, spark, folder):
        udf_rule = make_udf_label_rule(lambda age: "old" if age > 65 else None)
        for rule in (udf_rule, lambda age: F.when(age > 65, "old")):
            victims = assaults.assault_victims_labelled(spark, folder, rule)
            assert_rows_equal(
                victims.select("age", "age_group"), [(70, "old"), (99, "old")]
            )


class TestClosure:
    @pytest.fixture
    def folder(self, make_city):
        cases = [
            ("B", "CH"),
            ("B ", "IC"),
            ("A", "ic"),
            ("A", "UNK"),
            ("C", None),
            ("D", "CW"),
        ]
        rows = [incident(area_name=name, status=status) for name, status in cases]
        invalid_date_row = incident(date_rptd="02/30/2016 12:00:00 AM", status="CH")
        return make_city(incidents_2010s=rows, incidents_2020s=[invalid_date_row])

    def test_breaks_ties_by_name_and_groups_invalid_dates_under_null_year(
        self, spark, folder
    ):
        expected = [(None, None, 1.0, 1)]
        expected += [(2015, "D", 1.0, 1), (2015, "A", 0.5, 2), (2015, "B", 0.5, 3)]
        assert collect_tuples(closure.closure_top_areas(spark, folder)) == expected
        assert (
            collect_tuples(closure.closure_top_areas(spark, folder, top=1))
            == expected[:2]
        )

    def test_sql_variant_does_not_trim_area_names(self, spark, folder):
        expected = [(2015, "B", 1.0, 1), (2015, "D", 1.0, 2), (2015, "A", 0.5, 3)]
        assert (
            collect_tuples(closure.closure_top_areas_sql(spark, folder))[1:] == expected
        )

    def test_runs_custom_sql_against_views(self, spark, folder):
        query = "SELECT count(*) FROM incidents_2010s WHERE area_name = 'A'"
        assert collect_tuples(closure.closure_top_areas_sql(spark, folder, query)) == [
            (2,)
        ]

    def test_lenient_variant(self, spark, folder):
        expected = [(2015, "C", 1.0, 1), (2015, "D", 1.0, 2), (2015, "A", 0.5, 3)]
        expected += [(2016, None, 1.0, 1)]
        assert (
            collect_tuples(closure.closure_top_areas_rounded(spark, folder)) == expected
        )

    def test_rounding_turns_a_near_tie_into_a_tie(self, spark, make_city):
        rows = [
            incident(area_name=name, status="IC" if i else "CH")
            for name, case_count in (("A", 1001), ("B", 1000))
            for i in range(case_count)
        ]
        folder = make_city(incidents_2010s=rows)
        assert closure.closure_top_areas(spark, folder).first().area_name == "B"
        assert closure.closure_top_areas_rounded(spark, folder).first().area_name == "A"

    def test_confidence_bound_ranking_penalizes_small_samples(self, spark, make_city):
        rows = [
            incident(area_name="Large", status=status) for status in ["CH", "IC"] * 50
        ]
        folder = make_city(
            incidents_2010s=[*rows, incident(area_name="Stray", status="CH")]
        )
        first, second = closure.closure_top_areas_confident(spark, folder).collect()
        assert (first.area_name, first.rate_floor) == (
            "Large",
            pytest.approx(0.4038, abs=1e-4),
        )
        assert (second.area_name, second.rate_floor) == (
            "Stray",
            pytest.approx(0.2065, abs=1e-4),
        )

    def test_adjusted_rate_controls_for_offence_mix(self, spark, make_city):
        easy = {"crm_cd_desc": "EASY", "status": "CH"}
        hard = {"crm_cd_desc": "HARD"}
        rows = [incident(area_name="A", **case) for case in (easy, easy, easy, hard)]
        rows += [incident(area_name="B", **case) for case in (easy, hard, hard, hard)]
        result = closure.closure_rate_mix_adjusted(
            spark, make_city(incidents_2010s=rows)
        )
        assert_rows_equal(result, [("A", 4, 3, 3.0, 1.0), ("B", 4, 1, 1.0, 1.0)])


class TestIncome:
    @pytest.fixture
    def folder(self, make_city):
        sizes = {1: 3.0, 2: 0.0, 3: 2.0, 4: 2.0}
        amounts = [(1, "$1,000"), (2, "$500"), (3, "800"), (3, "-"), (5, "$9")]
        return make_city(
            zip_census=[
                {"zip_code": z, "average_household_size": s} for z, s in sizes.items()
            ],
            zip_income=[
                {"zip_code": z, "estimated_median_income": a} for z, a in amounts
            ],
        )

    def test_invalid_values_yield_null_without_dropping_rows(self, spark, folder):
        expected = [(1, 1000 / 3), (2, None), (3, 400.0), (3, None)]
        result = income.income_per_person(spark, folder)
        assert_rows_equal(result.select("zip_code", "income_per_person"), expected)

    def test_rounded_variant_requires_dollar_sign(self, spark, folder):
        expected = [(1, 333.33), (2, None), (3, None), (3, None)]
        assert_rows_equal(income.income_per_person_rounded(spark, folder), expected)

    def test_lookup_ignores_duplicate_and_unknown_zips(self, spark, folder):
        assert income.zip_income_lookup(spark, folder, [1, 1, 4, 77]).count() == 1
        assert income.zip_income_lookup(spark, folder, []).count() == 0

    def test_top_zips_are_sorted_by_rank(self, spark, folder):
        assert collect_tuples(income.top_income_zips(spark, folder)) == [
            (1, 3, 400.0),
            (2, 1, 1000 / 3),
        ]


class TestWeapons:
    @pytest.fixture
    def folder(self, make_city):
        def make_row(lat, area, codes):
            return incident(
                area=area, area_name=f"{area} ", mocodes=codes, lat=lat, lon=-110.0
            )

        stations = [(1, 30.0, 1), (2, 30.0, 2), (3, 33.0, 2)]
        return make_city(
            incidents_2010s=[
                make_row(31.0, 1, "01 02 01"),
                make_row(0.0, 1, "02"),
                make_row(35.0, 1, "03 1"),
            ],
            incidents_2020s=[
                make_row(31.0, 2, "\t02"),
                make_row(31.0, 9, "01"),
                make_row(None, 1, "01"),
            ],
            stations=[
                {"station_id": i, "y": y, "x": -110.0, "prec": p}
                for i, y, p in stations
            ],
            mo_code_lines=code_lines(
                "01 Hit with Weapon", "02 Burgundy coat", "03 Knife", "04"
            ),
        )

    def test_incidents_count_once_per_station(self, spark, folder):
        expected = [("2", 1.5 * KM_PER_DEGREE, 2), ("1", KM_PER_DEGREE, 1)]
        result = collect_tuples(weapons.weapon_station_distance(spark, folder))
        assert_rows_equal(result, expected)
        assert [name for name, *_ in result] == ["2", "1"]

    def test_unfiltered_variant_keeps_invalid_coordinates(self, spark, folder):
        expected = [("1 ", 15.5 * KM_PER_DEGREE, 3), ("2 ", 1.5 * KM_PER_DEGREE, 2)]
        assert_rows_equal(
            weapons.weapon_station_distance_unfiltered(spark, folder), expected
        )

    def test_keywords_are_configurable(self, spark, folder):
        codes = weapons.weapon_codes(spark, folder, ["Knife", "coat"])
        assert codes.columns == ["code", "mentions_knife", "mentions_coat"]
        assert_rows_equal(codes, [("02", False, True), ("03", True, False)])

    def test_keyword_classes_are_configurable(self, spark, folder):
        classes = {"class_1": ["knife", "coat"], "a.b `c`": ["hit"], "status": []}
        expected = [
            ("class_1", 2, 4, 0.0),
            ("a.b `c`", 1, 3, 0.0),
            ("status", 0, 0, None),
        ]
        assert_rows_equal(
            method_codes.keyword_class_closure(spark, folder, classes), expected
        )


def test_null_report_numbers_can_be_duplicate_rows_but_not_repeated_reports(
    spark, make_city
):
    folder = make_city(
        incidents_2010s=[incident(None), incident(None), incident(None, area=1)]
    )
    assert ("incidents_all", 3, 2) in profiling.table_row_counts(
        spark, folder
    ).collect()
    assert profiling.repeated_reports(spark, folder).isEmpty()


def test_year_coverage_is_sorted_by_year(spark, small_city):
    years = [
        row.report_year
        for row in profiling.report_year_coverage(spark, small_city).collect()
    ]
    assert years == sorted(years)


def test_most_common_area_name_ignores_padding_and_case(spark, make_city):
    names = ["Ash"] * 2 + ["Ash "] * 2 + ["ASH"] * 3 + ["Elm"] * 5
    folder = make_city(
        incidents_2010s=[incident(area=1, area_name=name) for name in names]
    )
    audit = profiling.area_name_audit(spark, folder).select("area_name", "verdict")
    expected = {
        "Ash": "usual",
        "Ash ": "padded",
        "ASH": "other_case",
        "Elm": "other_name",
    }
    assert_rows_equal(audit, expected.items())


def test_preview_rejects_row_count_above_limit(spark, small_city):
    with pytest.raises(ValueError, match="at most"):
        profiling.incident_preview(spark, small_city, profiling.MAX_PREVIEW_ROWS + 1)


def test_custom_sql_supports_chained_ctes(spark, make_city):
    folder = make_city(
        incidents_2010s=[incident(area=1), incident(area=2), incident(area=2)],
        incidents_2020s=[incident(area=1)] * 3 + [incident(area=2)],
    )
    query = """
        WITH older AS (SELECT area, count(*) AS earlier FROM incidents_2010s GROUP BY area),
             newer AS (SELECT area, count(*) AS later FROM incidents_2020s GROUP BY area),
             moves AS (SELECT area, later - earlier AS gain FROM older JOIN newer USING (area))
        SELECT * FROM moves WHERE gain > 0"""
    assert_rows_equal(closure.closure_top_areas_sql(spark, folder, query), [(1, 2)])


def test_no_alert_when_weekly_count_equals_threshold(spark, make_city):
    weekly_counts = {"01/05/2015": (1, 1), "01/18/2015": (3, 3), "01/19/2015": (4, 5)}
    rows = [
        incident(report_no, area=area, date_rptd=f"{day} 12:00:00 AM")
        for day, counts in weekly_counts.items()
        for area, count in enumerate(counts)
        for report_no in range(count)
    ]
    folder = make_city(incidents_2010s=rows, incidents_2020s=rows)
    alerts = caseload.offence_spike_alerts(
        spark, folder, baseline_weeks=2, deviations=2
    )
    assert_rows_equal(alerts, [(1, None, date(2015, 1, 19), 5, 2.0, 1.0)])


@pytest.mark.parametrize("rows_per_slice", [3, 1_000])
def test_alerts_count_distinct_reports_regardless_of_slice_size(
    spark, make_city, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(caseload, "_ROWS_PER_SLICE", rows_per_slice)
    series_keys = [(None, None), (None, ""), (1, None), (1, "THEFT")]
    daily_counts = {
        "12/15/1969": 1,
        "12/28/1969": 3,
        "12/29/1969": 6,
        "01/04/1970": 9,
        "02/30/1970": 20,
    }
    rows = [
        incident(
            (i - 2) * 10**17,
            area=area,
            crm_cd_desc=offence,
            date_rptd=f"{day} 12:00:00 AM",
        )
        for area, offence in series_keys
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    rows_with_nulls = [
        row | {column: None} for row in rows for column in ("report_no", "date_rptd")
    ]
    folder = make_city(incidents_2010s=rows + rows_with_nulls, incidents_2020s=rows)
    alerts = caseload.offence_spike_alerts(spark, folder, baseline_weeks=2)
    assert_rows_equal(
        alerts, [(*key, date(1969, 12, 29), 9, 2.0, 1.0) for key in series_keys]
    )


def test_revisions_reassign_and_close_backlog_cases(spark, make_city):
    date_field = {"date_rptd": "06/21/2025 12:00:00 AM"}
    feed = [
        message(1, 9, 0, status="CH", area=1),
        message(2, 1, 24, area=2, **date_field),
    ]
    feed += [message(3, 1, 72, area=2, status="CH")]
    folder = make_city(
        incidents_2020s=[incident(1, area=1, **date_field)] * 2, incident_feed=feed * 2
    )
    daily_stats = {
        1: [(2, 10.0), (0, None)],
        2: [(0, None), (1, 11.0)],
        4: [(0, None), (0, None)],
    }
    expected = [
        (date(2025, 7, day), area, *stats)
        for day in daily_stats
        for area, stats in enumerate(daily_stats[day], 1)
    ]
    assert_rows_equal(caseload.open_case_backlog(spark, folder), expected)
