"""Test that the models beat their baselines on held-out data without target leakage."""

import math
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.functions.rules import is_closed
from blotter.models import case_closure
from blotter.models.case_closure import case_closure_model, score_cases
from blotter.models.forecast import forecast_year, monthly_incident_forecast
from blotter.models.zip_income import estimate_incomes, zip_income_estimate
from blotter.plans.common_sql import CASES
from blotter.plans.income import read_zip_tables
from blotter.plans.income_sql import AMOUNT
from blotter.schemas import INCIDENT_TABLES
from blotter.sources.tables import read_table
from tests.builders import incident
from tests.compare import assert_rows_equal, connect_duckdb

COUNTS_SCHEMA = "area bigint, year int, report_month int, incidents bigint"


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def log_loss(predictions):
    return -fmean(math.log(prob if label else 1 - prob) for label, prob in predictions)


@pytest.mark.parametrize(
    "job", [case_closure_model, zip_income_estimate, monthly_incident_forecast]
)
def test_empty_input_returns_no_predictions(spark, empty_city, job):
    assert job(spark, empty_city).collect() == []


class TestCaseClosure:
    def test_beats_per_offence_closure_rate_baseline(self, spark, city):
        with connect_duckdb(city) as conn:
            baseline = conn.sql(f"""
                SELECT closed, (count(*) FILTER (closed AND period = '2010s') OVER offence + 1)
                               / (count(*) FILTER (period = '2010s') OVER offence + 2)
                FROM {CASES} WINDOW offence AS (PARTITION BY crm_cd_desc)
                QUALIFY period = '2020s'""").fetchall()
        predictions = case_closure_model(spark, city).drop("report_no").collect()
        assert sorted(label for label, _ in predictions) == sorted(
            label for label, _ in baseline
        )
        assert log_loss(predictions) <= 0.98 * log_loss(baseline)

    def test_duplicate_training_rows_do_not_change_log_loss(self, spark, city):
        train_df, test_df = (
            read_table(spark, city, table) for table in INCIDENT_TABLES
        )
        duplicated_df = train_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(50)))
        )
        original_loss, duplicated_loss = (
            log_loss(
                score_cases(df, test_df).select(is_closed(), "probability").collect()
            )
            for df in (train_df, duplicated_df)
        )
        assert duplicated_loss == pytest.approx(original_loss, rel=0.005)

    def test_holdout_labels_do_not_leak(self, spark, awkward_city, make_city):
        train_rows, test_rows = (
            read_rows(awkward_city, table) for table in INCIDENT_TABLES
        )
        all_closed = [row | {"status": "CH"} for row in test_rows]
        relabelled_dir = make_city(
            incidents_2010s=train_rows, incidents_2020s=all_closed
        )
        predictions = (
            case_closure_model(spark, awkward_city).drop("is_closed").collect()
        )
        assert all(0 < row.probability < 1 for row in predictions)
        assert_rows_equal(
            case_closure_model(spark, relabelled_dir).drop("is_closed"), predictions
        )

    def test_learns_from_high_cardinality_features(self, spark, make_city):
        cases = [
            incident(mocodes=str(n), status="CH" if n % 2 else "IC")
            for n in range(24_000)
        ]
        data_dir = make_city(incidents_2010s=cases, incidents_2020s=cases)
        predictions = case_closure_model(spark, data_dir).collect()
        assert (
            fmean((row.probability > 0.5) == row.is_closed for row in predictions)
            > 0.88
        )
        assert fmean(abs(row.probability - 0.5) > 0.01 for row in predictions) > 0.85

    def test_raises_when_fit_does_not_converge(self, spark, small_city, monkeypatch):
        monkeypatch.setattr(case_closure, "MAX_ITERATIONS", 2)
        with pytest.raises(RuntimeError, match="not converged"):
            case_closure_model(spark, small_city)

    @pytest.mark.parametrize(
        "statuses, chance", [([], 0.5), (["IC"] * 30, 1 / 32), (["IC", "CH"], 0.5)]
    )
    def test_insufficient_data_returns_smoothed_prior(
        self, spark, make_city, statuses, chance
    ):
        train_rows = [incident(status=status) for status in statuses]
        data_dir = make_city(incidents_2010s=train_rows, incidents_2020s=[incident(9)])
        assert_rows_equal(case_closure_model(spark, data_dir), [(9, False, chance)])


class TestZipIncome:
    def test_beats_median_baseline(self, spark, city):
        labelled_rows = zip_income_estimate(spark, city).dropna().collect()
        median_income = median(row.known_income for row in labelled_rows)
        mae = fmean(
            abs(row.estimated_income - row.known_income) for row in labelled_rows
        )
        assert mae <= 0.6 * fmean(
            abs(median_income - row.known_income) for row in labelled_rows
        )

    def test_estimates_every_zip_with_edge_case_features(self, spark, awkward_city):
        estimates = zip_income_estimate(spark, awkward_city).collect()
        assert all(0 < row.estimated_income < math.inf for row in estimates)
        with connect_duckdb(awkward_city) as conn:
            expected = conn.sql(f"""SELECT zip_code, avg({AMOUNT}) FILTER ({AMOUNT} > 0)
                FROM zip_census LEFT JOIN zip_income USING (zip_code) GROUP BY 1""")
            assert_rows_equal((row[:2] for row in estimates), expected.fetchall())

    def test_own_income_does_not_leak_into_estimate(self, spark, small_city, make_city):
        outlier = {"zip_code": 90002, "estimated_median_income": "$999,999,999"}
        modified_dir = make_city(
            zip_census=read_rows(small_city, "zip_census"),
            zip_income=[*read_rows(small_city, "zip_income"), outlier],
        )
        before, after = (
            dict(zip_income_estimate(spark, data_dir).drop("known_income").collect())
            for data_dir in (small_city, modified_dir)
        )
        assert after[90002] == pytest.approx(before[90002], rel=1e-9)
        assert after != pytest.approx(before, rel=1e-3)

    def test_estimates_every_zip_with_sparse_labels(self, spark, city):
        census_df, income_df = read_zip_tables(spark, city)
        estimates_df = estimate_incomes(
            census_df, income_df.filter("pmod(hash(zip_code), 10) = 0")
        )
        assert all(
            0 < row.estimated_income < math.inf for row in estimates_df.collect()
        )

    def test_estimates_are_invariant_to_feature_scale(self, spark, small_city):
        census_df, income_df = read_zip_tables(spark, small_city)
        rescaled_df = census_df.withColumn("median_age", F.col("median_age") * 365)
        assert_rows_equal(
            estimate_incomes(rescaled_df, income_df),
            estimate_incomes(census_df, income_df).collect(),
        )

    def test_single_label_is_used_only_for_other_zips(self, spark, make_city):
        incomes = [{"zip_code": 1, "estimated_median_income": "$500"}]
        data_dir = make_city(
            zip_census=[{"zip_code": 1}, {"zip_code": 2}], zip_income=incomes
        )
        assert_rows_equal(
            zip_income_estimate(spark, data_dir), [(1, 500.0, None), (2, None, 500.0)]
        )

    def test_estimate_is_null_without_labels(self, spark, make_city):
        data_dir = make_city(zip_census=[{"zip_code": 1}])
        assert_rows_equal(zip_income_estimate(spark, data_dir), [(1, None, None)])


class TestForecast:
    @pytest.mark.parametrize("year", [2019, 2024])
    def test_beats_seasonal_naive_baseline(self, spark, city, year):
        with connect_duckdb(city) as conn:
            query = f"""SELECT (area, report_year, month(reported_at)), count(*) FROM {CASES}
                WHERE area IS NOT NULL GROUP BY 1"""
            counts = dict(conn.sql(query).fetchall())
        rows = monthly_incident_forecast(spark, city, year).collect()
        active_areas = {area for area, past_year, _ in counts if past_year == year - 1}
        actual = [
            (a, m, counts.get((a, year, m), 0))
            for a in active_areas
            for m in range(1, 13)
        ]
        assert_rows_equal((row[:3] for row in rows), actual)
        naive_error = sum(
            abs(counts.get((area, year - 1, month), 0) - n) for area, month, n in actual
        )
        assert (
            sum(abs(row.forecast - row.incidents) for row in rows) <= 0.85 * naive_error
        )

    def test_future_data_does_not_leak(self, spark, small_city, make_city):
        future_rows = [incident(area=12, date_rptd="01/01/2024 12:00:00 AM")] * 500
        modified_dir = make_city(
            incidents_2010s=read_rows(small_city, "incidents_2010s") + future_rows,
            incidents_2020s=read_rows(small_city, "incidents_2020s"),
        )
        before = (
            monthly_incident_forecast(spark, small_city).drop("incidents").collect()
        )
        assert_rows_equal(
            monthly_incident_forecast(spark, modified_dir).drop("incidents"), before
        )

    def test_high_volume_areas_keep_own_seasonality_and_trend(self, spark):
        def expected_count(area, year, month):
            return (
                1e6
                * (1 + area / 20) ** (year - 2015)
                * (2 + math.sin(month + 2 * area))
            )

        months = [
            (a, y, m)
            for a in (-1, 0, 1, 2)
            for y in range(2015, 2023)
            for m in range(1, 13)
        ]
        counts_df = spark.createDataFrame(
            [(*key, round(expected_count(*key))) for key in months], COUNTS_SCHEMA
        )
        for area, month, forecast in forecast_year(counts_df, 2023).collect():
            assert forecast == pytest.approx(
                expected_count(area, 2023, month), rel=0.02
            )

    @pytest.mark.parametrize("flood_year", [2017, 2022])
    def test_ignores_outlier_but_keeps_seasonal_peak(self, spark, flood_year):
        baseline = {month: 9_000 if month == 7 else 1_000 for month in range(1, 13)}
        counts = {
            (a, y, m): baseline[m]
            for a in (1, 2)
            for y in range(2015, 2023)
            for m in baseline
        }
        counts[1, flood_year, 3] = 200_000
        counts_df = spark.createDataFrame(
            [(*key, count) for key, count in counts.items()], COUNTS_SCHEMA
        )
        for _, month, forecast in forecast_year(counts_df, 2023).collect():
            assert forecast == pytest.approx(baseline[month], rel=0.02)

    @pytest.mark.parametrize(
        "since, level, expected",
        [((2023, 8), 5_000, 5_000), ((2021, 3), 200, 200), ((2023, 12), 5_000, 1_000)],
    )
    def test_tracks_level_shift_but_ignores_one_month_spike(
        self, spark, since, level, expected
    ):
        months = [
            (a, y, m)
            for a in (1, 2, 3)
            for y in range(2015, 2024)
            for m in range(1, 13)
        ]
        counts = [
            (a, y, m, level if a == 1 and (y, m) >= since else 1_000)
            for a, y, m in months
        ]
        rows = forecast_year(
            spark.createDataFrame(counts, COUNTS_SCHEMA), 2024
        ).collect()
        for area, _, forecast in rows:
            assert forecast == pytest.approx(expected if area == 1 else 1_000, rel=0.04)

    def test_sparse_history_gives_finite_forecasts(self, spark, awkward_city):
        rows = monthly_incident_forecast(spark, awkward_city, 2017).collect()
        assert len(rows) == 5 * 12
        assert all(0 <= row.forecast < math.inf for row in rows)
