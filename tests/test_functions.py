import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from blotter.functions import dates, geo, labels, numbers, rules, text
from tests.awkward import INVALID_DATES


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, settings, request):
    """Assert that a column function maps each key of a dict to its value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_mapping(column_fn, expected, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_mapping


def test_timestamp_parsing_matches_strptime(check):
    def parse_or_none(timestamp):
        try:
            return datetime.strptime(timestamp, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None

    days = (
        f"{m:02}/{d:02}/{y}" for m, d, y in product(range(14), range(33), (2023, 2024))
    )
    leap_days = (f"02/29/{year:04}" for year in (0, *range(1590, 2410)))
    times = product(range(14), ("00:00", "59:59", "60:00", "00:60"), ("AM", "pm"))
    timestamps = [f"{day} 12:00:00 AM" for day in (*days, *leap_days)]
    timestamps += [
        f"03/10/2024 {hour:02}:{min_sec} {am_pm}" for hour, min_sec, am_pm in times
    ]
    expected = {raw: parse_or_none(raw) for raw in timestamps} | dict.fromkeys(
        INVALID_DATES
    )
    check(dates.stamp_time, expected)
    check(
        dates.stamp_date,
        {raw: parsed and parsed.date() for raw, parsed in expected.items()},
    )
    check(
        dates.stamp_year,
        {raw: parsed and parsed.year for raw, parsed in expected.items()},
    )


def test_extracts_year_without_validating_date(check):
    valid = {
        "02/30/2015 x": 2015,
        " \t3/7/2015": 2015,
        "a/b/07/c": 7,
        "//123456789": 123456789,
    }
    invalid = dict.fromkeys(
        ["1/2/1234567890", "1/2/20x5", "1/2 /2015", "x 1/2/2015", "", None]
    )
    check(dates.year_in_text, valid | invalid)


def test_integers_are_parsed_strictly(check):
    valid = {" 07 ": 7, "+41": 41, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        ["2147483648", "12.5", "12.0", "1e3", "1,204", "\t7", "7\n", "+", "", None]
    )
    check(lambda value: numbers.parse_integer(value, "int"), valid | invalid)


def test_parses_currency_amounts(check):
    invalid = dict.fromkeys(["-", "$250,000+", "$", "$1e3", "$NaN", None])
    amounts = {"$1,234": 1234.0, " $ 36743.50 ": 36743.5}
    check(numbers.parse_money, amounts | invalid | {"900": 900.0, "1$2$3": 123.0})
    check(numbers.parse_dollar_marked, amounts | invalid | {"900": None, "1$2$3": 2.0})


def test_safe_divide_returns_null_for_invalid_divisor(check):
    expected = {4.0: 2.5, -4.0: -2.5, 0.0: None, math.inf: None, None: None}
    check(lambda value: numbers.safe_divide(F.lit(10.0), value), expected, "double")


def test_rounded_ratio_rounds_half_to_even(check):
    expected = {1: 0.01562, 3: 0.04688, 64: 1.0}
    check(
        lambda numerator: numbers.rounded_ratio(numerator, F.lit(64), 5),
        expected,
        "bigint",
    )


def test_tokens_split_on_ascii_whitespace_only(check):
    expected = {
        "\ta \v b\r\nc\f": ["a", "b", "c"],
        "a,b\u00a0c": ["a,b\u00a0c"],
        " ": [],
        None: [],
    }
    check(text.tokens, expected)


def test_keywords_match_substrings_case_insensitively(check):
    expected = {"BurGUNdy": True, "a Weapon": True, "knife": False, None: False}
    check(lambda value: text.contains_any_keyword(value, ["WEAPON", "gun"]), expected)


def test_age_group_boundaries(check):
    under_25 = {0: "Children", 17: "Children", 18: "Youngsters", 24: "Youngsters"}
    check(
        rules.age_group,
        under_25 | {25: "Adults", 64: "Adults", 65: "Elderly", None: None},
        "int",
    )


def test_udf_label_rule_skips_nulls(check):
    rule = labels.make_udf_label_rule(lambda age: "odd" if age % 2 else None)
    check(rule, {1: "odd", 2: None, 3: "odd", None: None}, "int")


@pytest.mark.parametrize(
    "bounds, names", [([2, 1], "abc"), ([1], "abc"), ([1], "aa"), ([], "a")]
)
def test_bucketize_rejects_invalid_bounds_or_labels(spark, bounds, names):
    with pytest.raises(ValueError):
        labels.bucketize(F.lit(1), bounds, names)


def test_haversine(spark):
    quarter_circle_km = math.pi * 6371 / 2
    expected = {
        (38.6, -116.9, 38.6, -116.9): 0.0,
        (0.0, 0.0, 90.0, 0.0): quarter_circle_km,
        (0.0, 179.5, 0.0, -179.5): quarter_circle_km / 90,
        (38.6, -116.9, -38.6, 63.1): 2 * quarter_circle_km,
        (100.0, 0.0, 80.0, 180.0): 0.0,
        (math.inf, 0.0, 1.0, 1.0): None,
        (1.0, math.nan, 1.0, 1.0): None,
        (1.0, 1.0, None, 1.0): None,
    }
    points_df = spark.createDataFrame(
        [*expected, (1e308, 1e308, -1e308, -1e308)], list("abcd")
    )
    a, b, c, d = map(F.col, "abcd")
    rows = points_df.select(
        geo.haversine_km(a, b, c, d), geo.haversine_km(c, d, a, b)
    ).collect()
    *distances, extreme_distance = [forward for forward, _ in rows]
    assert distances == pytest.approx(list(expected.values()), abs=1e-3)
    assert 0 <= extreme_distance <= 2 * quarter_circle_km
    assert all(forward == reverse for forward, reverse in rows)
