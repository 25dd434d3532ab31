"""Estimate household income from census features with leave-one-out ridge regression.

Each zip code is predicted by a model fitted on all the others, which prevents target leakage.
The predictions follow in closed form from one fit, whose normal equations take one aggregation.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import clamp, is_finite
from blotter.plans.income import household_income, read_zip_tables
from blotter.runtime.workspace import checkpoint

RIDGE_PENALTY = 0.1

_CENSUS_FEATURE_COLUMNS = (
    "median_age",
    "average_household_size",
    "total_population",
    "total_households",
)
_NONLINEAR_COLUMNS = ("median_age", "average_household_size")


def _safe_log(name: str) -> Column:
    """Return the log of a column, or null where the value is null, non-finite or non-positive."""
    return F.when(is_finite(F.log(name)), F.log(name))


def _build_features(census: DataFrame) -> list[Column]:
    """Build the intercept, mean-centred log features, missing indicators and quadratic terms.

    An asinh transform compresses values far from the mean, so outliers cannot dominate the fit.
    """
    log_means = census.agg(
        *(F.avg(_safe_log(name)) for name in _CENSUS_FEATURE_COLUMNS)
    ).first()
    features = [F.lit(1.0)]
    for name, log_mean in zip(_CENSUS_FEATURE_COLUMNS, log_means):
        scaled = F.coalesce(F.asinh(_safe_log(name) - (log_mean or 0.0)), F.lit(0.0))
        features += [scaled, _safe_log(name).isNull().cast("double")]
        if name in _NONLINEAR_COLUMNS:
            features.append(scaled * scaled)
    return features


def _weighted_sum(weights: np.ndarray, features: list[str]) -> Column:
    return F.expr(
        " + ".join(f"{weight:.17e} * {name}" for weight, name in zip(weights, features))
    )


def _leave_one_out_prediction(labelled: DataFrame, features: list[str]) -> Column:
    """Return each zip code's prediction from a model fitted without its own ``label``."""
    terms = [*features, "label"]
    products = [f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)]
    moments = np.zeros((len(terms), len(terms)))
    [moments[np.triu_indices(len(terms))]] = labelled.selectExpr(*products).collect()
    moments += np.triu(moments, 1).T
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (len(features) - 1))
    inverse_cholesky = np.linalg.inv(np.linalg.cholesky(moments[:-1, :-1] + penalty))
    fitted = _weighted_sum(
        inverse_cholesky.T @ inverse_cholesky @ moments[:-1, -1], features
    )
    leverage = sum(F.pow(_weighted_sum(row, features), 2) for row in inverse_cholesky)
    return F.coalesce(
        F.try_divide(fitted - leverage * F.col("label"), 1 - leverage), fitted
    )


def _leave_one_out_bound(labelled: DataFrame, ascending: bool) -> Column:
    """Return the minimum or maximum ``label`` of the other zip codes, or null if there is none."""
    top_two = labelled.select("label").sort("label", ascending=ascending).take(2)
    first, second = [*(label for (label,) in top_two), None][:2]
    return F.when(F.col("label") == first, second).otherwise(first)


def estimate_incomes(census: DataFrame, income: DataFrame) -> DataFrame:
    """Return every census zip code with its ``known_income``, if any, and ``estimated_income``.

    Estimates are clamped to the range of the other zip codes' incomes, and are null only when no
    other zip code has a known income.
    """
    amounts = income.select("zip_code", household_income().alias("amount"))
    positive_amount = F.when(F.col("amount") > 0, F.col("amount"))
    known_incomes = amounts.groupBy("zip_code").agg(
        F.avg(positive_amount).alias("known_income")
    )
    features = {
        f"x{index}": feature for index, feature in enumerate(_build_features(census))
    }
    zip_features = checkpoint(
        census.join(known_incomes, "zip_code", "left").select(
            "zip_code",
            "known_income",
            _safe_log("known_income").alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    labelled = zip_features.dropna(subset="label")
    estimate = F.lit(None).cast("double")
    if not labelled.isEmpty():
        lower_bound, upper_bound = (
            _leave_one_out_bound(labelled, ascending) for ascending in (True, False)
        )
        clamped = clamp(
            _leave_one_out_prediction(labelled, [*features]), lower_bound, upper_bound
        )
        estimate = F.when(lower_bound.isNotNull(), F.exp(clamped))
    return zip_features.select(
        "zip_code", "known_income", estimate.alias("estimated_income")
    )


def zip_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate household income from census data, including for zip codes with no valid income."""
    return estimate_incomes(*read_zip_tables(spark, data_dir))
