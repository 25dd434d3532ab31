"""Forecast next year's monthly reports per area from a citywide model with per-area adjustments.

Monthly counts for a single area are noisy, so low-volume areas are shrunk towards the citywide
trend and seasonality. Only monthly totals reach Python, so the date range bounds their size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.dates import stamp_date
from blotter.models.monthly_series import Priors, fit_expected_counts
from blotter.operators.frames import empty_dataframe
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import checkpoint
from blotter.sources.tables import read_incidents

register_pickle_by_value(__name__)

# The city model uses days per month as its exposure; area models use the city's expected counts.
CITY_PRIORS = Priors(trend=0.05, season=0.1)
AREA_PRIORS = Priors(trend=0.015, season=0.03)

_FORECAST_SCHEMA = "area bigint, report_month int, forecast double"


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` per ``area``, ``year`` and ``report_month``, excluding null keys."""
    dated = incidents.select("area", stamp_date(F.col("date_rptd")).alias("day"))
    month_keys = F.year("day").alias("year"), F.month("day").alias("report_month")
    counts = dated.groupBy("area", *month_keys).agg(F.count("day").alias("incidents"))
    return counts.filter(F.col("area").isNotNull() & (F.col("incidents") > 0))


def _to_monthly_series(counts: pa.Table, year: int) -> np.ndarray:
    """Return zero-filled monthly counts from the first year with data up to ``year`` (exclusive)."""
    years = counts["year"].to_numpy()
    months = counts["report_month"].to_numpy()
    first_year = years.min()
    return np.bincount(
        12 * (years - first_year) + months - 1,
        counts["incidents"],
        12 * (year - first_year),
    )


def forecast_year(counts: DataFrame, year: int) -> DataFrame:
    """Return the monthly ``forecast`` for ``year`` for each area active in the previous year.

    The models are fitted on all years before ``year`` and on no later data.
    """
    history = counts.filter(F.col("year") < year)
    totals = history.groupBy("year", "report_month").agg(
        F.sum("incidents").alias("incidents")
    )
    if not (totals := totals.toArrow()).num_rows:
        return empty_dataframe(
            counts.sparkSession, StructType.fromDDL(_FORECAST_SCHEMA)
        )
    city_series = _to_monthly_series(totals, year)
    month_starts = np.datetime64(f"{year:04}-01") + np.arange(-len(city_series), 13)
    days_per_month = np.diff(month_starts.astype("datetime64[D]")).astype(float)
    city_expected = fit_expected_counts(city_series, days_per_month, CITY_PRIORS)

    def forecast_area(area_counts: pa.Table) -> pa.Table:
        area_series = _to_monthly_series(area_counts, year)
        area_expected = fit_expected_counts(
            area_series, city_expected[-len(area_series) - 12 :], AREA_PRIORS
        )
        area = pa.repeat(area_counts["area"][0], 12)
        months = np.arange(1, 13, dtype=np.int32)
        forecasts = pa.table(
            {"area": area, "report_month": months, "forecast": area_expected[-12:]}
        )
        return forecasts if area_series[-12:].any() else forecasts.slice(0, 0)

    return history.groupBy("area").applyInArrow(forecast_area, _FORECAST_SCHEMA)


def monthly_incident_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each area's monthly reports for a year and join the actual counts."""
    counts = checkpoint(monthly_counts(read_incidents(spark, data_dir)))
    actuals = counts.filter(F.col("year") == year)
    joined = forecast_year(counts, year).join(actuals, ["area", "report_month"], "left")
    return joined.fillna(0, ["incidents"]).select(
        "area", "report_month", "incidents", "forecast"
    )
