"""Business rules for police report fields, shared by all jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.dates import stamp_date, stamp_year
from blotter.functions.labels import bucketize
from blotter.functions.numbers import parse_integer

# Status codes for cases that are still open.
OPEN_STATUSES = ("UNK", "IC")

# Phrase that identifies an aggravated assault in the offence description.
ASSAULT_PHRASE = "AGGRAVATED ASSAULT"

# Victim age groups, and the inclusive lower bound of each group after the first.
AGE_GROUPS = ("Children", "Youngsters", "Adults", "Elderly")
AGE_BOUNDS = (18, 25, 65)

# Keywords that classify a method code as weapon-related.
WEAPON_KEYWORDS = ("weapon", "gun")

# The city lies north and west of these bounds; (0, 0) is the placeholder for an unknown location.
MIN_LATITUDE, MAX_LONGITUDE = 10.0, -100.0


def report_year() -> Column:
    """Return the year the report was filed, or null if its date is invalid."""
    return stamp_year(F.col("date_rptd")).alias("report_year")


def days_to_report() -> Column:
    """Return the calendar days from incident to report, or null if either date is invalid."""
    return F.datediff(stamp_date(F.col("date_rptd")), stamp_date(F.col("date_occ")))


def area_name() -> Column:
    """Return the trimmed area name, since some exports pad it with spaces."""
    return F.trim("area_name").alias("area_name")


def is_closed(status_col: str = "status", missing_is_closed: bool = False) -> Column:
    """Check that the status is not in ``OPEN_STATUSES``, using an exact match. Never null."""
    return F.coalesce(~F.col(status_col).isin(*OPEN_STATUSES), F.lit(missing_is_closed))


def closed_case_rate() -> Column:
    """Return an aggregate expression for the fraction of cases that are closed."""
    return F.try_divide(F.count_if(is_closed()), F.count("*")).alias("closed_rate")


def is_aggravated_assault() -> Column:
    """Whether the offence text names an aggravated assault, in upper case."""
    return F.col("crm_cd_desc").contains(ASSAULT_PHRASE)


def victim_age() -> Column:
    """Parse the victim's age as an integer (null if malformed). The result may be negative."""
    return parse_integer(F.col("vict_age"), "int", padding=r"\s")


def age_group(age: Column) -> Column:
    """Map an age to its label in ``AGE_GROUPS``."""
    return bucketize(age, AGE_BOUNDS, AGE_GROUPS)


def is_usable_point(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Check whether a point is finite and within the city's coarse lat/lon bounds. Never null."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    in_bounds = (lat > MIN_LATITUDE) & (lon < MAX_LONGITUDE)
    finite = (lat < math.inf) & (lon > -math.inf)
    return lat.isNotNull() & lon.isNotNull() & in_bounds & finite


def is_mappable_point(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Check that a point is usable and in the valid lat/lon range, as grids and averages need."""
    return (
        is_usable_point(lat_col, lon_col)
        & (F.col(lat_col) <= 90.0)
        & (F.col(lon_col) >= -180.0)
    )
