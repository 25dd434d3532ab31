"""Parsing for the export's ``MM/dd/yyyy hh:mm:ss AM`` timestamps.

One anchored regex validates the format and calendar date, then fields are read at fixed offsets.
This is cheaper than a formatter, raises no exceptions for malformed rows, and is independent of
the session time zone and time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_TO_TWELVE = "(?:0[1-9]|1[0-2])"
_NON_LEAP_MONTH_DAY = (
    f"(?:{_ONE_TO_TWELVE}/(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])/(?:29|30)"
    "|(?:0[13578]|1[02])/31)"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"

TIMESTAMP_PATTERN = (
    rf"\A(?:{_NON_LEAP_MONTH_DAY}/(?!0000)[0-9]{{4}}|02/29/{_LEAP_YEAR})"
    rf" {_ONE_TO_TWELVE}:[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
)


def _extract_int(text: Column, start: int, length: int = 2) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _extract_date_parts(text: Column) -> tuple[Column, Column, Column]:
    return _extract_int(text, 7, 4), _extract_int(text, 1), _extract_int(text, 4)


def is_valid_timestamp(text: Column) -> Column:
    """Check whether the entire string is a valid, zero-padded timestamp. Never null."""
    return text.isNotNull() & text.rlike(TIMESTAMP_PATTERN)


def stamp_year(text: Column) -> Column:
    """Extract the year from a timestamp string, or return null if it is invalid."""
    return F.when(is_valid_timestamp(text), _extract_int(text, 7, 4))


def stamp_date(text: Column) -> Column:
    """Extract the date from a timestamp string, or return null if it is invalid."""
    return F.when(is_valid_timestamp(text), F.make_date(*_extract_date_parts(text)))


def stamp_time(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz`` (null if invalid). 12 AM is midnight, 12 PM is noon."""
    is_pm = F.substring(text, 21, 1).isin("P", "p").cast("int")
    time_parts = (
        _extract_int(text, 12) % 12 + 12 * is_pm,
        _extract_int(text, 15),
        _extract_int(text, 18),
    )
    return F.when(
        is_valid_timestamp(text),
        F.try_make_timestamp_ntz(*_extract_date_parts(text), *time_parts),
    )


def year_in_text(text: Column) -> Column:
    """Extract the year after the first token's second slash, without validating the date."""
    digits = F.regexp_extract(text, r"\A\s*+[^\s/]*/[^\s/]*/([0-9]{1,9})(?![^\s/])", 1)
    return digits.try_cast("int")
