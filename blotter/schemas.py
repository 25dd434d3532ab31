"""Explicit table schemas, which avoid a schema inference pass and prevent type drift."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INCIDENTS = _schema(
    report_no=_LONG,
    date_rptd=_TEXT,
    date_occ=_TEXT,
    area=_LONG,
    area_name=_TEXT,
    crm_cd_desc=_TEXT,
    mocodes=_TEXT,
    vict_age=_TEXT,
    vict_sex=_TEXT,
    premis_desc=_TEXT,
    status=_TEXT,
    address=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
)
INCIDENT_COLUMNS = tuple(INCIDENTS.names)

FEED = StructType(
    [*_schema(message_id=_LONG, revised_at=_TIME, received_at=_TIME), *INCIDENTS]
)

STATIONS = _schema(
    station_id=_LONG, x=_DOUBLE, y=_DOUBLE, division=_TEXT, address=_TEXT, prec=_LONG
)

ZIP_CENSUS = _schema(
    zip_code=_LONG,
    total_population=_LONG,
    median_age=_DOUBLE,
    total_males=_LONG,
    total_females=_LONG,
    total_households=_LONG,
    average_household_size=_DOUBLE,
)

ZIP_INCOME = _schema(zip_code=_LONG, community=_TEXT, estimated_median_income=_TEXT)

TABLES = {
    "incidents_2010s": INCIDENTS,
    "incidents_2020s": INCIDENTS,
    "incident_feed": FEED,
    "stations": STATIONS,
    "zip_census": ZIP_CENSUS,
    "zip_income": ZIP_INCOME,
    "mo_codes": _schema(line_no=_LONG, code=_TEXT, description=_TEXT),
    "mo_code_lines": _schema(line_no=_LONG, line=_TEXT),
    "csv_lines": _schema(
        line_id=_LONG, file_id=_LONG, dataset=_TEXT, line_no=_LONG, line=_TEXT
    ),
}

# The incident table of each reporting period, oldest first.
PERIODS = {"2010s": "incidents_2010s", "2020s": "incidents_2020s"}
INCIDENT_TABLES = tuple(PERIODS.values())

# The tables that are delivered as CSV files.
CSV_DATASETS = (*INCIDENT_TABLES, "stations", "zip_income", "zip_census")
