"""Helpers for building small test tables."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.schemas import TABLES

FEED_START = datetime(2025, 7, 1)

INCIDENT_HEADER = (
    "Report No,Date Rptd,Date Occ,AREA ,AREA NAME,Crm Cd Desc,Mocodes,Vict Age,Vict Sex,"
    "Premis Desc,Status,Address,LAT,LON"
)


def incident(report_no=1, **fields):
    return {"report_no": report_no, "date_rptd": "06/15/2015 12:00:00 AM", **fields}


def message(message_id, report_no, hour, delay_hours=0, **fields):
    revised_at = FEED_START + timedelta(hours=hour)
    timestamps = {
        "revised_at": revised_at,
        "received_at": revised_at + timedelta(hours=delay_hours),
    }
    return incident(report_no, message_id=message_id, **timestamps, **fields)


def code_lines(*lines):
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def csv_file(file_id, dataset, *lines, first_line_no=1):
    file_metadata = {"file_id": file_id, "dataset": dataset}
    return [
        {
            "line_id": file_id * 1000 + line_no,
            **file_metadata,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=first_line_no)
    ]


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder, **tables):
    for name in TABLES.keys() - {"mo_codes"}:
        write_rows(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def distance_km(lat1, lon1, lat2, lon2):
    """Return the haversine distance in kilometers for scalar or array coordinates."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    lat_term = np.sin((lat2 - lat1) / 2) ** 2
    lon_term = np.sin((lon2 - lon1) / 2) ** 2
    return (
        2 * 6371 * np.arcsin(np.sqrt(lat_term + np.cos(lat1) * np.cos(lat2) * lon_term))
    )
