"""Edge-case test tables. All data, including the malformed records, is synthetic."""

import csv
import io
import math
import random

from blotter.schemas import TABLES
from tests.builders import INCIDENT_HEADER, code_lines, csv_file, message

NAN, INF = math.nan, math.inf

VALID_DATES = [
    *(f"03/{day:02}/2015 02:30:00 AM" for day in (1, 2, 8, 9, 10, 16)),
    "12/31/2015 11:59:59 pm",
    "01/01/2016 12:00:00 AM",
    "02/29/2016 12:00:00 Pm",
    "07/04/2018 01:05:09 PM",
]
INVALID_DATES = [
    *(
        None,
        "",
        "bad",
        "02/30/2015 12:00:00 AM",
        "02/29/2100 12:00:00 AM",
        "03/01/2015",
    ),
    *("3/7/2015 01:02:00 AM", "03/01/2015 13:00:00 PM", "03/01/2015 00:10:00 AM"),
    *(" 03/01/2015 12:00:00 AM", "03/01/2015 12:00:00 AM\n", "2015-03-01T00:00:00"),
    *("1/2/0002015/9", "1/2/1234567890", "\t//7 x"),
]
AGES = [
    *(
        None,
        "",
        "x",
        "12.5",
        "30s",
        "99999999999",
        "2147483647",
        "2147483648",
        "1 8",
        "٣٤",
    ),
    *(
        "-1",
        "-0",
        "0",
        "17",
        "18",
        "24",
        "25",
        "64",
        "65",
        " 034",
        "+41",
        "\t27\n",
        "\u00a020",
    ),
]
CODE_TEXTS = [
    *(
        None,
        "",
        " \t ",
        "0416",
        "416",
        "0416 0416",
        "0416,0500",
        "\t0500\n0700 ",
        "0100 0200",
    ),
    *("0100 0200 0300", "0300 0200 0100 0416", "0800 0900", "é \U0001f600 ～", "0600"),
    " ".join(f"{code:04}" for code in range(0, 800, 100)),
]
POINTS = [
    *(
        (38.5 + row / 1024, -117.002 + col / 1024)
        for row in range(5)
        for col in range(5)
    ),
    *[(38.5, -117.0)] * 6,
    *(
        (38.53, -117.0),
        (38.6, -116.9),
        (38.51, -117.01),
        (41.0, -111.0),
        (90.0, -180.0),
    ),
    *(
        (0.0, 0.0),
        (-0.0, 0.0),
        (None, None),
        (38.5, None),
        (None, -117.0),
        (-117.0, 38.5),
    ),
    *(
        (NAN, -117.0),
        (38.5, NAN),
        (INF, -117.0),
        (38.5, -INF),
        (10.0, -117.0),
        (38.5, -100.0),
    ),
    *((95.0, -117.0), (38.5, -200.0), (38.5, 117.0)),
]
COLUMN_VALUES = {
    "date_rptd": VALID_DATES * 4 + INVALID_DATES,
    "date_occ": VALID_DATES + INVALID_DATES,
    "area": [1, 1, 1, 2, 2, 3, 4, 5, None],
    "area_name": [
        "Ash",
        "Ash ",
        " Ash",
        "ASH",
        "Ash\t",
        "Élan",
        "Zinc",
        "",
        "  ",
        None,
    ],
    "crm_cd_desc": [
        *("AGGRAVATED ASSAULT", 'ARMED, "AGGRAVATED ASSAULTS"', "AGGRAVATED ASSAULT "),
        *("aggravated assault", "AGGRAVATED  ASSAULT", "THEFT", " ", "", None),
    ],
    "mocodes": CODE_TEXTS,
    "vict_age": AGES,
    "vict_sex": ["F", "M", None],
    "premis_desc": ["ROADWAY", "CAFÉ, BAR", '"', ",", None],
    "status": ["IC", "IC", "UNK", "CH", "CW", "ic", "IC ", "", None],
    "address": [
        "1 A ST",
        " 1  A   ST ",
        "1 a st",
        'B\\"C\\',
        "",
        "   ",
        None,
        "LONG " * 3000,
    ],
}

CODE_LIST = code_lines(
    "0416 Hit with Weapon",
    "0100",
    "0200 ",
    "",
    "0500 Wore a BURGUNDY coat",
    " 0600 Gun in a line that starts with a space",
    "0700\tThreatened with a shotgun",
    "0300 Forced a door",
    "0300 Left a KNIFE by the window",
    "0416 Hit with Weapon",
    "0800 Nothing of note",
    "0800 Gun shown",
    "0999 Unused blade",
)

STATIONS = [
    {
        "station_id": station_id,
        "y": lat,
        "x": lon,
        "prec": area,
        "division": "D",
        "address": None,
    }
    for station_id, lat, lon, area in [
        (7, 38.5, -117.0, 1),
        (3, 38.5, -117.0, 2),
        (4, 38.5213, -117.0107, 2),
        (5, 0.0, 0.0, 1),
        (6, None, None, 3),
        (8, NAN, -117.0, 3),
        (9, 38.6071, -116.9013, None),
        (10, 20.0, -150.0, 40),
        (11, 38.5047, -116.9979, 4),
        (12, 96.0, -117.0, 4),
    ]
]

AMOUNTS = [
    *(
        "$41,250",
        "$41250",
        "41250",
        " $ 1,200.50 ",
        "$0",
        "-$5",
        "$-5",
        "$250,000+",
        "-",
        "n/a",
    ),
    *(
        "",
        None,
        "$",
        "$1$2",
        "1$2",
        "$1e3",
        "$.5",
        "$5.",
        "NaN",
        "$180,000",
        "$30,000",
        "\t$7",
    ),
]
HOUSEHOLD_SIZES = [2.0, 2.0, 3.0, 2.75, 0.0, -0.0, -2.0, None, NAN, INF]


def _generate_incidents(rng, count):
    rows = []
    for _ in range(count):
        lat, lon = rng.choice(POINTS)
        fields = {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
        rows.append({"report_no": rng.randrange(500), **fields, "lat": lat, "lon": lon})
    return rows


def _format_csv_rows(rows, columns, quoting=csv.QUOTE_MINIMAL):
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [row.get(c) for c in columns]
        )
        yield buffer.getvalue()


def _build_csv_lines(incidents, census, income):
    columns = TABLES["incidents_2010s"].names
    reversed_header = ",".join(
        f'"{name}"' for name in reversed(INCIDENT_HEADER.lower().split(","))
    )
    quoted_lines = _format_csv_rows(incidents[150:300], columns[::-1], csv.QUOTE_ALL)
    valid_line = (
        '1,01/02/2015 12:00:00 AM,,07,Ash,"A, ""B""",0416,20,F,,IC,a\\b,38.5,-117.0'
    )
    edge_case_lines = [
        *(
            "",
            "   ",
            "\t",
            INCIDENT_HEADER,
            valid_line,
            valid_line,
            valid_line + ",extra",
            valid_line + ",",
            "1,2",
        ),
        *(
            '1,"cut off',
            '1,st"ray',
            '1,"a"b',
            '1, "a"',
            '""',
            ",",
            '"""",""""""',
            "#1,note",
        ),
        valid_line.replace("1,", "9223372036854775808,", 1),
        valid_line.replace("1,", " +1 ,", 1),
        valid_line.replace("07", "seven"),
        valid_line.replace("38.5", "3.85e1"),
    ]
    files = [
        (
            "incidents_2010s",
            INCIDENT_HEADER,
            *_format_csv_rows(incidents[:150], columns),
            *edge_case_lines,
        ),
        ("incidents_2020s", reversed_header, *quoted_lines),
        (
            "incidents_2020s",
            'Area,,AREA ,report_no,"Odd ""Name""", Date  Rptd',
            "1,2,3,4,5,6",
            "",
        ),
        ("incidents_2010s", '"Report No","Date R', valid_line, " "),
        ("incidents_2010s", "  ", valid_line),
        ("incidents_2020s", INCIDENT_HEADER),
        (
            "stations",
            "PREC,Y,X,Station Id",
            *_format_csv_rows(STATIONS, ["prec", "y", "x", "station_id"]),
        ),
        (
            "zip_census",
            "Average Household Size,ZIP CODE,Total Population",
            *_format_csv_rows(
                census + census[:9], ["average_household_size", "zip_code"]
            ),
            *('2.5,90001,"1,204"', "2.5,zip,3000000000", " 2 , 90002 ,0,surplus"),
        ),
        (
            "zip_income",
            "Zip Code,Community,Estimated Median Income",
            *_format_csv_rows(income, TABLES["zip_income"].names),
            *("90002", ",Nowhere,$5"),
        ),
        ("zip_income", "zip_code,estimated_median_income", "90002,$9"),
        (
            "weather",
            "a,b,c,d,e",
            "07,2147483648,99999999999999999999, ,",
            "-2147483648,1,1,1,",
        ),
    ]
    lines = [
        line
        for file_id, file in enumerate(files, start=1)
        for line in csv_file(file_id, *file)
    ]
    return lines + csv_file(99, "incidents_2010s", valid_line, "", first_line_no=2)


def make_edge_case_feed(seed=5):
    """Generate feed messages with tied timestamps, out-of-order arrivals and duplicates."""
    rng = random.Random(seed)
    messages = [
        message(
            message_id,
            460 + row.pop("report_no") % 90,
            rng.choice([0, 1, 23, 24, 50]),
            **row,
        )
        for message_id, row in enumerate(_generate_incidents(rng, 260))
    ]
    messages += [
        message(300 + hours, 7, 3, delay_hours=hours) for hours in (-1, 47, 48, 49)
    ]
    messages += rng.choices(messages, k=40)
    rng.shuffle(messages)
    return messages


def make_edge_case_tables(seed=5):
    rng = random.Random(seed)
    rows_2010s = _generate_incidents(rng, 600)
    rows_2020s = _generate_incidents(rng, 300)
    signed_zero_rows = [
        {**rows_2010s[0], "report_no": 900, "lat": zero, "lon": NAN}
        for zero in (0.0, -0.0)
    ]
    census = [
        {
            "zip_code": 90000 + i,
            "total_population": rng.choice([0, 1200, None]),
            "median_age": rng.choice([0.0, 35.5, None, NAN, 1e300]),
            "average_household_size": HOUSEHOLD_SIZES[i % len(HOUSEHOLD_SIZES)],
        }
        for i in range(1, 80)
    ]
    income = [
        {
            "zip_code": zip_code,
            "community": "A, B",
            "estimated_median_income": rng.choice(AMOUNTS),
        }
        for zip_code in [90002, 90002, 90011, *rng.choices(range(90001, 90090), k=130)]
    ]
    return {
        "incidents_2010s": rows_2010s + rows_2010s[:30] + signed_zero_rows,
        "incidents_2020s": rows_2020s + rows_2010s[20:40],
        "incident_feed": make_edge_case_feed(seed),
        "stations": STATIONS,
        "mo_code_lines": CODE_LIST,
        "zip_census": census,
        "zip_income": income + income[:15],
        "csv_lines": _build_csv_lines(rows_2010s, census, income),
    }
