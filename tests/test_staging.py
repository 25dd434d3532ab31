"""Test raw data ingestion from files and from line tables. The malformed lines are synthetic."""

import gzip
import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.plans import answers, csv_audits, history, income, staging
from blotter.runtime.workspace import resolve_shared_folder
from blotter.sources import raw
from blotter.sources.raw import read_csv_lines, read_first_lines, read_text_files
from tests.builders import INCIDENT_HEADER, code_lines, csv_file
from tests.compare import assert_rows_equal, connect_duckdb

VALID_LINE = (
    '7,01/02/2015 12:00:00 AM,,07,Ash ,"A, ""B""",0416,x,F,"",IC,a\\b,38.5,-117'
)
VALID_ROW = (
    *(
        7,
        "01/02/2015 12:00:00 AM",
        None,
        7,
        "Ash ",
        'A, "B"',
        "0416",
        "x",
        "F",
        None,
        "IC",
    ),
    *("a\\b", 38.5, -117.0),
)


@pytest.fixture(scope="module")
def raw_files(small_city, tmp_path_factory):
    """Write the small_city line tables as raw CSV and text files and return their folder."""
    folder = tmp_path_factory.mktemp("raw")
    content_expr = "string_agg(line || chr(10), '' ORDER BY line_no)"
    with connect_duckdb(small_city) as conn:
        query = f"SELECT dataset, file_id, {content_expr} FROM csv_lines GROUP BY ALL"
        files = conn.sql(query).fetchall()
        [(codes,)] = conn.sql(f"SELECT {content_expr} FROM mo_code_lines").fetchall()
    for dataset, file_id, content in files:
        (folder / f"{dataset}.csv").mkdir(exist_ok=True)
        (folder / f"{dataset}.csv" / f"{file_id}.csv").write_text(
            content, encoding="utf-8"
        )
    (folder / "mo_codes.txt").write_text(codes, encoding="utf-8")
    return str(folder)


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 1001)]
    (tmp_path / "windows.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:20]).encode())
    )
    result = read_text_files(spark, {"notes": str(tmp_path)})
    expected = [*enumerate(lines, start=1), *enumerate(lines[:20], start=1)]
    assert_rows_equal(result.select("line_no", "line"), expected)
    assert result.select("line_id").distinct().count() == len(expected)
    assert result.select("file_id").distinct().count() == 2


def test_line_numbering_fails_when_file_splits_change(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "notes.txt").write_text("line\n" * 1_000)
    result = read_text_files(spark, {"notes": str(tmp_path)})
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(Exception, match="cut differently"):
        result.collect()


def test_large_files_are_read_in_splits_without_copying(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    header = "Zip Code,Community,Estimated Median Income"
    rng = random.Random(0)
    lines = [
        f"{n},{rng.randbytes(40).hex()},$6" if n % 9_000 else header
        for n in range(30_000)
    ]
    (tmp_path / "zip_income.csv").write_text("\n".join(lines))
    (tmp_path / "zip_census.csv").write_text("Zip Code,Average Household Size\n29999,2")
    scratch_dir = Path(resolve_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.rglob("*"))
    staged = staging.ingest_income_csv(spark, str(tmp_path), str(tmp_path / "staged"))
    counts = staged.selectExpr("count(DISTINCT line_id)", "count(zip_code)")
    assert counts.first() == (29_999, 29_996)
    assert (
        income.income_per_person_from_csv(spark, str(tmp_path))
        .first()
        .income_per_person
        == 3
    )
    assert (
        sum(
            path.stat().st_size for path in set(scratch_dir.rglob("*")) - existing_paths
        )
        < 50_000
    )


def test_headers_are_read_without_full_file_scan(spark, tmp_path):
    folder = tmp_path / "incidents_2010s.csv"
    folder.mkdir()
    # This synthetic gzip file is truncated, so reading it to the end would fail.
    compressed = gzip.compress(
        f"{INCIDENT_HEADER}\n".encode() + b"1,2,3\n" * 3_000_000, 1
    )
    (folder / "long.csv.gz").write_bytes(compressed[:-100])
    for name, text in (("empty", ""), ("blank", "\nx"), ("short", "a,b\n1,2")):
        (folder / f"{name}.csv").write_text(text)
    first_lines = read_first_lines(spark, str(tmp_path)).select("line")
    assert_rows_equal(first_lines, [(INCIDENT_HEADER,), ("",), ("a,b",)])
    assert csv_audits.csv_header_audit(spark, str(tmp_path)).count() == 3 * 14 + 2


@pytest.mark.parametrize("direct", [True, False], ids=["opened", "scanned"])
def test_first_lines_match_for_direct_read_and_spark_scan(
    spark, tmp_path, monkeypatch, direct
):
    monkeypatch.setattr(raw, "_opens_without_spark", lambda uris: direct)
    folder = tmp_path / "a 100% odd name" / "stations.csv"
    folder.mkdir(parents=True)
    for file_no, text in enumerate(
        ["\ufeffé,b\r\n1", "old mac\r1", "no end", "\n1", ""]
    ):
        (folder / f"{file_no}.csv").write_bytes(text.encode())
    location = str(folder.parent)
    lines = (
        read_csv_lines(spark, location)
        .filter("line_no = 1")
        .select("file_id", "line")
        .collect()
    )
    assert sorted(line for _, line in lines) == ["", "no end", "old mac", "é,b"]
    assert_rows_equal(read_first_lines(spark, location), lines)


def test_raw_files_and_line_tables_give_same_results(spark, raw_files, small_city):
    expected = answers.raw_files_to_answers(spark, small_city).collect()
    assert_rows_equal(
        answers.raw_files_to_answers(spark, Path(raw_files).as_uri()), expected
    )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stations"):
        read_csv_lines(spark, str(tmp_path), ["stations"])


def test_staging_rerun_overwrites_all_tables(spark, small_city, make_city, tmp_path):
    staging.ingest_all_sources(spark, small_city, str(tmp_path))
    from_staged = income.income_per_person_from_csv(spark, str(tmp_path), raw=False)
    assert_rows_equal(
        from_staged, income.income_per_person_from_csv(spark, small_city).collect()
    )

    input_dir = make_city(
        csv_lines=csv_file(
            1, "incidents_2010s", INCIDENT_HEADER, VALID_LINE, "", '1,"cut', VALID_LINE
        ),
        mo_code_lines=code_lines("0416 Hit with Weapon"),
    )
    zero_counts = [
        (name, 0, 0)
        for name in ("incidents_2020s", "stations", "zip_income", "zip_census")
    ]
    report = staging.ingest_all_sources(spark, input_dir, str(tmp_path))
    assert_rows_equal(
        report, [("incidents_2010s", 5, 2), ("mo_codes", 1, 1), *zero_counts]
    )
    assert len(list(tmp_path.iterdir())) == 6
    staged_path = tmp_path / "incidents_2010s.parquet"
    assert_rows_equal(
        spark.read.parquet(str(staged_path)), [(1002, *VALID_ROW), (1005, *VALID_ROW)]
    )
    largest_file = max(
        staged_path.glob("*.parquet"), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"


def test_csv_columns_are_aligned_by_header_name(spark, make_city):
    lines = csv_file(1, "zip_income", "Zip Code,Community", "1,A")
    lines += csv_file(
        2, "zip_income", '"Batch"," COMMUNITY ",zip code,Zip Code', "x,B,2,3"
    )
    staged = staging.ingest_income_csv(spark, make_city(csv_lines=lines))
    assert_rows_equal(staged, [(1002, 1, "A", None), (2002, 2, "B", None)])


def test_csv_parsing_matches_reference_parser_for_all_short_lines(spark, make_city):
    def generate_strings(max_length):
        return [
            "".join(p)
            for size in range(max_length + 1)
            for p in product('a," ', repeat=size)
        ]

    field_values = {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings(4)
    }
    field_values |= {
        text: text for text in generate_strings(6) if not set(text) & set(',"')
    }

    def parse_fields(line):
        if line in field_values:
            return [field_values[line]]
        for pos in (pos for pos, character in enumerate(line) if character == ","):
            if line[:pos] in field_values and (rest := parse_fields(line[pos + 1 :])):
                return [field_values[line[:pos]], *rest]
        return None

    lines = csv_file(
        0, "zip_income", "Community,Estimated Median Income", *generate_strings(6)
    )
    expected = [
        (line["line_id"], *(text or None for text in [*fields, None][:2]))
        for line in lines[1:]
        if line["line"].strip() and (fields := parse_fields(line["line"]))
    ]
    staged = staging.ingest_income_csv(spark, make_city(csv_lines=lines))
    assert_rows_equal(staged.drop("zip_code"), expected)


def test_schema_inference_keeps_all_columns_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'AREA ,Unit Name,Share\n01,"A ""B"", C",0.5\n2,D,1\n'
    )
    staged = staging.ingest_inferred_csv(spark, str(tmp_path))
    assert staged.dtypes == [
        ("area", "int"),
        ("unit_name", "string"),
        ("share", "double"),
    ]
    assert_rows_equal(staged, [(1, 'A "B", C', 0.5), (2, "D", 1.0)])

    (tmp_path / "b.csv").write_text("Share,Unit Name,AREA \n1,E,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        staging.ingest_inferred_csv(spark, str(tmp_path))


def test_colliding_normalized_column_names_are_made_unique(spark, tmp_path):
    (tmp_path / "a.csv").write_text("AREA ,Area,area_2\n1,2,3\n")
    staged = staging.ingest_inferred_csv(spark, str(tmp_path))
    assert staged.first().asDict() == {"area": 1, "area_2": 2, "area_2_3": 3}


def test_long_lines_are_not_truncated(spark, make_city):
    quoted_field = '"' + '""a' * 100_000 + '"'
    commas = "," * 100_000
    lines = csv_file(
        1, "zip_income", "Zip Code,Community", f"1,{quoted_field}", f"2,B{commas}"
    )
    staged = staging.ingest_income_csv(spark, make_city(csv_lines=lines))
    assert_rows_equal(
        staged.select("zip_code", "community"), [(1, '"a' * 100_000), (2, "B")]
    )


def test_lines_are_accepted_or_quarantined_and_rerun_overwrites_both(
    spark, make_city, tmp_path
):
    def validate(*lines):
        input_dir = make_city(
            csv_lines=csv_file(1, "incidents_2020s", INCIDENT_HEADER, *lines)
        )
        csv_audits.incident_csv_validation(spark, input_dir, str(tmp_path))

    malformed_lines = {
        " ": "blank",
        '1,"cut': "bad_quotes",
        VALID_LINE + ",": "field_count",
        "x" + VALID_LINE: "bad_report_no",
        VALID_LINE.replace(",07,", ",,"): "bad_area",
        VALID_LINE.replace("01/02", "02/30"): "bad_date",
    }
    accepted_path, quarantine_path = (
        tmp_path / "validated_incidents.parquet" / f"outcome={outcome}"
        for outcome in ("accepted", "quarantined")
    )
    validate(*malformed_lines, VALID_LINE)
    metadata_columns = "line_id", "file_id", "dataset", "line_no", "line", "verdict"
    assert_rows_equal(
        spark.read.parquet(str(accepted_path)).drop(*metadata_columns), [VALID_ROW]
    )
    assert_rows_equal(
        spark.read.parquet(str(quarantine_path)).select(
            "file_id", "line_no", "line", "verdict"
        ),
        [
            (1, line_no, *entry)
            for line_no, entry in enumerate(malformed_lines.items(), start=2)
        ],
    )
    validate(VALID_LINE, VALID_LINE)
    assert spark.read.parquet(str(accepted_path)).count() == 2
    assert (
        spark.read.parquet(str(quarantine_path)).select("line", "verdict").count() == 0
    )
    validate(*malformed_lines)
    assert spark.read.parquet(str(accepted_path)).select("report_no").count() == 0


def test_history_aligns_columns_by_name_and_can_be_partitioned(
    spark, small_city, tmp_path
):
    for name, step in (("incidents_2010s", 1), ("incidents_2020s", -1)):
        table = pq.read_table(f"{small_city}/{name}.parquet")
        pq.write_table(
            table.select(table.column_names[::step]), tmp_path / f"{name}.parquet"
        )
    result = history.incident_history(
        spark, str(tmp_path), str(tmp_path), ["report_year"]
    )
    assert_rows_equal(result, history.incident_history(spark, small_city).collect())
    assert (tmp_path / "incident_history.parquet" / "report_year=2015").is_dir()
