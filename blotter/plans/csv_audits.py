"""Data quality checks on raw CSV files before staging: types, headers and malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import is_valid_timestamp
from blotter.functions.labels import first_matching_label
from blotter.functions.numbers import is_decimal, parse_integer
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_TABLES, INCIDENTS
from blotter.sources import csv_records as csv
from blotter.sources.raw import read_csv_lines, read_first_lines, stable_file_splits
from blotter.sources.tables import table_path, write_parquet

# Ordered from narrowest to widest: each type can hold the values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _narrowest_type(value: Column, bigint_value: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits the string ``value``.

    ``bigint_value`` is the value parsed as a bigint, or null if it cannot be parsed.
    """
    fits_int = bigint_value.between(-(2**31), 2**31 - 1)
    return (
        F.when(fits_int, 0)
        .when(bigint_value.isNotNull(), 1)
        .when(is_decimal(value), 2)
        .otherwise(3)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file from all its values to reveal schema drift.

    Each column gets the narrowest of int, bigint, double and string that fits all its non-empty
    values. Empty columns and date columns are inferred as strings.
    """
    lines = read_csv_lines(spark, data_dir)
    value = F.col("value")
    column_stats = (
        csv.filter_data_lines(lines)
        .select("file_id", F.posexplode(csv.split_fields()).alias("at", "value"))
        .filter(value != "")
        .withColumn("whole", parse_integer(value))
        .groupBy("file_id", "at")
        .agg(
            F.count("*").alias("value_count"),
            F.max(_narrowest_type(value, F.col("whole"))).alias("type"),
        )
    )
    header_columns = csv.parse_file_headers(read_first_lines(spark, data_dir)).select(
        "file_id", F.posexplode("headings").alias("at", "column_name")
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(WIDENING_TYPES)), "type"), F.lit("string")
    )
    return header_columns.join(column_stats, ["file_id", "at"], "left").select(
        "file_id",
        (F.col("at") + 1).alias("column_no"),
        "column_name",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moved, missing and extra columns that would break a positional union of incident files.

    Positions are 1-based. If a header cannot be parsed, every column is reported as missing.
    """
    headers = csv.parse_file_headers(read_first_lines(spark, data_dir, INCIDENT_TABLES))
    expected = F.lit(list(INCIDENT_COLUMNS))
    actual = F.col("found")

    def find_position(names: Column) -> Column:
        return F.nullif(F.array_position(names, F.col("column_name")), F.lit(0)).cast(
            "int"
        )

    column_status = first_matching_label(
        {
            "missing": F.col("found_no").isNull(),
            "extra": F.col("expected_no").isNull(),
            "moved": F.col("found_no") != F.col("expected_no"),
        },
        default="in_place",
    )
    return (
        headers.withColumn(
            "found", F.coalesce(F.transform("headings", csv.column_name), F.array())
        )
        .withColumn(
            "column_name",
            F.explode(F.array_remove(F.array_union(expected, actual), "")),
        )
        .withColumns(
            {"expected_no": find_position(expected), "found_no": find_position(actual)}
        )
        .select(
            "file_id",
            "column_name",
            "expected_no",
            "found_no",
            column_status.alias("verdict"),
        )
    )


def validate_incident_lines(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Add typed incident columns and a validation status (``verdict``) to each non-header line."""
    layouts = csv.build_file_layouts(header_lines, INCIDENT_COLUMNS, spaced_only=True)
    data_lines = lines.filter(~csv.is_header()).join(layouts, "file_id", "left")
    validation_status = first_matching_label(
        {
            "blank": csv.is_blank(),
            "no_header": F.col("header_width").isNull(),
            "bad_quotes": ~csv.is_well_quoted(),
            "field_count": F.size("fields") != F.col("header_width"),
            "bad_report_no": F.col("report_no").isNull(),
            "bad_area": F.col("area").isNull(),
            "bad_date": ~is_valid_timestamp(F.col("date_rptd")),
        },
        default="ok",
    )
    records = csv.with_parsed_columns(data_lines, INCIDENTS)
    return records.select(
        *lines.columns, *INCIDENT_COLUMNS, validation_status.alias("verdict")
    )


def incident_csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept valid incident lines and quarantine invalid ones with a failure reason.

    A single pass writes both partitions of ``validated_incidents.parquet``: ``outcome=accepted``
    holds typed rows, and ``outcome=quarantined`` holds the raw lines with their failure reasons.
    Both partitions are readable even when empty.
    """
    path = table_path(resolve_output_folder(spark, output_dir), "validated_incidents")
    header_lines = read_first_lines(spark, data_dir, INCIDENT_TABLES)
    is_valid = F.col("verdict") == "ok"
    output_columns = {
        "outcome": F.when(is_valid, ACCEPTED).otherwise(QUARANTINED),
        "line": F.when(~is_valid, F.col("line")),
        **{name: F.when(is_valid, F.col(name)) for name in INCIDENT_COLUMNS},
    }
    with stable_file_splits(spark):
        lines = read_csv_lines(spark, data_dir, INCIDENT_TABLES, numbered=True)
        validated_df = validate_incident_lines(lines, header_lines).withColumns(
            output_columns
        )
        written_df = write_parquet(validated_df, path, partition_by=["outcome"])
    for partition_path in (
        filesystem.join(path, f"outcome={name}") for name in (ACCEPTED, QUARANTINED)
    ):
        if not filesystem.exists(spark, partition_path):
            written_df.drop("outcome").limit(0).write.parquet(partition_path)
    return written_df.select("line_id", "file_id", "verdict")
