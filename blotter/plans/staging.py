"""Ingestion of raw source files into the typed Parquet tables that downstream jobs read.

Every table is fully overwritten, so an interrupted load can safely be rerun.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import aggregate_per_label, union_by_name
from blotter.runtime.workspace import resolve_output_folder
from blotter.schemas import CSV_DATASETS, INCIDENT_COLUMNS, INCIDENT_TABLES, TABLES
from blotter.sources.code_list import split_code_lines
from blotter.sources.csv_records import (
    build_file_layouts,
    parse_records,
    read_uniform_csv,
)
from blotter.sources.raw import read_code_lines, read_csv_lines, read_first_lines
from blotter.sources.tables import write_table


def parse_datasets(
    lines: DataFrame, header_lines: DataFrame, datasets: Sequence[str]
) -> dict[str, DataFrame]:
    """Parse CSV lines into a typed DataFrame per dataset, reading all file headers only once."""
    columns = sorted({name for dataset in datasets for name in TABLES[dataset].names})
    layouts = build_file_layouts(header_lines, columns)
    return {
        dataset: parse_records(
            lines.filter(F.col("dataset") == dataset), layouts, TABLES[dataset]
        )
        for dataset in datasets
    }


def stage_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, so small ones don't leave executors idle, and read them back."""

    @inheritable_thread_target(spark)
    def write(name: str) -> DataFrame:
        return write_table(tables[name], folder, name)

    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def _stage_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None, datasets: Sequence[str]
) -> dict[str, DataFrame]:
    lines = read_csv_lines(spark, data_dir, datasets)
    tables = parse_datasets(
        lines, read_first_lines(spark, data_dir, datasets), datasets
    )
    return stage_tables(spark, tables, resolve_output_folder(spark, output_dir))


def ingest_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the five CSV datasets and the code list, and count the lines read and rows written.

    Headers, blank lines, lines with malformed quoting and files without a valid header are skipped.
    A wrong field count or an unparsable value produces nulls. A dataset without files is staged as
    an empty table.
    """
    csv_lines = read_csv_lines(spark, data_dir, CSV_DATASETS)
    header_lines = read_first_lines(spark, data_dir, CSV_DATASETS)
    code_lines = read_code_lines(spark, data_dir)
    tables = parse_datasets(csv_lines, header_lines, CSV_DATASETS)
    tables["mo_codes"] = split_code_lines(code_lines)
    staged = stage_tables(spark, tables, resolve_output_folder(spark, output_dir))

    input_lines = [
        csv_lines.select("dataset"),
        code_lines.select(F.lit("mo_codes").alias("dataset")),
    ]
    output_rows = (
        table.select(F.lit(name).alias("table")) for name, table in staged.items()
    )
    combined = union_by_name(input_lines).unionByName(
        union_by_name(output_rows), allowMissingColumns=True
    )
    count_exprs = {
        name: [F.count_if(F.col("dataset") == name), F.count_if(F.col("table") == name)]
        for name in staged
    }
    return aggregate_per_label(
        combined, count_exprs, ["source", "lines_read", "rows_written"]
    )


def ingest_incident_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the incident files of both periods, regardless of header spelling and column order."""
    return union_by_name(
        table.select("line_id", F.lit(name).alias("dataset"), *INCIDENT_COLUMNS)
        for name, table in _stage_csv(
            spark, data_dir, output_dir, INCIDENT_TABLES
        ).items()
    )


def ingest_station_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the police station file."""
    return _stage_csv(spark, data_dir, output_dir, ["stations"])["stations"]


def ingest_income_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the household income files, keeping currency amounts as raw strings."""
    return _stage_csv(spark, data_dir, output_dir, ["zip_income"])["zip_income"]


def ingest_census_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the census files."""
    return _stage_csv(spark, data_dir, output_dir, ["zip_census"])["zip_census"]


def ingest_mo_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the method code list as a lookup table of codes and descriptions."""
    codes = split_code_lines(read_code_lines(spark, data_dir))
    return write_table(codes, resolve_output_folder(spark, output_dir), "mo_codes")


def ingest_inferred_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "other",
) -> DataFrame:
    """Stage CSV files that have no declared schema, keeping all columns and inferring their types.

    ``data_dir`` is a single file or a directory of files with the same header.
    """
    return write_table(
        read_uniform_csv(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        table,
    )
