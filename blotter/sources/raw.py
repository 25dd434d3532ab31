"""Read raw data deliveries as DataFrames with one row per line.

A delivery is a location containing either prebuilt line tables (``csv_lines.parquet`` and
``mo_code_lines.parquet``) or the source files: ``<dataset>.csv`` (a file or folder) for each CSV
dataset, and ``mo_codes.txt``. Files are read in place as parallel splits and never copied.
Their ``file_id`` is the ``xxhash64`` of ``file_path``.
"""

import codecs
import io
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.frames import union_by_name, with_column_evaluated_once
from blotter.operators.joins import lookup_join
from blotter.runtime import filesystem
from blotter.runtime.session import default_settings, register_pickle_by_value
from blotter.runtime.workspace import checkpoint
from blotter.schemas import CSV_DATASETS
from blotter.sources.tables import has_table, read_table

register_pickle_by_value(__name__)

# Compression formats that use Hadoop-specific framing.
_HADOOP_ONLY_EXTENSIONS = (".deflate", ".lz4", ".snappy")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    block = F.struct(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
    )
    lines = spark.read.text(path).select("value", "_metadata.file_path", block)
    return lines.toDF("line", "file_path", "block")


def _number_rows_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Assign 1-based row numbers within each run of equal values, across a task's batches."""
    prev_value, run_length = None, 0
    for values in map(np.asarray, batches):
        indices = np.arange(len(values))
        is_run_start = np.append(values[0] != prev_value, values[1:] != values[:-1])
        row_numbers = (
            indices
            + 1
            - np.maximum.accumulate(np.where(is_run_start, indices, -run_length))
        )
        prev_value = values[-1]
        run_length = row_numbers[-1]
        yield pa.array(row_numbers)


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("block.file_id").orderBy("block.start")
    )
    block_counts = lines.groupBy("block").count()
    return checkpoint(
        block_counts.select("block", (running_total - F.col("count")).alias("before"))
    )


def stable_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits stable within the context, even if the number of executors changes."""
    min_partitions = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions})


def read_text_files(
    spark: SparkSession, paths: Mapping[str, str], numbered: bool = True
) -> DataFrame:
    """Read the files under each dataset's path, returning one row per line.

    ``line_no`` is the row number within a split plus the line count of all preceding splits, which
    requires an initial counting pass. The read fails if Spark later splits a file differently, so
    process large files within ``stable_file_splits``. With ``numbered=False``, there is one pass
    and ``line_no`` is null after a file's first split, which is enough to identify headers.
    """

    def read_dataset(dataset_index: int, dataset: str) -> DataFrame:
        raw_lines = _scan(spark, paths[dataset])
        row_number = F.arrow_udf(_number_rows_within_runs, "long").asNondeterministic()(
            F.xxhash64("block")
        )
        line_id = F.monotonically_increasing_id() * len(paths) + dataset_index
        lines = raw_lines.withColumn("place", row_number).withColumn("line_id", line_id)
        offset = F.when(F.col("block.start") == 0, 0)
        if numbered:
            lines = lookup_join(
                lines, _compute_block_offsets(raw_lines), "block", "left"
            )
            offset = F.coalesce(
                offset, "before", F.raise_error("a file was cut differently")
            )
        return lines.select(
            "line_id",
            "block.file_id",
            F.lit(dataset).alias("dataset"),
            (offset + F.col("place")).alias("line_no"),
            "line",
            "file_path",
        )

    return union_by_name(
        read_dataset(index, dataset) for index, dataset in enumerate(paths)
    )


def _read_first_line(uri: str) -> bytes | None:
    """Return a file's first line as Spark would read it, or None if the file is empty."""
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with io.TextIOWrapper(fs.open_input_stream(path), "latin-1") as reader:
        line = reader.readline().encode("latin-1").removeprefix(codecs.BOM_UTF8)
    return line.removesuffix(b"\n") if line else None


def _opens_without_spark(uris: Sequence[str]) -> bool:
    if not uris or any(uri.endswith(_HADOOP_ONLY_EXTENSIONS) for uri in uris):
        return False
    try:
        _read_first_line(uris[0])
    except (OSError, pa.ArrowException):
        return False
    return True


def _csv_paths(
    spark: SparkSession, location: str, datasets: Sequence[str] | None
) -> dict:
    paths = {
        name: filesystem.join(location, f"{name}.csv")
        for name in datasets or CSV_DATASETS
    }
    existing_paths = {
        name: path for name, path in paths.items() if filesystem.exists(spark, path)
    }
    if not existing_paths:
        raise FileNotFoundError(f"{location} holds no CSV files of {', '.join(paths)}")
    return existing_paths


def read_csv_lines(
    spark: SparkSession,
    location: str,
    datasets: Sequence[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read a delivery's CSV lines for the given datasets, or for all datasets by default."""
    if has_table(spark, location, "csv_lines"):
        lines = read_table(spark, location, "csv_lines")
        return (
            lines
            if datasets is None
            else lines.filter(F.col("dataset").isin(*datasets))
        )
    return read_text_files(spark, _csv_paths(spark, location, datasets), numbered)


def read_first_lines(
    spark: SparkSession, location: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``file_id`` and first ``line`` of each CSV file.

    Tasks use PyArrow to read only the start of each file. If PyArrow cannot read the files, this
    falls back to a full Spark scan.
    """
    if has_table(spark, location, "csv_lines"):
        first_lines = read_csv_lines(spark, location, datasets).filter(
            F.col("line_no") == 1
        )
        return first_lines.groupBy("file_id").agg(
            F.min_by("line", "line_id").alias("line")
        )
    paths = _csv_paths(spark, location, datasets)
    files = union_by_name(
        spark.read.load(path, "binaryFile").select("_metadata.file_path")
        for path in paths.values()
    )
    if not _opens_without_spark(files.inputFiles()):
        lines = read_text_files(spark, paths, numbered=False)
        return lines.filter(F.col("line_no") == 1).select("file_id", "line")

    @F.arrow_udf("binary")
    def read_first_line_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(_read_first_line, uris.to_pylist()), pa.binary())

    headers = with_column_evaluated_once(
        files, "line", read_first_line_udf("file_path").cast("string")
    )
    return headers.select(F.xxhash64("file_path").alias("file_id"), "line").dropna()


def read_code_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of a delivery's method code list."""
    if has_table(spark, location, "mo_code_lines"):
        return read_table(spark, location, "mo_code_lines")
    path = filesystem.join(location, "mo_codes.txt")
    return read_text_files(spark, {"mo_codes": path}).select("line_no", "line")
