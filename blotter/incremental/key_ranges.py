"""Min/max file pruning for Parquet files sorted by an integer key.

Lookup cost depends on the requested keys rather than on table size: a small lookup reads one page
per key, and a large one reads only the files whose ranges contain a requested key.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.frames import empty_dataframe, unique_column_name
from blotter.operators.joins import collect_if_within_limit
from blotter.operators.membership import equals_any, rows_with_keys

ROWS_PER_FILE_SETTING = "spark.blotter.rowsPerKeyedFile"
DEFAULT_ROWS_PER_FILE = 500_000

# Maximum number of keys to push down to the Parquet reader as individual predicates.
FEW_KEYS = 256


class KeyRange(NamedTuple):
    """The minimum and maximum key in a file."""

    file: str
    lowest: int
    highest: int


def sorted_writer(df: DataFrame, *sort_cols: str) -> DataFrameWriter:
    """Return a writer for sorted files with a row limit. Hot keys are spread across tasks."""
    salt_col = unique_column_name("origin", df)
    partitioned_df = df.withColumn(salt_col, F.spark_partition_id()).repartitionByRange(
        *sort_cols, salt_col
    )
    rows_per_file = df.sparkSession.conf.get(
        ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE)
    )
    sorted_df = partitioned_df.drop(salt_col).sortWithinPartitions(*sort_cols)
    return sorted_df.write.option("maxRecordsPerFile", rows_per_file)


def collect_key_ranges(scan_df: DataFrame, key: str, *group_cols: str) -> list[tuple]:
    """Collect ``(*group_cols, file_name, min_key, max_key)`` for each file with a non-null key."""
    grouped_by_file = scan_df.dropna(subset=key).groupBy(
        *group_cols, "_metadata.file_name"
    )
    return sorted(map(tuple, grouped_by_file.agg(F.min(key), F.max(key)).collect()))


def _select_representative_keys(keys: DataFrame, bounds: np.ndarray) -> list[int]:
    """Return the minimum key of each non-empty bucket.

    Each bound is its own bucket, as is each open interval between or beyond the bounds.
    """

    @F.arrow_udf("long")
    def assign_bucket(values: pa.Array) -> pa.Array:
        return pa.array(
            sum(np.searchsorted(bounds, values, side) for side in ("left", "right"))
        )

    [key] = keys.columns
    return [
        min_key for _, min_key in keys.groupBy(assign_bucket(key)).min(key).collect()
    ]


def look_up(
    ranges: Sequence[KeyRange], schema: StructType, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key appears in ``lookup_df``, pruning files by key range."""
    spark = lookup_df.sparkSession
    keys = lookup_df.select(key).dropna().distinct()
    if not ranges:
        return empty_dataframe(spark, schema)
    files, min_keys, max_keys = map(np.array, zip(*ranges))
    if (collected_keys := collect_if_within_limit(keys, FEW_KEYS)) is not None:
        probes = sorted(value for (value,) in collected_keys)
    else:
        probes = sorted(
            _select_representative_keys(keys, np.union1d(min_keys, max_keys))
        )
    may_match = np.searchsorted(probes, min_keys) < np.searchsorted(
        probes, max_keys, "right"
    )
    if not may_match.any():
        return empty_dataframe(spark, schema)
    df = spark.read.schema(schema).parquet(*files[may_match].tolist())
    return (
        rows_with_keys(df, keys, key)
        if collected_keys is None
        else df.filter(equals_any(key, probes))
    )
