"""Read and write Parquet tables stored as ``<location>/<name>.parquet`` files or folders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import union_by_name
from blotter.runtime import filesystem
from blotter.schemas import PERIODS, TABLES


def table_path(location: str, name: str) -> str:
    """Return the path of the named table under ``location``."""
    return filesystem.join(location, f"{name}.parquet")


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether the named table exists under ``location``."""
    return filesystem.exists(spark, table_path(location, name))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with its declared schema, matching columns by name."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Union all incident tables, tagging each row with its source table's ``period``."""
    return union_by_name(
        read_table(spark, location, name).select(F.lit(period).alias("period"), "*")
        for period, name in PERIODS.items()
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite all data at ``path`` with Snappy-compressed Parquet and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_table(
    df: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the named table and read it back."""
    return write_parquet(df, table_path(location, name), partition_by)


def register_views(spark: SparkSession, location: str, names: Iterable[str]) -> None:
    """Register each table as a temporary view with the same name."""
    for name in names:
        read_table(spark, location, name).createOrReplaceTempView(name)
