"""Joins that broadcast the lookup side if its measured size allows, and salt hot keys otherwise."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotter.operators.frames import unique_column_name
from blotter.runtime.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.blotter.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key is salted across all tasks if it may account for more than this fraction of the rows.
HOT_KEY_FRACTION = 0.001

_SLOT_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Runs a Spark job to measure its size."""
    row_bytes = F.lit(_SLOT_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast limit.

    Measuring evaluates ``df``, so checkpoint it first if it is expensive to compute. A larger
    DataFrame is returned unchanged, leaving adaptive query execution (AQE) to handle skew in the
    shuffle join. AQE does not do so next to an aggregation on the join key; use ``lookup_join``
    in that case.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def collect_if_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``df`` to avoid skew.

    Hot keys are detected with a fixed-size frequent-items sketch. Their rows are salted by source
    partition id, and the matching ``lookup_df`` rows are replicated for every salt value. All other
    keys join as usual. The join key can have any type, but it must be the same on both sides.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salt_col = unique_column_name("salt", df, lookup_df)
    key_hashes = df.select(F.xxhash64(key).alias("hash"))
    [(hot_hashes,)] = key_hashes.freqItems(["hash"], HOT_KEY_FRACTION).collect()
    is_hot = F.xxhash64(key).isin(hot_hashes)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    # Force a sort-merge join so Spark cannot broadcast a side based on its compressed size.
    salted = df.withColumn(salt_col, row_salt).hint("merge")
    return salted.join(
        lookup_df.withColumn(salt_col, all_salts), [key, salt_col], how
    ).drop(salt_col)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup_df`` if it fits and salting otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)
