"""Filter a large table by a set of numeric keys with minimal data movement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_limit, salted_join
from blotter.runtime.workspace import checkpoint

_BYTES_PER_KEY = 16


def equals_any(key: str, values: Sequence[int]) -> Column:
    """Build an OR of equality predicates for a few values, so Parquet can skip non-matching pages.

    A long ``IN`` list would be pushed down only as a min/max range.
    """
    return F.expr(" OR ".join(f"`{key}` = {value:d}" for value in values) or "false")


def rows_with_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``wanted`` (left semi join)."""
    return _filter_by_keys(table, wanted.select(key), "left_semi")


def rows_without_keys(table: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``unwanted`` (left anti join)."""
    return _filter_by_keys(table, unwanted.select(key), "left_anti")


def _filter_by_keys(table: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    [key], max_keys = keys.columns, broadcast_limit(table.sparkSession) / _BYTES_PER_KEY
    if (
        keys.count() > max_keys
        and (keys := checkpoint(keys.distinct())).count() > max_keys
    ):
        return salted_join(table, keys, key, how)
    return table.join(F.broadcast(keys), key, how)
