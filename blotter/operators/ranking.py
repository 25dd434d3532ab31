"""Ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, group: str, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should break all ties."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame, group: str, order_by: Sequence[Column], rank_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked. Each task shuffles only its local top rows."""
    return with_rank(df, group, order_by, rank_col).filter(F.col(rank_col) <= n)


def top_overall(
    df: DataFrame, order_by: Sequence[Column], rank_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows, ranked and sorted. The limit is applied before the window."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    ).orderBy(rank_col)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the row that sorts last by ``order_by``.

    This uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    values = F.struct(*(column for column in df.columns if column != key))
    last_df = df.groupBy(key).agg(F.max_by(values, F.struct(*order_by)).alias("last"))
    return last_df.select(key, "last.*").select(df.columns)
