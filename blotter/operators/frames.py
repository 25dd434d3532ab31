"""DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and can prune."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once, even if later steps filter on it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Exploding
    a single-element array prevents this, since Spark cannot push the filter below the explode.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def deduplicate_with_weights(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, each with its row count as ``weight``.

    Downstream steps process one row per value, however frequent it is.
    """
    return df.groupBy(*columns).agg(F.count("*").alias("weight"))


def aggregate_per_label(
    df: DataFrame,
    aggregates: Mapping[str, Sequence[Column]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return one row per label with its aggregates over all rows, computed in a single scan.

    Unlike ``groupBy``, this allows overlapping labels and emits a row for labels with no matches.
    """
    label_structs = (
        F.struct(
            *(
                expr.alias(name)
                for name, expr in zip(output_columns, [F.lit(label), *exprs])
            )
        )
        for label, exprs in aggregates.items()
    )
    return df.agg(F.array(*label_structs).alias("labelled")).select(
        F.inline("labelled")
    )
