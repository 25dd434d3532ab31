"""Shared helpers for corpus operators: building document keys and joining results back.

Operators work on a narrow projection and only join their results back to the caller's table. The
table may therefore have any other columns; one with the same name as a result is overwritten.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.frames import unique_column_name
from blotter.operators.joins import lookup_join


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key from the id and a content hash, so null or duplicate ids are supported."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def apply_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join ``results`` to the documents and call ``transform`` to filter or extend them.

    ``results`` must be unique on its ``key`` column. ``transform`` receives the documents and the
    matching result row as a struct column, which is null for unmatched documents.
    """
    key_column = unique_column_name("key", docs)
    result_column = unique_column_name("found", docs)
    result_struct = F.struct(*(name for name in results.columns if name != "key"))
    lookup = results.select(
        F.col("key").alias(key_column), result_struct.alias(result_column)
    )
    joined = lookup_join(docs.withColumn(key_column, key), lookup, key_column, "left")
    return transform(joined, F.col(result_column)).drop(key_column, result_column)
