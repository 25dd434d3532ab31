"""Partition documents into shards of similar byte size using a k-d tree over their metadata.

Each leaf is a shard, and each node represents a range of shard numbers. All nodes in a level are
split together on a narrow table of sizes and coordinates. Texts are shuffled only when the shard
assignments are joined back.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from blotter.llm.documents import document_key
from blotter.llm.running_totals import with_running_total
from blotter.operators.frames import unique_column_name
from blotter.operators.joins import lookup_join, salted_join
from blotter.runtime import filesystem
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

# Duplicate texts go to the same shard unless their combined size exceeds this fraction of a shard.
MAX_UNSPLIT_GROUP_FRACTION = 0.125


def stored_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    """Cast finite numbers to double and hash non-numeric values. Anything else becomes null."""
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _build_points(
    docs: DataFrame, key: Column, size: Column, axes: Sequence[str | Column]
) -> DataFrame:
    """Aggregate by ``key`` into a count (``rows``), total ``bytes`` and coordinates (``point``)."""
    axis_names = [f"axis_{i}" for i in range(len(axes))]
    axes_df = docs.select(key, size, *axes).toDF("key", "size", *axis_names)
    point = F.array(
        *(
            _to_coordinate(axes_df[name], axes_df.schema[name].dataType)
            for name in axis_names
        )
    )
    return axes_df.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.min(point).alias("point"),
    )


def _group_duplicate_texts(
    points: DataFrame, max_group_bytes: float, store: Store
) -> DataFrame:
    """Co-locate duplicate texts at one point and add each unsplittable ``unit`` and its size."""
    points = points.withColumn("content", F.col("key.content"))
    content_groups = points.groupBy("content").agg(
        F.count("*").alias("members"),
        F.sum("bytes").alias("total"),
        F.min("point").alias("meeting"),
    )
    within_limit = F.col("total") <= max_group_bytes
    return lookup_join(
        points, store(content_groups.filter("members > 1")), "content", "left"
    ).select(
        "key",
        "rows",
        "bytes",
        F.coalesce("meeting", "point").alias("point"),
        F.struct("content", F.when(~within_limit, F.col("key.id")).alias("id")).alias(
            "unit"
        ),
        F.when(within_limit, F.col("total"))
        .otherwise(F.col("bytes"))
        .alias("unit_bytes"),
    )


def _extents(n_axes: int) -> list[Column]:
    coordinates = [F.col("point")[axis] for axis in range(n_axes)]
    return [
        F.coalesce(F.max(value) - F.min(value), F.lit(0.0)) for value in coordinates
    ]


def _split_level(
    points: DataFrame, global_extents: Sequence[float], store: Store
) -> DataFrame:
    """Split every node with multiple ``leaves``. Nodes are keyed by their first ``shard``."""
    extents = zip(_extents(len(global_extents)), global_extents)
    relative_extents = F.array(
        *(extent / (global_extent or 1.0) for extent, global_extent in extents)
    )
    node_stats = points.groupBy("shard").agg(
        F.sum("bytes").alias("node_bytes"),
        F.array_position(relative_extents, F.array_max(relative_extents))
        .cast("int")
        .alias("widest"),
    )
    joined_df = lookup_join(points, store(node_stats), "shard")
    joined_df = joined_df.withColumn("along", F.element_at("point", F.col("widest")))
    leaves = F.col("leaves")
    left_leaves = F.shiftright("leaves", 1)
    unit_midpoint = F.col("running_total") - F.col("unit_bytes") / 2
    is_left = unit_midpoint <= F.col("node_bytes") * (left_leaves / leaves)
    child_columns = {
        "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    cumulative_df = with_running_total(joined_df, "shard", ["along", "unit"], "bytes")
    return cumulative_df.withColumns(child_columns).select(points.columns)


def _assign_consecutive_slots(duplicates: DataFrame) -> DataFrame:
    """Renumber rows that share a ``shard`` and ``slot`` consecutively, starting at that slot."""
    row = F.struct("*")
    row_id = F.monotonically_increasing_id()
    indexed_df = duplicates.select(row, F.struct("shard", "slot"), row_id, F.lit(1))
    indexed_df = checkpoint(indexed_df.toDF("row", "place", "turn", "one"))
    updated_row = F.col("row").withField(
        "slot", F.col("place.slot") + F.col("running_total") - 1
    )
    numbered_df = with_running_total(indexed_df, "place", ["turn"], "one")
    return numbered_df.select(updated_row.alias("row")).select("row.*")


def _join_shard_assignments(
    docs: DataFrame, key: Column, assignments: DataFrame
) -> DataFrame:
    """Add ``shard`` and ``slot`` to each document by joining ``assignments`` on ``key``.

    A key can have any number of rows, so they are never shuffled to a single task, to avoid skew.
    """
    key_column = unique_column_name("key", docs)
    assignment_column = unique_column_name("place", docs)
    keyed_docs = docs.withColumn(key_column, key)
    assignments = assignments.toDF(key_column, assignment_column)
    assignment = F.col(assignment_column)

    def flatten_assignment(df: DataFrame) -> DataFrame:
        output_columns = {"shard": assignment["shard"], "slot": assignment["slot"]}
        return df.withColumns(output_columns).drop(key_column, assignment_column)

    duplicate_keys = assignments.filter(assignment["rows"] > 1)
    if not duplicate_keys.count():
        return flatten_assignment(keyed_docs.join(assignments, key_column))
    unique_docs = salted_join(
        keyed_docs, assignments.filter(assignment["rows"] == 1), key_column, "inner"
    )
    return flatten_assignment(unique_docs).union(
        _assign_consecutive_slots(
            flatten_assignment(lookup_join(keyed_docs, duplicate_keys, key_column))
        )
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    target_bytes: float = 2**30,
    min_shards: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``size`` and its zero-based ``shard`` and ``slot`` (position in shard).

    The shard count is derived from ``target_bytes`` and is at least ``min_shards``. Each node is
    split at its byte-weighted median, or proportionally if it has an odd number of leaves, along
    the dimension with the largest extent relative to the corpus. Ties go to the first dimension.
    Rows with equal coordinates are ordered by text hash, so one value can span many shards.

    Shard sizes deviate from the mean by at most roughly the largest document or unsplit group of
    duplicate texts. Slots are contiguous and in a deterministic pseudorandom order. Null and
    non-finite coordinates sort first, and a null text has size 1. Duplicate rows get consecutive
    slots. Existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if not dimensions or target_bytes < 1 or min_shards < 1:
        raise ValueError(
            "sharding needs a dimension, a positive target and at least one shard"
        )
    key = document_key(id_column, text_column)
    size = stored_size(F.col(text_column))
    with scratch_tables(docs.sparkSession) as store:
        points = store(_build_points(docs, key, size, dimensions))
        total_bytes_expr = F.coalesce(F.sum("bytes"), F.lit(0))
        total_bytes, *global_extents = points.agg(
            total_bytes_expr, *_extents(len(dimensions))
        ).first()
        n_shards = max(math.ceil(total_bytes / target_bytes), min_shards)
        points = _group_duplicate_texts(
            points, MAX_UNSPLIT_GROUP_FRACTION * total_bytes / n_shards, store
        )
        points = store(
            points.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)})
        )
        for _ in range(math.ceil(math.log2(n_shards))):
            points = store(_split_level(points, global_extents, store))
        hashed_keys = points.select(
            "key", "rows", "shard", F.xxhash64("key").alias("draw")
        )
        slot = (F.col("running_total") - F.col("rows")).alias("slot")
        assignments = with_running_total(hashed_keys, "shard", ["draw", "key"], "rows")
        assignments = checkpoint(
            assignments.select("key", F.struct("shard", slot, "rows").alias("place"))
        )
    return _join_shard_assignments(docs.withColumn("size", size), key, assignments)


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write one Parquet file per shard under ``shard=N`` in a new folder, sorted by slot.

    The folder is published only once complete. Raises ``FileExistsError`` if it already exists.
    """
    spark = sharded_docs.sparkSession
    staging_path = filesystem.make_temp_path(filesystem.join(folder))
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(staging_path)
    filesystem.publish(spark, staging_path, folder)
