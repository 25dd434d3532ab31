"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.runtime.workspace import checkpoint


def with_running_total(
    df: DataFrame, group_column: str, order_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``running_total``: the cumulative sum per group, including the current row and its ties.

    Rows are range-partitioned into segments of similar size. Each segment is summed by one task,
    and only the segment totals are combined per group. Range boundaries are sampled, which reads
    ``df`` a second time, and are fixed by a checkpoint so that retried tasks see the same ones.
    """
    segment = F.struct(
        F.col(group_column).alias("group"), F.spark_partition_id().alias("number")
    )
    partitioned_df = checkpoint(
        df.repartitionByRange(group_column, *order_columns).withColumn(
            "stretch", segment
        )
    )
    offset_window = Window.partitionBy("stretch.group").orderBy("stretch.number")
    offsets_df = (
        partitioned_df.groupBy("stretch")
        .agg(F.sum(value_column).alias("total"))
        .select(
            "stretch",
            (F.sum("total").over(offset_window) - F.col("total")).alias("carried"),
        )
    )
    local_total = F.sum(value_column).over(
        Window.partitionBy("stretch").orderBy(*order_columns)
    )
    totals_df = partitioned_df.join(offsets_df, "stretch").withColumn(
        "running_total", F.col("carried") + local_total
    )
    return totals_df.drop("stretch", "carried")
