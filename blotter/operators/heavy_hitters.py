"""Find heavy hitters, the values that account for a large share of a column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import checkpoint

_BUCKETS_PER_HITTER = 16


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values found in at least ``1 / one_in`` of the rows, with their exact ``count``.

    The first pass counts hash buckets, like one row of a count-min sketch. A value can reach the
    threshold only if its bucket does, so the second pass counts only the values in those buckets.
    This avoids shuffling most of the long tail of rare values.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(_BUCKETS_PER_HITTER * one_in)).alias(
        "bucket"
    )
    bucketed = df.select(column, bucket)
    sketch = checkpoint(bucketed.groupBy("bucket").count())
    [(total,)] = sketch.agg(F.sum("count")).collect()
    is_heavy = F.col("count") * one_in >= (total or 0)
    candidates = lookup_join(bucketed, sketch.filter(is_heavy), "bucket", "left_semi")
    return candidates.groupBy(column).count().filter(is_heavy)
