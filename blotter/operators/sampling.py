"""Stratified sampling with a fixed sample size per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import top_per_group

# By the Chernoff bound, a group yields too few candidate rows with probability below exp(-50).
_OVERSAMPLING_MARGIN = 50


def sample_per_group(
    df: DataFrame, group: str, group_sizes: DataFrame, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group uniformly without replacement, keeping smaller groups in full.

    ``group_sizes`` has the group column and its row ``count``. Each row gets a random sort key, and
    the rows with the lowest keys are selected. The group size gives a cutoff above which rows can
    be dropped during the scan (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
    2013), so little more than the sample is shuffled. Pass ``df`` directly from a scan, so that a
    retried task reads rows in the same order and generates the same random keys.
    """
    expected_count = (
        n
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * n)
    )
    cutoffs = group_sizes.select(
        F.col(group).alias("_group"), (expected_count / F.col("count")).alias("_cutoff")
    )
    candidates = (
        df.withColumn("_ticket", F.rand(seed))
        .join(broadcast_if_small(cutoffs), F.col(group).eqNullSafe(F.col("_group")))
        .filter(F.col("_ticket") < F.col("_cutoff"))
    )
    return top_per_group(candidates, group, [F.col("_ticket")], "_rank", n).select(
        df.columns
    )
