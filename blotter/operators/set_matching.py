"""Exact best-match set similarity join for small vocabularies of frequent tokens.

With a small vocabulary, too many sets share a token to compare them pairwise. They are therefore
partitioned recursively by their next shared token, rarest first. Among targets that share only the
tokens of such a ``bucket`` with a probe, only the smallest can be its best match. Once a set has
few candidates left, splitting stops and they are compared directly. The cost of a small set is
therefore bounded by its own size, regardless of how many other sets there are. A large set is not
split beyond its first token, and is compared only with sets in its size class.

Spark splits a bucket only while it is too large for one task. The task does the rest in memory and
returns one match per probe, so a set's many sub-bucket entries are neither shuffled nor stored.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from blotter.operators.bucket_search import MAX_SUFFIX_TOKENS, find_best_bucket_matches
from blotter.operators.frames import union_by_name
from blotter.operators.joins import lookup_join
from blotter.runtime.session import shuffle_partitions
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

# Size classes are logarithmic; each spans this factor.
_SIZE_CLASS_BASE = 32

# Number of tokens a task processes from each side of a bucket.
BLOCK_TOKENS = 2**22

# Buckets are batched into this many groups per task, so that tiny buckets share a UDF call.
_GROUPS_PER_TASK = 64


def _size_class(size: Column) -> Column:
    return F.floor(F.log(float(_SIZE_CLASS_BASE), F.least(size, F.lit(2**31)) + 1))


def _order_tokens_by_rarity(
    sets: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Encode each set's tokens as integer ids in ``ahead``, in a global rarest-first order.

    A target starts in the bucket of its size class, and a probe in those of all sizes it can match.
    """
    set_tokens = sets.select("id", "is_probe", F.explode("tokens").alias("token"))
    vocabulary = (
        set_tokens.groupBy("token")
        .count()
        .withColumn("number", F.monotonically_increasing_id())
    )
    sorted_token_ids = F.sort_array(F.collect_list(F.struct("count", "number")))[
        "number"
    ]
    size = F.col("size")
    ratio = F.when(F.col("is_probe"), max(min_similarity, 1e-9)).otherwise(1)
    size_classes = F.sequence(
        _size_class(F.floor(size * ratio)), _size_class(F.ceil(size / ratio))
    )
    return (
        lookup_join(set_tokens, store(vocabulary), "token")
        .groupBy("id", "is_probe")
        .agg(F.count("*").alias("size"), sorted_token_ids.alias("ahead"))
        .withColumn(
            "bucket", F.explode(F.transform(size_classes, lambda x: F.array(x)))
        )
    )


def _split_buckets(
    sets: DataFrame, num_shared: int, min_shared: int, min_similarity: float
) -> DataFrame:
    """Split buckets on shared token number ``num_shared``, pruning by the match thresholds."""
    max_shared = num_shared + F.size("ahead") - F.col("at") - 1
    child_cols = {
        "bucket": F.array_append("bucket", F.col("token")),
        "ahead": F.slice("ahead", F.col("at") + 2, F.size("ahead")),
    }
    return (
        sets.select("*", F.posexplode("ahead").alias("at", "token"))
        .filter(
            (max_shared >= min_shared) & (max_shared / F.col("size") >= min_similarity)
        )
        .withColumns(child_cols)
        .select("id", "is_probe", "size", *child_cols)
    )


def _select_candidates(pairs: DataFrame, target: Column, num_shared: int) -> DataFrame:
    similarity = num_shared / (F.col("size") + target["size"] - num_shared)
    candidates = pairs.select("id", target["id"], F.lit(num_shared), similarity)
    return candidates.toDF("id", "match_id", "shared", "similarity")


def _group_block_pairs(sets: DataFrame, num_partitions: int) -> GroupedData:
    """Group rows so that each probe block of a bucket is paired with each of its target blocks."""

    def assign_blocks(side: str, is_same_side: Column) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("id"), F.ceil(side)))
        return F.explode(
            F.when(is_same_side, own_block).otherwise(
                F.sequence(F.lit(0), F.ceil(side) - 1)
            )
        )

    group = F.pmod(
        F.hash("number", "probe_block", "target_block"),
        num_partitions * _GROUPS_PER_TASK,
    )
    # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
    return (
        sets.withColumn("probe_block", assign_blocks("probes", F.col("is_probe")))
        .withColumn("target_block", assign_blocks("targets", ~F.col("is_probe")))
        .withColumns({"group": group, "bucket": F.col("number")})
        .select("group", "bucket", "is_probe", "size", "id", "ahead")
        .repartition(num_partitions, "group")
        .groupBy("group")
    )


def _search_candidates(
    sets: DataFrame,
    min_shared: int,
    min_similarity: float,
    block_tokens: int,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield pairs with lower-bound similarities, including each probe's best, scored exactly."""
    is_probe = F.col("is_probe")
    is_large = F.size("ahead") > MAX_SUFFIX_TOKENS
    token_cost = F.size("ahead") + 1
    is_oversized = F.greatest("probes", "targets") > 1
    columns = sets.columns
    schema = _select_candidates(sets, F.struct("size", "id"), 1).schema.toNullable()
    for num_shared in count(1):
        sets = _split_buckets(sets, num_shared, min_shared, min_similarity)
        bucket_stats = sets.groupBy("bucket").agg(
            (F.sum(F.when(is_probe, token_cost)) / block_tokens).alias("probes"),
            (F.sum(F.when(~is_probe, token_cost)) / block_tokens).alias("targets"),
            F.min(F.when(is_large, F.col("size"))).alias("least_large"),
        )
        bucket_stats = bucket_stats.filter("probes > 0 AND targets > 0")
        bucket_stats = store(
            bucket_stats.withColumn("number", F.monotonically_increasing_id())
        )
        num_blocks, any_oversized = bucket_stats.agg(
            F.expr("sum(probes + targets)"), F.max(is_oversized)
        ).first()
        num_partitions = max(
            shuffle_partitions(sets.sparkSession), math.ceil(num_blocks or 0)
        )
        sets = lookup_join(sets, bucket_stats, "bucket")

        # In an oversized bucket, search only the large sets and those large enough to match one.
        to_search = sets.filter(
            ~is_oversized | (F.col("size") / F.col("least_large") >= min_similarity)
        )
        yield _group_block_pairs(to_search, num_partitions).applyInArrow(
            lambda table: find_best_bucket_matches(
                table, num_shared, min_shared, min_similarity
            ),
            schema,
        )
        if not any_oversized:
            return
        sets = store(sets.filter(is_oversized & ~is_large).select(columns))
        targets = sets.filter(~is_probe).groupBy("bucket")
        smallest_targets = store(
            targets.agg(F.min(F.struct("size", "id")).alias("smallest"))
        )
        pairs = lookup_join(sets.filter(is_probe), smallest_targets, "bucket")
        yield _select_candidates(pairs, F.col("smallest"), num_shared)


def find_best_matches(
    df: DataFrame,
    min_shared: int,
    min_similarity: float,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``id``, ``match_id``, ``shared`` and ``similarity`` for each probe that has a match.

    ``df`` has a unique ``id``, distinct sorted ``tokens`` and ``is_probe``; non-probes are targets.
    A match needs at least ``min_shared`` common tokens and a Jaccard similarity of at least
    ``min_similarity``. The most similar target is chosen, with ties broken by lowest id. Identical
    sets are deduplicated before the search. ``block_tokens`` bounds task memory and does not affect
    the result.
    """
    if min_shared < 1 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "a match needs a shared token, and a similarity is between 0 and 1"
        )
    with scratch_tables(df.sparkSession) as store:
        df = store(df.filter(F.size("tokens") >= min_shared))
        by_tokens = df.groupBy("is_probe", "tokens")
        sets = store(
            by_tokens.agg(F.min("id").alias("id"), (F.count("*") > 1).alias("repeats"))
        )
        encoded = store(_order_tokens_by_rarity(sets, min_similarity, store))
        sort_key = F.struct(-F.col("similarity"), "match_id")
        best_matches = (
            union_by_name(
                _search_candidates(
                    encoded, min_shared, min_similarity, block_tokens, store
                )
            )
            .filter(
                (F.col("shared") >= min_shared)
                & (F.col("similarity") >= min_similarity)
            )
            .groupBy("id")
            .agg(
                F.min_by(F.struct("match_id", "shared", "similarity"), sort_key).alias(
                    "best"
                )
            )
        )
        best_matches = store(best_matches.select("id", "best.*"))

        # Only the probes removed by deduplication still need to be joined to their set's match.
        repeated_sets = sets.filter("is_probe AND repeats").select("tokens", "id")
        probes = df.filter("is_probe").select("tokens", F.col("id").alias("copy"))
        duplicates = store(
            lookup_join(probes, repeated_sets, "tokens")
            .filter("copy != id")
            .drop("tokens")
        )
        duplicate_matches = (
            lookup_join(duplicates, best_matches, "id")
            .withColumn("id", F.col("copy"))
            .drop("copy")
        )
        return checkpoint(union_by_name([best_matches, duplicate_matches]))
