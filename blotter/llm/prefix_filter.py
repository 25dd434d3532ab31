"""Prefix filtering for set similarity joins across groups, avoiding all-pairs comparison.

Shingles are ordered globally, rarest first. The overlap of two sets is bounded by the number of
shingles remaining in either at their first shared shingle. Each posting (a set indexed under a
shingle) therefore has a ``reach``: the largest set size it could match if that were the first
shared shingle. Two sets are compared only if they share a shingle where each one's size is within
the other's reach (Xiao et al., 2008). The bound is exact, and it prevents a pair explosion from
widely shared passages or large clusters of near duplicates.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import Store

# While the remaining pairs per posting exceed this, groups are first merged through their hubs.
PAIRS_PER_MEETING = 16

# Approximate number of sets per block when self-joining a shingle's posting list.
_BLOCK_SIZE = 128


def _build_prefix_index(
    shingles_df: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Index each ``member`` by every ``shingle`` it could share first with a cross-group match.

    Shingles that occur in only one group are treated as the rarest and need no postings.
    """
    shared_shingles_df = store(
        shingles_df.groupBy("shingle")
        .agg(
            F.count("*").alias("sets"),
            (F.min("group") != F.max("group")).alias("contested"),
        )
        .filter("contested")
        .drop("contested")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.col("size")
    suffix_length = F.row_number().over(frequency_window).cast("long")
    member = F.struct(
        (F.col("reach") - size).alias("slack"), "node", "group", "size", "reach"
    )
    return (
        shingles_df.join(shared_shingles_df, "shingle")
        .withColumn(
            "reach",
            F.floor(suffix_length * (numerator + denominator) / numerator) - size,
        )
        .filter(F.col("reach") * denominator >= size * numerator)
        .select("shingle", member.alias("member"))
    )


def _with_hubs(postings_df: DataFrame, store: Store) -> DataFrame:
    """Prune members that cannot match, and add each shingle's highest-slack member as ``hub``."""
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("crowd"),
        F.max("member").alias("hub"),
        F.min("member.size").alias("least_size"),
        F.max("member.reach").alias("most_reach"),
        (F.min("member.group") != F.max("member.group")).alias("contested"),
    )
    return (
        postings_df.join(store(shingle_stats_df.filter("contested")), "shingle")
        .filter("member.reach >= least_size AND member.size <= most_reach")
        .select("shingle", "member", "hub", "crowd")
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    within_size_bounds = (left["size"] <= right["reach"]) & (
        right["size"] <= left["reach"]
    )
    return (left["group"] != right["group"]) & within_size_bounds


def _select_distinct_pairs(
    df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    endpoints = [
        F.struct(f"{column}.node", f"{column}.group")
        for column in (left_column, right_column)
    ]
    first = F.least(*endpoints)
    second = F.greatest(*endpoints)
    candidates_df = df.filter(
        _is_candidate_pair(F.col(left_column), F.col(right_column))
    )
    pairs_df = candidates_df.select(
        first["node"], second["node"], first["group"], second["group"]
    )
    return pairs_df.toDF("node", "other", "group", "other_group").distinct()


def _merged(postings_df: DataFrame, edges_df: DataFrame, store: Store) -> DataFrame:
    """Merge connected groups and drop the hub postings, which have already been fully compared."""
    roots_df = connected_components(edges_df.select("group", "other_group"), store)
    non_hub_df = postings_df.filter("member.node != hub.node").withColumn(
        "node", F.col("member.group")
    )
    member = F.col("member").withField("group", F.coalesce("root", "node"))
    return lookup_join(non_hub_df, roots_df, "node", "left").select(
        "shingle", member.alias("member")
    )


def _pairs_in_blocks(postings_df: DataFrame, is_outside_hub_group: Column) -> DataFrame:
    """Pair members outside the hub's group with the shingle's other members via a salted join."""
    n_blocks = F.ceil(F.col("crowd") / _BLOCK_SIZE)
    block_id = F.pmod(F.xxhash64("member.node"), n_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    members_df = postings_df.select("shingle", block_id.alias("block"), "member")
    replicated_df = postings_df.filter(is_outside_hub_group).select(
        "shingle", all_block_ids.alias("block"), F.col("member").alias("stranger")
    )
    return _select_distinct_pairs(
        replicated_df.join(members_df, ["shingle", "block"]), "stranger", "member"
    )


def find_links_and_candidates(
    shingles_df: DataFrame,
    threshold: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
    store: Store,
) -> tuple[list[DataFrame], DataFrame]:
    """Return verified edges and unverified candidate pairs that together connect matching groups.

    ``shingles_df`` has one row per ``shingle`` of each set (``node``), with the set's ``size`` and
    the ``group`` of sets it is already connected to. ``verify_pairs`` filters a DataFrame of
    ``node`` and ``other`` pairs down to the true matches.
    """
    postings_df = _build_prefix_index(shingles_df, threshold, store)
    edge_dfs = []
    prev_n_pairs = float("inf")
    is_outside_hub_group = F.col("member.group") != F.col("hub.group")
    pair_estimate = F.coalesce(
        F.sum(F.when(is_outside_hub_group, F.col("crowd").cast("double"))), F.lit(0.0)
    )
    while True:
        postings_df = store(_with_hubs(store(postings_df), store))
        n_postings, n_pairs = postings_df.agg(F.count("*"), pair_estimate).first()
        if n_pairs <= PAIRS_PER_MEETING * n_postings or n_pairs > prev_n_pairs / 2:
            return edge_dfs, _pairs_in_blocks(postings_df, is_outside_hub_group).select(
                "node", "other"
            )
        hub_edges_df = store(
            verify_pairs(_select_distinct_pairs(postings_df, "member", "hub"))
        )
        edge_dfs.append(hub_edges_df.select("node", "other"))
        postings_df = _merged(postings_df, hub_edges_df, store)
        prev_n_pairs = n_pairs
