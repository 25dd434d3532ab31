"""Group near-duplicate documents using LSH over banded min-max hash signatures.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Nodes that collide in a band share a bucket. Each is compared only with the most central node
   across its buckets. This connects most of a duplicate cluster with one comparison per node.
3. Buckets whose nodes are now all connected are resolved. Small buckets pair up their unconnected
   nodes. Large buckets are neither capped nor expanded: an exact prefix filter finds candidates.
4. Candidate pairs with clearly different sketches are dropped before their texts are joined.

Every edge is verified against the full shingle sets. Groups are the connected components.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.documents import apply_document_results, document_key
from blotter.llm.min_max_hash import MinMaxHash
from blotter.llm.prefix_filter import find_links_and_candidates
from blotter.llm.text_batches import slices
from blotter.operators.frames import union_by_name, unique_column_name
from blotter.operators.joins import lookup_join
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

register_pickle_by_value(__name__)

# Buckets with more nodes than this are flagged ``crowded`` and go through the prefix filter.
SMALL_BUCKET = 16

_SIGNATURE_SCHEMA = "size long, digest binary, buckets array<long>, sketch array<long>"


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.array(arrays, pa.list_(pa.int64()))


def _signed(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Compute shingle set ``size``, 128-bit ``digest``, ``buckets`` and ``sketch`` per ``key``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[span]
            for input_batch in batches
            for span in slices(input_batch["text"])
        ):
            shingle_sets = [
                method.shingle_hashes(text or b"") for text in batch["text"].to_pylist()
            ]
            buckets, sketches = zip(*map(method.summary, shingle_sets))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _to_list_array(buckets),
                    "sketch": _to_list_array(sketches),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(compute_signatures, f"key {key_type}, {_SIGNATURE_SCHEMA}")


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> DataFrame:
    """Return a ``node`` id, representative ``key`` and ``copies`` count per non-empty shingle set."""
    by_shingle_set = signatures_df.filter("size > 0").groupBy("digest", "size")
    return by_shingle_set.agg(
        F.min("key").alias("key"),
        F.min("key.id").alias("least_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
        F.first("sketch").alias("sketch"),
    ).withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes_df: DataFrame, store: Store) -> DataFrame:
    """Return the entries of multi-node buckets, with each node's total collisions as ``company``."""
    entries_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes_df = store(entries_df.groupBy("bucket").count().filter("count > 1"))
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    return lookup_join(entries_df, bucket_sizes_df, "bucket").select(
        "bucket", "node", n_collisions.alias("company")
    )


def _pair_with_bucket_centres(entries_df: DataFrame, store: Store) -> DataFrame:
    """Pair each ``node`` with ``other``, the node in its buckets that has the most collisions."""
    centres_df = entries_df.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("centre")
    )
    joined_df = lookup_join(entries_df, store(centres_df), "bucket")
    return (
        joined_df.groupBy("node")
        .agg(F.max("centre")["node"].alias("other"))
        .filter("node != other")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    A central node can make ``other`` a skewed join key. That join runs last, when the rows have
    their full size, so that adaptive query execution splits the skewed partition.
    """

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text"], batch["other_text"])
            is_match = [
                method.alike(text.as_py(), other_text.as_py())
                for text, other_text in text_pairs
            ]
            yield batch.drop_columns(["text", "other_text"]).filter(
                pa.array(is_match, pa.bool_())
            )

    texts = texts.select("node", "text")
    return (
        pairs.join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
        .select(*pairs.columns, "text", "other_text")
        .mapInArrow(filter_matches, pairs.schema)
    )


def _find_unresolved_entries(
    entries_df: DataFrame, edges_df: DataFrame, store: Store
) -> DataFrame:
    """Return the entries of multi-group buckets. A ``group`` is a centre and its matched nodes."""
    group = F.coalesce("other", "node").alias("group")
    labelled_df = lookup_join(entries_df, edges_df, "node", "left").select(
        "bucket", "node", group
    )
    buckets_df = labelled_df.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("mixed"),
        (F.count("*") > SMALL_BUCKET).alias("crowded"),
    )
    return lookup_join(
        labelled_df, store(buckets_df.filter("mixed").drop("mixed")), "bucket"
    )


def _pairs_in_small_buckets(unresolved_df: DataFrame) -> DataFrame:
    """Pair nodes across groups in small buckets, unless the prefix filter already covers both."""
    in_large_bucket = F.max("crowded").over(Window.partitionBy("node"))
    small_buckets_df = unresolved_df.withColumn("filtered", in_large_bucket).filter(
        "NOT crowded"
    )
    members = F.collect_list(F.struct("node", "group", "filtered")).alias("members")
    return (
        small_buckets_df.groupBy("bucket")
        .agg(members)
        .withColumn("one", F.explode("members"))
        .withColumn("two", F.explode("members"))
        .filter("one.node < two.node AND one.group != two.group")
        .filter("NOT (one.filtered AND two.filtered)")
        .selectExpr("one.node", "two.node AS other")
    )


def _filter_pairs_by_sketch(
    pairs: DataFrame, nodes_df: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return the distinct pairs whose sketches are within the maximum Hamming distance."""
    sketches_df = nodes_df.select("node", "sketch")
    hamming_distance = sum(
        F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i]))
        for i in range(method.sketch_words)
    )
    return (
        pairs.distinct()
        .join(sketches_df, "node")
        .join(sketches_df.toDF("other", "other_sketch"), "other")
        .filter(hamming_distance <= method.most_differing_bits())
        .select("node", "other")
    )


def _explode_shingles(texts: DataFrame, method: MinMaxHash, store: Store) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            [method.shingle_hashes(text.as_py()).view(np.int64) for text in batch]
        )

    shingle_sets_df = store(
        texts.select("node", "group", "size", hash_shingles("text").alias("shingles"))
    )
    return shingle_sets_df.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )


def _find_component_roots(
    nodes_df: DataFrame, texts: DataFrame, method: MinMaxHash, store: Store
) -> DataFrame:
    """Return each ``node`` connected to a lower node id, with the ``root`` of its component."""
    entries_df = store(_find_shared_buckets(nodes_df, store))
    colliding_df = nodes_df.join(entries_df.select("node").distinct(), "node")
    colliding_df = store(colliding_df.select("key", "node", "size", "sketch"))
    texts = store(
        lookup_join(texts, colliding_df.drop("sketch"), "key").drop("key").distinct()
    )
    verify_pairs = partial(_confirmed, texts=texts, method=method)
    star_edges_df = store(verify_pairs(_pair_with_bucket_centres(entries_df, store)))

    unresolved_df = store(_find_unresolved_entries(entries_df, star_edges_df, store))
    large_bucket_texts_df = texts.join(
        unresolved_df.filter("crowded").select("node", "group").distinct(), "node"
    )
    edge_dfs, pairs = find_links_and_candidates(
        _explode_shingles(large_bucket_texts_df, method, store),
        method.threshold,
        verify_pairs,
        store,
    )
    pairs = store(
        _filter_pairs_by_sketch(
            pairs.union(_pairs_in_small_buckets(unresolved_df)), colliding_df, method
        )
    )
    return connected_components(
        union_by_name([star_edges_df, *edge_dfs, verify_pairs(pairs)]), store
    )


def _compute_dedup_results(
    docs_df: DataFrame, key: Column, text: Column, method: MinMaxHash
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each document."""
    texts = docs_df.select(key.alias("key"), text.cast("binary").alias("text"))
    with scratch_tables(docs_df.sparkSession) as store:
        signatures_df = store(_signed(texts, method))
        nodes_df = store(_deduplicate_shingle_sets(signatures_df))
        node_roots_df = store(
            nodes_df.join(
                _find_component_roots(nodes_df, texts, method, store), "node", "left"
            ).select(
                "digest", "least_id", "copies", F.coalesce("root", "node").alias("root")
            )
        )
        groups_df = node_roots_df.groupBy("root").agg(
            F.min("least_id").alias("component_id"), F.sum("copies").alias("members")
        )
        duplicates_df = lookup_join(
            node_roots_df, store(groups_df.filter("members > 1")), "root"
        )
        components_df = store(duplicates_df.select("digest", "component_id"))
        component_id = F.coalesce("component_id", "key.id")
        return checkpoint(
            lookup_join(signatures_df, components_df, "digest", "left").select(
                "key",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("key.id")).alias("kept"),
            )
        )


def near_duplicate_groups(
    docs_df: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the minimum id in the row's connected component, and a row is kept if its
    id equals it. Null texts and texts without words have no shingles and match nothing. Each row
    is evaluated on its own text, even if its id is duplicated. Non-null ids take precedence over
    null ones; a group with only null ids has a null component and all its rows are kept. Other
    columns are ignored.
    """
    results_df = _compute_dedup_results(
        docs_df, document_key(id_column, text_column), F.col(text_column), method
    )
    return results_df.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    key = document_key(id_column, text_column)
    key_counts_df = (
        _compute_dedup_results(docs_df, key, F.col(text_column), method)
        .groupBy("key", "kept")
        .count()
    )
    flagged_df = checkpoint(key_counts_df.filter("NOT kept OR count > 1").drop("count"))
    unique_df = apply_document_results(
        docs_df, key, flagged_df, lambda df, result: df.filter(result.isNull())
    )
    if not flagged_df.filter("kept").count():
        return unique_df
    key_column = unique_column_name("key", docs_df)
    duplicates_df = apply_document_results(
        docs_df, key, flagged_df, lambda df, result: df.filter(result["kept"])
    )
    return unique_df.union(
        duplicates_df.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .drop(key_column)
    )
