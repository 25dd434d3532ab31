"""Approximate nearest neighbours: multi-index hashing of binary codes, then exact re-ranking.

Duplicate rows are collapsed into weighted rows, then hash-partitioned into shards on both id and
vector, so that neither column can cause skew. Queries are partitioned into blocks. Each task
indexes one shard and searches it for one block. Only each shard's top k per query are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.binary_codes import Coder, MultiIndex, hamming_distance, pack_codes
from blotter.llm.training import broadcast_model
from blotter.operators.frames import empty_dataframe, deduplicate_with_weights
from blotter.runtime.session import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Number of sampled vectors used as queries to calibrate the re-rank fraction.
_CALIBRATION_QUERIES = 256

# Minimum shard count for small inputs, reduced if shards would fall below the minimum row count.
_LEAST_SHARDS, _LEAST_SHARD_ROWS = 8, 1024


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    non_null_df = (
        df.select(F.col(id_column).cast("long"), vector_column)
        .toDF("id", "vector")
        .dropna()
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return non_null_df.filter(is_finite & F.exists("vector", lambda value: value != 0))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


def _estimate_rerank_fraction(
    sample: np.ndarray, coder: Coder, k: int, recall: float
) -> float:
    """Estimate the fraction of the sample, in Hamming order, needed to reach ``recall``."""
    packed_codes = pack_codes(coder.encode(sample))
    squared_norms = (sample**2).sum(axis=1)
    hamming_ranks = []
    for query_idx in np.linspace(
        0, len(sample) - 1, min(_CALIBRATION_QUERIES, len(sample)), dtype=int
    ):
        true_neighbours = np.argsort(squared_norms - 2 * (sample @ sample[query_idx]))[
            1 : k + 1
        ]
        distances = hamming_distance(packed_codes, packed_codes[query_idx])
        hamming_ranks += [
            np.count_nonzero(distances <= distance)
            for distance in distances[true_neighbours]
        ]
    return float(np.quantile(hamming_ranks or [1], recall)) / len(sample)


def _searched(
    shard: pa.Table, block: pa.Table, coder: Coder, k: int, share: float
) -> pa.Table:
    """Return the shard's top ``k`` Hamming candidates by exact distance for each query."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        ids = shard["id"].to_numpy()
        shard_vectors = _to_matrix(shard)
        query_vectors = _to_matrix(block)
        weights = shard["weight"].to_numpy()
        index = MultiIndex(coder.encode(shard_vectors))
        n_candidates = k + math.ceil(share * len(ids))
        for query_id, query_vector, query_code in zip(
            block["id"].to_numpy(), query_vectors, coder.encode(query_vectors)
        ):
            candidates = index.nearest(
                query_code, n_candidates + np.count_nonzero(ids == query_id)
            )
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(
                ((shard_vectors[candidates] - query_vector) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            top_k = np.repeat(top_k, np.minimum(weights[candidates[top_k]], k))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _hash_partition_id(count: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")


def _explode_partition_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    bits: int = 256,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    shard_rows: int = 32_768,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    Euclidean distance in double precision, with ties broken by the smaller id. Every vector is
    indexed; only the rotations and the re-rank fraction are fitted on a sample of at most
    ``sample_rows``. In each shard, a query's Hamming radius grows until it covers the fraction of
    codes that achieved ``recall`` against brute-force search on that sample.

    A row is dropped if its id is null, or its vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. A query never matches its own id.
    Duplicate vectors are ranked separately; queries are deduplicated by id, keeping the maximum
    vector. Other columns are ignored, and the result is empty if there are no valid rows.
    """
    spark = vectors.sparkSession
    corpus_df, query_df = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    dimension_counts = corpus_df.groupBy(F.size("vector").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    corpus_df, query_df = (
        df.filter(F.size("vector") == dimension) for df in (corpus_df, query_df)
    )
    n_queries = query_df.count()
    if not n_queries:
        return empty_dataframe(spark, StructType.fromDDL(_RESULT_SCHEMA))

    corpus_df = deduplicate_with_weights(corpus_df, "id", "vector")
    hashed_df = corpus_df.withColumn("draw", F.xxhash64("id", "vector", F.lit(seed)))
    sample = np.unique(
        _to_matrix(hashed_df.orderBy("draw").limit(sample_rows).toArrow()), axis=0
    )
    coder = Coder.fit(sample, bits, seed)
    rerank_fraction = _estimate_rerank_fraction(sample, coder, k, recall)
    broadcast_coder = broadcast_model(spark, coder)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _searched(shard, block, broadcast_coder.value, k, rerank_fraction)

    n_shards = min(_LEAST_SHARDS, n_vectors // _LEAST_SHARD_ROWS)
    n_shards = max(math.ceil(n_vectors / shard_rows), n_shards)
    n_blocks = math.ceil(n_queries / shard_rows)
    shards = corpus_df.withColumn("shard", _hash_partition_id(n_shards)).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    blocks = (
        query_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("shard", _explode_partition_ids(n_shards))
        .withColumn("block", _hash_partition_id(n_blocks))
    )
    # An explicit partition count stops Spark from coalescing small but compute-heavy shards.
    shards, blocks = (
        df.repartition(shuffle_partitions(spark), "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (shards, blocks)
    )
    candidates_df = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)
