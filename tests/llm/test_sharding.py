"""Tests that shards are k-d tree leaves of roughly equal byte size with contiguous slots."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.llm.jobs import shard_manifest
from blotter.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

POINT_SCHEMA = "doc_id long, text string, x double, y double"


def shard_bytes(rows):
    """Check that each shard's slots are contiguous, then return the byte size of each shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def extent(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def reference_partitioning(rows, first_shard, n_shards, all_rows):
    if n_shards == 1:
        return [(row[0], first_shard) for row in rows]
    axis = max((2, 3), key=lambda axis: extent(rows, axis) / extent(all_rows, axis))
    split_bytes = sum(len(row[1]) + 1 for row in rows) * ((n_shards // 2) / n_shards)
    left_rows = []
    right_rows = []
    cumulative_bytes = 0
    for row in sorted(rows, key=lambda row: row[axis]):
        (
            left_rows
            if cumulative_bytes + (len(row[1]) + 1) / 2 <= split_bytes
            else right_rows
        ).append(row)
        cumulative_bytes += len(row[1]) + 1
    return [
        *reference_partitioning(left_rows, first_shard, n_shards // 2, all_rows),
        *reference_partitioning(
            right_rows, first_shard + n_shards // 2, n_shards - n_shards // 2, all_rows
        ),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_shards_match_recursive_kd_tree(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{n}:" * rng.randint(1, 40), rng.gauss(0, 1), rng.expovariate(0.01))
        for n in range(800)
    ]
    target_bytes = math.ceil(sum(len(row[1]) + 1 for row in rows) / 7)
    sharded_df = assign_shards(
        spark.createDataFrame(rows, POINT_SCHEMA), ["x", "y"], target_bytes=target_bytes
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "shard"), reference_partitioning(rows, 0, 7, rows)
    )
    assert list(shard_bytes(sharded_df.collect()).values()) == pytest.approx(
        [target_bytes] * 7, abs=170
    )


@pytest.mark.usefixtures("many_tasks", "nothing_is_small")
def test_hot_key_is_split_across_shards_and_small_groups_are_colocated(spark):
    rows = [
        (n, "hot!" if n % 2 else f"{n // 6:04}", float(n % 5), 0.0) for n in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, POINT_SCHEMA)
    sharded_rows = assign_shards(docs_df, ["x", "y"], min_shards=4).collect()
    assert list(shard_bytes(sharded_rows).values()) == pytest.approx([3750] * 4, abs=15)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert shards_per_text.pop("hot!") > 1
    assert set(shards_per_text.values()) == {1}


@pytest.mark.usefixtures("many_tasks", "nothing_is_small")
def test_slot_assignment_spreads_heavily_duplicated_row_across_tasks(spark):
    docs_df = spark.range(3000, numPartitions=8).selectExpr(
        "id % 2 * id AS doc_id", "id AS n"
    )
    sharded_df = assign_shards(
        docs_df.withColumn("text", F.lit("same")), ["doc_id"], min_shards=2
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert shard_bytes(rows).total() == 5 * 3000
    assert sorted(row.n for row in rows) == list(range(3000))
    assert max(Counter(row.task for row in rows if row.doc_id == 0).values()) < 1000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    x_values = [None, math.nan, math.inf, -1e308, 1e308, 0.0, -0.0, 1.0]
    rows = [
        (None, doc_text, x, None) for doc_text, x in zip(EDGE_CASE_TEXTS, x_values)
    ] * 2
    rows.append((1, "long " * 500_000, 2.0, None))
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, POINT_SCHEMA), "shard", "size"
    )
    sharded_rows = check_and_drop_conflicting_columns(
        assign_shards(docs_df, ["x", "y", "text"], min_shards=3)
    )
    assert set(shard_bytes(sharded_rows)) <= {0, 1, 2}
    expected_sizes = [(row[1], len((row[1] or "").encode()) + 1) for row in rows]
    assert_rows_equal(
        [(row["text"], row["size"]) for row in sharded_rows], expected_sizes
    )
    assert assign_shards(docs_df.limit(0), ["x"]).collect() == []


def test_sample_corpus_shards_are_balanced(spark, corpus):
    rows = shard_manifest(spark, corpus).collect()
    texts_by_id = {
        row["doc_id"]: row["text"].encode() for row in read_rows(corpus, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts_by_id.items()
    ]
    assert_rows_equal((row[:4] for row in rows), expected)
    shard_sizes = shard_bytes(rows)
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.05
    )


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(n, str(n), float(n), 0.0) for n in range(100)], POINT_SCHEMA
    )
    write_shards(assign_shards(docs_df, ["x"], min_shards=2), str(tmp_path / "shards"))
    for shard in range(2):
        [path] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_failed_write_can_be_retried_and_completed_write_is_not_overwritten(
    spark, tmp_path
):
    sharded_df = spark.range(4).selectExpr("id AS slot", "0 AS shard")
    output_dir = f"{tmp_path}/shards/"
    with pytest.raises(Exception, match="stopped for the test"):
        failing_col = F.raise_error(F.lit("stopped for the test")).cast("string")
        write_shards(sharded_df.withColumn("text", failing_col), output_dir)
    write_shards(sharded_df, output_dir)
    with pytest.raises(FileExistsError):
        write_shards(sharded_df.limit(1), output_dir)
    assert_rows_equal(spark.read.parquet(output_dir), sharded_df.collect())
