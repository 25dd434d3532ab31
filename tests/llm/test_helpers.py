"""Tests for the utilities shared by the corpus operators."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import text_batches, training
from blotter.llm.components import connected_components
from blotter.llm.running_totals import with_running_total
from blotter.llm.text_batches import MAX_WORD_BYTES, slices, tokenize_words
from blotter.runtime.workspace import scratch_tables
from tests.compare import assert_rows_equal
from tests.llm.corpora import text


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_span_partitions_and_include_ties(spark):
    rng = random.Random(0)
    groups = rng.choices(["hot", "cold", None], [8, 1, 1], k=600)
    rows = [
        (group, rng.choice([None, *range(150)]), rng.randrange(9)) for group in groups
    ]
    df = spark.createDataFrame(rows, "group string, place int, amount long")

    def compute_expected_total(group, position):
        frame_rows = (
            row
            for row in rows
            if row[1] is None or (position is not None and row[1] <= position)
        )
        return sum(amount for row_group, _, amount in frame_rows if row_group == group)

    totals_df = with_running_total(df, "group", ["place"], "amount")
    assert_rows_equal(
        totals_df, [(*row, compute_expected_total(*row[:2])) for row in rows]
    )


def test_sample_is_bounded_per_label_and_ignores_duplicates_and_order(spark):
    rows = [("big", text(seed, 50)) for seed in range(200)] + [
        ("small", text(0, 20))
    ] * 500
    df = spark.createDataFrame(
        [*rows, (None, "x"), ("big", None)], "label string, text string"
    )
    sample = training.bounded_sample(df, 10_000).collect()
    sizes = sorted(len(row.text) for row in sample if row.label == "big")
    assert sum(sizes[:-1]) < 10_000 <= sum(sizes)
    assert len(sample) == len(sizes) + 1
    assert_rows_equal(training.bounded_sample(df.repartition(3), 10_000), sample)


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(training, "MODEL_LIMIT_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        training.broadcast_model(spark, bytes(200))


def test_missing_vocabulary_error_mentions_tokenizer_dir():
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        training.resolve_tokenizer_file("absent.json")


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges * 2, "a long, b long"), store
        )
        expected = [(n, 0) for n in range(1, 100)] + [
            (n, 1000) for n in (*range(1001, 3000), 5000)
        ]
        assert_rows_equal(components_df, expected)


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*"aZ é9.\n語—", "x" * 70])).map("".join)
    )
)
def test_tokenize_words_extracts_letter_sequences(texts):
    words = tokenize_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.distinct.take(words.index).to_pylist()
    for doc_text, start, stop in zip(
        texts, words.bounds[:-1], words.bounds[1:], strict=True
    ):
        letter_runs = [
            run.encode() for run in regex.findall(r"\p{L}+", (doc_text or "").lower())
        ]
        chunk_starts = (
            (run, offset)
            for run in letter_runs
            for offset in range(0, len(run), MAX_WORD_BYTES)
        )
        assert tokens[start:stop] == [
            run[offset : offset + MAX_WORD_BYTES] for run, offset in chunk_starts
        ]


def test_slices_cover_all_texts(monkeypatch):
    monkeypatch.setattr(text_batches, "SLICE_BYTES", 4)
    texts = pa.array(["abc", "de", None, "a long one", "f"])
    assert [len(texts[batch_slice]) for batch_slice in slices(texts)] == [2, 2, 1]
