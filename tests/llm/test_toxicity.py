"""Tests that both language models are valid distributions and their log ratio detects held-out toxic texts."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.llm.jobs import toxicity_scores
from blotter.llm.toxicity import (
    Calibration,
    KneserNey,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    generate_words,
    read_rows,
    text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, toxic int"


def generate_toxic_text(seed, n_words, interval=25):
    # Words starting with "zorg" are synthetic placeholders for insults.
    words = generate_words(seed, n_words)
    words[3::interval] = [
        f"zorg{suffix}"
        for suffix in generate_words(seed + 1, len(words[3::interval]), 90)
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_toxic_text(seed, 100), 1) for seed in range(40)]
    rows += [(text(seed, 100), 0) for seed in range(100, 300)]
    rows += [("quite harmless words " + generate_toxic_text(0, 30), 1)] * 300 + [
        (None, 1),
        ("zorg", None),
    ]
    return fit_toxicity(
        add_conflicting_columns(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    bigram_counts = pa.table(
        {
            "previous": [0, 0, 1],
            "token": [0, 1, 0],
            "count": [6, 2, 2],
            "kinds": [4, 1, 1],
        }
    )
    model = KneserNey(bigram_counts, np.array([0.5, 0.3, 0.2]))
    lower_order_probs = (
        np.array([4.25, 0.25, 0]) + 1.5 * np.array([0.5, 0.3, 0.2])
    ) / 6
    bigram_probs = np.array([5.25, 1.25, 0]) / 8 + 1.5 / 8 * lower_order_probs
    assert model.probability(np.full(3, 0), np.arange(3)) == pytest.approx(bigram_probs)
    assert model.probability(np.full(3, 2), np.arange(3)) == pytest.approx(
        lower_order_probs
    )


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    tokens = np.arange(model.stems.n_tokens)
    for language_model in (model.toxic, model.ordinary):
        for previous_token in tokens:
            probabilities = language_model.probability(
                np.full_like(tokens, previous_token), tokens
            )
            assert probabilities.min() > 0
            assert probabilities.sum() == pytest.approx(1)


def test_calibration_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    log_ratios = rng.normal(size=20_000)
    probabilities = Calibration(np.median(np.abs(log_ratios)), 2.0, -1.0).probability(
        log_ratios
    )
    calibration = Calibration.fit(
        log_ratios, rng.random(len(log_ratios)) < probabilities
    )
    assert calibration.probability(log_ratios) == pytest.approx(probabilities, abs=0.02)


def test_flags_unseen_variants_and_late_insults_but_not_duplicated_benign_words(
    spark, model
):
    toxic_texts = [
        generate_toxic_text(900, 60),
        "ZORGNEW! zorgnewer",
        text(1, 100_000) + " " + generate_toxic_text(2, 100_000, 10),
    ]
    non_toxic_texts = [
        text(901, 60),
        "quite harmless words",
        text(3, 200_000),
        "z" * 1_000_000,
    ]
    filtered_df = drop_toxic(
        make_documents_df(spark, toxic_texts + non_toxic_texts), model
    ).select("doc_id")
    assert_rows_equal(filtered_df, [(3,), (4,), (5,), (6,)])


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, doc_text) for doc_text in EDGE_CASE_TEXTS] + [
        (1, generate_toxic_text(5, 50))
    ] * 2
    docs_df = add_conflicting_columns(spark.createDataFrame(rows, TEXT_SCHEMA), "score")
    scored_rows = check_and_drop_conflicting_columns(with_toxicity(docs_df, model))
    assert [(row["score"], row["log_ratio"]) for row in scored_rows[:5]] == [
        (0, None)
    ] * 5
    assert [row["score"] >= 0.7 for row in scored_rows] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True] * 2
    assert [
        row["score"]
        for row in check_and_drop_conflicting_columns(drop_toxic(docs_df, model))
    ] == ["score"] * 8
    assert with_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("rude", 1)], [("kind", 0), ("", 1)]])
def test_score_is_zero_when_training_class_is_missing(spark, rows):
    model = fit_toxicity(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert with_toxicity(make_documents_df(spark, ["rude"]), model).first().score == 0


def test_score_is_one_half_when_classes_are_identical(spark):
    model = fit_toxicity(
        spark.createDataFrame([("same words", 0), ("same words", 1)], EXAMPLE_SCHEMA)
    )
    assert with_toxicity(
        make_documents_df(spark, ["same"]), model
    ).first().score == pytest.approx(0.5)


def test_held_out_recall_and_precision(spark, large_corpus):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_corpus, "labels")}
    rows = toxicity_scores(spark, large_corpus).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    labels = read_rows(corpus, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    schema = pq.read_schema(f"{corpus}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    shutil.copy(f"{corpus}/documents.parquet", tmp_path)
    assert_rows_equal(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, corpus).collect()
    )
