"""Tests for language identification, checking the forward algorithm against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.jobs import document_languages
from blotter.llm.language_id import fit_language_model, with_language
from blotter.llm.segmentations import Lattice, Vocabulary
from blotter.llm.text_batches import MAX_WORD_BYTES
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    read_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

EXAMPLE_SCHEMA = "lang string, text string"
ENGLISH = "the cat sat on the mat with the other cats "
GREEK = "η γάτα κάθισε στο χαλί "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("en-copy", ENGLISH),
        ("el", GREEK),
        (None, "x"),
        ("xx", "12"),
    ] * 3
    return fit_language_model(
        add_conflicting_columns(
            spark.createDataFrame([*rows, ("en", None)], EXAMPLE_SCHEMA)
        )
    )


def segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary(
        [b" a", b"ab", b"ba", b"aba", b" abab", b"bbb", "é".encode(), b""]
    )
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)))
    words = [b"ababa", b"a", b"bbbbbab", "éab".encode(), b"\xff"]
    weights = np.arange(1, 6)
    likelihoods = []
    counts = np.zeros(len(vocabulary))
    for word, weight in zip(words, weights):
        paths = list(segmentations(b" " + word, vocabulary.pieces))
        likelihoods.append(sum(probabilities[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                counts, path, weight * probabilities[path].prod() / likelihoods[-1]
            )
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, weights) == pytest.approx(counts)


@pytest.mark.parametrize("chance", [1.0, math.exp(-20)])
def test_max_length_word_does_not_overflow_or_underflow(chance):
    lattice = Lattice(Vocabulary([]), pa.array([b"x" * MAX_WORD_BYTES]))
    [log_likelihood] = lattice.log_likelihoods(np.full(256, chance))
    assert log_likelihood == pytest.approx(
        (MAX_WORD_BYTES + 1) * math.log(chance), abs=1e-9
    )


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark, model):
    texts = [ENGLISH * 5_000 + GREEK * 50_000, "THE CAT", "γάτα" * 200_000]
    predictions_df = with_language(make_documents_df(spark, texts), model).select(
        "doc_id", "lang_pred", "score"
    )
    assert model.languages == ["el", "en", "en-copy"]
    assert_rows_equal(predictions_df, [(0, "el", 1.0), (1, "en", 0.5), (2, "el", 1.0)])


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = spark.createDataFrame(
        [(None, text) for text in EDGE_CASE_TEXTS] * 2, TEXT_SCHEMA
    )
    rows = check_and_drop_conflicting_columns(
        with_language(add_conflicting_columns(docs_df, "score"), model)
    )
    assert [row["lang_pred"] == "und" for row in rows] == ([True] * 5 + [False] * 3) * 2
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in rows)
    assert with_language(docs_df.limit(0), model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert_rows_equal(
        with_language(make_documents_df(spark, ["words"]), model),
        [(0, "words", "und", 0.0)],
    )


def test_held_out_accuracy(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus, "documents")}
    rows = document_languages(spark, corpus).collect()
    match_counts = Counter(
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    )
    assert len(rows) == len(labels)
    assert match_counts[True] >= 0.97 * match_counts.total() > 200
