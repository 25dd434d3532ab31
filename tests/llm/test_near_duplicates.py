"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from blotter.llm import near_duplicates, prefix_filter
from blotter.llm.jobs import near_duplicate_documents
from blotter.llm.jobs_sql import NEAR_DUPLICATE_DOCUMENTS
from blotter.llm.min_max_hash import MinMaxHash
from blotter.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    generate_words,
    text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_near_duplicates(texts):
    words = [
        re.findall(
            r"[^\x20\x09-\x0D]+", (doc_text or "").translate(ASCII_LOWERCASE_MAP)
        )
        for doc_text in texts
    ]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()} for w in words
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            roots[a] != roots[b]
            and 4 * len(shingles[a] & shingles[b])
            >= 3 * len(shingles[a] | shingles[b])
            > 0
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(seed, n_docs, n_words, max_edits):
    """Yield copies of one text with random word replacements, many near the similarity threshold."""
    rng = random.Random(seed)
    for _ in range(n_docs):
        words = generate_words(seed, n_words)
        for position in rng.sample(range(n_words), rng.randint(1, max_edits)):
            words[position] = f"edit{rng.randrange(1000)}"
        yield " ".join(words)


def generate_edge_case_texts():
    base_words = generate_words(1, 400)
    shared_passage = text(2, 60)
    texts = [" ".join(base_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_passage} {text(seed, 4 + seed % 30)}" for seed in range(100, 200)
    ]
    texts += [
        *generate_near_duplicates(3, 150, 100, 5),
        *generate_near_duplicates(4, 30, 25, 1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "a b c d e f g",
        "A\tB\nc d e f g h",
        "a b c d e f",
        "a b",
        " A  b",
        "b a",
        "é",
    ]
    return random.Random(0).sample(texts, len(texts))


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    words = generate_words(0, 1204, vocabulary=10**9)
    pair = [" ".join(doc_words).encode() for doc_words in (words[:904], words[300:])]
    match_rates = []
    for hasher in (MinMaxHash(seed=seed) for seed in range(100)):
        signature_a, signature_b = (
            hasher.signature(hasher.shingle_hashes(doc_bytes)) for doc_bytes in pair
        )
        match_rates.append((signature_a == signature_b).reshape(2, -1).mean(axis=1))
    assert np.mean(match_rates, axis=0) == pytest.approx([0.5, 0.5], abs=0.015)
    assert np.var(np.mean(match_rates, axis=1)) < 0.7 * 0.25 / 192


@pytest.mark.parametrize("union", [4, 8, 400])
def test_pairs_at_threshold_share_bucket_and_are_within_hamming_limit(union):
    hasher, distances = MinMaxHash(), []
    for seed in range(500):
        words = generate_words(seed, union + 4, vocabulary=10**9)
        pair = (
            " ".join(doc_words).encode() for doc_words in (words, words[union // 4 :])
        )
        buckets, sketches = zip(
            *(hasher.summary(hasher.shingle_hashes(doc_bytes)) for doc_bytes in pair)
        )
        assert np.equal(*buckets).any()
        distances.append(
            np.bitwise_count(np.bitwise_xor(*sketches).view(np.uint64)).sum()
        )
    assert np.mean(distances) == pytest.approx(384 / 8, abs=1)
    assert (
        np.mean(distances) + 5.5 * np.std(distances)
        < hasher.most_differing_bits()
        < 384 / 4
    )


@pytest.mark.parametrize("small_bucket", [1, near_duplicates.SMALL_BUCKET, 1000])
def test_groups_match_reference_for_chains_clusters_and_shared_passages(
    spark, monkeypatch, small_bucket
):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    texts = generate_edge_case_texts()
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, texts)),
        reference_near_duplicates(texts),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_groups_match_reference_with_star_contraction_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "PAIRS_PER_MEETING", 0)
    texts = [
        *generate_near_duplicates(5, 120, 60, 3),
        *(f"{text(6, 60)} {text(n, n % 25)}" for n in range(60)),
    ]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, texts)),
        reference_near_duplicates(texts),
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared at each step."""
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def count_and_confirm(pairs_df, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


def test_shared_passages_require_few_comparisons(spark, compared):
    passages = [text(seed, 80) for seed in range(100)]
    rng = random.Random(0)
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(4000)]
    assert (
        near_duplicate_groups(make_documents_df(spark, texts))
        .filter("NOT kept")
        .count()
        == 0
    )
    assert sum(compared) < len(texts)


def test_large_clusters_require_few_comparisons_per_document(spark, compared):
    texts = [*generate_near_duplicates(7, 3000, 150, 8), *[text(7, 150)] * 3000]
    texts += [f"{text(8, 80)} {text(seed, 5 + seed % 60)}" for seed in range(100, 3100)]
    component_sizes_df = (
        near_duplicate_groups(make_documents_df(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert max(row["count"] for row in component_sizes_df.collect()) > 4400
    assert sum(compared) < 2 * len(set(texts))


def test_handles_edge_case_ids_long_texts_and_conflicting_columns(spark):
    shared_prefix = text(1, 100_000)
    short_text = text(2, 50)
    other_text = text(3, 50)
    expected_rows = [
        (1, f"{shared_prefix} {text(4, 60_000)}"),
        (2, f"{shared_prefix} {text(5, 60_000)}"),
    ]
    expected_rows += [
        (4, short_text),
        (4, other_text),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicate_rows = [
        (3, f"new {expected_rows[0][1]}"),
        (4, short_text),
        (None, short_text),
        (5, other_text),
        (8, None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(expected_rows + duplicate_rows, TEXT_SCHEMA), "kept"
    )
    deduplicated_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(docs_df)
    )
    assert_rows_equal(
        (row.values() for row in deduplicated_rows),
        [(*row, "kept") for row in expected_rows],
    )


def test_matches_reference_query(spark, small_corpus):
    groups_df = near_duplicate_documents(spark, small_corpus)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_DOCUMENTS, small_corpus)
