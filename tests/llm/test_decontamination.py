"""Tests that benchmark overlap is detected at any position and clean text is preserved."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from blotter.llm import decontamination
from blotter.llm.decontamination import decontaminate, with_benchmark_overlap
from blotter.llm.jobs import benchmark_overlap
from blotter.llm.jobs_sql import BENCHMARK_OVERLAP
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    generate_words,
    text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(raw_text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def reference_contamination(docs, items):
    ngram_index = {}
    for item_id, raw_text in items:
        for start in range(max(len(words := tokenize(raw_text)) - 12, 1)):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index} - {0}
    for doc_id, raw_text in docs:
        words = tokenize(raw_text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), 20 * len(
            matched_positions
        ) >= len(words) > 0


@pytest.mark.parametrize("in_parts", [False, True])
def test_overlap_matches_reference_for_all_ngram_lengths(spark, request, in_parts):
    if in_parts:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    items = [(n, text(n, 1 + n, vocabulary=40)) for n in range(45)] + [
        (100, text(20, 30, 40))
    ]
    docs = []
    for n in range(150):
        excerpts = [
            rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :] for _ in range(n % 3)
        ]
        words = [
            *generate_words(1000 + n, n, 400),
            *sum(excerpts, []),
            *generate_words(n + 500, n % 2, 400),
        ]
        docs.append(
            (n, "".join(word.title() + rng.choice([" ", ",\n", "_"]) for word in words))
        )
    overlap_df = with_benchmark_overlap(
        spark.createDataFrame(docs, TEXT_SCHEMA),
        spark.createDataFrame(items, ITEM_SCHEMA),
    )
    assert_rows_equal(
        overlap_df.select(*RESULT_COLUMNS), reference_contamination(docs, items)
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    items = [
        (1, text(1, 14)),
        (1, text(1, 14)),
        (None, "É"),
        (2, None),
        (3, "?"),
        (4, "c 🙂"),
    ]
    docs = [(None, doc_text) for doc_text in (*EDGE_CASE_TEXTS, "é", "\ufffd")] * 2
    docs += [(1, f"{text(2, 300_000)} {text(1, 13)}"), (1, f"{text(1, 14)} " * 20_000)]
    docs += [(2, f"{text(1, 13)} {text(3, 247)}"), (3, f"{text(1, 13)} {text(3, 248)}")]
    docs_df = add_conflicting_columns(spark.createDataFrame(docs, TEXT_SCHEMA), "n_hit")
    benchmark_df = add_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    actual = check_and_drop_conflicting_columns(
        with_benchmark_overlap(docs_df, benchmark_df).drop("text")
    )
    assert_rows_equal(
        ([row[name] for name in RESULT_COLUMNS] for row in actual),
        reference_contamination(docs, items),
    )
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(docs)


@pytest.mark.usefixtures("many_tasks", "nothing_is_small")
def test_handles_skew_from_shared_prefix_and_duplicate_rows(spark):
    items = [(n, f"{text(0, 15)} {text(n, 5)}") for n in range(1, 200)]
    docs = [(0, text(0, 14))] * 300 + [
        (1, f"{text(0, 15)} {text(7, 5)}"),
        (2, text(500, 20)),
    ]
    docs_df = spark.createDataFrame(docs, TEXT_SCHEMA)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    overlap_df = with_benchmark_overlap(docs_df, benchmark_df)
    assert_rows_equal(
        overlap_df.select(*RESULT_COLUMNS), reference_contamination(docs, items)
    )
    assert_rows_equal(decontaminate(docs_df, benchmark_df), docs[-1:])


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    find_candidates = decontamination._suspects

    def find_candidates_with_collisions(texts_df, ngrams_df):
        return find_candidates(
            texts_df, ngrams_df.withColumn("window", F.lit(["clean", "words"]))
        )

    monkeypatch.setattr(decontamination, "_suspects", find_candidates_with_collisions)
    benchmark_df = spark.createDataFrame([(1, "test words")], ITEM_SCHEMA)
    assert (
        with_benchmark_overlap(make_documents_df(spark, ["clean words"]), benchmark_df)
        .first()
        .n_hit
        == 0
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "a b c"), (2, "c d"), (3, "z")], ITEM_SCHEMA
    )
    texts = [
        "-- A, b c d. Kept!\nZ; él z z",
        "z",
        "Nothing  here ",
        None,
        "z " + "word " * 30,
    ]
    docs_df = make_documents_df(spark, texts)
    assert_rows_equal(decontaminate(docs_df, benchmark_df), list(enumerate(texts))[2:])
    expected_texts = ["-- Kept!\nél ", "", "Nothing  here ", None, "word " * 30]
    cleaned_df = decontaminate(
        add_conflicting_columns(docs_df), benchmark_df, share=2, cut_spans=True
    )
    assert_rows_equal(
        (row.values() for row in check_and_drop_conflicting_columns(cleaned_df)),
        enumerate(expected_texts),
    )


def test_matches_reference_sql_without_python_udfs(spark, corpus):
    overlap_df = benchmark_overlap(spark, corpus)
    assert not any(
        keyword in get_physical_plan(overlap_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert overlap_df.where("contaminated").count() > 0
    assert_matches_sql(overlap_df, BENCHMARK_OVERLAP, corpus)
