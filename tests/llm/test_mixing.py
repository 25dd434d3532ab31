"""Tests for weighted budget allocation, capped by available tokens, and seeded sampling per leaf."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.llm import recipe
from blotter.llm.documents import document_key
from blotter.llm.jobs import training_mixture
from blotter.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, source string"


def collect_budgets(spark, leaf_tokens, levels, total_tokens, max_epochs=1):
    rows = [(list(path), tokens) for path, tokens in leaf_tokens.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    budget_rows = allocate_leaf_budgets(
        leaves_df, levels, total_tokens, max_epochs
    ).collect()
    return {"".join(row.path): row.budget for row in budget_rows}


def reference_budgets(leaf_tokens, weights, budget, path=""):
    """Allocate the budget by weight, redistributing any excess from children at capacity."""
    if path in leaf_tokens:
        return {path: budget}
    capacity, allocated = Counter(), Counter()
    for leaf, tokens in leaf_tokens.items():
        if leaf.startswith(path):
            capacity[leaf[len(path)]] += tokens
    while (
        unsaturated := [c for c in capacity if allocated[c] < capacity[c]]
    ) and budget - allocated.total() > 1e-6:
        rate = (budget - allocated.total()) / sum(
            weights[child] for child in unsaturated
        )
        for child in unsaturated:
            allocated[child] = min(
                capacity[child], allocated[child] + rate * weights[child]
            )
    child_budgets = (
        reference_budgets(leaf_tokens, weights, allocated[child], path + child)
        for child in capacity
    )
    return {
        leaf: leaf_budget
        for budgets in child_budgets
        for leaf, leaf_budget in budgets.items()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    levels = [MixtureLevel("domain"), MixtureLevel("source")]
    leaf_tokens = {"ax": 10, "ay": 100, "bx": 1000}
    assert collect_budgets(spark, leaf_tokens, levels, 200) == {
        "ax": 10,
        "ay": 90,
        "bx": 100,
    }
    assert collect_budgets(spark, leaf_tokens, levels, 400) == {
        "ax": 10,
        "ay": 100,
        "bx": 290,
    }
    assert collect_budgets(spark, leaf_tokens, levels, 9999, 2) == {
        "ax": 20,
        "ay": 200,
        "bx": 2000,
    }


def test_path_weight_takes_precedence_and_zero_weight_excludes_leaf(spark):
    levels = [MixtureLevel("domain"), MixtureLevel("source", {"x": 3, ("b", "x"): 0})]
    leaf_tokens = {"ax": 1000, "ay": 1000, "bx": 1000, "by": 20}
    assert collect_budgets(spark, leaf_tokens, levels, 100) == {
        "ax": 60,
        "ay": 20,
        "by": 20,
    }


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_budgets_match_iterative_redistribution(spark, share):
    rng = random.Random(share)
    paths = [
        a + b + c for a in "abc" for b in "klm" for c in "wxyz" if rng.random() < 0.8
    ]
    leaf_tokens = {path: int(10 ** rng.uniform(1, 5)) for path in paths}
    weights = {name: rng.choice([0.1, 1, 1, 7]) for name in "abcklmwxyz"}
    total_tokens = share * sum(leaf_tokens.values())
    actual = collect_budgets(
        spark, leaf_tokens, [MixtureLevel("any", weights)] * 3, total_tokens
    )
    assert actual == pytest.approx(
        reference_budgets(leaf_tokens, weights, total_tokens), abs=0.51
    )


@pytest.mark.usefixtures("nothing_is_small", "many_tasks")
def test_each_leaf_samples_full_epochs_then_partial_epoch(spark):
    rng = random.Random(0)
    rows = [
        (n, "word " * rng.randint(1, 30), "rare" if n < 50 else "hot")
        for n in range(1000)
    ]
    docs_df = spark.createDataFrame(rows, DOC_SCHEMA)
    expected = []
    for source in ("rare", "hot"):
        source_df = docs_df.filter(F.col("source") == source)
        cumulative_tokens = 0
        for epoch in range(4):
            sort_key = F.xxhash64(
                F.lit(7), F.lit(epoch), document_key("doc_id", "text")
            )
            for doc_id, text, _ in source_df.orderBy(sort_key).collect():
                if cumulative_tokens + len(text.split()) / 2 <= 2000:
                    expected.append((doc_id, epoch))
                cumulative_tokens += len(text.split())
    mixture_df = sample_mixture(
        docs_df, [MixtureLevel("source")], total_tokens=4000, seed=7
    )
    assert max(epoch for _, epoch in expected) == 2
    assert_rows_equal(mixture_df.select("doc_id", "epoch"), expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    valid_rows = [
        (None, "a b", None),
        (1, "same", "s"),
        (1, "same", "s"),
        (2, "long " * 300_000, ""),
    ]
    rows = [*valid_rows, (3, None, "s"), (4, " \n", "s"), (5, "", "only empty")]
    docs_df = add_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA), "epoch")
    actual = check_and_drop_conflicting_columns(
        sample_mixture(docs_df, [MixtureLevel("source")], corpus_share=9, max_epochs=2)
    )
    assert_rows_equal(
        (row.values() for row in actual),
        [(*row, n) for row in valid_rows for n in range(2)],
    )
    assert (
        sample_mixture(docs_df, [MixtureLevel("source")], total_tokens=0).collect()
        == []
    )


def test_uses_token_counts_from_tokens_column(spark):
    rows = [(n, None, "s", 10 if n < 10 else None) for n in range(20)]
    docs_df = spark.createDataFrame(rows, f"{DOC_SCHEMA}, n_tokens int")
    mixture_df = sample_mixture(
        docs_df, [MixtureLevel("source")], total_tokens=130, tokens_column="n_tokens"
    )
    assert Counter(row.epoch for row in mixture_df.collect()) == {0: 10, 1: 3}


def test_sample_corpus_matches_domain_weights_without_shuffling_text(
    spark, large_corpus
):
    mixture_df = training_mixture(spark, large_corpus)
    domain_tokens = defaultdict(int)
    assert "hashpartitioning" not in get_physical_plan(mixture_df)
    for domain, text in mixture_df.select("domain", "text").collect():
        domain_tokens[domain] += len(text.split())
    shares = {
        domain: count / sum(domain_tokens.values())
        for domain, count in domain_tokens.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.01)
