"""Tests for removing boilerplate lines that appear on too large a fraction of a host's pages."""

import random
from collections import Counter

import pytest

from blotter.llm.jobs import pages_without_boilerplate
from blotter.llm.line_dedup import drop_boilerplate_lines, html_to_text
from blotter.llm.tables import read_corpus_table
from blotter.llm.url_filter import extract_host
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, host string, text string"


def reference_line_dedup(pages, ratio=0.01, min_pages=3):
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
        if host and line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > ratio
    }
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if (host, line.strip(" \t\r")) not in boilerplate
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_line_frequency_is_computed_per_host(spark):
    pages = [(n, "a", f"menu\n\n own {n}\n menu\r\nhalf {n % 2}") for n in range(4)]
    pages += [(n, "b", "menu" if n < 6 else f"echo {n}\n" * 9) for n in range(4, 12)]
    cleaned_df = drop_boilerplate_lines(
        spark.createDataFrame(pages, PAGE_SCHEMA), 0.5, 2
    )
    expected_host_a = [(n, f"\n own {n}\nhalf {n % 2}", 2) for n in range(4)]
    expected_host_b = [(n, text, 0) for n, _, text in pages[4:]]
    assert_rows_equal(
        cleaned_df.select("page_id", "text", "n_dropped"),
        expected_host_a + expected_host_b,
    )


@pytest.mark.usefixtures("nothing_is_small", "many_tasks")
def test_handles_skewed_hosts_and_lines(spark):
    rng = random.Random(0)
    hosts = rng.choices(["hot", *"abcdefgh", "", None], [10] + [1] * 10, k=900)
    pages = [
        (n, host, "\n".join(f"line {int(rng.paretovariate(0.6))}" for _ in range(6)))
        for n, host in enumerate(hosts)
    ]
    cleaned_df = drop_boilerplate_lines(
        spark.createDataFrame(pages, PAGE_SCHEMA), ratio=0.1
    )
    assert_rows_equal(cleaned_df, reference_line_dedup(pages, ratio=0.1))


def test_handles_edge_cases_long_pages_and_conflicting_columns(spark):
    long_text = "\n".join(map(str, range(100_000)))
    pages = [
        (None, host, text) for text in EDGE_CASE_TEXTS for host in ("a", "", None)
    ] * 3
    pages += [(1, "b", f"{long_text}\nend {n}") for n in range(3)]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "n_lines"
    )
    cleaned_rows = check_and_drop_conflicting_columns(drop_boilerplate_lines(pages_df))
    assert_rows_equal(
        (row.values() for row in cleaned_rows), reference_line_dedup(pages)
    )
    assert drop_boilerplate_lines(pages_df.limit(0)).collect() == []


def test_html_to_text_emits_one_line_per_block(spark):
    cases = [
        (
            '<P class="a">one <b>two</b><br>3 < 4</p>\n <ul><li> five </ul>',
            "one two\n3 < 4\nfive",
        ),
        ('<script>x = "</p>";</script><!-- <p> -->kept<style>p {}', "kept"),
        ("<!--" * 50_000, ""),
        ("<a " * 50_000, ("<a " * 50_000).strip()),
        (None, None),
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "html string")
    assert_rows_equal(pages_df.select("html", html_to_text(pages_df.html)), cases)


def test_sample_pages_match_reference_without_python_udfs(spark, large_corpus):
    pages_df = read_corpus_table(spark, large_corpus, "pages")
    text_rows = pages_df.select(
        "page_id", extract_host(pages_df.url), html_to_text(pages_df.html)
    ).collect()
    cleaned_df = pages_without_boilerplate(spark, large_corpus)
    assert not any(
        keyword in get_physical_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert cleaned_df.where("n_dropped > 0").count() > len(text_rows) / 2
    assert_rows_equal(cleaned_df, reference_line_dedup(text_rows))
