"""Tests that broadcast and join-based trie lookups select the same rule as a brute-force scan."""

import random

import pytest

from blotter.llm.jobs import url_verdicts
from blotter.llm.jobs_sql import URL_VERDICTS
from blotter.llm.recipe import URL_RULES
from blotter.llm.url_filter import apply_url_rules
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

RULE_SCHEMA = "rule string, verdict string"


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request):
    if request.param == "joined":
        request.getfixturevalue("nothing_is_small")


def test_matches_reference_query_without_shuffle(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert "html" not in get_physical_plan(verdicts_df)
    assert_matches_sql(verdicts_df, URL_VERDICTS, corpus)


@pytest.mark.usefixtures("either_way")
def test_handles_edge_case_urls_and_conflicting_columns(spark):
    long_path = "/es/" + "x" * 100_000
    deep_host = "a." * 50_000 + "com"
    deep_path = "/de" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "http://É.Example.ORG/es/#a",
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/19/a",
            "example.org",
            "/en/19/a",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a://com/de/b://org/", "com", "/de/b://org/", "com/de/", "block"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        (f"x://{deep_host}{deep_path}", deep_host, deep_path, "com/de/", "block"),
    ] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"), "host"
    )
    rules_df = spark.createDataFrame(
        [*URL_RULES, (None, "block"), ("/", "block"), ("a", None)], RULE_SCHEMA
    )
    assert_rows_equal(
        (
            row.values()
            for row in check_and_drop_conflicting_columns(
                apply_url_rules(pages_df, rules_df)
            )
        ),
        cases,
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    default_verdicts_df = apply_url_rules(
        pages_df, rules_df.limit(0), default="block"
    ).select("rule", "verdict")
    assert_rows_equal(default_verdicts_df, [(None, "block")] * len(cases))


@pytest.mark.usefixtures("either_way")
def test_matches_brute_force_rule_scan(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("/ab.", k=4)))[: rng.randint(0, 5)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    host_paths = [generate_host_and_path() for _ in range(600)]

    def find_best_match(host, path):
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else ("allow", None)

    verdicts_df = apply_url_rules(
        spark.createDataFrame(
            [(f"http://{host}{path}",) for host, path in host_paths], "url string"
        ),
        spark.createDataFrame(
            [(host + path, verdict) for host, path, verdict in rules], RULE_SCHEMA
        ),
    )
    expected = [(*host_path, *find_best_match(*host_path)) for host_path in host_paths]
    assert_rows_equal(verdicts_df.select("host", "path", "verdict", "rule"), expected)


def test_rejects_unknown_verdict(spark):
    pages_df = spark.createDataFrame([("http://org/",)], "url string")
    with pytest.raises(Exception, match="must be allow or block, not deny"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("org/", "deny")], RULE_SCHEMA)
        )
