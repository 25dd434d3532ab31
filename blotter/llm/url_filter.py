"""URL allowlist and blocklist filtering, using a trie of reversed host labels and path segments.

A rule is a host and a path prefix, such as ``example.org/en/1``. It matches URLs on that host or
its subdomains whose path starts with the prefix, compared character by character. The longest
matching rule wins. Ties go to the longer host, then to block over allow.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.llm.documents import apply_document_results, lower_ascii
from blotter.llm.training import broadcast_model
from blotter.operators.frames import unique_column_name, with_column_evaluated_once
from blotter.operators.joins import is_broadcastable, salted_join
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import checkpoint

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# (rule length, host length, verdict, rule text). The greater tuple takes precedence.
RuleEntry = tuple[int, int, str, str]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


class RuleTrie:
    """A trie of URL rules with integer node IDs.

    Each edge is a host label ending in a dot or a path segment ending in a slash. A rule is stored
    at the node of its last complete segment, keyed by the rest of its path (the tail).
    """

    def __init__(self, rules: Iterable[Row]):
        self.children: dict[tuple[int, str], int] = {}
        self.entries: dict[tuple[int, str], RuleEntry] = {}
        self.longest_tail: dict[int, int] = {}
        for (host, folder), tail, entry in rules:
            node = 0
            for edge in [
                *self._labels(host),
                *(f"{segment}/" for segment in folder.split("/")[:-1]),
            ]:
                node = self.children.setdefault((node, edge), len(self.children) + 1)
            self.entries[node, tail] = tuple(entry)
            self.longest_tail[node] = max(len(tail), self.longest_tail.get(node, 0))

    @staticmethod
    def _labels(host: str) -> list[str]:
        return [f"{label}." for label in reversed(host.split("."))]

    def _along_path(self, node: int, segments: list[str]) -> Iterator[RuleEntry]:
        for segment in segments:
            for end in range(min(len(segment), self.longest_tail.get(node, -1)) + 1):
                if entry := self.entries.get((node, segment[:end])):
                    yield entry
            if (node := self.children.get((node, f"{segment}/"))) is None:
                return

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the verdict and text of the highest-precedence matching rule, or None."""
        node, segments, matches = 0, path.split("/"), []
        for label in self._labels(host):
            if (node := self.children.get((node, label))) is None:
                break
            matches += self._along_path(node, segments)
        return max(matches)[2:] if matches else None


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse rules into ``node`` (host and complete segments), ``tail`` and ``entry``.

    Duplicate rules are reduced to the highest-precedence entry.
    """
    rule_text = F.col("rule")
    verdict = F.col("verdict")
    host = lower_ascii(F.substring_index(rule_text, "/", 1))
    path = F.substring(rule_text, F.length(host) + 1, F.length(rule_text))
    tail = F.substring_index(path, "/", -1)
    folder = F.left(path, F.length(path) - F.length(tail))
    error_message = F.concat(
        F.lit(f"a verdict must be {ALLOW} or {BLOCK}, not "), verdict
    )
    valid_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(error_message)
    )
    entry = F.struct(
        F.length(rule_text).alias("length"),
        F.length(host).alias("host_length"),
        valid_verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    node = F.struct(host.alias("host"), folder.alias("folder"))
    valid_rules = rules.select(rule_text, verdict).dropna().filter(host != "")
    return valid_rules.groupBy(node.alias("node"), tail.alias("tail")).agg(
        F.max(entry).alias("entry")
    )


def _match_with_trie(parsed_rules: DataFrame) -> Column:
    trie = broadcast_model(parsed_rules.sparkSession, RuleTrie(parsed_rules.collect()))

    @F.arrow_udf("verdict string, rule string")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best_matches = list(map(trie.value.match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            best_matches, pa.struct({"verdict": pa.string(), "rule": pa.string()})
        )

    return match("host", "path")


def _match_with_join(parsed_rules: DataFrame, url_keys: DataFrame) -> DataFrame:
    """Match rules by exploding each distinct (host, path) into its trie nodes and joining on them.

    The expansion stops at the maximum rule depth, so the cost per URL is linear in its length.
    """
    depths = F.size(F.split("node.host", r"\.")), F.size(F.split("node.folder", "/"))
    max_labels, max_segments = (
        depth or 1 for depth in parsed_rules.agg(*map(F.max, depths)).first()
    )
    host, path = F.col("key.host"), F.col("key.path")
    labels = F.split(F.substring_index(host, ".", -max_labels), r"\.")
    segments = F.split(path, "/", max_segments)
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    folders = F.transform(
        segments,
        lambda _, i: F.array_join(F.array_append(F.slice(segments, 1, i), ""), "/"),
    )
    candidate_nodes = (
        checkpoint(url_keys.distinct())
        .select("key", F.explode(domains).alias("host"))
        .select("key", "host", F.explode(folders).alias("folder"))
        .select("key", F.struct("host", "folder").alias("node"))
    )
    is_prefix_match = F.startswith(path, F.concat("node.folder", "tail"))
    matches = salted_join(candidate_nodes, parsed_rules, "node", "inner").filter(
        is_prefix_match
    )
    best_matches = matches.groupBy("key").agg(F.max("entry").alias("entry"))
    return checkpoint(best_matches.select("key", "entry.verdict", "entry.rule"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``; rows with a null or without a host are
    ignored. The rules are broadcast as a trie if their measured size allows, and joined otherwise.
    URLs that match no rule, including null URLs, get the ``default`` verdict. Duplicate rows are
    preserved, and existing columns with the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default}")
    url = F.col(url_column)
    parsed_pages = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )

    def with_verdict(df: DataFrame, best_match: Column) -> DataFrame:
        verdict = F.coalesce(best_match["verdict"], F.lit(default))
        return df.withColumns({"rule": best_match["rule"], "verdict": verdict})

    parsed_rules = checkpoint(_parse_rules(rules))
    if is_broadcastable(parsed_rules):
        match_column = unique_column_name("found", pages)
        matched = with_column_evaluated_once(
            parsed_pages, match_column, _match_with_trie(parsed_rules)
        )
        return with_verdict(matched, F.col(match_column)).drop(match_column)
    url_key = F.struct("host", "path")
    best_matches = _match_with_join(
        parsed_rules, parsed_pages.select(url_key.alias("key"))
    )
    return apply_document_results(parsed_pages, url_key, best_matches, with_verdict)
