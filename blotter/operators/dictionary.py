"""Match the tokens of a text column against a dictionary without duplicating rows."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import WHITESPACE, tokens
from blotter.operators.frames import unique_column_name
from blotter.operators.joins import collect_if_within_limit, salted_join

INLINE_LIMIT = 5_000


def with_dictionary_matches(
    df: DataFrame,
    text_column: str,
    dictionary: DataFrame,
    labels: Sequence[str],
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Add one array column per label, holding the tokens of ``text_column`` that have that label.

    ``dictionary`` has the columns ``token`` and ``label``. The new arrays are never null, keep
    duplicate tokens and have no guaranteed order. Up to ``inline_limit`` entries are inlined as
    literals and matched during the scan; a larger dictionary is joined.
    """
    entries = collect_if_within_limit(dictionary.select("token", "label"), inline_limit)
    if entries is None:
        return _match_with_join(df, text_column, dictionary, labels)
    valid_entries = {(word, label) for word, label in entries if _is_token(word)}
    words_by_label = {
        label: sorted(word for word, word_label in valid_entries if word_label == label)
        for label in labels
    }
    if len(words_by_label) == 1:
        return _match_with_regex(df, text_column, *words_by_label.popitem())
    return _match_with_literal_sets(df, text_column, words_by_label)


def filter_by_dictionary(
    df: DataFrame,
    text_column: str,
    dictionary: DataFrame,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Return the rows whose ``text_column`` contains any ``token`` in the dictionary.

    With an inlined dictionary, the search stops at the first match.
    """
    entries = collect_if_within_limit(dictionary.select("token"), inline_limit)
    if entries is None:
        label = unique_column_name("listed", df)
        matched = _match_with_join(
            df, text_column, dictionary.withColumn("label", F.lit(label)), [label]
        )
        return matched.filter(F.size(label) > 0).drop(label)
    words = sorted({word for (word,) in entries if _is_token(word)})
    return df.filter(_prepend_space(text_column).rlike(_token_pattern(words)))


def _is_token(word: str | None) -> bool:
    return bool(word) and set(word).isdisjoint(WHITESPACE)


def _prepend_space(text_column: str) -> Column:
    return F.concat_ws(" ", F.lit(""), text_column)


def _token_pattern(words: Sequence[str]) -> str:
    return rf"\s({_build_alternation(words) or '(?!)'})(?!\S)"


def _build_alternation(words: Sequence[str], prefix_depth: int = 3) -> str:
    """Build a regex alternation from sorted words, testing each common prefix only once."""
    if len(words) == 1 or not prefix_depth:
        return "|".join(map(re.escape, words))
    return "|".join(
        f"{re.escape(letter)}(?:{_build_alternation([word[1:] for word in group], prefix_depth - 1)})"
        for letter, group in groupby(words, key=lambda word: word[:1])
    )


def _match_with_regex(
    df: DataFrame, text_column: str, label: str, words: Sequence[str]
) -> DataFrame:
    """Match in one regex pass, which supports whole-stage codegen, unlike a lambda over tokens."""
    matches = F.regexp_extract_all(
        _prepend_space(text_column), F.lit(_token_pattern(words))
    )
    return df.withColumn(label, matches)


def _match_with_literal_sets(
    df: DataFrame, text_column: str, words_by_label: dict[str, list[str]]
) -> DataFrame:
    """Tokenize once and filter the tokens per label, which is cheaper than one regex per label."""

    def filter_tokens(words: list[str]) -> Column:
        return F.filter("_tokens", lambda token: token.isin(words))

    match_columns = {
        label: filter_tokens(words) for label, words in words_by_label.items()
    }
    return (
        df.withColumn("_tokens", tokens(F.col(text_column)))
        .withColumns(match_columns)
        .drop("_tokens")
    )


def _match_with_join(
    df: DataFrame, text_column: str, dictionary: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Join each distinct text to the dictionary once. Text length bounds each collected list."""
    aggregates = [
        F.collect_list(F.when(F.col("label") == label, F.col("token"))).alias(label)
        for label in labels
    ]
    matches = (
        df.select(text_column)
        .distinct()
        .withColumn("token", F.explode(tokens(F.col(text_column))))
        .join(dictionary.select("token", "label").distinct(), "token")
        .groupBy(text_column)
        .agg(*aggregates)
    )
    match_columns = (F.coalesce(label, F.array()).alias(label) for label in labels)
    return salted_join(df, matches, text_column, "left").select(
        *df.columns, *match_columns
    )
