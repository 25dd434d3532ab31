"""Text tokenization, keyword matching and whitespace normalization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def strip_whitespace(text: Column) -> Column:
    """Strip all ASCII whitespace from both ends, unlike ``trim``, which only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return F.trim(
        F.when(text.contains("  "), F.regexp_replace(text, " +", " ")).otherwise(text)
    )


def tokens(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens. Null input gives an empty array.

    Literal replacements and a single-character split avoid the regex engine on this hot path.
    """
    normalized = F.coalesce(text, F.lit(""))
    for character in WHITESPACE[1:]:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def contains_any_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring. Never null."""
    pattern = "|".join(map(re.escape, keywords)) or "(?!)"
    return text.isNotNull() & text.rlike(f"(?iu){pattern}")
