"""Corpus configuration: URL filter rules, mixture weights and sharding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.mixing import MixtureLevel
from blotter.llm.url_filter import ALLOW, BLOCK

# Allowlist and blocklist rules as (host and path prefix, action) pairs.
URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

# The sources of the curated domains. Every other source is part of the web crawl.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedias": ("src8", "src9"),
}
CRAWL_DOMAIN = "web"

# Token weights. Each unlisted language gets OTHER_LANGUAGE_WEIGHT; sources are weighted equally.
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "encyclopedias": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02

# Fraction of the cleaned corpus's tokens to sample into the shards.
MIXTURE_SHARE = 0.8

# Minimum shard count and shard size limit. More shards are used if the limit would be exceeded.
SHARDS, SHARD_BYTES = 8, 2**30


def source_domain() -> Column:
    """Map a document's source to its domain."""
    curated_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*curated_cases, F.lit(CRAWL_DOMAIN))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domain, then language, then source."""
    return [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def shard_dimensions() -> list[str | Column]:
    """Return the dimensions that readers may filter shards by: language, source and log length."""
    return ["lang", "source", F.log1p("n_chars")]
