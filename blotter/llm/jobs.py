"""Jobs that run each corpus operator over its full table, given a session and a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import recipe, stages
from blotter.llm.decontamination import with_benchmark_overlap
from blotter.llm.language_id import fit_language_model, with_language
from blotter.llm.line_dedup import drop_boilerplate_lines, html_to_text
from blotter.llm.mixing import sample_mixture
from blotter.llm.near_duplicates import near_duplicate_groups
from blotter.llm.neighbours import nearest_neighbours
from blotter.llm.sharding import assign_shards
from blotter.llm.tables import read_corpus_table
from blotter.llm.token_files import read_token_files, write_token_files
from blotter.llm.toxicity import TOXICITY_THRESHOLD, with_toxicity
from blotter.llm.url_filter import extract_host, apply_url_rules
from blotter.runtime.workspace import resolve_output_folder


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``n_folds``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = stages.train_toxicity_model(spark, docs.filter("NOT held_out"), data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", "held_out", "score", predicted, "log_ratio"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Unmatched pages are allowed."""
    rule_structs = (
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        for rule, verdict in recipe.URL_RULES
    )
    rules = spark.tvf.inline(F.array(*rule_structs))
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = recipe.SHARDS
) -> DataFrame:
    """Return each document's size, checksum and position across ``shards`` byte-balanced shards.

    Null text is treated as empty, so its checksum is 0. Balancing by bytes reassigns documents when
    a shard is added, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    with_crc = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    dimensions = recipe.shard_dimensions()
    return assign_shards(
        with_crc, dimensions, target_bytes=math.inf, min_shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text, dropping boilerplate lines that are common on its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    host = extract_host(pages.url).alias("host")
    text = html_to_text(pages.html).alias("text")
    return drop_boilerplate_lines(pages.select("page_id", host, text))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with up to four epochs, one row per document occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_mixture(
        docs.withColumn("domain", recipe.source_domain()), recipe.build_mixture_levels()
    )


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder)
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a digest of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return with_benchmark_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
