"""Pipeline stages that turn raw documents into training shards.

Each stage takes a Spark session, the previous stage's output and the directory of the other corpus
tables. All stages except the last return their input columns, including any extra ones. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import recipe
from blotter.llm.decontamination import decontaminate
from blotter.llm.mixing import sample_mixture
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.sharding import assign_shards
from blotter.llm.tables import read_corpus_table
from blotter.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from blotter.operators.frames import unique_column_name
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import checkpoint


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str, ids_per_class: int = 250_000
) -> ToxicityModel:
    """Fit a model on the documents in ``labels``. A document is toxic if any of its labels is.

    The training sample is drawn from about ``ids_per_class`` documents per class. These are sampled
    by id alone, so the label join never shuffles texts, however many labels there are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    grouped_labels = read_corpus_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").cast("long")
    )
    labels = grouped_labels.agg(F.max(F.col("toxic").cast("boolean"))).toDF(
        "doc_id", "toxic"
    )
    labels = checkpoint(
        labels.dropna().join(texts.select("doc_id").distinct(), "doc_id")
    )
    n_toxic, n_non_toxic = labels.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    class_size = F.when(F.col("toxic"), max(n_toxic, 1)).otherwise(max(n_non_toxic, 1))
    sampled_labels = labels.filter(
        F.pmod(F.xxhash64("doc_id"), class_size) < ids_per_class
    )
    return fit_toxicity(lookup_join(texts, sampled_labels, "doc_id"))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keeps texts with no words and does not deduplicate."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words aren't clustered."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages."""
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample mixture components that exceed their target weight and drop texts with no words.

    Sampling is limited to one epoch to avoid reintroducing duplicates.
    """
    epoch_column = unique_column_name("epoch", docs)
    corpus_share = recipe.MIXTURE_SHARE
    mixed_docs = sample_mixture(
        docs,
        recipe.build_mixture_levels(),
        corpus_share=corpus_share,
        max_epochs=1,
        epoch_column=epoch_column,
    )
    return mixed_docs.drop(epoch_column)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any that already exist."""
    return assign_shards(
        docs,
        recipe.shard_dimensions(),
        target_bytes=recipe.SHARD_BYTES,
        min_shards=recipe.SHARDS,
    )
