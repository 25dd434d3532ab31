"""Corpus tables, each stored under the corpus location as a ``<name>.parquet`` file or folder.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, toxic (0 or 1), for a subset of the documents
``benchmark``   item_id, text
``pages``       page_id, url, html
``embeddings``  vec_id, embedding (an array of floats or doubles)
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import table_path


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read all columns of a table so that corpus-specific metadata is preserved."""
    return spark.read.parquet(table_path(location, name))
