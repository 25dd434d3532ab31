"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    "key _key _KEY_ _found _salt _place _judged _identified _lines _words _epoch id words node "
    "label draw own start window count stretch a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 456 !?",
    "\x00",
    "É",
    "日本語のテキスト",
    "a\u00a0b \u2003 c 🙂",
]


def generate_words(seed, n_words, vocabulary=5000):
    """Generate a list of alphabetic words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return [
        "".join("bdfgklmnpr"[int(digit)] + "a" for digit in str(n)) for n in word_ids
    ]


def text(seed, n_words, vocabulary=5000):
    return " ".join(generate_words(seed, n_words, vocabulary))


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA)


def add_conflicting_columns(df, *output_columns):
    """Add columns with potentially conflicting names, each holding its own name as a literal."""
    extra_columns = (
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    )
    return df.select("*", *extra_columns)


def check_and_drop_conflicting_columns(df):
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    assert len(set(df.columns)) == len(df.columns)
    rows = [row.asDict() for row in df.collect()]
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()
