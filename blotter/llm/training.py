"""Helpers for drawing size-limited training samples and broadcasting models to executors."""

import os
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.running_totals import with_running_total
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import checkpoint

MODEL_LIMIT_BYTES = 256 * 2**20

# Each text counts as at least this many bytes, so a sample's byte limit also bounds its row count.
_MIN_TEXT_BYTES = 64


def resolve_tokenizer_file(name: str) -> str:
    """Resolve a vocabulary file on the driver from a path or a name within ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"no vocabulary at {path}; give its full path or set TOKENIZER_DIR"
        )
    return path


def bounded_sample(examples: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample distinct (``label``, ``text``) rows until each label reaches ``bytes_per_label``.

    The text that crosses the limit is included in full and ends that label's sample. Sampling is
    deterministic by text hash, and duplicates count once. Rows with a null are dropped.
    """
    hashed_df = (
        examples.select("label", "text").dropna().withColumn("draw", F.xxhash64("text"))
    )
    size = F.max(F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)))
    sizes = checkpoint(hashed_df.groupBy("label", "draw").agg(size.alias("size")))
    hash_cutoffs = checkpoint(
        with_running_total(sizes, "label", ["draw"], "size")
        .filter(F.col("running_total") - F.col("size") < bytes_per_label)
        .groupBy("label")
        .agg(F.max("draw").alias("last_draw"))
    )
    sampled_df = lookup_join(hashed_df, hash_cutoffs, "label").filter(
        F.col("draw") <= F.col("last_draw")
    )
    return checkpoint(
        sampled_df.select("label", F.make_valid_utf8("text").alias("text")).distinct()
    )


class _PickleProxy:
    """Broadcast wrapper for a serialized payload that unpickles as the original object."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-limited model along with its code, so executors need not import it."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MODEL_LIMIT_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large; use a smaller sample"
        )
    return spark.sparkContext.broadcast(_PickleProxy(payload))
