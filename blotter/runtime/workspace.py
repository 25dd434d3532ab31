"""Scratch space that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.runtime import filesystem
from blotter.runtime.session import default_settings

Store = Callable[[DataFrame], DataFrame]

# Checkpointed data feeds expensive stages, so limit AQE coalescing to keep small inputs parallel.
_MIN_PARTITION_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


def resolve_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="blotter-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return str(
        output_dir
        or filesystem.join(resolve_shared_folder(spark), f"blotter-{uuid4().hex}")
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    resolve_shared_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, _MIN_PARTITION_SIZE_CONF):
        return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike checkpoints, these tables support column pruning and have accurate size statistics, so
    Spark's estimation errors do not compound across iterations. They are deleted from the shared
    folder when the context exits, so checkpoint any result that is needed afterwards.
    """
    folder = resolve_output_folder(spark)

    def materialize(rows: DataFrame) -> DataFrame:
        path = filesystem.join(folder, uuid4().hex)
        with default_settings(spark, _MIN_PARTITION_SIZE_CONF):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        filesystem.discard(spark, folder)
