"""The report feed source and ``foreachBatch`` runner shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.runtime import filesystem
from blotter.runtime.session import default_settings
from blotter.schemas import FEED
from blotter.sources.tables import table_path

# Messages may arrive arbitrarily late, so state is never evicted. RocksDB keeps state off-heap,
# and changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options for a streaming job. These do not affect its results.

    Attributes:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If set, the query polls
            for new files until stopped. Otherwise it processes the available files and terminates.
        bytes_per_batch: Approximate size limit for a micro-batch of whole files. Each batch ends
            in a commit, so a few large batches have less overhead than many small ones.
    """

    interval: str | None = None
    bytes_per_batch: int = 2**40


def read_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Read the ``incident_feed`` table as a file stream, regardless of file age."""
    return spark.readStream.schema(FEED).load(
        table_path(data_dir, "incident_feed"),
        format="parquet",
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=pace.bytes_per_batch,
    )


def run_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``folder``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _STATE_STORE_CONF):
        query = writer.option(
            "checkpointLocation", filesystem.join(folder, "progress")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
