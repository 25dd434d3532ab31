"""Ingest the feed into Parquet exactly once and compact the resulting small files."""

from pyspark.sql import DataFrame, SparkSession

from blotter.incremental.landed_feed import TARGET_FILE_BYTES, LandedFeed
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder
from blotter.sources.tables import read_table
from blotter.streaming.feed import Pace, run_foreach_batch, read_feed


def _landing_folder(spark: SparkSession, output_dir: str | None) -> str:
    return filesystem.join(resolve_output_folder(spark, output_dir), "landed_feed")


def stream_incident_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    compact_at: int = 0,
) -> DataFrame:
    """Load the feed into the Parquet folder ``landed_feed/messages``, each message exactly once.

    If ``compact_at`` is positive, deliveries are compacted into monthly partitions whenever the
    number of uncompacted deliveries reaches that threshold.
    """
    folder = _landing_folder(spark, output_dir)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        landed_feed = LandedFeed(batch_df.sparkSession, folder)
        landed_feed.land(batch_df)
        if 0 < compact_at <= landed_feed.loose_deliveries():
            landed_feed.compact()

    run_foreach_batch(read_feed(spark, data_dir, pace), write_batch, folder, pace)
    return LandedFeed(spark, folder).read()


def compact_landed_feed(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the deliveries under ``data_dir`` by month and return statistics for all partitions.

    Months without a new delivery are not rewritten. Do not run this while a stream is writing to
    the same location.
    """
    landed_feed = LandedFeed(spark, _landing_folder(spark, data_dir))
    landed_feed.compact(file_bytes)
    return landed_feed.monthly_figures()


def landed_feed_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest new feed messages as daily deliveries, then compact them into monthly partitions."""
    output_folder = resolve_output_folder(spark, output_dir)
    landed_feed = LandedFeed(spark, _landing_folder(spark, output_folder))
    landed_feed.land(read_table(spark, data_dir, "incident_feed"))
    return compact_landed_feed(spark, output_folder, file_bytes)
