"""Track the status, first closure and reopenings of each case in the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.incremental.ledger import Ledger
from blotter.incremental.revisions import REVISION_ORDER
from blotter.operators.frames import empty_dataframe
from blotter.operators.membership import rows_with_keys
from blotter.operators.ranking import last_per_key
from blotter.runtime import filesystem
from blotter.runtime.workspace import checkpoint, resolve_output_folder
from blotter.schemas import FEED
from blotter.streaming.feed import Pace, run_foreach_batch, read_feed

_MESSAGE_COLUMNS = ("report_no", *REVISION_ORDER, "status")


def summarize_cases(messages: DataFrame) -> DataFrame:
    """Aggregate deduplicated messages, in revision order, into one summary row per report.

    Range partitioning splits a case with many messages into consecutive segments. These are
    aggregated in parallel and then merged in order, so no single task processes a whole skewed key.
    """
    is_closed = rules.is_closed()
    message_segments = messages.repartitionByRange("report_no", *REVISION_ORDER).select(
        "report_no",
        F.spark_partition_id().alias("stretch"),
        F.struct(*REVISION_ORDER).alias("start"),
        F.lit(1).alias("messages"),
        "status",
        (~is_closed).alias("starts_open"),
        F.when(is_closed, F.col("revised_at")).alias("first_closed_at"),
        F.lit(0).alias("reopenings"),
    )
    partition_segments = _merge_adjacent_segments(
        message_segments, "report_no", "stretch"
    )
    return _merge_adjacent_segments(partition_segments, "report_no").select(
        "report_no",
        "messages",
        "status",
        F.col("start.revised_at").alias("first_revised_at"),
        "first_closed_at",
        "reopenings",
    )


def _merge_adjacent_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive message segments, counting reopenings at segment boundaries."""
    window = Window.partitionBy(*keys).orderBy("start")
    is_reopened = F.lag(rules.is_closed(), default=False).over(window) & F.col(
        "starts_open"
    )
    return (
        segments.withColumn("reopenings", F.col("reopenings") + is_reopened.cast("int"))
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.sum("messages").alias("messages"),
            F.max_by("status", "start").alias("status"),
            F.min_by("starts_open", "start").alias("starts_open"),
            F.min("first_closed_at").alias("first_closed_at"),
            F.sum("reopenings").alias("reopenings"),
        )
    )


def _get_latest_case_summaries(cases: DataFrame) -> DataFrame:
    return last_per_key(cases, "report_no", ["messages"])


def record_messages(batch: DataFrame, folder: str) -> None:
    """Log a batch's new messages and append an updated summary for each affected case.

    Messages can arrive out of order, so affected cases are recomputed from the message log.
    """
    store = Ledger(batch.sparkSession, folder)
    messages = batch.select(*_MESSAGE_COLUMNS).distinct()
    if store.parts("messages"):
        logged_messages = checkpoint(store.look_up("messages", batch))
        new_messages = messages.join(logged_messages, "message_id", "anti").select(
            *_MESSAGE_COLUMNS
        )
        new_messages = store.append("messages", new_messages, key="report_no")
        affected_history = new_messages.unionByName(
            rows_with_keys(logged_messages, new_messages, "report_no")
        )
    else:
        affected_history = store.append("messages", messages, key="report_no")
    store.append("cases", summarize_cases(affected_history))
    store.tidy("messages")
    store.tidy("cases", _get_latest_case_summaries)
    store.commit()


def read_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest summary of each stored case."""
    store = Ledger(spark, folder)
    if not store.parts("cases"):
        return summarize_cases(empty_dataframe(spark, FEED))
    cases = store.read("cases")
    return _get_latest_case_summaries(cases) if len(store.parts("cases")) > 1 else cases


def stream_case_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Consume the feed and return each case's status, first closure and number of reopenings."""
    folder = filesystem.join(resolve_output_folder(spark, output_dir), "case_history")
    feed = read_feed(spark, data_dir, pace).select(*_MESSAGE_COLUMNS)
    run_foreach_batch(
        feed, lambda batch, _: record_messages(batch, folder), folder, pace
    )
    return read_cases(spark, folder)
