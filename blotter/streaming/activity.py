"""Streaming aggregation of feed activity per area and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.incremental.ledger import Ledger
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder
from blotter.streaming.feed import Pace, run_foreach_batch, read_feed

LATE_AFTER_HOURS = 48

_GROUP_KEYS = ("revised_day", "area")
_COUNT_COLUMNS = ("messages", "reports", "closed_messages", "late_messages")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. This aggregation
    combines duplicates before the shuffle; a row is new if its state covers only one micro-batch.
    """
    batch_time = F.col("batch_time")
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    is_new = (F.min(batch_time) == F.max(batch_time)).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


def _build_count_increments(feed: DataFrame) -> DataFrame:
    """Explode each message into a message row and a report row, flagging counts to increment."""

    def build_increment(id_column: str, **conditions: Column) -> Column:
        flags = (
            conditions.get(name, F.lit(False)).alias(name) for name in _COUNT_COLUMNS
        )
        return F.struct(F.col(id_column).alias("id"), *flags)

    deadline = F.col("revised_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    message = build_increment(
        "message_id",
        messages=F.lit(True),
        closed_messages=rules.is_closed(),
        late_messages=F.col("received_at") > deadline,
    )
    report = build_increment("report_no", reports=F.lit(True))
    day = F.col("revised_at").cast("date").alias("revised_day")
    return feed.select(day, "area", F.inline(F.array(message, report)))


def _select_counts(increments: DataFrame) -> DataFrame:
    return increments.select(
        *_GROUP_KEYS, *(F.col(name).cast("bigint") for name in _COUNT_COLUMNS)
    )


def _add_to_counts(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add a micro-batch to the stored counts, whose version is the last applied batch ID."""
    store = Ledger(batch.sparkSession, folder)
    if batch_id not in (store.version, store.version + 1):
        raise RuntimeError(
            f"the counts in {folder} do not belong to the stream's progress there"
        )
    if batch_id == store.version:
        # This batch was already applied, but must still be evaluated to update the stream's state.
        batch.count()
        return
    increments = _select_counts(batch)
    grouped = (
        store.read("counts", like=increments)
        .unionByName(increments)
        .groupBy(*_GROUP_KEYS)
    )
    store.replace(
        "counts", grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    store.commit()


def stream_daily_area_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count the feed's messages, reports, closed-case messages and late arrivals per area and day.

    A late message updates the counts for its revision date.
    """
    folder = filesystem.join(
        resolve_output_folder(spark, output_dir), "daily_area_activity"
    )
    increments = deduplicate_stream(
        _build_count_increments(read_feed(spark, data_dir, pace))
    )
    run_foreach_batch(
        increments,
        lambda batch, batch_id: _add_to_counts(batch, batch_id, folder),
        folder,
        pace,
    )
    return Ledger(spark, folder).read("counts", like=_select_counts(increments))
