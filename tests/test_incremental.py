"""Test that stored results are unaffected by feed batching, ordering, replays or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from blotter.incremental import ledger
from blotter.incremental.landed_feed import LandedFeed
from blotter.incremental.ledger import Ledger
from blotter.plans import history
from blotter.runtime import filesystem
from blotter.streaming import activity, case_history, landing, live_reports
from blotter.streaming.feed import Pace
from tests.awkward import CODE_LIST, STATIONS, make_edge_case_feed
from tests.builders import message, write_rows
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.stated_results import REFERENCE_QUERIES

ONE_FILE_PER_BATCH = Pace(bytes_per_batch=1)

MERGE_JOBS = [history.incident_upsert, history.closure_rate_refresh]

STREAMING_JOBS = [
    landing.stream_incident_landing,
    live_reports.stream_assault_age_groups,
    live_reports.stream_closure_top_areas,
    live_reports.stream_weapon_station_distance,
    activity.stream_daily_area_activity,
    case_history.stream_case_history,
]


def job_name(job):
    return job.__name__


def overlapping_deliveries():
    feed = make_edge_case_feed()
    return [feed[200:], feed[:110], feed[90:210]]


@contextmanager
def stopped(monkeypatch, when):
    """Inject a failure into the enclosed job just ``before`` or ``after`` it publishes a change."""
    original_publish = filesystem.publish

    def failing_publish(*args):
        if when == "after":
            original_publish(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "publish", failing_publish)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="for the test"
        ):
            yield


def test_store_exposes_only_committed_changes(spark, tmp_path):
    def read_committed_ids():
        return sorted(
            row.id for row in Ledger(spark, str(tmp_path)).read("ids").collect()
        )

    writer = Ledger(spark, str(tmp_path))
    writer.append("ids", spark.range(2))
    with pytest.raises(FileNotFoundError):
        read_committed_ids()
    writer.commit()
    writer.append("ids", spark.range(2, 3))
    assert read_committed_ids() == [0, 1]

    concurrent_writer = Ledger(spark, str(tmp_path))
    writer.commit()
    concurrent_writer.replace("ids", spark.range(0))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()
    assert read_committed_ids() == [0, 1, 2]


def test_compaction_merges_recent_parts_and_skips_older_generations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "PARTS_PER_MERGE", 2)
    writer = Ledger(spark, str(tmp_path))
    generations = []
    for i in range(6):
        writer.append("ids", spark.range(i, i + 1, numPartitions=1))
        writer.tidy("ids", lambda df: df)
        generations.append([part["generation"] for part in writer.parts("ids")])
    assert generations == [[0], [1], [1, 0], [2], [2, 0], [2, 1]]
    assert_rows_equal(writer.read("ids"), [(i,) for i in range(6)])


@pytest.mark.parametrize("job", MERGE_JOBS, ids=job_name)
class TestDeliveries:
    def test_merge_is_idempotent_across_failures_and_retries(
        self, spark, job, awkward_city, make_city, monkeypatch, tmp_path
    ):
        monkeypatch.setattr(ledger, "PARTS_PER_MERGE", 3)
        first, second, third = (
            make_city(incident_feed=rows) for rows in overlapping_deliveries()
        )
        job(spark, awkward_city, str(tmp_path), first)
        for when in ("before", "after"):
            with stopped(monkeypatch, when):
                job(spark, awkward_city, str(tmp_path), second)
        job(spark, awkward_city, str(tmp_path), second)
        result_df = job(spark, awkward_city, str(tmp_path), third)
        assert_matches_sql(result_df, REFERENCE_QUERIES[job], awkward_city)

    @pytest.mark.usefixtures("nothing_is_small")
    def test_merges_batches_too_large_to_broadcast(
        self, spark, job, awkward_city, make_city, tmp_path
    ):
        for rows in reversed(overlapping_deliveries()):
            result_df = job(
                spark, awkward_city, str(tmp_path), make_city(incident_feed=rows)
            )
        assert_matches_sql(result_df, REFERENCE_QUERIES[job], awkward_city)


def test_history_compaction_preserves_rows(spark, awkward_city, make_city, tmp_path):
    for rows, compact in zip(overlapping_deliveries(), (True, False, True)):
        batch_dir = make_city(incident_feed=rows)
        result_df = history.incident_upsert(
            spark, awkward_city, str(tmp_path), batch_dir, compact
        )
        assert ("Join" not in get_physical_plan(result_df)) == compact
    assert_matches_sql(
        result_df, REFERENCE_QUERIES[history.incident_upsert], awkward_city
    )


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that adds feed files and runs a job with one file per micro-batch."""
    feed_dir = tmp_path / "incident_feed.parquet"
    feed_dir.mkdir()
    write_rows(tmp_path / "stations.parquet", "stations", STATIONS)
    write_rows(tmp_path / "mo_code_lines.parquet", "mo_code_lines", CODE_LIST)

    def run_stream(job, *batches):
        for rows in batches:
            write_rows(
                feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
                "incident_feed",
                rows,
            )
        return job(spark, str(tmp_path), str(tmp_path / "results"), ONE_FILE_PER_BATCH)

    return run_stream


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_stream_recovers_from_failures(job, follow, awkward_city, monkeypatch):
    monkeypatch.setattr(ledger, "PARTS_PER_MERGE", 3)
    first, second, third = overlapping_deliveries()
    assert follow(job).count() == 0
    follow(job, first)
    with stopped(monkeypatch, "before"):
        follow(job, second)
    with stopped(monkeypatch, "after"):
        follow(job)
    assert_matches_sql(follow(job, third), REFERENCE_QUERIES[job], awkward_city)
    assert_matches_sql(follow(job), REFERENCE_QUERIES[job], awkward_city)


def test_aggregates_apply_new_revisions_and_ignore_stale_ones(follow):
    def make_assault_batch(message_id, hour, age):
        return [
            message(message_id, 1, hour, crm_cd_desc="AGGRAVATED ASSAULT", vict_age=age)
        ]

    job = live_reports.stream_assault_age_groups
    assert_rows_equal(follow(job, make_assault_batch(1, 0, "17")), [("Children", 1)])
    assert_rows_equal(
        follow(job, make_assault_batch(2, 5, "70"), make_assault_batch(3, 2, "30")),
        [("Elderly", 1)],
    )
    assert_rows_equal(follow(job, [message(4, 1, 5, crm_cd_desc="THEFT")]), [])


def test_case_history_orders_late_messages_by_event_time(follow):
    opened, closed, reopened = (
        message(hour, 1, hour, status=status)
        for hour, status in enumerate(["IC", "CH", None])
    )
    job = case_history.stream_case_history
    opened_at = opened["revised_at"]
    assert_rows_equal(
        follow(job, [opened, reopened]), [(1, 2, None, opened_at, None, 0)]
    )
    assert_rows_equal(
        follow(job, [closed]), [(1, 3, None, opened_at, closed["revised_at"], 1)]
    )


def test_long_case_history_is_aggregated_across_partitions(spark, settings, make_city):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feed = [message(i, 1, 0, status="IC" if i % 2 else "CH") for i in range(3001)]
    [case] = case_history.stream_case_history(
        spark, make_city(incident_feed=feed)
    ).collect()
    assert (case.messages, case.status, case.reopenings) == (3001, "CH", 1500)


def test_landing_writes_plain_parquet_and_is_idempotent_on_replay(
    spark, follow, tmp_path
):
    landed_rows = follow(
        landing.stream_incident_landing, *overlapping_deliveries()
    ).collect()
    landing_dir = tmp_path / "results" / "landed_feed"
    LandedFeed(spark, str(landing_dir)).land(
        spark.read.parquet(str(tmp_path / "incident_feed.parquet"))
    )
    assert_rows_equal(
        spark.read.parquet(str(landing_dir / "messages")).drop("delivery"), landed_rows
    )


def test_ingests_file_with_old_modification_time(follow, tmp_path):
    follow(landing.stream_incident_landing, [message(2, 1, 0)])
    old_file = tmp_path / "incident_feed.parquet" / "archive" / "old.parquet"
    write_rows(old_file, "incident_feed", [message(1, 1, 0)])
    os.utime(old_file, (1e9, 1e9))
    assert follow(landing.stream_incident_landing).count() == 2


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    feed_dir = tmp_path / "incident_feed.parquet"
    write_rows(feed_dir / "first.parquet", "incident_feed", [message(1, 1, 0)])
    job = landing.stream_incident_landing
    options = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(tmp_path), pace=options)
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_rows(tmp_path / "second.parquet", "incident_feed", [message(2, 1, 0)])
            (tmp_path / "second.parquet").rename(feed_dir / "second.parquet")
            # The first call may return based on a file listing that started before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().count() == 2


def test_streaming_counts_fail_after_checkpoint_loss(follow, tmp_path):
    follow(activity.stream_daily_area_activity, [message(1, 1, 0)], [message(2, 1, 0)])
    checkpoint_dir = tmp_path / "results" / "daily_area_activity" / "progress"
    checkpoint_dir.rename(checkpoint_dir.with_name("mislaid"))
    with pytest.raises(StreamingQueryException, match="do not belong"):
        follow(activity.stream_daily_area_activity)


def test_stream_preserves_session_state(spark, follow):
    original_conf = spark.conf.getAll
    follow(activity.stream_daily_area_activity, [message(1, 1, 0)])
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
