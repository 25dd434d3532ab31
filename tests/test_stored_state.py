"""A delivery reads little of the stored state, and a long run leaves little behind."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest

from blotter.incremental import commits, key_ranges, ledger
from blotter.incremental.commits import GRACE_COMMITS, CommitLog
from blotter.incremental.landed_feed import LandedFeed
from blotter.incremental.ledger import Ledger
from blotter.plans import history
from blotter.runtime import filesystem
from blotter.schemas import FEED
from blotter.streaming import case_history, landing, live_reports
from blotter.streaming.feed import Pace
from blotter.streaming.results_sql import LANDED_MESSAGES, MONTHLY_PARTS
from tests.builders import incident, message, write_rows, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.test_incremental import job_name, stopped


def simulate_new_run(monkeypatch):
    monkeypatch.setattr(commits, "_made_in_this_run", defaultdict(dict))


def names(folder):
    return sorted(
        path.name for path in Path(folder).iterdir() if not path.name.startswith(".")
    )


def make_daily_messages(spark, days):
    return spark.createDataFrame(
        [message(day, day % 7, 24 * day) for day in days], FEED
    )


@pytest.mark.parametrize("few_keys", [256, 1], ids=["named", "joined"])
def test_a_lookup_opens_only_its_keys_files(
    spark, settings, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(key_ranges, "FEW_KEYS", few_keys)
    settings({key_ranges.ROWS_PER_FILE_SETTING: "100"})
    stored = [*range(-2_000, 2_000, 2), None, None, 2**63 - 1, *[8] * 3]
    wanted = [-1_998, 8, 9, 1_500, 2**63 - 1, 2**63 - 2, -5_000, None, 8]
    table, keys = (
        spark.createDataFrame(zip(side), "key bigint") for side in (stored, wanted)
    )
    writer = Ledger(spark, str(tmp_path))
    writer.append("rows", table.repartition(4), key="key")
    found = writer.look_up("rows", keys)
    assert_rows_equal(
        found, [(key,) for key in stored if key is not None and key in wanted]
    )
    assert len(found.inputFiles()) <= 5 < 20 < len(writer.read("rows").inputFiles())
    assert ("EqualTo(key,1500)" in get_physical_plan(found)) == (few_keys > 1)


@pytest.mark.parametrize(
    "job",
    [
        history.incident_upsert,
        history.closure_rate_refresh,
        landing.stream_incident_landing,
        live_reports.stream_assault_age_groups,
        case_history.stream_case_history,
    ],
    ids=job_name,
)
def test_a_delivery_reads_no_more_of_a_tenfold_state(
    spark, settings, tmp_path, monkeypatch, job
):
    settings({key_ranges.ROWS_PER_FILE_SETTING: "50"})
    opened = Counter()

    def counting(*arguments):
        found = key_ranges.look_up(*arguments)
        opened[size] += len(found.inputFiles())
        return found

    monkeypatch.setattr(ledger, "look_up", counting)
    for size in (200, 2_000):
        folder = tmp_path / str(size)
        feed = folder / "incident_feed.parquet"
        stored = map(incident, range(size))
        revised = (message(n, n, 0) for n in range(9, size))
        write_rows(folder / "incidents_2010s.parquet", "incidents_2010s", stored)
        write_rows(folder / "incidents_2020s.parquet", "incidents_2020s", [])
        write_rows(feed / "first.parquet", "incident_feed", revised)
        job(spark, str(folder), str(folder / "kept"))

        opened[size] = 0
        old_and_new = [
            message(9, 9, 0),
            *(message(size + n, n, 1) for n in (3, 120, size + 5)),
        ]
        if job.__name__.startswith("stream"):
            write_rows(feed / "second.parquet", "incident_feed", old_and_new)
            job(spark, str(folder), str(folder / "kept"))
        else:
            delivery = write_tables(folder / "second", incident_feed=old_and_new)
            job(spark, str(folder), str(folder / "kept"), delivery)
    assert 0 < opened[2_000] == opened[200] <= 4


def test_a_hundred_commits_leave_few_folders_and_need_no_listing(
    spark, tmp_path, monkeypatch
):
    for number in range(100):
        log = CommitLog(spark, str(tmp_path))
        Path(log.new_path(f"parts/{number}")).mkdir(parents=True)
        log.commit({"number": number}, ["parts/0", f"parts/{number}"])
        monkeypatch.setattr(filesystem, "names_in", None)
    recent = range(99 - GRACE_COMMITS, 100)
    assert names(tmp_path / "parts") == ["0", *map(str, recent)]
    assert names(tmp_path / "commits") == [*(f"{n:012}.json" for n in recent), "newest"]


@pytest.mark.parametrize("hint", ["", "0", "6", "99"])
def test_a_wrong_pointer_does_not_hide_the_newest_commit(spark, tmp_path, hint):
    for number in range(9):
        CommitLog(spark, str(tmp_path)).commit({"number": number}, [])
    filesystem.write_text(
        spark, str(tmp_path / "commits" / "newest"), hint, overwrite=True
    )
    assert CommitLog(spark, str(tmp_path)).content == {"number": 8}


def test_a_writer_that_has_missed_a_commit_clears_nothing(spark, tmp_path):
    outdated = CommitLog(spark, str(tmp_path))
    current = CommitLog(spark, str(tmp_path))
    current.commit({}, [])
    with pytest.raises(FileExistsError, match="newer commit"):
        outdated.clear([])


def test_what_another_run_made_is_listed_but_never_removed(
    spark, tmp_path, monkeypatch
):
    writer = Ledger(spark, str(tmp_path))
    writer.replace("ids", spark.range(1))
    writer.commit()
    (tmp_path / "ids" / "notes").mkdir()
    foreign = [*(tmp_path / "ids").iterdir(), tmp_path / "commits" / f"{0:012}.json"]
    simulate_new_run(monkeypatch)
    for _ in range(GRACE_COMMITS + 3):
        writer.replace("ids", spark.range(2, numPartitions=1))
        writer.commit()
    assert set(map(str, foreign)) <= set(writer.leftovers())
    assert len(names(tmp_path / "ids")) == 2 + GRACE_COMMITS + 1
    assert writer.read("ids").count() == 2


class TestCompaction:
    @pytest.mark.parametrize("tables", ["small_city", "awkward_city", "empty_city"])
    def test_parts_hold_every_message_in_few_files(
        self, spark, request, tables, tmp_path
    ):
        folder = request.getfixturevalue(tables)
        parts = landing.landed_feed_compaction(
            spark, folder, str(tmp_path), file_bytes=9_000
        )
        assert_matches_sql(
            parts.drop("data_files", "stored_bytes"), MONTHLY_PARTS, folder
        )
        assert all(
            0 < p.data_files <= 1 + p.stored_bytes / 9_000 for p in parts.collect()
        )
        landed = LandedFeed(spark, str(tmp_path / "landed_feed"))
        assert_matches_sql(landed.read(), LANDED_MESSAGES, folder)
        assert landed.leftovers() == []

    def test_repeats_change_nothing_and_quiet_months_stay(self, spark, tmp_path):
        landed = LandedFeed(spark, str(tmp_path))
        landed.land(make_daily_messages(spark, [0, 1, 40]))
        landed.compact()
        july, august = names(tmp_path / "months")
        landed.land(make_daily_messages(spark, [1, 40, 41]))
        landed.compact()
        landed.compact()
        assert [name == july for name in names(tmp_path / "months")] == [True, False]
        assert august not in names(tmp_path / "months")
        figures = landed.monthly_figures().select(
            "received_month", "deliveries", "messages"
        )
        assert_rows_equal(figures, [(date(2025, 7, 1), 2, 2), (date(2025, 8, 1), 2, 2)])

    def test_a_stop_at_any_point_loses_and_doubles_nothing(
        self, spark, tmp_path, monkeypatch
    ):
        def resumed():
            landed = LandedFeed(spark, str(tmp_path))
            assert_rows_equal(landed.read().select("message_id"), [(0,), (1,), (2,)])
            return landed

        def discard_one(*arguments):
            discard(*arguments)
            raise InterruptedError("stopped for the test")

        discard = filesystem.discard
        LandedFeed(spark, str(tmp_path)).land(make_daily_messages(spark, range(3)))
        for when in ("before", "after"):
            with stopped(monkeypatch, when):
                resumed().compact()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "discard", discard_one)
            resumed().compact()
        resumed().compact()
        assert (names(tmp_path / "messages"), len(names(tmp_path / "months"))) == (
            [],
            1,
        )
        resumed()

    @pytest.mark.parametrize("when", ["before", "after"])
    def test_a_writer_carries_on_after_a_failed_landing(
        self, spark, tmp_path, monkeypatch, when
    ):
        landed = LandedFeed(spark, str(tmp_path))
        with stopped(monkeypatch, when):
            landed.land(make_daily_messages(spark, range(3)))
        landed.compact()
        landed.land(make_daily_messages(spark, range(3)))
        assert landed.read().count() == 3

    def test_a_part_that_lacks_a_message_replaces_nothing(
        self, spark, tmp_path, monkeypatch
    ):
        landed = LandedFeed(spark, str(tmp_path))
        frame = type(spark.range(0))
        landed.land(make_daily_messages(spark, range(3)))
        monkeypatch.setattr(
            frame, "sortWithinPartitions", lambda rows, _: rows.limit(2)
        )
        with pytest.raises(OSError, match="does not hold"):
            landed.compact()
        assert LandedFeed(spark, str(tmp_path)).read().count() == 3

    def test_an_earlier_runs_deliveries_stop_counting_but_stay(
        self, spark, tmp_path, monkeypatch
    ):
        landed = LandedFeed(spark, str(tmp_path))
        landed.land(make_daily_messages(spark, range(3)))
        simulate_new_run(monkeypatch)
        landed.compact()
        assert landed.read().count() == 3
        assert sum("/messages/" in path for path in landed.leftovers()) == 3

    def test_a_stream_compacts_as_it_goes(self, spark, tmp_path):
        for day in range(5):
            path = tmp_path / "incident_feed.parquet" / f"{day}.parquet"
            write_rows(path, "incident_feed", [message(day, 1, 24 * day)])
        folder = str(tmp_path)
        pace = Pace(bytes_per_batch=1)
        landed = landing.stream_incident_landing(
            spark, folder, folder, pace, compact_at=2
        )
        assert landed.count() == 5
        for kind in ("messages", "months"):
            assert len(names(tmp_path / "landed_feed" / kind)) == 1
