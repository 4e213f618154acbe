"""Tests for partial writes, schema evolution and retention, using synthetic rows and crashes."""

import shutil
from pathlib import Path

import pytest

from feedlake import Archive, EventLog
from feedlake.cli import main
from feedlake.jobs.compaction import compact
from feedlake.jobs.maintenance import repair_archive, upsert_late_events
from feedlake.jobs.retention import leftover_table, retire_log_hours
from feedlake.session import setting
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from tests.building import (
    DAY,
    MIDNIGHT,
    make_archive_row,
    data_files,
    day,
    make_dataframe,
    logged,
)
from tests.comparing import assert_same_rows
from tests.crashing import InjectedCrash, crash_at_call

DAY_END = MIDNIGHT + 86400


def test_partially_moved_batch_is_hidden_until_retry_completes_it(
    spark, folder, monkeypatch
):
    def copy_two_files_and_crash(source, target):
        for file in sorted(Path(source.path).rglob("part-*"))[:2]:
            target_file = Path(target.path, file.relative_to(source.path))
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target_file)
        raise InjectedCrash

    log = EventLog(spark, folder / "log")
    log.add_batches(
        make_dataframe(
            spark, "event_log", [logged("a", MIDNIGHT, 1, timestamp=MIDNIGHT)]
        )
    )
    batch_df = make_dataframe(
        spark,
        "event_log",
        [logged("a", DAY_END, 2, timestamp=DAY_END - 1, amount=7)] * 5,
    )
    with monkeypatch.context() as patch, setting(
        spark, "spark.sql.files.maxRecordsPerFile", "1"
    ):
        patch.setattr(Location, "move_to", copy_two_files_and_crash)
        with pytest.raises(InjectedCrash):
            log.add_batches(batch_df)
    files_at_crash = data_files(log.root)
    assert (len(files_at_crash), log.read().count(), log.events_of([DAY]).count()) == (
        3,
        1,
        1,
    )
    assert log.finished_days() == set()
    assert log.unfinished_hours() == {f"log_date={day(1)}/log_hour=00"}

    for _ in range(2):
        log.add_batches(batch_df)
        assert_same_rows(
            log.read().select("log_batch_id", "amount"), [(1, None)] + [(2, 7)] * 5
        )
    assert files_at_crash.items() < data_files(
        log.root
    ).items() and log.finished_days() == {DAY}


def test_retrying_batch_without_commit_marker_adds_no_duplicates(spark, folder):
    log = EventLog(spark, folder)
    batch_df = make_dataframe(spark, "event_log", [logged("a b", MIDNIGHT)] * 2)
    with pytest.raises(InjectedCrash), crash_at_call(Location, "touch"):
        log.add_batches(batch_df)
    assert log.read().isEmpty()
    log.add_batches(batch_df)
    assert log.read().count() == 2


def test_added_field_is_excluded_from_dedup_key_and_survives_maintenance(spark, folder):
    def make_batch(source, logged_at, shield=None, **event):
        df = make_dataframe(
            spark, "event_log", [logged(source, logged_at, timestamp=MIDNIGHT, **event)]
        )
        return df.selectExpr("*", f"int({shield or 'NULL'}) AS shield")

    added_fields = {"shield": "int"}
    log = EventLog(spark, folder / "log", added_fields=added_fields)
    archive = Archive(spark, folder / "archive", added_fields=added_fields)
    EventLog(spark, log.root).add_batches(make_batch("old", DAY_END))
    log.add_batches(
        make_batch("new", DAY_END, 1).union(make_batch("newer", DAY_END, 2))
    )
    compact(
        EventLog(spark, log.root),
        Archive(spark, archive.root),
        [DAY],
        allow_unfinished=True,
    )
    compact(log, archive, [DAY], allow_unfinished=True)
    repair_archive(archive)
    log.add_batches(make_batch("new", DAY_END + 7200, 3, amount=1))
    upsert_late_events(log, archive)
    stored_df = archive.read().select("amount", "_repeated", "shield")
    assert_same_rows(stored_df, [(None, 1, 2), (1, 1, 3)])


@pytest.mark.parametrize(
    "added", [{"amount": "int"}, {"no good": "int"}, {"shield": "date"}]
)
def test_rejects_invalid_added_fields(spark, folder, added):
    with pytest.raises(ValueError):
        EventLog(spark, folder, added_fields=added)


def test_retention_saves_unarchived_rows_once_and_deletes_nothing(
    spark, folder, capsys
):
    def append_to_log(*rows):
        log.add_batches(make_dataframe(spark, "event_log", list(rows)))

    log = EventLog(spark, folder / "log")
    archive = Archive(spark, folder / "archive")
    archive.append(
        make_dataframe(
            spark, "event_archive", [make_archive_row(MIDNIGHT - 2 * 86400, amount=2)]
        )
    )
    late = logged("a", MIDNIGHT + 3600, 2, timestamp=MIDNIGHT - 2 * 86400, amount=2)
    on_time = logged("a", MIDNIGHT + 3600, 2, timestamp=MIDNIGHT, amount=1)
    append_to_log(
        logged("a", MIDNIGHT, 1),
        on_time,
        late,
        late,
        logged("a", DAY_END, 3, timestamp=DAY_END),
    )
    with pytest.raises(InjectedCrash), crash_at_call(PartitionedTable, "_swap", 1):
        retire_log_hours(log, archive, folder / "leftovers")

    append_to_log(logged("b", MIDNIGHT + 3600, amount=3))
    files_before = data_files(log.root)
    for _ in range(2):
        assert (
            main(["retire", log.root.path, archive.root.path, f"{folder}/leftovers"])
            == 0
        )
        assert capsys.readouterr().out == f"{log.root}/log_date={DAY}/log_hour=01\n"
        leftover_df = leftover_table(log, folder / "leftovers").read()
        assert_same_rows(
            leftover_df.select("log_source", "amount"), [("a", 2), ("a", 2), ("b", 3)]
        )
    assert data_files(log.root) == files_before and archive.days() == {day(-2), DAY}
