from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake import Archive, EventLog
from feedlake.audits.archive_contents import audit_layout
from feedlake.jobs.compaction import build_archive_rows
from feedlake.jobs.maintenance import (
    consolidate_log,
    repair_archive,
    upsert_late_events,
)
from feedlake.plans.inputs import open_event_log
from tests.building import (
    DAY,
    MIDNIGHT,
    make_archive_row,
    arrow_table,
    data_files,
    make_dataframe,
    logged,
)
from tests.comparing import assert_same_rows
from tests.crashing import InjectedCrash, crash_at_rename

STORED_ROWS = [
    make_archive_row(MIDNIGHT, 2, world_id=None, amount=1, faction_nc=0.0),
    make_archive_row(MIDNIGHT, 3, world_id=None, amount=1, faction_nc=-0.0),
    make_archive_row(MIDNIGHT, 1, world_id=None, amount=2),
    make_archive_row(MIDNIGHT, 1, world_id=1, amount=3),
    make_archive_row(MIDNIGHT, 1, world_id=10, amount=4),
    make_archive_row(MIDNIGHT, 1, world_id=10, achievement_id=4),
]
REPAIRED_ROWS = [(1, 3), (2, 1), (3, 1), (4, 1), (None, 1)]


def make_populated_archive(spark, location) -> Archive:
    archive = Archive(spark, location)
    archive.append(make_dataframe(spark, "event_archive", STORED_ROWS))
    return archive


def counts(archive):
    return archive.read().select("amount", "_repeated")


def unchanged_worlds(files_before, location):
    return {
        name.split("/")[0]
        for name, _ in files_before.items() & data_files(location).items()
    }


def test_repair_rewrites_only_partitions_with_duplicates_and_is_idempotent(
    spark, folder
):
    archive = make_populated_archive(spark, folder)
    files_before = data_files(folder)
    assert_same_rows(repair_archive(archive).select("amount", "n_stored"), [(1, 2)])
    assert_same_rows(counts(archive), REPAIRED_ROWS)
    assert unchanged_worlds(files_before, folder) == {"world_id=1", "world_id=10"}
    repaired_files = data_files(folder)
    assert repair_archive(archive).isEmpty()
    assert data_files(folder) == repaired_files


def test_repair_recovers_from_crash_at_any_rename_without_data_loss(spark, folder):
    for n_renames in count():
        archive = make_populated_archive(spark, folder / str(n_renames))
        try:
            with crash_at_rename(n_renames):
                repair_archive(archive)
            break
        except InjectedCrash:
            repair_archive(archive)
            assert_same_rows(counts(archive), REPAIRED_ROWS)
    assert n_renames == 4


def test_late_event_upsert_is_idempotent_and_recovers_from_crash(spark, folder):
    def late_row(source, amount, timestamp=MIDNIGHT, world_id=1):
        event = {"timestamp": timestamp, "world_id": world_id, "amount": amount}
        return logged(source, MIDNIGHT + 5 * 86400, **event)

    log = EventLog(spark, folder / "log")
    rows = [
        late_row("a", 3),
        late_row("a", 3),
        late_row("b", 3),
        late_row("b", 5),
        late_row("a", 4, world_id=10),
    ]
    log.add_batches(
        make_dataframe(spark, "event_log", [*rows, late_row("a", 6, MIDNIGHT - 1)])
    )
    archive = make_populated_archive(spark, folder / "archive")
    files_before = data_files(archive.root)

    with pytest.raises(InjectedCrash), crash_at_rename(2):
        upsert_late_events(log, archive)
    upsert_late_events(log, archive)
    assert_same_rows(
        counts(archive), [(1, 3), (2, 1), (3, 2), (4, 1), (None, 1), (5, 1)]
    )
    assert unchanged_worlds(files_before, archive.root) == {"world_id=10"}
    updated_files = data_files(archive.root)
    assert upsert_late_events(log, archive).changes.isEmpty()
    assert data_files(archive.root) == updated_files


def test_consolidation_preserves_log_rows_and_compaction_output(
    spark, awkward_dir, folder
):
    log = open_event_log(spark, awkward_dir)
    consolidate_log(log, folder)
    consolidate_log(log, folder)
    hourly_log = EventLog(spark, folder)
    assert_same_rows(hourly_log.read(), log.read())
    assert all(name.count("/") == 2 for name in data_files(folder))
    days = log.finished_days()
    assert days and hourly_log.finished_days() == days
    assert_same_rows(
        build_archive_rows(hourly_log, days), build_archive_rows(log, days)
    )


def test_consolidation_rerun_rewrites_only_hours_with_new_rows(spark, folder):
    def append_and_consolidate(*rows):
        log.add_batches(make_dataframe(spark, "event_log", list(rows)))
        return consolidate_log(log, folder / "hourly").select("log_hour", "n_rows")

    log = EventLog(spark, folder / "log")
    append_and_consolidate(logged("a", MIDNIGHT, 1), logged("a", MIDNIGHT + 3600, 2))
    files_before = data_files(folder / "hourly")
    assert_same_rows(
        append_and_consolidate(logged("a", MIDNIGHT + 3660, 3)), [(0, 1), (1, 2)]
    )
    unchanged_files = files_before.keys() & data_files(folder / "hourly").keys()
    assert [name.split("/")[1] for name in unchanged_files] == ["log_hour=0"]


def test_layout_audit_detects_extra_files_and_unsorted_rows(spark, folder):
    assert audit_layout(Archive(spark, folder / "absent")).isEmpty()
    archive = make_populated_archive(spark, folder)
    rows = [
        make_archive_row(MIDNIGHT, world_id=1, character_id=id_)
        for id_ in (None, 2, 1, 3, None)
    ]
    unsorted_table = arrow_table("event_archive", rows).drop(["world_id", "date"])
    pq.write_table(
        unsorted_table, f"{folder}/world_id=1/date={DAY}/part-foreign.parquet"
    )

    def run_audit():
        return audit_layout(archive).select(
            "world_id", "n_files", "n_rows", "n_misplaced"
        )

    assert_same_rows(run_audit(), [(None, 1, 3, 0), (1, 2, 6, 2), (10, 1, 2, 0)])
    n_bytes = sum(Path(folder.path, name).stat().st_size for name in data_files(folder))
    assert sum(row.n_bytes for row in audit_layout(archive).collect()) == n_bytes
    archive.replace(archive.read([f"world_id=1/date={DAY}"]))
    assert_same_rows(run_audit().filter("world_id = 1").drop("n_files"), [(1, 6, 0)])


@pytest.mark.parametrize("target", ["log", "log/inside", "other/.."])
def test_consolidation_rejects_overlapping_source_and_target_paths(
    spark, folder, target
):
    with pytest.raises(ValueError, match="apart"):
        consolidate_log(EventLog(spark, folder / "log"), folder / target)
