from datetime import date
from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake import Archive, EventLog
from feedlake.jobs.compaction import (
    backfill,
    compact,
    compact_requests,
    build_archive_rows,
    parse_days,
)
from feedlake.plans.inputs import open_event_log
from feedlake.schema import LOG_PARTITIONS
from feedlake.sources.event_log import FILE_FORMATS
from tests.building import (
    DAY,
    MIDNIGHT,
    make_archive_row,
    data_files,
    day,
    make_dataframe,
    logged,
    utc_datetime,
)
from tests.comparing import assert_same_rows, final_plan
from tests.crashing import InjectedCrash, crash_at_rename

DAY_END = MIDNIGHT + 86400


def make_event_log(spark, location, rows) -> EventLog:
    log = EventLog(spark, location)
    log.add_batches(make_dataframe(spark, "event_log", rows))
    return log


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Build a log with two complete days and a partial third. `amount` identifies each event."""
    first = {"timestamp": MIDNIGHT, "world_id": 1, "amount": 1}
    last = {"timestamp": DAY_END - 1, "world_id": None, "amount": 2}
    rows = [
        *[logged("a", MIDNIGHT, 1, **first), logged("a", MIDNIGHT + 7200, 2, **first)],
        logged("b", MIDNIGHT, 1, **first),
        *[
            logged("a", DAY_END + 3599, 3, **last),
            logged("a", DAY_END + 3600, 4, **last),
        ],
        logged(
            "slow-clock", MIDNIGHT - 2 * 86400, timestamp=MIDNIGHT, world_id=1, amount=3
        ),
        logged("a", DAY_END, 3, timestamp=DAY_END, world_id=10, amount=4),
        logged(
            "a", DAY_END + 86400, 5, timestamp=DAY_END + 86400, world_id=1, amount=5
        ),
        logged("a", MIDNIGHT, 1),
    ]
    return make_event_log(spark, tmp_path_factory.mktemp("log"), rows)


DAY_ROWS = [(1, 1, 2, DAY), (None, 2, 1, DAY)]
NEXT_DAY_ROWS = [(10, 4, 1, day(1))]


def read_stored_rows(archive):
    return archive.read().select("world_id", "amount", "_repeated", "date")


def test_compaction_counts_repeats_and_drops_duplicates_and_late_rows(
    spark, log, folder
):
    archive = Archive(spark, folder)
    assert compact(log, archive, [DAY, DAY]).compacted == [DAY]
    assert_same_rows(read_stored_rows(archive), DAY_ROWS)


def test_compaction_defaults_to_day_before_latest_log_date(spark, log, folder):
    assert compact(log, Archive(spark, folder)).compacted == [day(1)]


def test_longer_grace_period_includes_late_rows(spark, log, folder):
    archive = Archive(spark, folder)
    compact(log, archive, [DAY], grace_hours=2)
    assert_same_rows(read_stored_rows(archive), [(1, 1, 2, DAY), (None, 2, 2, DAY)])


@pytest.mark.parametrize(
    ("grace_hours", "ready"), [(0, True), (2, True), (3, False), (25, True)]
)
def test_refuses_day_until_last_grace_hour_is_logged(log, folder, grace_hours, ready):
    result = compact(log, Archive(folder.spark, folder), [DAY], grace_hours=grace_hours)
    assert (result.compacted, result.refused) == (([DAY], []) if ready else ([], [DAY]))


def test_refuses_days_missing_log_data_or_grace_hour(spark, log, folder, caplog):
    archive = Archive(spark, folder)
    result = compact(log, archive, [day(-1), day(1), day(2), date.max])
    assert result.refused == [day(-1), day(2), date.max]
    assert f"refusing {day(2)}" in caplog.text
    assert_same_rows(read_stored_rows(archive), NEXT_DAY_ROWS)


def test_prunes_partitions_to_day_and_grace_hour(log):
    hours = {
        "/".join(path.split("/")[-5:-3]) for path in log.events_of([DAY]).inputFiles()
    }
    assert hours == {
        f"log_date={DAY}/log_hour=00",
        f"log_date={DAY}/log_hour=02",
        f"log_date={day(1)}/log_hour=00",
    }


def test_compacts_batches_written_directly_by_spark(spark, folder):
    event = logged("a", MIDNIGHT, timestamp=MIDNIGHT, world_id=1, amount=1)
    batches = {(DAY, "00", 1): [], (DAY, "09", 2): [event], (day(1), "00", 3): [event]}
    for (log_date, hour, batch_id), rows in batches.items():
        path = f"{folder}/log/log_date={log_date}/log_hour={hour}/log_source=a/log_batch_id={batch_id}"
        make_dataframe(spark, "event_log", rows).drop(*LOG_PARTITIONS).write.save(
            path, FILE_FORMATS["avro"]
        )
    archive = Archive(spark, folder / "archive")
    compact(EventLog(spark, folder / "log"), archive)
    assert_same_rows(read_stored_rows(archive), [(1, 1, 2, DAY)])


def test_unpartitioned_log_export_compacts_to_same_rows(spark, log, folder):
    log.read().repartition(2).write.parquet(f"{folder}/export")
    export = EventLog(spark, folder / "export")
    assert export.finished_days() == log.finished_days()
    assert_same_rows(build_archive_rows(export, [DAY]), build_archive_rows(log, [DAY]))


def test_append_preserves_existing_files(spark, log, folder):
    archive = Archive(spark, folder)
    compact(log, archive, [DAY])
    files_before = data_files(folder)
    compact(log, archive, [DAY])
    assert files_before.items() < data_files(folder).items()
    assert_same_rows(read_stored_rows(archive), DAY_ROWS * 2)


def test_replace_overwrites_day_in_all_worlds_and_backs_up_old_files(
    spark, log, folder
):
    archive = Archive(spark, folder)
    old_rows = [
        make_archive_row(MIDNIGHT, world_id=world, amount=9) for world in (1, 40)
    ]
    archive.append(
        make_dataframe(
            spark,
            "event_archive",
            [*old_rows, make_archive_row(DAY_END, world_id=40, amount=9)],
        )
    )
    other_day_files = {
        name: mtime
        for name, mtime in data_files(folder).items()
        if str(DAY) not in name
    }
    compact(log, archive, [DAY], replace=True)
    assert len(list(Path(folder.path).glob("_rewrites/*/old/*/*/part-*"))) == 2
    compact(log, archive, [DAY], replace=True)
    assert_same_rows(read_stored_rows(archive), [*DAY_ROWS, (40, 9, 1, day(1))])
    assert other_day_files.items() < data_files(folder).items()


def test_files_are_gzipped_and_range_sorted_by_character(spark, sample_dir, folder):
    compact(open_event_log(spark, sample_dir), Archive(spark, folder))
    for partition_dir in Path(folder.path).glob("world_id=*/date=*"):
        sort_keys = []
        for path in sorted(partition_dir.glob("part-*")):
            file = pq.ParquetFile(path)
            assert file.metadata.row_group(0).column(0).compression == "GZIP"
            for row in file.read(["character_id", "timestamp"]).to_pylist():
                sort_keys.append((row["character_id"] is not None, *row.values()))
        assert all(previous <= current for previous, current in pairwise(sort_keys))
    assert len(data_files(folder)) > len(Archive(spark, folder).folders_of([DAY]))


def test_compaction_plan_has_one_scan_with_pushdown_and_two_shuffles(spark, sample_dir):
    plan = final_plan(build_archive_rows(open_event_log(spark, sample_dir), [DAY]))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull" in plan and "partial_count" in plan


def test_backfill_recovers_from_crash_at_any_rename(spark, log, folder):
    for n_renames in count():
        archive = Archive(spark, folder / str(n_renames))
        try:
            with crash_at_rename(n_renames):
                backfill(log, archive, days_per_step=1)
            break
        except InjectedCrash:
            backfill(log, archive)
            assert_same_rows(read_stored_rows(archive), DAY_ROWS + NEXT_DAY_ROWS)
    assert n_renames > 5
    files_before = data_files(archive.root)
    assert backfill(log, archive).compacted == []
    assert data_files(archive.root) == files_before


def test_invalid_request_is_reported_without_blocking_others(spark, log, folder):
    dates_by_request = {
        1: None,
        2: [str(day(1)), "2024-02-30"],
        3: [str(DAY), str(day(9))],
    }
    requests = [
        {
            "request_id": request_id,
            "requested_at": utc_datetime(DAY_END),
            "dates": dates,
        }
        for request_id, dates in dates_by_request.items()
    ]
    archive = Archive(spark, folder)
    result = compact_requests(
        log, archive, make_dataframe(spark, "compaction_requests", requests)
    )
    assert (result.compacted, result.refused, list(result.rejected)) == (
        [DAY],
        [day(9)],
        [2],
    )
    assert_same_rows(read_stored_rows(archive), DAY_ROWS * 2)


@pytest.mark.parametrize(
    "texts",
    [
        ["2024-3-8"],
        ["2024-03-08 "],
        ["20240308"],
        ["2023-02-29"],
        [None],
        ["2024-03-08"] * 1001,
    ],
)
def test_parse_days_rejects_invalid_input(texts):
    with pytest.raises(ValueError):
        parse_days(texts, DAY)


def test_parse_days_deduplicates_and_defaults_to_yesterday():
    assert parse_days(["2024-02-29"] * 1000, DAY) == {date(2024, 2, 29)}
    assert parse_days([], DAY) == parse_days(None, DAY) == {day(-1)}
