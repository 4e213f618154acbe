"""Retention compares only events compaction may have missed, but saves all unarchived rows.

All events in these tests, including the edge cases, are synthetic.
"""

import pytest

from feedlake import Archive, EventLog
from feedlake.functions.epoch import DAY, HOUR
from feedlake.jobs import retention
from feedlake.jobs.compaction import backfill
from tests.building import MIDNIGHT, make_archive_row, make_dataframe, logged
from tests.comparing import assert_same_rows

N_PLAIN = 300


def make_event_copy(source, hour, amount, timestamp=MIDNIGHT, **event):
    return logged(
        source, MIDNIGHT + hour * HOUR, timestamp=timestamp, amount=amount, **event
    )


STORED_ROWS = [
    make_archive_row(MIDNIGHT - DAY, amount=7),
    make_archive_row(MIDNIGHT - DAY, amount=8),
]
LEFTOVER_ROWS = [
    make_event_copy("a", 1, 1, faction_nc=0.0, faction_tr=float("nan")),
    make_event_copy("b", 2, 1, faction_nc=-0.0, faction_tr=float("nan")),
    *[make_event_copy("a", 1, None, timestamp=None)] * 2,
    make_event_copy("a", 23, 3, timestamp=MIDNIGHT + DAY),
    make_event_copy("a", 1, 4) | {"log_hour": 24},
    make_event_copy("a", 1, 5, timestamp=-1),
    *[make_event_copy("a", 3, 7, timestamp=MIDNIGHT - DAY)] * 2,
]
UNSAVED_ROWS = [
    make_event_copy("a", 30, 1, faction_nc=-0.0, faction_tr=float("nan")),
    make_event_copy("a", 1, 2),
    make_event_copy("b", 30, 2),
    make_event_copy("a", 24, 6),
    make_event_copy("a", 3, 8, timestamp=MIDNIGHT - DAY),
    make_event_copy("a", 30, 9, timestamp=None),
    *(make_event_copy(source, 1, 100 + n) for source in "aab" for n in range(N_PLAIN)),
]


@pytest.fixture
def log(spark, folder):
    log = EventLog(spark, folder / "log")
    log.add_batches(make_dataframe(spark, "event_log", LEFTOVER_ROWS + UNSAVED_ROWS))
    return log


@pytest.fixture
def archive(spark, folder):
    archive = Archive(spark, folder / "archive")
    archive.append(make_dataframe(spark, "event_archive", STORED_ROWS))
    return archive


def read_leftover_rows(log, archive, folder):
    retention.retire_log_hours(log, archive, folder / "leftovers")
    return retention.leftover_table(log, folder / "leftovers").read()


def test_retention_skips_comparing_events_it_fully_compacted(
    log, archive, folder, monkeypatch
):
    row_counts = []
    original_needed_events = retention.needed_events

    def needed_events_spy(rows, stored, having):
        row_counts.append(rows.count() + stored.count())
        return original_needed_events(rows, stored, having)

    monkeypatch.setattr(retention, "needed_events", needed_events_spy)
    assert read_leftover_rows(log, archive, folder).count() == len(LEFTOVER_ROWS)
    assert 0 < sum(row_counts) < N_PLAIN / 10


@pytest.mark.parametrize("compacted_earlier", [False, True])
def test_retention_saves_same_rows_with_or_without_prior_compaction(
    spark, log, archive, folder, compacted_earlier
):
    if compacted_earlier:
        backfill(log, archive)
    saved_df = read_leftover_rows(log, archive, folder)
    assert_same_rows(saved_df, make_dataframe(spark, "event_log", LEFTOVER_ROWS))
    signed_zeros_df = saved_df.filter("amount = 1").selectExpr(
        "log_source", "string(faction_nc)"
    )
    assert_same_rows(signed_zeros_df, [("a", "0.0"), ("b", "-0.0")])


def test_retention_saves_batch_written_during_compaction(
    spark, log, archive, folder, monkeypatch
):
    batch = [make_event_copy("c", 5, 10)]

    def backfill_then_add_batch(log, archive):
        result = backfill(log, archive)
        log.add_batches(make_dataframe(spark, "event_log", batch))
        return result

    monkeypatch.setattr(retention, "backfill", backfill_then_add_batch)
    assert_same_rows(
        read_leftover_rows(log, archive, folder),
        make_dataframe(spark, "event_log", LEFTOVER_ROWS + batch),
    )
