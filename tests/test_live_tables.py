"""Live tables match their reference SQL regardless of input batching, ordering and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedlake import Archive
from feedlake.functions.epoch import DAY, HOUR
from feedlake.plans import live
from feedlake.schema import LOG_SCHEMA
from feedlake.sources.files import TempFolder
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.tables import TABLE_SCHEMAS, stream_files, table_path
from feedlake.streaming import live_table, merged, online_state, players, sealing
from tests.building import (
    MIDNIGHT,
    data_files,
    write_stream_file,
    make_event_json,
    logged,
    utc_datetime,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.crashing import InjectedCrash, crash_at_call, crash_at_rename

TABLES = {
    "archive": (merged.live_archive, "event_log", live.STREAM_COMPACTION_SQL),
    "rates": (merged.event_rates, "feed_messages", live.STREAM_EVENT_RATES_SQL),
    "feed": (merged.merged_feed, "feed_messages", live.STREAM_MERGED_FEED_SQL),
    "population": (
        players.world_population,
        "event_log",
        live.STREAM_WORLD_POPULATION_SQL,
    ),
    "sessions": (
        players.activity_sessions,
        "event_log",
        live.STREAM_ACTIVITY_SESSIONS_SQL,
    ),
    "assists": (players.kill_assists, "event_log", live.STREAM_KILL_ASSISTS_SQL),
}


def shuffled_thirds(data_dir, name):
    table = pq.read_table(table_path(data_dir, name))
    indices = random.Random(4).sample(range(len(table)), len(table))
    return [table.take(indices[offset::3]) for offset in range(3)]


@pytest.mark.parametrize(("define", "source", "sql"), TABLES.values(), ids=TABLES)
def test_live_table_handles_out_of_order_input_restarts_and_crashes(
    awkward_dir, folder, define, source, sql
):
    def catch_up(rows):
        write_stream_file(folder / "inbox", source, rows)
        stream = stream_files(folder / "inbox", TABLE_SCHEMAS[source])
        return define().catch_up(stream, folder / "table", folder / "state")

    first, second, third = shuffled_thirds(awkward_dir, source)
    catch_up(first)
    with pytest.raises(StreamingQueryException), crash_at_call(
        PartitionedTable, "_swap"
    ):
        catch_up(second)
    with pytest.raises(StreamingQueryException), crash_at_call(
        PartitionedTable, "_swap", 1
    ):
        catch_up(second[:0])
    assert_matches_sql(catch_up(third), sql, awkward_dir)


def test_online_state_handles_out_of_order_input_restarts_and_crashes(
    awkward_dir, folder
):
    def catch_up(rows):
        write_stream_file(folder / "inbox", "event_log", rows)
        stream = stream_files(folder / "inbox", LOG_SCHEMA)
        query = online_state.OnlineState(folder / "table").start(
            stream, folder / "state"
        )
        query.awaitTermination()

    first, second, third = shuffled_thirds(awkward_dir, "event_log")
    catch_up(first)
    with pytest.raises(StreamingQueryException), crash_at_rename(0):
        catch_up(second)
    catch_up(third)
    state = online_state.OnlineState(folder / "table")
    assert_matches_sql(state.read(), live.STREAM_ONLINE_STATE_SQL, awkward_dir)
    state.fold()
    assert_matches_sql(state.read(), live.STREAM_ONLINE_STATE_SQL, awkward_dir)


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of each table write. A trigger reads only the data it rewrites."""
    row_counts = []
    original_write = PartitionedTable._write

    def write_and_count(table, rows, target, clustered):
        original_write(table, rows, target, clustered)
        files = Path(target.path).rglob("part-*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))

    monkeypatch.setattr(PartitionedTable, "_write", write_and_count)
    return row_counts


def heard(source, at, **event):
    return {
        "log_source": source,
        "received_at": utc_datetime(at),
        "value": make_event_json(**event),
    }


def stream_by_minute(folder, n_minutes, source="event_log"):
    """Build a stream with one micro-batch per minute, each with deaths of ten new characters."""
    make_row = logged if source == "event_log" else heard
    for minute in range(n_minutes):
        ts = MIDNIGHT + 60 * minute + 30
        kill = {
            "event_name": "Death",
            "attacker_character_id": 1,
            "timestamp": ts,
            "world_id": 1,
        }
        events = [kill | {"character_id": ts + n} for n in range(10)]
        write_stream_file(
            folder / "inbox", source, [make_row("a", ts, **event) for event in events]
        )
    return stream_files(folder / "inbox", TABLE_SCHEMAS[source], max_bytes=1)


@pytest.mark.parametrize("name", TABLES)
def test_rows_written_per_trigger_do_not_grow_with_history(folder, rows_written, name):
    define, source, _ = TABLES[name]
    define().catch_up(
        stream_by_minute(folder, 20, source), folder / "table", folder / "state"
    )
    per_trigger = [sum(rows_written[i : i + 2]) for i in range(0, 40, 2)]
    assert len(rows_written) == 40 and per_trigger[-4:] == per_trigger[-9:-5]
    assert per_trigger[-5] < 2 * per_trigger[-1]


def test_late_rows_rewrite_a_backlog_only_once(folder, rows_written):
    def catch_up(*hours):
        rows = [
            logged("a", MIDNIGHT, timestamp=MIDNIGHT + HOUR * hour) for hour in hours
        ]
        write_stream_file(folder / "inbox", "event_log", rows)
        stream = stream_files(folder / "inbox", LOG_SCHEMA)
        return merged.live_archive().catch_up(
            stream, folder / "table", folder / "state"
        )

    catch_up(*range(24))
    catch_up(5)
    assert_same_rows(catch_up(5).select("_repeated"), [(1,)] * 23 + [(3,)])
    assert rows_written == [24, 24, 25, 24, 3, 1]


@pytest.mark.parametrize("name", ["archive", "feed"])
def test_trigger_reads_input_once_and_does_not_reread_its_output(
    folder, monkeypatch, name
):
    define, source, _ = TABLES[name]
    input_partitions = []
    original_write = PartitionedTable._write

    def record_inputs_and_write(table, rows, target, clustered):
        input_partitions.append({Path(file).parent.name for file in rows.inputFiles()})
        original_write(table, rows, target, clustered)

    monkeypatch.setattr(PartitionedTable, "_write", record_inputs_and_write)
    query = define().start(
        stream_by_minute(folder, 2, source), folder / "table", folder / "state"
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10]
    assert input_partitions == [set(), set(), {"micro_batch=0"}, {"micro_batch=0"}]


def test_new_table_skips_lookup_of_time_ranges_to_split(folder):
    with crash_at_call(live_table, "_periods_by_day"):
        stream = stream_by_minute(folder, 1)
        archive_df = merged.live_archive().catch_up(
            stream, folder / "table", folder / "state"
        )
    assert archive_df.count() == 10


def test_new_checkpoint_overwrites_time_ranges_of_initially_empty_table(folder):
    write_stream_file(folder / "inbox", "event_log", [logged("a", MIDNIGHT)])
    table = merged.live_archive()
    backlog = stream_files(folder / "inbox", LOG_SCHEMA)
    assert table.catch_up(backlog, folder / "table", folder / "state").isEmpty()
    table.catch_up(stream_by_minute(folder, 6), folder / "table", folder / "state")
    rebuilt_df = table.catch_up(backlog, folder / "table", folder / "other-state")
    assert_same_rows(rebuilt_df.select("_repeated"), [(1,)] * 60)


@pytest.mark.parametrize(
    "step",
    [
        (PartitionedTable, "_finish_rewrite"),
        (PartitionedTable, "_swap"),
        (TempFolder, "remove"),
    ],
    ids=["between_the_swaps", "in_the_last_swap", "after_both_swaps"],
)
def test_edge_case_rows_are_counted_exactly_once_after_crash_late_in_trigger(
    folder, step
):
    def catch_up():
        stream = stream_files(folder / "inbox", LOG_SCHEMA, max_bytes=1)
        return merged.live_archive().catch_up(
            stream, folder / "table", folder / "state"
        )

    def make_row(source, hour, share=None):
        return logged(
            source, MIDNIGHT, timestamp=MIDNIGHT + hour * HOUR, faction_nc=share
        )

    nan = float("nan")
    null_ts_row = logged("a", MIDNIGHT)
    first = [
        make_row("a", 1, 0.0),
        make_row("a", 2, nan),
        make_row("b", 3),
        make_row("b", 3),
        null_ts_row,
    ]
    second = [
        make_row("a", 1, -0.0),
        make_row("b", 2, nan),
        make_row("b", 3),
        make_row(None, 4),
        null_ts_row,
    ]
    write_stream_file(folder / "inbox", "event_log", first)
    write_stream_file(folder / "inbox", "event_log", second)
    with pytest.raises(StreamingQueryException), crash_at_call(*step, calls_before=3):
        catch_up()
    write_stream_file(folder / "inbox", "event_log", [])
    counts_df = catch_up().select("faction_nc", "_repeated")
    assert_same_rows(counts_df, [(0.0, 2), (nan, 1), (None, 3), (None, 1)])


def test_online_state_is_compacted_at_increasing_intervals(folder, rows_written):
    state = online_state.OnlineState(folder / "table")
    state.start(stream_by_minute(folder, 20), folder / "state").awaitTermination()
    assert [n_rows for n_rows in rows_written if n_rows > 10] == [30, 70, 150]
    assert state.read().count() == 200


def test_late_row_merges_two_sessions_and_rewrites_only_affected_days(folder):
    def catch_up(*offsets):
        rows = [
            logged("a", MIDNIGHT, character_id=7, timestamp=MIDNIGHT + s)
            for s in offsets
        ]
        write_stream_file(folder / "inbox", "event_log", rows)
        stream = stream_files(folder / "inbox", LOG_SCHEMA)
        sessions_df = players.activity_sessions().catch_up(
            stream, folder / "table", folder / "state"
        )
        return sessions_df.selectExpr("end_ts - start_ts", "n_active_seconds")

    assert_same_rows(catch_up(-900, 900, DAY), [(0, 1)] * 3)
    files_before = data_files(folder / "table")
    assert_same_rows(catch_up(0, 900), [(1800, 3), (0, 1)])
    changed_files = files_before.items() ^ data_files(folder / "table").items()
    assert {name.split("/")[0] for name, _ in changed_files} == {"date=2024-03-10"}


@pytest.mark.parametrize(
    "order", [("log_source", "ascending"), ("log_date", "descending")]
)
def test_finalized_days_do_not_depend_on_file_order(spark, sample_dir, folder, order):
    log = pq.read_table(table_path(sample_dir, "event_log"))
    log = log.sort_by([order])
    archive = Archive(spark, folder / "archive")
    for start in range(0, len(log), batch_size := len(log) // 3 + 1):
        write_stream_file(
            folder / "inbox", "event_log", log[start : start + batch_size]
        )
        stream = stream_files(folder / "inbox", LOG_SCHEMA)
        sealing.DayFinalizer(archive, folder / "state").catch_up(stream)
    assert_matches_sql(archive.read(), live.STREAM_SEALED_DAYS_SQL, sample_dir)


def test_day_is_finalized_by_log_time_and_late_files_are_merged(spark, folder, caplog):
    def catch_up(*rows):
        write_stream_file(folder / "inbox", "event_log", list(rows))
        stream = stream_files(folder / "inbox", LOG_SCHEMA)
        sealing.DayFinalizer(archive, folder / "state").catch_up(stream)
        return archive.read().select("amount", "_repeated")

    def make_row(source, hour, share=0.0, timestamp=MIDNIGHT):
        logged_at = MIDNIGHT + hour * HOUR
        return logged(
            source, logged_at, timestamp=timestamp, amount=1, faction_nc=share
        )

    archive = Archive(spark, folder / "archive")
    far_future = MIDNIGHT + 900 * DAY
    next_day = MIDNIGHT + DAY
    assert catch_up(
        make_row("a", 0), make_row("b", 0), make_row("a", 1, timestamp=far_future)
    ).isEmpty()
    assert catch_up(
        make_row("a", 24, -0.0),
        make_row("a", 25),
        make_row("a", 25, timestamp=next_day),
    ).isEmpty()
    with pytest.raises(InjectedCrash), crash_at_call(PartitionedTable, "_swap"):
        catch_up(make_row("a", 26, timestamp=next_day))
    assert_same_rows(catch_up(), [(1, 2)])
    assert_same_rows(catch_up(*[make_row("b", 23)] * 5), [(1, 6)])
    assert "5 rows of 2024-03-10 came after its seal" in caplog.text
