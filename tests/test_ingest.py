"""Tests for streaming ingestion and replay, using synthetic feeds."""

import logging
import random
import uuid
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlake import EventLog
from feedlake.plans.ingest import STREAM_BATCH_HEALTH_SQL, STREAM_INGEST_SQL
from feedlake.plans.inputs import read_runs
from feedlake.schema import MESSAGE_SCHEMA
from feedlake.sources import tables
from feedlake.sources.tables import read_written, stream_files, table_path
from feedlake.streaming.ingest import ingest_stream
from feedlake.streaming.progress import ProgressStore
from feedlake.streaming.recorder import HEALTH_SCHEMA, DeadFeedPolicy, Recorder
from feedlake.streaming.replay import END_OF_TIME, Replay, replay
from tests.building import (
    DAY,
    HEARTBEAT,
    MIDNIGHT,
    data_files,
    day,
    write_stream_file,
    make_event_json,
    make_dataframe,
    utc_datetime,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.crashing import InjectedCrash, crash_at_call, losing_executors

START = MIDNIGHT - 120

# One minute of messages: healthy (+), missing heartbeat (h), missing worlds (w) or empty (_).
MINUTE_MESSAGES = {
    "+": [HEARTBEAT, *(make_event_json(world_id=world) for world in (1, 10, 13))],
    "h": [make_event_json(world_id=world) for world in (1, 10, 13)],
    "w": [HEARTBEAT, *(make_event_json(world_id=world) for world in (1, 10, 40))],
    "_": [],
}


class ReplayJob:
    """Test harness that replays one logger run, given one `MINUTE_MESSAGES` key per minute."""

    def __init__(self, folder, minute_codes, on_dead_feed=DeadFeedPolicy.STOP):
        self.folder = folder
        self.on_dead_feed = on_dead_feed
        self.log = EventLog(folder.spark, folder / "log")
        self.messages = [
            {
                "log_source": "run",
                "received_at": utc_datetime(START + 60 * minute + 15 * n),
                "value": text,
            }
            for minute, code in enumerate(minute_codes)
            for n, text in enumerate(MINUTE_MESSAGES[code])
        ]
        ended_at = utc_datetime(START + 60 * len(minute_codes) - 1)
        run = {
            "log_source": "run",
            "started_at": utc_datetime(START + 5),
            "ended_at": ended_at,
        }
        self.runs = make_dataframe(folder.spark, "logger_runs", [run])

    def start(self, new_messages, complete_until=END_OF_TIME, **options):
        if new_messages:
            write_stream_file(self.folder / "inbox", "feed_messages", new_messages)
        state_dir = self.folder / "state"
        health_dir = self.folder / "health"
        recorder = Recorder(state_dir, self.log, health_dir, self.on_dead_feed)
        job = Replay(self.runs, recorder, **options)
        job.read(stream_files(self.folder / "inbox", MESSAGE_SCHEMA))
        job.close(complete_until)
        return job

    def batch_sizes(self):
        return dict(self.log.read().groupBy("log_batch_id").count().collect())

    def health(self, column):
        health_df = read_written(self.folder / "health", HEALTH_SCHEMA)
        return [row[column] for row in health_df.orderBy("log_batch_id").collect()]


def test_run_stops_after_five_consecutive_bad_batches(folder, caplog):
    job = ReplayJob(folder, "hw_h+hw_hw++")
    job.start(job.messages[::-1])
    assert job.batch_sizes() == dict.fromkeys([1, 2, 4, 5, 6, 7, 9, 10], 3)
    assert job.health("bad_streak") == [1, 2, 3, 4, 0, 1, 2, 3, 4, 5]
    assert (
        "bad batch 7 of run: streak 2, heartbeat present, worlds seen [1, 10, 40]"
        in caplog.text
    )
    levels = [
        record.levelno
        for record in caplog.records
        if record.name.startswith("feedlake")
    ]
    assert levels == [logging.WARNING] * 9 + [logging.ERROR]


def test_batches_are_written_as_avro_partitioned_by_end_time(folder):
    job = ReplayJob(folder, "++")
    job.start(job.messages)
    files = sorted(map(Path, data_files(job.log.root)))
    assert [(str(file.parent), file.suffix) for file in files] == [
        (f"log_date={day(-1)}/log_hour=23/log_source=run/log_batch_id=1", ".avro"),
        (f"log_date={DAY}/log_hour=00/log_source=run/log_batch_id=2", ".avro"),
    ]


def test_runs_without_batch_interval_use_configured_default(folder):
    job = ReplayJob(folder, "+++")
    job.start(job.messages, interval_seconds=120)
    assert job.batch_sizes() == {1: 6, 2: 3}


def test_restart_preserves_open_batches_streaks_and_stopped_state(folder):
    job = ReplayJob(folder, "+hhh_h++")
    for start, end, complete_minutes in ((0, 2, 0), (2, 9, 2), (9, 18, 6)):
        job.start(job.messages[start:end], complete_until=START + 60 * complete_minutes)
    job.start(job.messages[18:])
    assert job.batch_sizes() == dict.fromkeys([1, 2, 3, 4, 6], 3)
    assert job.health("bad_streak") == [0, 1, 2, 3, 4, 5]
    files_before = data_files(folder)
    job.start([])
    assert data_files(folder) == files_before


def test_crash_recovery_does_not_duplicate_or_rewrite_batches(folder):
    job = ReplayJob(folder, "+h++")
    with pytest.raises(InjectedCrash), crash_at_call(ProgressStore, "finish_step"):
        job.start(job.messages[:9], complete_until=START + 2 * 60)
    files_at_crash = data_files(job.log.root)
    assert len(files_at_crash) == 2
    job.start(job.messages[9:])
    assert files_at_crash.items() < data_files(job.log.root).items()
    assert job.batch_sizes() == dict.fromkeys([1, 2, 3, 4], 3)
    assert job.health("is_bad") == [False, True, False, False]


def test_commit_survives_executor_loss(spark, folder):
    job = ReplayJob(folder, "+h++")
    with losing_executors(spark):
        job.start(job.messages)
    assert job.batch_sizes() == dict.fromkeys([1, 2, 3, 4], 3)
    assert job.health("is_bad") == [False, True, False, False]


@pytest.mark.parametrize("split", ["by logger", "reversed", "shuffled"])
def test_replay_output_is_unaffected_by_file_order_and_restart(
    spark, sample_dir, folder, split
):
    feed = pq.read_table(table_path(sample_dir, "feed_messages"))
    orderings = {
        "by logger": pc.sort_indices(feed["log_source"]),
        "reversed": pc.sort_indices(feed, [("received_at", "descending")]),
        "shuffled": random.Random(1).sample(range(len(feed)), len(feed)),
    }
    for start in range(0, len(feed), chunk_size := len(feed) // 3 + 1):
        write_stream_file(
            folder / "inbox",
            "feed_messages",
            feed.take(orderings[split][start : start + chunk_size]),
        )
    stream_df = stream_files(folder / "inbox", MESSAGE_SCHEMA, max_bytes=1)
    log = EventLog(spark, folder / "log")
    runs_df = read_runs(spark, sample_dir)
    recorder_args = [
        (folder / "a", log),
        (folder / "b", None, folder / "health", DeadFeedPolicy.CONTINUE),
    ]
    for args in recorder_args:
        with pytest.raises(StreamingQueryException), crash_at_call(
            Replay, "_set_aside", 1
        ):
            replay(stream_df, runs_df, Recorder(*args))
        replay(stream_df, runs_df, Recorder(*args))
    assert_matches_sql(log.read(), STREAM_INGEST_SQL, sample_dir)
    health_df = read_written(folder / "health", HEALTH_SCHEMA).select(
        "log_source",
        "log_batch_id",
        "batch_end",
        "n_events",
        "is_bad",
        "bad_streak",
        "alert",
    )
    assert_matches_sql(health_df, STREAM_BATCH_HEALTH_SQL, sample_dir)


def test_out_of_order_message_is_assigned_to_correct_batch(folder):
    job = ReplayJob(folder, "+++")
    late_message = job.messages.pop(1)
    job.start(job.messages, complete_until=None)
    job.start([late_message])
    assert job.batch_sizes() == {1: 3, 2: 3, 3: 3}


def test_each_run_closes_batches_up_to_its_own_watermark(folder):
    job = ReplayJob(folder, "++")
    job.runs = job.runs.union(job.runs.withColumn("log_source", F.lit("slow")))
    job.start(job.messages, F.when(F.col("log_source") == "run", END_OF_TIME))
    assert job.batch_sizes() == {1: 3, 2: 3}
    job.start([message | {"log_source": "slow"} for message in job.messages])
    assert job.batch_sizes() == {1: 6, 2: 6}


def test_backlog_is_committed_incrementally_and_cleaned_up(folder, monkeypatch):
    monkeypatch.setattr(tables, "MICRO_BATCH_BYTES_PER_CORE", 1)
    job = ReplayJob(folder, "hh+h")
    job.start(job.messages)
    assert job.batch_sizes() == dict.fromkeys([1, 2, 3, 4], 3)
    assert job.health("bad_streak") == [1, 2, 0, 1]
    assert (folder / "health").glob("step=*") == ["step=1", "step=2"]
    assert not list(Path(folder.path, "state/waiting").rglob("part-*"))


def test_late_message_for_closed_batch_is_retained_and_reported(folder, caplog):
    job = ReplayJob(folder, "+")
    job.start(job.messages[:3])
    late_df = job.start(job.messages[3:]).stragglers()
    assert job.batch_sizes() == {1: 2}
    assert_same_rows(late_df.select("log_batch_id", "world_id"), [(1, 13)])
    assert "1 envelopes of closed batches are kept as stragglers" in caplog.text


def test_monitor_alerts_on_idle_feed_and_continues(folder):
    job = ReplayJob(folder, "+______+", DeadFeedPolicy.CONTINUE)
    job.start(job.messages[:4], complete_until=START + 4 * 60)
    job.start([], complete_until=START + 6 * 60 + 30)
    assert job.health("alert") == [False] * 5 + [True]
    job.start(job.messages[4:])
    assert job.health("bad_streak") == [0, 1, 2, 3, 4, 5, 6, 0]


def test_health_table_is_consistent_after_crash_closing_empty_batch(folder):
    job = ReplayJob(folder, "+__++", DeadFeedPolicy.CONTINUE)
    with pytest.raises(InjectedCrash), crash_at_call(ProgressStore, "finish_step"):
        job.start(job.messages[:4], complete_until=START + 2 * 60)
    job.start(job.messages[4:])
    assert job.health("bad_streak") == [0, 1, 2, 0, 0]


def test_relaunch_assigns_new_source_id_and_resets_counters(folder):
    job = ReplayJob(folder, "+hhhhh" "h___h" "h+", DeadFeedPolicy.RELAUNCH)
    job.start(job.messages[:23], complete_until=START + 9 * 60)
    job.start(job.messages[23:])
    assert job.health("life") == [1] * 6 + [2] * 5 + [3] * 2
    batch_ids_by_source = {}
    for source, batch_id in sorted(
        job.log.read().select("log_source", "log_batch_id").collect()
    ):
        batch_ids_by_source.setdefault(uuid.UUID(source), []).append(batch_id)
    expected = [[1, 2], [1, 2, 3, 4, 5, 6], [1, 5]]
    assert sorted(batch_ids_by_source.values()) == [
        sorted(batch_ids * 3) for batch_ids in expected
    ]


@pytest.mark.parametrize("crash_after", [0, 1, 2])
def test_live_logger_stops_on_idle_feed_and_stays_stopped(spark, folder, crash_after):
    input_dir = Path(folder.path, "inbox")
    input_dir.mkdir()
    (input_dir / "feed.txt").write_text("\n".join(MINUTE_MESSAGES["+"]))
    log = EventLog(spark, folder / "log", file_format="parquet")

    def run_ingest():
        recorder = Recorder(folder / "state", log, folder / "health", bad_limit=3)
        return ingest_stream(
            spark.readStream.text(str(input_dir)), recorder, interval_seconds=1
        )

    crash = crash_at_call(ProgressStore, "finish_step", crash_after)
    with pytest.raises(StreamingQueryException), crash:
        run_ingest()
    source = run_ingest()
    assert run_ingest() == source
    log_df = log.read().select("log_source", "log_batch_id", "world_id")
    assert_same_rows(log_df, [(source, 1, world) for world in (1, 10, 13)])
    health_df = read_written(folder / "health", HEALTH_SCHEMA)
    assert_same_rows(
        health_df.select("log_batch_id", "n_messages", "bad_streak"),
        [(1, 4, 0), (2, 0, 1), (3, 0, 2), (4, 0, 3)],
    )
