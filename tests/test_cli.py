"""CLI tests using synthetic feed data."""

import time
from pathlib import Path

import pytest

from feedlake import Archive, EventLog
from feedlake.cli import main
from tests.building import (
    HEARTBEAT,
    MIDNIGHT,
    make_event_json,
    make_dataframe,
    logged,
    utc_datetime,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_stream_logs_events_and_exits_nonzero_when_feed_stalls(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/0.txt").write_text(f"{HEARTBEAT}\n{make_event_json(amount=5)}")
    source_args = ["--source", "text", "--option", f"path={tmp_path}/feed"]
    assert (
        main(
            [
                "stream",
                *source_args,
                "--interval",
                "1",
                "--bad-limit",
                "1",
                f"{tmp_path}/log",
            ]
        )
        == 1
    )
    assert_same_rows(EventLog(spark, tmp_path / "log").read().select("amount"), [(5,)])


def test_replay_batches_captured_messages_at_given_interval(spark, tmp_path):
    run = {
        "log_source": "a",
        "started_at": utc_datetime(MIDNIGHT),
        "ended_at": utc_datetime(MIDNIGHT + 50),
    }
    message = {
        "log_source": "a",
        "received_at": utc_datetime(MIDNIGHT + 45),
        "value": make_event_json(),
    }
    write_tables(tmp_path, feed_messages=[message], logger_runs=[run])
    paths = (
        f"{tmp_path}/{name}"
        for name in ("feed_messages.parquet", "logger_runs.parquet")
    )
    assert main(["replay", "--interval", "20", *paths, f"{tmp_path}/log"]) == 0
    assert_same_rows(
        EventLog(spark, tmp_path / "log").read().select("log_batch_id"), [(3,)]
    )


def test_archive_lifecycle(spark, tmp_path):
    def read_archived_amounts():
        return Archive(spark, archive_path).read().select("amount")

    def log_event(logged_at, batch_id, timestamp, amount):
        row = logged("a", logged_at, batch_id, timestamp=timestamp, amount=amount)
        EventLog(spark, log_path).add_batches(make_dataframe(spark, "event_log", [row]))

    log_path = f"{tmp_path}/log"
    archive_path = f"{tmp_path}/archive"
    today = int(time.time()) // 86400 * 86400
    for days_ago in (2, 1, 0):
        log_event(
            today - days_ago * 86400, 3 - days_ago, today - days_ago * 86400, days_ago
        )

    assert main(["compact", log_path, archive_path]) == 0
    assert_same_rows(read_archived_amounts(), [(1,)])
    date_args = [
        f"--date={utc_datetime(start).date()}" for start in (today - 86400, today)
    ]
    assert main(["compact", *date_args, log_path, archive_path]) == 1
    assert main(["backfill", log_path, archive_path]) == 0
    assert_same_rows(read_archived_amounts(), [(1,), (1,), (2,)])

    log_event(today, 4, today - 2 * 86400, 7)
    assert (
        main(["repair", date_args[1], archive_path])
        == main(["upsert-late", date_args[1], log_path, archive_path])
        == 0
    )
    assert_same_rows(read_archived_amounts(), [(1,), (1,), (2,)])
    assert main(["repair", date_args[0], archive_path]) == 0
    assert_same_rows(read_archived_amounts(), [(1,), (2,)])
    assert (
        main(["repair", archive_path])
        == main(["upsert-late", log_path, archive_path])
        == 0
    )
    assert_same_rows(read_archived_amounts(), [(1,), (2,), (7,)])
    assert main(["consolidate", log_path, f"{tmp_path}/hourly"]) == 0
    assert EventLog(spark, tmp_path / "hourly").read().count() == 4


@pytest.mark.parametrize(
    ("options", "amounts"), [([], [0]), (["--unfinished-day"], [0, 30])]
)
def test_follow_compacts_avro_log(spark, tmp_path, options, amounts):
    timestamps = {hour: MIDNIGHT + 3600 * hour for hour in (0, 30)}
    rows = [
        logged("a", ts, hour, timestamp=ts, amount=hour)
        for hour, ts in timestamps.items()
    ]
    log_path, archive_path, state_path = (
        f"{tmp_path}/{name}" for name in ("log", "archive", "state")
    )
    EventLog(spark, log_path).add_batches(make_dataframe(spark, "event_log", rows))
    assert main(["follow", *options, log_path, archive_path, state_path]) == 0
    assert_same_rows(Archive(spark, archive_path).read().select("amount"), zip(amounts))


def test_query_writes_or_prints_results(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["query", awkward_dir, "weapon_stats", "--output", f"{tmp_path}/out"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9
    assert main(["query", awkward_dir, "weapon_stats"]) == 0
    assert "headshot_rate" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert "weapon_stats\n    Every weapon's kills" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["compact", "--date", "2024-02-30", "log"],
        ["compact", "--grace-hours", "-1", "log"],
        ["stream", "--source", "text", "--interval", "0"],
        ["stream", "--source", "text", "--option", "path"],
        ["query", "tables", "no_such_query", "--output"],
    ],
)
def test_rejects_invalid_arguments_before_writing_output(tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, f"{tmp_path}/out"])
    assert not Path(tmp_path, "out").exists()
