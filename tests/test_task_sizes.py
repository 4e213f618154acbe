"""Tests that task count scales with input size while task size stays bounded.

All events and messages are synthetic test data, and the size limits are scaled to match.
"""

from random import Random
from uuid import uuid4

import pytest

from feedlake import Archive, EventLog, session
from feedlake.audits.archive_contents import audit_layout
from feedlake.jobs.compaction import compact_requests
from feedlake.plans.catalog import named_queries, get_reference_sql
from feedlake.plans.inputs import (
    read_log,
    read_messages,
    read_runs,
    open_event_log,
    stream_table,
)
from feedlake.session import setting
from feedlake.streaming.drills import stream_in_micro_batches
from feedlake.streaming.recorder import Recorder
from feedlake.streaming.replay import Replay
from tests import building
from tests.building import MIDNIGHT
from tests.comparing import assert_matches_sql

N_FILES, ROWS_PER_FILE, LIMIT = 12, 40, 2**16
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
AQE_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(autouse=True)
def sized_by_bytes_alone(spark, monkeypatch):
    """Size partitions by bytes only, as for a large table, with no extra tasks for idle cores."""
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", LIMIT)
    monkeypatch.setattr(session, "MAX_SHUFFLE_BYTES", LIMIT)
    with (
        setting(spark, "spark.sql.files.minPartitionNum", "1"),
        setting(
            spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"),
    ):
        yield


def make_file_events(seed):
    """Generate events for one file, totaling slightly more than `LIMIT` bytes."""
    rng = Random(seed)
    common_fields = {"timestamp": MIDNIGHT, "world_id": 1, "event_name": "ItemGrant"}
    return [
        {
            **common_fields,
            "character_id": rng.getrandbits(60),
            "context": rng.randbytes(1000).hex(),
        }
        for _ in range(ROWS_PER_FILE)
    ]


def write_input_files(folder, table, to_row):
    for file_index in range(N_FILES):
        building.write_stream_file(
            folder, table, list(map(to_row, make_file_events(file_index)))
        )


@pytest.fixture
def log_dir(tmp_path):
    table_path = tmp_path / "event_log.parquet"
    write_input_files(
        table_path, "event_log", lambda event: building.logged("a", MIDNIGHT, **event)
    )
    building.write_stream_file(
        table_path, "event_log", [building.logged("b", MIDNIGHT + 86400)]
    )
    return str(tmp_path)


def count_tasks_per_stage(spark, action):
    """Run an action and return the task count of each job's final stage."""
    context = spark.sparkContext
    job_group = str(uuid4())
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(job_group)))
    stages = (tracker.getStageInfo(max(job.stageIds)) for job in jobs if job.stageIds)
    return [stage.numTasks for stage in stages if stage]


@pytest.mark.parametrize(
    "name",
    [
        "per_source_counts",
        "merge_repeated",
        "source_completeness",
        "source_sole_contribution",
        "source_overlap",
        "missed_events_estimate",
        "logger_cover_order",
    ],
)
def test_duplicate_counting_uses_small_input_splits(spark, log_dir, name):
    query = named_queries()[name]
    assert (
        max(count_tasks_per_stage(spark, lambda: query(spark, log_dir).collect()))
        >= N_FILES
    )


def session_with_partitions(spark, key, n_partitions):
    """Create a session with `n_partitions` shuffle partitions, tuned to avoid AQE coalescing."""
    new_session = spark.newSession()
    new_session.conf.set(key, n_partitions)
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return new_session


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a completed day's log as one small file whose shuffle size is five times `LIMIT`."""
    event = {"timestamp": MIDNIGHT, "world_id": 1}
    log = [
        building.logged(source, MIDNIGHT, amount=n % 60, zone_id=n // 60, **event)
        for source, event_indices in {"a": range(3000), "b": range(1000, 4000)}.items()
        for n in event_indices
    ]
    log += [building.logged("b", MIDNIGHT + 86400 + hour * 3600) for hour in (0, 1)]
    return building.write_tables(tmp_path_factory.mktemp("busy"), event_log=log)


@pytest.mark.parametrize(
    "name",
    [
        "source_sole_contribution",
        "source_completeness",
        "per_source_counts",
        "merge_repeated",
        "compaction_reconciliation",
        "lost_late_events",
        "grace_hours_sweep",
        "log_archive_diff",
        "expendable_log_hours",
        "compact_day",
        "compact_backfill",
    ],
)
def test_shuffle_partitions_increase_for_large_log(spark, busy_dir, name):
    query = named_queries()[name]
    new_session = session_with_partitions(spark, SHUFFLE_PARTITIONS_KEY, 1)

    def run_and_check_query():
        assert_matches_sql(
            query(new_session, busy_dir), get_reference_sql(query), busy_dir
        )

    original_conf = new_session.conf.getAll
    assert max(count_tasks_per_stage(new_session, run_and_check_query)) >= 4
    assert new_session.conf.getAll == original_conf


@pytest.mark.parametrize("key", [SHUFFLE_PARTITIONS_KEY, AQE_INITIAL_PARTITIONS_KEY])
def test_result_is_materialized_only_if_session_has_too_few_partitions(
    spark, busy_dir, key
):
    def reads_log_directly(n_partitions):
        new_session = session_with_partitions(spark, key, n_partitions)
        result = named_queries()["source_sole_contribution"](new_session, busy_dir)
        return result.inputFiles() == read_log(new_session, busy_dir).inputFiles()

    assert reads_log_directly(5) and not reads_log_directly(4)


def test_nested_context_neither_lowers_nor_relies_on_outer_partition_count(spark):
    with session.small_tasks_for(spark.range(LIMIT)):
        outer_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        with session.small_tasks_for(spark.range(LIMIT // 2)) as needs_more_partitions:
            assert (
                needs_more_partitions
                and spark.conf.get(SHUFFLE_PARTITIONS_KEY) == outer_partitions
            )


def test_read_preserves_caller_session_and_respects_smaller_split_size(spark, log_dir):
    original_conf = spark.conf.getAll
    log_df = read_log(spark, log_dir)
    assert log_df.sparkSession is spark and spark.conf.getAll == original_conf
    with setting(spark, MAX_PARTITION_BYTES_KEY, "1GB"):
        assert (
            read_log(spark, log_dir).rdd.getNumPartitions()
            == log_df.rdd.getNumPartitions()
        )
    with setting(spark, MAX_PARTITION_BYTES_KEY, "16k"):
        assert (
            read_log(spark, log_dir).rdd.getNumPartitions()
            > log_df.rdd.getNumPartitions()
        )


def test_split_by_event_kind_uses_small_input_splits(spark, tmp_path):
    table_path = tmp_path / "event_archive.parquet"
    write_input_files(
        table_path, "event_archive", lambda event: building.make_archive_row(**event)
    )
    query = named_queries()["split_by_event_kind"]
    assert (
        count_tasks_per_stage(spark, lambda: query(spark, str(tmp_path)))[0] >= N_FILES
    )


def test_layout_audit_checks_sort_order_in_small_tasks(spark, folder):
    keys = spark.range(0, 24_000, 1, N_FILES).selectExpr("id AS character_id")
    keys.write.parquet(f"{folder}/world_id=1/date={building.DAY}")
    n_tasks = count_tasks_per_stage(
        spark, lambda: audit_layout(Archive(spark, folder)).collect()
    )
    assert max(n_tasks) >= 5


@pytest.fixture
def feed_dir(tmp_path):
    """Write one logger run with one large batch of feed messages."""
    timestamp = building.utc_datetime(MIDNIGHT)

    def to_message(event):
        metadata = {
            "message_id": event["character_id"],
            "log_source": "a",
            "received_at": timestamp,
        }
        return {**metadata, "value": building.make_event_json(**event)}

    write_input_files(tmp_path / "feed_messages.parquet", "feed_messages", to_message)
    run = {"log_source": "a", "started_at": timestamp, "ended_at": timestamp}
    building.write_stream_file(tmp_path / "logger_runs.parquet", "logger_runs", [run])
    return str(tmp_path)


def test_captured_messages_are_batched_and_staged_in_small_splits(
    spark, feed_dir, folder
):
    stream_in_micro_batches(read_messages(spark, feed_dir), folder / "inbox")
    assert len(building.data_files(folder / "inbox")) >= N_FILES
    job = Replay(read_runs(spark, feed_dir), Recorder(folder / "checkpoint"))
    job.read(stream_table(spark, feed_dir, "feed_messages"))
    assert len(building.data_files(folder / "checkpoint" / "waiting")) >= N_FILES


def test_write_tasks_scale_with_compaction_requests_per_day(
    spark, log_dir, folder, monkeypatch
):
    monkeypatch.setattr(session, "MAX_SHUFFLE_BYTES", 2 * N_FILES * LIMIT)
    requested_at = building.utc_datetime(MIDNIGHT + 86400)
    n_files = {}
    for n_requests in (1, 8):
        request_rows = [
            {"request_id": i, "requested_at": requested_at} for i in range(n_requests)
        ]
        requests = building.make_dataframe(spark, "compaction_requests", request_rows)
        archive = Archive(spark, folder / str(n_requests))
        compact_requests(open_event_log(spark, log_dir), archive, requests)
        assert archive.read().count() == n_requests * N_FILES * ROWS_PER_FILE
        n_files[n_requests] = len(building.data_files(archive.root))
    assert n_files[1] == 1 and n_files[8] >= 4


def test_large_batch_is_ingested_by_multiple_tasks(spark, feed_dir):
    original_conf = spark.conf.getAll
    log_df = named_queries()["stream_ingest"](spark, feed_dir)
    assert log_df.count() == N_FILES * ROWS_PER_FILE
    assert len(log_df.inputFiles()) >= N_FILES // 2
    assert spark.conf.getAll == original_conf


def test_batch_folders_are_read_in_small_splits_despite_uncommitted_batch(
    spark, log_dir, folder
):
    log = EventLog(spark, folder / "log")
    log.add_batches(read_log(spark, log_dir))
    assert log.read().rdd.getNumPartitions() >= N_FILES
    uncommitted_dir = (
        log.root / f"log_date={building.DAY}/log_hour=00/log_source=c/log_batch_id=1"
    )
    (uncommitted_dir / "_begun.json").write_json(None)
    assert log.unfinished_hours() and log.read().rdd.getNumPartitions() >= N_FILES
    assert log.read().count() == N_FILES * ROWS_PER_FILE + 1


def test_read_succeeds_when_session_has_spark_core_config(spark, log_dir):
    new_session = spark.newSession()
    new_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", log_dir
    )
    assert read_log(new_session, log_dir).count() == N_FILES * ROWS_PER_FILE + 1
