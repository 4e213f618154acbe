"""The logger and the feed monitor, run over a stored capture of the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.epoch import epoch_seconds, utc_date
from feedlake.jobs.compaction import compact
from feedlake.operators.merge import count_packed_per_source
from feedlake.plans.inputs import (
    copy_archive_to_scratch,
    read_messages,
    create_scratch_archive,
    read_runs,
    stream_table,
)
from feedlake.plans.sql_parts import (
    BATCH_HEALTH_CTES,
    EVENT_COLUMNS_SQL,
    EVENT_DAY,
    ON_TIME,
    compacted,
    lenient_cast_sql,
    total,
    utc_day,
)
from feedlake.sources.archive import Archive
from feedlake.sources.event_log import EventLog
from feedlake.sources.scratch import in_small_tasks, create_scratch_folder
from feedlake.sources.tables import read_written, table_path
from feedlake.streaming import drills
from feedlake.streaming.recorder import (
    HEALTH_SCHEMA,
    DeadFeedPolicy,
    Recorder,
    run_attempt_uuid,
)
from feedlake.streaming.replay import replay

_FOLDER_TIME = f"""{utc_day("batch_end")} AS log_date,
    hour(make_timestamp(batch_end * 1000000))::INT AS log_hour"""

_BEFORE_STOP = """NOT EXISTS (
    FROM health h
    WHERE h.log_source = b.log_source AND h.log_batch_id < b.log_batch_id AND bad_streak = 5
)"""

_INGESTED = f"""{BATCH_HEALTH_CTES},
    ingested AS (
        SELECT {EVENT_COLUMNS_SQL}, {_FOLDER_TIME}, b.log_source, log_batch_id
        FROM events JOIN batched b USING (message_id) WHERE {_BEFORE_STOP}
    )"""


def _replay_capture(spark: SparkSession, data_dir: str, recorder: Recorder) -> None:
    messages = stream_table(spark, data_dir, "feed_messages")
    replay(messages, read_runs(spark, data_dir), recorder)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the event log. Each logger stops when it detects a dead feed."""
    work_dir = create_scratch_folder(spark, "ingest")
    log = EventLog(spark, work_dir / "log")
    _replay_capture(spark, data_dir, Recorder(work_dir / "checkpoint", log))
    return log.read()


STREAM_INGEST_SQL = f"WITH {_INGESTED} FROM ingested"


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ingestion with files still unread, resume it and summarize the logged batches."""
    work_dir = create_scratch_folder(spark, "ingest")
    log = EventLog(spark, work_dir / "log")
    runs = read_runs(spark, data_dir)
    with create_scratch_folder(spark, "inbox") as input_dir:
        stream = drills.stream_in_micro_batches(
            read_messages(spark, data_dir), input_dir
        )
        drills.crash_while_reading(stream, runs, Recorder(work_dir / "checkpoint", log))
        replay(stream, runs, Recorder(work_dir / "checkpoint", log))
    return (
        log.read()
        .groupBy("log_source", "log_batch_id", "log_date", "log_hour")
        .agg(
            F.count("*").alias("n_events"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
    )


STREAM_INGEST_RESUME_SQL = f"""
    WITH {_INGESTED}
    SELECT log_source, log_batch_id, log_date, log_hour, count(*) AS n_events,
           min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
    FROM ingested GROUP BY ALL
"""


def object_store_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ingestion while writing the largest batch, restart and summarize the logged batches.

    `n_read_at_crash` counts the rows of that batch visible to readers before the restart.
    """
    work_dir = create_scratch_folder(spark, "ingest")
    log = EventLog(spark, work_dir / "log")
    runs = read_runs(spark, data_dir)
    is_largest = drills.is_largest_batch(read_messages(spark, data_dir), runs)
    stream = stream_table(spark, data_dir, "feed_messages")
    drills.crash_while_writing(
        stream, runs, work_dir / "checkpoint", log.root, is_largest
    )
    n_read_at_crash = F.lit(log.read().filter(is_largest).count()).cast("bigint")
    replay(stream, runs, Recorder(work_dir / "checkpoint", log))
    log_df = log.read()
    batch_columns = ["log_batch_id", "log_date", "log_hour"]
    return (
        count_packed_per_source(log_df, *batch_columns)
        .groupBy("log_source", *batch_columns)
        .agg(F.sum("_repeated").alias("n_events"), F.count("*").alias("n_distinct"))
        .withColumn("n_read_at_crash", F.when(is_largest, n_read_at_crash))
        .transform(in_small_tasks, log_df)
    )


OBJECT_STORE_LOGGING_SQL = f"""
    WITH {_INGESTED}
    SELECT log_source, log_batch_id, log_date, log_hour, count(*) AS n_events,
           count(DISTINCT ({EVENT_COLUMNS_SQL})) AS n_distinct,
           if(row_number() OVER (ORDER BY count(*) DESC, log_source, log_batch_id) = 1,
              0::BIGINT, NULL) AS n_read_at_crash
    FROM ingested GROUP BY log_source, log_batch_id, log_date, log_hour
"""


def stream_ingest_relaunch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batches logged when a dead feed restarts a logger with a new source ID."""
    work_dir = create_scratch_folder(spark, "ingest")
    log = EventLog(spark, work_dir / "log")
    recorder = Recorder(
        work_dir / "checkpoint", log, work_dir / "health", DeadFeedPolicy.RELAUNCH
    )
    _replay_capture(spark, data_dir, recorder)
    attempts = read_written(work_dir / "health", HEALTH_SCHEMA).select(
        F.col("log_source").alias("run_source"),
        "life",
        run_attempt_uuid().alias("log_source"),
    )
    batch_columns = ["log_batch_id", "log_source", "log_date", "log_hour"]
    return (
        log.read()
        .groupBy(*batch_columns)
        .agg(F.count("*").alias("n_events"))
        .join(attempts.distinct(), "log_source")
        .select("run_source", "life", *batch_columns, "n_events")
    )


STREAM_INGEST_RELAUNCH_SQL = rf"""
    WITH {BATCH_HEALTH_CTES},
    lives AS (
        SELECT *, 1 + count(*) FILTER (is_bad AND bad_streak % 5 = 0) OVER (
            PARTITION BY log_source ORDER BY log_batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )::INT AS life
        FROM health
    )
    SELECT l.log_source AS run_source, life,
           row_number() OVER (PARTITION BY l.log_source, life ORDER BY batch_end)::INT
               AS log_batch_id,
           regexp_replace(md5(l.log_source || '/' || life),
                          '(.{{8}})(.{{4}}).(...).(...)(.*)', '\1-\2-3\3-8\4-\5') AS log_source,
           {_FOLDER_TIME}, n_events
    FROM lives l QUALIFY n_events > 0
"""


def stream_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed monitor and return its health table, including dead-feed alerts."""
    work_dir = create_scratch_folder(spark, "monitor")
    monitor = Recorder(
        work_dir / "checkpoint", None, work_dir / "health", DeadFeedPolicy.CONTINUE
    )
    _replay_capture(spark, data_dir, monitor)
    return read_written(work_dir / "health", HEALTH_SCHEMA).select(
        "log_source",
        "log_batch_id",
        "batch_end",
        "n_events",
        "is_bad",
        "bad_streak",
        "alert",
    )


STREAM_BATCH_HEALTH_SQL = f"""
    WITH {BATCH_HEALTH_CTES}
    SELECT log_source, log_batch_id, batch_end, n_events, is_bad, bad_streak,
           bad_streak = 5 AS alert
    FROM health
"""


def feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed on top of the stored log, then compact and return yesterday's events."""
    work_dir = create_scratch_folder(spark, "ingest")
    log = EventLog(spark, work_dir / "log", table_path(data_dir, "event_log"))
    _replay_capture(spark, data_dir, Recorder(work_dir / "checkpoint", log))
    archive = create_scratch_archive(spark)
    compact(log, archive)
    return archive.read()


FEED_TO_ARCHIVE_SQL = f"""
    WITH {_INGESTED}, whole_log AS (FROM event_log UNION ALL BY NAME FROM ingested)
    FROM {compacted("whole_log")} WHERE date = (SELECT max(log_date) - 1 FROM whole_log)
"""


def schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    field: str = "shield_state",
    sql_type: str = "int",
) -> DataFrame:
    """Count archived events by a new field, logged only by runs started after the first day."""
    work_dir = create_scratch_folder(spark, "upgrade")
    added_fields = {field: sql_type}
    runs = read_runs(spark, data_dir)
    start_date = utc_date(epoch_seconds("started_at"))
    is_upgraded = start_date > F.lit(runs.agg(F.min(start_date)).first()[0])
    old_log = EventLog(spark, work_dir / "log")
    log = EventLog(spark, work_dir / "log", added_fields=added_fields)
    messages = stream_table(spark, data_dir, "feed_messages")
    replay(
        messages, runs.filter(~is_upgraded), Recorder(work_dir / "old-loggers", old_log)
    )
    replay(messages, runs.filter(is_upgraded), Recorder(work_dir / "new-loggers", log))

    archive = Archive(
        spark, copy_archive_to_scratch(spark, data_dir).root, added_fields=added_fields
    )
    event_dates = {
        log_date - timedelta(days=offset)
        for log_date in log.dates()
        for offset in (0, 1)
    }
    compact(log, archive, event_dates, allow_unfinished=True)
    return (
        archive.read()
        .groupBy("date", "world_id", "event_name", field)
        .agg(F.count("*").alias("n_rows"), F.sum("_repeated").alias("n_events"))
    )


_SHIELD_STATE = lenient_cast_sql(
    "payload_texts[list_position(payload_keys, 'shield_state')]", "int"
)

SCHEMA_UPGRADE_SQL = f"""
    WITH {BATCH_HEALTH_CTES},
    log AS (
        SELECT {EVENT_COLUMNS_SQL}, {_FOLDER_TIME}, b.log_source,
               if(started_at::DATE > (SELECT min(started_at)::DATE FROM runs),
                  {_SHIELD_STATE}, NULL) AS shield_state
        FROM events JOIN opened USING (message_id, position) JOIN batched b USING (message_id)
        JOIN runs ON runs.log_source = b.log_source
        WHERE {_BEFORE_STOP}
    ), copies AS (
        SELECT {EVENT_COLUMNS_SQL}, log_source, count(*) AS n, max(shield_state) AS shield_state
        FROM log WHERE {ON_TIME} GROUP BY ALL
    )
    SELECT date, world_id, event_name, shield_state, count(*) AS n_rows,
           {total("_repeated")} AS n_events
    FROM (
        FROM event_archive
        UNION ALL BY NAME
        SELECT {EVENT_COLUMNS_SQL}, max(n) AS _repeated, {EVENT_DAY} AS date, max(shield_state) AS shield_state
        FROM copies GROUP BY ALL
    )
    GROUP BY ALL
"""
