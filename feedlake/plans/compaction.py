"""Compaction and its stages, run over a stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.epoch import utc_date
from feedlake.jobs.compaction import backfill, compact, compact_requests
from feedlake.operators.merge import merge_events, count_packed_per_source
from feedlake.operators.packing import unpack
from feedlake.plans.inputs import (
    copy_archive_to_scratch,
    read_log,
    create_scratch_archive,
    read_table,
    open_event_log,
)
from feedlake.plans.sql_parts import (
    EVENT_COLUMNS_SQL,
    EVENT_DAY,
    ON_TIME,
    YESTERDAY,
    compacted,
    merge_sources_sql,
    count_per_source_sql,
    total,
)
from feedlake.schema import ARCHIVE_PARTITIONS
from feedlake.sources.archive import Archive
from feedlake.sources.scratch import in_small_tasks, materialize


def _partition_counts(archive: Archive) -> DataFrame:
    by_partition = archive.read().groupBy(*ARCHIVE_PARTITIONS)
    return by_partition.agg(
        F.count("*").alias("n_rows"), F.sum("_repeated").alias("n_events")
    )


def scan_day_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every logger's on-time records of yesterday's events."""
    log = open_event_log(spark, data_dir)
    return log.events_of(log.yesterday())


SCAN_DAY_LOG_SQL = f"""
    SELECT {EVENT_COLUMNS_SQL}, log_source FROM event_log WHERE {ON_TIME} AND {EVENT_DAY} = {YESTERDAY}
"""


def per_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each event per logger."""
    log = read_log(spark, data_dir)
    return in_small_tasks(unpack(count_packed_per_source(log)), log)


PER_SOURCE_COUNTS_SQL = (
    f"SELECT * RENAME (n AS _repeated) FROM {count_per_source_sql('event_log')}"
)


def merge_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across loggers, regardless of arrival time, keeping occurrence counts."""
    log = read_log(spark, data_dir)
    return in_small_tasks(merge_events(log), log).withColumn(
        "date", utc_date("timestamp")
    )


MERGE_REPEATED_SQL = f"""
    SELECT {EVENT_COLUMNS_SQL}, max(n) AS _repeated, count(*) AS n_sources, {EVENT_DAY} AS date
    FROM {count_per_source_sql("event_log")} GROUP BY ALL
"""


def compact_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact yesterday's events into a new archive and return its rows."""
    archive = create_scratch_archive(spark)
    compact(open_event_log(spark, data_dir), archive)
    return archive.read()


COMPACT_DAY_SQL = f"FROM {compacted('event_log')} WHERE date = {YESTERDAY}"


def compact_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queued compaction requests against a new archive and return its rows."""
    archive = create_scratch_archive(spark)
    requests = read_table(spark, data_dir, "compaction_requests")
    compact_requests(open_event_log(spark, data_dir), archive, requests)
    return archive.read()


COMPACT_REQUESTED_DAYS_SQL = rf"""
    WITH entries AS (
        SELECT request_id,
               unnest(if(len(dates) > 0, dates, [(requested_at::DATE - 1)::VARCHAR])) AS entry
        FROM compaction_requests
    ),
    days AS (
        SELECT request_id,
               if(regexp_full_match(entry, '\d\d\d\d-\d\d-\d\d'), try_cast(entry AS DATE), NULL)
                   AS date
        FROM entries
    ),
    accepted AS (
        SELECT unnest(list(DISTINCT date)) AS date
        FROM days GROUP BY request_id HAVING count(*) <= 1000 AND count(date) = count(*)
    )
    SELECT c.* FROM {compacted("event_log")} c JOIN accepted USING (date)
"""


def compact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after one day, resume it and return counts per archive partition."""
    log = open_event_log(spark, data_dir)
    archive = copy_archive_to_scratch(spark, data_dir)
    new_dates = (
        backfill(log, archive, stop_after_days=1).compacted
        + backfill(log, archive).compacted
    )
    return _partition_counts(archive).withColumn(
        "is_new", F.col("date").isin(new_dates)
    )


COMPACT_BACKFILL_SQL = f"""
    SELECT world_id, date, count(*) AS n_rows, {total("_repeated")} AS n_events, is_new
    FROM (
        SELECT *, false AS is_new FROM event_archive
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM {compacted("event_log")}
        WHERE date NOT IN (SELECT date FROM event_archive)
    )
    GROUP BY ALL
"""


def compact_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-partition counts after compacting yesterday at midnight and an hour later."""
    log = open_event_log(spark, data_dir)
    archive = copy_archive_to_scratch(spark, data_dir)
    compact(log, archive, replace=True, allow_unfinished=True, grace_hours=0)
    first_run_counts = materialize(_partition_counts(archive))
    compact(log, archive, replace=True, allow_unfinished=True)
    count_columns = ["n_rows_first", "n_events_first", "n_rows", "n_events"]
    return (
        first_run_counts.toDF(*ARCHIVE_PARTITIONS, "n_rows_first", "n_events_first")
        .unionByName(_partition_counts(archive), allowMissingColumns=True)
        .groupBy(*ARCHIVE_PARTITIONS)
        .agg(*(F.max(name).alias(name) for name in count_columns))
        .fillna(0, count_columns)
    )


COMPACT_DAY_RERUN_SQL = f"""
    SELECT world_id, date,
           count(*) FILTER (in_first) AS n_rows_first,
           {total("_repeated", "in_first")} AS n_events_first,
           count(*) FILTER (in_final) AS n_rows,
           {total("_repeated", "in_final")} AS n_events
    FROM (
        SELECT *, true AS in_first, true AS in_final
        FROM event_archive WHERE date IS DISTINCT FROM {YESTERDAY}
        UNION ALL BY NAME
        SELECT *, true AS in_first, false AS in_final
        FROM {merge_sources_sql(f"event_log WHERE log_date = {EVENT_DAY}")} WHERE date = {YESTERDAY}
        UNION ALL BY NAME
        SELECT *, false AS in_first, true AS in_final
        FROM {merge_sources_sql(f"event_log WHERE {ON_TIME}")} WHERE date = {YESTERDAY}
    )
    GROUP BY ALL HAVING n_rows > 0
"""
