"""Table maintenance: late-event upserts, deduplication and small-file consolidation."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import is_in_days, utc_date
from feedlake.operators.merge import compare_with_stored, max_aggregates
from feedlake.operators.packing import PACKED_COLUMNS, pack, unpack
from feedlake.schema import ARCHIVE_PARTITIONS, EVENT_COLUMNS, LOG_PARTITIONS
from feedlake.session import small_tasks_for
from feedlake.sources.archive import Archive, partition_path, distinct_partition_paths
from feedlake.sources.event_log import EventLog
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.scratch import materialize, create_scratch_folder

_LOG_HOUR_KEYS = ["log_date", "log_hour"]
_SOURCE_HOUR_KEYS = [*_LOG_HOUR_KEYS, "log_source"]


@dataclass(frozen=True)
class UpsertResult:
    """The archived days with events in the log, and each changed event with its `outcome`."""

    days: list[date]
    changes: DataFrame


def upsert_late_events(
    log: EventLog, archive: Archive, only_days: Collection[date] | None = None
) -> UpsertResult:
    """Upsert log events into already archived days, regardless of how late they arrived.

    The outcome is 'inserted' for events missing from the archive and 'raised' for events with a
    higher count in the log. Counts are never summed, so the upsert is idempotent. Only affected
    partitions are rewritten, with one row per event. `only_days` restricts the days processed.
    """
    archive.recover()
    archived_days = [
        day for day in archive.days() if only_days is None or day in only_days
    ]
    event_date = utc_date("timestamp")
    added_fields = archive.added_fields
    outcome = (
        F.when(F.isnull("stored_count"), "inserted")
        .when(F.col("log_count") > F.col("stored_count"), "raised")
        .otherwise("kept")
    )
    with create_scratch_folder(log.root.spark, "late-rows") as scratch_dir:
        logged = materialize(
            log.read().filter(is_in_days("timestamp", archived_days)), scratch_dir
        )
        days = sorted(day for (day,) in logged.select(event_date).distinct().collect())
        stored = archive.read(archive.folders_of(days))
        compared = compare_with_stored(logged, stored, added_fields).select(
            *EVENT_COLUMNS,
            *added_fields,
            F.greatest("log_count", "stored_count").alias("_repeated"),
            event_date.alias("date"),
            outcome.alias("outcome"),
            "n_stored",
        )
        with small_tasks_for(logged, stored):
            events = materialize(compared)
    _rewrite_partitions(
        archive, events, events.filter("outcome <> 'kept' OR n_stored > 1")
    )
    return UpsertResult(days, events.filter("outcome <> 'kept'").drop("n_stored"))


def repair_archive(
    archive: Archive, only_days: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate the archive, keeping the maximum stored count for each event.

    Only partitions with duplicates are rewritten. Returns the duplicated events, each with its
    original row count in `n_stored`. `only_days` restricts the days scanned.
    """
    archive.recover()
    stored = archive.read(None if only_days is None else archive.folders_of(only_days))
    # Duplicates share a hash, so shuffling just a few columns rules out the clean partitions.
    # The few remaining partitions are then compared on the full event values.
    candidates = (
        stored.groupBy(*ARCHIVE_PARTITIONS, "timestamp", F.xxhash64(*EVENT_COLUMNS))
        .count()
        .filter("count > 1")
    )
    deduplicated = materialize(
        pack(archive.read(distinct_partition_paths(candidates)))
        .groupBy(*PACKED_COLUMNS, "date")
        .agg(
            *max_aggregates(["_repeated", *archive.added_fields]),
            F.count("*").alias("n_stored"),
        )
        .transform(unpack)
    )
    duplicates = deduplicated.filter("n_stored > 1")
    _rewrite_partitions(archive, deduplicated, duplicates)
    return duplicates


def _rewrite_partitions(
    archive: Archive, events: DataFrame, changes: DataFrame
) -> None:
    """Overwrite only the partitions affected by `changes` with their rows from `events`."""
    if partitions := distinct_partition_paths(changes):
        archive.replace(events.filter(partition_path().isin(partitions)))


def consolidate_log(log: EventLog, target: Location) -> DataFrame:
    """Copy the log to hourly Parquet partitions, with source and batch as data columns.

    The copy compacts to the same rows and is much faster to list. Log batches are immutable, so a
    rerun rewrites only the hours with new rows. Output row counts are validated against the input
    and returned, with one row per hour and source.
    """
    if log.root.contains(target) or target.contains(log.root):
        raise ValueError(
            "the consolidated log must lie apart from the log it is made from"
        )
    hourly_table = PartitionedTable(
        target, log.columns, _LOG_HOUR_KEYS, order=LOG_PARTITIONS
    )
    hourly_table.recover()
    log_rows = log.read()
    expected = materialize(
        log_rows.groupBy(*_SOURCE_HOUR_KEYS).agg(F.count("*").alias("n_rows"))
    )
    stored = (
        hourly_table.read()
        .groupBy(*_SOURCE_HOUR_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    stale_hours = expected.join(stored, expected.columns, "left_anti")
    hourly_table.replace(log_rows.join(stale_hours, _LOG_HOUR_KEYS, "left_semi"))

    summary = materialize(_summarize_log_hours(hourly_table.read()))
    mismatch = expected.join(summary, expected.columns, "left_anti").first()
    if mismatch:
        raise RuntimeError(
            f"the consolidated log does not match its input at {mismatch}"
        )
    return summary


def _summarize_log_hours(log_rows: DataFrame) -> DataFrame:
    return log_rows.groupBy(*_SOURCE_HOUR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("log_batch_id").alias("n_batches"),
        F.min("log_batch_id").alias("first_batch"),
        F.max("log_batch_id").alias("last_batch"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
