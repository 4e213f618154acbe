"""Log retention: limit the growth of the raw log without losing unarchived rows."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.audits.archive_contents import needed_events
from feedlake.functions.epoch import is_in_days, utc_date
from feedlake.jobs.compaction import backfill
from feedlake.operators.packing import (
    FILTER_CAPACITY,
    look_up,
    pack,
    prefilter_by_events,
    unpack,
)
from feedlake.schema import LOG_PARTITIONS
from feedlake.session import small_tasks, small_tasks_for
from feedlake.sources.archive import Archive
from feedlake.sources.event_log import EventLog, is_on_time
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable, parse_partition_value
from feedlake.sources.scratch import materialize, create_scratch_folder

# Checking an unverified row also pulls in its duplicates from other loggers, so prefiltering
# removes few rows above this fraction.
_MAX_DOUBTFUL_SHARE = 0.25


def leftover_table(log: EventLog, root: Location) -> PartitionedTable:
    """Return the table of rows saved from retired hours, which has the full log schema."""
    return PartitionedTable(root, log.columns, ["log_date"], order=LOG_PARTITIONS)


def retire_log_hours(log: EventLog, archive: Archive, leftovers: Location) -> list[str]:
    """Backfill the archive and return the hourly log partitions that are safe to delete.

    An hour is eligible once its day is archived. Hour 0 is also the previous day's grace period,
    so that day must be archived too. Rows with a null timestamp, or whose event is missing or
    undercounted in the archive, are first saved to `leftovers` in a single commit, once per batch.
    Deletion is left to the caller. The job is safe to rerun after a partial run or deletion.
    """
    initial_paths = log.contents()
    compacted = backfill(log, archive).compacted
    days = archive.days()
    ordinals = {day.toordinal() for day in days}
    full_days = {day for day in days if day.toordinal() - 1 in ordinals}
    retired_partitions = [
        partition
        for partition in log.root.glob("log_date=*/log_hour=*")
        if date.fromisoformat(parse_partition_value(partition, "log_date"))
        in (days if int(parse_partition_value(partition, "log_hour")) else full_days)
    ]
    retired_partitions = sorted(set(retired_partitions) - log.unfinished_hours())
    if retired_partitions:
        log_date = F.col("log_date")
        is_retired = log_date.isin(full_days) | (
            log_date.isin(days) & (F.col("log_hour") > 0)
        )
        # List the log again after Spark's file listing to detect every new batch Spark will read.
        log_rows = log.read()
        is_missed = ~_is_compacted(log.contents() - initial_paths)
        # Events from newly compacted days are fully archived unless one of their rows was missed.
        is_unverified = F.when(is_in_days("timestamp", compacted), is_missed).otherwise(
            is_retired
        )
        _save_unarchived_rows(
            log_rows, archive, is_retired, is_unverified, leftover_table(log, leftovers)
        )
    return retired_partitions


def _parse_log_hour(path: str) -> tuple[date, int]:
    return date.fromisoformat(parse_partition_value(path, "log_date")), int(
        parse_partition_value(path, "log_hour")
    )


def _is_compacted(added: Collection[str]) -> Column:
    """Match rows their day's compaction must have read, given the paths `added` concurrently."""
    log_date = F.col("log_date")
    log_hour = F.col("log_hour")
    is_included = is_on_time() & log_hour.between(0, 23)
    if added:
        day, hour = min(map(_parse_log_hour, added))
        is_included &= (log_date < day) | ((log_date == day) & (log_hour < hour))
    return is_included.eqNullSafe(True)


def _rows_to_compare(
    rows: DataFrame, archive: Archive, is_unverified: Column, scratch_dir: Location
) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the log and archive rows for events that have an unverified row.

    If few rows are unverified, both sides are prefiltered without a shuffle and materialized in
    `scratch_dir`.
    """
    daily_counts = (
        rows.groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_rows"), F.count_if(is_unverified).alias("n_doubtful")
        )
        .collect()
    )
    stored = archive.read(archive.folders_of({row.date for row in daily_counts}))
    threshold = min(
        FILTER_CAPACITY, _MAX_DOUBTFUL_SHARE * sum(row.n_rows for row in daily_counts)
    )
    if sum(row.n_doubtful for row in daily_counts) > threshold:
        return rows, stored
    logged = materialize(
        prefilter_by_events(pack(rows), pack(rows.filter(is_unverified))),
        scratch_dir / "logged",
    )
    archived = materialize(
        prefilter_by_events(pack(stored), logged), scratch_dir / "archived"
    )
    return unpack(logged), unpack(archived)


def _save_unarchived_rows(
    log_rows: DataFrame,
    archive: Archive,
    is_retired: Column,
    is_unverified: Column,
    leftovers: PartitionedTable,
) -> None:
    leftovers.recover()
    existing_rows = leftovers.read()
    with create_scratch_folder(
        log_rows.sparkSession, "retention"
    ) as scratch_dir, small_tasks(scratch_dir.spark):
        rows, stored = _rows_to_compare(log_rows, archive, is_unverified, scratch_dir)
        with small_tasks_for(rows, stored):
            unarchived = materialize(
                needed_events(rows, stored, is_retired), scratch_dir / "needed"
            )
        retired = rows.filter(is_retired)
        candidates = prefilter_by_events(
            pack(retired.filter("timestamp IS NOT NULL")), unarchived
        )
        new_rows = (
            unpack(look_up(candidates, unarchived, "is_needed"))
            .filter("is_needed")
            .drop("is_needed")
            .unionByName(retired.filter("timestamp IS NULL"))
            .join(
                existing_rows.select(*LOG_PARTITIONS).distinct(),
                list(LOG_PARTITIONS),
                "left_anti",
            )
        )
        new_rows = materialize(
            new_rows.select(*existing_rows.columns), scratch_dir / "unsaved"
        )
        if dates := [
            day for (day,) in new_rows.select("log_date").distinct().collect()
        ]:
            leftovers.replace(
                existing_rows.filter(F.col("log_date").isin(dates)).union(new_rows)
            )
