"""Compaction: deduplicate events across loggers and write finished days to the archive."""

import logging
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import utc_date
from feedlake.operators.merge import merge_sources
from feedlake.operators.packing import PACKED_COLUMNS, pack, unpack
from feedlake.operators.ranges import explode_range
from feedlake.schema import ARCHIVE_COLUMNS
from feedlake.session import small_tasks, small_tasks_for
from feedlake.sources.archive import Archive, cluster_events
from feedlake.sources.event_log import GRACE_HOURS, EventLog

logger = logging.getLogger(__name__)

# Maximum number of dates per request.
MAX_DATES = 1000

BACKFILL_DAYS_PER_STEP = 7


@dataclass(frozen=True)
class CompactionResult:
    """Job result: days written, days not ready, and the reason for each rejected request."""

    compacted: list[date]
    refused: list[date] = field(default_factory=list)
    rejected: dict[int, str] = field(default_factory=dict)


def parse_days(date_strings: Sequence[str | None] | None, today: date) -> set[date]:
    """Parse date strings into a set of dates, defaulting to the day before `today`.

    Raises ValueError for too many entries or any entry that is not exactly a yyyy-MM-dd date.
    """
    if not date_strings:
        return {today - timedelta(days=1)}
    if len(date_strings) > MAX_DATES:
        raise ValueError(
            f"{len(date_strings)} dates given, at most {MAX_DATES} are allowed"
        )
    return {_parse_day(date_string) for date_string in date_strings}


def _parse_day(date_string: str | None) -> date:
    if date_string is None or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_string
    ):
        raise ValueError(f"{date_string!r} is not of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(date_string)
    except ValueError as error:
        raise ValueError(f"{date_string!r} is not a real date: {error}") from error


def build_archive_rows(
    log: EventLog, days: Collection[date], grace_hours: int = GRACE_HOURS
) -> DataFrame:
    """Build the archive rows for `days`, clustered for writing, using one scan and two shuffles.

    Fields added to the log schema take the maximum value across an event's duplicates.
    """
    events = pack(
        log.events_of(days, grace_hours).withColumn("date", utc_date("timestamp"))
    )
    merge_keys = [*PACKED_COLUMNS, "date"]
    added_fields = log.added_fields
    merged = merge_sources(
        events, merge_keys, cluster=cluster_events, greatest=added_fields
    )
    return unpack(merged).selectExpr(*ARCHIVE_COLUMNS, *added_fields)


def _split_by_readiness(
    log: EventLog, days: Collection[date], grace_hours: int = GRACE_HOURS
) -> tuple[list[date], list[date]]:
    finished = log.finished_days(grace_hours, among=days)
    refused = sorted(set(days) - finished)
    for day in refused:
        logger.warning(
            "refusing %s: the log lacks that day or its last grace hour", day
        )
    return sorted(finished), refused


def compact(
    log: EventLog,
    archive: Archive,
    days: Collection[date] | None = None,
    *,
    replace: bool = False,
    allow_unfinished: bool = False,
    grace_hours: int = GRACE_HOURS,
) -> CompactionResult:
    """Compact `days` (default: `log.yesterday()`) into the archive in a single Spark job.

    Rows are appended, so compacting a day twice creates duplicates; `replace` overwrites those
    days instead. Unless `allow_unfinished` is set, a day is refused if it or the last hour of its
    grace period is missing from the log.
    """
    ready = log.yesterday() if days is None else sorted(set(days))
    refused = []
    if not allow_unfinished:
        ready, refused = _split_by_readiness(log, ready, grace_hours)
    if ready:
        archive.recover()
        rows = build_archive_rows(log, ready, grace_hours)
        with small_tasks_for(log.events_of(ready, grace_hours)):
            if replace:
                archive.replace(rows, drop=archive.folders_of(ready), clustered=True)
            else:
                archive.append(rows, clustered=True)
    return CompactionResult(ready, refused)


def compact_requests(
    log: EventLog, archive: Archive, requests: DataFrame
) -> CompactionResult:
    """Process queued requests (`request_id`, `requested_at`, `dates`) as if each ran `compact`.

    All requests are validated before any write, and one invalid date rejects the whole request.
    Each day is read and merged once, then appended once per request that includes it.
    """
    request_counts: Counter[date] = Counter()
    rejected = {}
    for request in requests.toLocalIterator():
        try:
            request_counts.update(
                parse_days(request.dates, request.requested_at.date())
            )
        except ValueError as error:
            logger.warning("rejecting request %s: %s", request.request_id, error)
            rejected[request.request_id] = str(error)
    ready, refused = _split_by_readiness(log, request_counts)
    if ready:
        archive.recover()
        counts = F.map_from_arrays(
            F.lit(ready), F.lit([request_counts[day] for day in ready])
        )
        rows = explode_range(
            build_archive_rows(log, ready), "call", F.lit(1), counts[F.col("date")]
        )
        # Use smaller tasks, since each task sorts one copy of its events per request.
        max_requests = max(request_counts[day] for day in ready)
        with small_tasks_for(log.events_of(ready)), small_tasks(
            rows.sparkSession, max_requests
        ):
            archive.append(rows, clustered=True)
    return CompactionResult(ready, refused, rejected)


def find_pending_days(log: EventLog, archive: Archive) -> list[date]:
    """Return the finished log days that are missing from the archive, oldest first."""
    archive.recover()
    return sorted(log.finished_days(among=log.dates() - archive.days()))


def backfill(
    log: EventLog,
    archive: Archive,
    *,
    stop_after_days: int | None = None,
    days_per_step: int = BACKFILL_DAYS_PER_STEP,
) -> CompactionResult:
    """Backfill pending days in small batches to limit the work lost on interruption.

    Each batch is either fully committed or recovered by the next run, so no day is left partially
    written or duplicated. `stop_after_days` limits this run and leaves the remaining days pending.
    """
    pending_days = find_pending_days(log, archive)[:stop_after_days]
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        # Pending days have no partitions to overwrite, so this is an all-or-nothing append.
        with small_tasks_for(log.events_of(batch_days)):
            archive.replace(build_archive_rows(log, batch_days), clustered=True)
        logger.info("backfilled %s to %s", batch_days[0], batch_days[-1])
    return CompactionResult(pending_days)
