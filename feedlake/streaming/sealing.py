"""Streaming daily compaction: count each micro-batch's rows and merge a day once it has ended.

Unlike `merged.live_archive`, this does not expose the day in progress, but it writes a regular
archive and usually writes each day only once. Counts are persisted to files, so a row that passes
the late-data filter is still included if its file arrives after the day is finalized.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.epoch import DAY, HOUR, day_start, floor_to, utc_date
from feedlake.operators.merge import count_per_source, max_aggregates
from feedlake.operators.packing import PACKED_COLUMNS, pack, unpack
from feedlake.schema import LOG_SCHEMA, extend_schema
from feedlake.sources.archive import Archive, cluster_events
from feedlake.sources.event_log import GRACE_HOURS, hours_into_event_day, is_on_time
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.tables import empty_dataframe
from feedlake.streaming.live_table import start_stream
from feedlake.streaming.progress import ProgressStore

logger = logging.getLogger(__name__)

# How far one logger's files may lag behind another's without a day being merged twice.
SLACK_HOURS = 1


class DayFinalizer:
    """Merges each day of a stream of log rows into `archive` once its grace and slack hours end.

    The watermark follows log hours, so an outlier event timestamp cannot finalize a day. A day's
    existing archive rows are treated as one more logger, which makes the merge idempotent.
    """

    def __init__(
        self,
        archive: Archive,
        checkpoint: Location,
        grace_hours: int = GRACE_HOURS,
        slack_hours: int = SLACK_HOURS,
    ):
        self._archive = archive
        self._checkpoint = checkpoint
        self._grace_hours = grace_hours
        self._delay = DAY + (grace_hours + slack_hours) * HOUR
        self._added = list(archive.added_fields)
        self._progress = ProgressStore(checkpoint / "steps")
        empty_log = empty_dataframe(
            checkpoint.spark, extend_schema(LOG_SCHEMA, archive.added_fields)
        )
        schema = self._copies(self._on_time(empty_log)).schema
        self._counts = PartitionedTable(
            checkpoint / "counts", schema, ["date", "micro_batch"]
        )

    def start(self, log: DataFrame, interval_seconds: int) -> StreamingQuery:
        """Start streaming the log, finalizing completed days on each trigger."""

        def count_and_finalize(batch_df: DataFrame, micro_batch_id: int) -> None:
            self._count(batch_df, micro_batch_id)
            self._seal()

        return start_stream(
            self._on_time(log), count_and_finalize, self._checkpoint, interval_seconds
        )

    def catch_up(self, log: DataFrame) -> None:
        """Count the whole backlog before finalizing any day, since files may be out of order."""
        start_stream(
            self._on_time(log), self._count, self._checkpoint
        ).awaitTermination()
        self._seal()

    def _on_time(self, log: DataFrame) -> DataFrame:
        # Clamp grace-period rows to hour 23 so they never trigger finalization of their own day.
        logged_at = (
            floor_to("timestamp", DAY)
            + F.least(hours_into_event_day(), F.lit(23)) * HOUR
        )
        on_time_df = pack(log.filter(is_on_time(self._grace_hours)))
        return on_time_df.select(
            *PACKED_COLUMNS, "log_source", *self._added, logged_at.alias("logged")
        )

    def _copies(self, df: DataFrame) -> DataFrame:
        source_counts = count_per_source(
            df, PACKED_COLUMNS, greatest=["logged", *self._added]
        )
        return source_counts.withColumn("date", utc_date("timestamp"))

    def _has_ended(self, day: date) -> bool:
        watermark = self._progress.values.get("clock")
        return watermark is not None and day_start(day) + self._delay <= watermark

    def _count(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        new_folders = self._counts.add(
            self._copies(batch_df).withColumn("micro_batch", F.lit(micro_batch_id))
        )
        daily_stats = (
            self._counts.read(new_folders)
            .groupBy("date")
            .agg(F.sum("_repeated"), F.max("logged"))
        )
        pending_days = self._unsealed()
        watermark = self._progress.values.get("clock")
        for day, n_rows, max_logged_at in daily_stats.collect():
            if self._has_ended(day) and self._archive.folders(date=day):
                logger.warning(
                    "%d rows of %s came after its seal and are merged in", n_rows, day
                )
            pending_days.add(day)
            watermark = (
                max_logged_at if watermark is None else max(watermark, max_logged_at)
            )
        self._remember(pending_days, clock=watermark)

    def _seal(self) -> None:
        due_days = set(filter(self._has_ended, self._unsealed()))
        if not due_days:
            return
        self._archive.recover()
        event_key = [*PACKED_COLUMNS, "date"]
        archived = pack(self._archive.read(self._archive.folders_of(due_days)))
        merged = (
            self._counts.read(
                [name for day in due_days for name in self._counts.folders(date=day)]
            )
            .groupBy(*event_key, "log_source")
            .agg(F.sum("_repeated").alias("_repeated"), *max_aggregates(self._added))
            .unionByName(archived, allowMissingColumns=True)
            .transform(cluster_events)
            .groupBy(*event_key)
            .agg(*max_aggregates(["_repeated", *self._added]))
        )
        self._archive.replace(unpack(merged), clustered=True)
        self._remember(self._unsealed() - due_days)

    def _unsealed(self) -> set[date]:
        """Return the days with counts not yet merged into the archive."""
        return set(map(date.fromisoformat, self._progress.values.get("unsealed", [])))

    def _remember(self, pending_days: set[date], **values: int | None) -> None:
        step = self._progress.begin_step()
        self._progress.finish_step(
            step, unsealed=sorted(map(str, pending_days)), **values
        )
