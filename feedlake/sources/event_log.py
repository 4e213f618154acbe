"""The raw log of events each logger received, partitioned by log date, hour, source and batch.

A batch is committed once its directory contains Spark's `_SUCCESS` marker. Readers skip
uncommitted batches, so the log is safe on storage where files become visible one at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.epoch import DAY, floor_div, is_in_days
from feedlake.schema import (
    EVENT_COLUMNS,
    LOG_COLUMNS,
    LOG_PARTITIONS,
    LOG_SCHEMA,
    NO_ADDED_FIELDS,
    AddedFields,
    extend_schema,
)
from feedlake.session import run_concurrently
from feedlake.sources.files import Location, TempFolder
from feedlake.sources.partitioned import PartitionedTable, parse_partition_value
from feedlake.sources.tables import load_in_small_splits, read_written, stream_files

# Spark ships the Avro file format itself; only its short name needs the spark-avro package.
FILE_FORMATS = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
}

# Allowed lateness: how long after its day ends an event may be logged and still be compacted.
GRACE_HOURS = 1

# Excludes the hidden files and directories that Spark's readers skip.
_VISIBLE_GLOB = "[^_.]*"
_SUCCESS_MARKER = "_SUCCESS"
_BATCH_GLOB = "log_source=*/log_batch_id=*"


def hours_into_event_day() -> Column:
    """Return the hours from the start of the event's UTC day to the hour it was logged."""
    day_offset = F.unix_date("log_date") - floor_div("timestamp", DAY)
    return day_offset * 24 + F.col("log_hour")


def is_on_time(grace_hours: int = GRACE_HOURS) -> Column:
    """Check whether a row was logged on its event date or within the grace period after it."""
    return hours_into_event_day().between(0, 23 + grace_hours)


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _log_date(folder: str) -> date:
    return date.fromisoformat(parse_partition_value(folder, "log_date"))


def _hours_glob(log_date: date, hours: Collection[int]) -> str:
    hour_values = sorted(
        {value for hour in hours for value in (f"{hour}", f"{hour:02}")}
    )
    return f"log_date={log_date}/log_hour={{{','.join(hour_values)}}}"


class _PartitionedLog:
    """An Avro or Parquet log whose leading partition columns are log date and hour."""

    def __init__(self, root: Location, columns: str):
        self.root, self._columns = root, columns

    def dates(self) -> set[date]:
        return set(map(_log_date, self.root.glob("log_date=*")))

    def has_hour(self, log_date: date, hour: int) -> bool:
        pattern = _hours_glob(log_date, [hour])
        return bool(
            self.root.glob(f"{pattern}/part-*") or self._finished_batches(pattern)
        )

    def read(self, max_hour_by_date: Mapping[date, int] | None) -> DataFrame:
        # Pass explicit hour partitions so Spark doesn't list every batch in the log.
        patterns, hour_paths = ["log_date=*/log_hour=*"], None
        if max_hour_by_date is not None:
            patterns = [
                _hours_glob(day, range(max_hour + 1))
                for day, max_hour in max_hour_by_date.items()
            ]
            hour_paths = [
                path for pattern in patterns for path in self.root.glob(pattern)
            ]
        committed = [
            batch for pattern in patterns for batch in self._finished_batches(pattern)
        ]
        file_format = FILE_FORMATS[self.file_format() or "avro"]
        df = read_written(
            self.root, self._columns, hour_paths, file_format, in_small_splits=True
        )
        # List batches after Spark's file listing to detect any that started in the meantime.
        started = (self.root.glob(f"{pattern}/{_BATCH_GLOB}") for pattern in patterns)
        if set().union(*started) <= set(committed):
            return df
        return read_written(
            self.root, self._columns, committed, file_format, in_small_splits=True
        )

    def file_format(self) -> str | None:
        """Detect the format from the first data file found, or return None if there is none."""
        pending = [self.root.path]
        while pending:
            path = pending.pop()
            suffix = path.rpartition(".")[2]
            location = Location(self.root.spark, path)
            if suffix in FILE_FORMATS and location.is_file():
                return suffix
            pending += [f"{path}/{name}" for name in location.glob(_VISIBLE_GLOB)]
        return None

    def _finished_batches(self, hour_glob: str) -> list[str]:
        return list(
            map(_parent, self.root.glob(f"{hour_glob}/{_BATCH_GLOB}/{_SUCCESS_MARKER}"))
        )


class _FlatLog:
    """A complete log exported as unpartitioned Parquet, with partition values as data columns."""

    def __init__(self, root: Location, columns: str):
        self.root = root
        self._rows = load_in_small_splits(root.spark, root.path, "parquet", columns)

    def dates(self) -> set[date]:
        return {log_date for log_date, _ in self._hours}

    def has_hour(self, log_date: date, hour: int) -> bool:
        return (log_date, hour) in self._hours

    def read(self, max_hour_by_date: Mapping[date, int] | None) -> DataFrame:
        if max_hour_by_date is None:
            return self._rows
        predicate = F.lit(False)
        for hour in set(max_hour_by_date.values()):
            dates = [
                log_date
                for log_date, max_hour in max_hour_by_date.items()
                if max_hour == hour
            ]
            predicate |= F.col("log_date").isin(dates) & (F.col("log_hour") <= hour)
        return self._rows.filter(predicate)

    def file_format(self) -> str:
        return "parquet"

    @cached_property
    def _hours(self) -> set[tuple[date, int]]:
        return set(self._rows.select("log_date", "log_hour").distinct().collect())


def _open(root: Location, columns: str) -> _PartitionedLog | _FlatLog:
    entries = root.glob(_VISIBLE_GLOB)
    is_flat = entries and not any(name.startswith("log_date=") for name in entries)
    return (
        _FlatLog(root, columns)
        if is_flat or root.is_file()
        else _PartitionedLog(root, columns)
    )


class EventLog:
    """The raw log at `path`, unioned on read with any older data at `historical_paths`.

    Each path may hold batch partitions, consolidated hourly partitions or a flat Parquet table.
    New batches are written to `path` in its existing format, falling back to `file_format`. Any
    `added_fields` are also written, and are read as null from batches that lack them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        *historical_paths: object,
        file_format: str = "avro",
        added_fields: AddedFields = NO_ADDED_FIELDS,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(f"the log format must be one of {sorted(FILE_FORMATS)}")
        self.root = Location(spark, path)
        self.added_fields = added_fields
        self.columns = extend_schema(LOG_SCHEMA, added_fields)
        self._parts = [
            _open(Location(spark, log_path), self.columns)
            for log_path in (path, *historical_paths)
        ]
        self._format = FILE_FORMATS[self._parts[0].file_format() or file_format]

    def read(self) -> DataFrame:
        """Read all rows from the log's committed batches."""
        return self._read(None)

    def stream(self) -> DataFrame:
        """Stream the log at `path`, emitting each row once as its file arrives."""
        return stream_files(self.root, self.columns, self._format)

    def dates(self) -> set[date]:
        """Return the distinct log dates."""
        return set().union(*(part.dates() for part in self._parts))

    def contents(self) -> set[str]:
        """Return the paths of hourly files and batch success markers, used to detect new data."""
        return {
            path
            for part in self._parts
            for pattern in ("part-*", f"{_BATCH_GLOB}/{_SUCCESS_MARKER}")
            for path in part.root.glob(f"log_date=*/log_hour=*/{pattern}")
        }

    def unfinished_hours(self) -> set[str]:
        """Return the hourly partitions at `path` that contain an uncommitted batch."""
        pattern = f"log_date=*/log_hour=*/{_BATCH_GLOB}"
        committed = set(map(_parent, self.root.glob(f"{pattern}/{_SUCCESS_MARKER}")))
        return {
            _parent(_parent(batch))
            for batch in set(self.root.glob(pattern)) - committed
        }

    def yesterday(self) -> list[date]:
        """Return a list holding the day before the latest log date, or [] if the log is empty."""
        dates = self.dates()
        return [max(dates) - timedelta(days=1)] if dates else []

    def finished_days(
        self, grace_hours: int = GRACE_HOURS, among: Collection[date] | None = None
    ) -> set[date]:
        """Return the log dates ready for compaction: those whose last grace hour has been logged.

        With no grace period, a day is complete once the first hour of the next day is logged.
        """
        day_offset, hour = divmod(23 + max(grace_hours, 1), 24)
        dates = self.dates()
        delay = timedelta(days=day_offset)
        return {
            day
            for day in (dates if among is None else dates.intersection(among))
            if day <= date.max - delay
            and any(part.has_hour(day + delay, hour) for part in self._parts)
        }

    def events_of(
        self, days: Collection[date], grace_hours: int = GRACE_HOURS
    ) -> DataFrame:
        """Read every source's on-time events for the given UTC days, including `log_source`.

        Only the log data for those days and their grace periods is scanned.
        """
        max_hour_by_date: dict[date, int] = {}
        for day in days:
            for hour in range(24 + grace_hours):
                log_date = day + timedelta(days=hour // 24)
                max_hour_by_date[log_date] = max(
                    hour % 24, max_hour_by_date.get(log_date, 0)
                )
        return (
            self._read(max_hour_by_date)
            .filter(is_in_days("timestamp", days) & is_on_time(grace_hours))
            .selectExpr(*EVENT_COLUMNS, "log_source", *self.added_fields)
        )

    def add_batches(self, df: DataFrame) -> None:
        """Write complete batches, one partition each. Committed batches are never modified.

        Batches are staged first because Spark jobs can't append to one directory concurrently.
        If the move into the log is interrupted, a retry adds only a partial batch's missing rows.
        """
        with TempFolder(self.root, "_incoming") as temp_dir:
            staging_dir = temp_dir / "batches"
            self._append(df, staging_dir)
            uncommitted = []
            for source_hour in staging_dir.glob("log_date=*/log_hour=*/log_source=*"):
                uncommitted += self._move_in(
                    staging_dir, source_hour, temp_dir / "rest"
                )
            run_concurrently(
                temp_dir.spark,
                [(batch / _SUCCESS_MARKER).touch for batch in uncommitted],
            )

    def _append(self, df: DataFrame, root: Location) -> None:
        two_digit_hour = F.lpad(F.col("log_hour").cast("string"), 2, "0")
        df = df.selectExpr(*LOG_COLUMNS, *self.added_fields)
        table = PartitionedTable(
            root, self.columns, LOG_PARTITIONS, file_format=self._format
        )
        table.append(df.withColumn("log_hour", two_digit_hour))

    def _move_in(
        self, staging_dir: Location, source_hour: str, scratch_dir: Location
    ) -> list[Location]:
        """Move staged batches for one source and hour into the log; return the uncommitted ones."""
        pattern = f"{source_hour}/log_batch_id=*"
        committed = map(_parent, self.root.glob(f"{pattern}/{_SUCCESS_MARKER}"))
        batches = set(staging_dir.glob(pattern)).difference(committed)
        if partial_batches := batches.intersection(self.root.glob(pattern)):
            read_batches = partial(
                read_written,
                columns=self.columns,
                folders=partial_batches,
                file_format=self._format,
            )
            self._append(
                read_batches(staging_dir).exceptAll(read_batches(self.root)),
                scratch_dir,
            )
            for file in scratch_dir.glob(f"{pattern}/{_VISIBLE_GLOB}"):
                (scratch_dir / file).move_to(self.root / file)
        (staging_dir / source_hour).merge_into(self.root / source_hour, 1)
        return [self.root / batch for batch in sorted(batches)]

    def _read(self, max_hour_by_date: Mapping[date, int] | None) -> DataFrame:
        return reduce(
            DataFrame.union, (part.read(max_hour_by_date) for part in self._parts)
        )
