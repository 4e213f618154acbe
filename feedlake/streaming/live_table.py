"""Incrementally maintained tables that stay exact with arbitrarily late data.

Spark's stateful operators require either a watermark, which drops late rows, or unbounded state.
Events here can arrive days late, so state is stored in files instead: each micro-batch is reduced
to partial aggregates over short event-time periods, and the affected results are recomputed from
them. Executors hold no state between micro-batches.

Each partition covers a span of periods within a day. A backlog is written as whole-day spans, and
a trigger that updates a span splits it around the affected periods. A live stream therefore
rewrites only the last few minutes, regardless of how much of the day is already stored.
"""

from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlake.functions.epoch import DAY, MINUTE, day_start, floor_to, utc_date
from feedlake.session import cached, small_tasks
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable, parse_partition_value
from feedlake.sources.tables import empty_dataframe, read_written

PERIOD_SECONDS = 5 * MINUTE

_SPAN_FOLDER = ("date", "span")


def start_stream(
    stream: DataFrame,
    on_micro_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query triggered every `interval_seconds`, or `availableNow` if None."""
    writer = stream.writeStream.foreachBatch(on_micro_batch)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start(checkpointLocation=str(checkpoint / "stream"))


def _span_start(folder: str) -> int:
    """Return a partition's span start in epoch seconds. A span ends where the next one starts."""
    return int(parse_partition_value(folder, "span"))


def _partitions_for_dates(table: PartitionedTable, days: Collection[date]) -> list[str]:
    return [folder for day in days for folder in table.folders(date=day)]


def _periods_by_day(summary: DataFrame) -> dict[date, list[int]]:
    return dict(
        summary.groupBy(utc_date("period")).agg(F.collect_set("period")).collect()
    )


def _recompute_span_starts(
    existing: set[int], affected: Mapping[date, list[int]]
) -> set[int]:
    """Split the existing spans that contain an affected period and return the resulting starts."""
    starts = sorted(existing.union(map(day_start, affected)))
    periods = sorted(
        period for day_periods in affected.values() for period in day_periods
    )
    boundaries = set()
    for start, group in groupby(
        periods, lambda period: starts[bisect_right(starts, period) - 1]
    ):
        if start in existing:
            updated = list(group)
            boundaries |= {start} | (
                {updated[0], updated[len(updated) // 2], updated[-1], updated[-1] + 1}
                - existing
            )
    return boundaries


def _span_lookup_sql(boundaries: Sequence[int]) -> str:
    """Build SQL that binary-searches sorted `boundaries` for the last one at or before `period`."""
    if not boundaries:
        return "bigint(NULL)"
    if len(boundaries) == 1:
        return f"if(period >= {boundaries[0]}L, {boundaries[0]}L, NULL)"
    mid = len(boundaries) // 2
    return f"if(period < {boundaries[mid]}L, {_span_lookup_sql(boundaries[:mid])}, {_span_lookup_sql(boundaries[mid:])})"


def _assign_spans(rows: DataFrame, boundaries: Collection[int] = ()) -> DataFrame:
    span = F.greatest(
        floor_to("period", DAY), F.expr(_span_lookup_sql(sorted(boundaries)))
    )
    return rows.withColumns({"date": utc_date("period"), "span": span})


@dataclass(frozen=True)
class LiveTable:
    """The definition of a continuously updated table.

    `narrow` filters and projects the input. It is applied to the stream itself, because operations
    on a micro-batch are not pushed down to the source. `summarize` reduces a micro-batch to partial
    aggregates with a `period` column, the period's start in epoch seconds. `combine` merges all
    partial aggregates for a set of periods into output rows. `present` is applied at read time,
    for logic that crosses periods. The table is partitioned by `partitions`, then date and span.
    """

    narrow: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows.drop("date")
    partitions: Sequence[str] = ()
    order: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def start(
        self,
        stream: DataFrame,
        table: Location,
        checkpoint: Location,
        interval_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start a query that updates `table` from `stream`; the table must have no other writer.

        The table and the partial aggregates are written from the same rows. The partial aggregates
        are committed last, partitioned by micro-batch ID. A retried micro-batch either starts over
        from the previous aggregates, or finds its own and only recomputes their output rows, so a
        restart neither loses nor duplicates data.
        """
        summary_schema, schema = self._schemas(stream)
        partials = PartitionedTable(
            checkpoint / "partials", summary_schema, [*_SPAN_FOLDER, "micro_batch"]
        )
        partition_cols = [*self.partitions, *_SPAN_FOLDER]
        output = PartitionedTable(
            table, schema, partition_cols, self.order, **self.write_options
        )

        def filter_by_micro_batch(micro_batch_id: int, folders: list[str]) -> list[str]:
            return [
                name
                for name in folders
                if name.endswith(f"/micro_batch={micro_batch_id}")
            ]

        def merge_summary(summary: DataFrame, micro_batch_id: int) -> None:
            # A new table has no spans to split or replace, so skip the extra pass over its backlog.
            is_new = not (table.exists() or partials.root.exists())
            affected = {} if is_new else _periods_by_day(summary)
            existing_folders = _partitions_for_dates(partials, affected)
            span_starts = set(map(_span_start, existing_folders))

            def write_output(rows: DataFrame, boundaries: set[int]) -> None:
                unchanged = span_starts - boundaries
                stale = [
                    name
                    for name in _partitions_for_dates(output, affected)
                    if _span_start(name) not in unchanged
                ]
                output.replace(
                    _assign_spans(self.combine(rows), boundaries), drop=stale
                )

            if committed := filter_by_micro_batch(micro_batch_id, existing_folders):
                write_output(partials.read(committed), set(map(_span_start, committed)))
            elif affected or is_new:
                boundaries = _recompute_span_starts(span_starts, affected)
                to_replace = [
                    folder
                    for folder in existing_folders
                    if _span_start(folder) in boundaries
                ]
                rows = _assign_spans(
                    partials.read(to_replace).unionByName(_assign_spans(summary)),
                    boundaries,
                )
                with partials.replacing(
                    rows.withColumn("micro_batch", F.lit(micro_batch_id)), to_replace
                ):
                    write_output(rows, boundaries)

        def process_micro_batch(rows: DataFrame, micro_batch_id: int) -> None:
            partials.recover()
            output.recover()
            # Persist to disk so a backlog's summary takes no memory from the tasks that combine it.
            with cached(self.summarize(rows), StorageLevel.DISK_ONLY) as summary:
                merge_summary(summary, micro_batch_id)

        return start_stream(
            self.narrow(stream), process_micro_batch, checkpoint, interval_seconds
        )

    def catch_up(
        self, stream: DataFrame, table: Location, checkpoint: Location
    ) -> DataFrame:
        """Process all available input and return the up-to-date table."""
        with small_tasks(stream.sparkSession):
            query = self.start(stream, table, checkpoint)
            _, schema = self._schemas(stream)
            query.awaitTermination()
        return self.present(read_written(table, schema).drop("period", "span"))

    def _schemas(self, stream: DataFrame) -> tuple[StructType, StructType]:
        summary = self.summarize(
            self.narrow(empty_dataframe(stream.sparkSession, stream.schema))
        )
        return (
            _assign_spans(summary).schema,
            _assign_spans(self.combine(summary)).schema,
        )
