"""Replay a stored feed capture, producing its loggers' output regardless of read order.

The stream only stages decoded messages, keyed by run and batch. Batches are closed afterwards,
up to the point where their own run's input is known to be complete. The outcome for a message
therefore never depends on when it is read, or on another logger's clock.
"""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import HOUR, floor_to
from feedlake.operators.health import (
    DEFAULT_INTERVAL_SECONDS,
    assign_batches,
    run_schedules,
    scheduled_batches,
)
from feedlake.operators.joins import broadcast_if_small
from feedlake.schema import MESSAGE_SCHEMA
from feedlake.session import small_tasks
from feedlake.sources.partitioned import PartitionedTable, parse_partition_value
from feedlake.sources.tables import micro_batch_bytes, empty_dataframe
from feedlake.streaming.live_table import start_stream
from feedlake.streaming.recorder import Recorder

logger = logging.getLogger(__name__)

END_OF_TIME = 2**53

# Staged envelopes are partitioned by period, the hour in which their batch ends.
# Late rows go to this sentinel period, which is never closed.
_LATE_ROWS_PERIOD = END_OF_TIME


def _parse_period(folder: str) -> int:
    return int(parse_partition_value(folder, "period"))


class Replay:
    """Replays logger `runs` into a recorder. Resumable from the recorder's checkpoint.

    `interval_seconds` is the default for runs that do not specify an interval.
    """

    def __init__(
        self,
        runs: DataFrame,
        recorder: Recorder,
        interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    ):
        self._spark = runs.sparkSession
        self._recorder = recorder
        self._schedules = run_schedules(runs, interval_seconds)
        schema = self._envelopes(
            empty_dataframe(self._spark, MESSAGE_SCHEMA), self._runs()
        ).schema
        staging_dir = recorder.checkpoint / "waiting"
        self._waiting = PartitionedTable(staging_dir, schema, ["period", "micro_batch"])

    def read(self, messages: DataFrame) -> None:
        """Stage all available messages from a stream of `log_source`, `received_at` and `value`."""
        projected = messages.select("log_source", "received_at", "value")
        stage_batch = partial(self._set_aside, broadcast_if_small(self._runs()))
        with small_tasks(messages.sparkSession):
            start_stream(
                projected, stage_batch, self._recorder.checkpoint
            ).awaitTermination()

    def close(self, complete_until: Column | int = END_OF_TIME) -> None:
        """Commit the batches that end at or before `complete_until`, in chunks of bounded size.

        `complete_until` is a watermark: the epoch second before which all messages have been read.
        It may be an expression over `log_source`, null for a run whose progress is unknown. By
        default the capture is assumed to be complete.
        """
        watermark = F.coalesce(F.lit(complete_until), F.lit(-END_OF_TIME))
        runs = self._runs()
        closed_until = F.col("closed_until")
        due_batches = scheduled_batches(runs, closed_until, watermark)
        open_batches = scheduled_batches(runs, F.greatest(closed_until, watermark))
        batch_ends = due_batches.selectExpr("batch_end AS due", "NULL AS later")
        batch_ends = batch_ends.union(open_batches.selectExpr("NULL", "batch_end"))
        first_due, last_due, first_open = batch_ends.agg(
            F.min("due"), F.max("due"), F.min("later")
        ).first()
        folders = self._waiting.folders()
        if first_due is not None:
            due_folders = [
                folder
                for folder in folders
                if first_due - HOUR < _parse_period(folder) <= last_due
            ]
            for chunk, chunk_end in self._steps(due_folders):
                batches = scheduled_batches(
                    self._runs(), closed_until, F.least(watermark, F.lit(chunk_end))
                )
                self._recorder.commit(batches, self._waiting.read(chunk))
        open_from = END_OF_TIME if first_open is None else first_open
        self._waiting.retire(
            [name for name in folders if _parse_period(name) + HOUR <= open_from]
        )

    def stragglers(self) -> DataFrame:
        """Return late envelopes, read after their batch was closed and became immutable."""
        return self._waiting.read(self._waiting.folders(period=_LATE_ROWS_PERIOD)).drop(
            "period"
        )

    def _runs(self) -> DataFrame:
        return self._schedules.join(self._recorder.closed_runs(), "log_source", "left")

    def _envelopes(self, messages: DataFrame, runs: DataFrame) -> DataFrame:
        is_closed = F.col("batch_end") <= F.col("closed_until")
        period = F.when(is_closed, _LATE_ROWS_PERIOD).otherwise(
            floor_to("batch_end", HOUR)
        )
        batched_messages = assign_batches(messages, runs, "closed_until")
        return self._recorder.decode(
            batched_messages.select(
                "log_source", "log_batch_id", "value", period.alias("period")
            )
        )

    def _set_aside(
        self, runs: DataFrame, messages: DataFrame, micro_batch_id: int
    ) -> None:
        envelopes = self._envelopes(messages, runs).withColumn(
            "micro_batch", F.lit(micro_batch_id)
        )
        new_folders = self._waiting.add(envelopes, clustered=True)
        if late_folders := [
            folder
            for folder in new_folders
            if _parse_period(folder) == _LATE_ROWS_PERIOD
        ]:
            n_late = self._waiting.read(late_folders).count()
            logger.warning(
                "%d envelopes of closed batches are kept as stragglers", n_late
            )

    def _steps(self, folders: list[str]) -> Iterator[tuple[list[str], int]]:
        """Yield chunks of partition folders, each with the last batch end it covers.

        A chunk is roughly the size of a micro-batch and never splits a period.
        """
        chunk = []
        remaining_bytes = micro_batch_bytes(self._spark)
        for folder in sorted(folders, key=_parse_period):
            if remaining_bytes <= 0 and _parse_period(folder) > _parse_period(
                chunk[-1]
            ):
                yield chunk, _parse_period(folder) - 1
                chunk = []
                remaining_bytes = micro_batch_bytes(self._spark)
            chunk.append(folder)
            remaining_bytes -= (self._waiting.root / folder).size()
        yield chunk, END_OF_TIME


def replay(
    messages: DataFrame,
    runs: DataFrame,
    recorder: Recorder,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> None:
    """Read a full capture, resuming after a restart if needed, and commit all batches."""
    job = Replay(runs, recorder, interval_seconds)
    job.read(messages)
    job.close()
