"""Fault injection: crash the logger at critical points to verify recovery after a restart."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.health import (
    BAD_BATCH_LIMIT,
    BATCH_KEY,
    compute_run_health,
    with_bad_streak,
)
from feedlake.schema import MESSAGE_SCHEMA
from feedlake.session import small_tasks
from feedlake.sources.event_log import EventLog
from feedlake.sources.files import Location
from feedlake.sources.tables import micro_batch_bytes, stream_files
from feedlake.streaming.recorder import Recorder
from feedlake.streaming.replay import Replay, replay


class DrillCrash(Exception):
    """Raised to simulate a crash of the logger process."""


def stream_in_micro_batches(messages: DataFrame, input_dir: Location) -> DataFrame:
    """Write messages to files out of time order, and stream at most half per micro-batch."""
    bucketed = messages.withColumn(
        "delivery", F.pmod(F.xxhash64("message_id"), F.lit(2))
    )
    with small_tasks(messages.sparkSession):
        bucketed.write.partitionBy("delivery").parquet(input_dir.path)
    max_bytes = min(input_dir.size() // 2 + 1, micro_batch_bytes(input_dir.spark))
    return stream_files(
        input_dir, f"{MESSAGE_SCHEMA}, delivery int", max_bytes=max_bytes
    )


def crash_while_reading(
    messages: DataFrame, runs: DataFrame, recorder: Recorder
) -> None:
    """Replay a stream and crash after storing the first micro-batch, before Spark commits it."""

    class CrashingReplay(Replay):
        def _set_aside(
            self, runs: DataFrame, messages: DataFrame, micro_batch_id: int
        ) -> None:
            super()._set_aside(runs, messages, micro_batch_id)
            raise DrillCrash

    try:
        CrashingReplay(runs, recorder).read(messages)
    except StreamingQueryException as error:
        if DrillCrash.__name__ not in str(error):
            raise


def is_largest_batch(messages: DataFrame, runs: DataFrame) -> Column:
    """Return a predicate for the batch with the most events among those the logger will write."""
    stop_batch_id = F.min(
        F.when(F.col("bad_streak") == BAD_BATCH_LIMIT, F.col("log_batch_id"))
    )
    batches_by_size = (
        with_bad_streak(compute_run_health(messages, runs))
        .withColumn("stop", stop_batch_id.over(Window.partitionBy("log_source")))
        .filter("stop IS NULL OR log_batch_id <= stop")
        .orderBy(F.desc("n_events"), *BATCH_KEY)
        .select(*BATCH_KEY)
    )
    source, batch_id = batches_by_size.first() or (None, None)
    return F.col("log_source").eqNullSafe(source) & F.col("log_batch_id").eqNullSafe(
        batch_id
    )


def crash_while_writing(
    messages: DataFrame,
    runs: DataFrame,
    checkpoint: Location,
    log: Location,
    is_target: Column,
) -> None:
    """Replay a stream and crash after writing half of the target batch to its partition."""

    class CrashingLog(EventLog):
        def add_batches(self, rows: DataFrame) -> None:
            target_rows = rows.filter(is_target)
            n_rows, batch_id = target_rows.agg(
                F.count("*"), F.min("log_batch_id")
            ).first()
            super().add_batches(
                rows.filter(F.col("log_batch_id") < batch_id) if n_rows else rows
            )
            if n_rows:
                self._append(target_rows.limit(n_rows // 2), self.root)
                raise DrillCrash

    with suppress(DrillCrash):
        replay(messages, runs, Recorder(checkpoint, CrashingLog(log.spark, log)))
