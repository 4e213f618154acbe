"""Batch schedules and health checks for logger runs.

A run commits at intervals aligned to the epoch. A batch is bad if it has no heartbeat or lacks
several of the expected worlds, and a streak of bad batches means that the connection is dead.
Batch tables have one row per run and interval, regardless of message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import epoch_seconds, floor_div, floor_to
from feedlake.functions.events import EXPECTED_WORLDS
from feedlake.operators.decode import decode_envelopes, is_heartbeat, is_service_event
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.ranges import explode_range

# Commit interval, missing worlds that make a batch bad, and consecutive bad batches that end a run.
DEFAULT_INTERVAL_SECONDS = 60
MISSING_WORLDS_LIMIT = 2
BAD_BATCH_LIMIT = 5

BATCH_KEY = ["log_source", "log_batch_id"]


def batch_id_at(seconds: Column) -> Column:
    """Return the batch ID for an epoch timestamp. The row must be joined with `run_schedules`."""
    return floor_div(seconds - F.col("origin"), F.col("interval")) + 1


def _batch_columns(batch_id: Column) -> list[Column]:
    batch_end = F.col("origin") + batch_id * F.col("interval")
    return [
        batch_id.try_cast("int").alias("log_batch_id"),
        batch_end.alias("batch_end"),
    ]


def run_schedules(
    runs: DataFrame, default_interval: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Return each run's `interval`, first batch start time (`origin`) and `last_batch`."""
    run_interval = F.col("interval_seconds")
    interval = (
        F.when(run_interval > 0, run_interval)
        .otherwise(default_interval)
        .cast("bigint")
    )
    return (
        runs.withColumn("interval", interval)
        .withColumn("origin", floor_to(epoch_seconds("started_at"), F.col("interval")))
        .withColumn("last_batch", batch_id_at(epoch_seconds("ended_at")))
        .select("log_source", "interval", "origin", "last_batch")
    )


def scheduled_batches(
    schedules: DataFrame, after: Column | None = None, until: Column | None = None
) -> DataFrame:
    """Generate every batch of every run, including empty ones, with `batch_start` and `batch_end`.

    `after` (exclusive) and `until` (inclusive) bound `batch_end`, in epoch seconds. Null bounds
    are ignored.
    """
    first_batch = F.lit(1)
    last_batch = F.col("last_batch")
    if after is not None:
        first_batch = F.greatest(first_batch, batch_id_at(after))
    if until is not None:
        last_batch = F.least(last_batch, batch_id_at(until) - 1)
    return (
        explode_range(schedules, "number", first_batch, last_batch)
        .select("log_source", "interval", *_batch_columns(F.col("number")))
        .selectExpr(*BATCH_KEY, "batch_end - `interval` AS batch_start", "batch_end")
    )


def assign_batches(
    df: DataFrame, schedules: DataFrame, *schedule_cols: str
) -> DataFrame:
    """Add `log_batch_id` and `batch_end` of the batch that contains each row's `received_at`.

    Rows outside every batch are dropped. `schedule_cols` are extra `schedules` columns to include.
    """
    batch_id = batch_id_at(epoch_seconds("received_at"))
    return (
        df.join(schedules, "log_source")
        .filter(batch_id.between(1, F.col("last_batch")))
        .select(*df.columns, *_batch_columns(batch_id), *schedule_cols)
    )


def missing_world_ids() -> Column:
    """Return the expected worlds that are missing from a batch's `seen_worlds`."""
    return F.array_except(F.lit(list(EXPECTED_WORLDS)), "seen_worlds")


def has_too_many_missing_worlds() -> Column:
    """Check whether a batch is missing more worlds than an idle server would account for."""
    return F.col("n_missing") >= MISSING_WORLDS_LIMIT


def compute_batch_health(batches: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Add message statistics and an `is_bad` flag to each batch.

    `envelopes` must be decoded with `keep_unreadable` and include the batch key.
    """
    envelope_flags = envelopes.select(
        *BATCH_KEY,
        "world_id",
        (F.coalesce("position", F.lit(0)) == 0).alias("begins_message"),
        is_service_event().alias("is_event"),
        is_heartbeat().alias("is_heartbeat"),
    )
    # Union the batches with the envelopes so that one aggregation also covers empty batches.
    return (
        envelope_flags.unionByName(batches, allowMissingColumns=True)
        .groupBy(*BATCH_KEY)
        .agg(
            F.max("batch_start").alias("batch_start"),
            F.max("batch_end").alias("batch_end"),
            F.count_if("begins_message").alias("n_messages"),
            F.count_if("is_event").alias("n_events"),
            (F.count_if("is_heartbeat") > 0).alias("has_heartbeat"),
            F.sort_array(F.collect_set("world_id")).alias("seen_worlds"),
        )
        .filter("batch_end IS NOT NULL")
        .withColumn("n_missing", F.size(missing_world_ids()))
        .withColumn("is_bad", ~F.col("has_heartbeat") | has_too_many_missing_worlds())
    )


def compute_run_health(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the health of every batch of the given runs from their stored messages."""
    schedules = run_schedules(runs)
    envelopes = decode_envelopes(messages, ["world_id"], keep_unreadable=True)
    batched_envelopes = assign_batches(envelopes, broadcast_if_small(schedules))
    return compute_batch_health(scheduled_batches(schedules), batched_envelopes)


def with_bad_streak(
    health: DataFrame, previous_good_id: Column | None = None
) -> DataFrame:
    """Add `bad_streak`, the number of consecutive bad batches ending at this one (0 if it is good).

    If `health` continues earlier batches, `previous_good_id` is the last good batch among those.
    """
    window = Window.partitionBy("log_source").orderBy("log_batch_id")
    last_good_id = F.max(F.when(~F.col("is_bad"), F.col("log_batch_id"))).over(window)
    last_good_id = F.coalesce(last_good_id, F.lit(previous_good_id), F.lit(0))
    return health.withColumn("bad_streak", F.col("log_batch_id") - last_good_id)
