"""Audits of logger outages and their causes, based on the batch health table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.events import EXPECTED_WORLDS
from feedlake.operators.health import (
    BAD_BATCH_LIMIT,
    BATCH_KEY,
    has_too_many_missing_worlds,
    missing_world_ids,
    with_bad_streak,
)
from feedlake.operators.ordered import (
    next_non_null,
    running_max,
    running_sum,
    scan_in_order,
)
from feedlake.sources.scratch import materialize


def find_missing_worlds(health: DataFrame) -> DataFrame:
    """Find expected worlds missing from each batch, flagging those another logger saw meanwhile.

    Avoids a pairwise join of batches. A world counts as seen elsewhere if any batch containing it
    starts before this batch ends and ends after this batch starts.
    """
    batches = materialize(
        health.select(*BATCH_KEY, "batch_start", "batch_end", "seen_worlds")
    )
    last_second = F.col("batch_end") - 1
    seen_until = F.when(
        F.array_contains("seen_worlds", F.col("world_id")), F.col("batch_end")
    )
    bounds = (
        batches.withColumn("world_id", F.explode(F.lit(list(EXPECTED_WORLDS))))
        .withColumn("second", F.explode(F.array("batch_start", last_second)))
        .groupBy("world_id", "second")
        .agg(F.max(seen_until).alias("seen_until"))
    )
    coverage = scan_in_order(
        bounds, ["world_id"], "second", heard_until=running_max("seen_until")
    )
    seen_elsewhere = F.coalesce(
        F.col("heard_until") > F.col("batch_start"), F.lit(False)
    )
    return (
        batches.withColumn("world_id", F.explode(missing_world_ids()))
        .withColumn("second", last_second)
        .join(coverage, ["world_id", "second"])
        .select(
            *BATCH_KEY, "world_id", "batch_end", seen_elsewhere.alias("seen_elsewhere")
        )
    )


def find_bad_batch_streaks(
    health: DataFrame, bad_limit: int = BAD_BATCH_LIMIT
) -> DataFrame:
    """Find each logger's streaks of consecutive bad batches, with counts by cause."""
    first_batch = F.col("log_batch_id") - F.col("bad_streak") + 1
    return (
        with_bad_streak(health)
        .filter("is_bad")
        .groupBy("log_source", first_batch.alias("first_batch"))
        .agg(
            F.max("log_batch_id").alias("last_batch"),
            F.count("*").alias("n_batches"),
            F.count_if(~F.col("has_heartbeat")).alias("n_no_heartbeat"),
            F.count_if(has_too_many_missing_worlds()).alias("n_worlds_missing"),
            F.count_if(F.col("n_messages") == 0).alias("n_empty"),
            (F.count("*") >= bad_limit).alias("would_stop"),
        )
    )


def simulate_bad_batch_limits(
    health: DataFrame, runs: DataFrame, max_limit: int = 2 * BAD_BATCH_LIMIT
) -> DataFrame:
    """Compute each run's stopping point and resulting data loss for limits up to `max_limit`."""
    later_batches = (
        Window.partitionBy("log_source")
        .orderBy(F.desc("log_batch_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stop_point = F.struct(
        F.col("log_batch_id").alias("trip_batch"),
        F.col("batch_end").alias("trip_time"),
        F.count_if(~F.col("is_bad")).over(later_batches).alias("n_good_after"),
        F.sum("n_messages").over(later_batches).alias("n_messages_after"),
    )
    first_stop_points = (
        with_bad_streak(health)
        .select(
            "log_source",
            F.col("bad_streak").alias("bad_limit"),
            stop_point.alias("trip"),
        )
        .groupBy("log_source", "bad_limit")
        .agg(F.min("trip").alias("trip"))
    )
    limits = F.explode(F.sequence(F.lit(1), F.lit(max_limit)))
    return (
        runs.select("log_source", limits.alias("bad_limit"))
        .join(first_stop_points, ["log_source", "bad_limit"], "left")
        .select("log_source", "bad_limit", "trip.*")
        .fillna(0, ["n_good_after", "n_messages_after"])
    )


def find_coverage_gaps(health: DataFrame) -> DataFrame:
    """Find intervals not covered by any good batch, with the number of loggers active in each."""
    run_window = Window.partitionBy("log_source")
    is_good = (~F.col("is_bad")).cast("int")
    is_first = (F.col("log_batch_id") == F.min("log_batch_id").over(run_window)).cast(
        "int"
    )
    is_last = (F.col("log_batch_id") == F.max("log_batch_id").over(run_window)).cast(
        "int"
    )
    counters = ("good_begun", "good_ended", "runs_begun", "runs_ended")
    boundary_counts = (
        health.withColumns({"good": is_good, "is_first": is_first, "is_last": is_last})
        .selectExpr(
            "stack(2, batch_start, good, 0, is_first, 0, batch_end, 0, good, 0, is_last)"
        )
        .toDF("second", *counters)
        .groupBy("second")
        .agg(*(F.sum(name).alias(name) for name in counters))
    )
    timeline = scan_in_order(
        boundary_counts,
        [],
        "second",
        until=next_non_null("second"),
        **{name: running_sum(name) for name in counters},
    )
    # No good batch starts during a gap, so the running count of starts serves as its group key.
    return (
        timeline.filter("good_begun = good_ended AND until IS NOT NULL")
        .groupBy("good_begun")
        .agg(
            F.min("second").alias("start_ts"),
            F.max("until").alias("end_ts"),
            (F.max("runs_begun") - F.min("runs_ended")).alias("n_runs"),
        )
        .drop("good_begun")
    )
