"""Message timing audits: missed heartbeats, clock offsets and delivery lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    floor_div,
)
from feedlake.operators.decode import decode_envelopes, is_heartbeat, service_events
from feedlake.operators.ordered import (
    previous_non_null,
    remaining_sum,
    running_sum,
    scan_in_order,
)

LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def find_heartbeat_gaps(
    messages: DataFrame, runs: DataFrame, threshold_seconds: int = MINUTE
) -> DataFrame:
    """Find heartbeat gaps longer than `threshold_seconds`, including at a run's start and end."""
    run_intervals = runs.select(
        "log_source",
        epoch_micros("started_at").alias("start_us"),
        epoch_micros("ended_at").alias("end_us"),
    ).filter("start_us <= end_us")
    # Filter before parsing: in JSON, "heartbeat" can only appear literally or with Unicode escapes.
    text = F.col("value")
    candidates = messages.filter(text.contains("heartbeat") | text.contains("\\u"))
    heartbeats = (
        decode_envelopes(candidates, [])
        .filter(is_heartbeat())
        .withColumn("us", epoch_micros("received_at"))
        .join(run_intervals, "log_source")
        .filter("us BETWEEN start_us AND end_us")
        .select("log_source", "us", F.col("us").alias("heartbeat_us"))
    )
    bounds = run_intervals.select(
        "log_source", F.explode(F.array("start_us", "end_us")).alias("us")
    )
    # Sub-second gaps are never reported, so keep only the first and last timestamp per second.
    buckets = (
        heartbeats.unionByName(bounds, allowMissingColumns=True)
        .groupBy("log_source", floor_div("us", MICROS_PER_SECOND).alias("second"))
        .agg(
            F.min("us").alias("gap_end_us"),
            F.max("us").alias("last_us"),
            F.min("us").eqNullSafe(F.min("heartbeat_us")).alias("recovered"),
        )
    )
    return (
        scan_in_order(
            buckets,
            ["log_source"],
            "second",
            DAY,
            gap_start_us=previous_non_null("last_us"),
        )
        .filter(f"gap_end_us - gap_start_us > {threshold_seconds * MICROS_PER_SECOND}")
        .select("log_source", "gap_start_us", "gap_end_us", "recovered")
    )


def estimate_clock_offsets(messages: DataFrame) -> DataFrame:
    """Estimate the clock offset per logger pair from messages that both received exactly once.

    Each message contributes at most one receipt per logger, so its comparisons are bounded by the
    number of loggers, not messages. Messages are shuffled as SHA-256 digests. The median is exact.
    """
    receipts = (
        messages.filter("value IS NOT NULL")
        .groupBy(F.unhex(F.sha2("value", 256)).alias("text"), "log_source")
        .agg(F.count("*").alias("n"), F.min("received_at").alias("received_at"))
        .filter("n = 1")
        .withColumn("us", epoch_micros("received_at"))
        .groupBy("text")
        .agg(F.collect_list(F.struct("log_source", "us")).alias("heard"))
    )
    pair_cols = ["source_a", "source_b"]
    histogram = (
        receipts.select("heard", F.inline("heard").alias("source_a", "us_a"))
        .select("source_a", "us_a", F.inline("heard").alias("source_b", "us_b"))
        .filter("source_a < source_b")
        .groupBy(*pair_cols, (F.col("us_b") - F.col("us_a")).alias("offset"))
        .agg(F.count("*").alias("n"))
    )
    cumulative_counts = {"at_most": running_sum("n"), "at_least": remaining_sum("n")}
    at_or_above_median = F.col("at_most") >= F.col("at_least") - F.col("n")
    return (
        scan_in_order(
            histogram, pair_cols, "offset", MICROS_PER_SECOND, **cumulative_counts
        )
        .groupBy(*pair_cols)
        .agg(
            F.sum("n").alias("n_shared"),
            F.min(F.when(at_or_above_median, F.col("offset"))).alias("median_us"),
            F.min("offset").alias("min_us"),
            F.max("offset").alias("max_us"),
        )
    )


def estimate_delivery_lag(messages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate quantiles of event-to-receipt lag (ms) per logger and world."""
    event_time_ms = F.col("timestamp").cast("bigint") * 1000
    lag_ms = floor_div(epoch_micros("received_at"), 1000) - event_time_ms
    quantiles = F.percentile_approx(
        lag_ms, list(LAG_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        service_events(messages, ["timestamp", "world_id"])
        .filter("timestamp IS NOT NULL")
        .groupBy("log_source", "world_id")
        .agg(
            F.count("*").alias("n_events"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )
