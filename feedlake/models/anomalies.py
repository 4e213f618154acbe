"""Detect hours in which the log's event volume or event type mix deviates from the archive.

The heartbeat check passes a feed that has lost half its events or an entire event type. This
module compares every world and hour, per logger and in the merged log, with its baseline volume
and mix, adjusted for game-wide drift. Residuals use a square root transform to stabilise the
variance across busy and quiet hours, and are normalised by the spread of the archive's own hourly
residuals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import HOUR, utc_date
from feedlake.functions.events import EVENT_TYPES, is_event_type
from feedlake.models.volume import WORLD_HOUR_KEYS, hourly_volume, with_baseline_volume
from feedlake.operators.merge import merge_events
from feedlake.operators.ranges import explode_range
from feedlake.sources.scratch import in_small_tasks, materialize

# Standard deviation of the square root of a Poisson count, a lower bound for any feed.
_POISSON_SPREAD = 0.5
# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# Maximum drift factor for an event type's share; larger changes are faults even if they persist.
_MAX_MIX_DRIFT = 3

_ALL_EVENT_TYPES = "all"
# Values of `origin`: the archive, the merged log, or the prefix followed by a logger's name.
_ARCHIVE = "archive"
_MERGED = "merged"
_LOGGER_PREFIX = "logger "
# Sentinel for a null `world_id` in join keys, outside the range of real ids.
_NULL_WORLD_ID = 2**31


def _event_type() -> Column:
    return (
        F.when(is_event_type(*EVENT_TYPES), F.col("event_name"))
        .otherwise("other")
        .alias("kind")
    )


def _compute_expected_counts(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return `n` and `n_expected`, based on `history`, per origin, world, hour and event type.

    The expected total is the hour's baseline volume. The expected count for each event type is its
    historical share of the hour's actual total.
    """
    hour_keys = ["origin", *WORLD_HOUR_KEYS]
    totals = counts.groupBy(*hour_keys).agg(F.sum("n").alias("n_hour"))
    type_totals = history.groupBy("world_id", "kind").agg(F.sum("n").alias("n"))
    shares = type_totals.select(
        "world_id",
        "kind",
        (F.col("n") / F.sum("n").over(Window.partitionBy("world_id"))).alias("share"),
    )
    is_total = F.col("kind") == _ALL_EVENT_TYPES
    actual = F.when(is_total, F.col("n_hour")).otherwise(F.col("n"))
    expected = F.when(is_total, F.col("n_usual")).otherwise(
        F.col("n_hour") * F.col("share")
    )
    return (
        with_baseline_volume(totals, history)
        .withColumn("kind", F.explode(F.lit([_ALL_EVENT_TYPES, *EVENT_TYPES, "other"])))
        .join(counts, [*hour_keys, "kind"], "left")
        .join(shares, ["world_id", "kind"], "left")
        .fillna(0, ["n", "share"])
        .select(*hour_keys, "kind", actual.alias("n"), expected.alias("n_expected"))
    )


def _adjust_for_drift(log_counts: DataFrame) -> DataFrame:
    """Scale `n_expected` by `drift`, the clamped median actual/expected ratio over worlds and days.

    No fault adds volume everywhere, so any overall growth counts as drift. A decline does not.
    """
    ratio = F.coalesce(F.median("ratio"), F.lit(1.0))
    drift = F.when(
        F.col("kind") == _ALL_EVENT_TYPES, F.greatest(ratio, F.lit(1))
    ).otherwise(
        F.least(F.greatest(ratio, F.lit(1 / _MAX_MIX_DRIFT)), F.lit(_MAX_MIX_DRIFT))
    )
    drift_factors = (
        log_counts.filter((F.col("origin") == _MERGED) & ~F.col("is_partial"))
        .groupBy("kind", "world_id", utc_date("hour_start"))
        .agg(F.try_divide(F.sum("n"), F.sum("n_expected")).alias("ratio"))
        .groupBy("kind")
        .agg(drift.alias("drift"))
    )
    return log_counts.join(drift_factors, "kind").withColumn(
        "n_expected", F.expr("n_expected * drift")
    )


def _hourly_counts(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Count events per origin, world, hour and type. Null log timestamps use the logged hour."""
    log = log.withColumn("timestamp", F.coalesce("timestamp", _logged_hour()))
    logger_origin = F.concat(F.lit(_LOGGER_PREFIX), "log_source")
    return (
        hourly_volume(archive, _event_type(), F.lit(_ARCHIVE).alias("origin"))
        .union(hourly_volume(merge_events(log), _event_type(), F.lit(_MERGED)))
        .union(
            hourly_volume(
                log.withColumn("_repeated", F.lit(1)), _event_type(), logger_origin
            )
        )
        .withColumn("world_id", F.coalesce("world_id", F.lit(_NULL_WORLD_ID)))
        .transform(in_small_tasks, log)
    )


def _logged_hour() -> Column:
    return (F.unix_date("log_date").cast("bigint") * 24 + F.col("log_hour")) * HOUR


def _log_time_ranges(log: DataFrame) -> DataFrame:
    """Return the first and last logged hour for each logger and for the merged log."""
    origins = F.array(F.lit(_MERGED), F.concat(F.lit(_LOGGER_PREFIX), "log_source"))
    hours = log.select(F.explode(origins).alias("origin"), _logged_hour().alias("hour"))
    return hours.groupBy("origin").agg(
        F.min("hour").alias("begins"), F.max("hour").alias("ends")
    )


def _build_hourly_grid(time_ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Build a zero count per archived world and hour in range, so that empty hours are scored."""
    worlds = (
        counts.filter(F.col("origin") == _ARCHIVE)
        .agg(F.collect_set("world_id"))
        .scalar()
    )
    hours = explode_range(
        time_ranges, "hour", F.expr(f"begins div {HOUR}"), F.expr(f"ends div {HOUR}")
    )
    return hours.withColumn("worlds", worlds).select(
        F.explode("worlds"),
        F.col("hour") * HOUR,
        F.lit(_ALL_EVENT_TYPES),
        "origin",
        F.lit(0),
    )


def score_log_hours(
    log: DataFrame, archive: DataFrame, threshold: float = 4
) -> DataFrame:
    """Compute anomaly scores per world, hour and `log_source` (null for the merged log).

    `volume_score` is the z-score of the event count against `n_expected`. `mix_score` is the
    z-score of `odd_kind`, the event type furthest from its baseline share. `anomaly` is 'silent',
    'thin', 'flood' or 'mix' if a score reaches the threshold, otherwise null. Hours not logged
    from start to end are marked `is_partial` and are never flagged as 'silent' or 'thin'.
    """
    counts = materialize(_hourly_counts(log, archive))
    time_ranges = materialize(_log_time_ranges(log))
    is_history = F.col("origin") == _ARCHIVE
    zero_filled = counts.union(_build_hourly_grid(time_ranges, counts))
    with_expected = materialize(
        _compute_expected_counts(zero_filled, counts.filter(is_history))
    )
    is_partial = F.expr("hour_start <= begins OR hour_start >= ends")
    log_counts = with_expected.join(time_ranges, "origin").withColumn(
        "is_partial", is_partial
    )

    residual = F.sqrt("n") - F.sqrt("n_expected")
    robust_stddev = F.percentile(F.abs(residual), 0.9) / _Z_SCORE_90
    baseline_spreads = (
        with_expected.filter(is_history)
        .groupBy("world_id", "kind")
        .agg(F.greatest(robust_stddev, F.lit(_POISSON_SPREAD)).alias("spread"))
    )
    is_total = F.col("kind") == _ALL_EVENT_TYPES
    # Events are bursty, so a feed that has grown also has higher variance than the archive.
    growth = F.max(F.when(is_total, F.col("drift"))).over(
        Window.partitionBy("origin", *WORLD_HOUR_KEYS)
    )
    score = residual / F.coalesce("spread", F.lit(_POISSON_SPREAD)) / F.sqrt(growth)
    mix_sort_key = F.when(
        ~is_total & (F.col("score") != 0), F.struct(F.abs("score"), "kind")
    )
    is_low = (F.col("volume_score") <= -threshold) & ~F.col("is_partial")
    log_source = F.when(
        F.col("origin") != _MERGED, F.substr("origin", F.lit(len(_LOGGER_PREFIX) + 1))
    )
    anomaly = (
        F.when(is_low & (F.col("n_events") == 0), "silent")
        .when(is_low, "thin")
        .when(F.col("volume_score") >= threshold, "flood")
        .when(F.abs("mix_score") >= threshold, "mix")
    )
    return (
        _adjust_for_drift(log_counts)
        .join(baseline_spreads, ["world_id", "kind"], "left")
        .withColumn("score", score)
        .groupBy("origin", *WORLD_HOUR_KEYS, "is_partial")
        .agg(
            F.max(F.when(is_total, F.col("n"))).alias("n_events"),
            F.max(F.when(is_total, F.col("n_expected"))).alias("n_expected"),
            F.max(F.when(is_total, F.col("score"))).alias("volume_score"),
            F.max_by("kind", mix_sort_key).alias("odd_kind"),
            F.max_by("score", mix_sort_key).alias("mix_score"),
        )
        .withColumns({"anomaly": anomaly, "is_anomaly": anomaly.isNotNull()})
        .withColumns(
            {"origin": log_source, "world_id": F.col("world_id").try_cast("int")}
        )
        .withColumnRenamed("origin", "log_source")
    )
