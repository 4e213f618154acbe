"""Audits of the events retained and dropped by compaction's late-arrival cutoff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import utc_date
from feedlake.operators.merge import count_per_source, merge_events
from feedlake.operators.packing import PACKED_COLUMNS, pack
from feedlake.schema import EVENT_COLUMNS
from feedlake.sources.event_log import GRACE_HOURS, hours_into_event_day, is_on_time
from feedlake.sources.scratch import in_small_tasks

GRACE_HOUR_OPTIONS = (0, 1, 2, 3, 6, 12, 24, 48)


def reconcile_log_counts(log: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Break down each event date's log row count into early, late, kept and redundant rows."""
    arrival_conditions = {
        "n_early": hours_into_event_day() < 0,
        "n_late": hours_into_event_day() >= 24 + grace_hours,
        "n_on_time": is_on_time(grace_hours),
    }
    sums = [F.sum(name).alias(name) for name in ("n_logged", *arrival_conditions)]
    return (
        count_per_source(pack(log), PACKED_COLUMNS, **arrival_conditions)
        .withColumnRenamed("_repeated", "n_logged")
        .groupBy(*PACKED_COLUMNS)
        .agg(*sums, F.max("n_on_time").alias("kept"))
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            *sums,
            F.expr("count_if(kept > 0) AS n_distinct"),
            F.sum("kept").alias("n_kept"),
        )
        .withColumn("n_redundant", F.col("n_on_time") - F.col("n_kept"))
        .drop("n_on_time")
        .transform(in_small_tasks, log)
    )


def lost_events(log: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Return events for which the cutoff retains fewer occurrences than some logger recorded."""
    return (
        merge_events(
            log.filter("timestamp IS NOT NULL"), n_kept=is_on_time(grace_hours)
        )
        .filter("n_kept < _repeated")
        .select(
            *EVENT_COLUMNS,
            utc_date("timestamp").alias("date"),
            F.col("_repeated").alias("n_total"),
            "n_kept",
        )
        .transform(in_small_tasks, log)
    )


def completeness_by_grace(
    log: DataFrame, choices: Sequence[int] = GRACE_HOUR_OPTIONS
) -> DataFrame:
    """Compute the fraction of events retained per world and grace period, in a single merge."""
    on_time_conditions = {f"kept_{hours}": is_on_time(hours) for hours in choices}
    counts = F.map_from_arrays(
        F.lit(list(choices)), F.array(*map(F.sum, on_time_conditions))
    )
    return (
        merge_events(log.filter("timestamp IS NOT NULL"), **on_time_conditions)
        .groupBy("world_id")
        .agg(counts.alias("kept"), F.sum("_repeated").alias("n_total"))
        .select("world_id", F.explode("kept").alias("grace_hours", "n_kept"), "n_total")
        .withColumn("completeness", F.col("n_kept") / F.col("n_total"))
        .transform(in_small_tasks, log)
    )
