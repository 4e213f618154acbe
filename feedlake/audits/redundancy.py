"""Audits of each redundant logger's contribution to the merged log.

Most of these audits depend only on an event's occurrence count per logger. Billions of events
share a few such coverage patterns, so the log is first aggregated to one row per pattern.
"""

from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import HOUR, floor_to
from feedlake.functions.events import sum_if
from feedlake.operators.merge import count_packed_per_source
from feedlake.operators.packing import PACKED_COLUMNS, event_hash
from feedlake.operators.ranges import explode_range
from feedlake.session import small_tasks_for
from feedlake.sources.scratch import in_small_tasks, materialize

_CANDIDATES_PER_STEP = 100
_LOGGER_BLOCKS = 64


def _hour_start() -> Column:
    return floor_to("timestamp", HOUR).alias("hour_start")


def count_source_coverage(log: DataFrame, *group_cols: Column) -> DataFrame:
    """Count events (`n_events`) by `group_cols` and coverage pattern (`holders`).

    `holders` has one (log_source, copies) entry per logger that recorded the event, so its size is
    bounded by the number of loggers, regardless of the event's row count.
    """
    source_counts = F.collect_list(
        F.struct("log_source", F.col("_repeated").alias("copies"))
    )
    return (
        count_packed_per_source(log)
        .select("*", event_hash())
        .groupBy("event_hash", *PACKED_COLUMNS)
        .agg(F.sort_array(source_counts).alias("holders"))
        .groupBy(*group_cols, "holders")
        .agg(F.count("*").alias("n_events"))
    )


def _materialize_coverage(log: DataFrame, *group_cols: Column) -> DataFrame:
    with small_tasks_for(log):
        return materialize(count_source_coverage(log, *group_cols))


def _explode_holders(coverage: DataFrame) -> DataFrame:
    return coverage.select("*", F.inline("holders"))


def _max_copies(source_counts: Column) -> Column:
    return F.coalesce(F.array_max(source_counts["copies"]), F.lit(0))


def _marginal_gain(baseline: Column) -> Column:
    """Sum the occurrences that the row's logger adds beyond the loggers in `baseline`."""
    return F.sum(
        F.greatest(F.col("copies") - _max_copies(baseline), F.lit(0))
        * F.col("n_events")
    )


def hourly_completeness(log: DataFrame) -> DataFrame:
    """Compute the fraction of merged events that each active logger recorded per hour and world."""
    timestamped = log.filter("timestamp IS NOT NULL")
    coverage = _materialize_coverage(timestamped, _hour_start(), F.col("world_id"))
    recorded = (
        _explode_holders(coverage)
        .groupBy("hour_start", "log_source", "world_id")
        .agg(F.sum(F.col("copies") * F.col("n_events")).alias("n_held"))
    )
    merged = coverage.groupBy("hour_start", "world_id").agg(
        F.sum(_max_copies(F.col("holders")) * F.col("n_events")).alias("n_merged")
    )
    expected = (
        recorded.select("hour_start", "log_source")
        .distinct()
        .join(merged, "hour_start")
    )
    return (
        expected.unionByName(recorded, allowMissingColumns=True)
        .groupBy("hour_start", "log_source", "world_id")
        .agg(
            F.coalesce(F.max("n_held"), F.lit(0)).alias("n_held"),
            F.max("n_merged").alias("n_merged"),
        )
        .withColumn("completeness", F.col("n_held") / F.col("n_merged"))
    )


def pairwise_overlap(log: DataFrame) -> DataFrame:
    """Compute shared and exclusive occurrence counts and Jaccard similarity per logger pair."""
    coverage = _materialize_coverage(log)
    shared_counts = (
        coverage.select("*", F.inline("holders").alias("source_a", "copies_a"))
        .select("*", F.inline("holders").alias("source_b", "copies_b"))
        .filter("source_a < source_b")
        .groupBy("source_a", "source_b")
        .agg(F.sum(F.least("copies_a", "copies_b") * F.col("n_events")).alias("n_both"))
    )
    # One row per logger. A blocked self-join generates all pairs, including those with no overlap.
    totals = (
        _explode_holders(coverage)
        .groupBy("log_source")
        .agg(F.expr("sum(copies * n_events)"))
    )
    block = F.pmod(F.xxhash64("source_a"), F.lit(_LOGGER_BLOCKS))
    left = totals.toDF("source_a", "rows_a").withColumn("block", block)
    right = totals.toDF("source_b", "rows_b")
    n_both = F.coalesce("n_both", F.lit(0))
    return (
        explode_range(right, "block", F.lit(0), F.lit(_LOGGER_BLOCKS - 1))
        .join(left, "block")
        .filter("source_a < source_b")
        .join(shared_counts, ["source_a", "source_b"], "left")
        .select(
            "source_a",
            "source_b",
            n_both.alias("n_both"),
            (F.col("rows_a") - n_both).alias("n_only_a"),
            (F.col("rows_b") - n_both).alias("n_only_b"),
            (n_both / (F.col("rows_a") + F.col("rows_b") - n_both)).alias("similarity"),
        )
    )


def sole_contribution(log: DataFrame) -> DataFrame:
    """Count the events unique to each logger and the occurrences that would be lost without it."""
    other_sources = F.filter(
        "holders", lambda entry: entry.log_source != F.col("log_source")
    )
    return (
        _explode_holders(count_source_coverage(log))
        .groupBy("log_source")
        .agg(
            F.sum(F.col("copies") * F.col("n_events")).alias("n_rows"),
            sum_if(F.size("holders") == 1, "n_events").alias("n_sole"),
            _marginal_gain(other_sources).alias("n_lost_without"),
        )
        .transform(in_small_tasks, log)
    )


def rank_loggers_by_coverage(log: DataFrame) -> DataFrame:
    """Rank loggers by marginal coverage gain (greedy set cover).

    Each iteration runs one small aggregation over the coverage patterns. A logger's gain changes
    only if it shares an event with a selected logger, so each iteration accepts candidates in
    order until it reaches one whose gain is stale.
    """
    coverage = _explode_holders(_materialize_coverage(log))
    overlaps = F.array_distinct(F.flatten(F.collect_set("holders.log_source"))).alias(
        "rivals"
    )
    selected: list[str] = []
    gains: list[int] = []
    while True:
        baseline = F.filter("holders", lambda entry: entry.log_source.isin(selected))
        uncovered = coverage.filter(F.col("copies") > _max_copies(baseline))
        scores = uncovered.groupBy("log_source").agg(
            _marginal_gain(baseline).alias("gain"), overlaps
        )
        candidates = scores.orderBy(F.desc("gain"), "log_source").take(
            _CANDIDATES_PER_STEP
        )
        if not candidates:
            break
        stale_sources: set[str] = set()
        for candidate in takewhile(
            lambda row: row.log_source not in stale_sources, candidates
        ):
            selected.append(candidate.log_source)
            gains.append(candidate.gain)
            stale_sources.update(candidate.rivals)
    columns = (range(1, len(selected) + 1), selected, gains, accumulate(gains))
    steps = F.arrays_zip(*(F.lit(list(values)) for values in columns)).cast(
        "array<struct<step int, log_source string, n_added bigint, n_covered bigint>>"
    )
    return log.sparkSession.range(1).select(F.inline(steps))


def estimate_missed_events(log: DataFrame) -> DataFrame:
    """Estimate total events per hour from the top two loggers (Chapman capture-recapture)."""
    coverage = _materialize_coverage(log.filter("timestamp IS NOT NULL"), _hour_start())
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("n_a"), "source_a")
    top_two = (
        _explode_holders(coverage)
        .groupBy("hour_start", F.col("log_source").alias("source_a"))
        .agg(F.sum("n_events").alias("n_a"))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "source_b": F.lead("source_a").over(rank_window),
                "n_b": F.lead("n_a").over(rank_window),
            }
        )
        .filter("place = 1 AND source_b IS NOT NULL")
    )
    sources = F.col("holders.log_source")
    in_both = F.array_contains(sources, F.col("source_a")) & F.array_contains(
        sources, F.col("source_b")
    )
    return (
        coverage.join(top_two, "hour_start")
        .groupBy("hour_start", "source_a", "source_b", "n_a", "n_b")
        .agg(
            sum_if(in_both, "n_events").alias("n_both"),
            F.sum("n_events").alias("n_seen"),
        )
        .withColumn(
            "estimated_total", F.expr("(n_a + 1D) * (n_b + 1D) / (n_both + 1D) - 1")
        )
    )
