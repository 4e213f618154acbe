"""Raw log profiling: column fill rates, missing batches and distinct event counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import HOUR, utc_date, utc_hour
from feedlake.operators.ordered import find_gaps
from feedlake.schema import EVENT_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LG_K = 14
_BATCHES_PER_BLOCK = 100_000


def compute_fill_rates(log: DataFrame) -> DataFrame:
    """Compute the fraction of non-null values per event type and event column."""
    non_null_counts = ", ".join(f"'{name}', count({name})" for name in EVENT_COLUMNS)
    return (
        log.groupBy("event_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"map({non_null_counts})").alias("filled"),
        )
        .select("event_name", "n_rows", F.explode("filled").alias("field", "n_filled"))
        .selectExpr(
            "event_name",
            "field",
            "n_rows",
            "n_filled",
            "n_filled / n_rows AS fill_rate",
        )
    )


def find_batch_gaps(log: DataFrame) -> DataFrame:
    """Find gaps in each logger's batch ids, with the date and hour at which logging resumed."""
    hour_start = (
        F.unix_date("log_date").cast("bigint") * 24 + F.col("log_hour")
    ) * HOUR
    batches = log.groupBy("log_source", "log_batch_id").agg(
        F.min(hour_start).alias("logged")
    )
    previous_id = F.col("gap_start")
    next_id = F.col("log_batch_id")
    return find_gaps(
        batches, ["log_source"], "log_batch_id", 2, _BATCHES_PER_BLOCK
    ).select(
        "log_source",
        (previous_id + 1).alias("first_missing"),
        (next_id - 1).alias("last_missing"),
        (next_id.cast("bigint") - previous_id - 1).alias("n_missing"),
        utc_date("logged").alias("resumed_date"),
        utc_hour("logged").alias("resumed_hour"),
    )


def estimate_distinct_events(log: DataFrame) -> DataFrame:
    """Count rows, sources and approximate distinct events per log date.

    Uses HyperLogLog sketches to avoid shuffling event rows.
    """
    # xxhash64 skips nulls, so also hash a bitmask of the null columns.
    null_mask = " | ".join(
        f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(EVENT_COLUMNS)
    )
    fingerprint = F.xxhash64(F.expr(null_mask), *EVENT_COLUMNS)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        log.select("log_date", "log_source", fingerprint.alias("fingerprint"))
        .groupBy("log_date", "log_source")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("fingerprint", _SKETCH_LG_K).alias("sketch"),
        )
        .groupBy("log_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_sources"),
            F.least(estimate, F.sum("n")).alias("n_distinct"),
        )
    )
