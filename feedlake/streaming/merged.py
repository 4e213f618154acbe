"""Live tables that deduplicate events across redundant loggers as rows arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import MICROS_PER_SECOND, MINUTE, epoch_micros, floor_to
from feedlake.operators.decode import service_events
from feedlake.operators.merge import count_per_source, count_packed_per_source
from feedlake.operators.ordered import running_sum, scan_in_order
from feedlake.operators.packing import PACKED_COLUMNS, event_hash, pack, unpack
from feedlake.operators.ranges import (
    CHUNK_SIZE,
    split_range_into_chunks,
    explode_chunks,
)
from feedlake.schema import ARCHIVE_ORDER
from feedlake.sources.archive import COMPRESSION
from feedlake.sources.event_log import GRACE_HOURS, is_on_time
from feedlake.streaming.live_table import PERIOD_SECONDS, LiveTable

_EVENT_KEY = ("event_hash", *PACKED_COLUMNS, "period")

# Skewed events are detected per hash bucket, which bounds the collected list for any input.
_NUM_BUCKETS = 2**18


def _merge_partial_counts(partials: DataFrame, *keys: str) -> DataFrame:
    """Sum each source's counts over micro-batches, then take the max and total across sources."""
    return (
        partials.repartition(*keys)
        .groupBy(*keys, "log_source")
        .agg(F.sum("_repeated").alias("copies"))
        .groupBy(*keys)
        .agg(F.max("copies").alias("_repeated"), F.sum("copies").alias("n_received"))
    )


def _timestamped_events(messages: DataFrame) -> DataFrame:
    return service_events(messages).filter("timestamp IS NOT NULL")


def live_archive(
    grace_hours: int = GRACE_HOURS, period_seconds: int = PERIOD_SECONDS
) -> LiveTable:
    """Define a table over the log that matches the compacted archive, including the current day."""

    def narrow(log: DataFrame) -> DataFrame:
        return pack(log.filter(is_on_time(grace_hours))).select(
            *PACKED_COLUMNS, "log_source"
        )

    def summarize(events: DataFrame) -> DataFrame:
        counts = count_per_source(events, PACKED_COLUMNS)
        return counts.withColumn("period", floor_to("timestamp", period_seconds))

    def combine(partials: DataFrame) -> DataFrame:
        return unpack(
            _merge_partial_counts(partials, *PACKED_COLUMNS, "period").drop(
                "n_received"
            )
        )

    return LiveTable(
        narrow,
        summarize,
        combine,
        present=lambda rows: rows,
        partitions=["world_id"],
        order=ARCHIVE_ORDER,
        write_options={"compression": COMPRESSION},
    )


def event_rates(period_seconds: int = PERIOD_SECONDS) -> LiveTable:
    """Define a table of received and deduplicated feed event counts per minute, world and type."""
    minute = floor_to("timestamp", MINUTE)

    def narrow(messages: DataFrame) -> DataFrame:
        return messages.select("log_source", "value")

    def summarize(messages: DataFrame) -> DataFrame:
        counts = count_packed_per_source(_timestamped_events(messages))
        return counts.withColumn("period", floor_to(minute, period_seconds))

    def combine(partials: DataFrame) -> DataFrame:
        return (
            _merge_partial_counts(partials, *PACKED_COLUMNS, "period")
            .groupBy("period", minute.alias("minute_start"), "world_id", "event_name")
            .agg(
                F.sum("n_received").alias("n_received"),
                F.sum("_repeated").alias("n_events"),
            )
        )

    return LiveTable(narrow, summarize, combine)


def _chunk_copy_ranges(arrivals: DataFrame) -> DataFrame:
    """Split each arrival's range of copy numbers into chunks. Scales to any number of copies."""
    # A source's arrivals in the same microsecond are interchangeable, so no tiebreaker is needed.
    totals = scan_in_order(
        arrivals,
        [*_EVENT_KEY, "log_source"],
        "heard_us",
        block_width=MICROS_PER_SECOND,
        so_far=running_sum("copies"),
    )
    return split_range_into_chunks(
        totals, F.col("so_far") - F.col("copies") + 1, F.col("so_far")
    ).drop("so_far")


def _number_copies(partials: DataFrame) -> DataFrame:
    """Return one row per copy with its per-source `occurrence`, partitioned by event and `chunk`.

    Events that fit in the first chunk are numbered with a regular window, reusing the shuffle the
    result already needs. Only skewed events are numbered block by block beforehand. Skew is
    detected eagerly, because Spark would otherwise repeat the check for each branch of the plan.
    """
    copies = F.col("_repeated").alias("copies")
    arrivals = partials.select("*", event_hash()).select(
        *_EVENT_KEY, "log_source", "heard_us", copies
    )
    bucket = F.pmod("event_hash", F.lit(_NUM_BUCKETS))
    bucket_sizes = arrivals.groupBy(bucket.alias("bucket")).agg(
        F.sum("copies").alias("size")
    )
    is_skewed = bucket.isin(
        [
            row.bucket
            for row in bucket_sizes.filter(F.col("size") >= CHUNK_SIZE).collect()
        ]
    )
    non_skewed = arrivals.filter(~is_skewed)
    skewed = arrivals.filter(is_skewed)
    running_total = F.sum("copies").over(
        Window.partitionBy(*_EVENT_KEY, "chunk", "log_source")
        .orderBy("heard_us")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_bounds = {
        "_first": F.coalesce("_first", running_total - F.col("copies") + 1),
        "_last": F.coalesce("_last", running_total),
    }
    return (
        non_skewed.withColumn("chunk", F.lit(0))
        .unionByName(_chunk_copy_ranges(skewed), allowMissingColumns=True)
        .repartition("event_hash", "chunk")
        .withColumns(range_bounds)
        .transform(explode_chunks, "occurrence")
    )


def merged_feed(period_seconds: int = PERIOD_SECONDS) -> LiveTable:
    """Define a table of deduplicated feed events with the time and source of their first arrival.

    There is one row per occurrence. The n-th occurrence is the n-th copy any one logger receives.
    """

    def narrow(messages: DataFrame) -> DataFrame:
        return messages.select("log_source", "received_at", "value")

    def summarize(messages: DataFrame) -> DataFrame:
        events = _timestamped_events(messages).withColumn(
            "heard_us", epoch_micros("received_at")
        )
        counts = count_packed_per_source(events, "heard_us")
        return counts.withColumn("period", floor_to("timestamp", period_seconds))

    def combine(partials: DataFrame) -> DataFrame:
        first_arrival = F.min(
            F.struct(F.col("heard_us").alias("first_heard_us"), "log_source")
        )
        return unpack(
            _number_copies(partials)
            .groupBy(*_EVENT_KEY, "chunk", "occurrence")
            .agg(first_arrival.alias("first"))
            .select(*PACKED_COLUMNS, "occurrence", "first.*", "period")
        )

    return LiveTable(narrow, summarize, combine, order=["first_heard_us"])
