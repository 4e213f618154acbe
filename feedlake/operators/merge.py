"""Deduplicate rows across redundant sources while preserving genuine repeats.

Identical rows from one source are separate occurrences, while identical rows from different
sources are duplicates. Any source may miss rows, so the best estimate of the true number of
occurrences is the maximum count in any single source.

Rows are compared by grouping, never by joining: null equals null, NaN equals NaN and -0.0 equals
0.0. Counts are pre-aggregated before the first shuffle, so billions of duplicates cause no skew.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.packing import PACKED_COLUMNS, pack, unpack


def max_aggregates(columns: Collection[str]) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column's name."""
    return [F.max(name).alias(name) for name in columns]


def count_per_source(
    rows: DataFrame,
    keys: Sequence[str],
    source: str = "log_source",
    greatest: Collection[str] = (),
    **subsets: Column,
) -> DataFrame:
    """Group by `keys` and source, and count each group's rows as `_repeated`.

    Each named condition in `subsets` adds a column that counts only the matching rows. Columns in
    `greatest` may differ within a group and are aggregated to their maximum.
    """
    return rows.groupBy(*keys, source).agg(
        F.count("*").alias("_repeated"),
        *max_aggregates(greatest),
        *(F.count_if(condition).alias(name) for name, condition in subsets.items()),
    )


def merge_sources(
    rows: DataFrame,
    keys: Sequence[str],
    source: str = "log_source",
    cluster: Callable[[DataFrame], DataFrame] | None = None,
    greatest: Collection[str] = (),
    **subsets: Column,
) -> DataFrame:
    """Deduplicate on `keys`, adding the maximum per-source count (`_repeated`) and `n_sources`.

    Each named condition in `subsets` adds the merged count of the matching rows.
    `cluster` may repartition the per-source counts by a subset of the keys. The merge then reuses
    that shuffle, and the result keeps its partitioning.
    """
    counts = count_per_source(rows, keys, source, greatest, **subsets)
    if cluster is not None:
        counts = cluster(counts)
    return counts.groupBy(*keys).agg(
        *max_aggregates(["_repeated", *greatest, *subsets]),
        F.count("*").alias("n_sources"),
    )


def count_packed_per_source(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Count log rows per event, source and `extra_keys`, leaving the events packed."""
    return count_per_source(pack(log), [*PACKED_COLUMNS, *extra_keys])


def merge_events(log: DataFrame, **subsets: Column) -> DataFrame:
    """Deduplicate a log's events across sources using `merge_sources`."""
    return unpack(merge_sources(pack(log), PACKED_COLUMNS, **subsets))


def compare_with_stored(
    log: DataFrame, archive: DataFrame, greatest: Collection[str] = ()
) -> DataFrame:
    """Return one row per event in the log or the archive, with its counts in both.

    `log_count` is its merged count in the log and `stored_count` its maximum archived `_repeated`;
    each is null if the event is absent from that side. `n_stored` is its number of archive rows.
    """
    log_counts = count_per_source(pack(log), PACKED_COLUMNS, greatest=greatest)
    log_counts = log_counts.withColumnRenamed("_repeated", "log_count")
    return unpack(
        log_counts.unionByName(pack(archive), allowMissingColumns=True)
        .groupBy(*PACKED_COLUMNS)
        .agg(
            F.max("log_count").alias("log_count"),
            F.max("_repeated").alias("stored_count"),
            F.count("_repeated").alias("n_stored"),
            *max_aggregates(greatest),
        )
    )
