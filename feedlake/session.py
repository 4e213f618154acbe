"""Helpers for the caller's Spark session: configuration, caching and concurrent jobs."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

_CONCURRENT_JOBS = 8
_OPEN_COST = "spark.sql.files.openCostInBytes"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_DEFAULT_PARTITIONS = 200

# Spark settings tuned for wide, sparse events. They only affect performance.
TUNING = {
    # Whole-stage codegen over all 42 columns produces a method that takes the JVM seconds to
    # compile and runs several times slower until then. Narrower stages still use it.
    "spark.sql.codegen.maxFields": "40",
    # An event compresses to about ten bytes, so even a file of a few megabytes is worth splitting.
    _OPEN_COST: "1m",
}

# Spark sizes tasks by compressed input, but an event of ten bytes on disk takes 300 to 500 bytes
# in an aggregation or sort. A split of this size holds fewer than a million events.
MAX_SPLIT_BYTES = 8 * 2**20
_MAX_FILES_PER_SPLIT = 16

# The equivalent limit for shuffle reads, where an event takes about fifty bytes.
MAX_SHUFFLE_BYTES = 32 * 2**20
_SHUFFLED_EVENT_BYTES = 50

# Maps (session, config key) to the original value followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def apply_default_tuning(spark: SparkSession) -> SparkSession:
    """Apply the `TUNING` defaults for any unset keys and return the session."""
    for key, value in TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a tuning setting. The last context to exit restores the original."""
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _conf_overrides.setdefault((spark, key), [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values[-1 - values[::-1].index(value)]
            if len(values) == 1:
                del _conf_overrides[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def _capped_size_conf(spark: SparkSession, key: str, limit: int) -> dict[str, str]:
    """Return a config entry setting `key` to `limit` bytes, or to its current value if smaller."""
    current_value = spark.conf.get(key, None) or ""
    match = re.fullmatch("([0-9]+)([kmgtp]?)b?", current_value.strip().lower())
    within_limit = (
        match and int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b") <= limit
    )
    return {key: current_value if within_limit else str(limit)}


def small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return the settings that cap input splits at `MAX_SPLIT_BYTES`."""
    return {
        **_capped_size_conf(
            spark, "spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES
        ),
        **_capped_size_conf(spark, _OPEN_COST, MAX_SPLIT_BYTES // _MAX_FILES_PER_SPLIT),
    }


@contextmanager
def small_tasks(spark: SparkSession, expansion: int = 1) -> Iterator[None]:
    """Temporarily cap input split and shuffle partition sizes so each task fits in memory.

    Set `expansion` if shuffled rows expand in memory that many times more than events do.
    """
    shuffle_bytes = MAX_SHUFFLE_BYTES // expansion or 1
    shuffle_conf = _capped_size_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_bytes
    )
    with ExitStack() as stack:
        for key, value in (shuffle_conf | small_split_conf(spark)).items():
            stack.enter_context(setting(spark, key, value))
        yield


def _base_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, ignoring temporary overrides."""
    with _conf_overrides_lock:
        adaptive_partitions, shuffle_partitions = (
            _conf_overrides.get((spark, key), [spark.conf.get(key, None)])[0]
            for key in (_ADAPTIVE_PARTITIONS, _PARTITIONS)
        )
    return int(adaptive_partitions or shuffle_partitions or _DEFAULT_PARTITIONS)


@contextmanager
def small_tasks_for(*events: DataFrame) -> Iterator[bool]:
    """Apply `small_tasks` with enough shuffle partitions to aggregate all `events`.

    AQE coalesces small partitions but never splits a large one for an aggregation, so the events
    are counted first. Yields whether they need more partitions than the session's base count.
    """
    spark = events[0].sparkSession
    n_events = sum(df.count() for df in events)
    required_partitions = ceil(n_events * _SHUFFLED_EVENT_BYTES / MAX_SHUFFLE_BYTES)
    needs_more_partitions = required_partitions > _base_shuffle_partitions(spark)
    with small_tasks(spark), ExitStack() as stack:
        if needs_more_partitions:
            # Another active context may need an even higher partition count.
            n_partitions = max(required_partitions, int(spark.conf.get(_PARTITIONS)))
            for key in (_PARTITIONS, _ADAPTIVE_PARTITIONS):
                stack.enter_context(setting(spark, key, str(n_partitions)))
        yield needs_more_partitions


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave executors idle.

    Returns their results in order, or raises the first failure once all have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
