"""Fault injection helpers that simulate crashes and executor loss at specific points in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from feedlake.sources.files import Location


class InjectedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def crash_at_call(owner, name: str, calls_before: int = 0):
    """Patch a function of `owner` to crash on every call after the first `calls_before`."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= calls_before:
            raise InjectedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_crash):
        yield


def crash_at_rename(renames_before: int):
    return crash_at_call(Location, "move_to", renames_before)


def simulate_executor_loss(spark):
    """Remove all cached blocks and shuffle output held by executors."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_executors(spark):
    """Simulate executor loss after each intermediate table write, and again on exit."""
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    with patch.object(DataFrameWriter, "parquet", write_with_executor_loss):
        yield
    simulate_executor_loss(spark)
