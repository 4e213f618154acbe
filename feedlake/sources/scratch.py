"""Scratch space that outlives executors: the shared folder named by `spark.checkpoint.dir`.

Each process works in a folder of its own there. The DataFrames that jobs return may read from it,
so it is removed only when the process ends.
"""

import atexit
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from feedlake.session import small_tasks_for
from feedlake.sources.files import Location, TempFolder


def _warehouse_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _remove_if_reachable(folder: TempFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> TempFolder:
    folder = TempFolder(Location(spark, shared), "feedlake")
    atexit.register(_remove_if_reachable, folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Return a new, empty folder in the cluster's shared scratch storage."""
    return TempFolder(_get_scratch_root(spark, _warehouse_dir(spark)), prefix)


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new folder, in scratch storage by default, and read them back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = str(folder or create_scratch_folder(spark, "rows"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_small_tasks(result: DataFrame, *events: DataFrame) -> DataFrame:
    """Return `result`, an aggregation of `events`, using enough partitions to keep tasks small.

    A lazy result uses the session's shuffle partition count. If that is too low for the input,
    the result is materialized eagerly with more partitions.
    """
    with small_tasks_for(*events) as needs_more_partitions:
        return materialize(result) if needs_more_partitions else result
