"""Helpers for loading job input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.archive import Archive
from feedlake.sources.event_log import EventLog
from feedlake.sources.files import Location
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.tables import (
    TABLE_SCHEMAS,
    load_in_small_splits,
    stream_files,
    table_path,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory as a file stream."""
    return stream_files(
        Location(spark, table_path(data_dir, table_name)), TABLE_SCHEMAS[table_name]
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logger_runs")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "event_log")
    return load_in_small_splits(spark, path, "parquet", TABLE_SCHEMAS["event_log"])


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_archive")


def open_event_log(spark: SparkSession, data_dir: str) -> EventLog:
    return EventLog(spark, table_path(data_dir, "event_log"))


def create_scratch_archive(spark: SparkSession) -> Archive:
    """Create an empty archive in scratch space."""
    return Archive(spark, create_scratch_folder(spark, "archive"))


def copy_archive_to_scratch(spark: SparkSession, data_dir: str) -> Archive:
    """Copy the stored archive to scratch space for jobs that modify it."""
    archive = create_scratch_archive(spark)
    archive.append(read_archive(spark, data_dir))
    return archive
