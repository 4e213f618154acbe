"""Batch and streaming readers for tables with known schemas."""

from collections.abc import Collection
from contextlib import suppress
from functools import lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake import schema
from feedlake.session import small_split_conf
from feedlake.sources.files import Location

TABLE_SCHEMAS = {
    "feed_messages": schema.MESSAGE_SCHEMA,
    "logger_runs": schema.RUN_SCHEMA,
    "event_log": schema.LOG_SCHEMA,
    "event_archive": schema.ARCHIVE_SCHEMA,
    "compaction_requests": schema.REQUEST_SCHEMA,
}

# Maximum input per core in one micro-batch when a stream has a backlog.
MICRO_BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, scaled by the default parallelism."""
    return spark.sparkContext.defaultParallelism * MICRO_BATCH_BYTES_PER_CORE


def stream_files(
    location: Location,
    columns: str,
    file_format: str = "parquet",
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or the files in a folder as they arrive.

    Each micro-batch reads at least one file and is otherwise limited to `max_bytes`, which
    defaults to `micro_batch_bytes`.
    """
    spark = location.spark
    reader = spark.readStream.format(file_format).schema(columns)
    reader = reader.option("maxBytesPerTrigger", max_bytes or micro_batch_bytes(spark))
    path = location.path
    if location.is_file():
        # The file source accepts folders and glob patterns, but not the path of a single file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.load(path)


def empty_dataframe(spark: SparkSession, columns: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = f"struct<{columns}>" if isinstance(columns, str) else columns
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


@lru_cache(maxsize=8)
def _get_reader_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        # The builder may have left Spark core configs in the session, which can't be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def load_in_small_splits(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    columns: str | StructType,
    **options: str,
) -> DataFrame:
    """Load files like `spark.read.load`, with small input splits regardless of when the scan runs.

    Spark takes the split size from the session that loaded the files. Loading them in a copy of
    the caller's session leaves the caller's configuration unchanged.
    """
    settings = frozenset((spark.conf.getAll | small_split_conf(spark)).items())
    df = _get_reader_session(spark, settings).read.load(
        paths, file_format, columns, **options
    )
    # A union inherits the session of its left side, which binds the result to the caller's session.
    return empty_dataframe(spark, df.schema).union(df)


def read_written(
    root: Location,
    columns: str | StructType,
    folders: Collection[str] | None = None,
    file_format: str = "parquet",
    in_small_splits: bool = False,
) -> DataFrame:
    """Read a table, or only the given partition `folders`, with columns in the given order.

    Return an empty DataFrame if nothing has been written yet.
    """
    if folders is None:
        folders = [""] if root.exists() else []
    if not folders:
        return empty_dataframe(root.spark, columns)
    column_names = (
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    ).names
    paths = [f"{root}/{folder}" for folder in folders]
    load = (
        partial(load_in_small_splits, root.spark)
        if in_small_splits
        else root.spark.read.load
    )
    return load(paths, file_format, columns, basePath=root.path).selectExpr(
        *column_names
    )
