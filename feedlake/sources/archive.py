"""The event archive: merged events stored as gzip Parquet, partitioned by world and date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.packing import PACKED_COLUMNS
from feedlake.schema import (
    ARCHIVE_COLUMNS,
    ARCHIVE_ORDER,
    ARCHIVE_PARTITIONS,
    ARCHIVE_SCHEMA,
    NO_ADDED_FIELDS,
    AddedFields,
    extend_schema,
)
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable, parse_partition_value

COMPRESSION = "gzip"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def cluster_events(rows: DataFrame) -> DataFrame:
    """Range-partition packed events, which must have a `date` column, by the archive sort order.

    Duplicate events are co-located, so they can be grouped and written without another shuffle.
    A skewed world or character is spread across partitions in proportion to its volume, and the
    files in a partition directory cover separate character ranges.
    """
    return rows.repartitionByRange(*dict.fromkeys([*ARCHIVE_ORDER, *PACKED_COLUMNS]))


def partition_path() -> Column:
    """Return an expression for a row's archive partition path."""
    world = F.coalesce(F.col("world_id").cast("string"), F.lit(_NULL_PARTITION_VALUE))
    return F.concat(
        F.lit("world_id="), world, F.lit("/date="), F.col("date").cast("string")
    )


def distinct_partition_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct archive partition paths for `rows`."""
    partitions_df = rows.select(*ARCHIVE_PARTITIONS).distinct()
    return [path for (path,) in partitions_df.select(partition_path()).collect()]


def _partition_date(path: str) -> date:
    return date.fromisoformat(parse_partition_value(path, "date"))


class Archive(PartitionedTable):
    """The table of merged events at `path`. Each file is sorted by character, then timestamp.

    Any `added_fields` follow the base columns and are read as null from files that lack them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        compression: str = COMPRESSION,
        added_fields: AddedFields = NO_ADDED_FIELDS,
    ):
        root = Location(spark, path)
        schema = extend_schema(ARCHIVE_SCHEMA, added_fields)
        super().__init__(
            root, schema, ARCHIVE_PARTITIONS, ARCHIVE_ORDER, compression=compression
        )
        self.added_fields = added_fields

    def days(self) -> set[date]:
        """Return the dates that have a partition in any world."""
        return {_partition_date(path) for path in self.folders()}

    def folders_of(self, days: Collection[date]) -> list[str]:
        """List the existing partition paths for `days` across all worlds."""
        return [path for path in self.folders() if _partition_date(path) in days]

    def _write(self, rows: DataFrame, target: Location, clustered: bool) -> None:
        super()._write(
            rows.selectExpr(*ARCHIVE_COLUMNS, *self.added_fields), target, clustered
        )
