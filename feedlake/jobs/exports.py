"""Jobs that export archive data for downstream use."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.events import EVENT_TYPES, is_event_type, is_valid_id
from feedlake.operators.ranges import split_range_into_chunks, explode_chunks
from feedlake.schema import ARCHIVE_SCHEMA, EVENT_COLUMNS
from feedlake.session import run_concurrently, small_tasks
from feedlake.sources.archive import Archive
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.tables import read_written

SAMPLE_SEED = 2024


def export_by_event_type(archive: DataFrame, target: Location) -> dict[str, DataFrame]:
    """Write one narrow table per event type under `target`, with one row per occurrence.

    Each table is partitioned by `date` and omits event columns that are always null for its type.
    Undocumented types go to the 'other' table. Returns the written tables keyed by event type.
    """
    spark = archive.sparkSession
    event_type = F.when(is_event_type(*EVENT_TYPES), F.col("event_name")).otherwise(
        "other"
    )
    labelled = archive.withColumn("kind", event_type)
    # Stage the rows partitioned by event type to avoid scanning the archive once per type.
    with small_tasks(spark), create_scratch_folder(spark, "kinds") as scratch_dir:
        labelled.write.parquet(scratch_dir.path, partitionBy="kind")
        non_null_counts = (
            read_written(scratch_dir, labelled.schema)
            .groupBy("kind")
            .agg(*(F.count(col).alias(col) for col in EVENT_COLUMNS))
            .collect()
        )
        columns = {
            row.kind: [col for col in EVENT_COLUMNS if row[col]]
            for row in non_null_counts
        }

        def export_table(name: str) -> DataFrame:
            staged = spark.read.schema(ARCHIVE_SCHEMA).parquet(
                f"{scratch_dir}/kind={name}"
            )
            projected = staged.select(*columns[name], "date", "_repeated")
            return _write_occurrences(projected, target / name)

        tables = run_concurrently(
            spark, [partial(export_table, name) for name in columns]
        )
    return dict(zip(columns, tables, strict=True))


def _write_occurrences(events: DataFrame, target: Location) -> DataFrame:
    # Explode after the shuffle. Chunking spreads high repeat counts across tasks to avoid skew.
    chunks = split_range_into_chunks(events, F.lit(1), F.col("_repeated")).hint(
        "rebalance", "date", "chunk"
    )
    occurrences = explode_chunks(chunks, "occurrence").drop(
        "occurrence", "chunk", "_repeated"
    )
    table = PartitionedTable(target, occurrences.schema, ["date"])
    table.replace(occurrences, clustered=True)
    return table.read()


def sample_characters(
    archive: DataFrame, target: Archive, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> None:
    """Sample a `fraction` of the characters and write their full histories to a separate archive.

    Sampling depends only on the character ID and the seed, so it is stable as days are added.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "character_id") / 2.0**64 + 0.5
    target.replace(
        archive.filter(is_valid_id("character_id") & (normalized_hash < fraction))
    )
