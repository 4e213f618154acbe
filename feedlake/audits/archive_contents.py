"""Archive integrity audits: missing partitions, duplicates, event gaps and log reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import utc_date, utc_hour
from feedlake.functions.events import EXPECTED_WORLDS, sum_if
from feedlake.operators.health import BAD_BATCH_LIMIT, DEFAULT_INTERVAL_SECONDS
from feedlake.operators.merge import compare_with_stored, count_packed_per_source
from feedlake.operators.ordered import find_gaps, previous_non_null, scan_in_order
from feedlake.operators.packing import PACKED_COLUMNS, event_hash, pack
from feedlake.schema import ARCHIVE_PARTITIONS
from feedlake.session import small_tasks
from feedlake.sources.archive import Archive
from feedlake.sources.scratch import in_small_tasks, materialize
from feedlake.sources.tables import empty_dataframe

_LAYOUT_SCHEMA = "world_id int, date date, n_files bigint, n_bytes bigint, n_rows bigint, n_misplaced bigint"

# File paths compress well in a shuffle, but take up their full length in every row during a sort.
_PATH_EXPANSION = 4


def audit_folders(archive: DataFrame) -> DataFrame:
    """Report counts per stored or expected partition, flagging missing data and duplicates."""
    partition_stats = (
        pack(archive)
        .groupBy(*PACKED_COLUMNS, "date")
        .agg(F.count("*").alias("n_rows"), F.sum("_repeated").alias("n_events"))
        .groupBy("world_id", "date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct(utc_hour("timestamp")).alias("n_hours"),
            F.sum(F.col("n_rows") - 1).alias("n_surplus"),
        )
    )
    day = F.unix_date("date")
    expected_partitions = (
        archive.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(
            F.explode(F.lit(list(EXPECTED_WORLDS))).alias("world_id"),
            F.date_from_unix_date("day").alias("date"),
        )
    )
    status = F.when(F.col("n_rows") == 0, "missing").when(
        F.col("n_surplus") > 0, "doubled"
    )
    return (
        partition_stats.join(expected_partitions, ["world_id", "date"], "full")
        .fillna(0, ["n_rows", "n_events", "n_hours", "n_surplus"])
        .withColumn("status", status.otherwise("present"))
    )


def silences(
    archive: DataFrame, min_seconds: int = BAD_BATCH_LIMIT * DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Find event gaps in each expected world, by default those long enough to stop a logger."""
    event_times = (
        archive.filter(F.col("world_id").isin(*EXPECTED_WORLDS))
        .select("world_id", F.col("timestamp").cast("bigint").alias("first_after"))
        .distinct()
    )
    return find_gaps(event_times, ["world_id"], "first_after", min_seconds).selectExpr(
        "world_id",
        "gap_start AS last_before",
        "first_after",
        "first_after - gap_start AS seconds",
    )


def diff_log_and_archive(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the log with the archive per event date; `is_safe` marks fully archived dates."""
    return (
        compare_with_stored(log.filter("timestamp IS NOT NULL"), archive)
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count_if(F.isnull("stored_count")).alias("n_log_only"),
            F.count_if(F.isnull("log_count")).alias("n_archive_only"),
            F.count_if(F.col("log_count") > F.col("stored_count")).alias(
                "n_log_higher"
            ),
            F.count_if(F.col("log_count") <= F.col("stored_count")).alias("n_covered"),
        )
        .withColumn("is_safe", F.expr("n_log_only = 0 AND n_log_higher = 0"))
        .transform(in_small_tasks, log, archive)
    )


def needed_events(
    log: DataFrame, archive: DataFrame, having: Column | bool = True
) -> DataFrame:
    """Return timestamped log events that are missing or undercounted in the archive.

    Events are packed and flagged `is_needed`. All rows contribute to the counts, but an event is
    returned only if at least one of its rows satisfies `having`.
    """
    timestamped = log.filter("timestamp IS NOT NULL").withColumn(
        "is_wanted", F.lit(having)
    )
    compared = compare_with_stored(timestamped, archive, greatest=["is_wanted"])
    unarchived = pack(
        compared.filter("is_wanted AND log_count > coalesce(stored_count, 0)")
    )
    return unarchived.select(*PACKED_COLUMNS, F.lit(True).alias("is_needed"))


def _max_source_count(entries: Column) -> Column:
    """Return the largest per-source total in an array of (`log_source`, `_repeated`) structs."""

    def count_for_source(source: Column) -> Column:
        matching = F.filter(entries, lambda entry: entry.log_source.eqNullSafe(source))
        return F.aggregate(
            matching["_repeated"], F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )

    return F.array_max(
        F.transform(F.array_distinct(entries["log_source"]), count_for_source)
    )


def find_deletable_hours(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Report whether each hourly log partition is safe to delete. Nothing is deleted.

    The log is partitioned by ingestion hour, so a partition can span several event dates. It must
    be retained while it has rows (`n_needed`) for events missing or undercounted in the archive.
    Rows without a timestamp (`n_undated`) can never be archived and do not block deletion.
    """
    partition_cols = ["log_date", "log_hour"]
    # Each event has one entry per logger and hourly partition, regardless of its row count.
    entry = F.struct("log_source", *partition_cols, "_repeated").alias("place")
    is_undercounted = _max_source_count(F.col("places")) > F.zeroifnull("stored_count")
    return (
        count_packed_per_source(log, *partition_cols)
        .select(*PACKED_COLUMNS, entry)
        .unionByName(
            pack(archive).select(*PACKED_COLUMNS, "_repeated"), allowMissingColumns=True
        )
        .select("*", event_hash())
        .groupBy("event_hash", *PACKED_COLUMNS)
        .agg(
            F.collect_list("place").alias("places"),
            F.max("_repeated").alias("stored_count"),
        )
        .withColumn("is_needed", F.isnotnull("timestamp") & is_undercounted)
        .select("timestamp", "is_needed", F.inline("places"))
        .groupBy(*partition_cols)
        .agg(
            F.sum("_repeated").alias("n_rows"),
            sum_if(F.col("is_needed")).alias("n_needed"),
            sum_if(F.isnull("timestamp")).alias("n_undated"),
        )
        .withColumn("is_expendable", F.col("n_needed") == 0)
        .transform(in_small_tasks, log, archive)
    )


def audit_layout(archive: Archive) -> DataFrame:
    """Report the file count, total size and number of out-of-order rows per partition.

    Character lookups benefit from data skipping only if files are sorted, and many small files
    slow down reads. Rewriting a partition with `Archive.replace` fixes both problems.
    """
    if not archive.root.exists():
        return empty_dataframe(archive.root.spark, _LAYOUT_SCHEMA)
    sort_key = F.struct("character_id", "timestamp").alias("key")
    path = F.col("_metadata.file_path").alias("file")
    layout = (
        archive.read()
        .select(
            *ARCHIVE_PARTITIONS,
            sort_key,
            path,
            "_metadata.file_size",
            "_metadata.row_index"
        )
        .transform(
            scan_in_order, ["file"], "row_index", key_before=previous_non_null("key")
        )
        .groupBy(*ARCHIVE_PARTITIONS)
        .agg(
            F.count_if(F.col("row_index") == 0).alias("n_files"),
            sum_if(F.col("row_index") == 0, "file_size").alias("n_bytes"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("key") < F.col("key_before")).alias("n_misplaced"),
        )
    )
    with small_tasks(archive.root.spark, _PATH_EXPANSION):
        return materialize(layout)
