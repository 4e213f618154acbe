"""Queries that run a maintenance or export job and read back its output table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs.exports import sample_characters, export_by_event_type
from feedlake.jobs.maintenance import (
    consolidate_log,
    repair_archive,
    upsert_late_events,
)
from feedlake.jobs.retention import leftover_table, retire_log_hours
from feedlake.operators.packing import look_up, pack, unpack
from feedlake.plans.inputs import (
    copy_archive_to_scratch,
    read_archive,
    read_log,
    create_scratch_archive,
    open_event_log,
)
from feedlake.plans.sql_parts import (
    EVENT_COLUMNS_SQL,
    compacted,
    merge_sources_sql,
    total,
)
from feedlake.schema import EVENT_COLUMNS, LOG_SCHEMA
from feedlake.sources.archive import partition_path, distinct_partition_paths
from feedlake.sources.event_log import EventLog
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.tables import empty_dataframe


def _with_change_column(
    stored: DataFrame, changes: DataFrame, change_col: str, default: int | str
) -> DataFrame:
    """Add `change_col` from `changes` to `stored`, joining only the affected partitions."""
    is_changed = partition_path().isin(distinct_partition_paths(changes))
    annotated = unpack(
        look_up(pack(stored.filter(is_changed)), pack(changes), change_col)
    )
    combined = annotated.unionByName(
        stored.filter(~is_changed), allowMissingColumns=True
    )
    return combined.fillna({change_col: default})


def late_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late events and return the affected archive days with each event's outcome."""
    archive = copy_archive_to_scratch(spark, data_dir)
    upsert = upsert_late_events(open_event_log(spark, data_dir), archive)
    affected_df = archive.read(archive.folders_of(upsert.days))
    return _with_change_column(affected_df, upsert.changes, "outcome", "kept")


LATE_EVENT_UPSERT_SQL = f"""
    WITH late AS (FROM {merge_sources_sql("event_log")} WHERE date IN (SELECT date FROM event_archive))
    SELECT {EVENT_COLUMNS_SQL}, max(_repeated) AS _repeated, date,
           CASE WHEN max(stored) IS NULL THEN 'inserted'
                WHEN max(_repeated) > max(stored) THEN 'raised'
                ELSE 'kept' END AS outcome
    FROM (
        FROM late
        UNION ALL BY NAME
        SELECT *, _repeated AS stored FROM event_archive WHERE date IN (SELECT date FROM late)
    )
    GROUP BY {EVENT_COLUMNS_SQL}, date
"""


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive with each event's row count before the repair."""
    archive = copy_archive_to_scratch(spark, data_dir)
    duplicates = repair_archive(archive)
    return _with_change_column(archive.read(), duplicates, "n_stored", 1)


ARCHIVE_REPAIR_SQL = f"""
    SELECT {EVENT_COLUMNS_SQL}, max(_repeated) AS _repeated, date, count(*) AS n_stored
    FROM event_archive GROUP BY ALL
"""


def log_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the log and return summary statistics per hour and logger."""
    return consolidate_log(
        open_event_log(spark, data_dir), create_scratch_folder(spark, "hourly-log")
    )


LOG_CONSOLIDATION_SQL = """
    SELECT log_date, log_hour, log_source, count(*) AS n_rows,
           count(DISTINCT log_batch_id) AS n_batches,
           min(log_batch_id) AS first_batch, max(log_batch_id) AS last_batch,
           min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
    FROM event_log GROUP BY ALL
"""


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete fully compacted partitions from a copy of the log and return row counts per hour.

    `n_saved` rows were written to the leftover table before deletion, and `n_remaining` rows are
    still in the log.
    """
    hour_cols = ["log_date", "log_hour"]
    log_dir = create_scratch_folder(spark, "log")
    leftover_dir = create_scratch_folder(spark, "leftovers")
    PartitionedTable(log_dir, LOG_SCHEMA, hour_cols).copy_in(read_log(spark, data_dir))
    log = EventLog(spark, log_dir)
    archive = create_scratch_archive(spark)
    archive.copy_in(read_archive(spark, data_dir))
    for partition in retire_log_hours(log, archive, leftover_dir):
        log_dir.remove_part(partition)
    tables = {
        "n_rows": read_log(spark, data_dir),
        "n_saved": leftover_table(log, leftover_dir).read(),
        "n_remaining": log.read(),
    }
    tagged = (
        df.select(*hour_cols, F.lit(name).alias("origin"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*hour_cols)
        .agg(*(F.count_if(F.col("origin") == name).alias(name) for name in tables))
        .select(*hour_cols, (F.col("n_remaining") == 0).alias("is_retired"), *tables)
    )


LOG_RETENTION_SQL = f"""
    WITH archive AS (
        FROM event_archive
        UNION ALL BY NAME
        FROM {compacted("event_log")} WHERE date NOT IN (SELECT date FROM event_archive)
    ), covered AS (
        SELECT struct_pack({EVENT_COLUMNS_SQL}) AS event, true AS is_covered
        FROM (
            FROM {merge_sources_sql("event_log WHERE timestamp IS NOT NULL")}
            UNION ALL BY NAME
            SELECT *, _repeated AS stored FROM archive
        )
        GROUP BY {EVENT_COLUMNS_SQL} HAVING max(_repeated) = max(stored)
    ), judged AS (
        SELECT log_date, log_hour, struct_pack({EVENT_COLUMNS_SQL}) AS event,
               log_date IN (SELECT date FROM archive)
               AND (log_hour > 0 OR log_date - 1 IN (SELECT date FROM archive)) AS is_retired
        FROM event_log
    )
    SELECT log_date, log_hour, is_retired, count(*) AS n_rows,
           count(*) FILTER (is_retired AND is_covered IS NULL) AS n_saved,
           count(*) FILTER (NOT is_retired) AS n_remaining
    FROM judged LEFT JOIN covered ON judged.event IS NOT DISTINCT FROM covered.event
    GROUP BY ALL
"""


def split_by_event_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one narrow table per event type and return its columns and row count per date."""
    tables = export_by_event_type(
        read_archive(spark, data_dir), create_scratch_folder(spark, "by-kind")
    )
    tagged = (
        df.select(
            F.lit(event_type),
            "date",
            F.lit(",".join(sorted(set(df.columns) - {"date"}))),
        )
        for event_type, df in tables.items()
    )
    return (
        reduce(
            DataFrame.union,
            tagged,
            empty_dataframe(spark, "kind string, date date, fields string"),
        )
        .groupBy("kind", "date", "fields")
        .count()
        .select("kind", "date", F.col("count").alias("n_rows"), "fields")
    )


_FILLED_FIELDS = ", ".join(
    f"if(count(\"{name}\") > 0, '{name}', NULL)" for name in EVENT_COLUMNS
)

SPLIT_BY_EVENT_KIND_SQL = f"""
    WITH kinds AS (
        SELECT *, if(event_name IN (
            'Experience', 'Death', 'VehicleLoss', 'Login', 'Logout', 'RankUp', 'Achievement',
            'SkillGrant', 'ItemGrant', 'FacilityChange', 'FacilityCredit', 'Metagame', 'ZoneLock'
        ), event_name, 'other') AS kind
        FROM event_archive
    )
    SELECT kind, date, {total("_repeated")} AS n_rows, fields
    FROM kinds
    JOIN (SELECT kind, concat_ws(',', {_FILLED_FIELDS}) AS fields FROM kinds GROUP BY kind)
    USING (kind)
    GROUP BY ALL
"""


def character_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 10% sample of characters and return the row and event counts written for each."""
    sample = create_scratch_archive(spark)
    sample_characters(read_archive(spark, data_dir), sample)
    by_character = sample.read().groupBy("character_id")
    return by_character.agg(
        F.count("*").alias("n_rows"), F.sum("_repeated").alias("n_events")
    )
