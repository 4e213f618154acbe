"""Audits of the stored log and archive."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits import archive_contents, late_rule, log_contents, redundancy
from feedlake.plans.inputs import copy_archive_to_scratch, read_archive, read_log
from feedlake.plans.sql_parts import (
    EVENT_COLUMNS_SQL,
    EVENT_DAY,
    ON_TIME,
    WORLDS,
    merge_sources_sql,
    count_per_source_sql,
    round_down,
    total,
)
from feedlake.schema import EVENT_COLUMNS

_HOUR = round_down("timestamp", 3600)

# Row count (`n`) per source and event, with a surrogate key for each distinct event.
_COPIES = f"""copies AS (
    SELECT dense_rank() OVER (ORDER BY {EVENT_COLUMNS_SQL}) AS event, {_HOUR} AS hour_start, world_id,
           log_source, n
    FROM {count_per_source_sql("event_log")}
)"""


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each column by event type."""
    return log_contents.compute_fill_rates(read_log(spark, data_dir))


FIELD_FILL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT event_name, '{name}' AS field, count(*) AS n_rows, count("{name}") AS n_filled,
           n_filled / n_rows AS fill_rate
    FROM event_log GROUP BY event_name
    """ for name in EVENT_COLUMNS)


def log_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each logger's sequence of batch IDs."""
    return log_contents.find_batch_gaps(read_log(spark, data_dir))


LOG_BATCH_GAPS_SQL = """
    SELECT log_source, (before + 1)::INT AS first_missing, log_batch_id - 1 AS last_missing,
           log_batch_id - before - 1 AS n_missing,
           logged::DATE AS resumed_date, hour(logged)::INT AS resumed_hour
    FROM (
        SELECT log_source, log_batch_id, min(log_date + to_hours(log_hour)) AS logged,
               lag(log_batch_id::BIGINT) OVER (PARTITION BY log_source ORDER BY log_batch_id)
                   AS before
        FROM event_log GROUP BY log_source, log_batch_id
    )
    WHERE log_batch_id - before > 1
"""


def approx_log_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, logger and approximate distinct event counts per log date."""
    return log_contents.estimate_distinct_events(read_log(spark, data_dir))


def compaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows by compaction outcome for each event date."""
    return late_rule.reconcile_log_counts(read_log(spark, data_dir))


COMPACTION_RECONCILIATION_SQL = f"""
    WITH kept AS {merge_sources_sql(f"event_log WHERE {ON_TIME}")},
    logged AS (
        SELECT {EVENT_DAY} AS date, count(*) AS n_logged,
               count(*) FILTER (log_date < {EVENT_DAY}) AS n_early,
               count(*) FILTER (log_date > {EVENT_DAY} AND NOT {ON_TIME}) AS n_late,
               count(*) FILTER ({ON_TIME}) AS n_on_time
        FROM event_log GROUP BY 1
    )
    SELECT date, n_logged, n_early, n_late, count(_repeated) AS n_distinct,
           {total("_repeated")} AS n_kept, n_on_time - n_kept AS n_redundant
    FROM logged LEFT JOIN kept USING (date)
    GROUP BY date, n_logged, n_early, n_late, n_on_time
"""


def lost_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events dropped or undercounted because of the late-arrival cutoff."""
    return late_rule.lost_events(read_log(spark, data_dir))


LOST_LATE_EVENTS_SQL = f"""
    SELECT {EVENT_COLUMNS_SQL}, {EVENT_DAY} AS date, max(n) AS n_total, max(n_on_time) AS n_kept
    FROM (
        SELECT {EVENT_COLUMNS_SQL}, count(*) AS n, count(*) FILTER ({ON_TIME}) AS n_on_time
        FROM event_log WHERE timestamp IS NOT NULL GROUP BY {EVENT_COLUMNS_SQL}, log_source
    )
    GROUP BY ALL HAVING n_kept < n_total
"""


def grace_hours_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per world for a range of grace periods."""
    return late_rule.completeness_by_grace(read_log(spark, data_dir))


GRACE_HOURS_SWEEP_SQL = f"""
    WITH counts AS (
        SELECT {EVENT_COLUMNS_SQL}, grace_hours, count(*) AS n, count(*) FILTER (
            (log_date - {EVENT_DAY}) * 24 + log_hour BETWEEN 0 AND 23 + grace_hours
        ) AS n_in_time
        FROM (SELECT *, unnest([0, 1, 2, 3, 6, 12, 24, 48]) AS grace_hours FROM event_log)
        WHERE timestamp IS NOT NULL GROUP BY {EVENT_COLUMNS_SQL}, grace_hours, log_source
    ),
    best AS (
        SELECT {EVENT_COLUMNS_SQL}, grace_hours, max(n) AS n, max(n_in_time) AS n_in_time
        FROM counts GROUP BY ALL
    )
    SELECT world_id, grace_hours, {total("n_in_time")} AS n_kept, {total("n")} AS n_total,
           n_kept / n_total AS completeness
    FROM best GROUP BY world_id, grace_hours
"""


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of events each logger captured, by world and hour."""
    return redundancy.hourly_completeness(read_log(spark, data_dir))


SOURCE_COMPLETENESS_SQL = f"""
    WITH {_COPIES},
    worlds AS (
        SELECT {_HOUR} AS hour_start, world_id, {total("_repeated")} AS n_merged
        FROM {merge_sources_sql("event_log")} GROUP BY ALL
    ),
    held AS (SELECT hour_start, log_source, world_id, sum(n) AS n FROM copies GROUP BY ALL)
    SELECT hour_start, log_source, w.world_id,
           {total("n", "h.world_id IS NOT DISTINCT FROM w.world_id")} AS n_held, n_merged,
           n_held / n_merged AS completeness
    FROM worlds w JOIN held h USING (hour_start)
    GROUP BY hour_start, log_source, w.world_id, n_merged
"""


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event overlap between each pair of loggers."""
    return redundancy.pairwise_overlap(read_log(spark, data_dir))


SOURCE_OVERLAP_SQL = f"""
    WITH {_COPIES},
    sizes AS (SELECT log_source, count(*) AS n_rows FROM event_log GROUP BY ALL),
    shared AS (
        SELECT a.log_source AS first, b.log_source AS second, sum(least(a.n, b.n))::BIGINT AS n
        FROM copies a JOIN copies b USING (event) GROUP BY ALL
    )
    SELECT a.log_source AS source_a, b.log_source AS source_b, coalesce(n, 0) AS n_both,
           a.n_rows - n_both AS n_only_a, b.n_rows - n_both AS n_only_b,
           n_both / (n_both + n_only_a + n_only_b) AS similarity
    FROM sizes a JOIN sizes b ON a.log_source < b.log_source
    LEFT JOIN shared ON first = a.log_source AND second = b.log_source
"""


def source_sole_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the merged log would lose without each logger."""
    return redundancy.sole_contribution(read_log(spark, data_dir))


SOURCE_SOLE_CONTRIBUTION_SQL = f"""
    WITH {_COPIES}
    SELECT log_source, {total("n")} AS n_rows, count(*) FILTER (best_other = 0) AS n_sole,
           {total("n - best_other", "n > best_other")} AS n_lost_without
    FROM (
        SELECT own.event, own.log_source, own.n, coalesce(max(other.n), 0) AS best_other
        FROM copies own
        LEFT JOIN copies other ON own.event = other.event AND own.log_source <> other.log_source
        GROUP BY ALL
    )
    GROUP BY log_source
"""


def logger_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loggers by incremental event coverage."""
    return redundancy.rank_loggers_by_coverage(read_log(spark, data_dir))


def missed_events_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total events per hour, including those that no logger captured."""
    return redundancy.estimate_missed_events(read_log(spark, data_dir))


MISSED_EVENTS_ESTIMATE_SQL = f"""
    WITH {_COPIES},
    ranked AS (
        SELECT hour_start, log_source, list(event) AS events,
               row_number() OVER (PARTITION BY hour_start ORDER BY -count(*), log_source) AS place
        FROM copies GROUP BY hour_start, log_source
    )
    SELECT hour_start, a.log_source AS source_a, b.log_source AS source_b,
           len(a.events) AS n_a, len(b.events) AS n_b,
           len(list_intersect(a.events, b.events)) AS n_both, n_seen,
           (n_a + 1) * (n_b + 1) / (n_both + 1) - 1 AS estimated_total
    FROM ranked a JOIN ranked b USING (hour_start)
    JOIN (SELECT hour_start, count(DISTINCT event) AS n_seen FROM copies GROUP BY ALL)
    USING (hour_start)
    WHERE a.place = 1 AND b.place = 2
"""


def archive_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each existing or expected (world, date) archive partition."""
    return archive_contents.audit_folders(read_archive(spark, data_dir))


ARCHIVE_PARTITION_AUDIT_SQL = f"""
    WITH stored AS (
        SELECT world_id, date, {total("n")} AS n_rows, {total("occurrences")} AS n_events,
               count(DISTINCT {_HOUR}) AS n_hours, n_rows - count(*) AS n_surplus
        FROM (
            SELECT {EVENT_COLUMNS_SQL}, date, count(*) AS n, sum(_repeated) AS occurrences
            FROM event_archive GROUP BY ALL
        )
        GROUP BY world_id, date
    ),
    days AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM event_archive
    )
    SELECT *, if(n_surplus > 0, 'doubled', 'present') AS status FROM stored
    UNION ALL
    SELECT *, 0, 0, 0, 0, 'missing'
    FROM (SELECT unnest({WORLDS}), date FROM days EXCEPT SELECT world_id, date FROM stored)
"""


def world_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least five minutes between archived events for each expected world."""
    return archive_contents.silences(read_archive(spark, data_dir))


WORLD_SILENCES_SQL = f"""
    SELECT world_id,
           lag(timestamp::BIGINT) OVER (PARTITION BY world_id ORDER BY timestamp) AS last_before,
           timestamp::BIGINT AS first_after, first_after - last_before AS seconds
    FROM event_archive WHERE world_id IN {WORLDS} QUALIFY seconds >= 300
"""


def log_archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive contains all logged events for each date."""
    return archive_contents.diff_log_and_archive(
        read_log(spark, data_dir), read_archive(spark, data_dir)
    )


LOG_ARCHIVE_DIFF_SQL = f"""
    SELECT date, count(*) FILTER (stored IS NULL) AS n_log_only,
           count(*) FILTER (logged IS NULL) AS n_archive_only,
           count(*) FILTER (logged > stored) AS n_log_higher,
           count(*) FILTER (logged <= stored) AS n_covered,
           n_log_only + n_log_higher = 0 AS is_safe
    FROM (
        SELECT {EVENT_COLUMNS_SQL}, date, max(logged) AS logged, max(stored) AS stored
        FROM (
            SELECT *, _repeated AS logged FROM {merge_sources_sql("event_log")} WHERE date IS NOT NULL
            UNION ALL BY NAME SELECT *, _repeated AS stored FROM event_archive
        )
        GROUP BY ALL
    )
    GROUP BY date
"""


def expendable_log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly log partitions whose timestamped events are all archived."""
    return archive_contents.find_deletable_hours(
        read_log(spark, data_dir), read_archive(spark, data_dir)
    )


EXPENDABLE_LOG_HOURS_SQL = f"""
    WITH both_tables AS (
        SELECT *, count(*) OVER (PARTITION BY {EVENT_COLUMNS_SQL}, log_source) AS logged FROM event_log
        UNION ALL BY NAME FROM event_archive
    )
    SELECT log_date, log_hour, count(*) AS n_rows,
           count(*) FILTER (is_lacking AND timestamp IS NOT NULL) AS n_needed,
           count(*) FILTER (timestamp IS NULL) AS n_undated, n_needed = 0 AS is_expendable
    FROM (
        SELECT *, max(logged) OVER same > coalesce(max(_repeated) OVER same, 0) AS is_lacking
        FROM both_tables WINDOW same AS (PARTITION BY {EVENT_COLUMNS_SQL})
    )
    WHERE log_date IS NOT NULL GROUP BY log_date, log_hour
"""


def archive_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, size and sort order per partition for a scratch copy of the archive."""
    return archive_contents.audit_layout(copy_archive_to_scratch(spark, data_dir))
