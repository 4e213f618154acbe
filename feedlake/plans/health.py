"""Logger batch health checks and outage detection."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits import outages
from feedlake.operators.health import compute_run_health
from feedlake.plans.inputs import read_messages, read_runs
from feedlake.plans.sql_parts import BATCH_HEALTH_CTES, WORLDS, total


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_run_health(
        read_messages(spark, data_dir), read_runs(spark, data_dir)
    )


def batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heartbeat, world coverage and health status for every batch, including empty ones."""
    return _health(spark, data_dir).drop("batch_start", "n_events")


BATCH_HEALTH_SQL = (
    f"WITH {BATCH_HEALTH_CTES} SELECT * EXCLUDE (batch_start, n_events) FROM verdicts"
)


def missing_worlds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expected worlds missing from each batch and flag those seen by another logger."""
    return outages.find_missing_worlds(_health(spark, data_dir))


MISSING_WORLDS_SQL = f"""
    WITH {BATCH_HEALTH_CTES}
    SELECT log_source, log_batch_id, world_id, batch_end, EXISTS (
        FROM health other
        WHERE other.log_source <> own.log_source AND list_contains(other.seen_worlds, world_id)
          AND other.batch_start < own.batch_end AND own.batch_start < other.batch_end
    ) AS seen_elsewhere
    FROM (SELECT *, unnest({WORLDS}) AS world_id FROM health) own
    WHERE NOT list_contains(seen_worlds, world_id)
"""


def bad_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive bad batches for each logger."""
    return outages.find_bad_batch_streaks(_health(spark, data_dir))


BAD_STREAKS_SQL = f"""
    WITH {BATCH_HEALTH_CTES}
    SELECT log_source, min(log_batch_id) AS first_batch, max(log_batch_id) AS last_batch,
           count(*) AS n_batches, count(*) FILTER (NOT has_heartbeat) AS n_no_heartbeat,
           count(*) FILTER (n_missing >= 2) AS n_worlds_missing,
           count(*) FILTER (n_messages = 0) AS n_empty, count(*) >= 5 AS would_stop
    FROM health WHERE is_bad GROUP BY log_source, log_batch_id - bad_streak
"""


def feed_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate bad-batch limits from 1 to 10, reporting each logger's stop point and data loss."""
    return outages.simulate_bad_batch_limits(
        _health(spark, data_dir), read_runs(spark, data_dir)
    )


FEED_TRIP_SQL = f"""
    WITH {BATCH_HEALTH_CTES},
    trips AS (
        SELECT r.log_source, bad_limit, min(log_batch_id) AS trip_batch, min(batch_end) AS trip_time
        FROM (SELECT log_source, unnest(range(1, 11))::INT AS bad_limit FROM logger_runs) r
        LEFT JOIN health h ON h.log_source = r.log_source AND bad_streak >= bad_limit
        GROUP BY ALL
    )
    SELECT t.*, count(*) FILTER (NOT is_bad) AS n_good_after,
           {total("n_messages")} AS n_messages_after
    FROM trips t LEFT JOIN health h ON h.log_source = t.log_source AND log_batch_id > trip_batch
    GROUP BY ALL
"""


def feed_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which no logger had a healthy feed."""
    return outages.find_coverage_gaps(_health(spark, data_dir))


FEED_BLACKOUTS_SQL = f"""
    WITH {BATCH_HEALTH_CTES},
    uncovered AS (
        SELECT unnest(range(min(batch_start), max(batch_end))) AS moment FROM health
        EXCEPT SELECT unnest(range(batch_start, batch_end)) FROM health WHERE NOT is_bad
    ),
    stretches AS (
        SELECT min(moment) AS start_ts, max(moment) + 1 AS end_ts
        FROM (SELECT moment, moment - row_number() OVER (ORDER BY moment) AS island FROM uncovered)
        GROUP BY island
    )
    SELECT start_ts, end_ts, count(DISTINCT log_source) AS n_runs
    FROM stretches LEFT JOIN health ON batch_start < end_ts AND start_ts < batch_end
    GROUP BY ALL
"""
