"""Streaming queries that update live tables with all available feed or log data."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.inputs import create_scratch_archive, stream_table
from feedlake.plans.sql_parts import (
    DECODED_CTES,
    EVENT_COLUMNS_SQL,
    EVENT_DAY,
    ON_TIME,
    kills_sql,
    merge_sources_sql,
    count_per_source_sql,
    round_down,
    total,
)
from feedlake.sources.scratch import create_scratch_folder
from feedlake.streaming import players
from feedlake.streaming.live_table import LiveTable
from feedlake.streaming.merged import event_rates, live_archive, merged_feed
from feedlake.streaming.online_state import OnlineState
from feedlake.streaming.sealing import DayFinalizer

_CHARACTER_ROWS = "event_log WHERE character_id <> 0 AND timestamp IS NOT NULL"


def _catch_up(
    spark: SparkSession, data_dir: str, source: str, table: LiveTable
) -> DataFrame:
    work_dir = create_scratch_folder(spark, "live")
    stream = stream_table(spark, data_dir, source)
    return table.catch_up(stream, work_dir / "table", work_dir / "checkpoint")


def stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive incrementally from the event log stream."""
    return _catch_up(spark, data_dir, "event_log", live_archive())


STREAM_COMPACTION_SQL = f"FROM {merge_sources_sql(f'event_log WHERE {ON_TIME}')}"


def stream_sealed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize the days that the event log stream has advanced past and return the archive."""
    archive = create_scratch_archive(spark)
    finalizer = DayFinalizer(archive, create_scratch_folder(spark, "sealing"))
    finalizer.catch_up(stream_table(spark, data_dir, "event_log"))
    return archive.read()


STREAM_SEALED_DAYS_SQL = f"""
    {STREAM_COMPACTION_SQL} WHERE date + INTERVAL 26 HOUR <= (
        SELECT max(least(log_date + to_hours(log_hour), {EVENT_DAY} + INTERVAL 23 HOUR))
        FROM event_log WHERE {ON_TIME}
    )
"""


def stream_merged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all logger feeds, keeping the earliest received copy of each event occurrence."""
    return _catch_up(spark, data_dir, "feed_messages", merged_feed())


STREAM_MERGED_FEED_SQL = f"""
    WITH {DECODED_CTES}
    SELECT {EVENT_COLUMNS_SQL}, occurrence, epoch_us(min(received_at)) AS first_heard_us,
           first(log_source ORDER BY received_at, log_source) AS log_source
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {EVENT_COLUMNS_SQL}, log_source ORDER BY received_at)
                  AS occurrence
        FROM events WHERE timestamp IS NOT NULL
    )
    GROUP BY {EVENT_COLUMNS_SQL}, occurrence
"""


def stream_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute, world and event type, deduplicated across loggers."""
    return _catch_up(spark, data_dir, "feed_messages", event_rates())


STREAM_EVENT_RATES_SQL = f"""
    WITH {DECODED_CTES}
    SELECT {round_down("timestamp", 60)} AS minute_start, world_id, event_name,
           {total("copies")} AS n_received, {total("most")} AS n_events
    FROM (SELECT {EVENT_COLUMNS_SQL}, sum(n) AS copies, max(n) AS most FROM {count_per_source_sql("events")} GROUP BY ALL)
    WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def stream_world_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct characters per world in 15-minute windows that slide every 5 minutes."""
    return _catch_up(spark, data_dir, "event_log", players.world_population())


STREAM_WORLD_POPULATION_SQL = f"""
    SELECT world_id, window_start, count(DISTINCT character_id) AS n_characters
    FROM (
        SELECT *, {round_down("timestamp", 300)} - unnest([0, 300, 600]) AS window_start
        FROM {_CHARACTER_ROWS} AND world_id IS NOT NULL
    )
    GROUP BY ALL
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize character activity, splitting on inactivity gaps longer than 15 minutes."""
    return _catch_up(spark, data_dir, "event_log", players.activity_sessions())


STREAM_ACTIVITY_SESSIONS_SQL = f"""
    WITH steps AS (
        SELECT *, moment - lag(moment) OVER (PARTITION BY character_id ORDER BY moment) AS step
        FROM (SELECT DISTINCT character_id, timestamp::BIGINT AS moment FROM {_CHARACTER_ROWS})
    )
    SELECT character_id, min(moment) AS start_ts, max(moment) AS end_ts,
           count(*) AS n_active_seconds
    FROM (
        SELECT *, count(*) FILTER (step > 900) OVER (PARTITION BY character_id ORDER BY moment)
                  AS session
        FROM steps
    )
    GROUP BY character_id, session
"""


def stream_online_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's latest world, online status and battle rank."""
    work_dir = create_scratch_folder(spark, "live")
    log_stream = stream_table(spark, data_dir, "event_log")
    return OnlineState(work_dir / "table").catch_up(log_stream, work_dir / "checkpoint")


STREAM_ONLINE_STATE_SQL = f"""
    SELECT character_id, max(timestamp)::BIGINT AS last_seen,
           first(world_id ORDER BY timestamp DESC, world_id)
               FILTER (world_id IS NOT NULL) AS world_id,
           first(event_name = 'Login' ORDER BY timestamp DESC, event_name)
               FILTER (event_name IN ('Login', 'Logout')) AS is_online,
           first(battle_rank ORDER BY timestamp DESC, battle_rank DESC)
               FILTER (event_name = 'RankUp' AND battle_rank IS NOT NULL) AS battle_rank
    FROM {_CHARACTER_ROWS} GROUP BY character_id
"""


def stream_kill_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each kill to any assists that follow it within five seconds."""
    return _catch_up(spark, data_dir, "event_log", players.kill_assists())


STREAM_KILL_ASSISTS_SQL = f"""
    SELECT killer_id, victim_id, kill_ts, count(DISTINCT a.character_id) AS n_helpers,
           min(a.timestamp)::BIGINT AS first_assist_ts
    FROM {kills_sql("event_log")} k
    LEFT JOIN (FROM {_CHARACTER_ROWS} AND event_name = 'Experience' AND experience_id = 2) a
      ON a.other_id = victim_id AND a.character_id <> killer_id
     AND a.timestamp - kill_ts BETWEEN 0 AND 5
    WHERE kill_ts IS NOT NULL GROUP BY ALL
"""
