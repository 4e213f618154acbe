"""Reports on event volume, sessions and character activity."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.inputs import read_archive
from feedlake.plans.sql_parts import KILLS_CTE, round_down, total
from feedlake.reports import activity, sessions, sketches
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.scratch import create_scratch_folder

_EARNED = total("amount * _repeated", "event_name = 'Experience'")


def event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, events and repeats by date, world and event type, with subtotals."""
    return activity.volume_rollup(read_archive(spark, data_dir))


EVENT_VOLUME_ROLLUP_SQL = f"""
    SELECT (grouping(date) + grouping(world_id) + grouping(event_name))::INT AS level,
           date, world_id, event_name, count(*) AS n_rows, {total("_repeated")} AS n_events,
           count(*) FILTER (_repeated > 1) AS n_repeating, max(_repeated) AS max_repeated
    FROM event_archive GROUP BY ROLLUP (date, world_id, event_name) HAVING count(*) > 0
"""


def character_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each character's daily statistics to a date-partitioned table and read it back."""
    summary = activity.daily_summary(read_archive(spark, data_dir))
    output_dir = create_scratch_folder(spark, "daily-summary")
    table = PartitionedTable(
        output_dir, summary.schema, ["date"], order=["character_id"]
    )
    table.replace(summary)
    return table.read()


CHARACTER_DAILY_SUMMARY_SQL = f"""
    WITH {KILLS_CTE}
    SELECT character_id, date, {total("_repeated")} AS n_events, {total("won")} AS n_kills,
           {total("won", "is_headshot")} AS n_headshots,
           {total("_repeated", "event_name = 'Death'")} AS n_deaths, {_EARNED} AS experience
    FROM (
        FROM event_archive WHERE character_id <> 0
        UNION ALL BY NAME
        SELECT killer_id AS character_id, date, _repeated AS won, is_headshot FROM kills
    )
    GROUP BY character_id, date
"""


def character_timeline(
    spark: SparkSession, data_dir: str, character_id: int | None = None
) -> DataFrame:
    """Return the activity timeline of one character, by default the one with the most rows."""
    archive = read_archive(spark, data_dir)
    return activity.timeline(
        archive, character_id or activity.most_active_character(archive)
    )


CHARACTER_TIMELINE_SQL = f"""
    SELECT character_id, timestamp, row_number() OVER in_time AS step, n_events, experience,
           (sum(experience) OVER in_time)::BIGINT AS experience_so_far,
           timestamp::BIGINT - lag(timestamp) OVER in_time AS idle_seconds
    FROM (
        SELECT character_id, timestamp, {total("_repeated")} AS n_events, {_EARNED} AS experience
        FROM event_archive
        WHERE character_id = (
            SELECT character_id FROM event_archive WHERE character_id <> 0
            GROUP BY character_id ORDER BY count(*) DESC, character_id LIMIT 1
        )
        GROUP BY character_id, timestamp
    )
    WINDOW in_time AS (ORDER BY timestamp)
"""


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per login, with how and when its session ended."""
    return sessions.build_login_sessions(read_archive(spark, data_dir))


LOGIN_SESSIONS_SQL = """
    SELECT character_id, timestamp::BIGINT AS login_ts, world_id,
           CASE lead(event_name) OVER marks
               WHEN 'Logout' THEN 'logout' WHEN 'Login' THEN 'relogin' ELSE 'open' END AS ending,
           if(ending = 'logout', lead(timestamp::BIGINT) OVER marks, NULL) AS logout_ts,
           logout_ts - login_ts AS seconds
    FROM (
        SELECT character_id, timestamp, event_name, min(world_id) AS world_id
        FROM event_archive WHERE event_name IN ('Login', 'Logout') AND character_id <> 0
        GROUP BY ALL
    )
    WINDOW marks AS (PARTITION BY character_id ORDER BY timestamp, event_name DESC)
    QUALIFY event_name = 'Login'
"""


def concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent players and total play time per world and hour."""
    return sessions.hourly_concurrency(login_sessions(spark, data_dir))


CONCURRENT_PLAYERS_SQL = f"""
    WITH pieces AS (
        SELECT world_id, hour_start, greatest(login_ts, hour_start) AS since,
               least(logout_ts, hour_start + 3600) AS until
        FROM (
            SELECT *, unnest(range({round_down("login_ts", 3600)}, logout_ts, 3600)) AS hour_start
            FROM ({LOGIN_SESSIONS_SQL}) WHERE ending = 'logout'
        )
    ),
    levels AS (
        SELECT *, (
            SELECT count(*) FROM pieces other
            WHERE other.world_id IS NOT DISTINCT FROM own.world_id
              AND other.hour_start = own.hour_start
              AND other.since <= own.since AND own.since < other.until
        ) AS online
        FROM pieces own
    )
    SELECT world_id, hour_start, max(online) AS peak_online,
           first(since ORDER BY online DESC, since) AS peak_ts,
           {total("until - since")} AS player_seconds
    FROM levels GROUP BY world_id, hour_start
"""


def active_characters_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling 7-day active and new characters per world and date."""
    return activity.rolling_active_characters(read_archive(spark, data_dir))


ACTIVE_CHARACTERS_ROLLING_SQL = """
    WITH visits AS (
        SELECT DISTINCT world_id, character_id, date AS visit,
               min(date) OVER (PARTITION BY world_id, character_id) AS first_visit
        FROM event_archive WHERE character_id <> 0 AND world_id IS NOT NULL
    ),
    calendar AS (
        SELECT world_id, unnest((
            SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM event_archive
        ))::DATE AS date
        FROM visits GROUP BY world_id
    )
    SELECT world_id, date,
           count(DISTINCT character_id) FILTER (visit = date) AS n_day,
           count(DISTINCT character_id) FILTER (visit BETWEEN date - 6 AND date) AS n_week,
           count(DISTINCT character_id) FILTER (first_visit = date) AS n_new
    FROM calendar JOIN visits USING (world_id) GROUP BY world_id, date
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of characters grouped by first active date."""
    return activity.cohort_retention(read_archive(spark, data_dir))


RETENTION_COHORTS_SQL = """
    WITH characters AS (
        SELECT min(date) AS cohort_date, list(DISTINCT date) AS visits
        FROM event_archive WHERE character_id <> 0 GROUP BY character_id
    )
    SELECT cohort_date, days_since, count(*) AS n_cohort,
           count(*) FILTER (list_contains(visits, cohort_date + days_since)) AS n_active,
           n_active / n_cohort AS retention
    FROM (
        SELECT *, unnest(range((SELECT max(date) FROM event_archive) - cohort_date + 1))::INT
                  AS days_since
        FROM characters
    )
    GROUP BY cohort_date, days_since
"""


def experience_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate experience by world and source, with the top earner for each."""
    return activity.experience_by_source(read_archive(spark, data_dir))


EXPERIENCE_SOURCES_SQL = f"""
    SELECT world_id, experience_id, {total("n")} AS n_events, {total("earned")} AS total_amount,
           count(*) AS n_characters,
           first(character_id ORDER BY earned DESC, character_id) AS top_character_id,
           max(earned) AS top_amount
    FROM (
        SELECT world_id, experience_id, character_id, sum(_repeated) AS n, {_EARNED} AS earned
        FROM event_archive
        WHERE event_name = 'Experience' AND amount IS NOT NULL AND character_id <> 0
        GROUP BY world_id, experience_id, character_id
    )
    GROUP BY world_id, experience_id
"""


def approx_active_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active characters per world and date, with totals, from stored sketches."""
    sketch_dir = create_scratch_folder(spark, "sketches")
    sketches.store_character_sketches(read_archive(spark, data_dir), sketch_dir)
    return sketches.estimate_active_characters(sketch_dir)


def approx_heavy_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: characters that account for at least 1% of a world's events."""
    return activity.heavy_characters(read_archive(spark, data_dir))


APPROX_HEAVY_CHARACTERS_SQL = f"""
    SELECT world_id, character_id, {total("_repeated")} AS n_events,
           (sum(n_events) OVER (PARTITION BY world_id))::BIGINT AS world_events
    FROM event_archive WHERE character_id <> 0 AND world_id IS NOT NULL
    GROUP BY world_id, character_id QUALIFY n_events * 100 >= world_events
"""
