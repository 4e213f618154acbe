"""Decoding of the stored feed, and audits of its messages and their timing."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits import messages, timing
from feedlake.operators.decode import decode_envelopes, service_events
from feedlake.plans.inputs import read_messages, read_runs
from feedlake.plans.sql_parts import DECODED_CTES, EVENT_COLUMNS_SQL, lenient_cast_sql
from feedlake.schema import EVENT_COLUMNS, EVENT_TYPES
from feedlake.sources.scratch import create_scratch_folder


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed messages into envelopes, keeping payload fields as strings."""
    raw_messages = read_messages(spark, data_dir).select("message_id", "value")
    return decode_envelopes(raw_messages, typed=False)


DECODE_MESSAGES_SQL = f"""
    WITH {DECODED_CTES} SELECT message_id, position, type, service, {EVENT_COLUMNS_SQL} FROM envelopes
"""


def flatten_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed into one typed row per game event."""
    return service_events(read_messages(spark, data_dir).select("message_id", "value"))


FLATTEN_CAST_SQL = (
    f"WITH {DECODED_CTES} SELECT message_id, position, {EVENT_COLUMNS_SQL} FROM events"
)


def message_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count envelopes and messages by logger, type, service and route."""
    return messages.count_message_types(read_messages(spark, data_dir))


MESSAGE_KIND_COUNTS_SQL = f"""
    WITH {DECODED_CTES}
    SELECT log_source, type, service,
           if(is_event, 'event', if(is_heartbeat, 'heartbeat', 'ignored')) AS route,
           count(*) AS n_envelopes, count(DISTINCT message_id) AS n_messages
    FROM envelopes GROUP BY ALL
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of messages that would otherwise be silently dropped."""
    return messages.quarantine_messages(
        read_messages(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


MESSAGE_QUARANTINE_SQL = rf"""
    WITH {DECODED_CTES}
    FROM (
        SELECT message_id, log_source, CASE
            WHEN value IS NULL OR regexp_full_match(value, '[ \t\n\r]*') THEN 'empty'
            WHEN message_id NOT IN (SELECT message_id FROM envelopes) THEN 'unreadable'
            WHEN message_id IN (
                SELECT message_id FROM envelopes WHERE is_event AND coalesce({EVENT_COLUMNS_SQL}) IS NULL
            ) THEN 'no_payload'
            WHEN message_id IN (SELECT message_id FROM events WHERE timestamp IS NULL)
                THEN 'no_timestamp'
        END AS reason, value
        FROM feed_messages
    )
    WHERE reason IS NOT NULL
"""


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that become null or are truncated when cast, per payload field."""
    return messages.count_cast_failures(read_messages(spark, data_dir))


def _field_failures_sql(name: str, sql_type: str) -> str:
    is_integer = sql_type in ("int", "bigint")
    return rf"""(
        WITH texts AS (
            SELECT "{name}" AS text, {lenient_cast_sql("text", sql_type)} IS NULL AS failed
            FROM envelopes WHERE is_event AND text IS NOT NULL
        )
        SELECT '{name}' AS field, count(*) AS n_present, count(*) FILTER (failed) AS n_failed,
               count(*) FILTER ({is_integer} AND NOT failed AND regexp_matches(text, '\.\d*[1-9]'))
                   AS n_cut,
               (SELECT text FROM texts WHERE failed GROUP BY text ORDER BY -count(*), text LIMIT 1)
                   AS commonest_failure
        FROM texts
    )"""


CAST_FAILURES_SQL = f"WITH {DECODED_CTES} " + " UNION ALL ".join(
    _field_failures_sql(name, sql_type)
    for name, sql_type in EVENT_TYPES.items()
    if sql_type != "string"
)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload keys that are not in the schema, by event type."""
    return messages.find_unknown_payload_keys(read_messages(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = rf"""
    WITH {DECODED_CTES}
    SELECT event_name, payload_key, count(*) AS n_events,
           floor(epoch(min(received_at)))::BIGINT AS first_seen,
           floor(epoch(max(received_at)))::BIGINT AS last_seen,
           regexp_full_match(payload_key, '\w+') AND lower(payload_key) IN {EVENT_COLUMNS}
               AS is_case_variant
    FROM (SELECT *, unnest(list_distinct(payload_keys)) AS payload_key FROM envelopes)
    WHERE is_event AND payload_key NOT IN {EVENT_COLUMNS}
    GROUP BY event_name, payload_key
"""


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than one minute in which a logger received no heartbeat."""
    return timing.find_heartbeat_gaps(
        read_messages(spark, data_dir), read_runs(spark, data_dir)
    )


HEARTBEAT_GAPS_SQL = f"""
    WITH {DECODED_CTES},
    moments AS (
        SELECT log_source, epoch_us(moment) AS us, bool_or(is_heartbeat) AS recovered
        FROM (
            SELECT log_source, received_at AS moment, is_heartbeat FROM envelopes WHERE is_heartbeat
            UNION ALL SELECT log_source, unnest([started_at, ended_at]), false FROM logger_runs
        )
        JOIN logger_runs USING (log_source)
        WHERE moment BETWEEN started_at AND ended_at
        GROUP BY ALL
    )
    SELECT log_source, lag(us) OVER (PARTITION BY log_source ORDER BY us) AS gap_start_us,
           us AS gap_end_us, recovered
    FROM moments QUALIFY gap_end_us - gap_start_us > 60000000
"""


def logger_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock offsets between pairs of loggers from messages that both received."""
    return timing.estimate_clock_offsets(read_messages(spark, data_dir))


LOGGER_CLOCK_OFFSETS_SQL = """
    WITH once AS (
        SELECT log_source, value, epoch_us(min(received_at)) AS us
        FROM feed_messages GROUP BY ALL HAVING count(*) = 1
    )
    SELECT a.log_source AS source_a, b.log_source AS source_b, count(*) AS n_shared,
           list_sort(list(b.us - a.us))[(count(*) + 1) // 2] AS median_us,
           min(b.us - a.us) AS min_us, max(b.us - a.us) AS max_us
    FROM once a JOIN once b ON a.value = b.value AND a.log_source < b.log_source
    GROUP BY source_a, source_b
"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case event delivery lag per logger and world."""
    return timing.estimate_delivery_lag(read_messages(spark, data_dir))
