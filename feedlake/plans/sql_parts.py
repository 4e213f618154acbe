"""DuckDB SQL fragments shared by multiple queries."""

from feedlake.schema import EVENT_COLUMNS, EVENT_TYPES

EVENT_COLUMNS_SQL = ", ".join(f'"{name}"' for name in EVENT_COLUMNS)
WORLDS = "[1, 10, 13, 17]"


def utc_day(seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor({seconds} / 86400)::INT)"


def round_down(seconds: str, step: int) -> str:
    return f"(floor({seconds} / {step})::BIGINT * {step})"


EVENT_DAY = utc_day("timestamp")
ON_TIME = f"(log_date = {EVENT_DAY} OR log_date = {EVENT_DAY} + 1 AND log_hour = 0)"
YESTERDAY = "(SELECT max(log_date) - 1 FROM event_log)"


def count_per_source_sql(relation: str) -> str:
    """Build a subquery that counts the copies (`n`) of each event per source in `relation`."""
    return f"(SELECT {EVENT_COLUMNS_SQL}, log_source, count(*) AS n FROM {relation} GROUP BY ALL)"


def merge_sources_sql(relation: str) -> str:
    """Build a subquery that deduplicates `relation` across sources into archive rows."""
    return f"""(
        SELECT {EVENT_COLUMNS_SQL}, max(n) AS _repeated, {EVENT_DAY} AS date
        FROM {count_per_source_sql(relation)} GROUP BY ALL
    )"""


def compacted(log_table: str) -> str:
    """Build a subquery that returns the archive rows for all complete days in `log_table`."""
    return f"""(
        FROM {merge_sources_sql(f"{log_table} WHERE {ON_TIME}")}
        WHERE date IN (SELECT log_date FROM {log_table})
          AND date + 1 IN (SELECT log_date FROM {log_table} WHERE log_hour = 0)
    )"""


def lenient_cast_sql(expr: str, sql_type: str) -> str:
    """Build a lenient cast of a payload string to `sql_type`. Invalid values become NULL."""
    trimmed = f"lower(trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
    if sql_type == "string":
        return expr
    if sql_type == "boolean":
        return f"""CASE WHEN {trimmed} IN ('t', 'true', 'y', 'yes', '1') THEN true
                        WHEN {trimmed} IN ('f', 'false', 'n', 'no', '0') THEN false END"""
    if sql_type == "float":
        pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan"
        return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS FLOAT), NULL)"
    integer_part = rf"regexp_replace({trimmed}, '([+-]?)(\d*).*', '\10\2')"
    return rf"""if(regexp_full_match({trimmed}, '[+-]?(\d+|\d*\.\d*)'),
                   try_cast({integer_part} AS {sql_type}), NULL)"""


def _last_member(extract_func: str, key: str) -> str:
    members = f"list_reverse({extract_func}(envelope, '$.*'))"
    return f"{members}[list_position(list_reverse(json_keys(envelope)), '{key}')]"


_PAYLOAD_TEXTS = ", ".join(
    f"payload_texts[list_position(payload_keys, '{name}')] AS \"{name}\""
    for name in EVENT_COLUMNS
)
_TYPED_FIELDS = ", ".join(
    f'{lenient_cast_sql(f"envelopes.{name}", sql_type)} AS "{name}"'
    for name, sql_type in EVENT_TYPES.items()
)

# Defines `envelopes` with raw payload strings and `events` with typed service events.
DECODED_CTES = f"""
    parsed AS (SELECT *, if(json_valid(value), value, NULL)::JSON AS doc FROM feed_messages),
    listed AS (
        SELECT *, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS items
        FROM parsed WHERE doc IS NOT NULL
    ),
    objects AS (
        SELECT message_id, log_source, received_at, unnest(items) AS envelope,
               generate_subscripts(items, 1)::INT - 1 AS position
        FROM listed WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
    ),
    opened AS (
        SELECT *,
               {_last_member("json_extract_string", "type")} AS type,
               {_last_member("json_extract_string", "service")} AS service,
               {_last_member("json_extract", "payload")} AS payload,
               list_reverse(json_keys(payload)) AS payload_keys,
               list_reverse(json_extract_string(payload, '$.*')) AS payload_texts
        FROM objects
    ),
    envelopes AS (
        SELECT message_id, log_source, received_at, position, type, service, payload_keys,
               coalesce(type = 'serviceMessage' AND service = 'event', false) AS is_event,
               coalesce(type = 'heartbeat' AND service = 'event', false) AS is_heartbeat,
               {_PAYLOAD_TEXTS}
        FROM opened
    ),
    events AS (
        SELECT message_id, log_source, received_at, position, {_TYPED_FIELDS}
        FROM envelopes WHERE is_event
    )"""

# Adds `batched` with each message's batch and `health` with one row per batch.
BATCH_HEALTH_CTES = f"""{DECODED_CTES},
    runs AS (
        SELECT *, if(interval_seconds > 0, interval_seconds, 60)::BIGINT AS length,
               floor(epoch(started_at) / length)::BIGINT AS first_slot,
               floor(epoch(ended_at) / length)::BIGINT AS last_slot
        FROM logger_runs
    ),
    batches AS (
        SELECT log_source, (slot - first_slot + 1)::INT AS log_batch_id,
               slot * length AS batch_start, (slot + 1) * length AS batch_end
        FROM (SELECT *, unnest(generate_series(first_slot, last_slot)) AS slot FROM runs)
    ),
    batched AS (
        SELECT b.*, message_id
        FROM batches b LEFT JOIN feed_messages m ON m.log_source = b.log_source
         AND epoch_us(received_at) >= batch_start * 1000000
         AND epoch_us(received_at) < batch_end * 1000000
    ),
    contents AS (
        SELECT batched.log_source, log_batch_id, batch_start, batch_end,
               count(DISTINCT message_id) AS n_messages,
               count(*) FILTER (is_event) AS n_events,
               count(*) FILTER (is_heartbeat) > 0 AS has_heartbeat,
               list_sort(list_distinct(list({lenient_cast_sql("world_id", "int")}))) AS seen_worlds
        FROM batched LEFT JOIN envelopes USING (message_id) GROUP BY ALL
    ),
    verdicts AS (
        SELECT *, (4 - len(list_intersect(seen_worlds, {WORLDS})))::INT AS n_missing,
               NOT has_heartbeat OR n_missing >= 2 AS is_bad
        FROM contents
    ),
    health AS (
        SELECT *, log_batch_id - max(if(is_bad, 0, log_batch_id))
                  OVER (PARTITION BY log_source ORDER BY log_batch_id) AS bad_streak
        FROM verdicts
    )"""


def kills_sql(table: str) -> str:
    """Build a subquery for the kills in `table`, adding `killer_id`, `victim_id` and `kill_ts`."""
    return f"""(
        SELECT *, attacker_character_id AS killer_id, character_id AS victim_id,
               timestamp::BIGINT AS kill_ts
        FROM {table}
        WHERE event_name = 'Death' AND killer_id <> 0 AND victim_id <> 0 AND killer_id <> victim_id
    )"""


KILLS_CTE = f"kills AS {kills_sql('event_archive')}"


def total(expr: str, condition: str = "true") -> str:
    """Build a BIGINT sum of `expr` over the rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::BIGINT"
