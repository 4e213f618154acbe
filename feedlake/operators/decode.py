"""Decode raw feed messages into envelopes and typed events.

A message is a JSON object (one envelope) or an array of objects (one envelope each). Any other
text has no envelope. Every function takes the payload `fields` it should decode, because the
parser skips the others much faster than it reads them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.casts import lenient_cast, can_use_try_cast
from feedlake.schema import EVENT_COLUMNS, EVENT_TYPES, NO_ADDED_FIELDS, AddedFields

# A plain message is a single JSON object that matches the schema.
_IS_PLAIN = "startswith(value, '{') AND lone.misfit IS NULL"


def _is_event_service_message(envelope: Column | None, message_type: str) -> Column:
    get_field = F.col if envelope is None else envelope.getField
    return (get_field("type") == message_type) & (get_field("service") == "event")


def is_service_event(envelope: Column | None = None) -> Column:
    """Check whether the envelope (the current row by default) contains a game event."""
    return _is_event_service_message(envelope, "serviceMessage")


def is_heartbeat(envelope: Column | None = None) -> Column:
    """Check whether the envelope (the current row by default) is an event service heartbeat."""
    return _is_event_service_message(envelope, "heartbeat")


def string_payload_type(fields: Sequence[str] = EVENT_COLUMNS) -> str:
    """Return the DDL type of a payload struct whose fields are all strings."""
    return f"struct<{', '.join(f'{name}: string' for name in fields)}>"


def _ensure_parallelism(messages: DataFrame) -> DataFrame:
    """Repartition batch input with too few partitions; parsing costs far more than the shuffle."""
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if messages.rdd.getNumPartitions() < cores
        else messages
    )


def _envelope_schema(payload_type: str) -> str:
    return f"type string, service string, payload {payload_type}"


def _envelope_sql(parsed: str, payload: str) -> str:
    return f"struct({parsed}.type AS type, {parsed}.service AS service, {payload} AS payload)"


def _parse_single_objects(messages: DataFrame, payload_type: str) -> DataFrame:
    """Parse `value` as a single JSON object into `lone`. Plain messages need no further parsing."""
    schema = f"{_envelope_schema(payload_type)}, misfit string"
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": "misfit"})
    return _ensure_parallelism(messages).withColumn(
        "lone", F.when(F.col("value").startswith("{"), parsed)
    )


def _fallback_envelopes_sql(payload_type: str) -> str:
    """Build SQL that parses the envelopes of any message, yielding null if it is malformed.

    Spark's parser ignores errors inside a field, including syntax errors and non-object payloads.
    Syntax is therefore validated by parsing with an empty schema. The payload type is checked by
    parsing it as a string, after prefixing a space to string values that start with a brace.
    """
    padded_json = r"""regexp_replace(value, r'"(?=[{]|\\u007[bB])', '" ')"""
    payload = "if(startswith(raw.payload, '{'), parsed.payload, NULL)"
    return f"""
        CASE WHEN forall(from_json(value, 'array<struct<>>'), item -> item IS NOT NULL)
        THEN zip_with(
            from_json(value, 'array<struct<{_envelope_schema(payload_type)}>>'),
            from_json({padded_json}, 'array<struct<payload string>>'),
            (parsed, raw) -> {_envelope_sql("parsed", payload)}
        ) END
    """


def _text_envelopes(payload_type: str) -> Column:
    plain_sql = _envelope_sql("lone", "lone.payload")
    return F.expr(
        f"if({_IS_PLAIN}, array({plain_sql}), {_fallback_envelopes_sql(payload_type)})"
    )


def _typed_envelopes(fields: Mapping[str, str]) -> Column:
    fields_ddl = ", ".join(map(" ".join, fields.items()))
    casts_sql = ", ".join(
        f"{lenient_cast(f'e.payload.{name}', fields[name])} AS {name}"
        for name in fields
    )
    strict_sql = _envelope_sql(
        "lone", f"try_cast(lone.payload AS struct<{fields_ddl}>)"
    )
    lenient_sql = _envelope_sql("e", f"struct({casts_sql})")
    return F.expr(f"""
        CASE WHEN {_IS_PLAIN} AND {can_use_try_cast("value")} THEN array({strict_sql})
             WHEN {_IS_PLAIN} THEN transform(array(lone), e -> {lenient_sql})
             ELSE transform({_fallback_envelopes_sql(string_payload_type(list(fields)))}, e -> {lenient_sql}) END
        """)


def parse_messages(messages: DataFrame, payload_type: str) -> DataFrame:
    """Parse `value` into `envelopes`, an array of (type, service, payload) or null if malformed."""
    # Wrapping the parse in a generator stops the optimizer from inlining it in downstream filters.
    envelopes = F.explode(F.array(_text_envelopes(payload_type))).alias("envelopes")
    return _parse_single_objects(messages, payload_type).select(
        *messages.columns, envelopes
    )


def decode_envelopes(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_COLUMNS,
    typed: bool = True,
    keep_unreadable: bool = False,
    added: AddedFields = NO_ADDED_FIELDS,
) -> DataFrame:
    """Return a row per envelope, replacing `value` with `position`, `type`, `service` and `fields`.

    The fields, including `added` ones, are cast to their types if `typed`, else left as strings.
    With `keep_unreadable`, a message without envelopes is kept as one row with a null `position`.
    """
    field_types = {**{name: EVENT_TYPES[name] for name in fields}, **added}
    payload_type = string_payload_type(list(field_types))
    envelopes = (
        _typed_envelopes(field_types) if typed else _text_envelopes(payload_type)
    )
    explode = F.posexplode_outer if keep_unreadable else F.posexplode
    other_cols = [name for name in messages.columns if name != "value"]
    return (
        _parse_single_objects(messages, payload_type)
        .select(*other_cols, explode(envelopes).alias("position", "envelope"))
        .select(
            *other_cols,
            "position",
            "envelope.type",
            "envelope.service",
            "envelope.payload.*",
        )
    )


def service_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return one typed row per game event, filtering out heartbeats and other messages."""
    return (
        decode_envelopes(messages, fields)
        .filter(is_service_event())
        .drop("type", "service")
    )
