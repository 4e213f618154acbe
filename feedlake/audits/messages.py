"""Audits of raw feed messages and data lost in decoding. Each audit parses the feed once."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.casts import INTEGER_TYPES, lenient_cast
from feedlake.functions.epoch import epoch_seconds
from feedlake.functions.events import sum_if
from feedlake.operators.decode import (
    decode_envelopes,
    is_heartbeat,
    is_service_event,
    parse_messages,
    string_payload_type,
)
from feedlake.schema import EVENT_COLUMNS, EVENT_TYPES
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable


def count_message_types(messages: DataFrame) -> DataFrame:
    """Count envelopes and messages per logger, envelope type, service and route."""

    def tag_headers(headers: Column, is_envelope: bool) -> Column:
        return F.transform(
            headers, lambda x: x.withField("is_envelope", F.lit(is_envelope))
        )

    # Append each message's distinct headers to count messages without shuffling their ids.
    headers = F.transform("envelopes", lambda envelope: envelope.dropFields("payload"))
    entries = F.concat(
        tag_headers(headers, True), tag_headers(F.array_distinct(headers), False)
    )
    route = F.when(is_service_event(), "event").when(is_heartbeat(), "heartbeat")
    return (
        parse_messages(messages, string_payload_type([]))
        .select("log_source", F.inline(entries))
        .groupBy(
            "log_source", "type", "service", route.otherwise("ignored").alias("route")
        )
        .agg(
            F.count_if("is_envelope").alias("n_envelopes"),
            F.count_if(~F.col("is_envelope")).alias("n_messages"),
        )
    )


def find_dropped_messages(messages: DataFrame) -> DataFrame:
    """Find messages that ingestion or compaction would silently drop, with the first reason."""
    events = F.filter("envelopes", lambda envelope: is_service_event(envelope))
    payload_fields = ", ".join(f"e.payload.{name}" for name in EVENT_COLUMNS)
    timestamp = lenient_cast("e.payload.timestamp", EVENT_TYPES["timestamp"])
    reason = (
        F.when(F.isnull("value") | F.col("value").rlike(r"\A[ \t\n\r]*\z"), "empty")
        .when(F.isnull("envelopes") | (F.size("envelopes") == 0), "unreadable")
        .when(
            F.expr(f"exists(events, e -> coalesce({payload_fields}) IS NULL)"),
            "no_payload",
        )
        .when(F.expr(f"exists(events, e -> {timestamp} IS NULL)"), "no_timestamp")
    )
    return (
        parse_messages(messages, string_payload_type())
        .withColumn("events", events)
        .select("message_id", "log_source", reason.alias("reason"), "value")
        .filter("reason IS NOT NULL")
    )


def quarantine_messages(messages: DataFrame, target: Location) -> DataFrame:
    """Append dropped messages to a table partitioned by reason, and return the full table."""
    dropped = find_dropped_messages(messages)
    table = PartitionedTable(target, dropped.schema, ["reason"])
    table.append(dropped)
    return table.read()


def count_cast_failures(messages: DataFrame) -> DataFrame:
    """Count non-null values, cast failures and truncated fractions per non-string field."""
    types = {
        name: sql_type for name, sql_type in EVENT_TYPES.items() if sql_type != "string"
    }
    fields = list(types)

    def has_type(*sql_types: str) -> Column:
        indices = [
            index for index, name in enumerate(fields) if types[name] in sql_types
        ]
        return F.col("slot").isin(indices)

    cast_failed = F.coalesce(
        *(
            F.when(has_type(sql_type), F.expr(lenient_cast("text", sql_type)).isNull())
            for sql_type in dict.fromkeys(types.values())
        )
    )
    has_fraction = F.col("text").contains(".") & F.col("text").rlike(r"\.0*[1-9]")
    cast_counts = (
        decode_envelopes(messages.select("value"), fields, typed=False)
        .filter(is_service_event())
        .select(F.posexplode(F.array(*fields)).alias("slot", "text"))
        .filter("text IS NOT NULL")
        .groupBy("slot", F.when(cast_failed, F.col("text")).alias("failure"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_fraction & has_type(*INTEGER_TYPES)).alias("n_fractions"),
        )
    )
    zero_counts = messages.sparkSession.range(len(fields)).select(
        F.col("id").cast("int"), F.lit(0)
    )
    is_failure = F.isnotnull("failure")
    most_common = F.min(F.when(is_failure, F.struct(-F.col("n"), "failure")))
    return (
        cast_counts.unionByName(zero_counts.toDF("slot", "n"), allowMissingColumns=True)
        .groupBy(F.lit(fields)[F.col("slot")].alias("field"))
        .agg(
            F.sum("n").alias("n_present"),
            sum_if(is_failure, "n").alias("n_failed"),
            sum_if(~is_failure, "n_fractions").alias("n_cut"),
            most_common["failure"].alias("commonest_failure"),
        )
    )


def find_unknown_payload_keys(messages: DataFrame) -> DataFrame:
    """Find payload keys outside the schema per event type, with first and last seen times."""
    payload = F.col("envelope.payload")
    # Parsed maps keep duplicate keys. A lookup returns the first, but the last takes precedence.
    name_entries = F.filter(
        F.map_entries(payload), lambda entry: entry.key == "event_name"
    )
    unknown = F.array_distinct(
        F.filter(F.map_keys(payload), lambda key: ~key.isin(*EVENT_COLUMNS))
    )
    lowercase_key = F.translate(
        "payload_key", string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        parse_messages(messages, "map<string, string>")
        .select("received_at", F.explode("envelopes").alias("envelope"))
        .filter(is_service_event(F.col("envelope")))
        .select(
            "received_at",
            F.try_element_at(name_entries, F.lit(-1))["value"].alias("event_name"),
            F.explode(unknown).alias("payload_key"),
        )
        .groupBy("event_name", "payload_key")
        .agg(
            F.count("*").alias("n_events"),
            F.min(epoch_seconds("received_at")).alias("first_seen"),
            F.max(epoch_seconds("received_at")).alias("last_seen"),
        )
        .withColumn("is_case_variant", lowercase_key.isin(*EVENT_COLUMNS))
    )
