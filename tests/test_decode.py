"""Tests for envelope decoding. Messages are synthetic, and some are intentionally malformed."""

import json
import random

from feedlake.operators.decode import decode_envelopes, service_events
from feedlake.schema import EVENT_TYPES
from tests.building import HEARTBEAT, make_event_json
from tests.comparing import assert_same_rows, final_plan

# Maps each raw message to its expected envelopes, as (type, amount) tuples.
ENVELOPES = {
    '{"type":"a","payload":{"amount":" 1\\n"}}': [("a", " 1\n")],
    '[{"type":"a"},\n{"payload":{"amount":2},"type":"b"}]': [("a", None), ("b", "2")],
    '{"payload":{"amount":[1,{"x":true}]}}': [(None, '[1,{"x":true}]')],
    '{"type":"x","type":"a","payload":{"amount":"1","amount":"2"}}': [("a", "2")],
    '{"type":"a","payload":{"amount":"1","amount":null}}': [("a", None)],
    '{"Type":"a","payload":{"Amount":"1"}}': [(None, None)],
    '{"payload":"{\\"amount\\":1}","type":"a"}': [("a", None)],
    '[{"payload":[{"amount":1}],"type":"a"},{"type":"b"}]': [("a", None), ("b", None)],
    '{"payload":{"amount":"1"},"type":"a","payload":7}': [("a", None)],
    '{"payload":{"amount":"1"},"type":"a","payload":"{x"}': [("a", None)],
    '{"payload":{"amount":"1"},"payload":"\\u007b\\"amount\\":\\"1\\"}"}': [
        (None, None)
    ],
    '[{"payload":{"amount":"{x"}}]': [(None, "{x")],
    '{"misfit":"x","type":"a"}': [("a", None)],
    ' {"type":"a"}': [("a", None)],
    "{}": [(None, None)],
    None: [],
    " ": [],
    "null": [],
    '"text"': [],
    "[]": [],
    '[{"type":"a"},null]': [],
    '[{"type":"a"},1]': [],
    '[[{"type":"a"}]]': [],
    '{"type":"a","payload":{"amount":"1"': [],
    '{"type":"a","payload":{"amount":tru}}': [],
    '{"type":"a","service":"b","payload":{"amount":{:}}}': [],
    '{"type":"a","payload":{"amount":"\\q"}}': [],
}


def assert_decodes(spark, cases):
    messages_df = spark.createDataFrame(list(cases), "string").selectExpr(
        "value AS text", "value"
    )
    decoded_df = decode_envelopes(messages_df, typed=False).select(
        "text", "position", "type", "amount"
    )
    expected = [
        (text, position, *envelope)
        for text, envelopes in cases.items()
        for position, envelope in enumerate(envelopes)
    ]
    assert_same_rows(decoded_df, expected)


def test_messages_decode_to_expected_envelopes(spark):
    assert_decodes(spark, ENVELOPES)


def random_message(rng):
    """Generate JSON with edge-case values and duplicate keys, corrupting it 60% of the time."""
    leaves = ['"1"', '"é\\n"', '""', "2", "true", "null", "[]", "[1]", "{}", '{"a":1}']

    def random_object(keys, max_fields):
        sampled_keys = rng.choices(keys, k=rng.randrange(max_fields + 1))
        return (
            "{" + ",".join(f'"{key}":{random_value(key)}' for key in sampled_keys) + "}"
        )

    def random_value(key):
        is_object = key == "payload" and rng.random() < 0.8
        return (
            random_object(["amount", "other"], 3) if is_object else rng.choice(leaves)
        )

    envelopes = [
        random_object(["type", "service", "payload", "other"], 5) for _ in range(2)
    ]
    text = envelopes[0] if rng.random() < 0.8 else f"[{','.join(envelopes)}]"
    offset = rng.randrange(len(text))
    head, tail = text[:offset], text[offset:]
    extra_char = rng.choice('{}[]",:\\\nx')
    return rng.choice([text, text, head, head + tail[1:], head + extra_char + tail])


def decode_strictly(text):
    """Decode envelopes with Python's JSON parser. Return None if there is trailing data."""

    def get_as_string(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=",:", ensure_ascii=False)
        )

    try:
        parsed = json.loads(text)
    except ValueError as error:
        return None if "Extra data" in str(error) else []
    items = parsed if isinstance(parsed, list) else [parsed]
    if not all(isinstance(item, dict) for item in items):
        return []
    return [
        (get_as_string(item, "type"), get_as_string(item.get("payload"), "amount"))
        for item in items
    ]


def test_decoding_matches_strict_parser_on_fuzzed_messages(spark):
    rng = random.Random(1)
    texts = [random_message(rng) for _ in range(30_000)]
    expected = {text: decode_strictly(text) for text in texts}
    assert_decodes(
        spark,
        {
            text: envelopes
            for text, envelopes in expected.items()
            if envelopes is not None
        },
    )


def test_keep_unreadable_emits_null_rows(spark):
    messages_df = spark.createDataFrame(["[]", "cut {", HEARTBEAT], "string")
    decoded_df = decode_envelopes(messages_df, [], keep_unreadable=True)
    assert_same_rows(decoded_df, [(None, None, None)] * 2 + [(0, "heartbeat", "event")])


def test_only_service_events_become_typed_rows(spark):
    event = make_event_json(amount="2.9", is_headshot="1")
    non_events = [
        HEARTBEAT,
        event.replace('"event"', '"chat"'),
        event.replace("serviceM", "ServiceM"),
    ]
    events_df = service_events(
        spark.createDataFrame([event, event, *non_events], "string")
    )
    assert events_df.dtypes[1:] == list(EVENT_TYPES.items())
    assert_same_rows(events_df.select("amount", "is_headshot"), [(2, True)] * 2)


def test_filters_do_not_duplicate_json_parsing(spark):
    events_df = service_events(spark.createDataFrame([HEARTBEAT], "string")).filter(
        "amount > 1"
    )
    plan = final_plan(events_df)
    assert plan.count("from_json(StructField(type") == 1
    assert plan.count("from_json(ArrayType(StructType(StructField(type") == 1
