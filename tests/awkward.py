"""Small random edge-case tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, and the malformed messages are intentional.
"""

import json
import random

from tests.building import (
    HEARTBEAT,
    MIDNIGHT,
    make_archive_row,
    day,
    logged,
    utc_datetime,
    write_tables,
)

INT_MAX = 2**31 - 1

_CHARACTERS = [None, 0, -7, 1, 1, 1, 2, 2, 3, 2**62 + 1, 2**62 + 2]
_WORLDS = [None, 1, 1, 1, 1, 10, 13, 17, 40]
_TERRITORY_SHARES = [None, float("nan"), 0.0, -0.0, 20.5, 40.0, 40.0]
_OFFSETS = [
    -301,
    -6,
    -5,
    -1,
    0,
    0,
    0,
    1,
    4,
    5,
    6,
    299,
    300,
    301,
    1200,
    1201,
    2102,
    3600,
    9000,
]
_ATTACK = {
    "attacker_character_id": _CHARACTERS,
    "attacker_loadout_id": [None, 0, 6, 7, 18, 19],
}
_FIELDS_BY_KIND = {
    "Death": {
        **_ATTACK,
        "attacker_weapon_id": [None, 0, 1, 2, 3, 4, 5, 6, 7],
        "character_loadout_id": [None, 6, 7],
        "is_headshot": [None, True, False],
    },
    "VehicleLoss": {
        **_ATTACK,
        "attacker_vehicle_id": [None, 0, 1],
        "vehicle_id": [None, 1, 2],
    },
    "Experience": {
        "amount": [None, -5, 5, 5, INT_MAX],
        "experience_id": [None, 2, 2, 2, 19, 20, 29, 30],
        "other_id": _CHARACTERS,
    },
    "Login": {},
    "Logout": {},
    "RankUp": {"battle_rank": [None, 1, 2, 30]},
    "ItemGrant": {"context": [None, "", "é\n\"'", "x" * 5000]},
    "FacilityChange": {
        "facility_id": [None, 1, 1, 1],
        "new_faction_id": [None, 1, 1, 2],
        "old_faction_id": [None, 1, 3],
    },
    "FacilityCredit": {
        "facility_id": [None, 1, 1, 1],
        "outfit_id": [None, 0, 5, 5, 2**60],
    },
    "Metagame": {
        "instance_id": [None, *range(12)],
        "metagame_event_state_name": [
            None,
            "started",
            "started",
            "ended",
            "ended",
            "canceled",
        ],
        "faction_vs": _TERRITORY_SHARES,
        "faction_nc": _TERRITORY_SHARES,
        "faction_tr": _TERRITORY_SHARES,
    },
}
_KINDS = [*_FIELDS_BY_KIND, "Death", "Death", "Experience"] * 4 + [
    None,
    "",
    "death",
    "Login ",
]
_EDGE_CASE_NUMBERS = [
    " 10 ",
    "+13",
    "17.9",
    "1.",
    "-.5",
    "1.00",
    "1e1",
    "",
    "-",
    "x",
    "9" * 20,
    1,
    None,
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "null",
    "17",
    "[]",
    "{}",
    "<p>busy</p>",
    f"[{HEARTBEAT}, null]",
    f"[{HEARTBEAT}, 3]",
    '{"service":"link","type":"heartbeat"}',
    '{"service":"event","type":"heartbe\\u0061t"}',
    '{"service":"event","type":"serviceMessage"}',
    '{"service":"event","type":"serviceMessage","payload":"{\\"world_id\\":1}"}',
    '{"payload":[{"world_id":1}],"service":"event","type":"serviceMessage"}',
    '{"service":"event","type":"serviceMessage","payload":{"world_id":01}}',
    '{"service":"event","type":"serviceMessage","payload":{"x":1,"x":null,"World_Id":"1"}}',
    '{"service":"chat","type":"serviceMessage","payload":{"world_id":"23"}}',
    '{"service":"event","type":"serviceMessage","payload":{"amount":"1"},"payload":"{x"}',
    '{"service":"event","type":"serviceMessage","payload":{"faction_nc":"-NaN"}}',
    '{"service":"event","type":"serviceMessage","payload":{"faction_nc":"\\u00011.5"}}',
    '{"service":"event","type":"serviceMessage","payload":{"is_headshot":"\\u0001true"}}',
]


def _random_event(rng: random.Random, day_offsets: list[int]) -> dict:
    event_name = rng.choice(_KINDS)
    choices = {
        "character_id": _CHARACTERS,
        "world_id": _WORLDS,
        "zone_id": [None, 2, 2, 2, 2],
    }
    choices |= _FIELDS_BY_KIND.get(event_name, _ATTACK)
    timestamp = MIDNIGHT + 86400 * rng.choice(day_offsets) + rng.choice(_OFFSETS)
    fields = {name: rng.choice(values) for name, values in choices.items()}
    return {**fields, "event_name": event_name, "timestamp": timestamp}


def _archive(rng: random.Random, events: list[dict]) -> list[dict]:
    rows = events + rng.choices(events, k=len(events) // 8)
    return [
        make_archive_row(repeated=rng.choice([1, 1, 1, 2, 5]), **event)
        for event in rows
    ]


def _log(rng: random.Random, events: list[dict]) -> list[dict]:
    rows = []
    for event in events:
        event_time = event["timestamp"]
        if rng.random() < 0.06:
            invalid_event = {
                **event,
                "timestamp": rng.choice([None, -1, 0, -INT_MAX - 1, INT_MAX]),
            }
            event = rng.choice([{}, invalid_event, invalid_event])
        for source in rng.choices(
            ["a", "a", "B", "c", "é", "z"], k=rng.choice([1, 2, 3, 6])
        ):
            delay = rng.choice([0, 0, 0, 0, 60, -600, 3600, 7200, 86400, 200_000])
            rows.append(
                logged(source, event_time + delay, rng.randrange(1, 300), **event)
            )
    return rows


def _random_message_text(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return HEARTBEAT
    payload = {
        name: str(value)
        for name, value in _random_event(rng, [0]).items()
        if value is not None
    }
    payload["world_id"] = rng.choice(["1", "10", "13", "17"])
    if rng.random() < 0.3:
        field = rng.choice(
            ["world_id", "timestamp", "outfit_id", "is_headshot", "faction_nc", "é"]
        )
        payload[field] = rng.choice(_EDGE_CASE_NUMBERS)
    text = json.dumps(
        {"payload": payload, "service": "event", "type": "serviceMessage"}
    )
    duplicate_key_text = text.replace(
        '"payload": {', '"type": "x", "payload": {"event_name": "first", '
    )
    return rng.choice(
        [text] * 8 + [f"[{text},\n{text}]", duplicate_key_text, text[:-9]]
    )


def _runs() -> list[dict]:
    run_specs = {
        "steady": (-900.5, 900, None),
        "quick": (-300, 299.999999, 30),
        "uneven": (-100, 700, 77),
        "zero-interval": (1500, 2000, 0),
        "deaf": (850, 1400, -5),
        "brief": (10, 20, 60),
        "backwards": (500, 100, 60),
    }
    return [
        {
            "log_source": source,
            "started_at": utc_datetime(MIDNIGHT + start),
            "ended_at": utc_datetime(MIDNIGHT + end),
            "interval_seconds": interval,
        }
        for source, (start, end, interval) in run_specs.items()
    ]


def _random_messages(rng: random.Random) -> list[dict]:
    sources = [
        "steady",
        "steady",
        "quick",
        "uneven",
        "zero-interval",
        "backwards",
        "unlisted",
    ]
    rows = []
    for _ in range(900):
        text = (
            rng.choice(_EDGE_CASE_TEXTS)
            if rng.random() < 0.12
            else _random_message_text(rng)
        )
        sent_offset = rng.randrange(-960, 2100, 10)
        for source in rng.choices(sources, k=4):
            if source == "steady" and -300 <= sent_offset < 400:
                continue
            received_at = utc_datetime(
                MIDNIGHT + sent_offset + rng.choice([0, 0, -0.000001, 0.25, 3])
            )
            message = {"log_source": source, "received_at": received_at, "value": text}
            rows.append({"message_id": len(rows), **message})
    return rows


def _compaction_requests() -> list[dict]:
    date_lists = [
        None,
        [],
        [str(day(0)), str(day(1)), str(day(0)), str(day(40)), "9999-12-31"],
        [str(day(1))] * 1000,
        [str(day(2))] * 1001,
        [str(day(2)), None],
        [str(day(2)), "2023-02-29"],
        [f"{day(2)}\n"],
        ["20240312"],
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": utc_datetime(MIDNIGHT + 86400),
            "dates": dates,
        }
        for request_id, dates in enumerate(date_lists)
    ]


def write_edge_case_tables(data_dir, seed: int = 1) -> None:
    """Write all five tables. The log overlaps the archive, including on the day to be compacted."""
    rng = random.Random(seed)
    archived_events = [
        _random_event(rng, [-20, -12, -9, -8, -2, -1, 3, 4]) for _ in range(1500)
    ]
    recent_events = [_random_event(rng, [0, 1, 2]) for _ in range(500)]
    log = _log(rng, recent_events + archived_events[:250])
    write_tables(
        data_dir,
        event_archive=_archive(rng, archived_events),
        event_log=[row for row in log if row["log_date"] <= day(3)],
        feed_messages=_random_messages(rng),
        logger_runs=_runs(),
        compaction_requests=_compaction_requests(),
    )
