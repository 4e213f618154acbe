"""Fixed schemas for messages, events, the raw log and the archive."""

import re
from collections.abc import Mapping
from types import MappingProxyType

# Feed payload fields and their SQL types. All event types share one schema, each populating some
# fields and leaving the rest null. Events have no ID; these 42 fields form the deduplication key.
EVENT_TYPES = {
    "achievement_id": "int",
    "amount": "int",
    "attacker_character_id": "bigint",
    "attacker_fire_mode_id": "int",
    "attacker_loadout_id": "int",
    "attacker_vehicle_id": "int",
    "attacker_weapon_id": "int",
    "battle_rank": "int",
    "character_id": "bigint",
    "character_loadout_id": "int",
    "context": "string",
    "duration_held": "int",
    "event_name": "string",
    "experience_bonus": "float",
    "experience_id": "int",
    "facility_id": "int",
    "faction_id": "int",
    "faction_nc": "float",
    "faction_tr": "float",
    "faction_vs": "float",
    "instance_id": "int",
    "is_headshot": "boolean",
    "item_count": "int",
    "item_id": "int",
    "loadout_id": "int",
    "metagame_event_id": "int",
    "metagame_event_state": "int",
    "metagame_event_state_name": "string",
    "nc_population": "int",
    "new_faction_id": "int",
    "old_faction_id": "int",
    "other_id": "bigint",
    "outfit_id": "bigint",
    "previous_faction": "int",
    "skill_id": "int",
    "timestamp": "int",
    "tr_population": "int",
    "triggering_faction": "int",
    "vehicle_id": "int",
    "vs_population": "int",
    "world_id": "int",
    "zone_id": "int",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)
EVENT_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in EVENT_TYPES.items())

LOG_PARTITIONS = ("log_date", "log_hour", "log_source", "log_batch_id")
LOG_COLUMNS = (*EVENT_COLUMNS, *LOG_PARTITIONS)
LOG_SCHEMA = (
    f"{EVENT_SCHEMA}, log_date date, log_hour int, log_source string, log_batch_id int"
)

ARCHIVE_PARTITIONS = ("world_id", "date")
ARCHIVE_ORDER = (*ARCHIVE_PARTITIONS, "character_id", "timestamp")
ARCHIVE_COLUMNS = (*EVENT_COLUMNS, "_repeated", "date")
ARCHIVE_SCHEMA = f"{EVENT_SCHEMA}, _repeated bigint, date date"

MESSAGE_SCHEMA = (
    "message_id bigint, log_source string, received_at timestamp_ntz, value string"
)
RUN_SCHEMA = "log_source string, started_at timestamp_ntz, ended_at timestamp_ntz, interval_seconds int"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, dates array<string>"

# Schema evolution: payload fields added to the feed later, with their SQL types. They are logged
# and archived, but excluded from the deduplication key because older loggers don't record them.
AddedFields = Mapping[str, str]
NO_ADDED_FIELDS: AddedFields = MappingProxyType({})

_RESERVED_NAMES = {
    *LOG_COLUMNS,
    *ARCHIVE_COLUMNS,
    *(
        "value",
        "received_at",
        "position",
        "type",
        "service",
        "batch_end",
        "period",
        "micro_batch",
    ),
}


def extend_schema(columns: str, added_fields: AddedFields) -> str:
    """Append `added_fields` to a DDL schema. Raises ValueError for an invalid name or type."""
    for name, sql_type in added_fields.items():
        if name in _RESERVED_NAMES or not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} can't be the name of an added field")
        if sql_type not in EVENT_TYPES.values():
            raise ValueError(
                f"a field's type must be one of {sorted({*EVENT_TYPES.values()})}"
            )
    return ", ".join([columns, *map(" ".join, added_fields.items())])
