"""A compact event representation for grouping, sorting and shuffling.

An event populates about eight of its 42 columns, yet Spark processes every column each time it
hashes, compares or copies a row. Packing nests the sparse columns in structs, each of which is
null for event types that don't use it. Packing is lossless whichever columns are populated:
two events are equal if and only if their packed forms are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.schema import EVENT_COLUMNS

# Fields set on nearly every event, then those of Experience, the most common event type.
_TOP_LEVEL_FIELDS = (
    *("world_id", "character_id", "timestamp", "event_name", "zone_id"),
    *("amount", "experience_id", "loadout_id", "other_id"),
)
_ATTACK_FIELDS = (
    *(name for name in EVENT_COLUMNS if name.startswith("attacker_")),
    *("character_loadout_id", "is_headshot"),
)
_PERSONAL_FIELDS = (
    *("achievement_id", "battle_rank", "context", "facility_id", "faction_id"),
    *("item_count", "item_id", "outfit_id", "skill_id", "vehicle_id"),
)
_RARE_FIELDS = tuple(
    name
    for name in EVENT_COLUMNS
    if name not in (*_TOP_LEVEL_FIELDS, *_ATTACK_FIELDS, *_PERSONAL_FIELDS)
)
_STRUCTS = {
    "attack_fields": _ATTACK_FIELDS,
    "personal_fields": _PERSONAL_FIELDS,
    "rare_fields": _RARE_FIELDS,
}

PACKED_COLUMNS = (*_TOP_LEVEL_FIELDS, *_STRUCTS)

# A Bloom filter of this many 64-bit words is always small enough to broadcast.
_FILTER_WORDS = 400_009

# Up to this many events, the Bloom filter rejects most non-matching rows.
FILTER_CAPACITY = 32 * _FILTER_WORDS


def _nullable_struct_sql(struct_name: str, fields: tuple[str, ...]) -> str:
    all_null = " AND ".join(f"{name} IS NULL" for name in fields)
    return f"if({all_null}, NULL, struct({', '.join(fields)})) AS {struct_name}"


def pack(rows: DataFrame) -> DataFrame:
    """Replace the event columns with `PACKED_COLUMNS`, followed by all other columns."""
    other_cols = [name for name in rows.columns if name not in EVENT_COLUMNS]
    return rows.selectExpr(
        *_TOP_LEVEL_FIELDS,
        *(_nullable_struct_sql(*struct) for struct in _STRUCTS.items()),
        *other_cols,
    )


def event_hash() -> Column:
    """Hash a packed event. As the leading sort key, it avoids column-by-column comparisons."""
    return F.xxhash64(*PACKED_COLUMNS).alias("event_hash")


def prefilter_by_events(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Filter packed `rows` with a Bloom filter of the packed `events`, without shuffling `rows`.

    False positives are rare up to a few million events. An exact `look_up` removes them.
    """
    word_index = F.pmod(event_hash(), F.lit(_FILTER_WORDS))
    bit_mask = F.expr(
        "shiftleft(1L, int(event_hash & 63)) | shiftleft(1L, int(event_hash >>> 58))"
    )
    bloom_filter = (
        events.select(event_hash(), word_index.alias("_word"))
        .groupBy("_word")
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return (
        rows.select("*", event_hash(), word_index.alias("_word"))
        .join(F.broadcast(bloom_filter), "_word")
        .filter(F.col("_bits").bitwiseAND(bit_mask) == bit_mask)
        .select(*rows.columns)
    )


def look_up(rows: DataFrame, lookup: DataFrame, value_col: str) -> DataFrame:
    """Left join `value_col` from `lookup` to `rows`, using the packed event as the join key."""
    # Join on a struct because, unlike top-level columns, its fields are compared null-safely.
    join_keys = [event_hash(), F.struct(*PACKED_COLUMNS).alias("event")]
    other_cols = [name for name in rows.columns if name not in PACKED_COLUMNS]
    return (
        rows.select(*join_keys, *other_cols)
        .join(lookup.select(*join_keys, value_col), ["event_hash", "event"], "left")
        .select("event.*", *other_cols, value_col)
    )


def unpack(rows: DataFrame) -> DataFrame:
    """Replace `PACKED_COLUMNS` with the event columns, followed by all other columns."""
    paths = {
        name: f"{struct}.{name}"
        for struct, fields in _STRUCTS.items()
        for name in fields
    }
    other_cols = [name for name in rows.columns if name not in PACKED_COLUMNS]
    return rows.selectExpr(
        *(paths.get(name, name) for name in EVENT_COLUMNS), *other_cols
    )
