"""Constants and column expressions for classifying and counting game events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game servers that are never idle; the feed is unhealthy if they are missing.
EXPECTED_WORLDS = (1, 10, 13, 17)

# Inclusive range of loadout (class) IDs for each faction.
FACTION_LOADOUTS = {"vs": (1, 6), "nc": (7, 12), "tr": (13, 18)}

# The feed's documented event_name values.
EVENT_TYPES = (
    "Experience",
    "Death",
    "VehicleLoss",
    "Login",
    "Logout",
    "RankUp",
    "Achievement",
    "SkillGrant",
    "ItemGrant",
    "FacilityChange",
    "FacilityCredit",
    "Metagame",
    "ZoneLock",
)

# The experience_id for an assist, and the inclusive range for supporting another character.
ASSIST_EXPERIENCE = 2
SUPPORT_EXPERIENCE = (20, 29)


def is_event_type(*event_types: str) -> Column:
    """Check whether `event_name` exactly matches one of `event_types`."""
    return F.col("event_name").isin(*event_types)


def is_valid_id(id_column: str) -> Column:
    """Match rows where the ID is set. The feed uses 0 or null for a missing ID."""
    return F.col(id_column) != 0


def are_distinct_characters(left: str, right: str) -> Column:
    """Check whether two columns contain valid, different character IDs."""
    return is_valid_id(left) & is_valid_id(right) & (F.col(left) != F.col(right))


def is_attack() -> Column:
    """Match events caused by another character rather than the victim or the environment."""
    return are_distinct_characters("attacker_character_id", "character_id")


def is_kill() -> Column:
    """Match deaths caused by another character."""
    return is_event_type("Death") & is_attack()


def is_assist() -> Column:
    """Match events where `character_id` earned experience for helping to kill `other_id`."""
    return is_event_type("Experience") & (F.col("experience_id") == ASSIST_EXPERIENCE)


def is_support() -> Column:
    """Match events where `character_id` earned experience for supporting `other_id`."""
    return is_event_type("Experience") & F.col("experience_id").between(
        *SUPPORT_EXPERIENCE
    )


def sum_if(condition: Column, value: Column | str = "_repeated") -> Column:
    """Sum `value` over matching rows, or return 0 if none. Defaults to counting archived events."""
    value_column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_column)), F.lit(0))
