"""Reports on outfit membership, facility ownership and captures, and territory contests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import HOUR, floor_div
from feedlake.functions.events import (
    FACTION_LOADOUTS,
    is_event_type,
    is_valid_id,
    sum_if,
)
from feedlake.operators.ordered import collapse_consecutive_runs
from feedlake.operators.ranges import explode_range
from feedlake.reports.combat import kills
from feedlake.sources.scratch import materialize

ZONE_KEY = ["world_id", "zone_id"]
FACILITY_KEY = [*ZONE_KEY, "facility_id"]

_CONTEST_SALT_BUCKETS = 16


def _with_unmatched(matches: DataFrame, occasions: DataFrame) -> DataFrame:
    """Append every row of `occasions`, padded with nulls, so unmatched keys are still reported.

    An outer join would give the same report, but Spark could then neither broadcast the small
    `occasions` side nor split skewed keys on the large event side.
    """
    return matches.unionByName(occasions, allowMissingColumns=True)


def outfit_memberships(archive: DataFrame) -> DataFrame:
    """Build each character's outfit history from facility credits. Outfit 0 means no outfit."""
    observations = (
        archive.filter(
            is_event_type("FacilityCredit")
            & is_valid_id("character_id")
            & F.isnotnull("outfit_id")
        )
        .groupBy("character_id", "timestamp")
        .agg(F.max("outfit_id").alias("outfit_id"))
    )
    return collapse_consecutive_runs(
        observations, ["character_id"], "timestamp", "outfit_id"
    ).selectExpr(
        "character_id",
        "first_time AS valid_from",
        "outfit_id",
        "last_time AS last_seen",
        "next_time AS valid_to",
        "n_rows AS n_sightings",
    )


def facility_owners(archive: DataFrame) -> DataFrame:
    """Return each facility's ownership intervals, with the owning faction and its defence count."""
    changes = (
        archive.filter(is_event_type("FacilityChange"))
        .dropna(subset=[*FACILITY_KEY, "new_faction_id"])
        .groupBy(*FACILITY_KEY, "timestamp")
        .agg(F.max("new_faction_id").alias("faction_id"))
    )
    return collapse_consecutive_runs(
        changes, FACILITY_KEY, "timestamp", "faction_id"
    ).selectExpr(
        *FACILITY_KEY,
        "first_time AS held_from",
        "faction_id",
        "next_time AS held_to",
        "n_rows - 1 AS n_defences",
    )


def count_capture_participants(
    archive: DataFrame, within_seconds: int = 5
) -> DataFrame:
    """Count distinct characters and outfits credited up to `within_seconds` after each capture."""
    capture_key = [*FACILITY_KEY, "timestamp", "new_faction_id"]
    event_ts = F.col("timestamp").cast("bigint")
    owner_changed = F.col("old_faction_id") != F.col("new_faction_id")
    changes = archive.filter(is_event_type("FacilityChange") & owner_changed)
    captures = materialize(changes.select(*capture_key).dropna().distinct())
    credit_events = archive.filter(
        is_event_type("FacilityCredit") & is_valid_id("character_id")
    ).select(*FACILITY_KEY, event_ts.alias("second"), "character_id", "outfit_id")
    return (
        captures.withColumn(
            "second", F.explode(F.sequence(event_ts, event_ts + within_seconds))
        )
        .join(credit_events, [*FACILITY_KEY, "second"])
        .transform(_with_unmatched, captures)
        .groupBy(*capture_key)
        .agg(
            F.count_distinct("character_id").alias("n_characters"),
            F.count_distinct(
                F.when(is_valid_id("outfit_id"), F.col("outfit_id"))
            ).alias("n_outfits"),
        )
    )


def _state_timestamp(state: str) -> Column:
    is_state = F.col("metagame_event_state_name") == state
    return F.when(is_state, F.col("timestamp").cast("bigint"))


def contest_results(archive: DataFrame) -> DataFrame:
    """Return each contest's start and end times, status and winner by final territory share."""
    contest_key = ["world_id", "instance_id"]
    factions = list(FACTION_LOADOUTS)
    shares = [F.max(F.nanvl(f"faction_{faction}", F.lit(None))) for faction in factions]
    contests = (
        archive.filter(is_event_type("Metagame"))
        .dropna(subset=contest_key)
        .groupBy(*contest_key, "metagame_event_state_name", "timestamp")
        .agg(F.array(*shares).alias("shares"))
        .groupBy(*contest_key)
        .agg(
            F.min(_state_timestamp("started")).alias("start_ts"),
            F.max(_state_timestamp("ended")).alias("ended"),
            F.max(_state_timestamp("canceled")).alias("canceled"),
            F.max_by("shares", _state_timestamp("ended")).alias("shares"),
        )
    )
    max_share = F.array_max("shares")
    is_draw = F.size(F.filter("shares", lambda share: share == max_share)) > 1
    leader = F.coalesce(
        *(
            F.when(F.col("shares")[i] == max_share, faction)
            for i, faction in enumerate(factions)
        )
    )
    winner = F.when(
        F.forall("shares", F.isnotnull), F.when(is_draw, "draw").otherwise(leader)
    )
    status = F.when(F.isnotnull("ended"), "ended").when(
        F.isnotnull("canceled"), "canceled"
    )
    return contests.select(
        *contest_key,
        "start_ts",
        F.coalesce("ended", "canceled").alias("end_ts"),
        status.otherwise("open").alias("status"),
        winner.alias("winner"),
    )


def contest_kills(archive: DataFrame) -> DataFrame:
    """Count kills by faction within each finished contest's zone and time range.

    The range join runs as an equi-join on zone and hour, so a kill is only compared with that
    hour's contests. The join key is salted by killer ID to spread skewed keys across tasks.
    """
    contests = materialize(
        archive.filter(is_event_type("Metagame"))
        .groupBy(*ZONE_KEY, "instance_id")
        .agg(
            F.min(_state_timestamp("started")).alias("start_ts"),
            F.max(_state_timestamp("ended")).alias("end_ts"),
        )
        .dropna()
    )
    salted_kills = kills(archive).select(
        *ZONE_KEY,
        floor_div("timestamp", HOUR).alias("hour"),
        F.pmod(F.hash("killer_id"), F.lit(_CONTEST_SALT_BUCKETS)).alias("share"),
        "timestamp",
        "killer_id",
        "attacker_loadout_id",
        "_repeated",
    )
    loadout = F.col("attacker_loadout_id")
    return (
        explode_range(
            contests, "hour", floor_div("start_ts", HOUR), floor_div("end_ts", HOUR)
        )
        .withColumn("share", F.explode(F.lit(list(range(_CONTEST_SALT_BUCKETS)))))
        .join(salted_kills, [*ZONE_KEY, "hour", "share"])
        .filter("timestamp >= start_ts AND timestamp < end_ts")
        .transform(_with_unmatched, contests)
        .groupBy(*contests.columns)
        .agg(
            sum_if(F.isnotnull("killer_id")).alias("n_kills"),
            *(
                sum_if(loadout.between(*loadout_range)).alias(f"kills_{faction}")
                for faction, loadout_range in FACTION_LOADOUTS.items()
            ),
            F.count_distinct("killer_id").alias("n_killers"),
        )
    )
