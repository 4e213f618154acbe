"""Reports on kills, weapons and matchups. Event counts are weighted by `_repeated`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import DAY, floor_div
from feedlake.functions.events import (
    is_attack,
    is_kill,
    is_event_type,
    is_valid_id,
    sum_if,
)
from feedlake.operators.ordered import forward_fill, previous_non_null, scan_in_order


def kills(archive: DataFrame) -> DataFrame:
    """Return kill events, with the character columns renamed to `killer_id` and `victim_id`."""
    column_mapping = {"attacker_character_id": "killer_id", "character_id": "victim_id"}
    return archive.filter(is_kill()).withColumnsRenamed(column_mapping)


def explode_both_sides(winner: str, loser: str) -> Column:
    """Build a generator expression with one row per side: (side_id, opponent_id, won, lost)."""
    return F.expr(
        f"stack(2, {winner}, {loser}, _repeated, 0L, {loser}, {winner}, 0L, _repeated)"
        " AS (side_id, opponent_id, won, lost)"
    )


def leaderboard(archive: DataFrame, places: int = 10) -> DataFrame:
    """Return the top killers per world and date. Each task emits only its local top `places`."""
    keys = ["world_id", "date"]
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("n_kills"), "n_deaths", "character_id"
    )
    return (
        kills(archive)
        .select(*keys, explode_both_sides("killer_id", "victim_id"))
        .groupBy(*keys, F.col("side_id").alias("character_id"))
        .agg(
            F.sum("won").alias("n_kills"),
            F.sum("lost").alias("n_deaths"),
            F.count_distinct(F.when(F.col("won") > 0, F.col("opponent_id"))).alias(
                "n_victims"
            ),
        )
        .filter("n_kills > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(*keys, "place", "character_id", "n_kills", "n_deaths", "n_victims")
    )


def compare_weapons(archive: DataFrame) -> DataFrame:
    """Compute each weapon's kills, users, headshot rate, and median and maximum kills per user.

    The exact median keeps one counter per distinct kill count. This state stays small, because
    n total kills produce at most about sqrt(2n) distinct per-user counts.
    """
    return (
        kills(archive)
        .groupBy("attacker_weapon_id", "killer_id")
        .agg(
            F.sum("_repeated").alias("n"),
            sum_if(F.col("is_headshot")).alias("n_headshots"),
            sum_if(F.isnotnull("is_headshot")).alias("n_known"),
        )
        .groupBy("attacker_weapon_id")
        .agg(
            F.sum("n").alias("n_kills"),
            F.count("*").alias("n_users"),
            F.try_divide(F.sum("n_headshots"), F.sum("n_known")).alias("headshot_rate"),
            F.median("n").alias("median_user_kills"),
            F.max("n").alias("max_user_kills"),
        )
    )


def best_streaks(archive: DataFrame) -> DataFrame:
    """Return each killer's longest kill streak within a single life.

    A kill in the same second as the killer's death counts toward the streak that is ending.
    """
    participants = F.array(
        "character_id", F.when(is_attack(), F.col("attacker_character_id"))
    )
    per_second = (
        archive.filter(is_event_type("Death"))
        .select(
            "timestamp",
            "_repeated",
            F.posexplode(participants).alias("role", "character_id"),
        )
        .filter(is_valid_id("character_id"))
        .groupBy("character_id", F.col("timestamp").cast("bigint").alias("second"))
        .agg(
            sum_if(F.col("role") == 1).alias("n"),
            F.bool_or(F.col("role") == 0).alias("died"),
        )
    )
    last_death = previous_non_null(F.when(F.col("died"), F.col("second")))
    streaks = (
        scan_in_order(per_second, ["character_id"], "second", last_death=last_death)
        .filter("n > 0")
        .groupBy("character_id", "last_death")
        .agg(
            F.sum("n").alias("streak"),
            F.min("second").alias("streak_start"),
            F.max("second").alias("streak_end"),
        )
    )
    best_streak = F.min(F.struct(-F.col("streak"), "streak_start", "streak_end"))
    return streaks.groupBy("character_id").agg(
        F.sum("streak").alias("n_kills"),
        F.max("streak").alias("best_streak"),
        best_streak["streak_start"].alias("streak_start"),
        best_streak["streak_end"].alias("streak_end"),
    )


def matchups(archive: DataFrame) -> DataFrame:
    """Count wins and losses between classes (arena 'loadout') and between vehicles ('vehicle')."""

    def choose_by_arena(loadout_value: Column, vehicle_value: Column) -> Column:
        return F.when(is_event_type("Death"), loadout_value).otherwise(vehicle_value)

    return (
        archive.filter(is_event_type("Death", "VehicleLoss") & is_attack())
        .groupBy(
            choose_by_arena(F.lit("loadout"), F.lit("vehicle")).alias("arena"),
            choose_by_arena(
                F.col("attacker_loadout_id"), F.col("attacker_vehicle_id")
            ).alias("winner"),
            choose_by_arena(F.col("character_loadout_id"), F.col("vehicle_id")).alias(
                "loser"
            ),
        )
        .agg(F.sum("_repeated").alias("_repeated"))
        .dropna(subset=["winner", "loser"])
        .select("arena", explode_both_sides("winner", "loser"))
        .groupBy("arena", "side_id", "opponent_id")
        .agg(F.sum("won").alias("n_wins"), F.sum("lost").alias("n_losses"))
        .withColumn("win_rate", F.expr("n_wins / (n_wins + n_losses)"))
    )


def kills_by_rank(archive: DataFrame) -> DataFrame:
    """Count kills by killer and victim rank at the time of the kill, using two as-of joins.

    Ranks are resolved once per character and timestamp, then joined to the kills on those keys.
    """
    is_rank_up = is_event_type("RankUp") & F.isnotnull("battle_rank")
    participants = F.array(
        "character_id", F.when(is_kill(), F.col("attacker_character_id"))
    )
    per_second = (
        archive.filter(is_event_type("Death", "RankUp") & (is_kill() | is_rank_up))
        .withColumn("character", F.explode(participants))
        .filter(is_valid_id("character"))
        .groupBy("character", "timestamp")
        .agg(F.max(F.when(is_rank_up, F.col("battle_rank"))).alias("reached"))
    )
    ranks = scan_in_order(
        per_second, ["character"], "timestamp", rank=forward_fill("reached")
    )
    ranks = ranks.select("character", "timestamp", "rank")
    return (
        kills(archive)
        .groupBy("killer_id", "victim_id", "timestamp")
        .agg(
            F.sum("_repeated").alias("n_kills"),
            sum_if(F.col("is_headshot")).alias("n_headshots"),
        )
        .join(
            ranks.toDF("killer_id", "timestamp", "killer_rank"),
            ["killer_id", "timestamp"],
        )
        .join(
            ranks.toDF("victim_id", "timestamp", "victim_rank"),
            ["victim_id", "timestamp"],
        )
        .groupBy("killer_rank", "victim_rank")
        .agg(
            F.sum("n_kills").alias("n_kills"), F.sum("n_headshots").alias("n_headshots")
        )
    )


def revenges(archive: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Return revenge kills made at most `within_seconds` after a death, with that death's time.

    The window is partitioned by character pair and day. Kills just before midnight are replicated
    into the next day, where they can match a later revenge but are excluded from the output.
    """
    kill_day = floor_div("kill_ts", DAY)
    days_affected = F.sequence(
        kill_day, floor_div(F.col("kill_ts") + within_seconds, DAY)
    )
    pair_window = (
        Window.partitionBy(
            F.least("killer_id", "victim_id"),
            F.greatest("killer_id", "victim_id"),
            "day",
        )
        .orderBy("kill_ts")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    by_lower_id = F.col("killer_id") < F.col("victim_id")

    def last_kill_ts(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("kill_ts"))).over(pair_window)

    return (
        kills(archive)
        .select(
            "killer_id", "victim_id", F.col("timestamp").cast("bigint").alias("kill_ts")
        )
        .distinct()
        .withColumn("day", F.explode(days_affected))
        .withColumn(
            "provoked_ts",
            F.when(by_lower_id, last_kill_ts(~by_lower_id)).otherwise(
                last_kill_ts(by_lower_id)
            ),
        )
        .filter(F.col("day") == kill_day)
        .filter(F.col("kill_ts") - F.col("provoked_ts") <= within_seconds)
        .drop("day")
    )
