"""Reports on kills, weapons and character interaction graphs."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.inputs import read_archive
from feedlake.plans.sql_parts import KILLS_CTE, total
from feedlake.reports import combat, networks


def kill_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten characters by kill count for each world and date."""
    return combat.leaderboard(read_archive(spark, data_dir))


KILL_LEADERBOARD_SQL = f"""
    WITH {KILLS_CTE},
    killers AS (
        SELECT world_id, date, killer_id AS character_id, {total("_repeated")} AS n_kills, (
            SELECT {total("_repeated")} FROM kills lost
            WHERE lost.victim_id = won.killer_id AND lost.date = won.date
              AND lost.world_id IS NOT DISTINCT FROM won.world_id
        ) AS n_deaths, count(DISTINCT victim_id) AS n_victims
        FROM kills won GROUP BY world_id, date, killer_id
    )
    SELECT world_id, date, row_number() OVER (
        PARTITION BY world_id, date ORDER BY n_kills DESC, n_deaths, character_id
    )::INT AS place, character_id, n_kills, n_deaths, n_victims
    FROM killers QUALIFY place <= 10
"""


def weapon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weapon's kills, users and headshot rate."""
    return combat.compare_weapons(read_archive(spark, data_dir))


WEAPON_STATS_SQL = f"""
    WITH {KILLS_CTE}
    SELECT attacker_weapon_id, {total("n")} AS n_kills, count(*) AS n_users,
           sum(hits) / nullif(sum(known), 0) AS headshot_rate,
           median(n) AS median_user_kills, max(n) AS max_user_kills
    FROM (
        SELECT attacker_weapon_id, {total("_repeated")} AS n,
               {total("_repeated", "is_headshot")} AS hits,
               {total("_repeated", "is_headshot IS NOT NULL")} AS known
        FROM kills GROUP BY attacker_weapon_id, killer_id
    )
    GROUP BY attacker_weapon_id
"""


def kill_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each killer's longest streak of kills without dying."""
    return combat.best_streaks(read_archive(spark, data_dir))


KILL_STREAKS_SQL = f"""
    WITH {KILLS_CTE},
    deaths AS (
        SELECT DISTINCT character_id AS dead_id, timestamp AS death_ts
        FROM event_archive WHERE event_name = 'Death'
    ),
    lives AS (
        SELECT killer_id, {total("_repeated")} AS n, min(kill_ts) AS since, max(kill_ts) AS until
        FROM kills ASOF LEFT JOIN deaths ON killer_id = dead_id AND kill_ts > death_ts
        GROUP BY killer_id, death_ts
    )
    SELECT killer_id AS character_id, (sum(n) OVER (PARTITION BY killer_id))::BIGINT AS n_kills,
           n AS best_streak, since AS streak_start, until AS streak_end
    FROM lives QUALIFY row_number() OVER (PARTITION BY killer_id ORDER BY n DESC, since) = 1
"""


def combat_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head win rates between loadouts and between vehicles."""
    return combat.matchups(read_archive(spark, data_dir))


COMBAT_MATCHUPS_SQL = f"""
    WITH attacks AS (
        FROM event_archive
        WHERE attacker_character_id NOT IN (0, character_id) AND character_id <> 0
    ),
    wins(arena, winner, loser, n) AS (
        SELECT 'loadout', attacker_loadout_id, character_loadout_id, _repeated
        FROM attacks WHERE event_name = 'Death'
        UNION ALL
        SELECT 'vehicle', attacker_vehicle_id, vehicle_id, _repeated
        FROM attacks WHERE event_name = 'VehicleLoss'
    ),
    results(arena, side_id, opponent_id, won, lost) AS (
        SELECT arena, winner, loser, n, 0 FROM wins
        UNION ALL SELECT arena, loser, winner, 0, n FROM wins
    )
    SELECT arena, side_id, opponent_id, {total("won")} AS n_wins, {total("lost")} AS n_losses,
           n_wins / (n_wins + n_losses) AS win_rate
    FROM results WHERE side_id IS NOT NULL AND opponent_id IS NOT NULL
    GROUP BY arena, side_id, opponent_id
"""


def rank_at_kill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kills by killer and victim rank as of the time of the kill."""
    return combat.kills_by_rank(read_archive(spark, data_dir))


RANK_AT_KILL_SQL = f"""
    WITH {KILLS_CTE},
    ranks AS (
        SELECT character_id AS id, timestamp AS since, max(battle_rank) AS rank
        FROM event_archive WHERE event_name = 'RankUp' AND battle_rank IS NOT NULL GROUP BY ALL
    )
    SELECT killer.rank AS killer_rank, victim.rank AS victim_rank, {total("_repeated")} AS n_kills,
           {total("_repeated", "is_headshot")} AS n_headshots
    FROM kills
    ASOF LEFT JOIN ranks killer ON killer_id = killer.id AND kill_ts >= killer.since
    ASOF LEFT JOIN ranks victim ON victim_id = victim.id AND kill_ts >= victim.since
    GROUP BY killer_rank, victim_rank
"""


def revenge_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kills where a character kills their own killer within five minutes."""
    return combat.revenges(read_archive(spark, data_dir))


REVENGE_KILLS_SQL = f"""
    WITH {KILLS_CTE}
    SELECT revenge.killer_id, revenge.victim_id, revenge.kill_ts, max(cause.kill_ts) AS provoked_ts
    FROM kills revenge JOIN kills cause
      ON cause.killer_id = revenge.victim_id AND cause.victim_id = revenge.killer_id
     AND revenge.kill_ts - cause.kill_ts BETWEEN 1 AND 300
    GROUP BY ALL
"""


def kill_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's PageRank in the kill graph."""
    return networks.kill_prestige(read_archive(spark, data_dir))


def skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's wins, losses and Bradley-Terry strength."""
    return networks.duel_strengths(read_archive(spark, data_dir))


def support_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the support graph."""
    return networks.support_components(read_archive(spark, data_dir))


def support_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (squads) in the support graph, tolerating noisy edges and bots."""
    return networks.squads(read_archive(spark, data_dir))
