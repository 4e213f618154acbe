"""Detect characters whose headshot rate, kill rate or playtime is an outlier among their peers.

Each signal is a robust z-score against the population, so cheaters don't inflate the baseline
spread. The scores identify candidates for manual review and are not proof of cheating.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import floor_div, utc_hour
from feedlake.functions.events import is_kill, is_event_type, is_valid_id, sum_if
from feedlake.operators.ordered import running_sum, scan_in_order
from feedlake.reports.combat import kills
from feedlake.sources.scratch import materialize

_RANKS_PER_BAND = 25
# Pace is kills per bout: a tumbling window of this length with at least one kill using the weapon.
_COMBAT_WINDOW_SECONDS = 600
# Pseudo-count, in kills or bouts, used to shrink rates toward those of the wider group.
_PRIOR_WEIGHT = 20
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Minimum standard deviation per signal, applied when the population has very low variance.
_CHEAT_SIGNALS = {"headshot": 0.04, "pace": 0.1, "activity": 1.5}


def _activity_stats(archive: DataFrame) -> DataFrame:
    """Return each character's highest rank and average active hours per active day."""
    participants = F.array(
        "character_id", F.when(is_kill(), F.col("attacker_character_id"))
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour("timestamp"))
    return (
        archive.withColumn("character_id", F.explode(participants))
        .filter(is_valid_id("character_id"))
        .groupBy("character_id", "date")
        .agg(
            F.bit_count(F.bit_or(hour_bit)).alias("hours"),
            F.max(F.when(is_event_type("RankUp"), F.col("battle_rank"))).alias(
                "battle_rank"
            ),
        )
        .groupBy("character_id")
        .agg(
            F.max("battle_rank").alias("battle_rank"),
            F.avg("hours").alias("hours_per_day"),
            F.count("*").alias("n_days"),
        )
    )


def _peer_rate(numerator: str, denominator: str) -> Column:
    """Return the rate per weapon and rank band, shrinking sparse bands toward the weapon's rate."""
    by_weapon = Window.partitionBy("weapon_id")
    weapon_rate = F.try_divide(
        F.sum(numerator).over(by_weapon), F.sum(denominator).over(by_weapon)
    )
    return (F.col(numerator) + _PRIOR_WEIGHT * weapon_rate) / (
        F.col(denominator) + _PRIOR_WEIGHT
    )


def _combat_stats(archive: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each killer's combat totals and those expected of peers using the same weapons."""
    totals = [
        F.sum(name).alias(name)
        for name in ("n_kills", "n_headshots", "n_aimed", "n_bouts")
    ]
    rank_band = F.coalesce(floor_div("battle_rank", _RANKS_PER_BAND), F.lit(-1)).alias(
        "band"
    )
    weapon_usage = materialize(
        kills(archive)
        .groupBy(
            F.col("killer_id").alias("character_id"),
            F.coalesce("attacker_weapon_id", F.lit(0)).alias("weapon_id"),
        )
        .agg(
            F.sum("_repeated").alias("n_kills"),
            sum_if(F.col("is_headshot")).alias("n_headshots"),
            sum_if(F.isnotnull("is_headshot")).alias("n_aimed"),
            F.count_distinct(floor_div("timestamp", _COMBAT_WINDOW_SECONDS)).alias(
                "n_bouts"
            ),
        )
        .join(activity.select("character_id", rank_band), "character_id")
    )
    peer_rates = (
        weapon_usage.groupBy("weapon_id", "band")
        .agg(*totals)
        .select(
            "weapon_id",
            "band",
            _peer_rate("n_headshots", "n_aimed").alias("peer_aim"),
            _peer_rate("n_kills", "n_bouts").alias("peer_pace"),
        )
    )
    return (
        weapon_usage.join(peer_rates, ["weapon_id", "band"])
        .groupBy("character_id")
        .agg(
            *totals,
            F.sum(F.col("n_aimed") * F.col("peer_aim")).alias("peer_headshots"),
            F.sum(F.col("n_bouts") * F.col("peer_pace")).alias("peer_kills"),
        )
    )


def score_characters(archive: DataFrame) -> DataFrame:
    """Score each character per signal; `suspicion` is the top score and `reason` its signal."""
    activity = materialize(_activity_stats(archive))
    signal_exprs = {
        "headshot": f"(n_headshots - peer_headshots) / (n_aimed + {_PRIOR_WEIGHT})",
        "pace": f"ln((n_kills + {_PRIOR_WEIGHT}) / (peer_kills + {_PRIOR_WEIGHT}))",
        # Smooth with one extra idle day so that one long session isn't treated as typical.
        "activity": "hours_per_day * n_days / (n_days + 1)",
    }
    metrics = materialize(
        activity.join(
            _combat_stats(archive, activity), "character_id", "left"
        ).withColumns({signal: F.expr(sql) for signal, sql in signal_exprs.items()})
    )
    quartiles = metrics.agg(
        *(
            F.percentile_approx(signal, [0.25, 0.5, 0.75]).alias(signal)
            for signal in _CHEAT_SIGNALS
        )
    ).first()
    scores = {}
    for signal, min_stddev in _CHEAT_SIGNALS.items():
        q1, median, q3 = quartiles[signal] or (0, 0, 0)
        stddev = max((q3 - q1) / _NORMAL_IQR, min_stddev)
        scores[signal] = F.round(
            F.coalesce((F.col(signal) - median) / stddev, F.lit(0.0)), 2
        )
    max_score = F.greatest(*scores.values())
    return metrics.select(
        "character_id",
        max_score.alias("suspicion"),
        F.coalesce(
            *(F.when(score == max_score, signal) for signal, score in scores.items())
        ).alias("reason"),
        *(score.alias(f"{signal}_score") for signal, score in scores.items()),
        "battle_rank",
        F.coalesce("n_kills", F.lit(0)).alias("n_kills"),
        F.try_divide("n_headshots", "n_aimed").alias("headshot_rate"),
        F.try_divide("peer_headshots", "n_aimed").alias("peer_headshot_rate"),
        F.try_divide("n_kills", "peer_kills").alias("pace_ratio"),
        "hours_per_day",
    )


def rank_suspects(archive: DataFrame, threshold: float = 4) -> DataFrame:
    """Rank characters with `suspicion` at or above the threshold; ties share the same `place`."""
    suspects = (
        score_characters(archive)
        .filter(F.col("suspicion") >= threshold)
        .withColumn("hundredths", F.round(F.col("suspicion") * -100).cast("bigint"))
    )
    ranks = scan_in_order(
        suspects.groupBy("hundredths").count(),
        [],
        "hundredths",
        so_far=running_sum("count"),
    ).selectExpr("hundredths", "so_far - count + 1 AS place")
    return ranks.join(suspects, "hundredths").drop("hundredths")
