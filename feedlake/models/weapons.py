"""Weapon recommendations from a mixture of multinomials, fitted by expectation-maximization.

Each cluster (`taste`) is a distribution over weapons, and each character is assigned its most
likely cluster. Training and inference are linear in the observed character-weapon pairs: there are
no pairwise comparisons of characters or weapons, and no scoring against the whole catalogue.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.events import is_valid_id
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.ranges import date_span, explode_range
from feedlake.reports.combat import kills
from feedlake.sources.scratch import materialize

HELD_OUT_DAYS = 7

# Added to every cluster for each character-weapon pair, so that no weapon has zero probability.
_SMOOTHING = 1e-2


def _per_cluster_sql(template: str, n_clusters: int) -> str:
    """Build a SQL array with `template` once per cluster, replacing {k} with the cluster index."""
    return f"array({', '.join(template.format(k=cluster) for cluster in range(n_clusters))})"


def _fit_clusters(
    usage: DataFrame, memberships: DataFrame, n_clusters: int
) -> tuple[DataFrame, float]:
    """Return each weapon's log probability per cluster (`log_chance`) and its usage-weighted mean.

    This is the M-step. All characters have equal weight, including bots.
    """
    weight_sql = _per_cluster_sql(
        f"sum((odds[{{k}}] / total + {_SMOOTHING}D) / n_used)", n_clusters
    )
    weights = materialize(
        usage.join(memberships, "character_id")
        .groupBy("weapon_id")
        .agg(F.expr(weight_sql).alias("weight"))
    )
    totals, weighted_log_sum = weights.selectExpr(
        _per_cluster_sql("nvl(sum(weight[{k}]), 1D)", n_clusters),
        "nvl(sum(aggregate(weight, 0D, (so_far, part) -> so_far + part * ln(part))), 0D)",
    ).first()
    log_prob = F.zip_with(
        "weight", F.lit(totals), lambda weight, total: F.ln(weight / total)
    )
    mean_log_prob = (
        weighted_log_sum - sum(total * math.log(total) for total in totals)
    ) / sum(totals)
    return weights.select("weapon_id", log_prob.alias("log_chance")), mean_log_prob


def _compute_log_likelihoods(
    usage: DataFrame, log_probs: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute the log-likelihood (`fit`) of each character's weapons under each cluster."""
    log_likelihood = F.expr(_per_cluster_sql("sum(log_chance[{k}])", n_clusters))
    return (
        usage.join(broadcast_if_small(log_probs), "weapon_id")
        .groupBy("character_id")
        .agg(F.count("*").alias("n_used"), log_likelihood.alias("fit"))
        .withColumn("best", F.array_max("fit"))
    )


def _compute_cluster_odds(log_likelihoods: DataFrame) -> DataFrame:
    """Compute each character's unnormalised cluster memberships (`odds`) and their `total`."""
    return (
        log_likelihoods.withColumn("odds", F.expr("transform(fit, x -> exp(x - best))"))
        .withColumn("total", F.expr("aggregate(odds, 0D, (so_far, x) -> so_far + x)"))
        .selectExpr("character_id", "n_used", "odds", "total")
    )


def recommend_weapons(
    archive: DataFrame,
    cutoff: date | None = None,
    n_suggestions: int = 5,
    n_clusters: int = 24,
    tolerance: float = 0.01,
) -> DataFrame:
    """Recommend the top weapons in each character's cluster that it hadn't used by `cutoff`.

    The default cutoff holds out the archive's last week for evaluation against `used_later`.
    Training stops when the mean log probability improves by less than `tolerance`.
    """
    cutoff = cutoff or date_span(archive)[1] - timedelta(days=HELD_OUT_DAYS)
    usage_keys = ["character_id", "weapon_id"]
    all_usage = materialize(
        kills(archive)
        .filter(is_valid_id("attacker_weapon_id"))
        .groupBy("killer_id", "attacker_weapon_id")
        .agg(F.min("date") <= cutoff, F.max("date") > cutoff)
        .toDF(*usage_keys, "used_before", "used_later")
    )
    usage = all_usage.filter("used_before").select(*usage_keys)

    # Initialise clusters by MinHash of each character's weapons: the more weapons two characters
    # share, the more likely they are to start in the same cluster.
    initial_cluster = F.pmod(F.min(F.xxhash64("weapon_id")), F.lit(n_clusters))
    memberships = (
        usage.groupBy("character_id")
        .agg(F.count("*").alias("n_used"), initial_cluster.alias("taste"))
        .withColumn("odds", F.expr(_per_cluster_sql("double(taste = {k})", n_clusters)))
        .withColumn("total", F.lit(1.0))
    )
    # The initial hard assignment inflates the score, so run one step before tracking convergence.
    log_probs, _ = _fit_clusters(usage, memberships, n_clusters)
    memberships = _compute_cluster_odds(
        _compute_log_likelihoods(usage, log_probs, n_clusters)
    )
    improvement, score = math.inf, -math.inf
    while improvement >= tolerance:
        log_probs, new_score = _fit_clusters(usage, memberships, n_clusters)
        improvement, score = new_score - score, new_score
        log_likelihoods = _compute_log_likelihoods(usage, log_probs, n_clusters)
        memberships = _compute_cluster_odds(log_likelihoods)

    # Round so that floating-point summation order doesn't affect tie-breaking.
    by_cluster = Window.partitionBy("taste").orderBy(
        F.round("chance", 9).desc(), "weapon_id"
    )
    weapon_scores = log_probs.select(
        "weapon_id", F.posexplode("log_chance").alias("taste", "chance")
    )
    rankings = weapon_scores.select(
        "taste", F.row_number().over(by_cluster).alias("rank"), "weapon_id"
    )
    is_best = F.expr(_per_cluster_sql("fit[{k}] > best - 1e-9", n_clusters))
    best_cluster = (F.array_position(is_best, True) - 1).alias("taste")
    assignments = materialize(
        log_likelihoods.select("character_id", "n_used", best_cluster)
    )
    # At most n_used weapons are filtered out, so this many top candidates are always enough.
    n_candidates = F.col("n_used") + n_suggestions
    by_character = Window.partitionBy("character_id").orderBy("rank")
    return (
        explode_range(assignments, "rank", F.lit(1), n_candidates)
        .join(broadcast_if_small(rankings), ["taste", "rank"])
        .join(all_usage, usage_keys, "left")
        .fillna(False, ["used_before", "used_later"])
        .filter("NOT used_before")
        .withColumn("place", F.row_number().over(by_character))
        .filter(F.col("place") <= n_suggestions)
        .select("character_id", "place", "weapon_id", "used_later")
    )
