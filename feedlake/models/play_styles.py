"""Play style clustering: k-means over each character's share of actions by type.

Clusters are initialised from each character's dominant action type instead of at random. The result
is therefore deterministic and never fits worse than that baseline assignment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.events import (
    is_attack,
    is_kill,
    is_event_type,
    is_valid_id,
    is_support,
    sum_if,
)
from feedlake.sources.scratch import materialize

SHARE_COLUMNS = ("kill_share", "vehicle_share", "support_share", "item_share")

Centroid = list[float]


def compute_action_shares(archive: DataFrame) -> DataFrame:
    """Return kill, vehicle kill, support and item shares per character with any such action."""
    is_vehicle_kill = is_event_type("VehicleLoss") & is_attack()
    actions = dict(
        zip(
            SHARE_COLUMNS,
            (is_kill(), is_vehicle_kill, is_support(), is_event_type("ItemGrant")),
            strict=True,
        )
    )
    actor_id = F.when(is_kill() | is_vehicle_kill, F.col("attacker_character_id")).when(
        is_support() | is_event_type("ItemGrant"), F.col("character_id")
    )
    return (
        archive.filter(is_event_type("Death", "VehicleLoss", "Experience", "ItemGrant"))
        .withColumn("doer", actor_id)
        .filter(is_valid_id("doer"))
        .groupBy("doer")
        .agg(
            *(
                (sum_if(is_action) / F.sum("_repeated")).alias(name)
                for name, is_action in actions.items()
            )
        )
        .withColumnRenamed("doer", "character_id")
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a (distance, cluster) struct for the nearest centroid, using squared distance."""
    candidates = []
    for cluster, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster} AS cluster)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(points: DataFrame, cluster: Column) -> list[Centroid]:
    # Decimal sums don't depend on the order in which tasks finish.
    means = (
        F.avg(F.col(name).cast("decimal(18,17)")).cast("double")
        for name in SHARE_COLUMNS
    )
    rows = points.groupBy(cluster.alias("cluster")).agg(*means).collect()
    return [list(row[1:]) for row in sorted(rows)]


def _reseed_empty_cluster(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed one empty cluster, if any, with the point farthest from its nearest centroid."""
    if len(centroids) == len(SHARE_COLUMNS):
        return centroids
    distance = _nearest_centroid(centroids)["distance"]
    farthest = (
        points.filter(distance > 1e-20)
        .orderBy(distance.desc(), *SHARE_COLUMNS)
        .select(*SHARE_COLUMNS)
        .first()
    )
    return [*centroids, list(farthest)] if farthest else centroids


def cluster_play_styles(archive: DataFrame) -> DataFrame:
    """Run k-means to convergence on `compute_action_shares` and add a `cluster` from 0 to 3."""
    points = materialize(compute_action_shares(archive))
    centroids = _compute_centroids(
        points, F.array_position(F.array(*SHARE_COLUMNS), F.greatest(*SHARE_COLUMNS))
    )
    if not centroids:
        return points.withColumn("cluster", F.lit(0))
    # Rounding could cause oscillation between equal-cost solutions, so stop on any repeated state.
    seen = []
    while centroids not in seen:
        seen.append(centroids)
        centroids = _compute_centroids(
            points,
            _nearest_centroid(_reseed_empty_cluster(points, centroids))["cluster"],
        )
    return points.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
