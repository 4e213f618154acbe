"""Graph analytics on support and kill interactions between characters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.events import are_distinct_characters, is_support
from feedlake.operators import graph
from feedlake.reports.combat import kills
from feedlake.sources.scratch import materialize

RATING_ITERATIONS = 20

# Edge weight for one day of support. Weights are integers, so their sums don't depend on order.
_DAY_WEIGHT = 1_000_000


def _support_links(archive: DataFrame) -> DataFrame:
    """Build undirected edges, weighted by the number of days with a support event for the pair."""
    endpoints = ("character_id", "other_id")
    return (
        archive.filter(is_support() & are_distinct_characters(*endpoints))
        .groupBy(F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst"))
        .agg(F.count_distinct("date").alias("weight"))
    )


def _kill_links(archive: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        kills(archive)
        .groupBy(src, dst)
        .agg(F.sum("_repeated"))
        .toDF("src", "dst", "weight")
    )


def support_components(archive: DataFrame) -> DataFrame:
    """Return the connected components of the support graph."""
    components = graph.connected_components(
        _support_links(archive).withColumn("weight", F.lit(1))
    )
    return components.toDF("character_id", "group_id", "group_size")


def squads(
    archive: DataFrame, min_attachment: float = 0.1, squad_size: int = 12
) -> DataFrame:
    """Detect communities in the support graph, returning one row per character.

    Edges are weighted by distinct days, so bursts of support can't inflate them. If an endpoint's
    degree exceeds `squad_size`, the weight is divided by (higher degree / `squad_size`) squared.
    Each node also gets a self-loop weighted as one day. A high-degree character thus stays with
    its regular partners, while a bot that supports everyone attracts no community members.
    """
    edges = materialize(_support_links(archive))
    degrees = materialize(
        graph.symmetrize_edges(edges).groupBy("src").count().toDF("node", "n_partners")
    )
    high_degree_nodes = degrees.filter(F.col("n_partners") > squad_size)
    penalty = F.greatest("src_partners", "dst_partners", F.lit(squad_size)) / squad_size
    weighted_edges = (
        edges.join(high_degree_nodes.toDF("src", "src_partners"), "src", "left")
        .join(high_degree_nodes.toDF("dst", "dst_partners"), "dst", "left")
        .select(
            "src",
            "dst",
            F.ceil(F.col("weight") * _DAY_WEIGHT / penalty**2).alias("weight"),
        )
        .union(degrees.select("node", "node", F.lit(_DAY_WEIGHT)))
    )
    members = graph.communities(weighted_edges, min_attachment).join(degrees, "node")
    return members.toDF("character_id", "community_id", "community_size", "n_partners")


def kill_prestige(archive: DataFrame, iterations: int = RATING_ITERATIONS) -> DataFrame:
    """Run PageRank on victim-to-killer edges, so kills of high-scoring characters count more."""
    scores = graph.page_rank(_kill_links(archive, "victim_id", "killer_id"), iterations)
    return scores.withColumnRenamed("node", "character_id")


def duel_strengths(
    archive: DataFrame, iterations: int = RATING_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry strengths: strength s beats strength t with probability s / (s + t)."""
    strengths = graph.bradley_terry(
        _kill_links(archive, "killer_id", "victim_id"), iterations
    )
    return strengths.withColumnRenamed("node", "character_id")
