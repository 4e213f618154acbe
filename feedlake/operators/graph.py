"""Iterative graph algorithms on an edge list (`src`, `dst`, `weight`).

Every iteration is materialized to shared scratch space, which truncates the lineage and limits
the cost of a lost executor to one iteration. Messages to a node are pre-aggregated before the
shuffle, and the edges of high-degree nodes are salted to spread them over several tasks.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedlake.operators.joins import broadcast_if_small
from feedlake.session import cached
from feedlake.sources.scratch import materialize, create_scratch_folder

# A node with more edges than this has them split into salt buckets of about this size.
EDGES_PER_SALT = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")


def _build_nodes(edges: DataFrame, links_per_share: int) -> DataFrame:
    return (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, sent, taken)"
        )
        .groupBy("node")
        .agg(
            F.sum("sent").alias("out_weight"),
            F.sum("taken").alias("in_weight"),
            F.ceil(F.count("*") / links_per_share).alias("n_shares"),
        )
    )


def _with_salt(edges: DataFrame, nodes: DataFrame, endpoint: str) -> DataFrame:
    """Add `<endpoint>_share`, the edge's salt bucket for the node at that endpoint."""
    hubs = nodes.filter("n_shares > 1").select(
        F.col("node").alias(endpoint), "n_shares"
    )
    salt = F.coalesce(F.pmod(F.xxhash64("src", "dst"), "n_shares"), F.lit(0))
    joined = edges.join(broadcast_if_small(hubs), endpoint, "left")
    return joined.select(*edges.columns, salt.alias(f"{endpoint}_share"))


def _join_node_value(
    edges: DataFrame, nodes: DataFrame, endpoint: str, value: Column
) -> DataFrame:
    """Join a node value to the edges on `endpoint`, replicating it for each salt bucket."""
    salts = F.explode(F.expr("sequence(0, n_shares - 1)")).alias(f"{endpoint}_share")
    return edges.join(
        nodes.select(F.col("node").alias(endpoint), salts, value),
        [endpoint, f"{endpoint}_share"],
    )


def _partition_by_source(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Partition and sort edges by salted source, so that once cached only node values shuffle."""
    keys = ["src", "src_share"]
    # Spark doesn't coalesce small partitions of cached data, and each costs a task per iteration.
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(edges.count() // EDGES_PER_SALT + 1, max_partitions)
    return (
        _with_salt(edges, nodes, "src")
        .repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
    )


def _aggregate_messages(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the nodes with the sum of their messages (`node`, `received`), 0 if there are none."""
    attribute_cols = [
        name for name in nodes.columns if name not in ("node", "received")
    ]
    return (
        nodes.withColumn("received", F.lit(0.0))
        .unionByName(messages, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in attribute_cols),
            F.sum("received").alias("received"),
        )
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_share: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute weighted PageRank as (`node`, `score`). Dangling nodes distribute rank uniformly."""
    with create_scratch_folder(edges.sparkSession, "page-rank") as scratch_dir:
        edges = materialize(edges, scratch_dir / "links")
        nodes = materialize(_build_nodes(edges, links_per_share), scratch_dir / "nodes")
        n_nodes = max(nodes.count(), 1)
        score = F.lit(1 / n_nodes)
        with cached(_partition_by_source(edges, nodes)) as salted_edges:
            for iteration in range(iterations):
                per_weight = F.try_divide(score, "out_weight").alias("per_weight")
                messages = _join_node_value(
                    salted_edges, nodes, "src", per_weight
                ).selectExpr("dst AS node", "weight * per_weight AS received")
                metrics = Observation()
                updated = _aggregate_messages(nodes, messages).observe(
                    metrics, F.sum("received").alias("total")
                )
                nodes = materialize(updated, scratch_dir / str(iteration))
                # Scores sum to 1, so any rank not propagated along an edge is spread uniformly.
                base_score = (1 - damping * (metrics.get.get("total") or 0)) / n_nodes
                score = base_score + damping * F.col("received")
        return materialize(nodes.select("node", score.alias("score")))


def bradley_terry(
    wins: DataFrame, iterations: int, links_per_share: int = EDGES_PER_SALT
) -> DataFrame:
    """Fit a Bradley-Terry model to counts of how often `src` beat `dst`.

    Returns (`node`, `n_wins`, `n_losses`, `strength`), using Hunter's minorization-maximization
    update. Every node gets one extra win and one extra loss against an opponent of strength 1,
    which fixes the scale and keeps the strength of undefeated nodes finite.
    """
    with create_scratch_folder(wins.sparkSession, "bradley-terry") as scratch_dir:
        wins = materialize(wins, scratch_dir / "wins")
        nodes = materialize(_build_nodes(wins, links_per_share), scratch_dir / "nodes")
        nodes = nodes.withColumn("strength", F.lit(1.0))
        strength = F.expr("(out_weight + 1) / (2 / (strength + 1) + received)")
        with cached(
            _partition_by_source(_with_salt(wins, nodes, "dst"), nodes)
        ) as salted_edges:
            for iteration in range(iterations):
                matchups = _join_node_value(
                    salted_edges, nodes, "src", F.col("strength").alias("winner")
                )
                matchups = _join_node_value(
                    matchups, nodes, "dst", F.col("strength").alias("loser")
                )
                messages = matchups.selectExpr(
                    "explode(array(src, dst)) AS node",
                    "weight / (winner + loser) AS received",
                )
                updated = _aggregate_messages(nodes, messages).withColumn(
                    "strength", strength
                )
                nodes = materialize(
                    updated.drop("received"), scratch_dir / str(iteration)
                )
        return materialize(
            nodes.selectExpr(
                "node", "out_weight AS n_wins", "in_weight AS n_losses", "strength"
            )
        )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    return (
        df.join(mapping.toDF(column, "_target"), column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .select(*df.columns)
    )


def _contract_graph(
    edges: DataFrame, choose_merges: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Merge nodes until `choose_merges` returns no rows; return (`node`, `cluster_id`, `size`).

    `choose_merges` receives the symmetrized edges between the current clusters, with each
    cluster's internal weight as a self-loop, and returns (cluster, new label) rows. The graph is
    contracted after each iteration, so later iterations process progressively less data.
    """
    with create_scratch_folder(edges.sparkSession, "clusters") as scratch_dir:
        edges = current_edges = materialize(edges, scratch_dir / "links")
        merge_history = []
        for iteration in count():
            merges = choose_merges(symmetrize_edges(current_edges), iteration).toDF(
                "node", "cluster"
            )
            merges = materialize(merges, scratch_dir / f"moves-{iteration}")
            if merges.isEmpty():
                break
            merge_history.append(merges)
            contracted = (
                _relabel_nodes(
                    _relabel_nodes(current_edges, "src", merges), "dst", merges
                )
                .groupBy(
                    F.least("src", "dst").alias("src"),
                    F.greatest("src", "dst").alias("dst"),
                )
                .agg(F.sum("weight").alias("weight"))
            )
            current_edges = materialize(contracted, scratch_dir / f"links-{iteration}")
        members = (
            symmetrize_edges(edges)
            .selectExpr("src AS node", "src AS cluster")
            .distinct()
        )
        for merges in merge_history:
            members = _relabel_nodes(members, "cluster", merges)
        members = materialize(members)
    clusters = members.groupBy("cluster").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("size")
    )
    # Materializing both sides lets Spark split the skewed join of a giant cluster across tasks.
    return members.join(materialize(clusters), "cluster").drop("cluster")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's smallest node ID (`cluster_id`) and `size`.

    Uses randomised contraction: every cluster takes the label with the lowest hash among itself
    and its neighbours. This converges in a logarithmic number of iterations, even on long chains.
    """

    def choose_min_hash_neighbour(neighbours: DataFrame, iteration: int) -> DataFrame:
        return (
            neighbours.filter("src <> dst")
            .selectExpr("src", "explode(array(src, dst)) AS name")
            .groupBy("src")
            .agg(F.min_by("name", F.xxhash64(F.lit(iteration), "name")).alias("name"))
            .filter("name <> src")
        )

    return _contract_graph(edges, choose_min_hash_neighbour)


def communities(edges: DataFrame, min_attachment: float) -> DataFrame:
    """Label each node with its community's smallest node ID (`cluster_id`) and `size`.

    A cluster's volume is its total edge weight, internal edges included. Each cluster merges into
    the higher-volume neighbour it has the strongest edge to, provided that edge accounts for at
    least `min_attachment` of its own volume. Cohesive clusters are thus less sensitive to spurious
    edges. The merge is deferred while the cluster has an edge at least twice as strong to a
    lower-volume neighbour, which may still merge into it.
    """

    def choose_strongest_neighbour(neighbours: DataFrame, _iteration: int) -> DataFrame:
        max_weight = F.max(F.when(F.col("src") != F.col("dst"), F.col("weight")))
        volumes = neighbours.groupBy("src").agg(F.sum("weight"), max_weight)
        # Break ties by hash, so a chain of equal-volume clusters contracts along its whole length.
        src_rank, dst_rank = (
            F.struct(f"{endpoint}_volume", F.xxhash64(endpoint))
            for endpoint in ("src", "dst")
        )
        candidates = (
            neighbours.join(volumes.toDF("src", "src_volume", "src_strongest"), "src")
            .filter("2 * weight > src_strongest")
            .filter(F.col("weight") >= min_attachment * F.col("src_volume"))
            .join(volumes.toDF("dst", "dst_volume", "dst_strongest"), "dst")
            .filter(src_rank < dst_rank)
            .groupBy("src")
            .agg(F.max_by("dst", F.struct("weight", dst_rank)).alias("dst"))
        )
        # Defer a merge to the next iteration if its target is itself merging into another cluster.
        merging_clusters = candidates.select(F.col("src").alias("dst"))
        return candidates.join(merging_clusters, "dst", "left_anti").select(
            "src", "dst"
        )

    return _contract_graph(edges, choose_strongest_neighbour)
