"""Connected components for graphs whose components are already nearly star-shaped."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.files import Location
from feedlake.sources.scratch import materialize


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    joined = edges.join(parents.toDF(endpoint_col, "parent"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, F.coalesce("parent", endpoint_col)).select(
        "node", "root"
    )


def find_connected_components(edges: DataFrame, scratch_dir: Location) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each edge has a `node` and a smaller `root`. Each iteration contracts every node into its
    smallest neighbour and drops self-loops, so star graphs converge in one iteration. Node ids
    should be hashes: with random ordering, even a long chain shrinks by a constant fraction per
    iteration. All intermediate results are materialized under `scratch_dir`.
    """
    edges = materialize(edges.distinct(), scratch_dir / "links")
    roots = edges.limit(0)
    for iteration in count():
        if edges.isEmpty():
            return materialize(roots.distinct(), scratch_dir / "roots")
        parents = edges.groupBy("node").agg(F.min("root").alias("root"))
        parents = materialize(parents, scratch_dir / f"parents-{iteration}")
        parent_lookup = broadcast_if_small(parents)
        roots = _relabel_endpoint(roots, "root", parent_lookup).union(parents)
        contracted_edges = (
            _relabel_endpoint(
                _relabel_endpoint(edges, "node", parent_lookup), "root", parent_lookup
            )
            .filter("node <> root")
            .selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
        )
        edges = materialize(
            contracted_edges.distinct(), scratch_dir / f"links-{iteration}"
        )
