"""Near-duplicate clustering with locality-sensitive hashing (LSH) on DartMinHash signatures.

Texts whose signatures match on a band share a bucket. Texts in a bucket are compared exactly in
cells (comparison groups of bounded size). Each cell emits a star graph per cluster rather than all
matching pairs.

Oversized buckets are split into blocks. Each block is compared internally and against the bucket's
most central text, which links near duplicates in linear time. Any outliers (`stray` rows) left
outside the bucket's main cluster are then compared with all blocks, so splitting loses no links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.arrays import as_lists, iter_blocks, hash_rows, start_offsets
from feedlake.llm.columns import (
    BLOCK_BYTES,
    map_text_blocks,
    row_id,
    unique_column_name,
    sanitize_text,
)
from feedlake.llm.components import find_connected_components
from feedlake.llm.darts import (
    hash_shingle_regions,
    compute_signatures,
    find_similar_groups,
)
from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.files import Location
from feedlake.sources.scratch import materialize, create_scratch_folder

# A text's weight is its shingle count plus this overhead, which also bounds the texts per block.
_TEXT_WEIGHT = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: a weighted Jaccard `threshold` over shingles of `width` words.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** n_bands,
    which by default is 1 in 67,000 at the threshold. A block holds about `block_weight` shingles.
    """

    threshold: float = 0.8
    width: int = 5
    n_bands: int = 28
    band_size: int = 5
    block_weight: int = 2**18

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        regions, lengths = hash_shingle_regions(texts, self.width)
        signatures = compute_signatures(regions, lengths, self.n_bands * self.band_size)
        buckets = hash_rows(signatures.reshape(-1, self.band_size).T).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                lengths + _TEXT_WEIGHT,
                as_lists(buckets, np.full(len(texts), self.n_bands)),
            ],
            ["weight", "buckets"],
        )

    def regions(self, texts: pa.Array) -> pa.ListArray:
        regions, lengths = hash_shingle_regions(texts, self.width)
        return as_lists(regions.view(np.int64), lengths)

    def link_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each `node` to its cluster's minimum within a cell. Rows must be sorted by `cell`."""
        for edges in batched(self._links(batches), 10_000):
            yield pa.record_batch(
                [*map(list, zip(*edges, strict=True))], ["node", "root"]
            )

    def _links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[bytes, bytes]]:
        for _, members in groupby(self._shingled(batches), itemgetter(0)):
            _, nodes, shingle_sets = zip(*members, strict=True)
            for group in find_similar_groups(shingle_sets, self.threshold):
                root, *others = sorted({nodes[member] for member in group})
                yield from ((node, root) for node in others)

    def _shingled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = zip(
                batch["cell"].to_pylist(), batch["node"].to_pylist(), strict=True
            )
            for block in iter_blocks(batch["text"], BLOCK_BYTES):
                regions, lengths = hash_shingle_regions(block, self.width)
                yield from (
                    (*next(keys), shingles)
                    for shingles in np.split(regions, start_offsets(lengths)[1:])
                )


def _node_id() -> Column:
    """Return a 128-bit hash of the text, so exact duplicates map to the same node."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


class _ClassFinder:
    """Clusters documents from their sketches, storing intermediate results under `work_dir`."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        work_dir: Location,
    ):
        self._similarity = similarity
        self._work = work_dir
        self._members = self._shared_bucket_members(sketches)
        candidates = broadcast_if_small(self._members.select("node"))
        texts = docs.select(
            _node_id().alias("node"), sanitize_text().alias("text")
        ).distinct()
        self._texts = materialize(
            texts.join(candidates, "node", "left_semi"), work_dir / "texts"
        )

    def roots(self) -> DataFrame:
        """Map each non-root `node` to its `root`, the smallest node in its cluster."""
        oversized = self._members.filter("n_blocks > 1")
        cells = self._members.select(self._cell(self._block("n_blocks")), "node")
        if oversized.isEmpty():
            return find_connected_components(
                self._compare(cells), self._work / "classes"
            )
        edges = self._compare(cells.union(self._centre_cells(oversized)))
        roots = find_connected_components(edges, self._work / "first-classes")
        unresolved = materialize(
            self._undecided(oversized, roots), self._work / "undecided"
        )
        if unresolved.isEmpty():
            return roots
        candidates = materialize(
            self._without_loners(unresolved), self._work / "hopeful"
        )
        if candidates.filter("stray").isEmpty():
            return roots
        edges = self._compare(self._stray_cells(candidates))
        return find_connected_components(roots.union(edges), self._work / "classes")

    def _shared_bucket_members(self, sketches: DataFrame) -> DataFrame:
        unique_sketches = sketches.select("node", "weight", "buckets").distinct()
        entries = unique_sketches.select(
            "node", "weight", F.explode("buckets").alias("bucket")
        )
        # Near duplicates collide in many bands, so deduplicate buckets with identical members.
        buckets = (
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                self._n_blocks(F.col("weight")).alias("n_blocks"),
                F.bit_xor(F.xxhash64("node")).alias("members"),
            )
            .filter("size > 1")
            .groupBy("members", "size", "n_blocks")
            .agg(F.min("bucket").alias("bucket"))
        )
        buckets = materialize(
            buckets.select("bucket", "n_blocks"), self._work / "buckets"
        )
        members = entries.join(broadcast_if_small(buckets), "bucket")
        return materialize(members, self._work / "members")

    def _centre_cells(self, oversized: DataFrame) -> DataFrame:
        """Replicate each bucket's most central text (highest total `n_blocks`) to all its blocks."""
        centres = (
            oversized.groupBy("node")
            .agg(
                F.sum("n_blocks").alias("centrality"),
                F.collect_list(F.struct("bucket", "n_blocks")).alias("buckets"),
            )
            .select("node", "centrality", F.inline("buckets"))
            .groupBy("bucket", "n_blocks")
            .agg(F.max_by("node", F.struct("centrality", "node")).alias("node"))
        )
        block_ids = F.explode(F.expr("sequence(0, n_blocks - 1)"))
        return centres.withColumn("block", block_ids).select(
            self._cell("block"), "node"
        )

    def _undecided(self, oversized: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple clusters.

        Members outside the bucket's highest-weight cluster are flagged as `stray`.
        """
        clustered = oversized.join(broadcast_if_small(roots), "node", "left")
        clustered = clustered.withColumn("root", F.coalesce("root", "node"))
        main_clusters = (
            clustered.groupBy("bucket", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("bucket")
            .agg(
                F.expr("max_by(root, struct(weight, root)) AS main"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
        )
        main_clusters = broadcast_if_small(
            materialize(main_clusters, self._work / "main-classes")
        )
        return clustered.join(main_clusters, "bucket").selectExpr(
            "bucket", "node", "weight", "root <> main AS stray"
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune texts with too many unshared shingles to reach the threshold with any member.

        The upper bound assumes a text shares all its other shingles with the bucket member that has
        the fewest unshared ones. This avoids comparing texts that collide only because of a common
        passage or template.
        """
        unshared_counts = (
            self._texts.join(members, "node", "left_semi")
            .withColumn(
                "regions", map_text_blocks(self._similarity.regions, "array<long>")
            )
            .select(
                F.xxhash64("node").alias("owner"),
                F.explode_outer("regions").alias("region"),
            )
            .groupBy("region")
            .agg(F.count("*").alias("n"), F.min("owner").alias("owner"))
            .filter("n = 1")
            .groupBy("owner")
            .agg(F.count("*").alias("n_own"))
        )
        member_stats = members.join(
            unshared_counts, F.xxhash64("node") == F.col("owner"), "left"
        )
        member_stats = materialize(
            member_stats.fillna(0, "n_own"), self._work / "own-shingles"
        )
        min_unshared = member_stats.groupBy("bucket").agg(
            F.min("n_own").alias("fewest")
        )
        min_unshared = broadcast_if_small(
            materialize(min_unshared, self._work / "fewest-own")
        )
        n_shingles = F.col("weight") - _TEXT_WEIGHT
        upper_bound = (n_shingles - F.col("n_own")) / (n_shingles + F.col("fewest"))
        return member_stats.join(min_unshared, "bucket").filter(
            upper_bound >= self._similarity.threshold
        )

    def _stray_cells(self, members: DataFrame) -> DataFrame:
        """Build cells that pair each block of outliers with every block in its bucket."""
        block_counts = members.groupBy("bucket").agg(
            self._n_blocks(F.expr("if(stray, weight, 0)")).alias("n_stray"),
            self._n_blocks(F.expr("if(stray, 0, weight)")).alias("n_main"),
        )
        block_counts = materialize(
            block_counts.filter("n_stray > 0"), self._work / "shapes"
        )
        main_block = F.col("n_stray") + self._block("n_main")
        block = F.when(F.col("stray"), self._block("n_stray")).otherwise(main_block)
        paired_blocks = F.expr("sequence(0, n_stray + if(stray, n_main, 0) - 1)")
        return (
            members.join(broadcast_if_small(block_counts), "bucket")
            .withColumn("block", block)
            .withColumn("partner", F.explode(paired_blocks))
            .select(
                self._cell(F.least("block", "partner"), F.greatest("block", "partner")),
                "node",
            )
        )

    def _compare(self, cells: DataFrame) -> DataFrame:
        ordered = (
            cells.join(self._texts, "node")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        return ordered.mapInArrow(
            self._similarity.link_cells, "node binary, root binary"
        )

    def _n_blocks(self, weight: Column) -> Column:
        """Aggregate text weights into a block count, capping each text at one block."""
        capacity = F.lit(self._similarity.block_weight)
        return F.ceil(F.sum(F.least(weight, capacity)) / capacity)

    @staticmethod
    def _block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("bucket", "node"), F.greatest(n_blocks_col, F.lit(1)))

    @staticmethod
    def _cell(*block_ids: Column | str) -> Column:
        return F.xxhash64("bucket", *block_ids).alias("cell")


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return row assignments (`row`, `doc_id`, `node`, `root`) and clusters with multiple rows."""
    sketch = map_text_blocks(similarity.sketch, "weight long, buckets array<long>")
    sketches = docs.select("doc_id", _node_id().alias("node"), sketch.alias("sketch"))
    with create_scratch_folder(docs.sparkSession, "near-duplicates") as work_dir:
        sketches = materialize(
            sketches.select("doc_id", "node", "sketch.*"), work_dir / "sketches"
        )
        roots = _ClassFinder(docs, sketches, similarity, work_dir).roots()
        rows = sketches.join(broadcast_if_small(roots), "node", "left")
        root = F.coalesce("root", "node").alias("root")
        rows = materialize(rows.select(row_id(), "doc_id", "node", root))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "node", "row")
    clusters = rows.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min_by("row", sort_key).alias("keep_row"),
    )
    return rows, broadcast_if_small(materialize(clusters.filter("class_size > 1")))


def find_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the cluster's smallest id), `class_size` and `kept` per row.

    A cluster is a connected component of near duplicates. The row with the smallest id is kept,
    with null ids sorted last and exactly one row kept on ties. Texts with no words form one
    cluster, and a text shorter than a shingle matches only texts with the same words.
    """
    rows, clusters = _find_duplicate_clusters(docs, similarity)
    return rows.join(clusters, "root", "left").selectExpr(
        "doc_id",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
        "nvl(row = keep_row, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_copies` marks as `kept`, with all their columns."""
    rows, clusters = _find_duplicate_clusters(docs, similarity)
    cluster_col = unique_column_name(docs, "class")
    rank_col = unique_column_name(docs, "place")
    duplicates = materialize(
        rows.join(clusters, "root").select("node", "root", "class_id").distinct()
    )
    duplicates = broadcast_if_small(duplicates).select(F.struct("*").alias(cluster_col))
    clustered = docs.join(duplicates, _node_id() == F.col(cluster_col)["node"], "left")
    window = Window.partitionBy(F.col(cluster_col)["root"]).orderBy(
        F.col(cluster_col)["node"]
    )
    representatives = (
        clustered.filter(
            F.isnotnull(cluster_col)
            & F.col("doc_id").eqNullSafe(F.col(cluster_col)["class_id"])
        )
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
    )
    return (
        clustered.filter(F.isnull(cluster_col))
        .union(representatives.drop(rank_col))
        .drop(cluster_col)
    )
