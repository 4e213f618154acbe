"""Exact deduplication that avoids skew by keeping large duplicate groups out of the shuffle.

A Misra-Gries summary identifies candidate heavy-hitter digests. These are counted exactly and the
id to keep for each is broadcast, so their duplicates are resolved map-side. Every other digest
accounts for at most 1 / `counters` of the rows, so a regular shuffle distributes them evenly.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.columns import row_id, unique_column_name
from feedlake.sources.scratch import materialize, create_scratch_folder

DEFAULT_COUNTERS = 4096

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "weight": pa.int64()})


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Estimate `digest` frequencies with a Misra-Gries summary of at most `counters` entries.

    For n input rows, each weight underestimates the true count by at most n / (counters + 1).
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_table = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, batch_table]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=_SUMMARY_SCHEMA).filter(
            weights > 0
        )
    yield from summary.to_batches()


def find_heavy_hitters(
    digests: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return each duplicated `digest` that accounts for more than 1 / `counters` of the rows.

    The result has fewer than `counters` rows. Each includes the exact `group_size`, the largest
    `doc_id` as `keep_id`, and one `row` with that id as `keep_row`.
    """
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(misra_gries, counters=counters), "digest binary, weight long"
        )
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.desc("weight"), "digest")
        .limit(counters)
    )
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "row")).alias("best"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > max(digests.count() // counters, 1))
        .selectExpr(
            "digest", "best.doc_id AS keep_id", "best.row AS keep_row", "group_size"
        )
    )


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _digest_rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _digest().alias("digest"), row_id())


def find_copies(docs: DataFrame, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's SHA-256 `digest` per row.

    Among rows with identical text, the one with the largest id is kept. Null text is treated as
    empty, null ids rank last, and exactly one row is kept on ties. The text is never shuffled.
    """
    digests = materialize(_digest_rows(docs))
    heavy_hitters = materialize(find_heavy_hitters(digests, counters))
    joined = digests.join(F.broadcast(heavy_hitters), "digest", "left")
    is_heavy_hitter = F.isnotnull("keep_row")
    rank_window = Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_rows = joined.filter(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    heavy_hitter_rows = joined.filter(is_heavy_hitter).withColumn(
        "kept", F.col("row") == F.col("keep_row")
    )
    return regular_rows.unionByName(heavy_hitter_rows).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_copies(docs: DataFrame, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Drop exact duplicates using the same rules as `find_copies`, preserving all columns."""
    digest_col, heavy_hitter_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    with create_scratch_folder(docs.sparkSession, "digests") as scratch_dir:
        digests = materialize(_digest_rows(docs), scratch_dir)
        heavy_hitters = materialize(find_heavy_hitters(digests, counters))
    heavy_hitters = F.broadcast(
        heavy_hitters.select(F.struct("*").alias(heavy_hitter_col))
    )
    rank_window = Window.partitionBy(digest_col).orderBy(F.desc("doc_id"))
    return (
        docs.withColumn(digest_col, _digest())
        .join(
            heavy_hitters,
            F.col(digest_col) == F.col(heavy_hitter_col)["digest"],
            "left",
        )
        .filter(
            F.isnull(heavy_hitter_col)
            | F.col("doc_id").eqNullSafe(F.col(heavy_hitter_col)["keep_id"])
        )
        .withColumn(rank_col, F.row_number().over(rank_window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, heavy_hitter_col, rank_col)
    )
