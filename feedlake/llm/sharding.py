"""Split a corpus into shards of nearly equal size using sampled range boundaries.

Documents are ordered by text hash, then id hash, which randomises the corpus order and keeps
duplicate texts adjacent. Quantiles of a size-weighted sample split the key space into many ranges
per shard. Range sizes are measured, and oversized ranges are resampled and split. Each range then
assigns its own documents from its byte and row offsets, so no task processes a whole shard.
"""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.arrays import start_offsets
from feedlake.llm.columns import (
    hash_fraction,
    row_id,
    unique_column_name,
    sanitize_text,
)
from feedlake.sources.files import Location
from feedlake.sources.scratch import materialize, create_scratch_folder

# Bytes per record in addition to the text, for its id and length.
RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 100
SAMPLES_PER_RANGE = 16

_ID_BITS = 24


def _record_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _shard_key(id_col: Column | str) -> Column:
    """Build a key from a 38-bit text hash followed by a 24-bit hash of `id_col` as a tiebreaker."""
    text_hash = F.shiftrightunsigned(F.xxhash64(sanitize_text()), _ID_BITS + 2)
    return F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64(id_col), 64 - _ID_BITS
    )


def _lookup_range_value(
    key_col: str, boundaries: np.ndarray, values: np.ndarray
) -> Column:
    """Look up the value for the last range boundary at or below each key."""

    def look_up(keys: pa.Array) -> pa.Array:
        range_indexes = np.searchsorted(boundaries, keys.to_numpy(), "right") - 1
        return pa.array(values[range_indexes], pa.int64())

    return F.arrow_udf(look_up, "long")(key_col)


def _collect_range_stats(keys: DataFrame, range_id: Column) -> pd.DataFrame:
    stats = keys.groupBy(range_id.alias("range")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.max("size").alias("largest"),
    )
    return stats.toArrow().sort_by("low").to_pandas()


def _sample_quantiles(
    keys: DataFrame, condition: Column, target_bytes: float, seed: int
) -> np.ndarray:
    """Return keys about `target_bytes` apart, from a size-weighted sample of the matching rows."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    is_sampled = hash_fraction(F.lit(seed), "key") * bytes_per_sample < F.col("size")
    sample = keys.where(is_sampled).where(condition).toArrow().sort_by("key")
    buckets = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample))
        // target_bytes
    )
    return sample["key"].to_numpy()[np.diff(buckets, prepend=-1) > 0]


def split_ranges(keys: DataFrame, n_ranges: int) -> pd.DataFrame:
    """Split (`key`, `size`) rows into ranges with `low`, `high`, `n_bytes` and `n_rows`.

    A range is flagged `crowded` if it exceeds both the largest row and twice the target range size.
    This can only happen when the range consists of a single repeated key.
    """
    ranges = _collect_range_stats(keys, F.lit("all"))
    target_bytes = ranges.n_bytes.sum() / n_ranges
    max_bytes = max(2 * target_bytes, ranges.largest.max())
    for attempt in count():
        low = ranges.low.to_numpy()
        high = ranges.high.to_numpy()
        is_oversized = ranges.n_bytes.to_numpy() > max_bytes
        needs_split = is_oversized & (low < high)
        if not needs_split.any():
            return ranges.assign(crowded=is_oversized)
        split_points = _sample_quantiles(
            keys,
            _lookup_range_value("key", low, needs_split.astype(int)) == 1,
            target_bytes,
            attempt,
        )
        # Align splits to groups of duplicate texts, unless one group alone makes a range oversized.
        is_single_group = low >> _ID_BITS == high >> _ID_BITS
        alignment = np.where(
            is_single_group[np.searchsorted(low, split_points, "right") - 1],
            1,
            2**_ID_BITS,
        )
        split_points = split_points - split_points % alignment
        boundaries = np.unique(
            np.concatenate([low, split_points, split_points + alignment])
        )
        ranges = _collect_range_stats(
            keys, _lookup_range_value("key", boundaries, boundaries)
        )


def _materialize_keys(df: DataFrame, key_col: str, folder: Location) -> DataFrame:
    return materialize(df.select("doc_id", F.col(key_col).alias("key"), "size"), folder)


def _salt_repeated_keys(
    df: DataFrame, key_col: str, repeated_keys: list[int]
) -> DataFrame:
    """Salt the given keys with row ids, materialized because a retry could assign different ids."""
    is_repeated = F.col(key_col).isin(repeated_keys)
    salted = materialize(
        df.where(is_repeated).withColumn(key_col, _shard_key(row_id()))
    )
    return df.where(~is_repeated).union(salted)


def _assign_slots(
    df: DataFrame, key_col: str, ranges: pd.DataFrame, n_shards: int
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is the global row index."""
    names = ("group", "bytes_before", "rows_before")
    group_col, byte_offset_col, row_offset_col = (
        unique_column_name(df, name) for name in names
    )
    low = ranges.low.to_numpy()
    with_offsets = df.withColumns(
        {
            group_col: F.shiftright(key_col, _ID_BITS),
            byte_offset_col: _lookup_range_value(
                key_col, low, start_offsets(ranges.n_bytes.to_numpy())
            ),
            row_offset_col: _lookup_range_value(
                key_col, low, start_offsets(ranges.n_rows.to_numpy())
            ),
        }
    )
    group_window = Window.partitionBy(row_offset_col).orderBy(group_col)
    group_end = F.col(byte_offset_col) + F.sum("size").over(group_window)
    group_midpoint = group_end - F.sum("size").over(group_window.rangeBetween(0, 0)) / 2
    shard = F.floor(group_midpoint * n_shards / max(int(ranges.n_bytes.sum()), 1)).cast(
        "int"
    )
    row_number = F.row_number().over(
        Window.partitionBy(row_offset_col).orderBy(group_col, key_col, "doc_id")
    )
    sharded = with_offsets.withColumns(
        {"shard": shard, "slot": F.col(row_offset_col) + row_number - 1}
    )
    return sharded.drop(group_col, byte_offset_col, row_offset_col)


def assign_shards(
    docs: DataFrame, n_shards: int, ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """Add `size` (text bytes plus 16), `shard`, and `slot` (zero-based index within the shard).

    A shard deviates from the mean size by no more than the largest document or two of its
    `ranges_per_shard` ranges. Duplicate texts stay in one shard unless together they exceed that
    tolerance. They are then split by id, or by input position where ids are duplicated or null.
    Some shards stay empty if there are too few documents. About `SAMPLES_PER_RANGE` keys per range
    are collected to the driver, regardless of corpus size.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(docs, "key")
    shard_start_col = unique_column_name(docs, "opening")
    keyed_docs = docs.withColumns(
        {key_col: _shard_key("doc_id"), "size": _record_size()}
    )
    n_ranges = n_shards * ranges_per_shard
    with create_scratch_folder(docs.sparkSession, "shard-keys") as scratch_dir:
        keys = _materialize_keys(keyed_docs, key_col, scratch_dir / "by-id")
        ranges = split_ranges(keys, n_ranges)
        if ranges.crowded.any():
            keyed_docs = _salt_repeated_keys(
                keyed_docs, key_col, ranges.low[ranges.crowded].tolist()
            )
            keys = _materialize_keys(keyed_docs, key_col, scratch_dir / "by-row")
            ranges = split_ranges(keys, n_ranges)
        by_shard = _assign_slots(keys, "key", ranges, n_shards).groupBy("shard")
        shard_starts = by_shard.agg(F.min("slot").alias("slot")).toArrow()
    shard_starts = docs.sparkSession.createDataFrame(shard_starts).select(
        F.struct("*").alias(shard_start_col)
    )
    return (
        _assign_slots(keyed_docs, key_col, ranges, n_shards)
        .join(
            F.broadcast(shard_starts),
            F.col("shard") == F.col(shard_start_col)["shard"],
            "left",
        )
        .withColumn("slot", F.col("slot") - F.col(shard_start_col)["slot"])
        .drop(key_col, shard_start_col)
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents to a new Parquet table, partitioned by shard and sorted by slot."""
    sharded = assign_shards(docs, n_shards).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
