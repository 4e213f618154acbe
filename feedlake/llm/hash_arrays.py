"""Large read-only lookup tables stored as memory-mapped sorted hash arrays in a shared folder.

A table is range-partitioned by its 64-bit keys. Within a partition, the full key is hashed to a
bucket of about 24 keys. The partition stores the low 32 bits of each key, sorted within its bucket,
and a directory of bucket offsets. Value rows are dictionary-encoded, since most keys share a few
distinct rows. The false positive rate is 1 in 180 million, regardless of table size.
"""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from feedlake.llm.arrays import (
    as_lists,
    group_positions,
    hash_rows,
    apply_in_chunks,
    mix64,
    sort_keys,
)

_KEYS_PER_SLOT = 24

# Partition cache limits per task and table. Memory-mapped files don't count towards the byte limit.
MAX_OPEN_PARTS = 8192
MAX_HELD_BYTES = 2**27


def _keys_per_partition(n_partitions: int) -> np.uint64:
    return np.uint64((2**64 - 1) // n_partitions)


def get_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition id of each key. Partitions cover equal-sized key ranges."""
    return np.minimum(
        (keys // _keys_per_partition(n_partitions)).view(np.int64), n_partitions - 1
    )


def scale_to_partitions(
    partition_ids: np.ndarray, hashes: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Scale hashes into the key ranges of the given partitions."""
    return partition_ids * _keys_per_partition(n_partitions) + hashes // np.uint64(
        n_partitions + 1
    )


def _split(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket index and low 32 bits of each key."""
    return (mix64(keys) >> np.uint64(32)).astype(
        np.intp
    ) * n_buckets >> 32, keys.astype(np.uint32)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_partition(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write distinct keys, each with one column of integer `values`, and return the file's URI.

    Each attempt writes to a unique file, so task retries are safe.
    """
    n_buckets = len(keys) // _KEYS_PER_SLOT + 1

    def build_sort_keys(columns: list[np.ndarray]) -> np.ndarray:
        buckets, low_bits = _split(*columns, n_buckets)
        return (buckets << 32 | low_bits).view(np.uint64)

    sorted_keys, sort_order = sort_keys(apply_in_chunks(build_sort_keys, [keys]))
    bucket_starts = np.arange(n_buckets + 1, dtype=np.uint64) << 32
    encoded_rows = pa.array(apply_in_chunks(hash_rows, values)).dictionary_encode()
    row_numbers = encoded_rows.indices.to_numpy()
    unique_indexes = np.empty(len(encoded_rows.dictionary), np.intp)
    unique_indexes[row_numbers] = np.arange(len(keys))
    arrays = {
        "directory": sorted_keys.searchsorted(bucket_starts).astype(np.uint32),
        "keys": sorted_keys.astype(np.uint32),
        "row_numbers": row_numbers.astype(np.min_scalar_type(len(unique_indexes))).take(
            sort_order
        ),
        "rows": values[:, unique_indexes].T.astype(np.int64).ravel(),
    }
    batch = pa.record_batch(
        {name: as_lists(data, [len(data)]) for name, data in arrays.items()}
    )
    file_name = f"{uuid.uuid4().hex}.arrow"
    file_system, path = _locate(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
    return f"{folder}/{file_name}"


class _PartitionFile:
    """A table partition, memory-mapped if on a local file system and read into memory otherwise."""

    def __init__(self, uri: str):
        file_system, path = _locate(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self.held_bytes = 0 if is_local else batch.nbytes
        arrays = (column.values.to_numpy() for column in batch.columns)
        self._directory, self._keys, self._row_numbers, self._rows = arrays

    def find(self, keys: np.ndarray, width: int) -> np.ndarray:
        """Binary search each key's bucket and return its value row, or zeros if it is missing."""
        buckets, low_bits = _split(keys, len(self._directory) - 1)
        positions = self._directory.take(buckets).astype(np.intp)
        bucket_sizes = self._directory[1:].take(buckets) - positions
        max_bucket_size = int(bucket_sizes.max())
        span = bucket_sizes.astype(np.min_scalar_type(max_bucket_size))
        for _ in range(max_bucket_size.bit_length()):
            half = span >> 1
            span -= half
            half *= self._keys.take(positions + half, mode="clip") <= low_bits
            positions += half
        rows = self._rows.reshape(-1, width).take(
            self._row_numbers.take(positions, mode="clip"), 0
        )
        rows[
            (self._keys.take(positions, mode="clip") != low_bits) | (bucket_sizes == 0)
        ] = 0
        return rows


class HashArrays:
    """A lookup table with `width` integers per key, backed by one file per non-empty partition."""

    def __init__(self, files: Mapping[int, str], n_partitions: int, width: int):
        self._files = files
        self.n_parts = n_partitions
        self._width = width
        self._open_parts: dict[str, _PartitionFile] = {}
        self._held_bytes = 0

    def __reduce__(self) -> tuple:
        return HashArrays, (self._files, self.n_parts, self._width)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return value rows grouped by partition (zeros if missing) and each key's row index."""
        partition_ids = apply_in_chunks(
            lambda columns: get_partition_ids(*columns, self.n_parts), [keys]
        )
        indexes, sizes = group_positions(partition_ids, self.n_parts)
        grouped_keys = np.empty_like(keys)
        values = np.empty((len(keys), self._width), np.int64)
        grouped_keys[indexes], ends = keys, np.cumsum(sizes)
        for partition_id in np.flatnonzero(sizes):
            span = slice(ends[partition_id] - sizes[partition_id], ends[partition_id])
            uri = self._files.get(partition_id)
            values[span] = (
                self._open(uri).find(grouped_keys[span], self._width) if uri else 0
            )
        return values, indexes

    def _open(self, uri: str) -> _PartitionFile:
        """Open a partition file and cache it if the cache limits allow.

        Lookups scan all partitions in order, so eviction would not improve the hit rate.
        """
        if uri in self._open_parts:
            return self._open_parts[uri]
        partition = _PartitionFile(uri)
        cached_bytes = self._held_bytes + partition.held_bytes
        if len(self._open_parts) < MAX_OPEN_PARTS and cached_bytes <= MAX_HELD_BYTES:
            self._open_parts[uri], self._held_bytes = partition, cached_bytes
        return partition
