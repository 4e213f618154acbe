"""Pack unsigned integer records into compressed packets to avoid per-row shuffle overhead.

Records are given as two or more columns. They are sorted so that the first two columns can be
delta-encoded, then split into byte planes for compression. High bytes that are zero throughout a
column are omitted.
"""

from itertools import islice

import numpy as np
import zstandard

from feedlake.llm.arrays import run_starts, sort_keys


def pack_records(records: np.ndarray) -> bytes:
    """Compress records into a packet. Record order is not preserved."""
    second_column_bits = min(int(records[1].max()).bit_length(), 32)
    _, sort_order = sort_keys(
        records[0].astype(np.uint64) << second_column_bits | records[1]
    )
    records = records.take(sort_order, axis=1, mode="clip")
    deltas = np.diff(records[0])
    records[1, 1:] -= records[1, :-1] * (deltas == 0)
    records[0, 1:] = deltas
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in records.max(axis=1).tolist()
    ]
    # Keep at least one byte plane so that the decoder can infer the record count.
    widths[0] = max(widths[0], 1)
    # Ids repeat only by chance, so encoding short matches would cost more bytes than it saves.
    params = zstandard.ZstdCompressionParameters.from_level(1, hash_log=6, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    stream = compressor.compressobj(sum(widths) * len(sort_order))
    # Flush a block per byte plane so that each gets its own entropy coding.
    planes = (
        stream.compress((column >> 8 * byte_index).astype(np.uint8))
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column, width in zip(records, widths, strict=True)
        for byte_index in reversed(range(width))
    )
    return bytes([records.itemsize, *widths]) + b"".join(planes) + stream.flush()


def unpack_records(packet: bytes, n_columns: int) -> np.ndarray:
    """Decompress a packet into columnar records."""
    item_size, *widths = packet[: n_columns + 1]
    payload = np.frombuffer(zstandard.decompress(packet[n_columns + 1 :]), np.uint8)
    records = np.zeros((n_columns, len(payload) // sum(widths)), f"u{item_size}")
    planes = iter(payload.reshape(sum(widths), -1))
    for column, width in zip(records, widths, strict=True):
        for plane in islice(planes, width):
            column <<= 8
            column |= plane
    np.cumsum(records[0], out=records[0])
    starts = run_starts(records[0])
    sums = records[1].cumsum(dtype=records.dtype)
    records[1] = sums - np.repeat(
        (sums - records[1])[starts], np.diff(starts, append=len(sums))
    )
    return records
