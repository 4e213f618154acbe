"""Vectorised XXH3 word hashing that reads directly from the text bytes.

Most words are so short that allocating a string for each would cost far more than hashing it.
XXH3's three code paths for up to 16 bytes are therefore vectorised; longer words use `xxhash`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from feedlake.llm.arrays import as_lists, apply_in_chunks


def _read(data: bytes, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian unsigned integer of `size` bytes at each offset."""
    return np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)[
        offsets
    ].astype(np.uint64)


def _hash_1_to_3(data: bytes, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first, middle, last = (
        _read(data, firsts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    hashes = (
        middle << 24 | first << 16 | sizes.view(np.uint64) << 8 | last
    ) ^ 0x87275A9B
    hashes *= 0xC2B2AE3D27D4EB4F
    hashes = (hashes ^ hashes >> 29) * 0x165667B19E3779F9
    return hashes ^ hashes >> 32


def _hash_4_to_8(data: bytes, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    hashes = _read(data, firsts, 4) << 32 | _read(data, firsts + sizes - 4, 4)
    hashes ^= 0xC73AB174C5ECD5A2
    hashes ^= (hashes << 49 | hashes >> 15) ^ (hashes << 24 | hashes >> 40)
    hashes *= 0x9FB21C651E98DF25
    hashes ^= (hashes >> 35) + sizes.view(np.uint64)
    hashes *= 0x9FB21C651E98DF25
    return hashes ^ hashes >> 28


def _hash_9_to_16(data: bytes, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    head = _read(data, firsts, 8) ^ 0x6782737BEA4239B9
    tail = _read(data, firsts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    (a, b), (c, d) = ((operand >> 32, operand & 0xFFFFFFFF) for operand in (head, tail))
    cross = a * d + (b * d >> 32)
    high_product = a * c + (cross >> 32) + (b * c + (cross & 0xFFFFFFFF) >> 32)
    hashes = (
        sizes.view(np.uint64) + head.byteswap() + tail + (head * tail ^ high_product)
    )
    hashes = (hashes ^ hashes >> 37) * 0x165667919E3779F9
    return hashes ^ hashes >> 32


def _hash_any(data: bytes, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    words = map(
        data.__getitem__, map(slice, firsts.tolist(), (firsts + sizes).tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(firsts))


_HASHES_BY_SIZE = (
    (1, 3, _hash_1_to_3),
    (4, 8, _hash_4_to_8),
    (9, 16, _hash_9_to_16),
    (17, 2**62, _hash_any),
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return each word's hash and each text's word count."""

    def hash_chunk(bounds: list[np.ndarray]) -> np.ndarray:
        starts, sizes = bounds[0], bounds[1] - bounds[0]
        hashes = np.empty(len(starts), np.uint64)
        for min_size, max_size, hash_fn in _HASHES_BY_SIZE:
            if len(
                indices := np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
            ):
                hashes[indices] = hash_fn(data, starts[indices], sizes[indices])
        return hashes

    texts = texts.cast(pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    data = pc.binary_join(as_lists(texts, [len(texts)]), space)[0].as_py()
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    bounds = (
        np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2).T
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return apply_in_chunks(hash_chunk, bounds), np.diff(
        bounds[0].searchsorted(text_ends), prepend=0
    )
