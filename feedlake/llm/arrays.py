"""Vectorized NumPy and Arrow helpers for processing text within a single task.

Ragged arrays, such as the words of several texts, are represented as a flat array of values and
an array of list lengths.
"""

import unicodedata
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_CHUNK_ROWS = 2**14


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into blocks of at most `block_bytes` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = [*run_starts(start_offsets(sizes) // block_bytes), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(lengths) - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum unsigned integers or booleans over the runs that begin at `starts`."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    prefix_sums[1:] = values
    np.cumsum(prefix_sums, out=prefix_sums)
    return np.diff(prefix_sums.take(np.append(starts, len(values))))


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 keys in ascending order and return them with their original indices.

    A direct sort is several times faster than argsort, so each key's index is packed into its low
    bits. Any key bits dropped to make room are resolved in a second pass, which moves few keys.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    if not dropped_bits:
        return packed >> index_bits, (packed & (2**index_bits - 1)).view(np.int64)
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    keys = keys.take(order)
    if len(out_of_order := keys[1:][keys[1:] < keys[:-1]]):
        prefixes = keys >> dropped_bits
        tied_prefixes = np.unique(out_of_order >> dropped_bits)
        starts = prefixes.searchsorted(tied_prefixes)
        lengths = prefixes.searchsorted(tied_prefixes, "right") - starts
        tied_indices = np.repeat(starts, lengths) + positions_in_lists(lengths)
        sorted_indices = tied_indices[np.argsort(keys[tied_indices], kind="stable")]
        keys[tied_indices], order[tied_indices] = (
            keys[sorted_indices],
            order[sorted_indices],
        )
    return keys, order


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct the input."""
    keys, order = sort_keys(keys)
    starts = run_starts(keys)
    ranks = np.zeros(len(keys), np.min_scalar_type(len(keys)))
    ranks[starts[1:]] = 1
    inverse = np.empty_like(ranks)
    inverse[order] = np.cumsum(ranks, out=ranks)
    return keys.take(starts), inverse.astype(np.intp)


def group_positions(
    group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's position after sorting by group ID, and the size of each group.

    The sort is stable, so scattering or gathering a group's rows reads memory sequentially.
    """
    sizes = np.bincount(group_ids, minlength=n_groups)
    positions = np.empty(len(group_ids), np.intp)
    offsets = start_offsets(sizes)
    for start in range(0, len(group_ids), _CHUNK_ROWS):
        chunk = group_ids[start : start + _CHUNK_ROWS]
        order = np.argsort(chunk.astype(np.min_scalar_type(n_groups)), kind="stable")
        counts = np.bincount(chunk, minlength=n_groups)
        positions[start:][order] = np.repeat(
            offsets - start_offsets(counts), counts
        ) + np.arange(len(chunk))
        offsets += counts
    return positions, sizes


def apply_in_chunks(
    func: Callable[..., np.ndarray], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Apply a row-wise function to `columns` in chunks small enough to fit in the CPU cache."""
    starts = range(0, max(len(columns[0]), 1), _CHUNK_ROWS)
    chunks = (
        [column[start : start + _CHUNK_ROWS] for column in columns] for start in starts
    )
    return np.concatenate([*map(func, chunks)])


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def distinct_words(
    token_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, each word's vocabulary index, and the word count per text.

    Empty tokens, which splitting leaves at the start or end of a text, are not counted as words.
    """
    encoded = token_lists.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )
    indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(vocab).to_numpy().astype(bool)[indices]
    text_indices = owners(token_lists.value_lengths().to_numpy())[is_word]
    return (
        hashes,
        indices[is_word],
        np.bincount(text_indices, minlength=len(token_lists)),
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and their count per text.

    Each text is padded with 0 at both ends, and each run of non-letters collapses to a single 0.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = start_offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_lookup[code_points]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[starts] = True
    return letters[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def letter_ngrams(
    texts: pa.Array, ngram_sizes: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 32-bit character n-gram hashes and their count per text for each n-gram size.

    Case is ignored, and non-letters are treated as word separators.
    """
    letters, lengths = _normalize_code_points(texts)
    last_indices = np.cumsum(lengths) - 1
    is_valid_start = np.ones(len(letters), bool)
    hashes = np.ones(len(letters), np.uint32)
    for n in range(1, max(ngram_sizes) + 1):
        hashes = (hashes ^ np.roll(letters, 1 - n)) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if n in ngram_sizes:
            yield hashes[is_valid_start], np.maximum(lengths - n + 1, 0)
        is_valid_start[last_indices[lengths >= n] - (n - 1)] = False
