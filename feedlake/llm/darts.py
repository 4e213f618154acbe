"""Weighted word shingling, DartMinHash signatures and exact weighted Jaccard similarity.

A shingle's weight is its frequency. Each occurrence maps to one unit-area region, so the weighted
Jaccard similarity of two texts is the Jaccard similarity of their region sets. Following
Christiani's DartMinHash, each region generates pseudo-random points ("darts") whose values and
arrival times are the same in every text. A signature stores the earliest dart per coordinate, and
two texts match on a coordinate with probability equal to their similarity. This takes about
n + k log k darts for n regions and k coordinates.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.arrays import (
    distinct_words,
    hash_rows,
    mix64,
    owners,
    positions_in_lists,
    run_starts,
    start_offsets,
)

# The number of darts per region and time step is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_BY_HASH = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_NO_DART = np.iinfo(np.uint64).max
_FRACTION_BITS = 44


def hash_shingle_regions(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the region hashes of the texts' shingles and the number of regions per text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `width` words,
    including an empty text, yields a single shingle.
    """
    word_hashes, word_indexes, n_words = distinct_words(
        pc.ascii_split_whitespace(pc.utf8_lower(texts))
    )
    padded_lengths = np.maximum(n_words, width)
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[
        np.repeat(start_offsets(padded_lengths), n_words) + positions_in_lists(n_words)
    ] = word_hashes[word_indexes]
    lengths = padded_lengths - width + 1
    window_hashes = hash_rows(
        [padded[offset : offset - width] for offset in range(width)]
    )
    shingles = window_hashes[
        np.repeat(start_offsets(padded_lengths), lengths) + positions_in_lists(lengths)
    ]
    for text_shingles in np.split(shingles, start_offsets(lengths)[1:]):
        text_shingles.sort()
    is_first = np.zeros(len(shingles), bool)
    is_first[run_starts(shingles)] = is_first[start_offsets(lengths)] = True
    weights = np.diff(np.flatnonzero(is_first), append=len(shingles))
    return mix64(shingles + positions_in_lists(weights).astype(np.uint64)), lengths


def compute_signatures(
    regions: np.ndarray, lengths: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return the earliest dart arrival time per text and coordinate. The time is also the dart's id."""
    signatures = np.full((len(lengths), n_coordinates), _NO_DART, np.uint64)
    text_indexes, iteration = owners(lengths), 0
    # Size each text's time window so that an iteration generates about two darts per coordinate.
    steps_per_text = -(-2 * n_coordinates // lengths)
    while len(regions):
        n_steps = steps_per_text[text_indexes]
        region_indexes = owners(n_steps)
        time_steps = (
            positions_in_lists(n_steps) + iteration * n_steps[region_indexes]
        ).astype(np.uint64)
        seeds = mix64(regions[region_indexes] + time_steps)
        n_darts = _DARTS_BY_HASH[seeds >> np.uint64(48)].astype(np.int64)
        seed_indexes = owners(n_darts)
        dart_hashes = mix64(
            seeds[seed_indexes] + positions_in_lists(n_darts).astype(np.uint64)
        )
        coordinates = (dart_hashes & np.uint64(2**20 - 1)).astype(
            np.int64
        ) * n_coordinates >> 20
        arrival_times = (
            time_steps[seed_indexes] << _FRACTION_BITS
            | dart_hashes >> 64 - _FRACTION_BITS
        )
        flat_indexes = (
            text_indexes[region_indexes[seed_indexes]] * n_coordinates + coordinates
        )
        np.minimum.at(signatures.reshape(-1), flat_indexes, arrival_times)
        is_incomplete = (signatures == _NO_DART).any(axis=1)[text_indexes]
        regions = regions[is_incomplete]
        text_indexes = text_indexes[is_incomplete]
        iteration = iteration + 1
    return signatures


def _shared_region_bits(
    region_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the regions that occur in more than one set."""
    _, inverse, counts = np.unique(
        np.concatenate(region_sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[inverse]
    word_indexes, bit_offsets = np.divmod(
        (np.cumsum(counts > 1) - 1)[inverse[is_shared]], 64
    )
    bitsets = np.zeros((len(region_sets), word_indexes.max(initial=0) + 1), np.uint64)
    flat_indexes = owners(sizes)[is_shared] * bitsets.shape[1] + word_indexes
    np.add.at(
        bitsets.reshape(-1), flat_indexes, np.uint64(1) << bit_offsets.astype(np.uint64)
    )
    return bitsets


def find_similar_groups(
    region_sets: Sequence[np.ndarray], threshold: float
) -> list[list[int]]:
    """Return single-linkage clusters of two or more similar region sets, as lists of indexes.

    Each set is compared only with unassigned sets, so a group of near-duplicates takes one pass.
    """
    sizes = np.array([len(regions) for regions in region_sets])
    bitsets = _shared_region_bits(region_sets, sizes)
    unassigned = np.flatnonzero(
        np.bitwise_count(bitsets).sum(axis=1) / sizes >= threshold
    )
    groups = []
    while len(unassigned) > 1:
        group, unassigned = [unassigned[0]], unassigned[1:]
        for member in group:
            if not len(unassigned):
                break
            n_shared = np.bitwise_count(bitsets[unassigned] & bitsets[member]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = (
                n_shared / (sizes[unassigned] + sizes[member] - n_shared) >= threshold
            )
            group.extend(unassigned[is_similar])
            unassigned = unassigned[~is_similar]
        groups.append(group)
    return [group for group in groups if len(group) > 1]
