import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from feedlake.llm.arrays import (
    distinct_keys,
    group_positions,
    hash_rows,
    apply_in_chunks,
    run_sums,
    sort_keys,
)
from feedlake.llm.words import hash_words


@pytest.mark.parametrize("n_keys", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("mask", [0, 2**10 - 1, 2**48 - 1, 2**63 + 255, 2**64 - 1])
def test_sort_keys_uses_all_64_bits(n_keys, mask):
    keys = np.random.default_rng(1).integers(2**64, size=n_keys, dtype=np.uint64) & mask
    sorted_keys, order = sort_keys(keys)
    assert np.array_equal(order, np.argsort(keys, kind="stable"))
    assert np.array_equal(sorted_keys, keys[order])
    assert all(
        map(np.array_equal, distinct_keys(keys), np.unique(keys, return_inverse=True))
    )


@pytest.mark.parametrize("n_rows", [0, 50_000])
@pytest.mark.parametrize("n_groups", [1, 257, 70_000])
def test_group_positions_preserves_order_within_groups(n_rows, n_groups):
    groups = np.random.default_rng(1).integers(n_groups, size=n_rows)
    positions, sizes = group_positions(groups, n_groups)
    assert np.array_equal(
        positions[np.argsort(groups, kind="stable")], np.arange(n_rows)
    )
    assert np.array_equal(np.repeat(np.arange(n_groups), sizes), np.sort(groups))


def test_run_sums_does_not_overflow_input_dtype():
    values = np.array([2**32 - 1, 2**32 - 1, 0, 7], np.uint32)
    assert run_sums(values, np.array([0, 2, 3])).tolist() == [2**33 - 2, 0, 7]


@pytest.mark.parametrize("n_rows", [0, 1, 2**14, 50_000])
def test_apply_in_chunks_processes_every_row(n_rows):
    columns = np.arange(2 * n_rows).reshape(2, n_rows)
    assert np.array_equal(apply_in_chunks(hash_rows, columns), hash_rows(columns))


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_hash_words_matches_xxh3_for_any_word_length(text_type):
    # The texts are synthetic and intentionally include control characters.
    rng = random.Random(1)
    alphabet = "abcXYZ09!\x00\x08\x0e\x1f\x7f\x85\xa0é語🙂"
    words = ["".join(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(20_000)]
    mixed_text = "".join(word + rng.choice(" \t\n\v\f\r") for word in words)
    texts = pa.array(
        ["", "a", "b ", " \n", mixed_text, "x" * 5000, "four", "nine-byte", ""],
        text_type,
    )
    for batch in (
        texts,
        *(texts[n : n + size] for n in range(len(texts)) for size in (0, 1, 2)),
    ):
        word_lists = [text.encode().split() for text in batch.to_pylist()]
        hashes, n_words = hash_words(batch)
        assert hashes.tolist() == [
            xxh3_64_intdigest(word) for word_list in word_lists for word in word_list
        ]
        assert n_words.tolist() == [*map(len, word_lists)]
