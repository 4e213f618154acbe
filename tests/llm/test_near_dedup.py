import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.components import find_connected_components
from feedlake.llm.darts import hash_shingle_regions, compute_signatures
from feedlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_copies,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    make_prose,
    words,
)


def shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_classes(texts: list[str]) -> list[int]:
    class_ids, shingle_counts = list(range(len(texts))), [*map(shingles, texts)]
    for a, b in combinations(range(len(texts)), 2):
        if (
            class_ids[a] != class_ids[b]
            and jaccard_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    tokens = text.split()
    for pos in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{seed}"
    return " ".join(tokens)


def signature_of(texts: list[str], signature_length: int) -> np.ndarray:
    return compute_signatures(
        *hash_shingle_regions(pa.array(texts), 5), signature_length
    )


@pytest.mark.parametrize(
    "pair",
    [
        (make_prose(1, 6), make_prose(1, 7)),
        (make_prose(2, 300), apply_random_edits(make_prose(2, 300), 8, 1)),
        (make_prose(3, 60_000), make_prose(3, 20_000)),
        ("a b c d e " * 40, "a b c d e " * 10),
        (make_prose(4, 50), make_prose(5, 50)),
    ],
    ids=["tiny", "edited", "long", "weights differ", "unrelated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    left, right = signature_of(list(pair), 4000)
    assert (left == right).mean() == pytest.approx(
        jaccard_similarity(*map(shingles, pair)), abs=0.03
    )
    assert np.array_equal(right, signature_of([pair[1]], 4000)[0])


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    texts = [
        make_prose(1, 104),
        make_prose(1, 84).upper(),
        make_prose(1, 68),
        make_prose(1, 55),
        "a b",
        "A\nb",
        "a",
    ]
    rows = collect_sorted_by_id(find_near_copies(make_documents(spark, texts)))
    assert (
        [row.class_id for row in rows]
        == brute_force_classes(texts)
        == [0, 0, 0, 3, 4, 4, 6]
    )
    assert [row.class_size for row in rows if row.kept] == [3, 1, 2, 1]


def test_finds_all_near_duplicates_in_oversized_buckets(spark, without_broadcasts):
    """With one LSH band and tiny blocks, pairs are only linked by comparing unmatched documents."""
    base = make_prose(1, 200)
    texts = [base, *(apply_random_edits(base, n % 9, n) for n in range(60))]
    texts += [apply_random_edits(text, 1, 100 + n) for n, text in enumerate(texts[::2])]
    texts += [" ".join([base, *words(-n, 150)]) for n in range(1, 10)]
    base_bucket = signature_of([base], 1)[0, 0]
    texts = [text for text in texts if signature_of([text], 1)[0, 0] == base_bucket]
    config = SimilarityConfig(n_bands=1, band_size=1, block_weight=2000)
    rows = collect_sorted_by_id(find_near_copies(make_documents(spark, texts), config))
    expected = brute_force_classes(texts)
    assert [row.class_id for row in rows] == expected
    assert list(Counter(expected).values()).count(2) >= 5


def test_skips_blockwise_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    monkeypatch.delattr("feedlake.llm.near_dedup._ClassFinder._stray_cells")
    texts = [f"{make_prose('template', 60)} {n} {make_prose(n, 9)}" for n in range(300)]
    assert 0.7 < jaccard_similarity(*map(shingles, texts[:2])) < 0.8
    result_df = find_near_copies(
        make_documents(spark, texts), SimilarityConfig(block_weight=2000)
    )
    assert result_df.filter("kept").count() == 300


def test_finds_connected_components_of_long_chains(spark, folder):
    endpoints = spark.range(40).selectExpr("xxhash64(id) AS a", "xxhash64(id + 2) AS b")
    edges = endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    roots = find_connected_components(edges, folder).collect()
    assert sorted(Counter(row.root for row in roots).values()) == [20, 20]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    blank_rows = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    duplicate_rows = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)]
    assert_same_rows(
        find_near_copies(docs).filter("class_size > 1"), blank_rows + duplicate_rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, deduped_df.filter("_class = 'theirs'").count()) == (
        docs.columns,
        7,
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
