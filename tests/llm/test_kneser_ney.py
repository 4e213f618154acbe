import math
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from feedlake.llm import hash_arrays
from feedlake.llm.arrays import mix64
from feedlake.llm.hash_arrays import HashArrays, get_partition_ids, write_partition
from feedlake.llm.kneser_ney import score_texts, train_language_model
from feedlake.llm.ngram_counts import END, UNKNOWN, ngram_keys
from feedlake.llm.packets import pack_records, unpack_records
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimate = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimate) > 0:
                    self.discounts[size] = [0, *estimate]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        return zip(*(padded[shift:] for shift in range(self.order)))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        backoff_prob = self.chance(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + discount_mass * backoff_prob
        ) / sum(next_counts.values())


def zipf_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randrange(40) for _ in range(n)]
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in lengths
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [*zipf_texts(1, 300), None, "", "W1\x0bw2\x1fw3 É é\xa0x"]
    texts = [*zipf_texts(2, 20), *train_texts[-10:], "end start never seen"]
    reference = ReferenceModel(train_texts, order)
    assert reference.discounts[order] != [0, 0.5, 1, 1.5]
    model = train_language_model(
        make_documents(spark, train_texts), order, min_tokens_per_part=200
    )
    total = reference.unigrams.total() + 0.1 * (len(reference.unigrams) + 1)
    for row in score_texts(make_documents(spark, texts), model).collect():
        counts = [reference.unigrams[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in counts)
        )
        probabilities = map(reference.chance, reference.ngrams(row.text))
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))


def test_persisted_model_probabilities_sum_to_one_for_any_context(spark, tmp_path):
    train_texts = zipf_texts(3, 100)
    trained = train_language_model(
        make_documents(spark, train_texts), path=str(tmp_path / "a modèl")
    )
    model = pickle.loads(pickle.dumps(trained))
    ids = model.counts.vocabulary.tokens(pa.array([" ".join(train_texts)]), 3)[0]
    next_ids = [*{*ids[2:], END, UNKNOWN}]
    for context in (ids[:2], ids[1:3], ids[7:9], [UNKNOWN, ids[5]], [ids[5], UNKNOWN]):
        sequence = np.array([[*context, next_id] for next_id in next_ids]).ravel()
        assert model.chances(sequence)[2::3].sum() == pytest.approx(1)


def test_hash_array_lookup_matches_only_stored_keys(tmp_path):
    keys = mix64(np.arange(600_000, dtype=np.uint64))
    values = np.stack([np.arange(600_000) % 256 + 1, np.full(600_000, 2**40)])
    partition_ids = np.where(np.arange(600_000) % 4, get_partition_ids(keys, 3), -1)
    base_uri = tmp_path.as_uri()
    files = {
        n: write_partition(
            base_uri, keys[partition_ids == n], values[:, partition_ids == n]
        )
        for n in (0, 2)
    }
    expected = (values * np.isin(partition_ids, [0, 2])).T
    results, indexes = HashArrays(files, 3, width=2).look_up(keys)
    assert np.array_equal(results[indexes], expected)


@pytest.mark.parametrize(("budget", "n_reads"), [(0, 6), (8000, 5), (2**20, 3)])
def test_remote_partitions_are_cached_within_memory_budget(
    tmp_path, monkeypatch, budget, n_reads
):
    def fake_locate(uri):
        accessed_uris.append(uri)
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), uri

    accessed_uris = []
    keys = mix64(np.arange(3000, dtype=np.uint64))
    values = np.arange(3000)[None] % 7
    monkeypatch.setattr(hash_arrays, "_locate", fake_locate)
    monkeypatch.setattr(hash_arrays, "MAX_HELD_BYTES", budget)
    partition_ids = get_partition_ids(keys, 3)
    files = {
        n: write_partition(
            "model", keys[partition_ids == n], values[:, partition_ids == n]
        )
        for n in range(3)
    }
    table = HashArrays(files, 3, width=1)
    accessed_uris.clear()
    for results, indexes in (table.look_up(keys), table.look_up(keys)):
        assert np.array_equal(results[indexes], values.T)
    assert len(accessed_uris) == n_reads


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
@pytest.mark.parametrize("n_records", [1, 5000])
def test_pack_unpack_round_trip(dtype, n_records):
    boundary_values = np.array([0, 1, 255, 256, 2**31, np.iinfo(dtype).max], dtype)
    records = np.random.default_rng(1).choice(boundary_values, (4, n_records))
    assert sorted(unpack_records(pack_records(records), 4).T.tolist()) == sorted(
        records.T.tolist()
    )


def test_write_lookup_and_pack_avoid_slow_indirect_sorts(tmp_path, monkeypatch):
    def spy_on(sort_fn):
        def wrapper(values, **kwargs):
            # Integers of up to two bytes use radix sort, which runs in linear time.
            slow_sort_sizes.append(len(values) if values.itemsize > 2 else 0)
            return sort_fn(values, **kwargs)

        return wrapper

    slow_sort_sizes = []
    keys = mix64(np.arange(100_000, dtype=np.uint64))
    values = np.stack([keys % 1000, keys % 7])
    monkeypatch.setattr(np, "argsort", spy_on(np.argsort))
    monkeypatch.setattr(np, "unique", spy_on(np.unique))
    table = HashArrays(
        {0: write_partition(tmp_path.as_uri(), keys, values)}, 1, width=2
    )
    results, indexes = table.look_up(np.tile(keys, 2))
    assert np.array_equal(results[indexes].T, np.tile(values, 2))
    assert sorted(unpack_records(pack_records(values), 2).T.tolist()) == sorted(
        values.T.tolist()
    )
    assert sum(slow_sort_sizes) < len(keys) / 100


@pytest.mark.parametrize("record", [[0, 0, 0], [0, 0, 2**24], [300, 0, 1]])
def test_packing_preserves_all_zero_columns(record):
    records = np.array([record] * 3, np.uint32).T
    assert np.array_equal(unpack_records(pack_records(records), 3), records)


@pytest.mark.parametrize("varying", [0, 1, 2])
def test_ngrams_differing_in_one_position_are_evenly_partitioned(varying):
    ids = np.full((3, 70_000), 9)
    ids[varying] = np.arange(70_000)
    keys = ngram_keys(ids, 7)
    assert len(set(keys)) == 70_000
    assert np.bincount(get_partition_ids(keys, 7)) == pytest.approx(
        [10_000] * 7, rel=0.05
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = score_texts(docs, train_language_model(docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.n_known == len(tokens(row.text)) and -math.inf < row.score < 0
        for row in rows
    )
    untrained = train_language_model(docs.limit(0))
    scores = score_texts(docs, untrained).select(
        "n_known", "base_score", "score", "perplexity"
    )
    assert set(scores.collect()) == {(0, 0.0, 0.0, 1.0)}
    assert score_texts(docs.limit(0), untrained).collect() == []
