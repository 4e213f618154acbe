import numpy as np
import pytest

from feedlake.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    table,
    words,
)


def make_toxic_prose(seed: int, n_words: int) -> str:
    """Generate text with a synthetic toxic prefix on every twentieth word."""
    return " ".join(
        f"grumbl{w}" if i % 20 == 0 else w for i, w in enumerate(words(seed, n_words))
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        make_toxic_prose(n, 60) if n % 5 == 0 else " ".join(words(n, 60))
        for n in range(200)
    ]
    return make_documents(spark, texts), make_labels(
        spark, [(n, int(n % 5 == 0)) for n in range(200)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training, examples_per_class=100)


def test_detects_unseen_toxic_word_forms_at_any_text_length(spark, model):
    clean = [" ".join(words(-n, n)) for n in (1, 50, 20_000)]
    toxic = [
        make_toxic_prose(-1, 50).upper(),
        make_toxic_prose(-2, 20_000),
        f"{clean[1]} {make_toxic_prose(-3, 500)}",
    ]
    rows = collect_sorted_by_id(
        score_toxicity(make_documents(spark, [*clean, *toxic, None, ""]), model)
    )
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1, 1, 0, 0]


def test_model_is_independent_of_partitioning(training, model):
    docs, labels = training
    retrained = train_toxicity_model(
        docs.coalesce(1), labels.union(labels), examples_per_class=100
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.bias == model.bias
    )


def test_duplicate_doc_id_yields_one_training_example(spark, training, model):
    docs, labels = training
    duplicate_id_docs = table(
        spark, [(0, f"{n} {make_toxic_prose(n, 5)}") for n in range(1000)]
    )
    retrained = train_toxicity_model(
        docs.union(duplicate_id_docs), labels, examples_per_class=100
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels(
        spark, [(1, 0), (4, 0), (5, 1), (5, 0), (None, 1), (3, None), (-(2**63), 0)]
    )
    rows = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["none", "one class"])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = make_documents(spark, ["some text", None])
    untrained = train_toxicity_model(docs, make_labels(spark, labels))
    assert [row.predicted for row in score_toxicity(docs, untrained).collect()] == [
        0,
        0,
    ]
    assert score_toxicity(docs.limit(0), untrained).collect() == []
