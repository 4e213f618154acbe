import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    make_prose,
    table,
)

COLUMNS = ("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(n, make_prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(30)]
    return train_language_filters(table(spark, rows, COLUMNS))


def test_identifies_language_of_unseen_short_and_mixed_texts(spark, filters):
    texts = [make_prose("unseen", 2, lang).upper() for lang in SYLLABLES]
    texts.append(f"{make_prose(1, 400, 'aa')} {make_prose(2, 900, 'cc')}")
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), filters)
    )
    assert [row.lang_pred for row in rows] == [*SYLLABLES, "cc"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 1, 9 / 13], abs=0.05)


def test_filter_drops_texts_in_unknown_languages(spark, filters):
    docs = make_documents(
        spark, [make_prose(0, 3), None, "", "123 ?!", "́", "qxjv wvxq jjqz vvkx"]
    )
    assert [row.doc_id for row in filter_by_language(docs, filters).collect()] == [0]


def test_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    texts = [make_prose(0, 3), make_prose(1, 3, "cc"), None, "", "123 ?!"]
    docs = table(spark, [(n, text, None) for n, text in enumerate(texts)], COLUMNS)
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            filter_by_language(docs, train_language_filters(docs))
        )
    ] == [0, 1]


def test_scores_correct_for_false_positives_in_saturated_filter(filters):
    saturated_bits = np.random.default_rng(1).random(filters.masks.shape) < 0.9
    noisy_filters = LanguageFilters(
        ["noise"], saturated_bits.astype(np.uint8), np.array([0.9**3])
    )
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    assert noisy_filters.shares(pa.array([text]))[0, 0] < 0.05


def test_supports_more_than_eight_languages(spark):
    texts = [make_prose(n, 40).replace("a", chr(0x4E00 + n)) for n in range(11)]
    docs = table(spark, [(n, text, f"l{n}") for n, text in enumerate(texts)], COLUMNS)
    rows = identify_languages(docs, train_language_filters(docs)).collect()
    assert [row.lang_pred for row in rows] == [row.lang for row in rows]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = identify_languages(docs, train_language_filters(docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 4}
    untrained = train_language_filters(docs.limit(0))
    assert {row.lang_pred for row in identify_languages(docs, untrained).collect()} == {
        "und"
    }
    assert filter_by_language(docs.limit(0), untrained).collect() == []
