import random
import re

from feedlake.llm import decontamination
from feedlake.llm.decontamination import drop_contaminated, find_leaks
from feedlake.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    table,
    words,
)


def make_benchmark(spark, rows):
    return table(spark, rows, ("item_id", "text"))


def shingles(text: str) -> set:
    tokens = re.findall(r"\w+", text.lower())
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def test_partial_overlaps_of_varying_length_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(1)
    items = [words(n, size) for n, size in enumerate([5, 6, 9, 14, 24, 54, 104, 400])]
    texts = []
    for n in range(240):
        item = items[n % len(items)]
        excerpt = " ".join(item[rng.randint(0, len(item) // 3) :])
        texts.append(
            excerpt
            if n % 3 == 0
            else f"{make_prose(-n, rng.choice([3, 2000]))}\n{excerpt.upper()}!"
        )
    shingle_sets = [shingles(" ".join(item)) for item in items]
    expected = [
        (
            doc_id,
            item_id,
            len(item_set & doc_set),
            len(item_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in enumerate(map(shingles, texts))
        for item_id, item_set in enumerate(shingle_sets)
        if len(item_set & doc_set) / len(item_set) >= 0.8
    ]
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    assert_same_rows(find_leaks(make_documents(spark, texts), benchmark), expected)
    assert 80 < len(expected) < 200 and any(row[-1] == 0.8 for row in expected)


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(*args):
        materialized = materialize(*args)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    template = make_prose("template", 20)
    items = [f"{template} {make_prose(n, 20)}" for n in range(200)]
    texts = [items[7], *(f"{template} {make_prose(-n, 20)}" for n in range(1, 500))]
    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert_same_rows(leaks, [(0, 7, 36, 36, 1.0)])
    assert max(row_counts) == 36 * len(items)


def test_handles_edge_case_rows_in_both_tables(spark):
    duplicate_item = (1, make_prose("repeated", 10))
    items = [
        duplicate_item,
        duplicate_item,
        (None, make_prose("no id", 8)),
        (2, None),
        (3, ""),
        (4, "12 345"),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = make_benchmark(spark, items)
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id")
    assert_same_rows(leaks, [(5, 1), (None, 1), (None, None)])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        2**63 - 1,
    ]


def test_handles_empty_tables(spark):
    docs = make_documents(spark, [make_prose(1, 9)])
    benchmark = make_benchmark(spark, [(1, make_prose(1, 9))])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert find_leaks(docs.limit(0), benchmark).collect() == []
