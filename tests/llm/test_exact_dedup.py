import random
from collections import Counter

import pyarrow as pa

from feedlake.llm.exact_dedup import drop_copies, find_copies, misra_gries
from tests.comparing import assert_same_rows, shuffle_sizes
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    make_prose,
)


def test_misra_gries_undercounts_within_error_bound():
    rng = random.Random(1)
    values = [b"%d" % rng.paretovariate(0.6) for _ in range(20_000)]
    (summary,) = misra_gries(pa.table({"digest": values}).to_batches(500), counters=20)
    estimated_counts = dict(zip(*summary.to_pydict().values(), strict=True))
    assert len(estimated_counts) <= 20
    for value, true_count in Counter(values).items():
        assert 0 <= true_count - estimated_counts.get(value, 0) <= 20_000 / 21


def test_heavy_hitters_and_small_groups_match_brute_force(spark):
    texts = [
        "hot" if n % 3 == 0 else "warm" if n % 5 == 0 else f"t{n % 400}"
        for n in range(900)
    ]
    max_ids = {text: n for n, text in enumerate(texts)}
    group_sizes = Counter(texts)
    docs = make_documents(spark, texts)
    expected = [
        (n, max_ids[text], group_sizes[text], n == max_ids[text])
        for n, text in enumerate(texts)
    ]
    assert_same_rows(find_copies(docs, counters=10).drop("digest"), expected)
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_copies(docs, counters=10))
    ] == sorted(max_ids.values())


def test_heavy_hitter_duplicates_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "docs")
    make_documents(spark, [make_prose(0, 50)] * 5000 + ["other"]).write.parquet(path)
    for operator in (find_copies, drop_copies):
        assert sum(map(sum, shuffle_sizes(operator(spark.read.parquet(path))))) < 2000


def test_does_not_normalize_case_whitespace_or_unicode(spark):
    assert (
        drop_copies(
            make_documents(spark, ["a b", "A b", "a  b", "a b ", "é", "é"])
        ).count()
        == 6
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    duplicates = find_copies(docs).filter("group_size > 1").drop("digest")
    blank_rows = [(1, 2, 2, False), (2, 2, 2, True)]
    assert_same_rows(
        duplicates,
        [*blank_rows, (5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)],
    )
    deduplicated = drop_copies(docs)
    assert (
        deduplicated.columns,
        deduplicated.filter("_digest = 'theirs'").count(),
    ) == (docs.columns, 8)
    assert (
        find_copies(docs.limit(0)).collect()
        == drop_copies(docs.limit(0)).collect()
        == []
    )
