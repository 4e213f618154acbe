"""Test that no task is skewed when duplicates of one row, id included, are a third of a corpus."""

import pytest

from feedlake.llm.exact_dedup import find_copies
from feedlake.llm.near_dedup import find_near_copies
from tests.comparing import shuffle_sizes

N_ROWS = 30_000


@pytest.fixture(scope="module")
def docs(spark):
    ids = spark.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    return ids.selectExpr("doc_id", "md5(string(doc_id)) AS text")


@pytest.mark.parametrize("find", [find_copies, find_near_copies])
def test_duplicate_rows_do_not_skew_shuffle_partitions(docs, find):
    result = find(docs)
    assert all(
        max(sizes) < 1.15 * sum(sizes) / len(sizes) for sizes in shuffle_sizes(result)
    )
    retained_ids = sorted(row.doc_id for row in result.filter("kept").collect())
    assert retained_ids == [n for n in range(N_ROWS) if n % 3 or n == 0]
