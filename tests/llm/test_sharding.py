import random
from collections import defaultdict

import pytest

from feedlake.llm.sharding import assign_shards, split_ranges, write_shards
from tests.comparing import assert_same_rows, shuffle_sizes
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_with_heavily_duplicated_text(spark):
    rng = random.Random(1)
    distinct_texts = [f"{n} {'é' * rng.randrange(200)}" for n in range(2000)]
    docs = make_documents(spark, distinct_texts * 2 + ["hot" * 70] * 2000)
    rows = assign_shards(docs, 7).collect()
    shards = group_by_shard(rows)
    assert sorted(shards) == list(range(7)) and len(rows) == 6000
    assert all(row.size == len(row.text.encode()) + 16 for row in rows)
    sizes = [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.02)
    assert len({(row.text, row.shard) for row in rows if row.doc_id < 4000}) == 2000
    assert_same_rows(assign_shards(docs.coalesce(1), 7), rows)


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_hot_key_does_not_skew_shards_or_tasks(spark, hot_id):
    ids = spark.range(30_000).selectExpr(f"if(id % 3 = 0, {hot_id}, id) AS doc_id")
    sharded_df = assign_shards(
        ids.selectExpr("doc_id", "md5(nvl(string(doc_id), '')) AS text"), 10
    )
    sizes = max(shuffle_sizes(sharded_df), key=sum)
    assert max(sizes) < 1.5 * sum(sizes) / len(sizes)
    row_counts = [*map(len, group_by_shard(sharded_df.collect()).values())]
    assert sum(row_counts) == 30_000 and row_counts == pytest.approx(
        [3000] * 10, rel=0.02
    )


def test_splits_oversized_ranges(spark):
    key_expr = "if(id % 3 = 0, id, shiftleft(id, 30)) AS key"
    keys = spark.range(9000).selectExpr(key_expr, "10L AS size")
    ranges = split_ranges(keys, 50)
    assert ranges.n_rows.sum() == 9000 and ranges.n_bytes.max() <= 2 * 90_000 / 50


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    path = str(tmp_path / "shards")
    write_shards(docs, 3, path)
    written_df = spark.read.parquet(path)
    assert sum(map(len, group_by_shard(written_df.collect()).values())) == len(
        EDGE_CASE_ROWS
    )
    assert_same_rows(*(df.drop("shard", "slot", "size") for df in (written_df, docs)))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), 0)
