"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedlake.llm import queries
from tests.comparing import assert_same_rows
from tests.crashing import losing_executors
from tests.llm.corpora import make_edge_case_documents, make_prose, table


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def rows_of(query, spark, sample_dir, sample) -> list:
    rows = query(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample)
    return rows


def fold(row, n_folds: int) -> int:
    return zlib.crc32(str(row.doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL, id="leaks"),
        pytest.param(
            queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, id="copies"
        ),
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).fetchall()
    assert expected
    assert_same_rows(query(spark, sample_dir), expected)


def test_tokens_decode_to_original_text(spark, sample_dir, sample):
    for row in rows_of(queries.token_digests, spark, sample_dir, sample):
        assert (
            row.decoded_sha256
            == hashlib.sha256(sample[row.doc_id]["text"].encode()).hexdigest()
        )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, sample):
    rows = rows_of(queries.document_languages, spark, sample_dir, sample)
    assert all(row.held_out == (fold(row, 4) == 2) for row in rows)
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == (fold(row, 5) == 0) for row in rows)
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_manifest_covers_all_shards_with_correct_checksums(spark, sample_dir, sample):
    rows = rows_of(queries.shard_manifest, spark, sample_dir, sample)
    assert {row.shard for row in rows} == set(range(40))
    assert all(
        row.text_crc32 == zlib.crc32(sample[row.doc_id]["text"].encode())
        for row in rows
    )


def test_near_duplicate_classes_include_exact_duplicates(spark, sample_dir, sample):
    rows = rows_of(queries.near_duplicate_classes, spark, sample_dir, sample)
    text_class_pairs = {(sample[row.doc_id]["text"], row.class_id) for row in rows}
    assert (
        sum(row.kept for row in rows)
        < len(text_class_pairs)
        == len(dict(text_class_pairs))
    )


def test_license_labels_extend_base_labels(spark, sample_dir, sample):
    rows = rows_of(queries.license_labels, spark, sample_dir, sample)
    actual = {(row.base_labels, row.labels, row.score) for row in rows}
    assert {
        ("", "", 0),
        ("gpl", "gpl,gpl-3.0", 0.9),
        ("", "cc-by-nc-4.0", 0.9),
    } <= actual


def test_personal_data_spans_are_listed_by_kind_and_offset(spark, tmp_path):
    # The addresses, phone number and token are synthetic.
    text = 'é +1 202 555 0100, 10.0.0.1 token = "abc123xyz" a@example.org'
    table(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "email:48:61,ip:19:27,phone:2:17"
    expected = (
        1,
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},secret:37:46",
    )
    assert queries.personal_data_spans(spark, str(tmp_path)).collect() == [expected]


def test_language_model_trains_on_nine_of_ten_folds(spark, sample_dir, sample):
    rows = rows_of(queries.language_model_scores, spark, sample_dir, sample)
    assert all(row.held_out == (fold(row, 10) == 0) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pipeline_applies_every_stage_despite_executor_loss(spark, tmp_path):
    rows = [
        (10, make_prose("near", 100), "aa"),
        (11, make_prose("near", 101), "aa"),
        (12, f"{make_prose('before', 50)} {make_prose('item', 20)}", "aa"),
    ]
    docs = table(spark, rows, ("doc_id", "text", "lang"))
    docs.unionByName(make_edge_case_documents(spark), True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, make_prose("item", 20))], ("item_id", "text"))
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    with losing_executors(spark):
        result_df = corpus_pipeline.run(spark, str(tmp_path))
    output_rows = result_df.collect()
    assert Counter(row.doc_id for row in output_rows) == {
        10: 1,
        5: 2,
        None: 1,
        -(2**63): 1,
    }
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in output_rows
    )
