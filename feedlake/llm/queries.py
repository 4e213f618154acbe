"""Queries that apply each corpus operator to whole tables, as functions of (spark, data_dir).

`data_dir` holds `documents.parquet` (doc_id, text, lang) and, for the queries that need them,
`benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, toxic). Queries that train a model
exclude one fold of the documents from training and mark it `held_out` for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.bpe import Tokenizer, read_ranks, round_trip
from feedlake.llm.decontamination import find_leaks
from feedlake.llm.exact_dedup import find_copies
from feedlake.llm.kneser_ney import score_texts, train_language_model
from feedlake.llm.language import identify_languages, train_language_filters
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.near_dedup import find_near_copies
from feedlake.llm.personal_data import PII_FORMATS, find_personal_data
from feedlake.llm.sharding import assign_shards
from feedlake.llm.toxicity import train_toxicity_model, score_toxicity
from feedlake.sources.tables import table_path

N_SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual 50k tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    return Tokenizer(read_ranks(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip(
        read_corpus_table(spark, data_dir), multilingual_tokenizer()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with one row per (document, item) pair."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_corpus_table(spark, data_dir), benchmark)


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, row_number() OVER () AS number,
        regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT side, id, number,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS n_shingles FROM shingles WHERE side = 'item'
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) AS n_shared, n_shingles,
    count(*) / n_shingles AS containment
FROM shingles doc JOIN items item USING (shingle)
WHERE doc.side = 'document'
GROUP BY doc.number, doc.id, item.number, item.id, n_shingles
HAVING containment >= 0.8
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity after training on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards, with a checksum for readers to verify.

    `law` records that shards are balanced by bytes. Adding a shard would move every boundary, so
    `grown_shard` is always null.
    """
    docs = read_corpus_table(spark, data_dir)
    with_checksums = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    sharded = assign_shards(with_checksums, N_SHARDS).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the one to keep per cluster."""
    return find_near_copies(read_corpus_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the exact duplicate to keep, which is the one with the largest id."""
    duplicates = find_copies(read_corpus_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    The base columns cover mentions of the most common license families by name. `score` is the
    highest detection confidence, or 0 if nothing is detected.
    """

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    mentions = F.col("mentions")
    all_detections = F.concat("mentions", "licenses")
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).cast("long").alias("first_word"),
        F.array_max(mentions["first_word"]).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        F.coalesce(F.array_max(all_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's PII spans, formatted as kind:start:end.

    The counts and digest cover only format matches, which are independent of other documents.
    """

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(format_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    format_spans = F.filter("spans", lambda span: span.by_form)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_FORMATS),
        F.sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
