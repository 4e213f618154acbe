"""Corpus pipeline: filter documents by language, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory of input
tables. Every stage except the last only filters rows and preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.bpe import round_trip
from feedlake.llm.decontamination import drop_contaminated
from feedlake.llm.exact_dedup import drop_copies
from feedlake.llm.language import filter_by_language, train_language_filters
from feedlake.llm.near_dedup import drop_near_duplicates
from feedlake.llm.queries import multilingual_tokenizer, read_corpus_table
from feedlake.sources.scratch import materialize, create_scratch_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the `lang` labels and drop documents that match no language.

    This removes null text, text with no letters and, if any document is labelled, gibberish.
    """
    return filter_by_language(docs, train_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` byte-exact round-trip flag."""
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return (
        round_trip(docs, multilingual_tokenizer())
        .withColumns(
            {"n_tokens": F.size("token_ids").cast("long"), "lossless": is_lossless}
        )
        .drop("text", "packed_ids", "decoded")
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized to shared scratch storage, so losing an executor does not
    recompute completed stages. It is deleted once the next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
