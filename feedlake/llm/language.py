"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, one bit per language in each slot, so a few probes return a bitmask of all languages
containing an n-gram. The prediction is the language with the highest hit rate after correcting for
false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.arrays import iter_blocks, letter_ngrams
from feedlake.llm.columns import (
    BLOCK_BYTES,
    hash_fraction,
    map_text_blocks,
    sanitize_text,
    with_fields,
)
from feedlake.sources.scratch import materialize, create_scratch_folder

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)
MAX_LANGUAGES = 1024

# Minimum relative frequency of an n-gram in a language's sample. Caps a filter at 200,000 n-grams.
MIN_RATE = 5e-6
# Drop n-grams over this many times as frequent in another language, e.g. from quoted foreign words.
FOREIGN_RATIO = 10

_SLOT_BITS = 21
_PROBE_FACTORS = (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _probe_slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ngrams * np.uint32(factor) >> np.uint32(32 - _SLOT_BITS)
        for factor in _PROBE_FACTORS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, 256 KiB each. Each row of `masks` interleaves eight filters."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, lengths in letter_ngrams(texts, NGRAM_SIZES):
            totals[:, 0] += lengths
            probes = list(_probe_slots(ngrams))
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, lengths)
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(slots) for slots in probes]
                )
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=len(texts) * 256
                )
                hits[:, plane] += mask_counts.reshape(-1, 256) @ _BITS_OF_MASK
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            hit_rates = self.shares(texts)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letters] = hit_rates.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for block in iter_blocks(texts, 8 * BLOCK_BYTES):
                hashes = np.concatenate(
                    [ngrams for ngrams, _ in letter_ngrams(block, NGRAM_SIZES)]
                )
                ngrams, counts = np.unique(hashes.view(np.int32), return_counts=True)
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["language", "ngram", "n"])


def _build_filter_words(profiles: DataFrame) -> DataFrame:
    """Build each language's Bloom filter as 64-bit words, with index `word` and value `bits`."""
    products = (
        F.pmod(F.col("ngram").cast("long") * factor, 2**32) for factor in _PROBE_FACTORS
    )
    slots = F.array(*(F.shiftright(product, 32 - _SLOT_BITS) for product in products))
    return (
        profiles.select("language", F.explode(slots).alias("slot"))
        .groupBy("language", F.expr("int(slot div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Select the n-grams to insert into each language's filter."""
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= MIN_RATE)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(F.col("rate") * FOREIGN_RATIO >= F.col("top_rate"))
        .select("language", "ngram")
    )


def train_language_filters(
    examples: DataFrame, texts_per_language: int = 5000
) -> LanguageFilters:
    """Build the filters from `text` and `lang`, skipping rows in which either is null.

    Languages with more than `texts_per_language` rows are downsampled to about that many by text
    hash. Duplicate texts within a language are counted once.
    """
    labelled = examples.filter("lang IS NOT NULL AND text IS NOT NULL")
    row_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    languages = [name for name, _ in row_counts]
    masks = np.zeros((-(-len(languages) // 8), 2**_SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    if not languages:
        return LanguageFilters(languages, masks, false_positive_rates)

    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample_rate = F.get(
        F.lit([texts_per_language / count for _, count in row_counts]), lang_index
    )
    ngram_counts = (
        labelled.filter(hash_fraction("text") < sample_rate)
        .select(lang_index.alias("language"), sanitize_text().alias("text"))
        .distinct()
        .mapInArrow(_count_ngrams, "language int, ngram int, n long")
        .groupBy("language", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    with create_scratch_folder(examples.sparkSession, "languages") as work_dir:
        words = _build_filter_words(
            _build_profiles(materialize(ngram_counts, work_dir))
        ).toArrow()
    filters = np.zeros((len(languages), 2**_SLOT_BITS // 64), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    for language, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[language // 8] |= bits << language % 8
        false_positive_rates[language] = bits.mean() ** len(_PROBE_FACTORS)
    return LanguageFilters(languages, masks, false_positive_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams found in that language.

    Null texts and texts without letters get 'und' and 0, as do all texts if no languages were
    trained. Ties go to the language name that sorts first. Requires no shuffle.
    """
    return with_fields(
        docs, map_text_blocks(filters.predict, "lang_pred string, score double")
    )


def filter_by_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep documents that score at least `min_score` for one of the trained languages.

    If no languages were trained, scoring is not possible, so all texts containing a letter are kept.
    """
    if not filters.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))

    def is_identified(texts: pa.Array) -> pa.Array:
        labels, scores = filters.predict(texts).flatten()
        return pc.and_(
            pc.not_equal(labels, UNDETERMINED), pc.greater_equal(scores, min_score)
        )

    return docs.filter(map_text_blocks(is_identified, "boolean"))
