"""Perplexity under an n-gram model with interpolated modified Kneser-Ney smoothing.

The model follows Chen and Goodman, without pruning. Counts are stored as sorted hash arrays in
a shared folder and memory-mapped by the workers, so scoring needs no shuffle or broadcast.
Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import apply_in_chunks, start_offsets
from feedlake.llm.columns import map_text_blocks, with_fields
from feedlake.llm.ngram_counts import (
    MIN_TOKENS_PER_PARTITION,
    START,
    NgramCounts,
    count_ngrams,
    ngram_keys,
)
from feedlake.sources.files import Location
from feedlake.sources.scratch import create_scratch_folder

# Additive smoothing for the unigram baseline, applied to every token and to one unknown token.
BASELINE_PRIOR = 0.1

_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to 0.5, 1 and 1.5 if the corpus is too small or too repetitive for the estimate.
    """
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    n1, n2 = counts_of_counts[:2]
    counts = np.arange(1, 4)
    ratios = counts_of_counts[1:] / counts_of_counts[:-1]
    discounts = counts - (counts + 1) * ratios * n1 / (n1 + 2 * n2)
    return np.r_[0, discounts] if (discounts > 0).all() else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. It holds only the paths of its files, so it can be pickled for later use."""

    counts: NgramCounts

    def score(self, texts: pa.Array) -> pa.StructArray:
        vocabulary = self.counts.vocabulary
        order = len(self.counts.tables)
        (ids, counts), indexes, lengths = vocabulary.indexed_tokens(texts, order)
        is_token = (ids != START).take(indexes)
        n_tokens = lengths - order + 1
        token_indexes = indexes[is_token]
        probs = self.chances(ids, indexes)[is_token]
        baseline_total = vocabulary.n_tokens + BASELINE_PRIOR * (
            vocabulary.n_distinct + 1
        )
        baseline_log_probs = np.log10((counts + BASELINE_PRIOR) / baseline_total)
        sum_by_text = partial(np.add.reduceat, indices=start_offsets(n_tokens))
        fields = {
            "n_tokens": n_tokens,
            "n_known": sum_by_text((counts > 0).take(token_indexes), dtype=np.int64),
            "base_score": sum_by_text(baseline_log_probs.take(token_indexes)),
            "score": sum_by_text(np.log10(probs)),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def chances(
        self, ids: np.ndarray, token_indexes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return each token's probability given its context, interpolated from the lowest order up.

        The token sequence is `ids[token_indexes]`, so repeated words are looked up only once.
        """
        tokens = ids[token_indexes]
        probs = np.full(len(tokens), 1 / (self.counts.vocabulary.n_distinct + 1))
        context_total, n1, n2, *n3_plus = self.counts.counts_of_counts[0]
        backoff_mass = self._discounts(1)[1:] @ [n1, n2, sum(n3_plus)]
        ngrams = [tokens]
        for order, table in enumerate(self.counts.tables, 1):
            if order == 1:
                values, indexes = table.look_up(ngram_keys([ids], table.n_parts))
                indexes = indexes[token_indexes]
            else:
                ngrams.insert(0, np.roll(tokens, order - 1))
                values, indexes = table.look_up(ngram_keys(ngrams, table.n_parts))
            discounted_counts = self._kept(order, values).take(indexes)
            # For an unseen context, back off to the lower-order probability unchanged.
            probs = np.divide(
                discounted_counts + backoff_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
            if order < len(self.counts.tables):
                context_total, backoff_mass = (
                    self._as_contexts(order, values).take(np.roll(indexes, 1), axis=0).T
                )
        return probs

    def _discounts(self, order: int) -> np.ndarray:
        return estimate_discounts(self.counts.counts_of_counts[order - 1, 1:5])

    def _kept(self, order: int, values: np.ndarray) -> np.ndarray:
        """Return the discounted count of each n-gram."""
        counts = np.ascontiguousarray(values[:, 0])
        return counts - self._discounts(order).take(counts, mode="clip")

    def _as_contexts(self, order: int, values: np.ndarray) -> np.ndarray:
        """Return the total count and backoff mass of each n-gram as a context for the next order."""

        def compute_context_stats(columns: list[np.ndarray]) -> np.ndarray:
            totals, extension_counts = columns
            return np.stack([totals, extension_counts @ discounts], axis=1)

        discounts = self._discounts(order + 1)[1:]
        return apply_in_chunks(compute_context_stats, [values[:, 1], values[:, 2:]])


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    path: str | None = None,
    min_tokens_per_part: int = MIN_TOKENS_PER_PARTITION,
) -> KneserNeyModel:
    """Train a model on all of `docs`, stored under `path` or in the session's scratch space.

    Duplicate rows are counted each time. If `docs` is empty, every token has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    model_dir = (
        Location(spark, path)
        if path
        else create_scratch_folder(spark, "language-model")
    )
    return KneserNeyModel(
        count_ngrams(docs, order, model_dir.uri(), min_tokens_per_part)
    )


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add `score` (the text's log10 probability), `perplexity`, `n_tokens` and `n_known` columns.

    Also adds `base_score`, the log10 probability under a smoothed unigram model, for comparison.
    A null or empty text consists of only the end-of-text token.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = with_fields(
        docs, map_text_blocks(model.score, schema, model.counts.block_bytes)
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
