"""Toxicity scoring with a linear classifier over character n-grams with naive Bayes scaling.

As in Wang and Manning's NBSVM, each n-gram's frequency is multiplied by its log-count ratio between
toxic and clean texts before fitting a regularised logistic regression. Discriminative n-grams are
therefore penalised less than uninformative ones, which matters most when labels are scarce.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import as_lists, iter_blocks, letter_ngrams, owners
from feedlake.llm.columns import (
    BLOCK_BYTES,
    map_text_blocks,
    sanitize_text,
    with_fields,
)
from feedlake.sources.scratch import materialize, create_scratch_folder

NGRAM_SIZES = (3, 4, 5, 6)

_BUCKET_BITS = 22
# Added to each text's length so that one word in a very short text doesn't get an extreme rate.
_DAMPING_LETTERS = 300


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's text index and hash bucket, and each text's per-mille scale factor."""
    ngrams, lengths = zip(*letter_ngrams(texts, NGRAM_SIZES), strict=True)
    buckets = np.concatenate(ngrams) >> np.uint32(32 - _BUCKET_BITS)
    return (
        np.concatenate([*map(owners, lengths)]),
        buckets,
        1000 / (lengths[0] + _DAMPING_LETTERS),
    )


def _ngram_rates(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return a sparse (text, bucket, rate) matrix sorted by text, optionally filtered by bucket."""
    rows, buckets, scales = _hash_ngrams(texts)
    keys = rows << _BUCKET_BITS | buckets
    if bucket_mask is not None:
        keys = keys[bucket_mask[buckets]]
    keys, counts = np.unique(keys, return_counts=True)
    rows, buckets = np.divmod(keys, 2**_BUCKET_BITS)
    return rows, buckets, counts * scales[rows]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log odds are `bias` plus a weighted sum of n-gram rates in `buckets`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def toxicity(self, texts: pa.Array) -> pa.Array:
        rows, buckets, scales = _hash_ngrams(texts)
        features = self._feature_numbers.take(buckets)
        matched = np.flatnonzero(features)
        sums = np.bincount(
            rows[matched], self.weights[features[matched] - 1], len(texts)
        )
        return pa.array(_sigmoid(self.bias + sums * scales))

    @cached_property
    def _feature_numbers(self) -> np.ndarray:
        """Lookup table from hash bucket to its 1-based index in `buckets`, or 0 if absent."""
        lookup = np.zeros(2**_BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the square roots of the rates per bucket and class, in fixed point for exact sums."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int64)
    for batch in batches:
        labels = iter(batch["toxic"].to_numpy())
        for block in iter_blocks(batch["text"], BLOCK_BYTES):
            rows, buckets, rates = _ngram_rates(block)
            indices = (
                np.fromiter(labels, np.int64, len(block))[rows] << _BUCKET_BITS
                | buckets
            )
            np.add.at(
                counts.reshape(-1),
                indices,
                np.ceil(1000 * np.sqrt(rates)).astype(np.int64),
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([seen, *counts[:, seen]], ["bucket", "clean", "toxic"])


def _log_count_ratios(
    counts: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top `n_features` buckets by G-test and return them with their log-count ratios."""
    (toxic_share,) = counts.selectExpr(
        "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()
    if not toxic_share or toxic_share == 1:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic = F.col("toxic") / 1000
    clean = F.col("clean") / 1000
    g_score = sum(
        F.coalesce(count * F.log(count / (share * (toxic + clean))), F.lit(0))
        for count, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    ratio = F.log(toxic / toxic_share + 2) - F.log(clean / (1 - toxic_share) + 2)
    top_buckets = counts.orderBy(g_score.desc(), "bucket").limit(n_features)
    selected = (
        top_buckets.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _minimise(
    cost: Callable[[np.ndarray], tuple[float, np.ndarray]], n_weights: int
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. `cost` returns its value and gradient."""
    x, history = np.zeros(n_weights), deque(maxlen=30)
    loss, gradient = cost(x)
    while True:
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        if history:
            s, y = history[-1]
            step = step * (s @ y) / (y @ y)
        for s, y in history:
            step = step + s * (alphas.pop() - y @ step / (s @ y))
        while (trial := cost(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= 1e-6 * loss:
            return x + step
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2 logistic regression on rates scaled by `ratios`; return raw-rate weights and bias."""
    labels = examples["toxic"].to_numpy()
    features, rates = (
        examples[name].combine_chunks() for name in ("features", "rates")
    )
    rows = owners(features.value_lengths().to_numpy())
    columns = features.flatten().to_numpy()
    values = rates.flatten().to_numpy() * ratios[columns]
    # Fit the bias as the weight of a large constant feature so that it is barely regularised.
    bias_scale = 30

    def cost(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(rows, values * weights[columns], len(labels))
            + bias_scale * weights[-1]
        )
        errors = _sigmoid(margins) - labels
        feature_gradient = np.bincount(columns, values * errors[rows], len(ratios))
        loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        gradient = (
            np.append(feature_gradient, bias_scale * errors.sum()) + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, gradient

    weights = _minimise(cost, len(ratios) + 1)
    return weights[:-1] * ratios, bias_scale * weights[-1]


def _feature_rates(buckets: np.ndarray, texts: pa.Array) -> pa.StructArray:
    bucket_mask = np.zeros(2**_BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    rows, matched_buckets, rates = _ngram_rates(texts, bucket_mask)
    group_by_text = partial(as_lists, lengths=np.bincount(rows, minlength=len(texts)))
    features = np.searchsorted(buckets, matched_buckets).astype(np.int32)
    return pa.StructArray.from_arrays(
        [group_by_text(features), group_by_text(rates.astype(np.float32))],
        ["features", "rates"],
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    n_features: int = 4096,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Conflicting labels resolve to toxic, and texts sharing an id are deduplicated to the maximum.
    Each class is downsampled to at most `examples_per_class` ids, and the bias is corrected for it.
    Only the rates of the `n_features` selected n-grams are collected to the driver. If either class
    has no examples, the model scores every text with the smoothed fraction of toxic labels.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    with create_scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").cast("int").alias("toxic")
        )
        doc_labels = materialize(doc_labels, scratch_dir / "labels")
        class_sizes = {0: 0, 1: 0} | dict(doc_labels.groupBy("toxic").count().collect())
        class_samples = (
            doc_labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(examples_per_class)
            for label in class_sizes
        )
        sampled = F.broadcast(reduce(DataFrame.union, class_samples))
        examples = docs.select("doc_id", sanitize_text().alias("text")).join(
            sampled, "doc_id"
        )
        examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples = materialize(examples, scratch_dir / "examples")
        counts = (
            examples.mapInArrow(_class_counts, "bucket long, clean long, toxic long")
            .groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        )
        buckets, ratios = _log_count_ratios(
            materialize(counts, scratch_dir / "counts"), n_features
        )
        if not len(buckets):
            return ToxicityModel(
                buckets, ratios, np.log((class_sizes[1] + 1) / (class_sizes[0] + 2))
            )

        def extract_features(texts: pa.Array) -> pa.StructArray:
            return _feature_rates(buckets, texts)

        rates = map_text_blocks(
            extract_features, "features array<int>, rates array<float>"
        )
        matrix = with_fields(examples, rates).drop("text").toArrow().sort_by("doc_id")
    weights, bias = _fit_logistic_regression(matrix, ratios, penalty)
    clean_downsampling, toxic_downsampling = (
        max(size / examples_per_class, 1) for size in class_sizes.values()
    )
    return ToxicityModel(
        buckets, weights, bias + np.log(toxic_downsampling / clean_downsampling)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if `score` >= 0.5.

    Null or empty texts are scored from the bias alone. No shuffle is required.
    """
    scored = docs.withColumn("score", map_text_blocks(model.toxicity, "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
