"""Churn prediction: the probability that a recently active character is inactive for a week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.events import is_valid_id
from feedlake.operators.ranges import date_span

HORIZON_DAYS = 7
LOOKBACK_DAYS = 14


def _build_activity_history(archive: DataFrame, cutoff: date) -> DataFrame:
    """Return the `visits` bitmask and post-cutoff `churned` label per recently active character.

    Bit n of `visits` is set if the character was active n days before the cutoff.
    """
    window = (
        cutoff - timedelta(days=LOOKBACK_DAYS - 1),
        cutoff + timedelta(days=HORIZON_DAYS),
    )
    return (
        archive.filter(is_valid_id("character_id") & F.col("date").between(*window))
        .withColumn("age", F.datediff(F.lit(cutoff), "date"))
        .groupBy("character_id")
        .agg(
            F.expr("bit_or(if(age >= 0, shiftleft(1, age), 0))").alias("visits"),
            (F.min("age") >= 0).alias("churned"),
        )
        .filter("visits > 0")
    )


def _idle_days() -> Column:
    return F.expr("bit_count((visits & -visits) - 1)")


def _features() -> list[Column]:
    """Return days since the last visit, days since the first, and the log of the visit count."""
    days_since_first_visit = F.floor(F.log2(F.col("visits") + 0.5))
    return [_idle_days(), days_since_first_visit, F.log(F.bit_count("visits"))]


def predict_churn(archive: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Score the characters active in the two weeks up to `cutoff` with logistic regression.

    The model is trained on the week before the cutoff, whose labels are known by then. The default
    cutoff holds out the archive's last week, so that scores can be evaluated against `churned`.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    cutoff = cutoff or date_span(archive)[1] - horizon
    # Two synthetic examples act as a prior: a retained daily visitor and a long-inactive churner.
    # They allow the model to be fitted even if the history is empty or contains only one class.
    prior = archive.sparkSession.sql(
        f"VALUES ({2**LOOKBACK_DAYS - 1}, false), ({2 ** (LOOKBACK_DAYS - 1)}, true)"
    )
    # Aggregate identical (visits, churned) rows into at most 2^15 weighted examples.
    examples = (
        _build_activity_history(archive, cutoff - horizon)
        .select("visits", "churned")
        .union(prior)
        .groupBy("visits", "churned")
        .count()
        .repartition(1)
        .sortWithinPartitions("visits", "churned")
        .withColumn("features", array_to_vector(F.array(*_features())))
        .withColumn("label", F.col("churned").cast("double"))
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, family="binomial").fit(
        examples
    )
    feature_weights = zip(_features(), model.coefficients.tolist(), strict=True)
    log_odds = model.intercept + sum(
        feature * weight for feature, weight in feature_weights
    )
    return _build_activity_history(archive, cutoff).select(
        "character_id",
        _idle_days().alias("idle_days"),
        "churned",
        (1 / (1 + F.exp(-log_odds))).alias("churn_score"),
    )
