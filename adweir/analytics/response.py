"""Predict whether an impression will be clicked and whether a click will convert."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.analytics.attribution import CLICK_WINDOW
from adweir.functions.measures import is_event_type
from adweir.functions.text import strip
from adweir.operators.ordered import with_time_range_sums
from adweir.schemas import DIMENSIONS
from adweir.sources.workspace import materialize

_log = logging.getLogger(__name__)

_FEATURE_COLUMNS = [f"{name}_feature" for name in DIMENSIONS]
_NUM_HASHED_FEATURES = 2**14
# Precision of the Gaussian (L2) prior on each coefficient, which shrinks rare values to the mean.
_PRIOR_PRECISION = 8.0
# Scores are rounded to mask differences caused by floating-point summation order.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Evaluation:
    """Holdout examples with their ``probability``, plus the model and baseline mean log losses.

    The losses are ``None`` if the holdout set is empty.
    """

    scored: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None


def build_click_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Label each impression by whether the user clicked that ad within the click window.

    ``is_past`` flags impressions before the cutoff. To prevent leakage, their labels ignore events
    at or after the cutoff.
    """
    flagged = _mark_before_cutoff(events, cutoff)
    with_click_counts = with_time_range_sums(
        flagged.filter(is_event_type("impression")),
        flagged.filter(is_event_type("click")),
        {"clicks": F.lit(1)},
        by=["user_id", "ad_id", "is_past"],
        after=CLICK_WINDOW,
    )
    return _select_labelled_examples(with_click_counts, F.col("clicks") > 0)


def build_conversion_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Label each click by whether a conversion references it in ``attributed_click_id``.

    ``is_past`` flags clicks before the cutoff. To prevent leakage, their labels ignore events at or
    after the cutoff.
    """
    flagged = _mark_before_cutoff(events, cutoff)
    claimed_ids = (
        flagged.filter(is_event_type("conversion"))
        .groupBy(F.col("attributed_click_id").alias("event_id"))
        .agg(F.bool_or("is_past").alias("claimed_in_past"))
    )
    claimed_in_past = F.col("claimed_in_past")
    label = claimed_in_past.isNotNull() & (claimed_in_past | ~F.col("is_past"))
    return _select_labelled_examples(
        flagged.filter(is_event_type("click")).join(claimed_ids, "event_id", "left"),
        label,
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the five dimensions and save it to ``path``, which must not exist.

    Identical examples are aggregated first, so training iterates over a small weighted table. One
    pseudo-count per label keeps the fit finite when a class is missing or the input is empty.
    """
    example_counts = (
        _with_features(examples)
        .groupBy(*_FEATURE_COLUMNS, F.col("label").cast("double"))
        .count()
    )
    pseudo_counts = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
    )
    sorted_counts = example_counts.sortWithinPartitions(*example_counts.columns)
    training_data = materialize(
        sorted_counts.unionByName(pseudo_counts, allowMissingColumns=True)
    )
    total_weight = training_data.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
    )
    Pipeline(stages=[hasher, regression]).fit(training_data).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add the saved model's predicted ``probability``, clipped to lie strictly between 0 and 1."""
    predictions = PipelineModel.load(path).transform(_with_features(examples))
    epsilon = 10.0**-_DECIMAL_PLACES
    probability = F.round(vector_to_array("probability")[1], _DECIMAL_PLACES)
    clipped = F.greatest(F.least(probability, F.lit(1 - epsilon)), F.lit(epsilon))
    return predictions.select(*examples.columns, clipped.alias("probability"))


def train_and_evaluate(examples: DataFrame, path: str) -> Evaluation:
    """Train on examples before the cutoff and evaluate the reloaded model on the rest.

    The baseline predicts each placement's smoothed positive rate in the training set.
    """
    examples = materialize(examples)
    train(examples.filter("is_past"), path)
    scored = score(examples.filter("NOT is_past"), path)
    likelihood = F.when(F.col("label"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    result = Evaluation(
        scored,
        scored.agg(F.avg(-F.ln(likelihood))).first()[0],
        _compute_baseline_loss(examples),
    )
    _log.info(
        "log loss %s, against %s for the baseline",
        result.log_loss,
        result.baseline_log_loss,
    )
    return result


def _compute_baseline_loss(examples: DataFrame) -> float | None:
    is_train, label = F.col("is_past"), F.col("label")
    rate = (F.count_if(is_train & label) + 1) / (F.count_if(is_train) + 2)
    loss = -F.count_if(~is_train & label) * F.ln(rate) - F.count_if(
        ~is_train & ~label
    ) * F.ln(1 - rate)
    placement_losses = examples.groupBy("placement").agg(
        loss.alias("loss"), F.count_if(~is_train).alias("n")
    )
    return placement_losses.agg(F.try_divide(F.sum("loss"), F.sum("n"))).first()[0]


def _mark_before_cutoff(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.withColumn("is_past", F.col("event_time") < cutoff)


def _select_labelled_examples(df: DataFrame, label: Column) -> DataFrame:
    return df.select("event_id", *DIMENSIONS, "is_past", label.alias("label"))


def _with_features(examples: DataFrame) -> DataFrame:
    """Add a normalised feature column for each dimension.

    Values are trimmed and lowercased, since case and padding carry no signal. Nulls become empty
    strings, so missing values form their own category.
    """
    normalised = [
        F.coalesce(F.lower(strip(F.col(name))), F.lit("")) for name in DIMENSIONS
    ]
    return examples.withColumns(dict(zip(_FEATURE_COLUMNS, normalised)))
