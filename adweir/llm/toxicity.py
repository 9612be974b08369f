"""Predict a document's toxicity severity using ordinal regression on sparse word features.

Features are words and word prefixes, so inflected forms share evidence. Spark counts all features
in the labelled examples and selects those associated with toxic ones, called *markers*. The
regression is fitted on each text's marker densities, and its L1 penalty selects among them.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mark_run_starts,
    find,
    owners,
    find_run_offsets,
    sum_runs,
)
from adweir.llm.columns import text_or_empty, with_fields
from adweir.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from adweir.llm.runtime import map_texts, make_text_udf, settle
from adweir.llm.words import Words, read_uint64_windows, split_normalized
from adweir.sources.workspace import scratch_scope

MAX_EXAMPLES = 40_000

_STEM_BYTES = (4, 5, 6, 7)
# The low bits of a feature hash are reserved for the text's index within its batch.
_TEXT_BITS = 16
_MIN_EXAMPLES, _MIN_LIFT = 2, 3
# Added to each text's word count to smooth the feature densities.
_SMOOTHING_WORDS = 20
_REGULARIZATION = 0.3
_PREFILTER_BITS = 18


class ToxicityModel(NamedTuple):
    """Sorted marker hashes and the ordinal regression fitted on them."""

    markers: np.ndarray
    regression: OrdinalModel


def fit_toxicity(
    documents: DataFrame,
    grades: DataFrame,
    *,
    split_top_grade: bool = False,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model to ``grades``, which has a ``doc_id`` and a ``grade`` (0 non-toxic, 1+ toxic).

    At most ``max_examples`` labelled documents are sampled by id hash and used without truncation.
    Only their marker features are collected to the driver. Binary labels give a single threshold;
    ``split_top_grade`` moves top-grade examples with above-median marker density to a new grade.

    Labels with a null id, a null or negative grade, or no matching document are ignored. Duplicate
    ids resolve to the highest grade and the first text in code point order. Null text is treated
    as empty. Without toxic examples, the model predicts non-toxic for every document.
    """
    sampled_labels_df = (
        grades.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope(documents.sparkSession):
        examples_df = settle(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.min(text_or_empty()).alias("text"))
        )
        markers = _select_features(examples_df)
        schema = "place long, grade int, columns array<int>, values array<float>"
        keyed_df = examples_df.select(
            F.xxhash64("doc_id").alias("place"), "grade", "text"
        )
        table = (
            map_texts(keyed_df, partial(_vectorize_batch, markers), schema)
            .toArrow()
            .sort_by("place")
        )

    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = owners(columns.value_lengths().to_numpy())
    features = SparseRows(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(table)
    )
    labels = table["grade"].to_numpy()
    if split_top_grade and labels.any():
        density = features.times(np.ones(len(markers)))
        is_top_grade = labels == labels.max()
        labels = labels + (is_top_grade & (density > np.median(density[is_top_grade])))
    return ToxicityModel(
        markers, fit_ordinal(features, len(markers), labels, _REGULARIZATION)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity predictions, overwriting existing columns with the same names.

    ``severity`` is the expected grade, ``grade`` the median grade, ``toxic_chance`` the probability
    of a grade above 0, and ``toxic`` whether that probability exceeds 0.5.

    Rows are scored independently on their full text, without a shuffle. Null and empty texts score
    the same as any text without markers. Empty input gives empty output.
    """
    return_type = "struct<severity:double,toxic:boolean,toxic_chance:double,grade:long>"
    score_udf = make_text_udf(
        documents.sparkSession, partial(_score_batch, model), return_type
    )
    return with_fields(documents, score_udf(text_or_empty()))


def _select_features(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted feature hashes that meet the minimum support and lift in toxic examples."""
    num_toxic, num_non_toxic = examples_df.selectExpr(
        "count_if(grade > 0)", "count_if(grade = 0)"
    ).first()
    counts_df = map_texts(
        examples_df.select("grade", "text"),
        _count_features,
        "feature long, toxic long, harmless long",
    )
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "harmless"))
    )
    lift = (
        F.col("toxic")
        / max(num_toxic, 1)
        / ((F.col("harmless") + 1) / (num_non_toxic + 1))
    )
    selected_df = totals_df.filter(
        (F.col("toxic") >= _MIN_EXAMPLES) & (lift >= _MIN_LIFT)
    )
    return np.sort(
        selected_df.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every feature occurrence."""
    word_text_indices = words.owners()
    lengths = words.ends - words.starts
    prefixes = read_uint64_windows(words.data)[words.starts]
    features = [words.hashes()]
    text_indices = [word_text_indices]
    for size in _STEM_BYTES:
        eligible_words = np.flatnonzero(lengths >= size)
        stems = prefixes[eligible_words] & (1 << 8 * size) - 1
        features.append(stems * GOLDEN_GAMMA)
        text_indices.append(word_text_indices[eligible_words])
    return np.concatenate(features) >> _TEXT_BITS << _TEXT_BITS, np.concatenate(
        text_indices
    )


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    features, text_indices = _extract_features(split_normalized(batch["text"]))
    pairs = np.sort(features | text_indices.view(np.uint64))
    pairs = pairs[mark_run_starts(pairs)]
    features = pairs >> _TEXT_BITS << _TEXT_BITS
    offsets = find_run_offsets(features)
    toxic_counts = sum_runs(batch["grade"].to_numpy()[pairs - features] > 0, offsets)
    distinct_features = features[offsets[:-1]].view(np.int64)
    return pa.record_batch(
        {
            "feature": distinct_features,
            "toxic": toxic_counts,
            "harmless": np.diff(offsets) - toxic_counts,
        }
    )


def _compute_feature_densities(markers: np.ndarray, texts: pa.Array) -> SparseRows:
    """Return the square root of each marker's smoothed frequency per 100 words in each text."""
    words = split_normalized(texts)
    features, text_indices = _extract_features(words)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[markers >> 64 - _PREFILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter[(features >> 64 - _PREFILTER_BITS).view(np.int64)]
    )
    marker_indices = find(markers, features[candidates])
    flat_indices = (text_indices[candidates] * len(markers) + marker_indices)[
        marker_indices >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(markers), 1))
    values = np.sqrt(100 * counts / (words.counts()[rows] + _SMOOTHING_WORDS))
    return SparseRows(rows, columns, values, len(texts))


def _vectorize_batch(markers: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    features = _compute_feature_densities(markers, batch["text"])
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=features.count))
    return pa.record_batch(
        {
            "place": batch["place"],
            "grade": batch["grade"],
            "columns": pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, features.values.astype(np.float32)
            ),
        }
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    exceedance_probs = model.regression.exceedance(
        _compute_feature_densities(model.markers, texts)
    )
    toxic_prob = exceedance_probs[:, :1].sum(axis=1)
    results = {
        "severity": exceedance_probs.sum(axis=1),
        "toxic": toxic_prob > 0.5,
        "toxic_chance": toxic_prob,
        "grade": (exceedance_probs > 0.5).sum(axis=1),
    }
    return pa.record_batch(results).to_struct_array()
