"""Find near-duplicate documents with ProbMinHash signatures, LSH banding and exact verification.

Two documents match if the probability Jaccard similarity of their weighted five-word shingles is
at least 0.8, and clusters are the connected components of matches. There are no false positives.
The false negative rate is about 1 in 10,000 at exactly 0.8, and under 1 in a million at 0.85.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    lengths_to_offsets,
    mix64,
    slice_by_size,
    concat_ranges,
    sum_runs,
)
from adweir.llm.columns import (
    join_texts,
    pack_columns,
    record_key,
    get_column_type,
    unpack_columns,
    text_or_empty,
)
from adweir.llm.linking import (
    BLOCK_WORDS,
    SimilarityStrategy,
    group_similar,
    span_singly,
    with_blocks,
)
from adweir.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from adweir.llm.runtime import map_texts, settle, iter_text_slices

SIMILARITY_THRESHOLD = 0.8
BANDS, BAND_BYTES = 32, 6

_SIGNATURE_BYTES = BANDS * BAND_BYTES
_FILTER_STD_DEVS = 4.5
_ROUNDING_TOLERANCE = 1e-9
_SHINGLES_PER_BATCH = 1 << 17
_SLICE_BYTES = 1 << 18


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate``.

    ``class_id`` is the smallest id in the cluster, and all its other documents are duplicates. The
    bands are tuned for a threshold of at least 0.8. ``block_words`` limits the data held per task
    and doesn't affect results.

    Case and whitespace type are ignored. Texts under five words only match identical texts, and all
    texts without words, including null, form one cluster. Null ids sort last, and ties are broken
    by a hash of the text. Duplicate rows are each counted and get the same result. Other columns
    are ignored, and empty input gives empty output.
    """
    return _cluster_documents(documents, threshold, block_words).selectExpr(
        "place.record.doc_id",
        "leader.record.doc_id AS class_id",
        "class_size",
        "place != leader AS is_duplicate",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one unchanged row per :func:`cluster_near_duplicates` cluster, even if that row repeats."""
    leaders = _cluster_documents(documents, threshold, BLOCK_WORDS).filter(
        "place = leader"
    )
    deduplicated = pack_columns(documents, record_key()).dropDuplicates(["record"])
    return unpack_columns(
        deduplicated.join(settle(leaders.select("place.record").distinct()), "record")
    )


def _cluster_documents(
    documents: DataFrame, threshold: float, block_words: int
) -> DataFrame:
    if not SIMILARITY_THRESHOLD <= threshold <= 1:
        raise ValueError(
            f"the bands would miss links unless the threshold is {SIMILARITY_THRESHOLD} to 1"
        )
    texts = documents.select(record_key(), text_or_empty())
    schema = f"record {get_column_type(texts, 'record')}, digest long, sketch binary, n_words long"
    sort_key = F.struct(F.col("record.doc_id").isNull().alias("lacks_id"), "record")
    sketches = map_texts(texts, _sketch_batch, schema, _SLICE_BYTES)

    def with_texts(candidates: DataFrame) -> DataFrame:
        return join_texts(candidates.select("*", "place.record"), documents)

    find_edges = partial(span_singly, partial(_ShingleVerifier, threshold))
    strategy = SimilarityStrategy(
        _assign_band_buckets, _SignatureFilter(threshold), with_texts, find_edges
    )
    return group_similar(
        sketches.withColumn("place", sort_key).drop("record"), strategy, block_words
    )


def _sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles = build_weighted_shingles(batch["text"])
    weighted_hashes = mix64(shingles.hashes).view(np.int64) * shingles.weights
    return pa.record_batch(
        {
            "record": batch["record"],
            "digest": sum_runs(weighted_hashes, shingles.bounds),
            "sketch": [
                signature.tobytes()
                for signature in compute_signatures(shingles, _SIGNATURE_BYTES)
            ],
            "n_words": sum_runs(shingles.weights, shingles.bounds),
        }
    )


def _assign_band_buckets(nodes: DataFrame, block_words: int) -> DataFrame:
    band_index = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    band = F.substring("sketch", F.col("table") * BAND_BYTES + 1, BAND_BYTES)
    banded = nodes.filter("n_words > 0").withColumn("table", band_index)
    bucket = F.xxhash64("table", band).alias("bucket")
    members = with_blocks(
        banded.select("node", "n_words", "table", bucket), block_words
    )
    return members.withColumn("tables", F.expr("shiftleft(1L, table)"))


class _SignatureFilter:
    def __init__(self, threshold: float):
        std_dev = math.sqrt(threshold * (1 - threshold) / _SIGNATURE_BYTES)
        self._needed = (threshold - _FILTER_STD_DEVS * std_dev) * _SIGNATURE_BYTES

    def shared_tables(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        byte_matches = left == right
        band_matches = np.logical_and.reduce(
            [byte_matches[:, offset::BAND_BYTES] for offset in range(BAND_BYTES)]
        )
        return np.packbits(band_matches, bitorder="little").view("<u4").astype(np.int64)

    meeting_tables = shared_tables

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the estimated similarity reaches the threshold, within sampling error."""
        match_counts = np.bitwise_count((left == right).view(np.uint64))
        return match_counts.sum(axis=1, dtype=np.uint8) >= self._needed


class _ShingleVerifier:
    def __init__(self, threshold: float, texts: pa.Array):
        batches = [
            build_weighted_shingles(texts[chunk]) for chunk in iter_text_slices(texts)
        ]
        self._least = threshold - _ROUNDING_TOLERANCE
        self._shingles = Shingles(
            np.concatenate([batch.hashes for batch in batches]),
            np.concatenate([batch.weights for batch in batches]),
            lengths_to_offsets(
                np.concatenate([np.diff(batch.bounds) for batch in batches])
            ),
        )
        unique_hashes, self._numbers = np.unique(
            self._shingles.hashes, return_inverse=True
        )
        self._totals = sum_runs(self._shingles.weights, self._shingles.bounds)
        self._weight_in_text = np.zeros(len(unique_hashes), np.int32)

    def shortlist(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Prune candidates using the similarity upper bound 1 / (1/p + 1/q - 1).

        Here p and q are the fractions of each text's total weight held by the shared shingles.
        """
        if len(candidates) < 2:
            return candidates
        _, weights, offsets = self._shingles
        text_slice = slice(offsets[text], offsets[text + 1])
        self._weight_in_text[self._numbers[text_slice]] = weights[text_slice]
        lengths = offsets[candidates + 1] - offsets[candidates]
        keep_masks = []
        for chunk in slice_by_size(lengths, _SHINGLES_PER_BATCH):
            shingle_indices = concat_ranges(offsets[candidates[chunk]], lengths[chunk])
            run_offsets = lengths_to_offsets(lengths[chunk])
            shared_weights = self._weight_in_text[self._numbers[shingle_indices]]
            p = sum_runs(shared_weights, run_offsets) / self._totals[text]
            q = (
                sum_runs(weights[shingle_indices] * (shared_weights > 0), run_offsets)
                / self._totals[candidates[chunk]]
            )
            keep_masks.append(p * q >= self._least * (p + q - p * q))
        self._weight_in_text[self._numbers[text_slice]] = 0
        return candidates[np.concatenate(keep_masks)]

    def are_similar(self, text: int, other: int) -> bool:
        return probability_jaccard(self._shingles, text, other) >= self._least
