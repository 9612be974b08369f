"""A character 4-gram model with modified Kneser-Ney smoothing, stored in sorted hash arrays.

Characters are mapped to a 64-symbol alphabet. There are then at most 64**4 n-grams regardless of
corpus size, so no pruning is needed and the model stays under 140 MB. The model is also too small
to memorise a document, which would give heavily duplicated texts an artificially low perplexity.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import find, find_run_offsets, sum_runs
from adweir.llm.columns import text_or_empty
from adweir.llm.runtime import map_batches, split_text_batches
from adweir.llm.words import text_bytes, translate

ORDER = 4
ALPHABET_SIZE = 64
BORDER, SPACE = 0, 1

# Each string maps to one symbol, numbered from 1. All other ASCII characters share the next symbol,
# and non-ASCII characters are mapped to the remaining symbols by their last byte.
_ASCII_SYMBOLS = (
    string.whitespace,
    *string.ascii_lowercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()[]-",
)
_SYMBOL_BITS = 6
_OTHER_ASCII_SYMBOL = len(_ASCII_SYMBOLS) + 1
_BYTE_TO_SYMBOL = bytes(
    (
        next(
            (n for n, chars in enumerate(_ASCII_SYMBOLS, 1) if chr(byte) in chars),
            _OTHER_ASCII_SYMBOL,
        )
        if byte < 128
        else _OTHER_ASCII_SYMBOL + 1 + byte % (ALPHABET_SIZE - _OTHER_ASCII_SYMBOL - 1)
    )
    for byte in range(256)
)
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or dense to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Multiplying by an odd number is a collision-free hash of 32-bit integers.
_HASH_FACTOR = np.uint32(0x9E3779B1)


class Level(NamedTuple):
    """Sorted hashes of n-grams or contexts of one length, and a log10 value for each."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, probs: np.ndarray) -> "Level":
        """Build a level from packed n-grams and their probabilities."""
        hashes = codes * _HASH_FACTOR
        order = np.argsort(hashes)
        return cls(hashes[order], np.log10(probs[order]).astype(np.float32))

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the packed n-grams that were found, and their values."""
        indices = find(self.hashes, codes * _HASH_FACTOR)
        return indices >= 0, self.values[indices[indices >= 0]]


class CharacterModel(NamedTuple):
    """N-gram probabilities and context back-off weights for orders 1 to 4."""

    probabilities: list[Level]
    backoffs: list[Level]

    def log10_ngrams(self, codes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each packed 4-gram's last symbol given its context."""
        log_probs = np.zeros(len(codes))
        missing = np.arange(len(codes))
        for length in range(ORDER, 0, -1):
            suffixes = codes[missing] & np.uint32(ALPHABET_SIZE**length - 1)
            found, values = self.probabilities[length - 1].look_up(suffixes)
            log_probs[missing[found]] += values
            missing = missing[~found]
            found, values = self.backoffs[length - 1].look_up(
                suffixes[~found] >> _SYMBOL_BITS
            )
            log_probs[missing[found]] += values
        log_probs[missing] -= np.log10(ALPHABET_SIZE)
        return log_probs

    def log10_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the total log10 probability of each text."""
        codes, offsets = encode_ngrams(texts)
        encoded = pc.dictionary_encode(codes)
        log_probs = self.log10_ngrams(encoded.dictionary.to_numpy())
        return sum_runs(log_probs.take(encoded.indices.to_numpy()), offsets, np.float64)


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train a model by counting the n-grams of each full ``text`` in Spark and smoothing them.

    Null and empty texts are ignored, and duplicate texts are counted each time. An empty corpus
    yields a uniform distribution over the symbols.
    """
    partial_counts = map_batches(
        documents.select(text_or_empty()), _count, "code int, count long"
    )
    table = partial_counts.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    table = table.sort_by("code")
    return smooth_counts(
        table["code"].to_numpy().view(np.uint32), table["count"].to_numpy()
    )


def smooth_counts(
    codes: np.ndarray, counts: np.ndarray, length: int = ORDER
) -> CharacterModel:
    """Estimate a model from sorted packed n-grams and their counts.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    """
    if length == 1:
        model = CharacterModel([], [])
        lower_order_probs = 1 / ALPHABET_SIZE
    else:
        suffixes = codes & np.uint32(ALPHABET_SIZE ** (length - 1) - 1)
        model = smooth_counts(*np.unique(suffixes, return_counts=True), length - 1)
        lower_order_probs = 10.0 ** model.probabilities[-1].look_up(suffixes)[1].astype(
            np.float64
        )

    contexts = codes >> _SYMBOL_BITS
    offsets = find_run_offsets(contexts)
    discounts = _estimate_discounts(counts)[np.minimum(counts, 3) - 1]
    totals = sum_runs(counts, offsets)
    backoffs = sum_runs(discounts, offsets, np.float64) / totals
    sizes = np.diff(offsets)
    probs = (counts - discounts) / totals.repeat(sizes) + backoffs.repeat(
        sizes
    ) * lower_order_probs
    model.probabilities.append(Level.of(codes, probs))
    model.backoffs.append(Level.of(contexts[offsets[:-1]], backoffs))
    return model


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per lower-cased character or whitespace run, and the text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(pc.ascii_trim_whitespace(texts)))
    symbols = translate(data, _BYTE_TO_SYMBOL)
    skip_mask = np.zeros(len(data), bool)
    skip_mask[:-1] = (data[1:] & 0xC0 == 0x80) | (
        (symbols[1:] == SPACE) & (symbols[:-1] == SPACE)
    )
    return symbols[~skip_mask], offsets - np.searchsorted(
        np.flatnonzero(skip_mask), offsets
    )


def encode_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each symbol with the previous three, padding the start of each text with ``BORDER``."""
    symbols, offsets = encode_symbols(texts)
    codes = symbols.astype(np.uint32)
    shifted = codes.copy()
    for lag in range(1, ORDER):
        shifted <<= _SYMBOL_BITS
        codes[lag:] |= shifted[:-lag]
    for length in range(1, ORDER):
        starts = offsets[:-1][np.diff(offsets) >= length]
        codes[starts + length - 1] &= ALPHABET_SIZE**length - 1
    return codes, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams in one dense array indexed by packed n-gram."""
    totals = np.zeros(ALPHABET_SIZE**ORDER, np.int64)
    for batch in split_text_batches(batches):
        codes, counts = np.unique(encode_ngrams(batch["text"])[0], return_counts=True)
        totals[codes] += counts
    seen_codes = np.flatnonzero(totals)
    yield pa.record_batch(
        {"code": seen_codes.astype(np.int32), "count": totals[seen_codes]}
    )


def _estimate_discounts(counts: np.ndarray) -> np.ndarray:
    k = np.arange(1, 4)
    count_freqs = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    if count_freqs.all():
        estimates = (
            k
            - (k + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (estimates > 0).all():
            return estimates
    return np.array(_DEFAULT_DISCOUNTS)
