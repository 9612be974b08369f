"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions", 2018, and Ertl, "ProbMinHash", 2020. If no shingle repeats within a text, the
similarity is the ordinary Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
    find_run_offsets,
)
from adweir.llm.words import hash_windows, split_on_space

SHINGLE_WORDS = 5

_MAX_BURST = 128
_INFINITY_SENTINEL = np.uint64(np.float32(np.inf).view(np.uint32)) << 32


class Shingles(NamedTuple):
    """Weighted shingles. Text ``i`` has its sorted unique hashes at ``bounds[i]:bounds[i+1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights for one text."""
        span = slice(*self.bounds[text_index : text_index + 2])
        return self.hashes[span], self.weights[span]


def build_weighted_shingles(texts: pa.Array) -> Shingles:
    """Hash and count each text's lowercased word 5-grams. A shorter text forms a single shingle."""
    words = split_on_space(pc.utf8_lower(texts))
    word_counts = words.counts()
    starts = lengths_to_offsets(word_counts + SHINGLE_WORDS)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - SHINGLE_WORDS + 1, word_counts > 0)
    hashes = hash_windows(padded_hashes, range(SHINGLE_WORDS))[
        concat_ranges(starts[:-1], shingle_counts)
    ]

    text_offsets = lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, text_offsets[1:-1]):
        text_hashes.sort()
    run_offsets = find_run_offsets(hashes, owners(shingle_counts))
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets).astype(np.int32),
        run_offsets.searchsorted(text_offsets),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` bytes for each text.

    The probability that two signatures match at a given byte approximates the texts' similarity.

    Every shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, which keeps the earliest. A process stops once its time exceeds all registers
    of its text, so a long text draws only about two arrivals per shingle.
    """
    lengths = np.diff(shingles.bounds)
    registers = np.full((len(lengths), size), _INFINITY_SENTINEL)
    text_ids = owners(lengths)
    seeds = mix64(shingles.hashes)
    inv_weights = 1 / shingles.weights.astype(np.float32)
    last_times = np.zeros(len(seeds), np.float32)
    num_drawn = 0
    while len(seeds):
        batch_size = min(num_drawn // 2 + 1, _MAX_BURST)
        draws = mix64(
            seeds
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        uniform = ((draws >> 41).astype(np.float32) + 0.5) / 2**23
        times = last_times - inv_weights * np.log(uniform).cumsum(axis=0)
        register_ids = text_ids * size + ((draws & 0xFFFFFFFF) * size >> 32).view(
            np.int64
        )
        # Positive floats sort like their bit patterns, so one minimum selects time and shingle.
        arrivals = times.view(np.uint32).astype(np.uint64) << 32 | seeds & 0xFFFFFFFF
        np.minimum.at(registers.reshape(-1), register_ids.ravel(), arrivals.ravel())

        max_times = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(times[-1] <= max_times[text_ids])
        text_ids = text_ids[active]
        seeds = seeds[active]
        inv_weights = inv_weights[active]
        last_times = times[-1][active]
        num_drawn += batch_size
    return registers.astype(np.uint8)


def probability_jaccard(shingles: Shingles, x_index: int, y_index: int) -> float:
    """Compute the exact probability Jaccard similarity of two non-empty texts in O(n log n).

    It is the sum over shared ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``. Sorted
    by ``x / y``, the shingles before ``i`` contribute their ``y`` and all others their ``x``.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = shingles.of(x_index), shingles.of(
        y_index
    )
    positions = np.minimum(y_hashes.searchsorted(x_hashes), len(y_hashes) - 1)
    shared = y_hashes[positions] == x_hashes
    x = x_weights[shared]
    y = y_weights[positions[shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = x_weights.sum() - x.cumsum()
    y_prefix_sum = y_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
