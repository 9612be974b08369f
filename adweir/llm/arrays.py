"""NumPy helpers for ragged arrays, stored as variable-length runs in one flat array."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run. The runs must cover ``values``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows of non-negative integers, several times faster than ``lexsort``.

    Uses a radix sort with the widest digits that fit in one integer alongside the row index.
    """
    indices = order = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    for digit in _iter_radix_digits(columns, 63 - index_bits):
        keys = (digit if order is indices else digit[order]) << index_bits | indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is indices else order[keys]
    return order


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the grouped indices of hashes with duplicate high bits, and the group sizes.

    The low bits are replaced by the index, since sorting is several times faster than ``argsort``.
    """
    index_bits = len(hashes).bit_length()
    entries = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    entries.sort()
    indices, sizes = repeats(entries >> index_bits)
    return (entries[indices] & (1 << index_bits) - 1).view(np.int64), sizes


def repeats(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated keys, and the count of each such key."""
    equals_previous = np.zeros(len(sorted_keys) + 1, bool)
    equals_previous[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    indices = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
    return indices, np.diff(find_run_offsets(sorted_keys[indices]))


def count_trailing_zeros(values: np.ndarray) -> np.ndarray:
    """Count the trailing zero bits of unsigned integers. Zero yields the full bit width."""
    return np.bitwise_count(~values & values - 1).astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size, excluding each slice's last row, is below ``limit``."""
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def batch_pairs(
    pairs: Iterable[Sequence[np.ndarray]], min_size: int
) -> Iterator[np.ndarray]:
    """Merge two-row chunks into batches of at least ``min_size`` pairs. The last may be smaller."""
    buffer, size = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= min_size:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Merge each pair's sets in place, in a union-find forest with fully compressed paths."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield the columns' concatenated bits as ``width``-bit digits, least significant first."""
    digit, used = 0, 0
    for column in reversed(columns):
        column, remaining = (
            np.asarray(column, np.int64),
            int(column.max(initial=0)).bit_length(),
        )
        while used + remaining > width:
            available = width - used
            yield digit | (column & (1 << available) - 1) << used
            column = column >> available
            remaining = remaining - available
            digit = 0
            used = 0
        digit = digit | column << used
        used = used + remaining
    yield digit
