"""Elias-Fano sequences and an n-gram trie built on them, with vectorized lookups.

See Pibiri and Venturini, "Efficient data structures for massive n-gram datasets", 2017.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from adweir.llm.arrays import lengths_to_offsets, mark_run_starts

# Lookup table for the position of the k-th set bit in each byte value.
_SET_BITS = np.argsort(np.arange(256)[:, None] >> np.arange(8) & 1 == 0, kind="stable")


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(last value / length)`` bits per value.

    The low bits of all values are bit-packed. The high bits are stored in unary: the value at index
    ``i`` sets bit ``high + i``, so each zero terminates a bucket of values with the same high bits.
    """

    def __init__(self, words: np.ndarray):
        """Wrap the output of :meth:`encode` without copying it."""
        self._length, self._width = words[:2].tolist()
        n_low_words = self._low_words(self._length, self._width)
        self._lows = words[2 : 2 + n_low_words]
        self._highs = words[2 + n_low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> np.ndarray:
        """Pack one or more non-negative, non-decreasing values into 64-bit words."""
        length = len(values)
        max_value = int(values[-1])
        indices = np.arange(len(values))
        width = max((max_value // length).bit_length() - 1, 0)
        lows = np.zeros(cls._low_words(length, width), np.uint64)
        low_bits = (values & (1 << width) - 1).view(np.uint64)
        positions = indices * width
        shifts = (positions & 63).view(np.uint64)
        np.add.at(lows, positions >> 6, low_bits << shifts)
        np.add.at(lows, (positions >> 6) + 1, low_bits >> 64 - shifts)

        highs = np.zeros((length + (max_value >> width)) // 64 + 1, np.uint64)
        positions = (values >> width) + indices
        np.add.at(highs, positions >> 6, 1 << (positions & 63).view(np.uint64))
        return np.concatenate([np.array([length, width], np.uint64), lows, highs])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._value(indices, self._select(indices, ones=True))

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and at ``indices + 1``."""
        positions, next_positions = self._select_two(indices, ones=True)
        return self._value(indices, positions), self._value(indices + 1, next_positions)

    def successor(
        self, values: np.ndarray, range_start: np.ndarray, range_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's lower-bound index in its range, and whether it matches exactly."""
        highs = np.minimum(values >> self._width, self._zeros_before[-1] - 1)
        lows = values - (highs << self._width)
        first_zero, next_zero = self._select_two(np.maximum(highs - 1, 0), ones=False)
        start = np.where(highs > 0, first_zero + 1 - highs, 0)
        end = np.where(highs > 0, next_zero - highs, first_zero)
        start = start.clip(range_start, range_end)
        end = end.clip(range_start, range_end)

        # The binary searches share a step size, so the widest start first and the rest join later.
        rounds = np.frexp(end - start)[1].astype(np.int8)
        order = np.argsort(-rounds, kind="stable")
        lower = start[order] - 1
        upper = end[order] - 1
        targets = lows[order]
        for power in reversed(range(rounds.max(initial=0))):
            active = slice(np.count_nonzero(rounds > power))
            probes = np.minimum(lower[active] + (1 << power), upper[active])
            lower[active] += (self._low_bits(probes) < targets[active]) * (
                probes - lower[active]
            )
        start[order] = lower + 1
        return start, (start < end) & (self._low_bits(start) == lows)

    @staticmethod
    def _low_words(length: int, width: int) -> int:
        return length * width // 64 + 2

    def _value(self, indices: np.ndarray, high_positions: np.ndarray) -> np.ndarray:
        return high_positions - indices << self._width | self._low_bits(indices)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        positions = indices * self._width
        word_indices = positions >> 6
        shifts = (positions & 63).view(np.uint64)
        bits = (
            self._lows[word_indices] >> shifts
            | self._lows[1:][word_indices] << 64 - shifts
        )
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select_two(
        self, ranks: np.ndarray, ones: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select at ``ranks`` and ``ranks + 1``. The second bit is usually in the same word."""
        positions = self._select(ranks, ones)
        words = self._highs[positions >> 6] if ones else ~self._highs[positions >> 6]
        remaining_bits = words >> ((positions & 63) + 1).view(np.uint64)
        next_positions = positions + np.bitwise_count(
            remaining_bits ^ remaining_bits - 1
        )
        in_later_word = np.flatnonzero(remaining_bits == 0)
        next_positions[in_later_word] = self._select(ranks[in_later_word] + 1, ones)
        return positions, next_positions

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the one bits, or zero bits, with the given zero-based ranks."""
        rank_table = self._ones_before if ones else self._zeros_before
        word_indices = rank_table.searchsorted(ranks, "right") - 1
        bits = self._highs[word_indices] if ones else ~self._highs[word_indices]
        remaining = (ranks - rank_table[word_indices]).astype(np.uint8)
        offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            count = np.bitwise_count(bits.astype(half_dtype))
            in_upper = remaining >= count
            shift = in_upper * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> shift).astype(half_dtype)
            remaining = remaining - in_upper * count
            offsets = offsets + shift
        return (
            (word_indices << 6)
            + offsets
            + _SET_BITS.take(bits.astype(np.int64) << 3 | remaining)
        )


class Trie:
    """A trie of word ids. Each level has two monotone sequences: pointers and words.

    A node's children are a range of the next level, delimited by two pointers. A word is stored
    relative to its context, as its id plus the last value of the previous range.
    """

    def __init__(self, arrays: Sequence[np.ndarray]):
        """Wrap the output of :meth:`encode` without copying it."""
        sequences = list(map(EliasFano, arrays))
        self._levels = list(zip(sequences[::2], sequences[1::2]))

    @staticmethod
    def encode(paths: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Encode the trie levels for distinct sorted paths, given as one column per level."""
        is_parent = np.arange(len(paths[0])) == 0
        for depth, column in enumerate(paths):
            is_node = is_parent | mark_run_starts(column)
            word_ids = column[is_node].astype(np.int64)
            pointers = np.append(np.flatnonzero(is_parent[is_node]), len(word_ids))
            bases = lengths_to_offsets(word_ids[pointers[1:] - 1])[:-1]
            yield EliasFano.encode(pointers if depth else np.array([0, len(word_ids)]))
            yield EliasFano.encode(
                np.append(0, word_ids + bases.repeat(np.diff(pointers)))
            )
            is_parent = is_node

    def walk(self, paths: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each path's node per level, or -1. Adjacent paths share common-prefix lookups."""
        nodes = np.zeros(len(paths[0]), np.int64)
        nodes_by_level = []
        for (pointers, encoded_ids), word_ids in zip(self._levels, paths):
            is_new = mark_run_starts(nodes, word_ids) & (nodes >= 0)
            parents = nodes.compress(is_new)
            query_ids = word_ids.compress(is_new)
            is_new_parent = mark_run_starts(parents)
            unique_parents = parents.compress(is_new_parent)
            inverse = is_new_parent.cumsum() - 1
            start, end = pointers.with_next(unique_parents)
            targets = encoded_ids[start][inverse] + query_ids
            indices, found = encoded_ids.successor(
                targets, start[inverse] + 1, end[inverse] + 1
            )
            children = np.append(-1, np.where(found, indices - 1, -1))
            nodes = children[is_new.cumsum() * (nodes >= 0)]
            nodes_by_level.append(nodes)
        return nodes_by_level
