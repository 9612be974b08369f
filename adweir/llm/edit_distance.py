"""Exact checks for whether two strings are within a given Levenshtein distance."""

from bisect import bisect
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from adweir.llm.arrays import (
    mark_run_starts,
    owners,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    count_trailing_zeros,
)
from adweir.llm.words import read_uint64_windows, text_bytes

_ANCHOR = 8
# Search radius, in bytes, around an anchor's expected position.
_REACH = 32
# At or above this limit, trying a second upper bound is cheaper than the exact computation.
_WIDE_BAND = 480
_MIN_LANE = 16
_BITS_AT_ONCE = 1 << 15
_CELLS_AT_ONCE = 1 << 20
_MAX_STEPS = 255
_CHARACTERS_AT_ONCE = 1 << 18
_ANCHORS_AT_ONCE = 1 << 10


def is_within_distance(first: str, second: str, limit: int) -> bool:
    """Check that the distance is at most ``limit``. Cheap bounds resolve nearly all pairs."""
    if abs(len(first) - len(second)) > limit:
        return False
    return (
        _compute_upper_bound(first, second, limit) <= limit
        or levenshtein_distance(first, second) <= limit
    )


def are_within_distance(
    pairs: Sequence[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """Vectorized :func:`is_within_distance` that batches pairs with similar limits."""
    pairs = [(a, b) if len(a) >= len(b) else (b, a) for a, b in pairs]
    longer, shorter = (
        np.array([(len(a), len(b)) for a, b in pairs], np.int64).reshape(-1, 2).T
    )
    within = np.zeros(len(pairs), bool)
    feasible = longer - shorter <= limits
    for batch in slice_by_size(longer + _REACH, _CHARACTERS_AT_ONCE):
        within[batch] = _compute_anchored_costs(pairs[batch]) <= limits[batch]
    for i in np.flatnonzero(feasible & ~within).tolist():
        pairs[i] = _strip_common_affixes(*pairs[i])
    for i in np.flatnonzero(feasible & ~within & (limits >= _WIDE_BAND)).tolist():
        within[i] = _compute_upper_bound(*pairs[i], int(limits[i])) <= limits[i]

    unresolved = np.flatnonzero(feasible & ~within)
    unresolved = unresolved[np.argsort(limits[unresolved])]
    for start, end in pairwise(
        find_run_offsets(np.log(limits[unresolved] + _MIN_LANE) // 0.3).tolist()
    ):
        bucket = unresolved[start:end]
        for batch in slice_by_size(limits[bucket] + _MIN_LANE, _BITS_AT_ONCE):
            indices = bucket[batch]
            within[indices] = _banded([pairs[i] for i in indices], limits[indices])
    return within


def levenshtein_distance(first: str, second: str) -> int:
    """Compute the distance with Myers' bit-parallel algorithm (1999), one DP column per integer."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(first)) - 1
    v_plus, v_minus = column_mask, 0
    for character in second:
        matches = char_masks.get(character, 0) | v_minus
        diag_zero = ((matches & v_plus) + v_plus ^ v_plus) | matches
        h_plus = (v_minus | (diag_zero | v_plus) ^ column_mask) << 1 | 1
        v_plus = (
            (v_plus & diag_zero) << 1 | (diag_zero | h_plus) ^ column_mask
        ) & column_mask
        v_minus = h_plus & diag_zero & column_mask
    return len(second) + v_plus.bit_count() - v_minus.bit_count()


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which add no distance. ``first`` must not be shorter."""
    if first[:1] == second[:1]:
        size = bisect(
            range(len(second)), False, key=lambda n: first[: n + 1] != second[: n + 1]
        )
        first, second = first[size:], second[size:]
    if first[-1:] == second[-1:]:
        size = bisect(
            range(len(second)), False, key=lambda n: first[~n:] != second[~n:]
        )
        first, second = first[: len(first) - size], second[: len(second) - size]
    return first, second


def _banded(pairs: Sequence[tuple[str, str]], limits: np.ndarray) -> np.ndarray:
    """Run an exact banded distance check. The first string of each pair must not be shorter.

    An alignment within the limit stays in a band of that many diagonals (Hyyrö, 2003). On the
    diagonal ending in the last DP cell, each step adds 0 or 1, so most pairs terminate early. Both
    strings get the same trailing padding, which does not affect the distance.
    """
    longer, shorter = np.array([(len(first), len(second)) for first, second in pairs]).T
    upper_diags = (limits - (longer - shorter)) // 2
    lane_bits = max((int(limits.max()) + 9) // 8 * 8, _MIN_LANE)
    steps = int(shorter.max()) + 1
    shifted = [
        "\0" * padding + first
        for padding, (first, _) in zip(upper_diags.tolist(), pairs)
    ]
    first_codes = _to_code_points(shifted, steps + lane_bits - 1)
    second_codes = _to_code_points([second for _, second in pairs], steps)
    min_dtype = np.min_scalar_type(max(first_codes.max(), second_codes.max()))
    first_codes = first_codes.astype(min_dtype)
    second_codes = second_codes.astype(min_dtype)

    def low_bit_masks(counts: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.arange(lane_bits) < counts[:, None], axis=1, bitorder="little"
        )

    v_minus = low_bit_masks(upper_diags)
    path_mask = low_bit_masks(upper_diags + longer - shorter)
    edge_costs = upper_diags.copy()
    v_plus = ~v_minus
    within = np.zeros(len(pairs), bool)
    active = np.arange(len(pairs))
    end = 0
    while active.size:
        start = end
        end = end + min(_CELLS_AT_ONCE // (active.size * lane_bits) + 1, _MAX_STEPS)
        windows = sliding_window_view(
            first_codes[active, start : end + lane_bits - 1], lane_bits, axis=1
        )
        matches = np.equal(
            windows.swapaxes(0, 1),
            second_codes[active, start:end].T[:, :, None],
            order="C",
        )
        v_plus, v_minus, costs = _advance(v_plus, v_minus, matches)

        # Sum costs along the band's upper edge to this column, then down to the final diagonal.
        edge_costs[active] += costs
        deltas = np.bitwise_count(v_plus & path_mask[active]) - np.bitwise_count(
            v_minus & path_mask[active]
        )
        slack = limits[active] - edge_costs[active] - deltas.view(np.int8).sum(axis=1)
        within[active] = slack >= np.maximum(shorter[active] - end, 0)
        unresolved = (slack >= 0) & ~within[active]
        active = active[unresolved]
        v_plus = v_plus[unresolved]
        v_minus = v_minus[unresolved]
    return within


def _advance(
    plus_lanes: np.ndarray, minus_lanes: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance bands by up to 255 columns, returning vertical deltas and added upper-edge costs.

    Each pair's band is a *lane* of bits in one integer, with a high guard bit that stops carries.
    """
    n_lanes, lane_bytes = plus_lanes.shape

    def to_lanes(packed: int) -> np.ndarray:
        return np.frombuffer(
            packed.to_bytes(plus_lanes.size, "little"), np.uint8
        ).reshape(n_lanes, -1)

    edge_mask = int.from_bytes(b"\1".ljust(lane_bytes, b"\0") * n_lanes, "little")
    band_mask = (edge_mask << 8 * lane_bytes - 1) - edge_mask
    zero_cost_steps = 0
    v_plus, v_minus = (
        int.from_bytes(bits, "little") & band_mask for bits in (plus_lanes, minus_lanes)
    )
    for match_bits in np.packbits(
        matches.reshape(len(matches), -1), axis=1, bitorder="little"
    ):
        diag_zero = int.from_bytes(match_bits, "little") | v_minus
        diag_zero = (((diag_zero & v_plus) + v_plus ^ v_plus) | diag_zero) & band_mask
        h_plus = v_minus | (diag_zero | v_plus) ^ band_mask
        shifted = diag_zero >> 1 & band_mask
        v_plus = v_plus & diag_zero | (shifted | h_plus) ^ band_mask
        v_minus = shifted & h_plus
        zero_cost_steps += diag_zero & edge_mask
    return (
        to_lanes(v_plus),
        to_lanes(v_minus),
        len(matches) - to_lanes(zero_cost_steps)[:, 0],
    )


def _to_code_points(texts: Sequence[str], length: int) -> np.ndarray:
    padded = "".join(text.ljust(length, "\0") for text in texts)
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(texts), length)


def _compute_anchored_costs(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Compute an upper bound on each pair's distance from a heuristic byte alignment.

    Every other 8-byte chunk of the first string is an *anchor* if it occurs nearby in the second.
    Anchors and both string ends are extended over adjacent matching bytes; gaps count as edits.
    """
    data, offsets = text_bytes(
        pa.array([text for pair in pairs for text in pair], pa.large_utf8())
    )
    windows, offsets = (
        read_uint64_windows(np.pad(data, 2 * _REACH)),
        offsets + 2 * _REACH,
    )
    counts = (offsets[1::2] - offsets[:-1:2] + _ANCHOR) // (2 * _ANCHOR) + 2
    pair_ids = owners(counts)
    anchor_ids = concat_ranges(0, counts)
    start, middle, end = (offsets[2 * pair_ids + i] for i in range(3))
    is_last = anchor_ids == counts[pair_ids] - 1
    size = np.where((anchor_ids == 0) | is_last, 0, _ANCHOR)
    left_pos = np.where(
        is_last, middle, start + 2 * _ANCHOR * np.maximum(anchor_ids - 1, 0)
    )
    expected = middle + (left_pos - start) * (end - middle) // np.maximum(
        middle - start, 1
    )
    right_pos = np.where(
        size,
        _find_nearest_matches(windows, left_pos, expected),
        np.where(is_last, end, middle),
    )
    in_bounds = (middle <= right_pos) & (right_pos + size <= end)
    found = (size == 0) | in_bounds & (windows[left_pos] == windows[right_pos])

    backward = (
        count_trailing_zeros(
            (windows[left_pos - 8] ^ windows[right_pos - 8]).byteswap()
        )
        >> 3
    )
    backward = np.minimum(backward, np.minimum(left_pos - start, right_pos - middle))[
        found
    ]
    forward = size + (
        count_trailing_zeros(windows[left_pos + size] ^ windows[right_pos + size]) >> 3
    )
    forward = np.minimum(forward, np.minimum(middle - left_pos, end - right_pos))[found]
    left_gaps, right_gaps = (
        np.diff(pos[found]) - forward[:-1] - backward[1:]
        for pos in (left_pos, right_pos)
    )
    # Where anchors overlap or cross, the shift between diagonals still counts toward the cost.
    gap_costs = np.maximum(
        np.maximum(left_gaps, right_gaps), abs(left_gaps - right_gaps)
    )
    return np.bincount(
        pair_ids[found][1:],
        np.where(mark_run_starts(pair_ids[found])[1:], 0, gap_costs),
    )


def _find_nearest_matches(
    windows: np.ndarray, positions: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Locate each anchor's match nearest to ``expected``. The result is arbitrary if none exists."""
    neighborhoods = sliding_window_view(windows, 2 * _REACH)
    match_masks = []
    for start in range(0, len(positions), _ANCHORS_AT_ONCE):
        batch = slice(start, start + _ANCHORS_AT_ONCE)
        matches = (
            neighborhoods[expected[batch] - _REACH] == windows[positions[batch], None]
        )
        match_masks.append(np.packbits(matches, bitorder="little"))
    mask_before, mask_after = np.concatenate(match_masks).view("<u4").reshape(-1, 2).T
    backward = _REACH + 1 - np.frexp(mask_before)[1]
    forward = count_trailing_zeros(mask_after)
    return expected + np.where(backward < forward, -backward, forward)


def _compute_upper_bound(first: str, second: str, limit: int) -> int:
    """Bound the distance by splitting at common substrings and counting the rest as edits."""
    cost, stack = 0, [(first, second)]
    while stack and cost <= limit:
        left, right = stack.pop()
        if left == right:
            continue
        if anchor := _find_common_substring(left, right):
            left_pos, right_pos = anchor
            stack += [
                (left[:left_pos], right[:right_pos]),
                (left[left_pos + _ANCHOR :], right[right_pos + _ANCHOR :]),
            ]
        else:
            cost += max(len(left), len(right))
    return cost


def _find_common_substring(left: str, right: str) -> tuple[int, int] | None:
    max_start = len(left) - _ANCHOR
    radius = abs(len(left) - len(right)) + _ANCHOR + len(left) // 64
    for eighths in (4, 2, 6, 0, 8) if max_start >= 0 else ():
        left_pos = max_start * eighths // 8
        substring = left[left_pos : left_pos + _ANCHOR]
        before = right.rfind(substring, max(left_pos - radius, 0), left_pos + _ANCHOR)
        after = right.find(substring, left_pos, left_pos + radius + _ANCHOR)
        if matches := [right_pos for right_pos in (before, after) if right_pos >= 0]:
            return left_pos, min(
                matches, key=lambda right_pos: abs(right_pos - left_pos)
            )
    return None
