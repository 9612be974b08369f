"""Find lines with similar spelling using MinHash LSH banding over byte n-grams.

The n-gram size grows with line length, and a pair is compared in the length *tier* of its longer
line. A signature therefore has two halves, for the line's own tier and the next one. An unused
half is all zeros.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, pairwise, product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    slice_by_size,
    concat_ranges,
    find_duplicate_hashes,
    repeats,
    argsort_rows,
    find_run_offsets,
    count_trailing_zeros,
)
from adweir.llm.runtime import map_batches, map_groups, settle, rebatch_by_key
from adweir.llm.totals import with_group_totals
from adweir.llm.words import split_bytes, read_uint64_windows, text_bytes
from adweir.session import get_shuffle_partitions

NUM_BANDS = 53

# Must be prime so that every probe stride visits all bins.
_NUM_BINS = NUM_BANDS
# Bin offsets relative to the band index, chosen so that any two bands share at most one bin.
_BAND_OFFSETS = (0, 1, 3)
_MIN_MATCHING_BINS = 12
_TIER_ENDS = np.array([12, 40, 100])
_GRAM_BYTES = (2, 4, 6, 8)
_NGRAM_MASKS = np.array([(1 << 8 * size) - 1 for size in _GRAM_BYTES], np.uint64)
_NGRAMS_PER_BATCH = 1 << 14
_BANDS_AT_ONCE, _KEYS_PER_GROUP = 27, 500_000
# An entry packs a 48-bit band key with the low bits of a node ID. The high bits are stored once
# per row of packed entries.
_NODE_BITS = 16
_NODE_MASK = (1 << _NODE_BITS) - 1
# Each band has one hash table per signature half. A group is a key range within one table.
_NUM_TABLES = 2 * NUM_BANDS
_HOT_KEY_THRESHOLD = 32
_MEMBER_DTYPE = np.dtype([("bucket", "<i8"), ("node", "<i8"), ("tables", "<u8")])
_NODES_PER_MERGE = 40_000
# Each entry is shuffled with a one-byte *grade*: its line's length quantized on a log scale.
_GRADES_PER_LOG, _MAX_GRADE = 31, 255


def compute_ngram_signatures(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return a MinHash signature, as a row of bytes, for each line in ``data``.

    Line ``i`` must consist of ``lengths[i]`` characters followed by a space.
    """
    tiers = _TIER_ENDS.searchsorted(lengths)
    max_match_tiers = (min_similarity * (_TIER_ENDS + 1) - 1e-9).searchsorted(lengths)
    next_tier_lines = np.flatnonzero(max_match_tiers > tiers)
    counts = np.diff(offsets)
    signatures = np.zeros((len(lengths), 2, _NUM_BINS), np.uint16)
    signatures[np.arange(len(tiers)), tiers % 2] = _compute_minhashes(
        _hash_ngrams(data, counts, tiers), counts
    )

    counts = counts[next_tier_lines]
    tiers = tiers[next_tier_lines] + 1
    next_tier_data = data[concat_ranges(offsets[next_tier_lines], counts)]
    signatures[next_tier_lines, tiers % 2] = _compute_minhashes(
        _hash_ngrams(next_tier_data, counts, tiers), counts
    )
    return signatures.reshape(len(lengths), 2 * _NUM_BINS).view(np.uint8)


def keep_first_used_half(signatures: np.ndarray) -> np.ndarray:
    """Return a copy of the signatures with all but the first used half zeroed.

    Two signatures that match a returned signature in the same band also match each other in it.
    """
    halves = _split_halves(signatures).copy()
    halves[halves[:, 0, 0] != 0, 1] = 0
    return halves.reshape(-1, 2 * _NUM_BINS).view(np.uint8)


def find_matching_bands(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a bitmask of the matching bands for each pair of signatures."""
    matching_bins = _find_matching_bins(left, right)
    rotated = (
        matching_bins >> offset | matching_bins << _NUM_BINS - offset
        for offset in _BAND_OFFSETS
    )
    first_half, second_half = reduce(np.bitwise_and, rotated).view(np.int64).T
    return first_half | second_half


def are_signatures_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether each signature pair shares enough bins to rule out a chance band collision."""
    return (
        np.maximum(*np.bitwise_count(_find_matching_bins(left, right)).T)
        >= _MIN_MATCHING_BINS
    )


def assign_band_buckets(
    nodes_df: DataFrame, *, merged: bool = False, min_ratio: float = 0
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``node`` to a ``bucket`` wherever its ``signature`` collides with another in a band.

    Buckets with identical members are deduplicated. If ``merged`` is set, buckets with the same
    minimum-hash member are also merged, with probability equal to their Jaccard similarity. A
    cluster of near-duplicates, whose bucket differs slightly in every band, then needs only a few
    rows per node instead of one per band.

    Setting ``min_ratio`` requires a four-byte ``length`` column. Pairs whose shorter-to-longer
    length ratio is below it may be separated, which removes most false positives.

    ``tables`` is a bitmask of the bands that put the node in the bucket, and ``table`` is the first
    of them. Returns two DataFrames: buckets of under 32 nodes with their ``size``, and hot buckets.
    """
    num_nodes = nodes_df.count()
    num_partitions = get_shuffle_partitions(nodes_df.sparkSession)
    groups_per_table = (
        max(num_nodes // _KEYS_PER_GROUP, num_partitions // _NUM_TABLES) + 1
    )
    merges = max(num_nodes // _NODES_PER_MERGE, num_partitions)
    bucket_id_ufunc, bucket_id_agg = (
        (np.minimum, F.min) if merged else (np.bitwise_xor, F.bit_xor)
    )
    max_grade_gap = (
        int(1.001 - _GRADES_PER_LOG * log(min_ratio)) if min_ratio > 0 else _MAX_GRADE
    )
    find_collisions = partial(_find_collisions, bucket_id_ufunc, max_grade_gap, merges)

    def find_band_collisions(bands: tuple[int, ...]) -> DataFrame:
        packed_df = map_batches(
            nodes_df.withColumn("high", F.shiftright("node", _NODE_BITS)),
            partial(_partition_band_entries, bands, groups_per_table),
            "group long, high long, entries binary, grades binary",
        )
        schema = "group long, members binary, name long"
        return settle(map_groups(packed_df, "group", find_collisions, schema))

    collisions_df = reduce(
        DataFrame.union,
        map(find_band_collisions, batched(range(NUM_BANDS), _BANDS_AT_ONCE)),
    )
    fragments_df = collisions_df.filter("name IS NOT NULL")
    # Invert hot bucket IDs to keep them distinct from small buckets, each counted within one group.
    aggregations = {"bucket": F.bitwise_not(bucket_id_agg("name"))}
    hot_buckets_df = with_group_totals(
        fragments_df, "group", aggregations, spread_by="name"
    )
    packed_df = collisions_df.filter("name IS NULL").drop("name")
    packed_df = packed_df.union(
        map_batches(
            hot_buckets_df, partial(_scatter_hot_buckets, merges), packed_df.schema
        )
    )
    schema = "node long, table int, tables long, bucket long, size long"
    members_df = settle(map_groups(packed_df, "group", _deduplicate_members, schema))
    is_small = F.coalesce(F.col("size") < _HOT_KEY_THRESHOLD, F.lit(False))
    return members_df.filter(is_small), members_df.filter(~is_small).drop("size")


def _hash_ngrams(data: np.ndarray, counts: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    """Hash the n-gram starting at each byte, truncated at the end of its line.

    ``counts`` holds the number of bytes in each line.
    """
    ngrams = read_uint64_windows(data)[:-1].copy()
    offsets = lengths_to_offsets(counts)
    short_lines = np.flatnonzero(tiers < len(_TIER_ENDS))
    ngrams[concat_ranges(offsets[short_lines], counts[short_lines])] &= _NGRAM_MASKS[
        tiers[short_lines]
    ].repeat(counts[short_lines])
    for remaining in range(1, 8):
        ngrams[offsets[1:][counts >= remaining] - remaining] &= (1 << 8 * remaining) - 1
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        ngrams[chunk] = mix64(ngrams[chunk])
    return ngrams


def _compute_minhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each line's MinHash bins from its n-gram hashes.

    Each n-gram has its own probe sequence. A bin keeps the minimum value from the earliest probe
    round that reaches it.
    """
    empty = np.iinfo(np.uint32).max
    offsets = lengths_to_offsets(counts)
    minhashes = np.full((len(counts), _NUM_BINS), empty, np.uint32)

    def init_probes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _fast_mod(ngrams.astype(np.uint16), _NUM_BINS), (ngrams >> 38).astype(
            np.uint32
        )

    def update_bins(lines: np.ndarray, bins: np.ndarray, values: np.ndarray) -> None:
        flat_indices = (lines * _NUM_BINS).repeat(counts[lines])
        flat_indices += bins
        np.minimum.at(minhashes.ravel(), flat_indices, values)

    # Long lines fill every bin in the first round, so only lines with empty bins keep probing.
    lines = np.arange(len(counts))
    for chunk in slice_by_size(counts, 2 * _NGRAMS_PER_BATCH):
        update_bins(
            lines[chunk],
            *init_probes(hashes[offsets[chunk.start] : offsets[chunk.stop]]),
        )
    lines = lines[minhashes.max(axis=1) == empty]
    hashes = hashes[concat_ranges(offsets[lines], counts[lines])]
    bins, values = init_probes(hashes)
    strides = _fast_mod((hashes >> 16).astype(np.uint16), _NUM_BINS - 1) + 1
    while len(lines):
        bins, values = _fast_mod(bins + strides, _NUM_BINS), values + (1 << 26)
        update_bins(lines, bins, values)
        has_empty_bins = minhashes[lines].max(axis=1) == empty
        is_active = has_empty_bins.repeat(counts[lines])
        lines, bins, values, strides = (
            lines[has_empty_bins],
            bins[is_active],
            values[is_active],
            strides[is_active],
        )
    return np.maximum(minhashes.astype(np.uint16), 1)


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute remainders using floor division, which NumPy vectorizes, unlike ``%``."""
    return (values - values // divisor * divisor).astype(np.uint8)


def _split_halves(signatures: np.ndarray) -> np.ndarray:
    return signatures.view(np.uint16).reshape(-1, 2, _NUM_BINS)


def _find_matching_bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a bitmask of the matching bins for each signature half, or 0 for an unused half."""
    left_halves = _split_halves(left)
    matches = np.zeros((len(left), 2, 64), bool)
    matches[:, :, :_NUM_BINS] = (left.view(np.uint16) == right.view(np.uint16)).reshape(
        left_halves.shape
    )
    return np.packbits(matches, bitorder="little").view("<u8").reshape(-1, 2) * (
        left_halves[:, :, 0] != 0
    )


def _partition_band_entries(
    bands: tuple[int, ...], groups_per_table: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the band entries of nodes that share their high ID bits into one row per group."""
    for batch in rebatch_by_key(batches, "high"):
        for rows in _split_by_key(batch, "high"):
            halves, high_bits = (
                _split_halves(text_bytes(rows["signature"])[0]),
                rows["high"][0].as_py(),
            )
            low_bits = rows["node"].to_numpy().view(np.uint64) & _NODE_MASK
            used_rows = [np.flatnonzero(halves[:, half, 0]) for half in range(2)]
            bins = [
                np.ascontiguousarray(halves[indices, half].T)
                for half, indices in enumerate(used_rows)
            ]
            packed_batches = []
            grades = np.zeros(_NODE_MASK + 1, np.uint8)
            if "length" in rows.schema.names:
                lengths = text_bytes(rows["length"])[0].view(np.int32)
                grades[low_bits] = np.minimum(
                    _GRADES_PER_LOG * np.log(lengths), _MAX_GRADE
                )
            for band, half in product(bands, range(2)):
                keys = np.zeros(len(used_rows[half]), np.uint64)
                for offset in _BAND_OFFSETS:
                    keys = (keys | bins[half][(band + offset) % _NUM_BINS]) << 16
                # An odd multiplier spreads keys across groups without introducing collisions.
                entries = np.sort(keys * GOLDEN_GAMMA | low_bits[used_rows[half]])
                packed_batches.append(
                    _pack_entries(
                        entries, grades, 2 * band + half, high_bits, groups_per_table
                    )
                )
            yield pa.concat_batches(packed_batches)


def _pack_entries(
    entries: np.ndarray, grades: np.ndarray, table: int, high_bits: int, num_groups: int
) -> pa.RecordBatch:
    """Range-partition sorted entries into packed rows, salting hot keys to limit skew.

    A hot key's overflow can go to any group, because each fragment is large enough to be detected
    as hot on its own.
    """
    retained, keys = entries, entries >> _NODE_BITS
    if (keys[_HOT_KEY_THRESHOLD:] == keys[:-_HOT_KEY_THRESHOLD]).any():
        duplicate_indices, sizes = repeats(keys)
        overflow_indices = duplicate_indices[
            (concat_ranges(0, sizes) >= _HOT_KEY_THRESHOLD)
            & (sizes >= 2 * _HOT_KEY_THRESHOLD).repeat(sizes)
        ]
        retained = np.delete(entries, overflow_indices)
        entries = np.append(retained, entries[overflow_indices])
    lower_bounds = (
        np.arange(num_groups, dtype=np.uint64) * ((1 << 64 - _NODE_BITS) // num_groups)
        << _NODE_BITS
    )
    offsets = np.append(
        retained.searchsorted(lower_bounds), [len(retained), len(entries)]
    )
    group_ids = np.append(
        np.arange(num_groups),
        int(mix64(np.array([high_bits], np.uint64))[0]) % num_groups,
    )
    group_ids = group_ids[np.diff(offsets) > 0]
    key_columns = {
        "group": group_ids * _NUM_TABLES + table,
        "high": np.full(len(group_ids), high_bits),
    }
    offsets = np.unique(offsets)
    packed_grades = split_bytes(grades.take(entries.astype(np.uint16)), offsets)
    return pa.record_batch(
        {
            **key_columns,
            "entries": split_bytes(entries, offsets),
            "grades": packed_grades,
        }
    )


def _find_collisions(
    bucket_id_ufunc: np.ufunc, max_grade_gap: int, merges: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Find nodes that share a band key, partitioning small buckets by ID into ``merges`` groups.

    A hot bucket may be fragmented, so each fragment becomes a row with the band key as ``group``
    and its partial bucket ID as ``name``.
    """
    collisions = map(
        partial(_find_group_collisions, max_grade_gap), _split_by_key(batch, "group")
    )
    nodes, keys, sizes = map(np.concatenate, zip(*collisions))
    hashes = mix64(nodes.view(np.uint64) + GOLDEN_GAMMA).view(np.int64)
    bucket_ids = bucket_id_ufunc.reduceat(hashes, lengths_to_offsets(sizes)[:-1])
    is_hot = sizes >= _HOT_KEY_THRESHOLD
    members = np.empty(len(nodes), _MEMBER_DTYPE)
    members["bucket"], members["node"] = bucket_ids.repeat(sizes), nodes
    members["tables"] = (1 << keys % _NUM_TABLES // 2).repeat(sizes)

    small_members, hot_members = (
        members.compress(mask.repeat(sizes)) for mask in (~is_hot, is_hot)
    )
    small_buckets = _pack_members_by_group(
        small_members, small_members["bucket"] % merges
    )
    small_buckets = small_buckets.append_column(
        "name", pa.nulls(len(small_buckets), pa.int64())
    )
    fragment_columns = [
        keys[is_hot],
        split_bytes(hot_members, lengths_to_offsets(sizes[is_hot])),
        bucket_ids[is_hot],
    ]
    return pa.concat_batches(
        [small_buckets, pa.record_batch(fragment_columns, schema=small_buckets.schema)]
    )


def _find_group_collisions(
    max_grade_gap: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return a group's buckets as concatenated node IDs, table-qualified keys and bucket sizes.

    Small buckets are split wherever consecutive sorted grades differ by over ``max_grade_gap``.
    """
    data, offsets = text_bytes(batch["entries"])
    entries = data.view(np.uint64)
    grades = text_bytes(batch["grades"])[0]
    positions = find_duplicate_hashes((entries >> _NODE_BITS) * GOLDEN_GAMMA)[0]
    positions = positions[
        np.argsort(entries[positions] >> _NODE_BITS << _NODE_BITS | grades[positions])
    ]
    sizes = np.diff(find_run_offsets(entries[positions] >> _NODE_BITS))
    is_gap = (np.diff(grades[positions], prepend=0) > max_grade_gap) & (
        sizes < _HOT_KEY_THRESHOLD
    ).repeat(sizes)
    collision_indices, sizes = repeats(
        np.cumsum(is_gap | (concat_ranges(0, sizes) == 0))
    )
    high_bits = batch["high"].to_numpy()[
        offsets[1:].searchsorted(8 * positions[collision_indices], "right")
    ]
    entries = entries[positions[collision_indices]]
    nodes = high_bits << _NODE_BITS | (entries & _NODE_MASK).view(np.int64)
    keys = (entries[lengths_to_offsets(sizes)[:-1]] >> _NODE_BITS).view(np.int64)
    return nodes, keys * _NUM_TABLES + batch["group"][0].as_py() % _NUM_TABLES, sizes


def _scatter_hot_buckets(
    merges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition hot bucket members by node into ``merges`` groups with negative IDs."""
    for batch in batches:
        data, offsets = text_bytes(batch["members"])
        members = data.view(_MEMBER_DTYPE).copy()
        members["bucket"] = (
            batch["bucket"]
            .to_numpy()
            .repeat(np.diff(offsets) // _MEMBER_DTYPE.itemsize)
        )
        yield _pack_members_by_group(
            members, ~(mix64(members["node"].view(np.uint64)) % merges).view(np.int64)
        )


def _deduplicate_members(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per (bucket, node), combining its ``tables`` bitmasks.

    ``size`` is null for hot buckets, which are scattered across groups.
    """
    data, offsets = text_bytes(batch["members"])
    members = data.view(_MEMBER_DTYPE)
    bucket_codes = pa.array(members["bucket"]).dictionary_encode().indices.to_numpy()
    order = argsort_rows([bucket_codes, members["node"]])
    members = members.take(order)
    run_starts = find_run_offsets(members["bucket"], members["node"])[:-1]
    tables = np.bitwise_or.reduceat(members["tables"], run_starts)
    buckets = members["bucket"][run_starts]
    is_scattered = (batch["group"].to_numpy() < 0).repeat(
        np.diff(offsets) // _MEMBER_DTYPE.itemsize
    )
    sizes = np.diff(find_run_offsets(buckets))
    return pa.record_batch(
        {
            "node": members["node"][run_starts],
            "table": count_trailing_zeros(tables).astype(np.int32),
            "tables": tables.view(np.int64),
            "bucket": buckets,
            "size": pa.array(sizes.repeat(sizes), mask=is_scattered[order[run_starts]]),
        }
    )


def _pack_members_by_group(
    members: np.ndarray, group_ids: np.ndarray
) -> pa.RecordBatch:
    order = argsort_rows([group_ids - group_ids.min(initial=0)])
    offsets = find_run_offsets(group_ids[order])
    packed = split_bytes(members.take(order), offsets)
    return pa.record_batch({"group": group_ids[order[offsets[:-1]]], "members": packed})


def _split_by_key(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy()).tolist())
    )
