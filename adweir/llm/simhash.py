"""SimHash fingerprints and exact near-duplicate search by Hamming distance.

Two fingerprints within Hamming distance k match on at least one of any k + 1 blocks of bits, so
only those that share a block need comparing (Manku, Jain and Das Sarma, "Detecting near-duplicates
for web crawling", 2007). Oversized groups are split recursively on their remaining bits: first in
Spark until they fit in a task, then within the task until they can be compared pairwise.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mark_run_starts,
    batch_pairs,
    mix64,
    owners,
    concat_ranges,
    find_duplicate_hashes,
    argsort_rows,
    find_run_offsets,
    union_pairs,
)
from adweir.llm.runtime import map_batches, map_groups, settle
from adweir.llm.words import Words, split_bytes, text_bytes
from adweir.session import get_shuffle_partitions

MAX_GROUP_SIZE = 200_000

_BRUTE_FORCE_THRESHOLD = 48
_MAX_BUFFERED_BATCHES = 32
_FEATURE_BITS = 40
_LOW_BITS = np.uint64(0x0101010101010101)


def compute_simhashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute each text's SimHash as the bitwise majority vote of its distinct word hashes.

    Every text must contain at least one word. Words are deduplicated so that common words don't
    make all long texts look similar.
    """
    features = np.sort(
        words.owners().view(np.uint64) << _FEATURE_BITS | hashes >> 64 - _FEATURE_BITS
    )
    features = features[mark_run_starts(features)]
    offsets = find_run_offsets(features >> _FEATURE_BITS)
    feature_hashes = mix64(features << 64 - _FEATURE_BITS)

    # Each integer packs eight 8-bit counters, so sum in chunks of 255 to avoid overflow.
    feature_counts = np.diff(offsets)
    chunk_counts = (feature_counts + 254) // 255
    starts = offsets[:-1].repeat(chunk_counts) + 255 * concat_ranges(0, chunk_counts)
    fingerprints = np.zeros(len(feature_counts), np.uint64)
    for bit in range(8):
        counters = (
            np.add.reduceat(feature_hashes >> bit & _LOW_BITS, starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bit_counts = np.add.reduceat(
            counters, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        fingerprints |= (2 * bit_counts > feature_counts[:, None]).view(
            np.uint64
        ).ravel() << bit
    return fingerprints


def split_mask(fixed_mask: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks that each extend ``fixed_mask`` by one block of its unset bits."""
    free_bits = [
        1 << bit if bit < 63 else -1 << bit
        for bit in range(64)
        if not fixed_mask >> bit & 1
    ]
    return [
        fixed_mask | sum(free_bits[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]


def bucket_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Bucket distinct ``simhash`` values that have a near-duplicate, without materializing pairs.

    Any two values within ``max_distance`` share a ``bucket`` in every ``table`` where they match on
    the corresponding block of ``split_mask(0, max_distance)``.
    """
    size_limit = max(max_group_size, 2 << max_distance)
    blocks = split_mask(0, max_distance)
    min_packs = get_shuffle_partitions(fingerprints.sparkSession) // len(blocks)
    pack_fn = partial(
        _pack_fingerprints,
        blocks,
        max(2 * fingerprints.count() // size_limit, min_packs) + 1,
    )
    schema = "pack long, table int, fixed long, simhashes binary"
    packs_df = settle(map_batches(fingerprints.select("simhash"), pack_fn, schema))
    sizes_df = packs_df.groupBy("pack").agg(F.sum(F.length("simhashes")).alias("bytes"))
    oversized_df = settle(sizes_df.filter(F.col("bytes") > 8 * size_limit))
    if not oversized_df.isEmpty():
        skewed_df = packs_df.join(oversized_df, "pack", "left_semi")
        skewed_df = map_batches(
            skewed_df,
            partial(map, _unpack_fingerprints),
            "table int, fixed long, simhash long",
        )
        groups_df = _split_oversized_groups(skewed_df, max_distance, size_limit)
        simhash_bytes = F.unhex(F.lpad(F.hex("simhash"), 16, "0"))
        packs_df = packs_df.join(oversized_df, "pack", "left_anti")
        packs_df = packs_df.union(
            groups_df.select("group", "table", "fixed", simhash_bytes)
        )

    schema = "simhash long, table int, bucket long"
    return map_groups(
        packs_df, "pack", partial(_cluster_fingerprints, max_distance), schema
    )


def _pack_fingerprints(
    blocks: list[int], packs_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate fingerprints as big-endian bytes into *packs*, each holding many whole groups."""
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        fingerprints = pa.concat_batches(buffered_batches)["simhash"].to_numpy()
        for table, fixed_mask in enumerate(blocks):
            pack_ids = (
                _compute_group_keys(fingerprints.view(np.uint64), fixed_mask)
                % packs_per_block
            ).view(np.int64)
            order = argsort_rows([pack_ids])
            offsets = find_run_offsets(pack_ids[order])
            yield pa.record_batch(
                {
                    "pack": pack_ids[order[offsets[:-1]]] * len(blocks) + table,
                    "table": np.full(len(offsets) - 1, table, np.int32),
                    "fixed": np.full(len(offsets) - 1, fixed_mask),
                    "simhashes": split_bytes(
                        fingerprints[order].astype(">i8"), offsets
                    ),
                }
            )


def _unpack_fingerprints(packs: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(packs["simhashes"])
    rows = packs.select(["table", "fixed"]).take(owners(np.diff(offsets) // 8))
    return rows.append_column("simhash", pa.array(data.view(">i8").astype(np.int64)))


def _compute_group_keys(fingerprints: np.ndarray, fixed_mask: int) -> np.ndarray:
    """Hash each fingerprint's masked bits together with the mask."""
    mask = np.array([fixed_mask]).view(np.uint64)
    return mix64((fingerprints & mask) + mask * GOLDEN_GAMMA)


def _split_oversized_groups(
    df: DataFrame, max_distance: int, size_limit: int
) -> DataFrame:
    """Add a ``group`` key, splitting groups on more bits until none exceeds ``size_limit`` rows."""
    group_key = F.xxhash64("fixed", F.col("simhash").bitwiseAND(F.col("fixed")))
    completed_dfs = []
    while True:
        df = df.withColumn("group", group_key)
        sizes_df = df.groupBy("group", "fixed").count()
        oversized_df = settle(sizes_df.filter(F.col("count") > size_limit))
        masks = [row.fixed for row in oversized_df.select("fixed").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, df)
        completed_dfs.append(df.join(oversized_df, "group", "left_anti"))
        child_masks = F.map_from_arrays(
            F.lit(masks), F.lit([split_mask(m, max_distance) for m in masks])
        )
        df = settle(df.join(oversized_df, "group", "left_semi"))
        df = df.withColumn(
            "fixed", F.explode(child_masks[F.col("fixed")].cast("array<bigint>"))
        )


def _cluster_fingerprints(max_distance: int, packs: pa.RecordBatch) -> pa.RecordBatch:
    """Bucket each group's near-duplicates by connected component.

    The bucket id is a hash of the component's smallest fingerprint.
    """
    results, masks = [], packs["fixed"].to_numpy()
    for fixed_mask in np.unique(masks).tolist():
        batch = _unpack_fingerprints(packs.filter(masks == fixed_mask))
        fingerprints = batch["simhash"].to_numpy().view(np.uint64)
        group_keys = _compute_group_keys(fingerprints, fixed_mask)
        roots = np.arange(len(fingerprints))
        close_pairs = _find_close_pairs(
            fingerprints, *find_duplicate_hashes(group_keys), fixed_mask, max_distance
        )
        for pairs in batch_pairs(close_pairs, len(fingerprints)):
            union_pairs(roots, pairs)

        matched_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
        min_fingerprints = fingerprints.copy()
        np.minimum.at(min_fingerprints, roots[matched_rows], fingerprints[matched_rows])
        buckets = pa.array(mix64(min_fingerprints[roots[matched_rows]]).view(np.int64))
        results.append(
            batch.select(["simhash", "table"])
            .take(matched_rows)
            .append_column("bucket", buckets)
        )
    return pa.concat_batches(results)


def _find_close_pairs(
    fingerprints: np.ndarray,
    rows: np.ndarray,
    group_sizes: np.ndarray,
    fixed_mask: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield each group's pairs of row indices whose fingerprints are within ``max_distance``.

    ``rows`` lists consecutive groups of ``group_sizes``, whose members match on ``fixed_mask``.
    """
    values = fingerprints[rows]
    group_ids = owners(group_sizes)
    for mask in split_mask(fixed_mask, max_distance):
        order, subgroup_sizes = find_duplicate_hashes(
            (values & np.int64(mask).view(np.uint64)) * GOLDEN_GAMMA
        )
        members = rows[order]
        offsets = lengths_to_offsets(subgroup_sizes)
        # Splitting replicates rows, so only recurse while it shrinks groups substantially.
        should_split = (subgroup_sizes > _BRUTE_FORCE_THRESHOLD) & (
            4 * subgroup_sizes < group_sizes[group_ids[order[offsets[:-1]]]]
        )
        in_split_group = should_split.repeat(subgroup_sizes)
        if in_split_group.any():
            yield from _find_close_pairs(
                fingerprints,
                members[in_split_group],
                subgroup_sizes[should_split],
                mask,
                max_distance,
            )

        num_following = np.where(
            in_split_group,
            0,
            offsets[1:].repeat(subgroup_sizes) - np.arange(len(order)) - 1,
        )
        left = np.flatnonzero(num_following)
        sorted_values = values[order]
        for shift in range(1, num_following.max(initial=0) + 1):
            left = left[num_following[left] >= shift]
            matches = left[
                np.bitwise_count(sorted_values[left] ^ sorted_values[left + shift])
                <= max_distance
            ]
            if matches.size:
                yield members[np.stack([matches, matches + shift])]
