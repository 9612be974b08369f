"""Find benchmark passages in training documents with spaced seeds, allowing word substitutions.

A document overlaps a benchmark item if they share a 13-word window with at most two substitutions,
ignoring case and punctuation. A mask selects seven words near a position to hash as a seed.
Both sides are hashed with the same masks and joined on the hash, then the words around each hit
are compared. Wherever two substitutions occur, some mask avoids both, so no such overlap is missed.
Items too short for those masks use separate ones, which are applied to the corpus only if needed.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.columns import (
    pack_columns,
    record_key,
    get_column_type,
    unpack_columns,
    text_or_empty,
)
from adweir.llm.runtime import map_texts, settle
from adweir.llm.words import hash_windows, split_normalized
from adweir.operators.skew import salted_join

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
# The words that each seed includes (#) and skips (-).
SEED_MASKS = ("#######", "###-#--###", "##--###--##")
# Within seven words, some placement of these masks avoids any single substitution.
SHORT_SEED_MASKS = ("#####", "##-###", "###-##")

MAX_BROADCAST_SEEDS = 200_000

# Each mask, with the minimum and maximum word count of the items it applies to.
_SEED_CONFIGS = (
    *((mask, 11, math.inf) for mask in SEED_MASKS),
    *((mask, 7, 10) for mask in SHORT_SEED_MASKS),
    *(("#" * length, length, length) for length in range(1, 7)),
)
_LOOKBACK_WORDS = WINDOW_WORDS - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _LOOKBACK_WORDS + WINDOW_WORDS
_MAX_FILTER_BITS = 22
_FILTER_SHIFTS = (0, 6, 12, 18)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find the passages that documents share with a benchmark of ``item_id`` and ``text``.

    Each row has the document's ``record`` and ``doc_id``, the ``item_id``, the passage's zero-based
    ``first_word`` in the document, and its length ``n_words``. A passage shared by several items
    is reported for the smallest id.

    A Bloom filter of at most 32 MB drops nearly all corpus seeds before the join. Benchmark seeds
    are broadcast up to ``max_broadcast_seeds``; above that, a salted join is used.

    Items of 7 to 12 words match with at most one substitution, and shorter items must match
    exactly. Null texts and texts without words never match. Duplicate rows count once, and null
    ids are reported unchanged. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    item_seeds = settle(
        _extract_seeds(
            benchmark.select(F.col("item_id").alias("owner"), text_or_empty())
        )
        .groupBy("seed", F.col("context").alias("item_context"), "needed", "seeding")
        .agg(F.min(F.struct("owner", "position")).alias("item"))
    )
    n_seeds, config_ids = item_seeds.agg(F.count("*"), F.collect_set("seeding")).first()
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    texts = documents.select(record_key().alias("owner"), text_or_empty())
    candidates = _extract_seeds(texts, sorted(config_ids) or [0], seed_filter).drop(
        "needed", "seeding"
    )
    if n_seeds <= max_broadcast_seeds:
        hits = candidates.join(F.broadcast(item_seeds), "seed")
    else:
        hits = salted_join(settle(candidates), item_seeds, ["seed"], spread_by="owner")

    alignment_offset = F.col("position") - F.col("item.position")
    return (
        _verify_hits(hits)
        .groupBy(
            F.col("owner").alias("record"),
            F.col("item.owner").alias("item_id"),
            alignment_offset,
        )
        .agg(
            F.min("first").alias("first_word"),
            F.expr("max(last) - min(first) + 1 AS n_words"),
        )
        .select("record", "record.doc_id", "item_id", "first_word", "n_words")
    )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and the ``longest_overlap`` length, in words, to every row.

    These replace input columns of the same name. See :func:`find_overlaps` for the matching rules.
    """
    longest_overlaps = (
        find_overlaps(documents, benchmark)
        .groupBy("record")
        .agg(F.max("n_words").alias("longest_overlap"))
    )
    flagged = (
        pack_columns(documents, record_key())
        .join(longest_overlaps, "record", "left")
        .withColumn("contaminated", F.col("longest_overlap").isNotNull())
        .fillna(0, ["longest_overlap"])
    )
    return unpack_columns(flagged, ["contaminated", "longest_overlap"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows matched by :func:`find_overlaps` and return the rest unchanged."""
    contaminated = settle(
        find_overlaps(documents, benchmark).select("record").distinct()
    )
    return unpack_columns(
        pack_columns(documents, record_key()).join(contaminated, "record", "left_anti")
    )


def _extract_seeds(
    texts: DataFrame,
    config_ids: Sequence[int] = range(len(_SEED_CONFIGS)),
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Return the ``seed`` and surrounding word hashes for each text, mask and position.

    Without a filter, texts are treated as benchmark items and use only the masks for their length.
    """
    fields = "seed long, seeding long, position long, context array<int>, needed long"
    schema = f"owner {get_column_type(texts, 'owner')}, {fields}"
    return map_texts(texts, partial(_hash_seeds, config_ids, seed_filter), schema)


def _hash_seeds(
    config_ids: Sequence[int], seed_filter: Broadcast | None, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_normalized(batch["text"])
    hashes = words.hashes()
    remaining = words.remaining()
    counts = words.counts()
    seeds, positions_by_mask = [], []
    for mask, min_words, max_words in (
        _SEED_CONFIGS[config_id] for config_id in config_ids
    ):
        window_hashes = hash_windows(
            hashes, [offset for offset, char in enumerate(mask) if char == "#"]
        )
        if seed_filter:
            candidates = _probe_bloom_filter(seed_filter.value, window_hashes)
        else:
            candidates = np.flatnonzero(
                ((min_words <= counts) & (counts <= max_words)).repeat(counts)
            )
        positions_by_mask.append(candidates[remaining[candidates] >= len(mask)])
        seeds.append(window_hashes[positions_by_mask[-1]])

    positions = np.concatenate(positions_by_mask)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    start = words.bounds[text_indices]
    end = words.bounds[text_indices + 1]
    context_positions = positions[:, None] + np.arange(-_LOOKBACK_WORDS, WINDOW_WORDS)
    # Make word hashes odd so that 0 can mark positions outside the text.
    context = (hashes.astype(np.int32) | 1).take(context_positions, mode="clip")
    context[
        (context_positions < start[:, None]) | (context_positions >= end[:, None])
    ] = 0
    window_size = np.minimum(end - start, WINDOW_WORDS)
    return pa.record_batch(
        {
            "owner": batch["owner"].take(text_indices),
            "seed": np.concatenate(seeds).view(np.int64),
            "seeding": np.repeat(config_ids, list(map(len, positions_by_mask))),
            "position": positions - start,
            "context": pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * _CONTEXT_WORDS, context.ravel()
            ),
            "needed": window_size - window_size * MAX_SUBSTITUTIONS // WINDOW_WORDS,
        }
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter: a seed's high bits select a block, its low bits set four bits in it."""
    index_bits = min((8 * n_seeds + 1).bit_length(), _MAX_FILTER_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    populated = (
        item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits).alias("cell"))
        .agg(F.expr(f"bit_or({mask_sql}) AS marks"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[populated["cell"].to_numpy()] = populated["marks"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(blocks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    block_bits = blocks[(seeds >> 65 - len(blocks).bit_length()).view(np.int64)]
    indices = np.flatnonzero(block_bits != 0)
    for shift in _FILTER_SHIFTS:
        indices = indices[
            (block_bits[indices] >> (seeds[indices] >> shift & 63) & 1) == 1
        ]
    return indices


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Keep hits in a matching window and add the ``first`` and ``last`` matching word positions."""

    def word_match_bit(index: int) -> Column:
        word = F.col("context")[index]
        return F.when(
            (word == F.col("item_context")[index]) & (word != 0), 1 << index
        ).otherwise(0)

    def window_match_bits(start: int) -> Column:
        window = F.col("agreeing").bitwiseAND((1 << WINDOW_WORDS) - 1 << start)
        return F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)

    def highest_bit_to_position(bits: Column) -> Column:
        return F.col("position") - _LOOKBACK_WORDS + F.length(F.bin(bits)) - 1

    matched = F.col("matched")
    windows = reduce(
        Column.bitwiseOR, map(window_match_bits, range(_LOOKBACK_WORDS + 1))
    )
    return (
        # An exploded column is computed once; a plain one would be inlined into every condition.
        hits.withColumn(
            "agreeing",
            F.explode(F.array(sum(map(word_match_bit, range(_CONTEXT_WORDS))))),
        )
        .withColumn("matched", windows)
        .filter(matched != 0)
        .withColumn("first", highest_bit_to_position(matched.bitwiseAND(-matched)))
        .withColumn("last", highest_bit_to_position(matched))
    )
