"""Cluster texts into connected components of similar pairs, without materializing a bucket's pairs.

Identical texts are first deduplicated into one *node*. Nodes that share a bucket are compared in
*tiles* of bounded size. The first pass compares sketches and keeps the nodes that have a candidate
match. Only their texts are fetched, and a second pass verifies them and emits a spanning forest,
skipping pairs that are already connected. Bucket rows carry no sketch or text. These are joined to
a subset of the tiles at a time, so the disk never holds a copy for every bucket that a node is in.

A bucket too large for one tile is hash-partitioned into blocks, which are connected by replicating
a few bridge nodes. This resolves a huge cluster of near duplicates in linear time. Any nodes left
outside their bucket's largest component are then compared with all its blocks, so no edge is lost.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    batch_pairs,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    union_pairs,
)
from adweir.llm.columns import prefilter_by_keys
from adweir.llm.runtime import map_groups, settle, materialize_result
from adweir.llm.totals import (
    replicate_by_salt,
    collect_salt_bitmap,
    with_group_totals,
    with_salt,
)
from adweir.llm.words import text_bytes
from adweir.operators.components import connected_components

BLOCK_WORDS = 1 << 20

# Minimum weight of a text, which limits a block to about 2,000 texts.
_MIN_WORDS = 512
_SCOUTS = 8
_ROWS_AT_ONCE = 128
_PAIRS_AT_ONCE = 1 << 13
_PAIRS_PER_WAVE = 1 << 15
_SMALL_TILE, _FEW_PARTNERS = 8, 64
# Each pass joins as many sketches as there are nodes, or a quarter as many texts.
_MIN_PASS_ROWS, _SKETCHES_PER_TEXT = 2_000_000, 4
# Two rows of a tile aren't compared if they share a mark bit. The lower bits identify hash tables.
_HOST = 1 << 60
_GUEST = 1 << 61
_INVOLVED = 1 << 62


class CandidateFilter(Protocol):
    """Compares pairs of sketches, given as two byte arrays with one row per sketch."""

    def shared_tables(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a bitmask of the hash tables in which each pair, if close, shares a bucket."""

    def meeting_tables(self, sketches: np.ndarray, reference: np.ndarray) -> np.ndarray:
        """Return the shared tables in which all matches of a reference sketch are in one bucket."""

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is a candidate for exact verification."""


class Verifier(Protocol):
    """Compares the texts of a batch, identified by row index."""

    def shortlist(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass a cheap prefilter with no false negatives."""

    def are_similar(self, text: int, other: int) -> bool:
        """Return whether the two texts pass the exact similarity check."""


class SimilarityStrategy(NamedTuple):
    """Defines how candidate pairs are generated and verified.

    ``buckets`` maps nodes and a block size in words to rows like those of :func:`with_blocks`.
    ``tables`` is a bitmask of the hash tables that put the node in the bucket, and ``table`` is the
    first of them. ``with_texts`` looks up the ``text`` of each ``node`` by its ``place``. ``span``
    is :func:`span_singly` or :func:`span_in_waves` with its first argument bound.
    """

    buckets: Callable[[DataFrame, int], DataFrame]
    screen: CandidateFilter
    with_texts: Callable[[DataFrame], DataFrame]
    span: Callable[[pa.Array, "_Tiles"], list[tuple[int, int]]]


def group_similar(
    occurrences: DataFrame, strategy: SimilarityStrategy, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each occurrence's ``place``, ``leader`` (its cluster's min place) and ``class_size``.

    Each occurrence of a text has a sortable ``place``, its ``n_words``, a 64-bit ``digest`` and a
    fixed-length binary ``sketch``. Texts with the same digest and sketch are treated as identical.
    """
    dedup_key = F.struct("digest", F.xxhash64("sketch").alias("check"))
    occurrences = with_salt(settle(occurrences), "place").withColumn(
        "identity", dedup_key
    )
    nodes = settle(
        occurrences.groupBy("digest", "sketch", "n_words")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            collect_salt_bitmap(),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = find_similar_components(nodes, strategy, block_words)

    aggregates = {"leader": F.min("place"), "class_size": F.sum("copies")}
    projected = nodes.select(
        dedup_key.alias("identity"), "node", "place", "copies", "_salts"
    )
    is_linked = F.isnotnull("component")
    clustered = settle(
        projected.join(components, "node", "left").filter(
            is_linked | (F.col("copies") > 1)
        )
    )
    linked = with_group_totals(
        clustered.filter(is_linked), "component", aggregates, spread_by="node"
    )
    exact_duplicates = clustered.filter(~is_linked).withColumns(
        {"leader": F.col("place"), "class_size": F.col("copies")}
    )
    leaders = linked.unionByName(exact_duplicates).select(
        "identity", "_salts", *aggregates
    )
    return occurrences.join(
        replicate_by_salt(leaders), ["identity", "_salt"], "left"
    ).select(
        "place",
        F.coalesce("leader", "place").alias("leader"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def find_similar_components(
    nodes: DataFrame, strategy: SimilarityStrategy, block_words: int
) -> DataFrame:
    """Return ``node`` and ``component`` for the materialized nodes that are similar to another."""
    spark = nodes.sparkSession
    members = materialize_result(spark, lambda: strategy.buckets(nodes, block_words))
    edges = materialize_result(
        spark,
        lambda: _find_verified_edges(
            _build_intra_block_tiles(members), nodes, strategy
        ),
    )
    components = connected_components(edges)
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    cross_block_edges = materialize_result(
        spark,
        lambda: _find_verified_edges(
            _build_cross_block_tiles(multi_block_members, components, block_words),
            nodes,
            strategy,
        ),
    )
    return connected_components(edges.union(cross_block_edges))


def with_blocks(members: DataFrame, block_words: int) -> DataFrame:
    """Drop singleton buckets, and add each bucket's ``size`` and number of ``blocks``.

    Each input row has a ``node``, its ``n_words``, a ``bucket`` and that bucket's hash ``table``.
    """
    aggregates = {
        "size": F.count("*"),
        "blocks": _count_blocks(F.sum(_node_weight()), block_words),
    }
    return with_group_totals(
        members, "bucket", aggregates, spread_by="node", having=F.col("size") > 1
    )


def span_singly(
    verifier_factory: Callable[[pa.Array], Verifier], texts: pa.Array, tiles: "_Tiles"
) -> list[tuple[int, int]]:
    """Find spanning edges by verifying one pair at a time, skipping pairs already connected."""
    verifier = verifier_factory(texts)
    labels = tiles.labels
    edges = []
    for left, right in tiles.close_pairs():
        # Verify a row's first candidate alone, since an edge to it often connects all the others.
        offsets = find_run_offsets(left)
        for start, end in pairwise(np.union1d(offsets, offsets[:-1] + 1).tolist()):
            row, candidates = left[start], right[start:end]
            for other in verifier.shortlist(
                row, candidates[labels[candidates] != labels[row]]
            ).tolist():
                if labels[other] != labels[row] and verifier.are_similar(row, other):
                    labels[labels == labels[other]] = labels[row]
                    edges.append((row, other))
    return edges


def span_in_waves(
    are_similar: Callable[[pa.Array, np.ndarray], np.ndarray],
    texts: pa.Array,
    tiles: "_Tiles",
) -> list[tuple[int, int]]:
    """Find spanning edges by verifying pairs in batches, passed as two rows of text indices.

    Each component first tests one pair with a larger component, and then exponentially more of its
    remaining pairs in each round.
    """
    unique_labels, labels = np.unique(tiles.labels, return_inverse=True)
    roots, edges = np.arange(len(unique_labels)), []
    for pairs in batch_pairs(tiles.close_pairs(), _PAIRS_PER_WAVE):
        pairs_per_component = 1
        while (pairs := pairs[:, labels[pairs[0]] != labels[pairs[1]]]).size:
            smaller_component = (
                np.bincount(labels)[labels[pairs]] << 32 | labels[pairs]
            ).min(axis=0)
            order = np.argsort(smaller_component, kind="stable")
            is_selected = (
                concat_ranges(0, np.diff(find_run_offsets(smaller_component[order])))
                < pairs_per_component
            )
            selected = pairs[:, order[is_selected]]
            pairs = pairs[:, order[~is_selected]]
            matches = selected[:, are_similar(texts, selected)]
            union_pairs(roots, labels[matches])
            edges += zip(*matches.tolist())
            tiles.labels = labels = roots[labels]
            pairs_per_component *= 8
    return edges


def _node_weight() -> Column:
    return F.greatest("n_words", F.lit(_MIN_WORDS))


def _count_blocks(words: Column, block_words: int) -> Column:
    return F.ceil(words / block_words)


def _hash_partition_id(count: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(count))


def _all_partition_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _build_tile_rows(
    members: DataFrame, *partition_ids: Column | str, mark: int, label: str
) -> DataFrame:
    """Assign members to tiles. Nodes of a tile with the same ``label`` are already connected."""
    return members.select(
        F.xxhash64("bucket", *partition_ids).alias("tile"),
        F.lit(mark).cast("long").alias("mark"),
        F.col(label).alias("label"),
        *("table", "tables", "node"),
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Blocks form a tree, with bridge nodes replicated to the parent."""
    block = _hash_partition_id("blocks")
    is_bridge = (block > 0) & (
        F.pmod(F.xxhash64("node"), "size") < _SCOUTS * F.col("blocks")
    )
    target_blocks = F.when(is_bridge, F.array(block, F.shiftright(block, 1))).otherwise(
        F.array(block)
    )
    assigned = members.withColumn("block", F.explode(target_blocks))
    return _build_tile_rows(assigned, "block", mark=0, label="node")


def _build_cross_block_tiles(
    members: DataFrame, components: DataFrame, block_words: int
) -> DataFrame:
    """Pair each block with each group (``party``) of nodes outside the bucket's largest component."""
    joined = with_salt(members, "node").join(components, "node", "left")
    labelled = settle(joined.withColumn("class", F.coalesce("component", "node")))
    bucket_stats = (
        labelled.groupBy("bucket", "class")
        .agg(F.sum(_node_weight()).alias("words"), collect_salt_bitmap())
        .groupBy("bucket")
        .agg(
            F.max(F.struct("words", "class"))["class"].alias("largest"),
            _count_blocks(F.sum("words") - F.max("words"), block_words).alias(
                "parties"
            ),
            F.bit_or("_salts").alias("_salts"),
        )
    )
    unresolved = settle(
        labelled.join(
            replicate_by_salt(bucket_stats.filter("parties > 0")), ["bucket", "_salt"]
        )
    )
    block_rows = unresolved.withColumn(
        "party", F.explode(_all_partition_ids("parties"))
    )
    probe_rows = unresolved.filter("class != largest").withColumn(
        "block", F.explode(_all_partition_ids("blocks"))
    )
    return _build_tile_rows(
        block_rows, _hash_partition_id("blocks"), "party", mark=_HOST, label="class"
    ).union(
        _build_tile_rows(
            probe_rows,
            "block",
            _hash_partition_id("parties"),
            mark=_GUEST,
            label="class",
        )
    )


def _find_verified_edges(
    tiles: DataFrame, nodes: DataFrame, strategy: SimilarityStrategy
) -> DataFrame:
    sketches = nodes.select("node", "sketch")
    rows_per_pass = max(nodes.count(), _MIN_PASS_ROWS)
    schema = tiles.join(sketches, "node").schema.toDDL()
    candidates = _map_tiles(
        tiles,
        sketches,
        rows_per_pass,
        partial(_filter_candidate_rows, strategy.screen),
        schema,
    )
    candidate_nodes = prefilter_by_keys(
        nodes.select("node", "place"), candidates, "node"
    ).join(candidates, "node", "left_semi")
    texts = settle(strategy.with_texts(candidate_nodes).select("node", "text"))
    find_edges = partial(_find_spanning_edges, strategy.screen, strategy.span)
    return _map_tiles(
        candidates,
        texts,
        rows_per_pass / _SKETCHES_PER_TEXT,
        find_edges,
        "a long, b long",
    )


def _map_tiles(
    tiles: DataFrame,
    node_data: DataFrame,
    rows_per_pass: float,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Apply the kernel to whole tiles joined with node data. Each pass frees its shuffle files."""
    num_passes = max(ceil(tiles.count() / rows_per_pass), 1)
    chunks = (
        tiles.filter(F.pmod("tile", F.lit(num_passes)) == index)
        for index in range(num_passes)
    )
    results = [
        settle(map_groups(chunk.join(node_data, "node"), "tile", kernel, schema))
        for chunk in chunks
    ]
    return reduce(DataFrame.union, results)


class _Tiles:
    """A batch of whole tiles. Callers may add ``marks`` and merge ``labels`` during iteration."""

    def __init__(self, candidate_filter: CandidateFilter, rows: pa.RecordBatch):
        offsets = find_run_offsets(rows["tile"].to_numpy())
        sketch_bytes = text_bytes(rows["sketch"])[0]
        sizes = np.diff(offsets)
        self._screen = candidate_filter
        self._sketches = sketch_bytes.reshape(len(rows), -1)
        self._ends = offsets[1:].repeat(sizes)
        self._tables = rows["tables"].to_numpy()
        self._earlier_tables = (1 << rows["table"].to_numpy().astype(np.int64)) - 1
        self.marks, self.labels = (
            rows[name].to_numpy().copy() for name in ("mark", "label")
        )

        # Rows that match the tile's reference sketch in the same earlier table are compared there.
        is_large = sizes > _SMALL_TILE
        samples = offsets[:-1], (offsets[:-1] + offsets[1:]) // 2, offsets[1:] - 1
        first, middle, last = (self._sketches[sample[is_large]] for sample in samples)
        reference = np.where(first == middle, first, last).repeat(
            sizes[is_large], axis=0
        )
        in_large_tile = is_large.repeat(sizes)
        matched_tables = candidate_filter.meeting_tables(
            self._sketches[in_large_tile], reference
        )
        self.marks[in_large_tile] |= (
            matched_tables & self._earlier_tables[in_large_tile]
        )

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as row indices, each only in its first shared table."""
        for left, right in self._open_pairs():
            sketches = self._sketches.take(left, 0), self._sketches.take(right, 0)
            close = np.flatnonzero(self._screen.are_close(*sketches))
            shared = self._screen.shared_tables(*(side[close] for side in sketches))
            bucket_tables = self._tables[left[close]] & self._tables[right[close]]
            close = close[shared & -shared & bucket_tables != 0]
            yield left[close], right[close]

    def _open_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pair_counts = self._ends - np.arange(len(self._ends)) - 1
        prefiltered = self._sifted_pairs(np.flatnonzero(pair_counts > _FEW_PARTNERS))
        for pairs in chain(
            prefiltered,
            _iter_candidate_pairs(
                np.where(pair_counts > _FEW_PARTNERS, 0, pair_counts)
            ),
        ):
            for start in range(0, pairs.shape[1], _PAIRS_AT_ONCE):
                left, right = pairs[:, start : start + _PAIRS_AT_ONCE]
                is_eligible = self.marks[left] & self.marks[right] == 0
                is_eligible &= self.labels[left] != self.labels[right]
                is_eligible &= self._tables[left] & self._tables[right] != 0
                yield left[is_eligible], right[is_eligible]

    def _sifted_pairs(self, left_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Pair these rows with later rows of their tile that share a table but no mark or label."""
        for start, end in pairwise(
            find_run_offsets(
                self._ends[left_indices], left_indices // _ROWS_AT_ONCE
            ).tolist()
        ):
            first_row = left_indices[start]
            left = slice(first_row, first_row + end - start)
            right = slice(first_row, self._ends[first_row])
            is_eligible = self.marks[left, None] & self.marks[right] == 0
            is_eligible &= self.labels[left, None] != self.labels[right]
            is_eligible &= self._tables[left, None] & self._tables[right] != 0
            pairs = first_row + np.stack(
                np.divmod(np.flatnonzero(is_eligible), is_eligible.shape[1])
            )
            yield pairs.compress(pairs[0] < pairs[1], 1)


def _iter_candidate_pairs(pair_counts: np.ndarray) -> Iterator[np.ndarray]:
    """Pair each row ``i`` with the next ``pair_counts[i]`` rows."""
    for chunk in slice_by_size(pair_counts, _PAIRS_AT_ONCE):
        rows = np.arange(chunk.start, chunk.stop)
        yield np.stack(
            [
                rows.repeat(pair_counts[chunk]),
                concat_ranges(rows + 1, pair_counts[chunk]),
            ]
        )


def _filter_candidate_rows(
    candidate_filter: CandidateFilter, rows: pa.RecordBatch
) -> pa.RecordBatch:
    tiles = _Tiles(candidate_filter, rows)
    for pairs in tiles.close_pairs():
        tiles.marks[np.concatenate(pairs)] |= _INVOLVED
    return rows.filter(tiles.marks & _INVOLVED != 0)


def _find_spanning_edges(
    candidate_filter: CandidateFilter, find_edges: Callable, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return verified edges. Tiles in a batch share labels, so an edge in one prunes the others."""
    edges = find_edges(rows["text"], _Tiles(candidate_filter, rows))
    endpoints = rows["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})
