"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to lower-case words without punctuation. Two lines are linked if their edit
similarity, 1 - distance / max length, is at least 0.8. Only the first occurrence in each connected
component is kept.

A pair is a candidate if its SimHashes differ in at most four bits, or if it shares one of 53 bands
of n-gram MinHashes. Candidates are verified, so there are no false positives. A pair can be missed
if its edits are so numerous and evenly spread that few n-grams remain intact.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    owners,
    concat_ranges,
    sum_runs,
)
from adweir.llm.columns import (
    join_texts,
    prefilter_by_keys,
    pack_columns,
    record_key,
    get_column_type,
    unpack_columns,
    text_or_empty,
)
from adweir.llm.edit_distance import are_within_distance
from adweir.llm.gram_bands import (
    NUM_BANDS,
    are_signatures_similar,
    assign_band_buckets,
    compute_ngram_signatures,
    keep_first_used_half,
    find_matching_bands,
)
from adweir.llm.linking import (
    BLOCK_WORDS,
    SimilarityStrategy,
    find_similar_components,
    span_in_waves,
    with_blocks,
)
from adweir.llm.runtime import map_texts, settle, materialize_result, iter_text_slices
from adweir.llm.simhash import (
    MAX_GROUP_SIZE,
    bucket_similar_fingerprints,
    compute_simhashes,
)
from adweir.llm.totals import (
    replicate_by_salt,
    collect_salt_bitmap,
    with_group_totals,
    with_salt,
)
from adweir.llm.words import Words, split_normalized

MAX_DISTANCE = 4
MIN_SIMILARITY = 0.8

# Byte layout of a sketch: SimHash, character count, n-gram signature.
_SIMHASH = slice(0, 8)
_LENGTH = slice(8, 12)
_SIGNATURE = slice(12, None)


def drop_repeated_lines(
    documents: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    max_group: int = MAX_GROUP_SIZE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last), text hash and line number.
    Lines whose SimHashes are within ``max_distance`` are always compared, and the bands are tuned
    for a similarity of at least 0.8. ``max_group`` and ``block_words`` limit the data held per
    task and don't affect the result.

    Lines are split on ``\\n`` and may be of any length. Lines with no words are always kept. Null
    text stays null and has zero lines. A document that loses every line is kept with empty text.
    Rows with the same id and text are deduplicated. The three result columns overwrite input
    columns of the same name, and empty input yields empty output.
    """
    strategy = SimilarityStrategy(
        partial(_assign_buckets, max_distance, min_similarity, max_group),
        _FingerprintFilter(max_distance, min_similarity),
        partial(_join_lines, documents),
        partial(span_in_waves, partial(_are_similar, min_similarity)),
    )

    def find_duplicate_lines() -> DataFrame:
        lines = settle(_index_lines(documents, min_similarity))
        near_duplicates = _find_near_duplicates(
            lines.filter("node IS NOT NULL"), strategy, block_words
        )
        positions = lines.filter("node IS NULL").select("place").union(near_duplicates)
        return positions.groupBy("place.record").agg(
            F.collect_set("place.line").alias("removed")
        )

    duplicate_lines = materialize_result(documents.sparkSession, find_duplicate_lines)
    unique_documents = pack_columns(documents, record_key()).dropDuplicates(["record"])
    return _remove_marked_lines(
        unique_documents.join(duplicate_lines, "record", "left")
    )


def normalize_lines(lines: pa.Array) -> list[str]:
    """Return each line's normalised words joined by single spaces."""
    encoded, offsets = _encode_words(split_normalized(lines))
    data = encoded.tobytes()
    return [data[start:end][:-1].decode() for start, end in pairwise(offsets.tolist())]


def _encode_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of space-terminated words and the line offsets into it."""
    lengths = words.ends - words.starts + 1
    # The space overwrites the byte after a word, or is inserted if another word starts there.
    gap_sizes = np.append(words.starts, len(words.data) + 1) - np.append(
        0, words.ends + 1
    )
    data = np.append(words.data, np.uint8(0))
    adjacent_ends = words.ends[gap_sizes[1:] < 0]
    data = np.insert(data, adjacent_ends, 0) if len(adjacent_ends) else data
    gaps = np.flatnonzero(gap_sizes > 0)
    offsets = lengths_to_offsets(lengths)
    encoded = np.delete(
        data,
        concat_ranges(
            offsets[gaps] + lengths_to_offsets(gap_sizes[gaps])[:-1], gap_sizes[gaps]
        ),
    )
    encoded[offsets[1:] - 1] = ord(" ")
    return encoded, offsets[words.bounds]


def _index_lines(documents: DataFrame, min_similarity: float) -> DataFrame:
    """Index lines by ``place``. Among exact duplicates, only the first has ``node`` and a sketch."""
    sort_keys = F.col("record.doc_id").isNull().alias("lacks_id"), "record"
    texts = documents.select(record_key(), text_or_empty()).sortWithinPartitions(
        *sort_keys
    )
    fields = "line long, digest long, sketch binary, simhash long, n_words long"
    schema = f"record {get_column_type(texts, 'record')}, {fields}"
    sketch_fn = partial(_sketch_batch, min_similarity)
    lines = map_texts(
        texts.withColumn("identity", F.xxhash64(*sort_keys)), sketch_fn, schema
    )

    # Salt known duplicates to avoid skew: a frequent line sends only one row per slice to its task.
    subkey = F.when(F.isnull("sketch"), F.xxhash64("place")).otherwise(
        F.xxhash64("sketch")
    )
    window = Window.partitionBy("digest", "check").orderBy("place")
    ranked = (
        lines.withColumn("place", F.struct(*sort_keys, "line"))
        .withColumn("check", subkey)
        .withColumns(
            {"number": F.row_number().over(window), "rank": F.rank().over(window)}
        )
        .filter("number = rank")
    )
    is_first = F.isnotnull("sketch") & (F.col("number") == 1)
    sketch_cols = (
        F.when(is_first, F.col(name)).alias(name)
        for name in ("sketch", "simhash", "n_words")
    )
    node_id = F.when(is_first, F.monotonically_increasing_id()).alias("node")
    return ranked.select("place", node_id, *sketch_cols)


def _sketch_batch(min_similarity: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sketch the lines of a sorted batch. Duplicates of its earlier lines get a null sketch."""
    batch = batch.filter(mark_run_starts(batch["identity"].to_numpy()))
    lines = pc.split_pattern(batch["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    words = split_normalized(lines.flatten())
    hashes = words.hashes()
    word_counts = words.counts()
    nonempty = np.flatnonzero(word_counts)
    positional_hashes = mix64(
        hashes + concat_ranges(0, word_counts).view(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)
    digests = sum_runs(positional_hashes, words.bounds)[nonempty]
    simhashes = compute_simhashes(words, hashes)
    encoded, offsets = _encode_words(words)
    offsets = np.unique(offsets)
    lengths = (
        np.diff(offsets - np.flatnonzero(encoded & 0xC0 == 0x80).searchsorted(offsets))
        - 1
    )
    header = [
        field[:, None].view(np.uint8) for field in (simhashes, lengths.astype(np.int32))
    ]
    packed = np.hstack(
        [*header, compute_ngram_signatures(encoded, offsets, lengths, min_similarity)]
    )

    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    is_new = (packed != packed[first_indices[inverse]]).any(axis=1)
    is_new[first_indices] = True
    buffers = [
        pa.py_buffer(np.packbits(is_new, bitorder="little")),
        pa.py_buffer(packed.tobytes()),
    ]
    sketches = pa.Array.from_buffers(pa.binary(packed.shape[1]), len(nonempty), buffers)
    return pa.record_batch(
        {
            "record": batch["record"].take(owners(line_counts)[nonempty]),
            "line": concat_ranges(0, line_counts)[nonempty],
            "digest": digests,
            "sketch": sketches.cast(pa.binary()),
            "simhash": simhashes.view(np.int64),
            "n_words": word_counts[nonempty],
        }
    )


def _find_near_duplicates(
    nodes: DataFrame, strategy: SimilarityStrategy, block_words: int
) -> DataFrame:
    """Return the ``place`` of every node except the first in each connected component."""
    components = find_similar_components(nodes, strategy, block_words)
    members = settle(
        _join_prefiltered(components, nodes.select("node", "place"), "node")
    )
    with_leader = with_group_totals(
        members, "component", {"leader": F.min("place")}, spread_by="node"
    )
    return with_leader.filter("place != leader").select("place")


def _assign_buckets(
    max_distance: int,
    min_similarity: float,
    max_group: int,
    nodes: DataFrame,
    block_words: int,
) -> DataFrame:
    """Assign LSH buckets, using one table per band plus one for equal or similar SimHashes."""
    signature = F.substr("sketch", F.lit(_SIGNATURE.start + 1)).alias("signature")
    length = F.substring(
        "sketch", _LENGTH.start + 1, _LENGTH.stop - _LENGTH.start
    ).alias("length")
    signatures = nodes.select("node", length, signature)
    small_buckets, hot_buckets = assign_band_buckets(
        signatures, merged=True, min_ratio=min_similarity
    )
    hot_buckets = _join_prefiltered(
        hot_buckets, nodes.select("node", "n_words"), "node"
    )

    lines = with_salt(nodes.select("node", "n_words", "simhash"), "node")
    simhashes = settle(
        lines.groupBy("simhash").agg(F.count("*").alias("lines"), collect_salt_bitmap())
    )
    near_matches = settle(
        bucket_similar_fingerprints(simhashes, max_distance, max_group)
        .drop("table")
        .distinct()
    )
    exact_matches = simhashes.filter("lines > 1").selectExpr("*", "simhash AS bucket")
    buckets = settle(
        _join_prefiltered(near_matches, simhashes, "simhash").unionByName(exact_matches)
    )
    members = (
        prefilter_by_keys(lines, buckets, "simhash")
        .join(replicate_by_salt(buckets), ["simhash", "_salt"])
        .withColumns({"table": F.lit(NUM_BANDS), "tables": F.lit(1 << NUM_BANDS)})
    )
    unbounded = settle(members.select(*hot_buckets.columns).union(hot_buckets))
    single_block = small_buckets.withColumn("blocks", F.lit(1))
    return with_blocks(unbounded, block_words).unionByName(
        single_block, allowMissingColumns=True
    )


def _join_prefiltered(
    small_df: DataFrame, large_df: DataFrame, join_key: str
) -> DataFrame:
    return small_df.join(prefilter_by_keys(large_df, small_df, join_key), join_key)


def _join_lines(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up the text of the ``wanted`` lines, joining and splitting each document only once."""
    line_refs = F.collect_list(F.struct("node", "place.line")).alias("wanted")
    by_document = wanted.groupBy("place.record").agg(line_refs)
    lookup_sql = (
        "transform(wanted, w -> struct(w.node AS node, lines[int(w.line)] AS text))"
    )
    selected_lines = F.expr(
        f"transform(array(split(text, '\\n')), lines -> {lookup_sql})[0]"
    )
    return join_texts(by_document, documents).select(F.inline(selected_lines))


def _remove_marked_lines(df: DataFrame) -> DataFrame:
    text = F.col("row.text")
    removed = F.col("removed")

    def filter_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed.cast("array<int>")
        )
        filtered_text = F.array_join(
            F.transform(kept_indices, lambda index: lines[index]), "\n"
        )
        return F.struct(filtered_text.alias("text"), F.size(lines).alias("lines"))

    filtered = F.transform(F.array(F.split(text, "\n")), filter_lines)[0]
    num_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    unchanged = F.struct(text.alias("text"), (num_newlines + 1).alias("lines"))
    result = F.when(removed.isNull(), unchanged).otherwise(filtered)
    # A generator is evaluated once, whereas selecting two struct fields could split the text twice.
    df = df.select("*", F.inline(F.array(result)))
    output_cols = {
        "text": F.col("text"),
        "n_lines": F.coalesce("lines", F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    }
    return unpack_columns(df.withColumns(output_cols), list(output_cols))


def _compute_edit_limits(min_similarity: float, max_lengths: np.ndarray) -> np.ndarray:
    return ((1 - min_similarity + 1e-12) * max_lengths).astype(np.int64)


def _are_similar(
    min_similarity: float, lines: pa.Array, pairs: np.ndarray
) -> np.ndarray:
    line_indices, pairs = np.unique(pairs, return_inverse=True)
    lines = lines.take(line_indices)
    normalized = [
        line
        for chunk in iter_text_slices(lines)
        for line in normalize_lines(lines[chunk])
    ]
    limits = _compute_edit_limits(
        min_similarity, np.array(list(map(len, normalized)))[pairs].max(axis=0)
    )
    return are_within_distance(
        [(normalized[a], normalized[b]) for a, b in zip(*pairs.tolist())], limits
    )


class _FingerprintFilter:
    def __init__(self, max_distance: int, min_similarity: float):
        self._max_distance = max_distance
        self._min_similarity = min_similarity

    def shared_tables(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return shared-table bitmasks. The last table, SimHash, handles pairs sharing no band."""
        return (
            find_matching_bands(left[:, _SIGNATURE], right[:, _SIGNATURE])
            | 1 << NUM_BANDS
        )

    def meeting_tables(self, sketches: np.ndarray, reference: np.ndarray) -> np.ndarray:
        return find_matching_bands(
            sketches[:, _SIGNATURE], keep_first_used_half(reference[:, _SIGNATURE])
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs with similar sketches, unless their length difference exceeds the edit limit."""
        left_len, right_len = (
            side[:, _LENGTH].view(np.int32).ravel() for side in (left, right)
        )
        length_ok = abs(left_len - right_len) <= _compute_edit_limits(
            self._min_similarity, np.maximum(left_len, right_len)
        )
        differing_bits = left[:, _SIMHASH].view(np.uint64) ^ right[:, _SIMHASH].view(
            np.uint64
        )
        simhash_ok = np.bitwise_count(differing_bits).ravel() <= self._max_distance
        return length_ok & (
            simhash_ok
            | are_signatures_similar(left[:, _SIGNATURE], right[:, _SIGNATURE])
        )
