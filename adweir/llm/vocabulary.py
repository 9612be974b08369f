"""Encode a corpus as blocks of word ids, using a vocabulary sharded across machines.

Each block sends its distinct words to the vocabulary shards, which respond with their counts and
ids. Frequent words get small ids, and words with similar counts are grouped into frequency classes,
so a lookup table of a few hundred rows gives the frequency of any id.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.llm import parcels
from adweir.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs
from adweir.llm.columns import text_or_empty
from adweir.llm.parcels import (
    Message,
    to_record_batches,
    shuffle_and_apply,
    concat_messages,
    scatter,
)
from adweir.llm.runtime import (
    SLICE_BYTES,
    freeing_shuffles,
    map_batches,
    settle,
    split_text_batches,
)
from adweir.llm.words import split_on_space
from adweir.sources.files import HadoopFileSystem
from adweir.sources.workspace import new_scratch_dir, scratch_scope

# The id of the end-of-text token.
END = 0

_END_HASH = 0
_CLASSES_PER_DOUBLING = 8
# Reserved sender ids that aren't shards. A block's own message sorts before the shard responses.
_BLOCK_ITSELF, _TOTALS = -1, -2


class FrequencyClasses(NamedTuple):
    """The first id and the training word and token counts of each class, most frequent first."""

    classes: np.ndarray
    first_ids: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def unknown_id(self) -> int:
        """Return the id shared by all out-of-vocabulary words."""
        return int(self.first_ids[-1])

    def mean_counts(self, ids: np.ndarray) -> np.ndarray:
        """Estimate each word's count by its class mean: within 9%, and exact below 10."""
        return np.append(self.tokens / self.words, 0)[
            self.first_ids.searchsorted(ids, "right") - 1
        ]


class EncodedCorpus(NamedTuple):
    """A corpus encoded as word ids, with per-document statistics.

    ``blocks`` holds messages with the token ids, text lengths and each text's training flag.
    ``documents`` has the input ``row`` with a null text, its ``block``, its index in that block
    (``number``), ``n_tokens``, ``n_known``, and ``log_counts``, the sum of log10(count + 1) over
    its tokens.
    """

    blocks: DataFrame
    documents: DataFrame
    frequencies: FrequencyClasses


def encode_corpus(
    documents: DataFrame, training_filter: Column, block_tokens: int
) -> EncodedCorpus:
    """Encode texts as word ids: lowercase A-Z, split on ASCII whitespace and append ``END``."""
    spark = documents.sparkSession
    texts_df = documents.select(
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
        F.coalesce(training_filter, F.lit(False)).alias("learned"),
        text_or_empty(),
    )
    schema = StructType.fromDDL(f"kind string, {parcels.SCHEMA}, number long")
    schema.add("row", texts_df.schema["row"].dataType.toNullable())
    scratch_dir = new_scratch_dir(spark, "encoded-corpus")
    with scratch_scope(spark), freeing_shuffles(spark):
        tokenized_df = settle(
            map_batches(texts_df, partial(_split_into_blocks, block_tokens), schema)
        )
        word_lists_df = tokenized_df.filter("kind = 'words'")
        shards = (
            word_lists_df.agg(F.sum("number")).first()[0] or 0
        ) // block_tokens + 1
        requests_df = parcels.apply_without_shuffle(
            word_lists_df, partial(_build_lookup_requests, shards)
        )
        frequencies = _compute_frequency_classes(requests_df, shards)
        responses_df = shuffle_and_apply(
            requests_df, partial(_assign_word_ids, frequencies, shards)
        )
        tokens_df = tokenized_df.filter("kind = 'tokens'").select(*responses_df.columns)
        shuffle_and_apply(tokens_df.union(responses_df), _encode_block).write.parquet(
            f"{scratch_dir}/blocks"
        )
        rows_df = tokenized_df.filter("kind = 'row'").selectExpr(
            "row", "address AS block", "number"
        )
        rows_df.write.parquet(f"{scratch_dir}/rows")
    HadoopFileSystem(spark).remove_at_exit(scratch_dir)

    stored_df = spark.read.schema(parcels.SCHEMA).parquet(f"{scratch_dir}/blocks")
    totals_schema = (
        "block long, number long, n_tokens long, n_known long, log_counts double"
    )
    totals_df = parcels.apply_without_shuffle(
        stored_df.filter(F.col("sender") == _TOTALS), _unpack_text_totals, totals_schema
    )
    rows_df = spark.read.schema(rows_df.schema).parquet(f"{scratch_dir}/rows")
    blocks_df = stored_df.filter(F.col("sender") == _BLOCK_ITSELF)
    return EncodedCorpus(
        blocks_df, rows_df.join(totals_df, ["block", "number"]), frequencies
    )


def _split_into_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffer = []
    buffered_tokens = 0
    for batch in split_text_batches(batches, min(SLICE_BYTES, block_tokens)):
        words = split_on_space(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.hashes() | 1, words.bounds[1:], _END_HASH)
        buffer.append((batch.drop_columns("text").take(np.arange(len(batch))), tokens))
        buffered_tokens += len(tokens)
        if buffered_tokens >= block_tokens:
            yield from _build_block_rows(next(block_ids), *zip(*buffer))
            buffer, buffered_tokens = [], 0
    if buffer:
        yield from _build_block_rows(next(block_ids), *zip(*buffer))


def _build_block_rows(
    block: int, batches: tuple, hashes: tuple
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct words, its tokens as indices into them, and its input rows."""
    texts = pa.concat_batches(batches)
    tokens = np.concatenate(hashes)
    is_training = texts["learned"].to_numpy(zero_copy_only=False)
    lengths = np.diff(np.flatnonzero(tokens == _END_HASH), prepend=-1)
    encoded = pc.dictionary_encode(tokens)
    words, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    word_indices = ranks[encoded.indices.to_numpy()]
    counts = np.bincount(
        word_indices[is_training.repeat(lengths)], minlength=len(words)
    )

    def build_batch(
        kind: str, numbers: np.ndarray, row: pa.Array, *columns: np.ndarray
    ) -> pa.RecordBatch:
        shared_values = kind, block, _BLOCK_ITSELF, parcels.pack(columns)
        arrays = [
            *(pa.repeat(value, len(row)) for value in shared_values),
            numbers,
            row,
        ]
        return pa.record_batch(
            arrays, ["kind", "address", "sender", "payload", "number", "row"]
        )

    null_row = pa.nulls(1, texts["row"].type)
    yield build_batch("words", np.array([len(words)]), null_row, words, counts)
    yield build_batch(
        "tokens", np.array([len(tokens)]), null_row, word_indices, lengths, is_training
    )
    yield build_batch("row", np.arange(len(texts)), texts["row"])


def _build_lookup_requests(
    shards: int, block: int, lists: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    """Route words to shards by hash range, so that responses arrive in the block's word order."""
    words, counts = next(lists).columns
    shard_ids = (words.astype(np.uint64) >> 32) * shards >> 32
    return to_record_batches(scatter(shard_ids, block, [words, counts]))


def _aggregate_word_counts(
    requests: list[Message],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' counts and classes, and each requested word's index into them."""
    hashes, partial_counts = concat_messages(requests)
    words, word_indices = np.unique(hashes, return_inverse=True)
    counts = np.bincount(word_indices, partial_counts).astype(np.int64)
    log2_counts = np.where(words == _END_HASH, 64, np.log2(np.maximum(counts, 1)))
    return counts, -(log2_counts * _CLASSES_PER_DOUBLING).astype(np.int64), word_indices


def _compute_frequency_classes(requests_df: DataFrame, shards: int) -> FrequencyClasses:
    per_shard_df = shuffle_and_apply(
        requests_df, _compute_class_sizes, "class long, words long, tokens long"
    )
    totals_df = per_shard_df.groupBy("class").agg(
        F.max("words"), F.sum("words"), F.sum("tokens")
    )
    classes, max_shard_words, word_counts, token_counts = (
        np.array(sorted(totals_df.collect()), np.int64).reshape(-1, 4).T
    )
    return FrequencyClasses(
        classes,
        lengths_to_offsets(np.where(word_counts > 1, max_shard_words * shards, 1)),
        word_counts,
        token_counts,
    )


def _compute_class_sizes(
    shard: int, requests: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    counts, classes, _ = _aggregate_word_counts(list(requests))
    distinct_classes, class_indices, word_counts = np.unique(
        classes[counts > 0], return_inverse=True, return_counts=True
    )
    token_counts = np.bincount(class_indices, counts[counts > 0]).astype(np.int64)
    yield pa.record_batch(
        {"class": distinct_classes, "words": word_counts, "tokens": token_counts}
    )


def _assign_word_ids(
    frequencies: FrequencyClasses, shards: int, shard: int, messages: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    """Assign word ids, interleaved across shards within each class so no coordination is needed."""
    requests = list(messages)
    counts, classes, word_indices = _aggregate_word_counts(requests)
    known_indices = np.flatnonzero(counts)
    known_indices = known_indices[np.argsort(classes[known_indices], kind="stable")]
    class_indices = frequencies.classes.searchsorted(classes[known_indices])
    id_offsets = (concat_ranges(0, np.bincount(class_indices)) * shards + shard) * (
        frequencies.words[class_indices] > 1
    )
    ids = np.full(len(counts), frequencies.unknown_id())
    ids[known_indices] = frequencies.first_ids[class_indices] + id_offsets
    indices_by_block = np.split(
        word_indices,
        lengths_to_offsets([len(request.columns[0]) for request in requests])[1:-1],
    )
    return to_record_batches(
        Message(request.sender, shard, [ids[indices], counts[indices]])
        for request, indices in zip(requests, indices_by_block)
    )


def _encode_block(block: int, messages: Iterator[Message]) -> Iterator[pa.RecordBatch]:
    word_indices, lengths, is_training = next(messages).columns
    ids, counts = concat_messages(messages)
    offsets = lengths_to_offsets(lengths)
    known_counts = sum_runs((counts > 0)[word_indices], offsets)
    log_counts = sum_runs(np.log10(counts + 1)[word_indices], offsets, np.float64)
    encoded = Message(block, _BLOCK_ITSELF, [ids[word_indices], lengths, is_training])
    return to_record_batches(
        [
            encoded,
            Message(block, _TOTALS, [lengths, known_counts, log_counts.view(np.int64)]),
        ]
    )


def _unpack_text_totals(
    block: int, messages: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    lengths, known_counts, log_counts = np.array(next(messages).columns, np.int64)
    yield pa.record_batch(
        {
            "block": np.full(len(lengths), block),
            "number": np.arange(len(lengths)),
            "n_tokens": lengths,
            "n_known": known_counts,
            "log_counts": log_counts.view(np.float64),
        }
    )
