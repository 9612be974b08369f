"""Compute exact byte-level BPE token counts using transducers compiled from a tokenizer file.

Texts are split into 128-byte chunks that are processed in parallel. One transducer marks pre-token
(piece) boundaries and a second emits token counts; for each, a prefix scan composes the chunks'
state maps. Tokens are never materialized, and no shuffle is needed.
"""

import hashlib
import json
import os
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from adweir.llm import piece_transducer as pieces
from adweir.llm.arrays import lengths_to_offsets
from adweir.llm.columns import pack_columns, unpack_columns, text_or_empty
from adweir.llm.merge_transducer import CONTINUATION_FLAG, MergeTransducer
from adweir.llm.runtime import make_text_udf
from adweir.llm.state_scan import START, scan, transduce
from adweir.llm.words import text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK, _CHUNKS_AT_ONCE = 128, 1 << 15
_SLICE_BYTES = 2 << 20
# Workers clear their compiled transitions above this limit to bound memory usage.
_MAX_TRANSITIONS = 1_300_000

# Tokenizer files map these bytes to the same code points, and all others to U+0100 onward.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

_transducer_cache: dict[str, MergeTransducer] = {}


class Vocabulary(NamedTuple):
    """The parts of a tokenizer file needed to count tokens."""

    digest: str
    merges: list[tuple[bytes, bytes]]
    specials: list[bytes]


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of ``text`` according to a ``tokenizer.json``.

    The file is only read on the driver, by default from the ``TOKENIZER_DIR`` directory. No special
    tokens are added, and any that appear in the text count as one token each.

    Null and empty texts have 0 tokens. Rows are counted independently, including duplicates. Empty
    input gives empty output. An existing ``n_tokens`` column is overwritten.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))
    count_udf = make_text_udf(
        spark, partial(_count_on_worker, vocabulary), "long", _SLICE_BYTES
    )
    return unpack_columns(
        pack_columns(documents, count_udf(text_or_empty()).alias("n_tokens")),
        ["n_tokens"],
    )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer, rejecting configurations the transducers would miscount."""
    with open(path, "rb") as file:
        content = file.read()
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_decoder = dict(enumerate(unprintable, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    special_tokens = [token["content"].encode() for token in added_tokens]
    return Vocabulary(hashlib.sha256(content).hexdigest(), merges, special_tokens)


def count_batch_tokens(
    transducer: MergeTransducer, special_tokens: Sequence[bytes], texts: pa.Array
) -> np.ndarray:
    """Return the token count of each text in a non-empty batch."""
    data, last_chunks = _pad_texts(texts, special_tokens)
    is_char_start = (data & 0xC0) != 0x80
    char_classes = pieces.classify_characters(data, is_char_start)
    boundary_flags = transduce(pieces.step, _split_into_chunks(char_classes)).T.ravel()[
        : len(char_classes)
    ]
    is_piece_start = boundary_flags & pieces.CUT_HERE != 0
    is_piece_start[:-1] |= boundary_flags[1:] & pieces.CUT_BEFORE != 0

    is_continuation = np.ones(len(data), bool)
    is_continuation[is_char_start] = ~is_piece_start
    totals = _cumulative_token_counts(
        transducer,
        _split_into_chunks(data + is_continuation * np.uint16(CONTINUATION_FLAG)),
    )
    return np.diff(totals[last_chunks], prepend=0)


def _cumulative_token_counts(
    transducer: MergeTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk.

    Very large inputs take several scans, which overlap by one chunk.
    """
    counts, state = [], START
    for offset in range(0, chunks.shape[1], _CHUNKS_AT_ONCE):
        if len(transducer) > _MAX_TRANSITIONS:
            state = transducer.forget(state)
        entry_states, totals = scan(
            transducer.step, chunks[:, offset : offset + _CHUNKS_AT_ONCE + 1], state
        )
        counts.append(np.diff(totals[:_CHUNKS_AT_ONCE], prepend=0))
        state = entry_states[-1]
    return np.concatenate(counts).cumsum()


def _count_on_worker(broadcast: Broadcast, texts: pa.Array) -> pa.Array:
    vocabulary = broadcast.value
    if vocabulary.digest not in _transducer_cache:
        _transducer_cache.clear()
        _transducer_cache[vocabulary.digest] = MergeTransducer(vocabulary.merges)
    return pa.array(
        count_batch_tokens(
            _transducer_cache[vocabulary.digest], vocabulary.specials, texts
        )
    )


def _pad_texts(
    texts: pa.Array, special_tokens: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to a chunk boundary and return the bytes and each text's last chunk index."""
    texts = texts.cast(pa.large_binary())
    if special_tokens:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        pattern = "|".join(
            "".join(f"\\x{byte:02x}" for byte in token) for token in longest_first
        )
        texts = pc.replace_substring_regex(texts, pattern, bytes([pieces.SPECIAL]))
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    chunk_counts = lengths // _CHUNK + 1
    run_lengths = np.column_stack([lengths, chunk_counts * _CHUNK - lengths]).ravel()
    padded = np.full(chunk_counts.sum() * _CHUNK, pieces.PADDING, np.uint8)
    padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = data
    return padded, lengths_to_offsets(chunk_counts)[1:] - 1


def _split_into_chunks(symbols: np.ndarray) -> np.ndarray:
    """Reshape symbols into one column per chunk, zero-padding the last chunk."""
    padded = np.pad(symbols, (0, -len(symbols) % _CHUNK))
    return np.ascontiguousarray(padded.reshape(-1, _CHUNK).T)
