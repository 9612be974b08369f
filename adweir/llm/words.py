"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adweir.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_NOT_WHITE = bytes(byte not in WHITE_SPACE for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word byte spans in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary array. The inverse of :func:`text_bytes`."""
    buffers = (values.itemsize * offsets).astype(np.int32), values.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def translate(data: np.ndarray, table: bytes, dtype: type = np.uint8) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), dtype)


def split_on_space(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them."""
    data, offsets = text_bytes(texts)
    return _build_word_spans(data, translate(data, _NOT_WHITE, bool), offsets, offsets)


def split_lines(texts: pa.Array) -> Words:
    """Split texts on newlines, returning one span per non-empty line."""
    data, offsets = text_bytes(texts)
    return _build_word_spans(data, data != ord("\n"), offsets, offsets)


def split_normalized(texts: pa.Array) -> Words:
    """Lowercase and split on whitespace and punctuation. Each ideograph or kana starts a word."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    in_word = translate(data, _NOT_PUNCTUATION, bool)
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK
    # punctuation, and E3 to E9 for kana and ideographs.
    symbols = np.flatnonzero(data == 0xC2)
    lead_idx = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    punctuation = lead_idx[(data[lead_idx] <= 0xE3) & (data[lead_idx + 1] == 0x80)]
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return _build_word_spans(
        data, in_word, offsets, np.append(offsets, lead_idx[data[lead_idx] >= 0xE3])
    )


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded uint64 at every byte offset of ``data``, including the end offset."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    windows = read_uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, extra_chunk_counts)
    offset = concat_ranges(1, extra_chunk_counts) << 3
    chunks = (
        windows[starts[span] + offset]
        & _PREFIX_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    chunks = mix64(chunks + offset.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        chunks, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at the given offsets from each word, ignoring text boundaries."""
    factors = mix64(np.array(offsets, np.uint64) + GOLDEN_GAMMA) | np.uint64(1)
    combined = np.zeros(len(hashes), np.uint64)
    for offset, factor in zip(offsets, factors):
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted * factor
    return combined


def _build_word_spans(
    data: np.ndarray, in_word: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[split_points] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
