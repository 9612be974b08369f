"""Shuffle integer columns as compressed messages to avoid Spark's per-row overhead.

Each task sends one message per destination address it has data for, which avoids row-count skew.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adweir.llm.arrays import find_run_offsets
from adweir.llm.runtime import SLICE_BYTES, map_batches

SCHEMA = "address long, sender long, payload binary"

_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
)
_COLUMN_HEADER = struct.Struct("<IB")
_PLANE_HEADER = struct.Struct("<I")


class Message(NamedTuple):
    """Integer columns sent to one address. The columns may differ in length."""

    address: int
    sender: int
    columns: Sequence[np.ndarray]


Handler = Callable[[int, Iterator[Message]], Iterable[pa.RecordBatch]]


def shuffle_and_apply(
    messages_df: DataFrame, handler: Handler, schema: str = SCHEMA
) -> DataFrame:
    """Shuffle and call ``handler`` once per address, streaming its messages in sender order."""
    sorted_df = messages_df.repartition("address").sortWithinPartitions(
        "address", "sender"
    )
    return apply_without_shuffle(sorted_df, handler, schema)


def apply_without_shuffle(
    messages_df: DataFrame, handler: Handler, schema: str = SCHEMA
) -> DataFrame:
    """Like :func:`shuffle_and_apply` without the shuffle, for messages with unique addresses."""
    return map_batches(
        messages_df.select(*_ARROW_SCHEMA.names),
        partial(_dispatch_messages, handler),
        schema,
    )


def scatter(
    addresses: np.ndarray, sender: int, columns: Sequence[np.ndarray]
) -> Iterator[Message]:
    """Split rows into one message per address. The rows must be sorted by address."""
    for start, end in pairwise(find_run_offsets(addresses).tolist()):
        yield Message(
            int(addresses[start]), sender, [column[start:end] for column in columns]
        )


def concat_messages(messages: Iterable[Message]) -> list[np.ndarray]:
    """Concatenate each column across messages."""
    return [
        np.concatenate(parts)
        for parts in zip(*(message.columns for message in messages))
    ]


def buffer_messages(
    messages: Iterable[Message], min_rows: int
) -> Iterator[list[Message]]:
    """Group messages into batches of at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for message in messages:
        buffer.append(message)
        buffered_rows += len(message.columns[0])
        if buffered_rows >= min_rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer


def to_record_batches(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    """Serialize messages into record batches matching ``SCHEMA``."""
    rows, batch_bytes = [], 0
    for address, sender, columns in messages:
        rows.append({"address": address, "sender": sender, "payload": pack(columns)})
        batch_bytes += len(rows[-1]["payload"])
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress each byte plane separately, as high bytes compress far better than low bytes."""
    codec, parts = pa.Codec("zstd", 1), []
    for column in columns:
        unsigned = column.astype("<u8")
        width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
        parts.append(_COLUMN_HEADER.pack(len(column), width))
        for position in range(width):
            plane = codec.compress(
                unsigned.view(np.uint8)[position::8].copy(), asbytes=True
            )
            parts += [_PLANE_HEADER.pack(len(plane)), plane]
    return b"".join(parts)


def unpack(payload: pa.Buffer | bytes) -> list[np.ndarray]:
    """Decode each packed column as int32 if its values fit in three bytes, otherwise as int64."""
    codec = pa.Codec("zstd")
    reader = pa.BufferReader(payload)
    columns = []
    while header := reader.read(_COLUMN_HEADER.size):
        length, width = _COLUMN_HEADER.unpack(header)
        item_size = 4 if width < 4 else 8
        columns.append(np.zeros(length, f"<i{item_size}"))
        for position in range(width):
            (size,) = _PLANE_HEADER.unpack(reader.read(_PLANE_HEADER.size))
            plane = codec.decompress(reader.read_buffer(size), length)
            columns[-1].view(np.uint8)[position::item_size] = np.frombuffer(
                plane, np.uint8
            )
    return columns


def _dispatch_messages(
    handler: Handler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    messages = (
        Message(address.as_py(), sender.as_py(), unpack(payload.as_buffer()))
        for batch in batches
        for address, sender, payload in zip(*batch.columns)
    )
    for address, group in groupby(messages, attrgetter("address")):
        yield from handler(address, group)
    pa.default_memory_pool().release_unused()
