"""Helpers for reading documents and appending results, regardless of other input columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.runtime import settle
from adweir.operators.bloom import possible_matches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_KEYS = 200_000


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        "text"
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def record_key(*extra_cols: str) -> Column:
    """Build the join key for results: ``doc_id`` and a hash of the text and any extra columns.

    The key is never null, and distinguishes documents even if their ids are equal or missing.
    """
    # Declared nullable to match stored keys. A join would otherwise cast the key and shuffle again.
    content_hash = F.try_add(F.xxhash64("text", *extra_cols), F.lit(0))
    return F.struct("doc_id", content_hash.alias("content")).alias("record")


def join_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the full document ``text`` onto ``df`` by its ``record`` key."""
    df = settle(df)
    texts = prefilter_by_keys(documents.select(record_key(), "text"), df, "record")
    return df.join(
        texts.dropDuplicates(["record"]).select("record", text_or_empty()), "record"
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a superset of the rows that join with the materialized ``lookup_df``.

    Other rows skip the shuffle as long as the keys, or a Bloom filter of them, can be broadcast.
    """
    keys = lookup_df.select(key)
    if (count := lookup_df.count()) <= _MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), key, "left_semi")
    return possible_matches(df, keys, key, count)


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type for use in a schema string."""
    return df.schema[name].dataType.simpleString()


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, results: Sequence[str] = ()) -> DataFrame:
    """Undo :func:`pack_columns` and append results, replacing input columns of the same name."""
    result_names = {name.lower() for name in results}
    retained = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in retained), *results)


def with_fields(df: DataFrame, results: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing input columns of the same name."""
    packed_df = pack_columns(df, results.alias("results")).select("row", "results.*")
    return unpack_columns(packed_df, packed_df.columns[1:])
