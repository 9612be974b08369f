"""Bloom filters stored as tables of 64-bit words, so Spark can build and probe them with joins.

Each key sets six bits in a single word. At four keys per word, a filter uses two bytes per key and
has a false positive rate of about 0.4%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# Below the minimum, Spark can broadcast the keys directly. The upper bounds keep the broadcast
# under 100 MB and the false positive rate under one third.
_MIN_KEYS, _MAX_KEYS = 200_000, 32_000_000
_MAX_BROADCAST_WORDS = 2**21


def get_filter_size(num_keys: int) -> int:
    """Return the filter size, in 64-bit words, for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_WORD + 1


def build_filter(rows: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter with one row per non-zero word: its ``word`` index and its ``bits``."""
    return rows.groupBy(word_index(key, num_words).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def word_index(key: str, num_words: int) -> Column:
    """Return the ``word`` index that a key hashes to, used as the join key for the filter."""
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def might_contain(key: str) -> Column:
    """Test whether a row's key may be in the filter, after joining on ``word``. Never null."""
    return F.col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))


def possible_matches(
    stored: DataFrame, batch: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Return all ``stored`` rows whose key is in ``batch``, usually with few false positives.

    Use this before an exact join to avoid shuffling a large history table when the batch is too
    large to broadcast but its Bloom filter isn't. For other batch sizes, ``stored`` is returned
    unchanged. Pass the batch's ``row_count``, or an upper bound, to skip counting it.
    """
    num_keys = batch.count() if row_count is None else row_count
    if not _MIN_KEYS <= num_keys <= _MAX_KEYS:
        return stored
    num_words = min(get_filter_size(num_keys), _MAX_BROADCAST_WORDS)
    bloom = F.broadcast(build_filter(batch, key, num_words))
    return stored.join(
        bloom,
        (word_index(key, num_words) == F.col("word")) & might_contain(key),
        "left_semi",
    )


def semi_join_on_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact, null-safe semi join of ``stored`` against a materialized ``batch``."""
    join_key = F.struct(*keys).alias("_key")
    batch_keys = batch.select(join_key)
    candidates = possible_matches(stored.select("*", join_key), batch_keys, "_key")
    return candidates.join(batch_keys, "_key", "left_semi").drop("_key")


def _bit_mask(key: str) -> Column:
    """Build the key's 64-bit mask, using 6-bit slices of a second hash as bit positions."""
    positions = [
        f"shiftright(xxhash64(1, {key}), {6 * index}) & 63"
        for index in range(_BITS_PER_KEY)
    ]
    return F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in positions)
    )
