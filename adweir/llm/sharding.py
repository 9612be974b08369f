"""Assign records to weighted shards by rendezvous hashing, using built-in Spark functions.

Each (key, shard) pair is scored as ``weight / -ln(u)``, where ``u`` is a uniform hash of the pair,
and the key goes to the highest-scoring shard (Schindelhauer and Schomaker, "Weighted distributed
hash tables", 2005). Shard sizes are proportional to their weights. A score doesn't depend on the
other shards, so adding, removing or reweighting a shard only moves records into or out of it.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.llm.columns import pack_columns, unpack_columns
from adweir.llm.runtime import settle
from adweir.session import get_shuffle_partitions

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

_SEGMENTS_PER_TASK = 8
_MAX_SEGMENTS = 2**17
# A key is hot if its row count exceeds both this and twice the average segment size.
_MIN_HOT_KEY_ROWS = 1_000
# Identify a bucket of rows numbered by a single task; sorting by these columns gives slot order.
# The last two are 0 in segments without a hot key.
_BUCKET_COLUMNS = ["shard", "segment", "stretch", "salt"]


def shard_of(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so type widening has no effect."""
    entries = [
        {"shard": shard, "weight": weight}
        for shard, weight in _get_shard_weights(shards).items()
    ]
    candidates = F.from_json(
        F.lit(json.dumps(entries)), "array<struct<shard:int,weight:double>>"
    )

    def score_shard(candidate: Column) -> Column:
        hash_value = F.shiftrightunsigned(
            F.xxhash64(_key_as_string(key), candidate.shard), 12
        )
        score = candidate.weight / -F.ln((hash_value + 0.5) / 2**52)
        return F.struct(score.alias("height"), candidate.shard.alias("shard"))

    return F.array_max(F.transform(candidates, score_shard)).shard


def assign_shards(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. To avoid
    loading a whole shard into one task, shards are split into segments by that hash, and slot
    offsets are computed from the segment sizes. Hot keys are salted across several tasks, which
    doesn't affect the result.

    Rows with equal keys, including null, get the same shard and consecutive slots in arbitrary
    order. Document text is not used. Empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are overwritten.
    """
    num_segments = min(
        _SEGMENTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SEGMENTS
    )
    segment_bits = max(
        1, (num_segments // len(_get_shard_weights(shards))).bit_length()
    )
    sharded_df = pack_columns(
        df,
        shard_of(key, shards).alias("shard"),
        F.xxhash64(_key_as_string(key)).alias("draw"),
        _key_as_string(key).alias("key"),
    ).withColumn("segment", F.shiftright("draw", 64 - segment_bits))
    bucketed_df, sizes_df = _assign_buckets(sharded_df, num_segments)

    shard_window = Window.partitionBy("shard").orderBy(*_BUCKET_COLUMNS[1:])
    offsets_df = sizes_df.withColumn(
        "offset", F.sum("count").over(shard_window) - F.col("count")
    )
    bucket_window = Window.partitionBy(*_BUCKET_COLUMNS).orderBy("draw", "key")
    # Safe to broadcast: one row per bucket, at most 4 * _MAX_SEGMENTS plus twice the shard count.
    numbered_df = bucketed_df.join(F.broadcast(offsets_df), _BUCKET_COLUMNS).withColumn(
        "slot", F.col("offset") + F.row_number().over(bucket_window) - 1
    )
    return unpack_columns(numbered_df, ["shard", "slot"])


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _assign_buckets(
    sharded_df: DataFrame, num_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their bucket columns, and the row ``count`` of each bucket."""
    bucketed_df = sharded_df.withColumns({"stretch": F.lit(0), "salt": F.lit(0)})
    sizes_df = settle(bucketed_df.groupBy(*_BUCKET_COLUMNS).count())
    total_rows, max_bucket_size = (
        sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    threshold = max(math.ceil(2 * total_rows / num_segments), _MIN_HOT_KEY_ROWS)
    if max_bucket_size <= threshold:
        return bucketed_df, sizes_df
    bucketed_df = _salt_hot_keys(sharded_df, threshold)
    return bucketed_df, bucketed_df.groupBy(*_BUCKET_COLUMNS).count()


def _salt_hot_keys(sharded_df: DataFrame, threshold: int) -> DataFrame:
    """Salt keys that have more than ``threshold`` rows.

    Each segment is split into hash ranges, indexed by ``stretch``. Odd ranges hold one hot key.
    """
    salt_entry = F.struct("draw", F.ceil(F.col("count") / threshold))
    hot_keys_df = (
        sharded_df.groupBy("segment", "draw").count().filter(F.col("count") > threshold)
    )
    salt_map_df = hot_keys_df.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(salt_entry)).alias("hot")
    )

    num_salts = F.try_element_at("hot", "draw")
    num_preceding = F.array_size(
        F.filter(F.map_keys("hot"), lambda key_hash: key_hash < F.col("draw"))
    )
    range_index = F.coalesce(
        2 * num_preceding + num_salts.isNotNull().cast("int"), F.lit(0)
    )
    # Safe to broadcast: there are fewer than _MAX_SEGMENTS / 2 hot keys.
    ranged_df = sharded_df.join(
        F.broadcast(settle(salt_map_df)), "segment", "left"
    ).withColumn("stretch", range_index)

    # Duplicate rows differ only by read position, so materialize the salts to keep them stable.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    salted_df = settle(
        ranged_df.filter(num_salts.isNotNull()).withColumn("salt", salt).drop("hot")
    )
    unsalted_df = (
        ranged_df.filter(num_salts.isNull()).withColumn("salt", F.lit(0)).drop("hot")
    )
    return unsalted_df.unionByName(salted_df)


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return weights


def _key_as_string(key: Column | str) -> Column:
    return (F.col(key) if isinstance(key, str) else key).cast("string")
