"""Skew-resistant running aggregates that avoid processing a hot key or a whole table in one task.

A plain window sorts each key in one task. Here an oversized key is range-partitioned into
consecutive *slices*. Each slice is aggregated independently and combined with the total of the
preceding slices. Slice boundaries come from a small sample and only affect load balance: results
are exact.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adweir.functions.times import to_micros
from adweir.session import get_shuffle_partitions

# Slices with fewer rows than this setting would cost more in Spark job overhead than they save.
MIN_SLICE_SETTING = "spark.adweir.minSliceRows"
_MIN_SLICE_DEFAULT = "100000"

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_BOUNDARIES_TYPE = "array<array<bigint>>"

SortColumns = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function, and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_of(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def sum_of(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def with_preceding_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    by: Sequence[str] = (),
    order: SortColumns,
    where: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key; null for a key's first row.

    ``order`` lists non-null integer columns that together are unique within a key. The input is
    shuffled once but scanned several times, so materialize it if it is expensive to compute. Pass an
    expensive filter that keeps most rows as ``where``, which is skipped during sampling. A known
    ``row_count``, or an upper bound, saves one more scan.
    """
    key_hash = F.xxhash64(F.lit(0), *by)
    sort_key = F.array(key_hash, *order).cast("array<bigint>")
    boundaries = _sample_slice_boundaries(
        df, sort_key, df.count() if row_count is None else row_count
    )
    if where is not None:
        df = df.filter(where)
    if not boundaries:
        window = _preceding_window(by, order)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    is_hot_key = key_hash.isin(list({boundary[0] for boundary in boundaries}))
    sliced = _with_slice(df, F.when(is_hot_key, sort_key), boundaries)
    slice_cols = [*by, "_slice"]
    preceding_slices = _preceding_window(by, ["_slice"])
    within_slice = _preceding_window(slice_cols, order)
    total_cols, prefix_cols, result_cols = [], [], {}
    for name, (value, aggregate, combine) in aggregates.items():
        total_cols.append(aggregate(value).alias(name))
        prefix_cols.append(aggregate(name).over(preceding_slices).alias(name))
        result_cols[name] = combine(
            F.col("_carried")[name], aggregate(value).over(within_slice)
        )

    slice_totals = sliced.filter(is_hot_key).groupBy(*slice_cols).agg(*total_cols)
    prefix_totals = slice_totals.select(
        F.struct(*slice_cols).alias("_group"), F.struct(*prefix_cols).alias("_carried")
    )
    return (
        sliced.repartition(*slice_cols)
        # Safe to broadcast: one row per hot key slice, at most 2 * _MAX_SLICES for any input size.
        .join(
            F.broadcast(prefix_totals), F.struct(*slice_cols) == F.col("_group"), "left"
        )
        .withColumns(result_cols)
        .drop("_slice", "_group", "_carried")
    )


def with_time_range_sums(
    df: DataFrame,
    facts: DataFrame,
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Add sums of ``values`` over the facts with the same key in each row's time range, or 0.

    The range is ``[event_time - before, event_time + after]``, inclusive. Both inputs need a unique
    ``id``. A sweep line avoids a range join: each fact adds its value when it enters the range and
    subtracts it when it leaves, and each row takes the running sum at its own ``event_time``.
    """
    event_micros = F.unix_micros("event_time")

    def build_delta(position: Column, sign: int) -> Column:
        signed_values = [
            (value if sign > 0 else -value).alias(name)
            for name, value in values.items()
        ]
        return F.struct(position.alias("_position"), *signed_values)

    start_delta = build_delta(event_micros - to_micros(after), 1)
    end_delta = build_delta(event_micros + to_micros(before) + 1, -1)
    deltas = facts.select(
        *by, "id", F.inline(F.array(start_delta, end_delta)), F.lit(0).alias("_reads")
    )
    query_rows = df.withColumns({"_position": event_micros, "_reads": F.lit(1)})
    running_sums = with_preceding_aggregates(
        query_rows.unionByName(deltas, allowMissingColumns=True),
        {name: sum_of(name) for name in values},
        by=by,
        order=["_position", "_reads", "id"],
    )
    sum_cols = [F.coalesce(name, F.lit(0)).alias(name) for name in values]
    return running_sums.filter("_reads = 1").select(*df.columns, *sum_cols)


def _preceding_window(by: Sequence[str], order: SortColumns) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, row_count: int
) -> list[list[int]]:
    """Return sorted boundaries that split every oversized key into slices of about equal size.

    The sample size scales with the number of tasks, not the number of rows.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_SETTING, _MIN_SLICE_DEFAULT))
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(spark),
        _MAX_SLICES,
        row_count // min_rows,
    )
    if num_slices < 2:
        return []
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        row[0] for row in df.sample(fraction, seed=0).select(sort_key).collect()
    )
    boundaries = []
    for _, key_samples in groupby(sample, key=lambda sampled_key: sampled_key[0]):
        boundaries += list(key_samples)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    return boundaries[:_MAX_SLICES]


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: list[list[int]]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below ``sort_key``, or 0 if it is null.

    The binary search is unrolled level by level so that it stays in generated code.
    """
    df = df.withColumns({"_place": sort_key, "_slice": F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 1 << power
        pivots = F.from_json(
            F.lit(json.dumps(boundaries[stride - 1 :: 2 * stride])), _BOUNDARIES_TYPE
        )
        is_upper_half = F.get(pivots, F.col("_slice")) <= F.col("_place")
        df = df.withColumn(
            "_slice", 2 * F.col("_slice") + F.when(is_upper_half, 1).otherwise(0)
        )
    return df.drop("_place")
