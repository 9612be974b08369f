"""Compute running and group totals without sending a whole table or a hot key to a single task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweir.llm.columns import get_column_type
from adweir.llm.runtime import settle


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, str]
) -> DataFrame:
    """Add global cumulative sums of non-null columns, up to and including the current row.

    ``totals`` maps each output column to the column it sums. Rows are range-partitioned, and each
    partition is summed independently, then offset by the totals of the preceding partitions. One
    row per partition is collected to the driver.
    """
    partitioned_df = settle(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    partition_sums = {row["_range"]: row for row in sums_df.collect()}
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        subtotals = [
            partition_sums[i][name] if i in partition_sums else 0
            for i in range(max(partition_sums, default=0))
        ]
        offsets_json = F.lit(json.dumps(list(accumulate(subtotals, initial=0))))
        offset = F.get(
            F.from_json(offsets_json, f"array<{get_column_type(sums_df, name)}>"),
            F.col("_range"),
        )
        return offset + F.sum(totals[name]).over(running_window)

    return partitioned_df.withColumns(
        {name: build_running_total(name) for name in totals}
    ).drop("_range")


def with_group_totals(
    df: DataFrame,
    key: str,
    totals: Mapping[str, Column],
    *,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to rows with a non-null key, keeping groups that satisfy ``having``.

    Totals are pre-aggregated in each task and attached with a salted join. The input is read twice.
    """
    salted_df = with_salt(df, spread_by)
    groups_df = salted_df.groupBy(key).agg(
        collect_salt_bitmap(), *(expr.alias(name) for name, expr in totals.items())
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    return salted_df.join(replicate_by_salt(groups_df), [key, "_salt"]).drop("_salt")


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``_salt`` in [0, 64). Adaptive query execution can split a salted join further."""
    return df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(64)).cast("int"))


def collect_salt_bitmap() -> Column:
    """Aggregate a group's salts into a ``_salts`` bitmap, which is far cheaper than a set."""
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def replicate_by_salt(groups_df: DataFrame) -> DataFrame:
    """Replicate each group only for the salts in its bitmap, to avoid fanning out rare keys."""
    candidate_salts = (
        "if(bit_count(_salts) = 1, array(length(bin(_salts)) - 1), sequence(0, 63))"
    )
    exploded_df = groups_df.withColumn("_salt", F.explode(F.expr(candidate_salts)))
    return exploded_df.filter("bit_get(_salts, _salt) = 1").drop("_salts")
