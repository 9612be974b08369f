"""Shard sizes are proportional to their weights, and resharding moves as few keys as possible."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adweir.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    records,
    create_df,
    with_colliding_columns,
)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    expected = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_sharding_respects_weights_and_minimizes_key_movement(spark):
    layouts = {
        "before": 16,
        "grown": 17,
        "weighted": {0: 1, 5: 3, 9: 4},
        "shrunk": {0: 1, 9: 4},
    }
    columns = [shard_of("id", shards).alias(name) for name, shards in layouts.items()]

    rows = records(spark.range(17_000).select(*columns))

    moved = [row["grown"] for row in rows if row["grown"] != row["before"]]
    assert set(moved) == {16}
    assert len(moved) == pytest.approx(1_000, rel=0.1)
    shares = {
        shard: n / len(rows)
        for shard, n in Counter(row["weighted"] for row in rows).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 5: 3 / 8, 9: 4 / 8}, abs=0.012)
    assert all(row["shrunk"] == row["weighted"] for row in rows if row["weighted"] != 5)


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_type(spark):
    long_keys_df = spark.range(0, 3_000, 1, 2)
    int_keys_df = spark.range(0, 3_000, 1, 7).selectExpr("int(id) AS id")

    long_key_rows, int_key_rows = (
        records(assign_shards(df, 5, key="id").orderBy("id"))
        for df in (long_keys_df, int_keys_df)
    )

    assert long_key_rows == int_key_rows
    assert_contiguous_slots(long_key_rows)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 2_000_000),
        *[(3, "hot")] * 50,
    ]
    sharded_df = assign_shards(
        with_colliding_columns(create_df(spark, rows), "shard", "slot"), 4
    )

    write_shards(sharded_df, str(tmp_path / "shards"))

    stored_rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in stored_rows) == Counter(rows)
    assert len({(row["doc_id"], row["shard"]) for row in stored_rows}) == 4
    assert_contiguous_slots(stored_rows)
    assert_colliding_columns_preserved(stored_rows)


def test_hot_keys_are_spread_across_tasks_and_preserve_hash_order(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -id % 4 ELSE id END AS doc_id"
    df = with_colliding_columns(
        spark.range(30_000).selectExpr(key_expr), "hot", "salt", "stretch"
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    debug_columns = {
        "task": F.spark_partition_id(),
        "hash": F.xxhash64(F.col("doc_id").cast("string")),
    }

    spark.conf.set(coalesce_conf_key, "false")
    try:
        actual = records(assign_shards(df, 2).withColumns(debug_columns))
    finally:
        spark.conf.unset(coalesce_conf_key)

    assert Counter(row["doc_id"] for row in actual) == Counter(
        r["doc_id"] for r in records(df)
    )
    assert_contiguous_slots(actual)
    assert_colliding_columns_preserved(actual)
    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    assert actual == sorted(actual, key=lambda row: (row["shard"], row["hash"]))
    assert len({row["task"] for row in actual if row["doc_id"] is None}) >= 4


def test_empty_input_returns_no_rows(spark):
    assert records(assign_shards(create_df(spark, []), 4)) == []


def test_plan_has_no_python_udfs_or_single_partition_exchange(spark, capsys):
    assign_shards(spark.range(9), 3, key="id").explain()

    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weight"):
        shard_of("id", shards)
