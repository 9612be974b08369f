"""Tests that skew-handling operators return exact results and balance rows across partitions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adweir.operators.admission import get_new_events
from adweir.operators.bloom import possible_matches
from adweir.operators.components import connected_components
from adweir.operators.ordered import max_of, min_of, sum_of, with_preceding_aggregates
from adweir.operators.skew import filter_repeated_keys, salted_join
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, create_df, values

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share one key and ``instant``, and 10% have a null key."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 9001) END AS key",
        "IF(id % 2 = 0, 7, hash(id) % 50) AS instant",
        "IF(id % 7 = 0, NULL, hash(id, 1)) AS value",
    )


@pytest.fixture
def shuffles_only(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("shuffles_only")
@pytest.mark.parametrize("by", [[], ["key"]], ids=["whole table", "by key"])
@pytest.mark.parametrize(
    ("running", "aggregate"), [(max_of, F.max), (min_of, F.min), (sum_of, F.sum)]
)
def test_preceding_aggregates_match_window_functions(skewed, by, running, aggregate):
    window = Window.partitionBy(*by).orderBy("instant", "id")
    expected_col = aggregate("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    actual_df = with_preceding_aggregates(
        skewed, {"result": running("value")}, by=by, order=["instant", "id"]
    )

    assert_same_rows(actual_df, skewed.withColumn("result", expected_col))
    assert largest_task_share(actual_df) < 0.3


@pytest.mark.usefixtures("shuffles_only")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    keys = ["hot", "hot", "3", "unused", None]
    right_df = create_df(
        spark,
        [{"key": key, "n": n} for n, key in enumerate(keys)],
        {"key": "string", "n": "int"},
    )

    joined_df = salted_join(skewed, right_df, ["key"], spread_by="id", how=how)

    assert_same_rows(joined_df, skewed.join(right_df, "key", how))
    assert largest_task_share(joined_df) < 0.4


@pytest.mark.usefixtures("shuffles_only")
def test_filter_repeated_keys_matches_window_count(skewed):
    key_count = F.count("key").over(Window.partitionBy("key"))

    repeated_df = filter_repeated_keys(skewed, ["key"], spread_by="id")

    assert_same_rows(
        repeated_df, skewed.withColumn("n", key_count).filter("n > 1").drop("n")
    )
    assert largest_task_share(repeated_df) < 0.4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_for_large_batch(
    spark,
):
    history_df = spark.range(1_000_000).selectExpr("id", "concat('e', id) AS event_id")
    batch_df = spark.range(900_000, 1_200_000).selectExpr(
        "id arrival_seq", "concat('e', id) event_id"
    )

    candidates_df = possible_matches(history_df, batch_df, "event_id")

    assert candidates_df.filter("id >= 900000").count() == 100_000
    assert candidates_df.filter("id < 900000").count() < 9_000
    assert values(get_new_events(batch_df, history_df), "arrival_seq") == [
        *range(1_000_000, 1_200_000)
    ]


@pytest.mark.parametrize("max_in_task", [0, 1_000, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, max_in_task):
    chain = [(n, n + 1) for n in range(2000)]
    star = [(5000, n) for n in range(5001, 8000)]
    ring = [(9000 + n, 9000 + (n + 1) % 5) for n in range(5)]
    edges = Random(0).sample(chain + star + ring * 2, 5009) + [(-1, -1), (-2, None)]

    components_df = connected_components(
        create_df(
            spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
        ),
        max_in_task,
    )

    groups = group_by_key(
        values(components_df, "node", "component"), lambda pair: pair[1]
    )
    nodes_by_component = {
        component: [node for node, _ in pairs] for component, pairs in groups.items()
    }
    assert list(nodes_by_component.values()) == [
        [*range(2001)],
        [*range(5000, 8000)],
        [*range(9000, 9005)],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
