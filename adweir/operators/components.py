"""Connected components by randomised contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
chain needs only a logarithmic number of iterations, each on a smaller graph. See Bögeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020. Once few enough edges remain, a
single task processes them, avoiding a long tail of iterations dominated by scheduling latency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.operators.skew import salt, salted_join
from adweir.sources.workspace import materialize

MAX_EDGES_IN_TASK = 500_000


def connected_components(
    input_edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node in a two-column edge list.

    A component's ID is one of its node IDs, so an isolated node can safely use its own ID.
    """
    edges = _normalize_edges(input_edges)
    merge_maps = []
    while edges.count() > max_edges_in_task:
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = _normalize_edges(_contract_edges(edges, merge_maps[-1]))

    labels = materialize(_label_components_locally(edges.select("a", "b")))
    for merge_map in reversed(merge_maps):
        target_labels = labels.withColumnRenamed("node", "target")
        joined = salted_join(
            merge_map, target_labels, ["target"], spread_by="node", how="left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, drop self-loops and add a salt to reduce skew from high-degree nodes."""
    pairs = edges.toDF("a", "b").filter("a != b")
    distinct_edges = pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    return materialize(
        distinct_edges.withColumn("salt", salt(edges.sparkSession, "a", "b"))
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge ``target`` and the ``salts`` of its edges."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("a", "b")
    ]
    incident_edges = edges.withColumn("node", F.explode(F.array("a", "b")))
    return incident_edges.groupBy("node").agg(
        F.min(F.least(*candidates)).target.alias("target"),
        F.collect_set("salt").alias("salts"),
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    targets = merge_map.select("node", F.explode("salts"), "target")
    for endpoint in ("a", "b"):
        edges = edges.join(
            targets.toDF(endpoint, "salt", f"{endpoint}_target"), [endpoint, "salt"]
        )
    return edges.select("a_target", "b_target")


def _label_components_locally(edges: DataFrame) -> DataFrame:
    """Label a bounded-size graph in a single task, using union-find with path compression."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        endpoints = pa.concat_arrays(
            pa.concat_batches(all_batches).columns
        ).dictionary_encode()
        pairs = endpoints.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(endpoints.dictionary))
        while pairs.size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            pairs = roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(roots),
            }
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "component").schema
    )
