"""Markov chain attribution: score placements by their removal effect on user journeys."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.analytics.attribution import CUSTOMER_KEY
from adweir.functions.measures import is_event_type
from adweir.operators.ordered import max_of, with_preceding_aggregates
from adweir.operators.skew import salted_join
from adweir.sources.files import HadoopFileSystem
from adweir.sources.workspace import materialize, new_scratch_dir

PLACEMENTS_PER_TASK = 1_000
TRANSITIONS_PER_TASK = 1_000_000

# Iteration stops once the unabsorbed probability mass is at or below this value.
_CONVERGENCE_TOLERANCE = 1e-12
_CELLS_AT_ONCE = 1 << 19

_EFFECTS_SCHEMA = (
    "advertiser_id string, placement string, touches bigint, "
    "conversion_probability double, probability_without double"
)


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions (``moves``) between placements for each advertiser.

    A null ``source`` marks the start of a journey, and a null ``target`` marks a conversion.
    A touchpoint with no outgoing transition ends a non-converting journey.
    """
    is_touchpoint = is_event_type("impression", "click") & F.isnotnull("placement")
    state = F.when(is_touchpoint, F.col("placement"))
    with_previous_state = with_preceding_aggregates(
        events.where(is_touchpoint | is_event_type("conversion")),
        {"previous": max_of(F.struct("event_time", "id", state.alias("state")))},
        by=CUSTOMER_KEY,
        order=[F.unix_micros("event_time"), "id"],
    )
    return (
        with_previous_state.withColumns(
            {"source": F.col("previous.state"), "target": state}
        )
        .dropna(how="all", subset=["source", "target"])
        .groupBy("advertiser_id", "source", "target")
        .agg(F.count("*").alias("moves"))
    )


def compute_removal_effects(
    events: DataFrame,
    placements_per_task: int = PLACEMENTS_PER_TASK,
    moves_per_task: int = TRANSITIONS_PER_TASK,
) -> DataFrame:
    """Compute each advertiser's conversion probability with and without each placement.

    Spark aggregates the events to transition counts, and only those are passed to Python. Chains
    with up to ``placements_per_task`` placements are solved by matrix inversion. Larger chains stay
    sparse, with their placements split across tasks that each iterate to convergence. Chains with
    more than ``moves_per_task`` distinct transitions are solved with iterative joins, so no single
    task has to hold the whole chain in memory.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def solve_by_inversion(
        start_probs, conversion_probs, sources, targets, transition_probs
    ):
        matrix = np.eye(len(start_probs))
        matrix[sources, targets] -= transition_probs
        visits = np.linalg.inv(matrix)
        absorption_probs = visits @ conversion_probs
        hit_probs = start_probs @ visits / visits.diagonal()
        return (
            start_probs @ absorption_probs,
            start_probs @ absorption_probs - hit_probs * absorption_probs,
        )

    def solve_by_iteration(
        start_probs, conversion_probs, sources, targets, transition_probs, removed
    ):
        unique_targets, target_offsets = np.unique(targets, return_index=True)
        keep_mask = np.arange(len(start_probs)) != removed[:, None]
        active_mass = start_probs * keep_mask
        converted_mass = np.zeros(len(removed))
        while active_mass.sum(axis=1).max(initial=0) > _CONVERGENCE_TOLERANCE:
            converted_mass += active_mass @ conversion_probs
            incoming_mass = np.add.reduceat(
                active_mass[:, sources] * transition_probs, target_offsets, axis=1
            )
            active_mass = np.zeros_like(active_mass)
            active_mass[:, unique_targets] = incoming_mass
            active_mass *= keep_mask
        return converted_mass

    def solve_group(transitions: pd.DataFrame) -> pd.DataFrame:
        advertiser_id, task_index, num_tasks = transitions.iloc[0][
            ["advertiser_id", "part", "parts"]
        ]
        touch_counts = transitions.groupby("target").moves.sum()

        def get_placement_counts(pdf: pd.DataFrame, index_column: str) -> np.ndarray:
            return (
                pdf.set_index(index_column)
                .moves.reindex(touch_counts.index, fill_value=0)
                .to_numpy()
            )

        start_counts = get_placement_counts(
            transitions[transitions.source.isna()], "target"
        )
        conversion_probs = (
            get_placement_counts(transitions[transitions.target.isna()], "source")
            / touch_counts.to_numpy()
        )
        edges = transitions.dropna(subset=["source", "target"]).sort_values(
            ["target", "source"]
        )
        sources, targets = map(
            touch_counts.index.get_indexer, (edges.source, edges.target)
        )
        transition_probs = edges.moves.to_numpy() / touch_counts.to_numpy()[sources]
        chain = (
            start_counts / start_counts.sum(),
            conversion_probs,
            sources,
            targets,
            transition_probs,
        )

        assigned_indices = np.arange(task_index, len(touch_counts), num_tasks)
        if num_tasks == 1:
            baseline, removal_probs = solve_by_inversion(*chain)
        else:
            num_batches = len(assigned_indices) * len(transitions) // _CELLS_AT_ONCE + 1
            batches = np.array_split(np.append(-1, assigned_indices), num_batches)
            baseline, *removal_probs = np.concatenate(
                [solve_by_iteration(*chain, removed) for removed in batches]
            )
        return pd.DataFrame(
            {
                "advertiser_id": advertiser_id,
                "placement": touch_counts.index[assigned_indices],
                "touches": touch_counts.to_numpy()[assigned_indices],
                "conversion_probability": baseline,
                "probability_without": np.clip(removal_probs, 0, baseline),
            }
        )

    transitions = materialize(count_journey_transitions(events)).withColumn(
        "owner", F.struct("advertiser_id")
    )
    num_tasks = F.ceil(F.count_distinct("target") / placements_per_task).alias("parts")
    fits_in_task = (F.count("*") <= moves_per_task).alias("fits")
    chain_sizes = materialize(transitions.groupBy("owner").agg(num_tasks, fits_in_task))
    with_sizes = salted_join(transitions, chain_sizes, ["owner"], spread_by="target")
    effects = (
        with_sizes.where("fits")
        .drop("owner", "fits")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("advertiser_id", "part")
        .applyInPandas(solve_group, _EFFECTS_SCHEMA)
    )
    if chain_sizes.where("NOT fits").isEmpty():
        return effects
    large_chains = materialize(
        with_sizes.where("NOT fits").select("owner", "source", "target", "moves")
    )
    return effects.unionByName(_compute_effects_with_joins(large_chains))


def _compute_effects_with_joins(transitions: DataFrame) -> DataFrame:
    """Compute removal effects with distributed joins.

    Evaluates one scenario per ``removed`` placement, plus a baseline where ``removed`` is null.
    """
    touch_count = F.sum("moves").alias("touches")
    touches = transitions.where("target IS NOT NULL").groupBy(
        "owner", F.col("target").alias("source")
    )
    starts = transitions.where("source IS NULL").groupBy("owner", "source")
    state_totals = materialize(touches.agg(touch_count).union(starts.agg(touch_count)))

    state = F.struct("owner", "source").alias("state")
    outgoing = transitions.select(state, "target", "moves")
    transition_probs = salted_join(
        outgoing, state_totals.select(state, "touches"), ["state"], spread_by="target"
    )
    transition_probs = materialize(
        transition_probs.selectExpr("state", "target", "moves / touches AS chance")
    )
    scenarios = state_totals.withColumnRenamed("source", "removed")
    conversion_probs = _compute_conversion_probabilities(
        scenarios.select("owner", "removed"), transition_probs
    )

    baseline = conversion_probs.where("removed IS NULL").selectExpr(
        "owner", "share AS overall"
    )
    placements = scenarios.where("removed IS NOT NULL").join(
        conversion_probs, ["owner", "removed"], "left"
    )
    return (
        salted_join(placements, baseline, ["owner"], spread_by="removed", how="left")
        .fillna(0.0, ["overall", "share"])
        .selectExpr(
            "owner.advertiser_id",
            "removed AS placement",
            "touches",
            "overall AS conversion_probability",
            "least(share, overall) AS probability_without",
        )
    )


def _compute_conversion_probabilities(
    scenarios: DataFrame, transition_probs: DataFrame
) -> DataFrame:
    """Propagate each scenario's probability mass one transition at a time until convergence.

    Converted mass accumulates in rows with a null ``target``.
    """
    spark = scenarios.sparkSession
    scenario_key = ["owner", "removed"]
    fs = HadoopFileSystem(spark)
    scratch_dir = new_scratch_dir(spark, "journeys")
    active_mass = scenarios.selectExpr(
        *scenario_key, "string(NULL) AS target", "1D AS share"
    )
    converted_mass = active_mass.limit(0)
    state = F.struct("owner", F.col("target").alias("source"))
    try:
        for iteration in count():
            current_states = active_mass.select(
                *scenario_key, "share", state.alias("state")
            )
            next_mass = (
                salted_join(
                    current_states, transition_probs, ["state"], spread_by="removed"
                )
                .where("(target = removed) IS NOT TRUE")
                .selectExpr(*scenario_key, "target", "share * chance AS share")
                .union(converted_mass)
                .groupBy(*scenario_key, "target")
                .agg(F.sum("share").alias("share"))
            )
            next_mass.write.parquet(f"{scratch_dir}/{iteration}")
            next_mass = spark.read.schema(next_mass.schema).parquet(
                f"{scratch_dir}/{iteration}"
            )
            if iteration:
                fs.remove(f"{scratch_dir}/{iteration - 1}")
            active_mass, converted_mass = next_mass.where(
                "target IS NOT NULL"
            ), next_mass.where("target IS NULL")
            residual_mass = active_mass.groupBy(*scenario_key).agg(
                F.sum("share").alias("share")
            )
            if residual_mass.where(F.col("share") > _CONVERGENCE_TOLERANCE).isEmpty():
                return materialize(converted_mass.drop("target"))
    finally:
        fs.remove(scratch_dir)
