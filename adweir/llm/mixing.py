"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish
time is its queue's cumulative word count up to and including it, divided by the source's weight.
The mix merges all queues by finish time and truncates at the budget. As a result, every contiguous
range of the mix is also balanced, and an exhausted queue's share is redistributed to the others.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.columns import pack_columns, record_key, unpack_columns, word_count
from adweir.llm.runtime import settle
from adweir.llm.totals import with_running_totals
from adweir.operators.ordered import sum_of, with_preceding_aggregates
from adweir.operators.skew import salted_join


class MixPlan(NamedTuple):
    """Specifies which documents a mix samples, how often and in what order. Stores no text."""

    records: DataFrame
    schedule: DataFrame
    repeated: DataFrame

    def report(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``source``, its ``size`` in words, its source's
        ``source_size`` and ``target``, and the number of ``copies`` and words ``taken``.
        """
        copy_counts = self.schedule.groupBy("record").agg(F.count("*").alias("copies"))
        return (
            self.records.join(copy_counts, "record", "left")
            .fillna(0, ["copies"])
            .selectExpr(
                "record.doc_id",
                "words AS size",
                "source_size",
                "target",
                "copies * words AS taken",
                "copies",
                "queue.source",
            )
        )

    def apply(self, documents: DataFrame, *, with_order: bool = True) -> DataFrame:
        """Return the planned documents, with one row for each time a document is sampled.

        ``with_order`` adds each row's 1-based ``epoch`` and its ``position``, the number of words
        before it in the mix. These replace input columns of the same name.
        """
        keyed = _make_record_keys_unique(
            pack_columns(documents, record_key("source")), self.repeated
        )
        sampled = keyed.join(self.schedule, "record")
        return unpack_columns(sampled, ["epoch", "position"] if with_order else [])


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float,
    max_epochs: int,
    seed: int = 0
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, up to ``max_epochs`` per source.

    ``weights`` has ``source`` and ``weight`` columns. A source's target is its share of the budget,
    capped at what its epochs can supply; the excess is redistributed by weight. Documents are never
    split, so a source misses its target by about one document. Results don't depend on partitioning.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    the weights of a source listed twice are summed. Null and empty texts have size 0. Every row is
    queued separately, even if it is a duplicate or has no id. Ties in finish time are broken by a
    hash. Other columns are ignored, so rows that differ only in those are interchangeable. Empty
    input gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("the budget can't be negative, and there must be an epoch")
    doc_sizes = settle(
        documents.select(
            record_key("source"), _queue_key(), word_count().alias("words")
        )
    )
    duplicate_keys = settle(
        doc_sizes.groupBy("record").count().filter("count > 1").select("record")
    )
    budget = budget_share * (doc_sizes.agg(F.sum("words")).first()[0] or 0)
    queues = _with_targets(_build_queues(doc_sizes, weights), budget, max_epochs)
    keyed = _make_record_keys_unique(doc_sizes, duplicate_keys)
    records = settle(salted_join(keyed, queues, ["queue"], spread_by="record"))
    return MixPlan(
        records, _build_schedule(records, budget, max_epochs, seed), duplicate_keys
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = documents.select("source").distinct().withColumn("one", F.lit(1))
    ranked = with_running_totals(sources, [F.asc_nulls_last("source")], {"rank": "one"})
    weight_index = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def _make_record_keys_unique(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Make ``record`` unique by numbering each duplicate key's rows, in slices for hot keys."""
    if duplicate_keys.isEmpty():
        return df
    duplicates = df.join(duplicate_keys, "record", "left_semi")
    with_tiebreaker = settle(
        duplicates.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = with_preceding_aggregates(
        with_tiebreaker, {"repeat": sum_of(F.lit(1))}, by=["record"], order=["tie"]
    )
    return (
        df.join(duplicate_keys, "record", "left_anti")
        .withColumn("repeat", F.lit(None).cast("long"))
        .unionByName(numbered.drop("tie"))
        .withColumn("record", F.col("record").withField("repeat", F.col("repeat")))
        .drop("repeat")
    )


def _queue_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").alias("queue")


def _build_queues(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    positive_weights = weights.select(
        _queue_key(), F.col("weight").cast("double")
    ).filter("weight > 0")
    return (
        doc_sizes.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(
            positive_weights.groupBy("queue").agg(F.sum("weight").alias("weight")),
            "queue",
            "left",
        )
        .fillna(0.0, ["weight"])
    )


def _with_targets(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each queue's ``target``, its share of the budget under the fluid model of fair queueing.

    Queues are exhausted in order of capacity per weight. Assuming that only the first k are
    exhausted gives a candidate virtual end time, and the true end time is the maximum over all k.
    """
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(
        0
    )
    queues = settle(
        queues.withColumns(
            {"capacity": capacity, "dry_at": F.try_divide(capacity, "weight")}
        )
    )
    total_weight = queues.agg(F.sum("weight")).first()[0] or 0.0
    ordered = with_running_totals(
        queues,
        ["dry_at", "queue"],
        {"capacity_so_far": "capacity", "weight_so_far": "weight"},
    ).withColumn("capacity_before", F.col("capacity_so_far") - F.col("capacity"))
    remaining_weight = F.greatest(
        total_weight - F.col("weight_so_far"), F.lit(0.0)
    ) + F.col("weight")
    candidate_end_time = F.when(
        F.col("weight") > 0, (budget - F.col("capacity_before")) / remaining_weight
    )
    end_time = ordered.agg(F.max(candidate_end_time)).first()[0] or 0.0
    return ordered.withColumn(
        "target", F.least(F.col("weight") * end_time, F.col("capacity"))
    )


def _build_schedule(
    records: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Schedule records by virtual finish time, up to the budget.

    One running total covers all queues end to end, so a hot source spans many range partitions.
    """
    record_epochs = (
        records.filter("weight > 0")
        .select("record", "words", "weight", "capacity_before", "capacity")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "record"))
    )
    sort_keys = ["capacity_before", "capacity", "epoch", "draw", "record"]
    queued = with_running_totals(record_epochs, sort_keys, {"words_so_far": "words"})
    finish_time = (F.col("words_so_far") - F.col("capacity_before")) / F.col("weight")
    with_finish_time = queued.select(
        "record", "epoch", "draw", "words", finish_time.alias("finish")
    )
    merged = with_running_totals(
        with_finish_time, ["finish", "draw", "record"], {"end": "words"}
    )
    within_budget = merged.filter(F.col("end") <= budget)
    return within_budget.selectExpr("record", "epoch", "end - words AS position")
