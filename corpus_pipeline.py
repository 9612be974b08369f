"""Turn a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage's output is written to the cluster's shared storage and read back by the next stage, so
losing an executor only requires rerunning its in-flight tasks.

Every stage processes texts without truncation, preserves extra columns regardless of their names,
and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from adweir.llm.decontamination import drop_contaminated
from adweir.llm.near_duplicates import drop_near_duplicates
from adweir.llm.quality import drop_low_quality
from adweir.llm.queries import SHARDS, read_table, build_default_mix
from adweir.llm.runtime import settle
from adweir.llm.sharding import assign_shards


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their perplexity bounds.

    Null and empty texts are dropped, a null language forms its own group, and the bounds are
    inclusive. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null IDs sort last, ties are broken by a hash of the
    text, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in ``sf_dir``.

    Null and empty texts are kept. Rows are checked independently, even with duplicate or null IDs.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the weight of its source.

    A null source sorts last, and null and empty texts use no budget. Ties are broken by a hash,
    and duplicate rows are ranked separately.
    """
    return build_default_mix(docs).apply(docs, with_order=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, which don't depend on the text.

    Rows with the same ID, including null, get the same shard and consecutive slots.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Extra columns are preserved, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
