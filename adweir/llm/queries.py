"""Predefined reports on a corpus directory, each running one operator with its default settings.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.llm.columns import text_or_empty
from adweir.llm.decontamination import flag_contaminated
from adweir.llm.extraction import extract_main_text
from adweir.llm.fuzzy_lines import drop_repeated_lines
from adweir.llm.kneser_ney import train_character_model
from adweir.llm.lm_scoring import score_documents
from adweir.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from adweir.llm.near_duplicates import cluster_near_duplicates
from adweir.llm.quality import (
    apply_quality_rules,
    with_quality_metrics,
    compute_perplexity_bands,
)
from adweir.llm.runtime import settle
from adweir.llm.sharding import assign_shards, shard_of
from adweir.llm.token_counts import count_tokens
from adweir.llm.toxicity import fit_toxicity, score_toxicity

TOKEN_LIMIT = 512
FOLDS, HELD_OUT_FOLD = 7, 2
SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def build_default_mix(documents_df: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus with cyclic source weights 3, 1, 2 and up to two epochs."""
    weights = assign_cyclic_weights(documents_df, SOURCE_WEIGHTS)
    return plan_mix(
        documents_df, weights, budget_share=BUDGET_RATIO, max_epochs=MAX_EPOCHS
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging all but each cluster's representative."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 512-token context."""
    return count_tokens(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probability, training on 6 of 7 folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out"), "text"
    )
    return score_documents(documents_df, ~F.col("held_out"))


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's size, checksum, position among 16 shards, and shard among 17.

    The size includes a trailing separator. ``law`` records that the shard depends only on the key.
    """
    documents_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_of("doc_id", SHARDS + 1)
    return assign_shards(documents_df, SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item and report their longest overlap length."""
    documents_df, benchmark_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(documents_df, benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "longest_overlap")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words the default mix samples per document, with its source's target."""
    return build_default_mix(read_table(spark, corpus_dir, "documents")).report()


def toxicity_severity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) through 1 (mild) to 2 (severe).

    The labels are binary, so the half of toxic documents with the densest toxicity counts as severe.
    """
    documents_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    grades_df = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "int(toxic) AS grade"
    )
    model = fit_toxicity(documents_df, grades_df, split_top_grade=True)
    return score_toxicity(documents_df, model).drop("text")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word statistics, perplexity, bands and ``kept`` flag."""
    documents_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = settle(
        with_quality_metrics(documents_df, train_character_model(documents_df)).drop(
            "text"
        )
    )
    return apply_quality_rules(metrics_df, compute_perplexity_bands(metrics_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_perplexity", "lower_band", "upper_band"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    extracted_df = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


REPORTS = (
    near_duplicates,
    token_counts,
    language_model_scores,
    shard_assignment,
    benchmark_contamination,
    source_mix,
    toxicity_severity,
    quality_verdicts,
    page_texts,
    deduplicated_lines,
)
