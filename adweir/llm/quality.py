"""Filter out documents that are too short, repetitive, or perplexity outliers for their language.

A single Kneser-Ney model is trained on the whole corpus. Symbol spam and gibberish have higher
per-word perplexity than prose, and repetitive text has lower, so each language gets an upper and a
lower band around its median. The bands widen for short documents, which have more sampling noise.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import GOLDEN_GAMMA, mark_run_starts, sum_runs
from adweir.llm.columns import pack_columns, unpack_columns, text_or_empty, with_fields
from adweir.llm.kneser_ney import CharacterModel, train_character_model
from adweir.llm.runtime import make_text_udf, settle
from adweir.llm.words import (
    Words,
    hash_windows,
    split_lines,
    split_normalized,
    split_on_space,
    translate,
)
from adweir.operators.skew import salted_join

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
BAND_DEVIATIONS = 4.5
MIN_LANGUAGE_DOCUMENTS = 10
MAX_BROADCAST_LANGUAGES = 100_000

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Above this length, variation between topics outweighs sampling noise.
_LONG_DOCUMENT_WORDS = 1_000
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Minimum spread of per-word log perplexity, as a fraction of its centre. This floor prevents large
# numbers of near-duplicates from narrowing the bands.
_MIN_RELATIVE_SPREAD = 0.4


def with_quality_metrics(documents_df: DataFrame, model: CharacterModel) -> DataFrame:
    """Add quality metrics computed over each full ``text``, without a shuffle.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text
    - ``base_failed``: true if there are fewer than 10 words, or over 20% are in repeated 5-grams
    - ``n_spelled_words``, ``log_perplexity``: alphanumeric words, and log10 perplexity per such word

    Null text is treated as empty and fails the base rules. Rows are processed independently, and
    empty input yields empty output. Existing columns with these names are overwritten.
    """
    spark = documents_df.sparkSession
    fields = [f"{name}:long" for name in _COUNT_COLUMNS]
    fields += ["base_failed:boolean", "n_spelled_words:long", "log_perplexity:double"]
    kernel = partial(_compute_batch_metrics, spark.sparkContext.broadcast(model))
    metrics_udf = make_text_udf(spark, kernel, f"struct<{','.join(fields)}>")
    return with_fields(documents_df, metrics_udf(text_or_empty()))


def compute_perplexity_bands(metrics_df: DataFrame) -> DataFrame:
    """Compute the log perplexity ``centre`` and single-word ``spread`` for each ``language``.

    Both are medians over the deduplicated documents that pass the base rules. A null ``lang`` is
    treated as a separate language. Languages with fewer than ten such documents are omitted and
    fall back to the row with a null ``language``, which pools the documents of all languages.
    """
    valid_df = metrics_df.filter("NOT base_failed")
    distinct_df = settle(
        valid_df.select(_language_key(), "log_perplexity", "n_spelled_words").distinct()
    )
    centres_df = (
        distinct_df.groupBy("language")
        .agg(
            _median(F.col("log_perplexity")).alias("centre"),
            F.count("*").alias("documents"),
        )
        .filter(F.col("documents") >= MIN_LANGUAGE_DOCUMENTS)
    )
    deviation = (
        F.abs(F.col("log_perplexity") - F.col("centre")) / _sampling_error_scale()
    )
    spread = F.greatest(
        _MAD_TO_STDDEV * _median(deviation), _MIN_RELATIVE_SPREAD * F.col("centre")
    )
    per_language_df = _join_language_stats(distinct_df, settle(centres_df)).filter(
        "centre IS NOT NULL"
    )
    global_median = distinct_df.agg(_median(F.col("log_perplexity"))).first()[0]
    pooled_df = distinct_df.drop("language").withColumn(
        "centre", F.lit(global_median).cast("double")
    )
    combined_df = per_language_df.unionByName(pooled_df, allowMissingColumns=True)
    return settle(combined_df.groupBy("language", "centre").agg(spread.alias("spread")))


def apply_quality_rules(
    metrics_df: DataFrame, bands_df: DataFrame, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Add each document's ``lower_band``, ``upper_band`` and ``kept`` flag.

    A document is kept if it passes the base rules and lies within the bands (inclusive). Languages
    without bands fall back to the pooled ones. Bands are null only if ``bands_df`` comes from a
    corpus in which nothing passed the base rules; in that case only the base rules apply. Existing
    columns with these names are overwritten.
    """
    pooled_stats = (
        bands_df.filter("language IS NULL").select("centre", "spread").first()
    )
    packed_df = pack_columns(
        metrics_df, _language_key(), "base_failed", "log_perplexity", "n_spelled_words"
    )
    margin = num_stddevs * F.col("spread") * _sampling_error_scale()
    within_bands = F.col("log_perplexity").between(
        F.col("lower_band"), F.col("upper_band")
    )
    joined_df = _join_language_stats(packed_df, bands_df.filter("language IS NOT NULL"))
    if pooled_stats:
        joined_df = joined_df.fillna(pooled_stats.asDict())
    flagged_df = joined_df.withColumns(
        {"lower_band": F.col("centre") - margin, "upper_band": F.col("centre") + margin}
    ).withColumn("kept", ~F.col("base_failed") & F.coalesce(within_bands, F.lit(True)))
    return unpack_columns(flagged_df, ["lower_band", "upper_band", "kept"])


def drop_low_quality(
    documents_df: DataFrame, num_stddevs: float = BAND_DEVIATIONS
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, unchanged.

    The model and bands are fitted on the full input. Texts are scanned three times, which is
    cheaper than materializing or shuffling them once.
    """
    metrics_df = with_quality_metrics(
        pack_columns(documents_df, "lang", "text"), train_character_model(documents_df)
    )
    return unpack_columns(
        apply_quality_rules(
            metrics_df, compute_perplexity_bands(metrics_df), num_stddevs
        ).filter("kept")
    )


def _language_key() -> Column:
    return F.struct("lang").alias("language")


def _median(value: Column) -> Column:
    """Compute the median, rounding first to keep the histogram each task shuffles small."""
    return F.median(F.round(value, 3))


def _sampling_error_scale() -> Column:
    return F.sqrt(
        1 / F.greatest("n_spelled_words", F.lit(1)) + 1 / _LONG_DOCUMENT_WORDS
    )


def _join_language_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    if stats_df.count() <= MAX_BROADCAST_LANGUAGES:
        return df.join(F.broadcast(stats_df), "language", "left")
    return salted_join(
        settle(df), stats_df, ["language"], spread_by="log_perplexity", how="left"
    )


def _compute_batch_metrics(model: Broadcast, texts: pa.Array) -> pa.Array:
    words = split_on_space(texts)
    n_words = words.counts()
    n_repeats = _count_repeated_words(words)
    word_bytes = sum_runs(words.ends - words.starts, words.bounds)
    whitespace_bytes = pc.binary_length(texts).to_numpy() - word_bytes
    symbol_positions = np.flatnonzero(translate(words.data, _IS_SYMBOL, bool))
    first_word_starts = np.append(words.starts, len(words.data))[words.bounds]
    n_alnum_words = split_normalized(texts).counts()
    metrics = {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_bytes,
        "n_symbols": np.diff(symbol_positions.searchsorted(first_word_starts)),
        "n_dup_lines": _count_duplicate_lines(split_lines(texts), words),
        "n_repeat_words": n_repeats,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
        "n_spelled_words": n_alnum_words,
        "log_perplexity": np.abs(model.value.log10_texts(texts))
        / np.maximum(n_alnum_words, 1),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeated_words(words: Words) -> np.ndarray:
    window_hashes = hash_windows(words.hashes(), range(REPEAT_WINDOW))
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    keys = (window_hashes + words.owners().view(np.uint64) * GOLDEN_GAMMA)[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~mark_run_starts(keys[order]))
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices - 1)]]
    covered = np.zeros(len(window_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return sum_runs(covered, words.bounds)


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    has_words = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_ids = lines.owners()[has_words]
    _, first_indices = np.unique(
        lines.hashes()[has_words] + text_ids.view(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    return np.bincount(
        np.delete(text_ids, first_indices), minlength=len(words.counts())
    )
