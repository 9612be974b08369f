"""Tests for word statistics, the Kneser-Ney model and perplexity-based quality filtering."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adweir.llm.kneser_ney import (
    BORDER,
    ORDER,
    ALPHABET_SIZE,
    encode_symbols,
    train_character_model,
)
from adweir.llm.quality import drop_low_quality, with_quality_metrics
from adweir.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)


def reference_statistics(text):
    words, lines = re.findall(r"[^ \t-\r]+", text), text.split("\n")
    lines = [line for line in lines if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_python_reference(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "<é😀\xa0x> #\x0b|\r\n\x1c",
        "a\nb\na\n \n \na \na",
        "a\nb",
        "a\nb",
    ]
    texts += [
        generate_text(0, 9),
        generate_text(0, 10),
        repeat_template.format(generate_text(1, 40)),
        repeat_template.format(generate_text(1, 39)),
    ]
    texts += ["x " * 6, "y" * 1_500_000, (generate_text(2, 100_000) + "\n") * 2]
    documents_df = create_documents_df(spark, texts)

    actual = records(
        with_quality_metrics(
            with_colliding_columns(documents_df, "n_words"),
            train_character_model(documents_df),
        )
    )

    for row, text in zip(actual, texts, strict=True):
        assert reference_statistics(text or "").items() <= row.items()
        assert math.isfinite(row["log_perplexity"])
    assert_colliding_columns_preserved(actual)


def extract_ngrams(text):
    symbols = [BORDER] * (ORDER - 1) + encode_symbols(pa.array([text]))[0].tolist()
    return [tuple(symbols[i : i + ORDER]) for i in range(len(symbols) - ORDER + 1)]


def reference_kneser_ney(counts):
    """Return a function giving P(last symbol | context) by the recursive Kneser-Ney definition."""
    continuation_counts = Counter(ngram[1:] for ngram in counts)
    backoff = (
        (lambda _: 1 / ALPHABET_SIZE)
        if () in continuation_counts
        else reference_kneser_ney(continuation_counts)
    )
    count_of_counts, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
    if all(count_of_counts[n] for n in (1, 2, 3, 4)):
        base_discount = count_of_counts[1] / (
            count_of_counts[1] + 2 * count_of_counts[2]
        )
        estimates = [
            n - (n + 1) * base_discount * count_of_counts[n + 1] / count_of_counts[n]
            for n in (1, 2, 3)
        ]
        discounts = [0, *estimates] if min(estimates) > 0 else discounts
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        if not (successor_counts := counts_by_context[ngram[:-1]]):
            return backoff(ngram[1:])
        backoff_mass = sum(
            discounts[min(count, 3)] for count in successor_counts
        ) * backoff(ngram[1:])
        return (counts[ngram] - discounts[min(counts[ngram], 3)] + backoff_mass) / sum(
            successor_counts
        )

    return compute_probability


def test_model_matches_modified_kneser_ney_reference(spark):
    texts = [f"{generate_text(seed, 40)}, É{seed}!" for seed in range(30)] + [
        "",
        "a",
        "ab",
    ]
    reference_model = reference_kneser_ney(
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
    )
    test_texts = [generate_text("new", 30), "", "x", "Quiz ### 日本"]

    model = train_character_model(create_documents_df(spark, texts))

    expected = [
        sum(math.log10(reference_model(ngram)) for ngram in extract_ngrams(text))
        for text in test_texts
    ]
    assert model.log10_texts(pa.array(test_texts)) == pytest.approx(expected, rel=1e-5)
    for context in (0, 12_345, (3 * ALPHABET_SIZE + 2) * ALPHABET_SIZE + 5):
        context_ngrams = (
            np.arange(ALPHABET_SIZE, dtype=np.uint32) + context * ALPHABET_SIZE
        )
        assert (10 ** model.log10_ngrams(context_ngrams)).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_applies_quality_bounds_per_language(spark):
    def generate_compound_text(seed):
        return re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", generate_text(seed, 600))

    valid_rows = [(n, generate_text(n, 200), "plain") for n in range(40)]
    valid_rows += [(n, generate_compound_text(n), None) for n in range(40, 80)] + [
        (None, generate_text(80, 200), "plain")
    ] * 2
    valid_rows += [(81, generate_compound_text(81), "too rare for bands")]
    high_outlier = (90, generate_compound_text(90), "plain")
    low_outlier = (91, generate_text(91, 200), None)
    rejected_rows = [
        high_outlier,
        low_outlier,
        (92, None, "plain"),
        (93, "", None),
        (94, "again " * 50, "plain"),
    ]
    documents_df = with_colliding_columns(
        create_df(
            spark, valid_rows + rejected_rows, "doc_id long, text string, lang string"
        ),
        "kept",
    )

    filtered_df = drop_low_quality(documents_df)

    assert filtered_df.columns == documents_df.columns
    assert Counter(row["doc_id"] for row in records(filtered_df)) == Counter(
        row[0] for row in valid_rows
    )
    assert_colliding_columns_preserved(records(filtered_df))


def test_rare_languages_fall_back_to_pooled_bounds(spark):
    # The gibberish and the misspelled language label are synthetic.
    rng = random.Random(0)
    gibberish = " ".join("".join(rng.choices("qwxzjvhyc", k=12)) for _ in range(200))
    valid_rows = [(n, generate_text(n, 200), "plain") for n in range(40)] + [
        (40, generate_text(40, 200), "plian")
    ]
    rows = [*valid_rows, (41, gibberish, "plian"), (42, gibberish, None)]

    actual = records(
        drop_low_quality(
            create_df(spark, rows, "doc_id long, text string, lang string")
        )
    )

    assert sorted(row["doc_id"] for row in actual) == list(range(41))


def test_quality_bounds_agree_with_held_out_labels(spark, large_dir):
    verdicts_df = quality_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, large_dir, "labels"), "doc_id")

    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )

    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.05
