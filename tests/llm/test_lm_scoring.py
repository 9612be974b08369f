"""Scores from the sharded, quantised trigram model match a dict-based reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adweir.llm.elias_fano import EliasFano, Trie
from adweir.llm.lm_scoring import DISCOUNT, score_documents
from adweir.llm.parcels import pack, unpack
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    create_documents_df,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)

END = None
NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=300)


@settings(database=None, deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_lookup(values, queries):
    values, queries = np.sort(values), np.array(queries + values)
    sequence = EliasFano(EliasFano.encode(values))

    indices, found = sequence.successor(queries, 0 * queries, 0 * queries + len(values))

    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == values.searchsorted(queries).tolist()
    assert found.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))

    assert 64 * len(EliasFano.encode(values)) / len(values) < 12.1


@settings(database=None, deadline=None)
@given(st.sets(st.tuples(*[st.integers(0, 4)] * 3)))
def test_trie_finds_exactly_the_encoded_paths(paths):
    trie = Trie(list(Trie.encode(np.array(sorted(paths), np.int64).reshape(-1, 3).T)))
    queries = list(np.ndindex(6, 6, 6))

    for depth, nodes in enumerate(trie.walk(np.array(queries).T), 1):
        node_by_prefix = {
            path: node
            for node, path in enumerate(sorted({path[:depth] for path in paths}))
        }
        assert nodes.tolist() == [
            node_by_prefix.get(path[:depth], -1) for path in queries
        ]


def test_pack_unpack_round_trip():
    columns = [
        np.array([-1, 2**62, 0]),
        np.zeros(5, np.int64),
        np.array([], np.int64),
        np.arange(999),
    ]

    assert [column.tolist() for column in unpack(pack(columns))] == [
        c.tolist() for c in columns
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def reference_scores(train_texts, texts):
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        padded = [END, END, *tokenize(text)]
        for i in range(2, len(padded)):
            for length in range(3):
                counts_by_context[tuple(padded[i - length : i])][padded[i]] += 1
    unigrams = counts_by_context[()]
    smoothed_total = unigrams.total() + len(unigrams) + 1

    def compute_probability(context, word):
        if not context:
            return (unigrams[word] + 1) / smoothed_total
        counts = counts_by_context[context]
        backoff_prob = compute_probability(context[1:], word)
        smoothed_count = (
            max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff_prob
        )
        return smoothed_count / counts.total() if counts else backoff_prob

    for text in texts:
        padded = [END, END, *tokenize(text)]
        trigrams = list(zip(padded, padded[1:], padded[2:]))
        yield {
            "n_tokens": len(trigrams),
            "n_known": sum(word in unigrams for *_, word in trigrams),
            "train_tokens": unigrams.total(),
            "base_score": pytest.approx(
                sum(math.log10(compute_probability((), w)) for *_, w in trigrams)
            ),
            "score": pytest.approx(
                sum(math.log10(compute_probability((u, v), w)) for u, v, w in trigrams),
                abs=0.1 + 0.01 * len(trigrams),
            ),
        }


def test_scores_match_reference_model_regardless_of_sharding(spark):
    rng = random.Random(0)
    phrases = [f"of the {generate_text(seed, 3)}" for seed in range(60)]
    texts = [
        " ".join(rng.choices(phrases, k=8)) + f" {generate_text(-n, 2)}"
        for n in range(150)
    ]
    texts += [None, "", " \t", "OF THE É é\x0bof\xa0the", "never seen", "of"]
    documents_df = create_documents_df(spark, texts)
    train_filter = F.col("doc_id") % 7 != 0

    unsharded = collect_by_id(score_documents(documents_df, train_filter))
    sharded = collect_by_id(
        score_documents(documents_df.repartition(3), train_filter, block_tokens=300)
    )

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 7]
    for doc_id, expected in enumerate(reference_scores(train_texts, texts)):
        assert unsharded[doc_id] == {"doc_id": doc_id, **expected}
    assert sharded == unsharded
    assert all(
        unsharded[doc_id]["score"] > unsharded[doc_id]["base_score"]
        for doc_id in range(0, 150, 7)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a c"), (2, None), (3, "a b c " * 100_000)]

    actual = records(
        score_documents(
            with_colliding_columns(create_df(spark, rows), "score"), F.col("doc_id") < 3
        )
    )

    expected = reference_scores(["a b", "a b", None], [text for _, text in rows])
    actual.sort(key=lambda row: [1, None, 2, 3].index(row["doc_id"]))
    for row, expected_row in zip(actual, expected, strict=True):
        assert {name: row[name] for name in expected_row} == expected_row
    assert_colliding_columns_preserved(actual)


def test_handles_empty_training_set(spark):
    (row,) = records(score_documents(create_documents_df(spark, ["a b"]), F.lit(False)))

    assert list(row.values()) == [0, 3, 0, 0, 0.0, 0.0]
