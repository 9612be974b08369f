"""Near-duplicate clustering matches a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adweir.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from adweir.llm.prob_minhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    reference_connected_components,
    replace_words,
    create_documents_df,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)


def shingle_counts(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_similarity(x, y):
    """Compute the probability Jaccard similarity directly from its definition."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in weight_pairs.items())
        for (x_i, y_i), count in weight_pairs.items()
        if x_i and y_i
    )


def test_similarity_and_signatures_match_weighted_reference():
    repeated_phrase = generate_text(1, 6)
    prefix = generate_text(2, 40)
    texts = [
        f"{prefix} {' '.join([repeated_phrase] * repeats)}" for repeats in (2, 3, 12)
    ] + [generate_text(3, 50)]
    shingles = build_weighted_shingles(pa.array(texts))
    signatures = compute_signatures(shingles, 4096)

    for i in range(len(texts)):
        expected = reference_similarity(
            shingle_counts(texts[0]), shingle_counts(texts[i])
        )
        assert probability_jaccard(shingles, 0, i) == pytest.approx(expected)
        assert np.mean(signatures[0] == signatures[i]) == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_do_not_depend_on_batching():
    texts = ["one", generate_text(1, 3000), "", generate_text(2, 7)]

    batched = compute_signatures(build_weighted_shingles(pa.array(texts)), 192)

    unbatched = [
        compute_signatures(build_weighted_shingles(pa.array([text])), 192)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    "block_words", [1 << 20, 4096], ids=["whole buckets", "split buckets"]
)
def test_clusters_match_brute_force(spark, block_words):
    rng = random.Random(0)
    base_text = generate_text("base", 120)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 3)), n)
        for n in range(150)
    ]
    chain = [generate_text("chain", 100)]
    for step in range(8):
        chain.append(replace_words(chain[-1], [10 * step + 7], step))
    texts += (
        chain
        + [f"{base_text[:400]} {generate_text(n, 60)}" for n in range(20)]
        + [texts[5]] * 60
    )
    rng.shuffle(texts)
    counts = list(map(shingle_counts, texts))
    expected = reference_connected_components(
        len(texts), lambda a, b: reference_similarity(counts[a], counts[b]) > 0.8 - 1e-9
    )

    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), block_words=block_words
        )
    )

    assert 30 < len(set(expected)) < 150
    assert [actual[n]["class_id"] for n in range(len(texts))] == expected
    assert all(
        row["class_size"] == expected.count(row["class_id"]) for row in actual.values()
    )
    assert all(row["is_duplicate"] == (n != expected[n]) for n, row in actual.items())


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(1, 200_000)
    base_words = generate_text(2, 104).split()
    text_at_threshold = " ".join(base_words[:84])
    other_words = generate_text(3, 104).split()
    texts = [None, "", " \n", "Two words", "two\tWORDS", "two more"]
    texts += [long_text, replace_words(long_text, [199_990], 0)]
    texts += [
        " ".join(base_words),
        text_at_threshold,
        " ".join(other_words),
        " ".join(other_words[:83]),
    ]
    texts += [f"{long_text[:500_000]} {generate_text(4, 100_000)}"]

    actual = collect_by_id(
        cluster_near_duplicates(
            with_colliding_columns(create_documents_df(spark, texts))
        )
    )

    assert [actual[n]["class_id"] for n in range(13)] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
        8,
        10,
        11,
        12,
    ]


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (2, first),
        (2, first),
        (None, first),
        (2, second),
        (None, third),
        (None, third),
    ]

    deduplicated = records(
        drop_near_duplicates(with_colliding_columns(create_df(spark, rows)))
    )

    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[1::2]
    )
    assert_colliding_columns_preserved(deduplicated)


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(create_documents_df(spark, []), 0.5)
