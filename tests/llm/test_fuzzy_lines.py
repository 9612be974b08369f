"""Fuzzy line deduplication matches a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.llm import edit_distance, linking
from adweir.llm.edit_distance import (
    are_within_distance,
    levenshtein_distance,
    is_within_distance,
)
from adweir.llm.fuzzy_lines import drop_repeated_lines, normalize_lines
from adweir.llm.gram_bands import (
    NUM_BANDS,
    assign_band_buckets,
    keep_first_used_half,
    find_matching_bands,
)
from adweir.llm.simhash import bucket_similar_fingerprints, split_mask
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


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(database=None, deadline=None)
@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.text("ab c", max_size=40),
)
def test_edit_distance_is_exact(left, right, affix):
    left = affix + left + affix
    right = affix[3:] + right + affix
    distance = levenshtein(left, right)

    assert levenshtein_distance(left, right) == distance
    assert is_within_distance(left, right, distance)
    assert not is_within_distance(left, right, distance - 1)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0é", max_size=70), st.text("ab東", max_size=70)),
        max_size=12,
    ),
    st.sampled_from([1, 9]),
)
def test_batched_edit_distance_is_exact(texts, repeats):
    pairs = [(left * repeats, right * repeats) for left, right in texts]
    distances = np.array([levenshtein_distance(*pair) for pair in pairs], np.int64)

    assert are_within_distance(pairs, distances).all()
    assert not are_within_distance(pairs, distances - 1).any()


def test_edit_distance_of_randomly_edited_text_is_exact():
    # The deletions, repeated spans and inserted characters are synthetic.
    rng, pairs = random.Random(2), []
    for seed in range(600):
        line = edited = generate_text(seed, rng.randint(1, 40)) * rng.randint(1, 4)
        for _ in range(rng.randint(1, 6)):
            prefix_end = rng.randint(0, len(edited))
            suffix_start = max(prefix_end + rng.randint(-20, 20), 0)
            edited = (
                edited[:prefix_end]
                + rng.choice(["", "x", "é", "東京"])
                + edited[suffix_start:]
            )
        pairs.append((line, edited))
    distances = np.array([levenshtein_distance(*pair) for pair in pairs])

    assert are_within_distance(pairs, distances).all()
    assert not are_within_distance(pairs, distances - 1).any()


def test_lightly_edited_lines_skip_banded_dp(monkeypatch):
    # The word substitutions are synthetic.
    lines = [generate_text(seed, 60) for seed in range(100)]
    pairs = [
        (line, replace_words(line, [3, 30, 55], n)) for n, line in enumerate(lines)
    ]
    monkeypatch.setattr(
        edit_distance, "_banded", lambda *_: pytest.fail("a table was computed")
    )

    assert are_within_distance(
        pairs, np.array([len(line) // 5 for line in lines])
    ).all()


def test_normalizes_lines():
    lines = ["  Hello,\tWORLD! ", "", "---", "«Été» — l’an 2", "東京タワー。ok"]

    assert normalize_lines(pa.array(lines)) == [
        "hello world",
        "",
        "",
        "été l an 2",
        "東 京 タ ワ ー ok",
    ]


@pytest.mark.parametrize(
    "max_group", [10_000, 1_500], ids=["split in tasks", "split by Spark"]
)
def test_similar_fingerprints_share_a_bucket(spark, max_group):
    masks = split_mask(0, 4)
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**63), 2**63, 2_000) & ~split_mask(masks[3], 4)[0]
    bit_flips = np.bitwise_or.reduce(1 << rng.integers(0, 64, (400, 4)), axis=1)
    fingerprints = np.unique(np.append(fingerprints, fingerprints[:400] ^ bit_flips))
    buckets = defaultdict(dict)
    for row in records(
        bucket_similar_fingerprints(
            spark.createDataFrame(pa.table({"simhash": fingerprints})), 4, max_group
        )
    ):
        buckets[row["simhash"]].setdefault(row["table"], set()).add(row["bucket"])

    similar_pairs = np.argwhere(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= 4,
            1,
        )
    )

    assert len(similar_pairs) >= 400
    assert set(buckets) == set(fingerprints[similar_pairs].ravel().tolist())
    for a, b in fingerprints[similar_pairs].tolist():
        assert all(
            buckets[a][n] & buckets[b][n]
            for n, mask in enumerate(masks)
            if not (a ^ b) & mask
        )


@pytest.mark.parametrize(
    "block_words", [1 << 20, 4096], ids=["whole buckets", "split buckets"]
)
def test_line_deduplication_matches_brute_force(spark, block_words):
    rng = random.Random(0)
    base_lines = [generate_text(seed, size) for seed, size in enumerate((8, 40, 90))]
    lines = [
        replace_words(base, [rng.randrange(8)], n)
        for base in base_lines
        for n in range(50)
    ]
    lines += [generate_text(seed, 12) for seed in range(10, 60)] + [
        "All rights reserved."
    ] * 40
    lines += [
        "ALL RIGHTS -- RESERVED",
        " ".join(reversed(base_lines[2].split())),
        *base_lines,
    ]
    rng.shuffle(lines)
    normalized = [" ".join(re.findall(r"\w+", line.lower())) for line in lines]

    def is_similar(a, b):
        return 5 * levenshtein_distance(normalized[a], normalized[b]) <= max(
            len(normalized[a]), len(normalized[b])
        )

    component_ids = reference_connected_components(len(lines), is_similar)
    spans = [range(start, start + 5) for start in range(0, len(lines), 5)]
    texts = ["\n".join(lines[n] for n in span) for span in spans]

    actual = collect_by_id(
        drop_repeated_lines(create_documents_df(spark, texts), block_words=block_words)
    )

    assert len(set(component_ids)) < len(set(normalized)) - 60
    for doc_id, span in enumerate(spans):
        expected_lines = [lines[n] for n in span if component_ids[n] == n]
        expected = {
            "text": "\n".join(expected_lines),
            "n_lines": 5,
            "n_removed": 5 - len(expected_lines),
        }
        assert actual[doc_id] == {"doc_id": doc_id, **expected}


def test_recall_against_exact_edit_similarity(spark):
    # The word substitutions and typos are synthetic.
    rng, pairs = random.Random(1), []
    for seed in range(400):
        num_words = (2, 8, 20, 100)[seed % 4]
        line = generate_text(seed, num_words)
        edited = replace_words(line, rng.sample(range(num_words), num_words // 7), seed)
        typo_index = rng.randrange(len(edited))
        pairs.append((line, f"{edited[:typo_index]}x{edited[typo_index + 1 :]}"))
    similar_ids = {
        n
        for n, pair in enumerate(pairs)
        if 5 * levenshtein_distance(*pair) <= max(map(len, pair))
    }

    actual = records(
        drop_repeated_lines(create_documents_df(spark, map("\n".join, pairs)))
    )

    deduplicated_ids = {row["doc_id"] for row in actual if row["n_removed"]}
    assert len(similar_ids) > 350
    assert deduplicated_ids <= similar_ids
    assert len(deduplicated_ids) >= 0.99 * len(similar_ids)


def test_cleans_up_intermediate_checkpoints(spark):
    def get_checkpoint_bytes():
        files = Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        return sum(file.stat().st_size for file in files)

    texts = [f"{generate_text(seed, 30)}\nAll rights reserved." for seed in range(500)]
    bytes_before = get_checkpoint_bytes()

    actual = records(drop_repeated_lines(create_documents_df(spark, texts)))

    assert sum(row["n_removed"] for row in actual) == 499
    assert get_checkpoint_bytes() - bytes_before < sum(map(len, texts)) / 4


def test_processes_tiles_in_passes_with_bounded_shuffle_size(spark, monkeypatch):
    def map_groups_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args)

    # The word substitutions are synthetic.
    lines = [generate_text(seed, 40) for seed in range(200)]
    texts = [f"{line}\n{replace_words(line, [5], n)}" for n, line in enumerate(lines)]
    map_groups = linking.map_groups
    shuffle_row_counts = []
    monkeypatch.setattr(linking, "map_groups", map_groups_spy)
    monkeypatch.setattr(linking, "_MIN_PASS_ROWS", 1)

    actual = collect_by_id(drop_repeated_lines(create_documents_df(spark, texts)))

    assert [actual[n]["text"] for n in range(200)] == lines
    assert len(shuffle_row_counts) > 4
    assert max(shuffle_row_counts) <= 400


def test_band_buckets_contain_exactly_the_nodes_that_share_a_band(spark):
    rng = np.random.default_rng(0)
    signature_halves = rng.integers(1, 12, (600, 2, NUM_BANDS), np.uint16)
    signature_halves[:300, :, :5] = 1
    signature_halves[::3, 0] = signature_halves[1::3, 1] = 0
    node_ids = (np.arange(600) * 200 + (1 << 33)).tolist()
    expected = defaultdict(set)
    for row, half, band in np.argwhere(signature_halves).tolist():
        values = signature_halves[row, half].take(
            [band, band + 1, band + 3], mode="wrap"
        )
        expected[band, half, values.tobytes()].add(node_ids[row])
    shared_keys = sorted(
        (key for key in expected if len(expected[key]) > 1), reverse=True
    )
    signatures = pa.table(
        {"node": node_ids, "signature": [row.tobytes() for row in signature_halves]}
    )

    small_bucket_rows, large_bucket_rows = map(
        records, assign_band_buckets(spark.createDataFrame(signatures))
    )

    actual = defaultdict(set)
    for row in small_bucket_rows + large_bucket_rows:
        actual[row["table"], row["bucket"]].add(row["node"])
    assert small_bucket_rows and large_bucket_rows
    assert {frozenset(members): band for (band, _), members in actual.items()} == {
        frozenset(expected[key]): key[0] for key in shared_keys
    }


def test_merged_buckets_preserve_similar_length_pairs_in_every_band(spark):
    rng = np.random.default_rng(1)
    signature_halves = rng.integers(1, 9, (500, 2, NUM_BANDS), np.uint16)
    signature_halves[:200][rng.random((200, 2, NUM_BANDS)) < 0.8] = 1
    signature_halves[::3, 0] = signature_halves[1::3, 1] = 0
    lengths = rng.choice(
        np.array([4, 5, 40, 50, 80, 100, 126, 40_000, 50_000], np.int32), 500
    )
    rows_by_band_key = defaultdict(list)
    for row, half, band in np.argwhere(signature_halves).tolist():
        values = signature_halves[row, half].take(
            [band, band + 1, band + 3], mode="wrap"
        )
        rows_by_band_key[band, half, values.tobytes()].append(row)
    columns = {"signature": signature_halves, "length": lengths}
    binary_columns = {
        name: [row.tobytes() for row in column] for name, column in columns.items()
    }
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.arange(500) * 200, **binary_columns})
    )

    small_bucket_rows, large_bucket_rows = map(
        records, assign_band_buckets(nodes_df, merged=True, min_ratio=0.8)
    )

    buckets = defaultdict(set)
    for row in small_bucket_rows + large_bucket_rows:
        bands = [band for band in range(NUM_BANDS) if row["tables"] >> band & 1]
        assert row["table"] == bands[0]
        for band in bands:
            buckets[row["node"] // 200, band].add(row["bucket"])
    shares_bucket = {True: [], False: []}
    for (band, _, _), rows in rows_by_band_key.items():
        for a, b in combinations(rows, 2):
            is_similar_length = 5 * min(lengths[a], lengths[b]) >= 4 * max(
                lengths[a], lengths[b]
            )
            shares_bucket[is_similar_length].append(
                bool(buckets[a, band] & buckets[b, band])
            )
    assert small_bucket_rows and large_bucket_rows
    assert all(shares_bucket[True])
    assert not all(shares_bucket[False])


def test_near_duplicates_are_not_shuffled_once_per_band(spark, monkeypatch):
    def map_groups_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args)

    # The word substitutions are synthetic.
    texts = [replace_words(generate_text(0, 60), [n % 60], n) for n in range(600)]
    map_groups = linking.map_groups
    shuffle_row_counts = []
    monkeypatch.setattr(linking, "map_groups", map_groups_spy)

    actual = records(drop_repeated_lines(create_documents_df(spark, texts)))

    assert [row["doc_id"] for row in actual if not row["n_removed"]] == [0]
    assert max(shuffle_row_counts) <= 10 * len(texts)


def test_lines_in_different_tiers_do_not_match_transitively():
    signature_halves = np.ones((3, 2, NUM_BANDS), np.uint16)
    signature_halves[0, 1] = signature_halves[1, 0] = 0
    short_tier, long_tier, both_tiers = signature_halves.reshape(3, 1, -1).view(
        np.uint8
    )

    assert not find_matching_bands(short_tier, long_tier)
    assert find_matching_bands(short_tier, both_tiers) & find_matching_bands(
        long_tier, both_tiers
    )
    assert not find_matching_bands(
        short_tier, keep_first_used_half(both_tiers)
    ) & find_matching_bands(long_tier, keep_first_used_half(both_tiers))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\n\n---\nA, b!\n\n---"),
        (4, "a b"),
        (5, "own"),
        (5, "own"),
    ]
    rows += [
        (None, "own\nlast"),
        (6, long_text),
        (7, f"top\n{replace_words(long_text, [7, 99_000], 0)}"),
    ]

    actual = records(
        drop_repeated_lines(with_colliding_columns(create_df(spark, rows), "n_lines"))
    )

    assert {
        row["doc_id"]: (row["text"], row["n_lines"], row["n_removed"]) for row in actual
    } == {
        1: (None, 0, 0),
        2: ("", 1, 0),
        3: ("a b\n\n---\n\n---", 6, 1),
        4: ("", 1, 1),
        5: ("own", 1, 0),
        None: ("last", 2, 1),
        6: (long_text, 1, 0),
        7: ("top", 2, 1),
    }
    assert len(actual) == 8
    assert_colliding_columns_preserved(actual)
