"""Test that spaced seeds find every overlap found by a brute-force comparison of all windows."""

import random
from itertools import combinations

import pytest

from adweir.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    create_documents_df,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_seed_masks_tolerate_all_allowed_substitutions():
    placements = [
        {start + offset for offset, char in enumerate(mask) if char == "#"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]

    for substituted_positions in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(
            seed_positions.isdisjoint(substituted_positions)
            for seed_positions in placements
        )


def reference_overlap_span(text, item):
    """Return the (start, length) word span of matching windows over all alignments, or ``None``."""
    doc_words = text.split()
    item_words = item.split()
    overlap_positions = []
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            pos
            for pos, word in enumerate(item_words, shift)
            if doc_words[max(pos, 0) : pos + 1] == [word]
        ]
        for start in matches:
            window = [pos for pos in matches if start <= pos < start + WINDOW_WORDS]
            overlap_positions += (
                window if len(window) >= WINDOW_WORDS - MAX_SUBSTITUTIONS else []
            )
    return (
        (min(overlap_positions), max(overlap_positions) - min(overlap_positions) + 1)
        if overlap_positions
        else None
    )


@pytest.mark.parametrize("limit", [10_000, 0], ids=["broadcast", "salted join"])
def test_overlaps_match_brute_force(spark, limit):
    rng = random.Random(0)
    items = [generate_text(f"item {n}", 22) for n in range(4)]
    texts = []
    for doc_id in range(200):
        quote = replace_words(
            items[doc_id % 4], rng.sample(range(22), rng.randint(0, 8)), doc_id
        )
        quote = " ".join(quote.split()[rng.randint(0, 6) :])
        texts.append(
            f"{generate_text(doc_id, rng.randint(0, 9))} {quote} {generate_text(-doc_id, doc_id % 3)}"
        )
    expected = {
        (n, n % 4, *span)
        for n, text in enumerate(texts)
        if (span := reference_overlap_span(text, items[n % 4]))
    }
    benchmark = create_df(spark, list(enumerate(items)), ITEMS_SCHEMA)

    overlaps = find_overlaps(
        create_documents_df(spark, texts), benchmark, max_broadcast_seeds=limit
    )

    assert 80 < len(expected) < 170
    assert {tuple(row) for row in overlaps.drop("record").collect()} == expected


def test_short_items_match_within_substitution_limit(spark):
    items, cases = {
        size: generate_text(f"short {size}", size) for size in range(1, WINDOW_WORDS)
    }, []
    for size, item in items.items():
        substitutions = [
            positions
            for count in range(3)
            for positions in combinations(range(size), count)
        ]
        cases += [
            (size, replace_words(item, positions, size), len(positions) <= (size >= 7))
            for positions in substitutions
        ]
    cases += [
        (size, f"before {quote} after", should_match)
        for size, quote, should_match in cases
    ]
    documents = create_documents_df(spark, [quote for _, quote, _ in cases])

    overlaps = records(
        find_overlaps(documents, create_df(spark, list(items.items()), ITEMS_SCHEMA))
    )

    assert {(row["doc_id"], row["item_id"]) for row in overlaps} == {
        (n, size) for n, (size, _, should_match) in enumerate(cases) if should_match
    }


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    short_item = generate_text(2, 8)
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "too short to count"),
    ]
    benchmark = with_colliding_columns(create_df(spark, items, ITEMS_SCHEMA))
    clean = [
        (1, None),
        (2, ""),
        (3, "too short to tell"),
        (None, " ".join(item.split()[:10])),
    ]
    clean += [
        (4, " ".join(item.split()[10:])),
        (5, generate_text(3, 40)),
        (5, generate_text(3, 40)),
    ]
    contaminated = [
        (5, item.upper().replace(" ", ",\n")),
        (None, f"see {short_item}!"),
        (6, item),
        (6, item),
    ]
    contaminated += [
        (7, f"{generate_text(4, 300_000)} {item}"),
        (8, "too short to count"),
    ]
    documents = with_colliding_columns(
        create_df(spark, clean + contaminated), "contaminated"
    )

    flagged = records(flag_contaminated(documents, benchmark))
    decontaminated = records(drop_contaminated(documents, benchmark))

    assert (
        sorted(row["longest_overlap"] for row in flagged) == [0] * 7 + [4, 8] + [20] * 4
    )
    assert all(
        row["contaminated"] == ((row["doc_id"], row["text"]) in contaminated)
        for row in flagged
    )
    assert sorted(
        str((row["doc_id"], row["text"])) for row in decontaminated
    ) == sorted(map(str, clean))
    assert_colliding_columns_preserved(flagged + decontaminated)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [generate_text(1, 30)]),
            create_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )
