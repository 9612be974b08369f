"""Source mixing meets its per-source targets, both in total and throughout the output order."""

from collections import Counter

import pytest

from adweir.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    records,
    create_df,
    with_colliding_columns,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_mix_meets_targets_interleaves_sources_and_is_deterministic(spark):
    sources = ["large"] * 300 + ["small"] * 20 + [None] * 100
    rows = [
        (n, "word " * (5 if n % 2 else 15), source) for n, source in enumerate(sources)
    ]
    documents_df = create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    weights_df = create_df(
        spark, [("large", 2.0), ("small", 3.0), (None, 1.0)], WEIGHTS_SCHEMA
    )

    mix = plan_mix(documents_df, weights_df, budget_share=1.0, max_epochs=2)
    repartitioned_mix = plan_mix(
        documents_df.repartition(5), weights_df, budget_share=1.0, max_epochs=2
    )

    report = collect_by_id(mix.report())
    assert report == collect_by_id(repartitioned_mix.report())
    # max_epochs caps the small source at 400 words; the others split the remaining 3,800 words 2:1.
    for source, target in {"small": 400, "large": 3800 * 2 / 3, None: 3800 / 3}.items():
        source_rows = [row for row in report.values() if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, abs=20)
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )

    words_by_source = Counter()
    sampled_rows = records(mix.apply(documents_df).orderBy("position"))
    for row in sampled_rows:
        assert row["position"] == words_by_source.total()
        words_by_source[row["source"]] += len(row["text"].split())
        assert abs(words_by_source["large"] / 2 - words_by_source[None]) <= 15
    assert 4200 - 15 < words_by_source.total() <= 4200
    assert Counter(row["doc_id"] for row in sampled_rows) == Counter(
        {doc_id: r["copies"] for doc_id, r in report.items()}
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (3, "z", "a"),
    ]
    rows += [
        (None, "w " * 200_000, "b"),
        (4, "unlisted", "c"),
        (5, "weightless", "d"),
        (6, " ", "e"),
    ]
    documents_df = with_colliding_columns(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), "epoch", "size"
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 1.0),
        ("d", None),
        ("e", 9.0),
        ("absent", 9.0),
    ]

    mix = plan_mix(
        documents_df,
        create_df(spark, weights, WEIGHTS_SCHEMA),
        budget_share=5,
        max_epochs=2,
    )

    report = Counter(
        (row["doc_id"], row["size"], row["target"], row["taken"])
        for row in records(mix.report())
    )
    assert report == Counter(
        [(1, 0, 10, 0), (2, 0, 10, 0), (3, 2, 10, 4), (3, 2, 10, 4), (3, 1, 10, 2)]
        + [(None, 200_000, 400_000, 400_000), (4, 1, 0, 0), (5, 1, 0, 0), (6, 0, 0, 0)]
    )
    sampled_rows = records(mix.apply(documents_df))
    assert sorted(row["epoch"] for row in sampled_rows) == [1] * 7 + [2] * 7
    assert_colliding_columns_preserved(sampled_rows)


def test_heavily_duplicated_row_is_partially_sampled(spark):
    rows = [(None, "much copied", "hot")] * 300 + [
        (n, f"text {n}", "other") for n in range(600)
    ]
    documents_df = with_colliding_columns(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), "repeat", "tie"
    )
    weights_df = create_df(spark, [("hot", 1.0), ("other", 3.0)], WEIGHTS_SCHEMA)

    mix = plan_mix(documents_df, weights_df, budget_share=0.5, max_epochs=2)

    report = records(mix.report())
    sampled_rows = records(mix.apply(documents_df.repartition(3)))
    assert len(report) == len(rows)
    for source, target in {"hot": 225, "other": 675}.items():
        num_words = sum(row["taken"] for row in report if row["source"] == source)
        assert num_words == pytest.approx(target, abs=2)
        assert num_words == sum(2 for row in sampled_rows if row["source"] == source)
    assert sorted(row["position"] for row in sampled_rows) == [*range(0, 900, 2)]
    assert_colliding_columns_preserved(sampled_rows)


def test_weights_cycle_by_code_point_with_null_last(spark):
    rows = [
        (0, "", source) for source in ("b", None, "a10", "a9", "Z", "😀", "～", "b")
    ]

    weights = dict(
        assign_cyclic_weights(
            create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), (3, 1, 2)
        ).collect()
    )

    assert weights == {"Z": 3, "a10": 1, "a9": 2, "b": 3, "～": 1, "😀": 2, None: 3}
