"""The ordinal regression model predicts toxicity grades and detects held-out toxic documents."""

import numpy as np
import pytest

from adweir.llm.ordinal import SparseRows, fit_ordinal
from adweir.llm.queries import read_table
from adweir.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
    words,
)

GRADES_SCHEMA = "doc_id long, grade int"


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6_000, 3))
    grades = np.searchsorted(
        [-1, 0.5, 2], dense @ [1.5, -1, 0] + rng.logistic(size=len(dense))
    )
    features = SparseRows(
        *np.indices(dense.shape).reshape(2, -1), dense.ravel(), len(dense)
    )

    model = fit_ordinal(features, 3, grades, penalty=0.3)

    assert model.weights == pytest.approx([1.5, -1, 0], abs=0.1)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def generate_graded_text(seed, grade):
    """Generate text of a given grade using synthetic insults: "zxq..." is mild, "wvy..." severe."""
    stem = ("", "zxqj", "wvyc")[grade]
    return " ".join(
        [generate_text(seed, 40), *(stem + suffix for suffix in words(-seed - 1, 3))]
    )


def test_predicts_ordinal_grades_and_scores_edge_case_rows(spark):
    train_rows = [(n, generate_graded_text(n, n % 3)) for n in range(240)] + [
        (0, None),
        (None, "zxqj"),
        (1, "zzz"),
    ]
    grades = [(n, n % 3) for n in range(240)] + [
        (2, 0),
        (3, None),
        (None, 2),
        (6, -1),
        (999, 2),
    ]
    model = fit_toxicity(
        with_colliding_columns(create_df(spark, train_rows), "grade"),
        create_df(spark, grades, GRADES_SCHEMA),
    )
    test_rows = [
        (grade, generate_graded_text(900 + grade, grade)) for grade in range(3)
    ]
    test_rows += [
        test_rows[2],
        (None, None),
        (5, ""),
        (6, generate_text(0, 200_000) + " wvycba" * 20_000),
    ]

    scored = records(
        score_toxicity(
            with_colliding_columns(create_df(spark, test_rows), "toxic"), model
        )
    )

    assert [row["grade"] for row in scored] == [0, 1, 2, 2, 0, 0, 2]
    assert [row["severity"] for row in scored] == pytest.approx(
        [0, 1, 2, 2, 0, 0, 2], abs=0.2
    )
    assert [row["toxic"] for row in scored] == [row["grade"] > 0 for row in scored]
    assert_colliding_columns_preserved(scored)


def test_detects_every_term_in_large_toxic_vocabulary(spark):
    # The toxic terms are synthetic.
    terms = [f"{n:04}zxqj" for n in range(1_200)]
    toxic_texts = [
        f"{generate_text(n % 50, 10)} {terms[n // 4]}" for n in range(4 * len(terms))
    ]
    benign_texts = [generate_text(n % 50, 10) for n in range(2 * len(toxic_texts))]
    grades = [(n, int(n < len(toxic_texts))) for n in range(3 * len(toxic_texts))]
    model = fit_toxicity(
        create_documents_df(spark, toxic_texts + benign_texts),
        create_df(spark, grades, GRADES_SCHEMA),
    )
    test_texts = [f"{generate_text(term, 10)} {term}" for term in terms] + [
        generate_text("plain", 10)
    ]

    scored = records(score_toxicity(create_documents_df(spark, test_texts), model))

    assert [row["doc_id"] for row in scored if not row["toxic"]] == [len(terms)]


@pytest.mark.parametrize("grades", [[], [(0, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, grades):
    documents_df = create_documents_df(spark, ["some text"])

    model = fit_toxicity(
        documents_df, create_df(spark, grades, GRADES_SCHEMA), split_top_grade=True
    )

    assert score_toxicity(documents_df, model).select("severity", "toxic").first() == (
        0.0,
        False,
    )


def test_held_out_accuracy(spark, large_dir):
    documents_df = read_table(spark, large_dir, "documents")
    grades_df = read_table(spark, large_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_toxicity(
        documents_df, grades_df.filter("doc_id % 5 > 0"), split_top_grade=True
    )
    test_df = documents_df.join(
        grades_df.filter("doc_id % 5 = 0").toDF("doc_id", "truth"), "doc_id"
    )

    scored = records(score_toxicity(test_df, model).select("truth", "toxic"))

    assert len(model.regression.thresholds) == 2
    assert np.mean([row["toxic"] for row in scored if row["truth"]]) > 0.9
    assert np.mean([row["toxic"] for row in scored if not row["truth"]]) < 0.01
