"""Test ordinal regression against known parameters and the classifier against held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from orderloom.llm import grading, ordinal, queries
from orderloom.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows, table

RATINGS_SCHEMA = "doc_id long, grade int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=23)
    levels = np.arange(20) % 4
    loss = ordinal.Loss.of(params[:20], levels, params[20:])
    perturbed_losses = [
        ordinal.Loss.of(perturbed[:20], levels, perturbed[20:]).value
        for perturbed in params + 1e-6 * np.eye(23)
    ]
    assert (np.array(perturbed_losses) - loss.value) / 1e-6 == pytest.approx(
        np.append(loss.by_score, loss.by_gap), abs=1e-4
    )


def test_fit_recovers_weights_and_thresholds_and_excludes_noise_features():
    rng, n_samples = np.random.default_rng(1), 50_000
    features = rng.random((n_samples, 6)) < 0.4
    thresholds = np.array([-2.0, -0.5, 0.0, 3.0])
    ratings = 1 + np.searchsorted(
        thresholds, features[:, :2] @ [2.0, -1.0] + rng.logistic(size=n_samples)
    )
    sparse_rows = ordinal.SparseRows(
        features.nonzero()[1], np.append(0, features.sum(axis=1).cumsum())
    )
    model = ordinal.fit(sparse_rows, ratings, min_gain=5, ridge=0.02)
    assert dict(zip(model.slots, model.weights, strict=True)) == pytest.approx(
        {0: 2, 1: -1}, abs=0.1
    )
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.chances(sparse_rows).mean(axis=0) == pytest.approx(
        np.bincount(ratings)[1:] / n_samples, abs=0.01
    )


def test_converts_labels_to_grades(spark):
    labels = [(0, 1, 1), (1, None, 1), (2, 0, 0), (3, 1, 0), (4, 1, None), (5, None, 0)]
    grades_df = grading.labels_to_grades(
        table(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert [grade for _, grade in collect_sorted_rows(grades_df)] == [
        0,
        0,
        1,
        2,
        None,
        None,
    ]


def test_classifies_held_out_documents(spark, data_dirs):
    docs_df = load_table(spark, data_dirs["large"], "documents")
    ratings_df = grading.labels_to_grades(
        load_table(spark, data_dirs["large"], "labels")
    )
    graded_df = grading.with_grades(
        docs_df, grading.train_grader(docs_df, ratings_df.where("doc_id % 4 > 0"))
    )
    held_out_by_grade = graded_df.join(
        ratings_df.where("doc_id % 4 = 0"), "doc_id"
    ).groupBy("grade")
    toxic, low_quality, clean = collect_sorted_rows(
        held_out_by_grade.agg(avg(col("kept").cast("int")), avg("expected_grade"))
    )
    assert toxic[1] < 0.1 and low_quality[1] < 0.05 and clean[1] > 0.98
    assert [toxic[2], low_quality[2], clean[2]] == pytest.approx([0, 1, 2], abs=0.25)
    assert (
        get_final_plan(
            graded_df.where("kept").select("doc_id", "expected_grade")
        ).count("ArrowEvalPython")
        == 1
    )


def test_handles_edge_cases_and_detects_toxic_term_at_end_of_long_text(spark):
    # "grobnik" is a toxic term made up for this test.
    texts = [generate_text(seed, 60) + " grobnik" * (seed % 2) for seed in range(100)]
    docs_df = documents(
        spark,
        [
            *texts,
            generate_text(1, 100_000),
            generate_text(1, 100_000) + " GROBNIKS!",
            *EDGE_CASE_TEXTS,
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df), "grade", "kept", "_verdict"
    )
    ratings = [(doc_id, 0 if doc_id % 2 else 2) for doc_id in range(100)]
    ratings += [*ratings, (102, None), (None, 1), (999, 1)]
    model = grading.train_grader(
        docs_df, table(spark, RATINGS_SCHEMA, ratings), max_examples=60
    )
    actual = records(grading.with_grades(docs_df, model))
    assert list(model.grades) == [0, 2]
    assert actual[::2] == actual[1::2]
    assert [row["kept"] for row in actual[:210:2]] == [True, False] * 51 + [False] * 3
    assert all(
        0 <= row["tail_probability"] <= 1 and row["_verdict"] == "mine"
        for row in actual
    )


@pytest.mark.parametrize(
    "ratings, grade, chance", [([], None, None), ([(0, 2)], 2.0, 1.0)]
)
def test_handles_empty_ratings_single_grade_and_empty_input(
    spark, ratings, grade, chance
):
    docs_df = documents(spark, ["a b", None])
    model = grading.train_grader(docs_df, table(spark, RATINGS_SCHEMA, ratings))
    graded_df = grading.with_grades(docs_df, model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )
    assert collect_sorted_rows(graded_df) == [
        (0, grade, chance, True),
        (1, grade, chance, False),
    ]
    assert grading.with_grades(docs_df.limit(0), model).count() == 0


def test_query_grades_every_document(spark, data_dirs):
    actual = records(queries.graded_documents(spark, data_dirs["sample"]))
    assert len(actual) == load_table(spark, data_dirs["sample"], "documents").count()
    assert 0.65 < np.mean([row["kept"] for row in actual]) < 0.85
