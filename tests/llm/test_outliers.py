"""Tests for text statistics and robust covariance estimates, checked against SQL and NumPy references."""

import random
import re

import numpy as np
import pytest

from orderloom.llm import queries, robust_covariance
from orderloom.llm.outliers import flag_outlier_documents
from orderloom.llm.text_statistics import text_statistics
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    get_final_plan,
    collect_sorted_rows,
    table,
)


def test_text_statistics_match_hand_computed_values(spark):
    texts = [
        "a b c d\n \na b c d\n \n#é* b c d\r\n<x>",
        "a a a",
        "a a a a",
        "one two three four " * 100_000,
        None,
    ]
    assert collect_sorted_rows(text_statistics(documents(spark, texts), "doc_id")) == [
        (0, 13, 17, 4, 4, 1, 11),
        (1, 3, 3, 0, 1, 0, 0),
        (2, 4, 4, 0, 1, 0, 4),
        (3, 400_000, 1_500_000, 0, 1, 0, 400_000),
        (4, 0, 0, 0, 0, 0, 0),
    ]


def test_text_statistics_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices("ab  \n\n\r\x0b#", k=60)) for _ in range(200)),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_tables_equal(
        text_statistics(docs, "doc_id"),
        run_reference_sql(str(tmp_path), "text_statistics"),
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        robust_covariance.chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.999, 4)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 18.467], abs=1e-3)


def test_estimates_match_exact_concentration_steps_with_20_percent_outliers(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8, 0], [0.8, 1.0, 0], [0, 0, 4.0]])
    points = rng.multivariate_normal([1, 2, 3], covariance, 5000)
    points[:1000] = rng.normal([4, -1, 3], 0.7, (1000, 3))
    rows = [
        *((1, point) for point in points.tolist()),
        *[(2, [5.0, 5.0, 5.0])] * 50,
        (3, [0.0, 0.0, 0.0]),
    ]
    fitted_df = robust_covariance.fit(
        table(spark, "cohort int, point array<double>", rows),
        [0.01] * 3,
        0.75,
        10,
        1e-3,
    )
    estimate, constant_cohort_estimate = (
        row["estimate"] for row in records(fitted_df, "cohort")
    )

    inliers = points[1000:]
    for _ in range(20):
        centered = points - inliers.mean(axis=0)
        precision = np.linalg.inv(np.cov(inliers.T, bias=True))
        inliers = points[
            np.argsort(np.sum(centered @ precision * centered, axis=1))[:3750]
        ]
    # Consistency correction: the central 75% of a 3D normal distribution has 1 / 1.609 of the full variance.
    expected_cov = 1.609 * np.cov(inliers.T, bias=True)
    assert estimate["centre"] == pytest.approx(inliers.mean(axis=0), abs=0.02)
    assert np.linalg.inv(np.reshape(estimate["precision"], (3, 3))) == pytest.approx(
        expected_cov, abs=0.05
    )
    assert estimate["log_det"] == pytest.approx(
        np.linalg.slogdet(expected_cov)[1], abs=0.01
    )
    assert constant_cohort_estimate["precision"] == pytest.approx(
        np.eye(3).ravel() * 1e4, abs=1e-3
    )


def test_flags_outliers_per_cohort(spark):
    def generate_markup_text(seed: int) -> str:
        return re.sub(r"(\S+ \S+) ", r"\1 | ", generate_text(seed, 200))

    cases = [
        *((generate_text(seed, 200), "en", "web", True) for seed in range(200)),
        *((generate_markup_text(seed), "en", "web", False) for seed in range(10)),
        *((generate_markup_text(seed), "en", None, True) for seed in range(45)),
        *(
            (
                generate_text(seed, 600).replace("o ", "o").replace("n ", "n"),
                None,
                "web",
                True,
            )
            for seed in range(45)
        ),
        (generate_text(1, 200), None, "web", False),
        (generate_text(1, 200), "en", "tiny source", True),
        (generate_markup_text(1), "en", "tiny source", False),
        (generate_markup_text(1), "tiny language", "web", True),
        *(
            (text, "en", "web", False)
            for text in [
                *EDGE_CASE_TEXTS,
                generate_text(1, 49),
                generate_text(1, 30) * 5,
            ]
        ),
    ]
    rows = [(doc_id, *case[:3], None) for doc_id, case in enumerate(cases)]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]),
        "kept",
        "point",
        "n_words",
        "_words",
    )
    expected = [(doc_id, case[3]) for doc_id, case in enumerate(cases)]
    assert collect_sorted_rows(
        flag_outlier_documents(docs).select("doc_id", "kept")
    ) == [expected[0], *expected]


def test_handles_empty_input(spark):
    assert flag_outlier_documents(documents(spark, [])).count() == 0


def test_query_separates_high_and_low_quality_documents_without_python_udfs(
    spark, data_dirs
):
    result_df = queries.text_outliers(spark, data_dirs["sample"])
    expected = run_reference_sql(data_dirs["sample"], "text_statistics")
    assert_tables_equal(result_df.select(*expected.column_names), expected)
    assert not re.search("Python|Arrow", get_final_plan(result_df))
    rows = records(result_df)
    kept_by_quality = {0: [], 1: []}
    for label in read_sorted_rows(data_dirs["sample"], "labels"):
        if not rows[label["doc_id"]]["base_failed"]:
            kept_by_quality[label["quality"]].append(rows[label["doc_id"]]["kept"])
    assert np.mean(kept_by_quality[1]) > 0.95 and np.mean(kept_by_quality[0]) < 0.1
    assert not any(row["kept"] for row in rows if row["base_failed"])
