"""Adaptive quality filtering per language and source, using only DataFrame operations.

No fixed threshold on word length or symbols suits every language and source. Instead, each cohort's
mean and covariance are estimated robustly, so that its own outliers cannot distort them, and a document is
rejected if its text statistics make it a multivariate outlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, sqrt, zeroifnull

from orderloom.llm import robust_covariance
from orderloom.llm.text_statistics import text_statistics
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Maps each feature, transformed to be roughly normal, to its minimum scale in any cohort.
# Most good texts have no symbols or duplicate lines, so without the floors a single one would cause rejection.
FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.03,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def flag_outlier_documents(
    docs: DataFrame,
    confidence: float = 0.999,
    support: float = 0.75,
    min_cohort_size: int = 40,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` columns, ``base_failed``, ``kept`` and ``distance`` for each row.

    Documents that are too short or too repetitive fail the base rule, as do null and empty texts; they are
    rejected with a null distance. The rest are used for fitting, and kept if their Mahalanobis distance is within
    the ``confidence`` quantile for a multivariate normal. Up to ``1 - support`` of a cohort may be outliers.

    A (language, source) cohort with fewer than ``min_cohort_size`` such documents falls back to the estimate for its
    language. If that also has too few, its documents are kept with a null distance. Null is treated as a
    regular language or source, duplicate rows all count, and other columns are ignored.
    """
    if not (0.5 <= support < 1 and 0 < confidence < 1 and tolerance > 0):
        raise ValueError(
            "support must be from 0.5 to below 1, confidence between 0 and 1, and tolerance positive"
        )
    stats = materialize(text_statistics(docs, "doc_id", "lang", "source"), "statistics")
    features = stats.selectExpr(
        "*",
        f"{BASE_FAILURE_CONDITION} AS base_failed",
        f"IF({BASE_FAILURE_CONDITION}, NULL, array({', '.join(FEATURE_SCALE_FLOORS)})) AS point",
        "xxhash64(lang IS NULL, lang) AS language_cohort",
        "xxhash64(lang IS NULL, lang, source IS NULL, source) AS own_cohort",
    )
    cohort_expr = "explode(array(own_cohort, language_cohort)) AS cohort"
    cohort_features = features.where("NOT base_failed").selectExpr("point", cohort_expr)
    estimates = robust_covariance.fit(
        cohort_features,
        list(FEATURE_SCALE_FLOORS.values()),
        support,
        min_cohort_size,
        tolerance,
    )

    for level in ("own", "language"):
        features = lookup_join(
            features,
            estimates.toDF(f"{level}_cohort", level),
            f"{level}_cohort",
            "left",
        )
    distance = sqrt(
        robust_covariance.squared_mahalanobis_distance(len(FEATURE_SCALE_FLOORS))
    )
    scored = features.withColumn("estimate", coalesce("own", "language")).withColumn(
        "distance", distance
    )
    max_distance = (
        robust_covariance.chi_square_quantile(confidence, len(FEATURE_SCALE_FLOORS))
        ** 0.5
    )
    return scored.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        (~col("base_failed") & (zeroifnull("distance") <= max_distance)).alias("kept"),
        "n_lines",
        "distance",
    )
