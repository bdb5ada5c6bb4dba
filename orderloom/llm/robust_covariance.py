"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a cohort's points whose covariance has
the smallest determinant. It is computed with the concentration steps of Rousseeuw and Van Driessen (1999)
from two fixed initializations, with a variance floor as in the regularized form of Boudt et al. (2020).

Each step needs the points nearest to the previous estimate. To avoid sorting them, it aggregates points
into narrow distance bins (shells) and takes bins in order of distance, weighting the last one fractionally.
A step is therefore one aggregation over all points, and map-side partial aggregation keeps the shuffle
small regardless of cohort size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log2,
    min_by,
    struct,
)

from orderloom.operators.joins import lookup_join, union_all
from orderloom.sinks.scratch import IterationCheckpoint, materialize

_SHELLS_PER_DOUBLING = 64


def fit(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float,
    min_points: int,
    tolerance: float,
) -> DataFrame:
    """Fit an MCD estimate to the ``point`` array column for each ``cohort``.

    Returns ``cohort`` and an ``estimate`` struct (``centre``, ``precision``, ``log_det``).

    ``support`` is the fraction of points used for each estimate. ``std_floors`` are squared and added to the
    variances, so distances stay finite even when a feature is constant for most points. Cohorts with fewer
    than ``min_points`` points are omitted. A run converges when a step lowers ``log_det`` by no more than
    ``tolerance``. The floors give ``log_det`` a lower bound, which guarantees termination.
    """
    checkpoint = IterationCheckpoint("estimates")
    active_count_expr = count_if("improving")
    estimates, n_active = checkpoint.advance(
        _initialize_estimates(points, std_floors, min_points), active_count_expr
    )
    while n_active:
        updated = _run_concentration_step(
            points, estimates.where("improving"), std_floors, support
        )
        updated = updated.withColumn(
            "improving", expr("before - estimate.log_det") > tolerance
        ).drop("before")
        estimates, n_active = checkpoint.advance(
            union_all([estimates.where("NOT improving"), updated]), active_count_expr
        )
    best_estimate = min_by("estimate", struct("estimate.log_det", "start")).alias(
        "estimate"
    )
    return materialize(estimates.groupBy("cohort").agg(best_estimate), "estimates")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``estimate``."""
    deviations = [f"(point[{i}] - estimate.centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{left} * {right} * estimate.precision[{n}]"
        for n, (left, right) in enumerate(product(deviations, repeat=2))
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + term for term in range(200 + 10 * dof))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _initialize_estimates(
    points: DataFrame, std_floors: Sequence[float], min_points: int
) -> DataFrame:
    """Build two initial estimates per cohort: one from medians and IQRs, one from the empirical mean and covariance."""
    dims = range(len(std_floors))
    quartiles = [
        f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 1000)" for i in dims
    ]
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    variances = [f"pow(({q}[2] - {q}[0]) / 1.349, 2)" for q in quartiles]
    robust = _build_moments_struct(
        [f"{q}[1]" for q in quartiles], lambda i, j: variances[i] if i == j else "0D"
    )
    empirical = _build_moments_struct(
        [f"avg(point[{i}])" for i in dims],
        lambda i, j: f"covar_pop(point[{i}], point[{j}])",
    )
    cohort_stats = points.groupBy("cohort").agg(
        count("*").alias("n"), array(robust, empirical).alias("both")
    )
    initial_moments = cohort_stats.where(col("n") >= min_points).selectExpr(
        "cohort", "posexplode(both) AS (start, moments)"
    )
    estimate = _estimate(std_floors).withField("log_det", lit(math.inf))
    return initial_moments.select(
        "cohort", "start", estimate.alias("estimate"), lit(True).alias("improving")
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    dims = range(len(std_floors))
    sum_terms = {f"sum_{i}": f"point[{i}]" for i in dims}
    sum_terms |= {
        f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = floor(
        _SHELLS_PER_DOUBLING
        * log2(squared_mahalanobis_distance(len(std_floors)) + 1e-6)
    ).alias("shell")
    bin_stats = (
        lookup_join(points, estimates, "cohort")
        .groupBy(
            "cohort", "start", col("estimate.log_det").alias("before"), distance_bin
        )
        .agg(
            count("*").alias("n"),
            *(expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()),
        )
    )
    window = Window.partitionBy("cohort", "start")
    n_needed = (
        ceil(support * F.sum("n").over(window))
        - F.sum("n").over(window.orderBy("shell"))
        + col("n")
    )
    support_bins = bin_stats.withColumn(
        "share", least(n_needed / col("n"), lit(1.0))
    ).where("share > 0")

    # Truncating a normal distribution shrinks its covariance by a known factor, so correct for it.
    correction = support / _chi_square_cdf(
        chi_square_quantile(support, len(std_floors)), len(std_floors) + 2
    )
    means = {name: f"(sum(share * {name}) / sum(share * n))" for name in sum_terms}
    centre = [means[f"sum_{i}"] for i in dims]
    moments = _build_moments_struct(
        centre,
        lambda i, j: f"{correction}D * ({means[f'sum_{i}_{j}']} - {centre[i]} * {centre[j]})",
    )
    fitted = support_bins.groupBy("cohort", "start").agg(
        F.max("before").alias("before"), moments.alias("moments")
    )
    return fitted.select(
        "cohort", "start", "before", _estimate(std_floors).alias("estimate")
    )


def _build_moments_struct(centre: Sequence[str], covariance_fn) -> Column:
    """Build a struct of the centre and the covariance matrix, flattened in row-major order."""
    entries = (
        covariance_fn(*sorted(indices))
        for indices in product(range(len(centre)), repeat=2)
    )
    return expr(
        f"named_struct('centre', array({', '.join(centre)}), 'covariance', array({', '.join(entries)}))"
    )


def _estimate(std_floors: Sequence[float]) -> Column:
    """Build the estimate struct from ``moments``, inverting the regularized covariance with the sweep operator.

    Sweeping a matrix on every pivot yields its negated inverse, and the product of the pivots is its determinant.
    """
    n_dims = len(std_floors)
    regularization = ", ".join(
        f"{std_floors[i] ** 2 if i == j else 0}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    pivot = f"s.matrix[k * {n_dims + 1}]"
    row = f"int(n div {n_dims})"
    column = f"n % {n_dims}"
    return expr(
        f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('matrix', zip_with(moments.covariance, array({regularization}), (a, b) -> a + b), 'log_det', 0D),
        (s, k) -> named_struct(
            'matrix', transform(s.matrix, (cell, n) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - s.matrix[{row} * {n_dims} + k] * s.matrix[k * {n_dims} + {column}] / {pivot} END),
            'log_det', s.log_det + ln({pivot})),
        s -> named_struct(
            'centre', moments.centre, 'precision', transform(s.matrix, cell -> -cell), 'log_det', s.log_det))"""
    )
