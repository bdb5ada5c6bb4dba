"""Buyer segments by recency, frequency and spend."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from orderloom.errors import NotConverged
from orderloom.session import run_concurrently
from orderloom.sinks.scratch import materialize_with_metric

_FEATURE_EXPRS = (
    "double(recency_days)",
    "ln(n_orders)",
    "log1p(greatest(total_revenue, 0))",
)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def segment_buyers(
    buyers: DataFrame, n_segments: int = 5, max_passes: int = 300
) -> DataFrame:
    """Assign each buyer in ``reports.buyers.lifetime_value`` a ``segment``, numbered from 1 by ascending mean spend."""
    features = [expr(feature_expr) for feature_expr in _FEATURE_EXPRS]
    # Rounding error can give a constant feature a tiny standard deviation, which scaling would amplify.
    stat_exprs = [
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features
    ]
    buyers = buyers.select(
        "customer_unique_id", "recency_days", "n_orders", "total_revenue"
    )
    buyers, feature_stats = materialize_with_metric(
        buyers, "buyers", struct(*stat_exprs)
    )
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", lit(1))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments, seed=seed, initSteps=5, maxIter=max_passes, tol=0.01
        ).fit(features_df)

    best_model = min(
        run_concurrently(buyers.sparkSession, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_passes:
        raise NotConverged(f"the segments were still moving after {max_passes} passes")
    clustered = best_model.transform(features_df)
    cluster_spend = (
        clustered.groupBy("prediction")
        .agg(avg("total_revenue").alias("spend"))
        .collect()
    )
    cluster_ids = [
        row.prediction
        for row in sorted(cluster_spend, key=lambda row: (row.spend, row.prediction))
    ]
    segment = array_position(lit(cluster_ids), col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))
