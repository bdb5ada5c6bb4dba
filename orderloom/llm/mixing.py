"""Mix sources to target weights by Poisson resampling, using only DataFrame operations.

A source of size S with a target share w in a mix of size T must be sampled at the rate
w * T / S. Each document's copy count is drawn from the Poisson distribution with that mean,
by inverse transform sampling on a hash of its id. This needs no coordination between documents, treats
downsampling and upsampling alike, and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.columns import make_unique_column_name
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize, materialize_with_metric
from orderloom.sources.tables import create_small_dataframe

# Maximum copies exploded from one row. Larger counts are split into runs that can be repartitioned.
_COPIES_PER_RUN = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` (``doc_id``, ``source``, ``text``), emitting each row zero or more times in random global order.

    ``weights`` are relative, and unlisted sources are dropped. By default, a source's weight is
    its size to the power ``1 / temperature``. Sizes are sums of ``size``, which defaults to text length in characters,
    and the expected size of the mix is ``epochs`` times the total size of ``docs``.

    Adds or replaces ``copy`` (0-based) and ``shuffle_key``, the sort key. Null is treated as a regular
    source, and a null text has size 0; a source of size 0 is dropped. Rows with the same id get
    the same copy count. The result depends on ``seed``, but not on the partitioning.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    rates = compute_sampling_rates(
        docs, weights, temperature, epochs, length("text") if size is None else size
    )
    cdf_col = make_unique_column_name(docs, "_law")
    run_col = make_unique_column_name(docs, "_run")
    cdfs, max_rate = materialize_with_metric(
        _build_poisson_cdfs(rates).toDF("source", cdf_col),
        "rates",
        F.max(f"{cdf_col}.rate"),
    )

    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    n_copies = col(f"{cdf_col}.least") + F.size(
        F.filter(f"{cdf_col}.cumulative", lambda prob: prob <= uniform)
    )
    starts = when(n_copies > 0, sequence(lit(0), n_copies - 1, lit(_COPIES_PER_RUN)))
    runs = transform(
        starts, lambda start: array(start, least(start + _COPIES_PER_RUN, n_copies) - 1)
    )

    # The rates are materialized, so Spark broadcasts them if they are small, and otherwise splits a skewed source.
    source_col = make_unique_column_name(docs, "_source")
    sampled = docs.join(
        cdfs.toDF(source_col, cdf_col), col("source").eqNullSafe(col(source_col))
    )
    sampled = sampled.withColumn(run_col, explode(runs)).drop(source_col, cdf_col)
    if (max_rate or 0) > _COPIES_PER_RUN:
        sampled = sampled.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "doc_id",
            run_col,
        )
    copies = sampled.withColumn(
        "copy", explode(sequence(col(run_col)[0], col(run_col)[1]))
    ).drop(run_col)
    return copies.withColumn(
        "shuffle_key", xxhash64(lit(seed), "doc_id", "copy")
    ).orderBy("shuffle_key")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
    size: Column,
) -> DataFrame:
    """Return ``source`` and ``rate`` (expected copies per document) for every source in the mix."""
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(size).alias("size")).where("size > 0"),
        "sources",
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        target_weights = create_small_dataframe(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
        weighted = lookup_join(sizes, target_weights, "source", "left")
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rate = col("weight") * size_per_weight / col("size")
    return weighted.select("source", rate.alias("rate")).where("rate > 0")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a struct per source with ``rate``, the minimum count (``least``) and the CDF from it (``cumulative``).

    The truncated tails are less probable than a 53-bit hash can resolve. Probabilities are accumulated
    in log space from P(k) / P(k - 1) = rate / k, since exp(-rate) underflows a double at rates of 746 and above.
    """
    half_width = "(10 * sqrt(rate) + 15)"
    counts = rates.selectExpr(
        "*",
        f"explode(sequence(greatest(0, floor(rate - {half_width})), ceil(rate + {half_width}))) AS k",
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("k")
    cdf_rows = (
        counts.withColumn(
            "log_odds", F.sum(expr("IF(k = 0, 0, ln(rate / k))")).over(running_window)
        )
        .withColumn(
            "odds", exp(col("log_odds") - F.max("log_odds").over(source_window))
        )
        .withColumn(
            "chance",
            F.sum("odds").over(running_window) / F.sum("odds").over(source_window),
        )
    )
    cdf = sort_array(collect_list("chance")).alias("cumulative")
    return cdf_rows.groupBy("source").agg(
        struct(F.max("rate").alias("rate"), F.min("k").alias("least"), cdf)
    )
