"""Reports on the published nine-column table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from orderloom.functions.amounts import sum_money
from orderloom.plans.cleaning import finite_lines

MEASURES = ("price", "freight_value", "total_value")
PERCENTILES = (25, 50, 75, 95, 99)

# This accuracy limits the quantile sketch's rank error to 0.1 percentage points.
_QUANTILE_ACCURACY = 1000


def preview(table: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows."""
    return table.limit(n_rows)


def statuses(table: DataFrame) -> DataFrame:
    """Return the distinct order statuses that passed the job's filter."""
    return table.select("order_status").distinct()


def revenue_by_city(table: DataFrame) -> DataFrame:
    """Sum revenue by city, without normalizing city names. Despite its name, ``order_count`` counts order lines."""
    return table.groupBy("customer_city").agg(
        count("*").alias("order_count"), sum_money("total_value").alias("total_revenue")
    )


def top_cities(table: DataFrame, n_cities: int = 10) -> DataFrame:
    """Return the top cities by revenue, breaking ties by city name in ascending order."""
    return (
        revenue_by_city(table)
        .orderBy(desc("total_revenue"), asc_nulls_last("customer_city"))
        .limit(n_cities)
    )


def value_quantiles(table: DataFrame) -> DataFrame:
    """Estimate quantiles of each measure per state in a single pass, using bounded-size sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantile_aggs = (
        percentile_approx(measure, fractions, _QUANTILE_ACCURACY).alias(measure)
        for measure in MEASURES
    )
    state_quantiles = (
        finite_lines(table)
        .groupBy("customer_state")
        .agg(count("*").alias("n_items"), *quantile_aggs)
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return (
        state_quantiles.unpivot(
            ["customer_state", "n_items"], list(MEASURES), "measure", "quantiles"
        )
        .select("*", explode(percentile_map).alias("percent_point", "approx_value"))
        .select("customer_state", "measure", "percent_point", "n_items", "approx_value")
    )
