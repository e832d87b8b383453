"""Approximate counts and quantiles for very large logs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed few tens of kilobytes however many customers
there are, merged map-side before the shuffle.  Quantiles use
``percentile_approx`` (a mergeable quantile summary with rank error of about
``1 / accuracy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.expressions import month_start
from patronage.operators.subscriptions import PRO_ANNUAL

# Relative standard deviation of the distinct-count sketches (0.5%).
DISTINCT_RSD = 0.005
# Rank accuracy of quantile summaries: rank error about 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_customer_count(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct customers in the change log."""
    return events.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("all_customers_estimate"))


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month (every month with purchases)."""
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate")
    )


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased product ids with their unit counts.

    A grouped count is already a single pass whose shuffle carries one row
    per product per task (Spark combines map-side), so its counts are exact
    at the cost of a sketch; ties go to the lower id.
    """
    counts = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("estimated_units"))
    )
    return counts.orderBy(F.col("estimated_units").desc(), F.col("product_id").asc()).limit(k)


def approx_days_to_plan_quantiles(history: DataFrame, plan: str = PRO_ANNUAL, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of days from first event to ``plan``."""
    days = history.where(F.col("plan_name") == plan).select(F.datediff("start_date", "first_date").alias("days"))
    quantiles = F.percentile_approx("days", [0.5, 0.9], accuracy)
    summary = days.agg(F.count(F.lit(1)).alias("row_count"), quantiles.alias("_q"))
    return summary.select(
        "row_count",
        F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
    )
