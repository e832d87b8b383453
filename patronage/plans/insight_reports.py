"""Jobs for the lifecycle and loyalty insight reports, and the ordered ledger export."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import lifecycle as LC
from patronage.operators import loyalty as L
from patronage.operators import loyalty_insights as LI
from patronage.plans.storage import write_table
from patronage.plans.subscription_reports import events_and_plans, history_of
from patronage.session import checkpoint_root, job_dir
from patronage.sources.tables import Dataset


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.plan_transition_matrix(history_of(spark, data_dir))


def customer_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.customer_plan_as_of(history_of(spark, data_dir))


def daily_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.daily_plan_mix(history_of(spark, data_dir))


def trial_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.trial_cohort_retention(history_of(spark, data_dir))


def churn_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.churn_reactivations(history_of(spark, data_dir))


def plan_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.plan_tenure(history_of(spark, data_dir))


def churn_by_trial_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.churn_by_trial_month(history_of(spark, data_dir))


def paid_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a subscriber is to stay a number of days after first paying."""
    return LC.paid_survival_curve(*events_and_plans(spark, data_dir))


def member_enrolment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.member_enrolment_by_month(d.members, d.purchases)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.customer_profile(d.purchases, d.menu, d.members)


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.monthly_product_revenue(d.purchases, d.menu)


def spend_around_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.spend_around_enrolment(d.purchases, d.menu, d.members)


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return LI.visit_gaps(Dataset(spark, data_dir).purchases)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.customer_lifetime_value(d.purchases, d.menu)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return LI.rfm_segments(d.purchases, d.menu)


def late_purchase_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return LI.late_purchase_arrivals(Dataset(spark, data_dir).purchases)


LEDGER_ORDER = ["customer_id", "order_date", "product_name", "price", "member"]
# A task sorts about this many rows, however long the table is.
SORTED_ROWS_PER_TASK = 1_000_000


def number_sorted_rows(df: DataFrame, order: list[str], n_rows: int, position: str = "row_position") -> DataFrame:
    """Sort ``df`` globally and number the rows 1, 2, ... in that order.

    The sort is a range-partitioned shuffle.  It has as many parts as ``n_rows``,
    the number of rows in ``df``, calls for, so the memory of a task doesn't grow
    with the table.  The sorted partitions are checkpointed so their boundaries
    stay fixed, each partition's row count gives its starting offset (a table
    with one row per partition), and each row adds its place within the
    partition.  No step gathers rows into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    by = [F.col(c).asc_nulls_first() for c in order]
    sorted_rows = df.repartitionByRange(max(1, math.ceil(n_rows / SORTED_ROWS_PER_TASK)), *by).sortWithinPartitions(*by)
    tagged = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    # A partition is read in the order it was written in, so its positions ascend.
    return numbered.select(*df.columns, pos.cast("long").alias(position))


def ordered_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase ledger in display order with an explicit ``row_position``.

    Files are written in partition order and each is sorted, so reading the
    files in name order follows ``row_position``.
    """
    d = Dataset(spark, data_dir)
    ledger = L.purchase_ledger(d.purchases, d.menu, d.members)
    numbered = number_sorted_rows(ledger, LEDGER_ORDER, d.purchases.count())
    return write_table(numbered, job_dir(spark, "ordered_ledger_export", data_dir))
