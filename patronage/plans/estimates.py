"""Jobs for approximate reports and the churn-propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import approx as A
from patronage.operators import churn_model as C
from patronage.plans.subscription_reports import events_and_plans, history_of
from patronage.sources.tables import Dataset


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = events_and_plans(spark, data_dir)
    return A.approx_customer_count(events)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_monthly_active_customers(Dataset(spark, data_dir).purchases)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_products(Dataset(spark, data_dir).purchases, k=10)


def approx_days_to_plan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_days_to_plan_quantiles(history_of(spark, data_dir))


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on intervals that began early enough before the scoring date, and score the intervals in force then."""
    return C.churn_propensity(history_of(spark, data_dir), C.SCORING_DATE)
