"""Subscription report jobs over a dataset folder (``subscription_events``, ``plans``, ``journey_sample``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import subscriptions as S
from patronage.plans.storage import write_table
from patronage.session import run_dir
from patronage.sources.loaders import valid_subscription_events
from patronage.sources.tables import Dataset


def events_and_plans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    d = Dataset(spark, data_dir)
    return valid_subscription_events(d.subscription_events), d.plans


def history_of(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.plan_history(events, plans)


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan history and persist it for reuse by later reports, in a folder of this run."""
    return write_table(history_of(spark, data_dir), run_dir(spark, "plan_history", data_dir))


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.customer_journeys(events, plans, Dataset(spark, data_dir).journey_sample)


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = events_and_plans(spark, data_dir)
    return S.customer_count(events)


def monthly_plan_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.monthly_plan_starts(events, plans, S.TRIAL)


def plan_starts_after(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.plan_starts_after(events, plans, S.REPORT_YEAR)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.churn_rate(events, plans, S.CHURN)


def churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.churn_after_trial(S.plan_history(events, plans), events)


def next_plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.next_plan_distribution(history_of(spark, data_dir), S.TRIAL)


def plan_mix_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plan_mix_as_of(history_of(spark, data_dir), S.SNAPSHOT_DATE)


def upgrades_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.upgrades_in_year(history_of(spark, data_dir), S.PRO_ANNUAL, S.REPORT_YEAR)


def days_to_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.days_to_plan(history_of(spark, data_dir), S.PRO_ANNUAL)


def days_to_plan_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.days_to_plan_histogram(history_of(spark, data_dir), S.PRO_ANNUAL, 30)


def transition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.transition_count(history_of(spark, data_dir), S.PRO_MONTHLY, S.BASIC_MONTHLY, S.REPORT_YEAR)


def plan_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    events, plans = events_and_plans(spark, data_dir)
    return S.plan_downgrades(S.plan_history(events, plans), plans, S.REPORT_YEAR)
