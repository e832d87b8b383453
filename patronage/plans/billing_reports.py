"""Billing report jobs: charges, payment schedules, revenue and the payments table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import billing as B
from patronage.operators.subscriptions import REPORT_YEAR, plan_history
from patronage.plans.storage import write_table
from patronage.plans.subscription_reports import events_and_plans
from patronage.session import job_dir, run_dir

#: Years whose payments are kept.
PAYMENT_YEARS = (2020, 2021)


def _history_and_plans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events, plans = events_and_plans(spark, data_dir)
    return plan_history(events, plans), plans


def opening_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    history, plans = _history_and_plans(spark, data_dir)
    return B.opening_charges(history, plans)


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    history, plans = _history_and_plans(spark, data_dir)
    return B.payment_schedule(history, plans, REPORT_YEAR)


def payment_schedule_stated_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    history, plans = _history_and_plans(spark, data_dir)
    return B.payment_schedule_stated_rules(history, plans, REPORT_YEAR)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report year's payments without their numbers."""
    history, plans = _history_and_plans(spark, data_dir)
    return B.payments_of_year(history, plans, REPORT_YEAR)


def monthly_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_recurring_revenue(_payments(spark, data_dir))


def subscription_revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.subscription_revenue_per_customer(_payments(spark, data_dir))


def revenue_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.revenue_by_plan_month(_payments(spark, data_dir))


def reactivation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year revenue split by whether customers came back after churning."""
    history, plans = _history_and_plans(spark, data_dir)
    return B.reactivation_revenue(history, B.payments_of_year(history, plans, REPORT_YEAR))


def upgrade_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.upgrade_credit_totals(opening_charges(spark, data_dir))


def double_billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who are owed money because the log has a plan change more than once."""
    events, plans = events_and_plans(spark, data_dir)
    return B.double_billed_customers(events, plans, REPORT_YEAR)


def earned_revenue_by_month(spark: SparkSession, data_dir: str, years: tuple[int, ...] = PAYMENT_YEARS) -> DataFrame:
    """Subscription revenue billed, earned and deferred in each month of ``years``, which follow each other."""
    history, plans = _history_and_plans(spark, data_dir)
    history = write_table(history, run_dir(spark, "earned_revenue_plan_history", data_dir))
    payments = reduce(DataFrame.unionAll, [B.payments_of_year(history, plans, year) for year in years])
    return B.earned_revenue_by_month(payments, dt.date(years[0], 1, 1), dt.date(years[-1], 12, 1))


def write_payments(history: DataFrame, plans: DataFrame, years: Iterable[int], path: str) -> DataFrame:
    """Write each year's payments into its own ``payment_year`` partition of ``path``.

    Each year is computed and written on its own, so a rerun replaces exactly
    the years it computes and leaves every other year untouched.
    """
    table = None
    for year in years:
        rows = B.payment_schedule(history, plans, year).withColumn("payment_year", F.lit(year))
        # A year's folder is overwritten by name: also one that has no payments any more.
        write_table(rows.drop("payment_year"), f"{path}/payment_year={year}")
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table


def build_payments_table(spark: SparkSession, data_dir: str, years: Iterable[int] = PAYMENT_YEARS) -> DataFrame:
    """Validate the event log, build the plan history once and write the payments table."""
    history, plans = _history_and_plans(spark, data_dir)
    path = job_dir(spark, "payments", data_dir)
    persisted = write_table(history, run_dir(spark, "payments_plan_history", data_dir))
    years = list(years)
    table = write_payments(persisted, plans, years, path)
    return table.where(F.col("payment_year").isin(years)).select(*B.PAYMENT_COLUMNS, "payment_year")
