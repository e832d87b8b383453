"""Report runners: run a family of reports with the programme's parameters and write each.

Each report goes to its own folder below the run folder, replacing an
earlier run.  Row counts are observed while writing (one pass, no recount).
Any failing report fails the whole run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.operators import billing as B
from patronage.operators import loyalty as L
from patronage.operators import subscriptions as S
from patronage.plans.loyalty_reports import counted_once
from patronage.plans.storage import write_table
from patronage.session import job_dir
from patronage.sources import loaders
from patronage.sources.tables import Dataset


def write_reports(spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str) -> DataFrame:
    """Write every report to ``folder/<name>`` and return ``(report, row_count)`` rows."""
    counts = []
    for name, build in reports.items():
        observation = Observation(name)
        observed = build().observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(f"{folder}/{name}")
        counts.append((name, int(observation.get["rows"])))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def loyalty_report_builders(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The fourteen loyalty reports with the programme's parameters."""
    p, m, b = purchases, menu, members
    return {
        "customer_spend": lambda: L.customer_spend(p, m),
        "visit_days": lambda: L.visit_days(p),
        "first_items": lambda: L.first_items(p, m),
        "first_basket": lambda: L.first_basket(p, m),
        "top_products": lambda: L.top_products(p, m, k=1),
        "favourite_items": lambda: L.favourite_items(p, m),
        "first_purchase_as_member": lambda: L.first_purchase_as_member(p, m, b),
        "last_purchase_before_joining": lambda: L.last_purchase_before_joining(p, m, b),
        "spend_before_joining": lambda: L.spend_before_joining(p, m, b),
        "loyalty_points": lambda: L.loyalty_points(p, m, L.BONUS_PRODUCTS, L.POINTS_PER_UNIT, L.BONUS_MULTIPLIER),
        "member_points": lambda: L.member_points(p, m, b, L.BONUS_PRODUCTS, L.POINTS_PER_UNIT, L.BONUS_MULTIPLIER),
        "promotion_points": lambda: L.promotion_points(
            p, m, b, L.POINTS_CUTOFF, L.PROMOTION_DAYS, L.BONUS_PRODUCTS, L.POINTS_PER_UNIT, L.BONUS_MULTIPLIER
        ),
        "purchase_ledger": lambda: L.purchase_ledger(p, m, b),
        "ranked_purchase_ledger": lambda: L.ranked_purchase_ledger(p, m, b),
    }


def run_loyalty_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fourteen loyalty reports and write each to its own folder.

    The purchases are counted and dealt by customer once, for all reports.
    """
    d = Dataset(spark, data_dir)
    with counted_once(d.purchases) as purchases:
        builders = loyalty_report_builders(purchases, d.menu, d.members)
        return write_reports(spark, builders, job_dir(spark, "loyalty_reports", data_dir))


def subscription_report_builders(
    events: DataFrame, plans: DataFrame, history: DataFrame, sample: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Every subscription and billing report over a persisted history."""
    return {
        "plan_history": lambda: history,
        "customer_journeys": lambda: S.customer_journeys(events, plans, sample),
        "customer_count": lambda: S.customer_count(events),
        "monthly_plan_starts": lambda: S.monthly_plan_starts(events, plans, S.TRIAL),
        "plan_starts_after": lambda: S.plan_starts_after(events, plans, S.REPORT_YEAR),
        "churn_rate": lambda: S.churn_rate(events, plans, S.CHURN),
        "churn_after_trial": lambda: S.churn_after_trial(history, events),
        "next_plan_distribution": lambda: S.next_plan_distribution(history, S.TRIAL),
        "plan_mix_as_of": lambda: S.plan_mix_as_of(history, S.SNAPSHOT_DATE),
        "upgrades_in_year": lambda: S.upgrades_in_year(history, S.PRO_ANNUAL, S.REPORT_YEAR),
        "days_to_plan": lambda: S.days_to_plan(history, S.PRO_ANNUAL),
        "days_to_plan_histogram": lambda: S.days_to_plan_histogram(history, S.PRO_ANNUAL, 30),
        "transition_count": lambda: S.transition_count(history, S.PRO_MONTHLY, S.BASIC_MONTHLY, S.REPORT_YEAR),
        "opening_charges": lambda: B.opening_charges(history, plans),
        "payment_schedule": lambda: B.payment_schedule(history, plans, S.REPORT_YEAR),
    }


def run_subscription_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log, persist the plan history once, then run every report over it."""
    d = Dataset(spark, data_dir)
    folder = job_dir(spark, "subscription_reports", data_dir)
    raw = d.subscription_events
    write_table(loaders.quarantined_subscription_events(raw), f"{folder}/_quarantine")
    events = write_table(loaders.valid_subscription_events(raw), f"{folder}/_events")
    history = write_table(S.plan_history(events, d.plans), f"{folder}/_plan_history")
    builders = subscription_report_builders(events, d.plans, history, d.journey_sample)
    return write_reports(spark, builders, folder)
