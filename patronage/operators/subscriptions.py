"""Subscription analytics over a plan change log.

``events`` are typed change-log rows ``(customer_id, plan_id, start_date)``
(see :func:`patronage.sources.loaders.valid_subscription_events`); ``plans``
is the five-row plan dimension ``(plan_id, plan_name, price)``.  ``history``
is the output of :func:`plan_history`, which most reports read; callers
persist it once and reuse it.

Per customer, events are ordered by ``start_date`` then ``plan_id`` so two
changes on one day have a fixed order.  Several "customer" counts count
events, as documented per operator: a customer who repeats a plan counts
twice there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import (
    as_date,
    in_year,
    join_names,
    month_label,
    month_name,
    month_start,
    percent_tenths,
    ratio_decimal,
    round_half_up_ratio,
    tenths_label,
)
from patronage.operators.relational import in_force, small_dimension, with_neighbours

TRIAL = "trial"
BASIC_MONTHLY = "basic monthly"
PRO_MONTHLY = "pro monthly"
PRO_ANNUAL = "pro annual"
CHURN = "churn"
REPORT_YEAR = 2020
SNAPSHOT_DATE = dt.date(2020, 12, 31)

HISTORY_COLUMNS = [
    "customer_id",
    "plan_id",
    "plan_name",
    "start_date",
    "next_plan",
    "next_date",
    "first_date",
    "past_plan",
    "past_date",
]


def _plan_names(plans: DataFrame) -> DataFrame:
    return small_dimension(plans.select("plan_id", "plan_name"))


def plan_history(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Each event with the customer's next and previous plan, their dates and first date.

    Events on plans missing from ``plans`` are dropped first.  Repeated events
    are ordered as one row with a count
    (:func:`patronage.operators.relational.with_neighbours`), so that what is
    sorted of a customer is bounded by days and plans.
    """
    named = events.select("customer_id", "plan_id", "start_date").join(_plan_names(plans), "plan_id")
    linked = with_neighbours(named, "customer_id", "start_date", "plan_id", ["plan_name"])
    return linked.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        F.col("next_plan_name").alias("next_plan"),
        F.col("next_start_date").alias("next_date"),
        F.col("first_start_date").alias("first_date"),
        F.col("past_plan_name").alias("past_plan"),
        F.col("past_start_date").alias("past_date"),
    )


def customer_journeys(events: DataFrame, plans: DataFrame, customers: DataFrame) -> DataFrame:
    """Readable journey of selected customers: first date, plans in order, gaps between changes.

    ``customers`` lists the ids to report.  Events on unknown plans keep
    their place in the order (they separate their neighbours) but add no text.
    """
    chosen = events.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    dim = small_dimension(plans.select("plan_id", "plan_name", F.lit(True).alias("known")))
    ev = chosen.select("customer_id", "plan_id", "start_date").join(dim, "plan_id", "left")
    ev = ev.withColumn("known", F.col("known").isNotNull())
    linked = with_neighbours(ev, "customer_id", "start_date", "plan_id", ["plan_name", "known"]).where("known")
    gap = F.concat(
        F.datediff("next_start_date", "start_date").cast("string"), F.lit(" days before "), F.col("next_plan_name")
    )
    order = [F.col("seq")]
    plan_list = F.array_sort(F.collect_list(F.struct(*order, F.col("plan_name").alias("text"))))
    gap_list = F.array_sort(F.collect_list(F.when(F.col("next_known"), F.struct(*order, gap.alias("text")))))
    return linked.groupBy("customer_id").agg(
        F.min("start_date").alias("start_date"),
        join_names(F.transform(plan_list, lambda s: s["text"]), ",").alias("plans"),
        join_names(F.transform(gap_list, lambda s: s["text"]), ",").alias("days_difference"),
    )


def customer_count(events: DataFrame) -> DataFrame:
    """Distinct customers ever seen in the change log (any plan)."""
    return events.agg(F.count_distinct("customer_id").alias("all_customers"))


def monthly_plan_starts(events: DataFrame, plans: DataFrame, plan: str = TRIAL) -> DataFrame:
    """Events on ``plan`` per calendar month of their start; empty months are absent."""
    on_plan = events.join(_plan_names(plans).where(F.col("plan_name") == plan), "plan_id", "left_semi")
    monthly = on_plan.groupBy(F.trunc("start_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("trial_count")
    )
    return monthly.select(
        month_label(F.col("_month")).alias("month"), month_name(F.col("_month")).alias("month_name"), "trial_count"
    )


def plan_starts_after(events: DataFrame, plans: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Events starting after ``year``, per plan id (unknown ids show a NULL name)."""
    later = events.where(F.col("start_date") >= as_date(dt.date(year + 1, 1, 1)))
    counts = later.groupBy("plan_id").agg(F.count(F.lit(1)).alias("plan_count"))
    return counts.join(_plan_names(plans), "plan_id", "left").select("plan_id", "plan_name", "plan_count")


def churn_rate(events: DataFrame, plans: DataFrame, churn_plan: str = CHURN) -> DataFrame:
    """Customers who churned, and churn events as a share of all customers (one decimal).

    The share counts churn events, so a customer who churned twice counts
    twice in the numerator.  Aggregating per customer first keeps the global
    step to one row per customer.
    """
    churn_ids = _plan_names(plans).where(F.col("plan_name") == churn_plan).select("plan_id", F.lit(1).alias("is_churn"))
    flagged = events.join(churn_ids, "plan_id", "left")
    per_customer = flagged.groupBy("customer_id").agg(F.sum(F.coalesce("is_churn", F.lit(0))).alias("churns"))
    totals = per_customer.agg(
        F.count(F.when(F.col("churns") > 0, True)).alias("churned_customer_count"),
        F.sum("churns").alias("_events"),
        F.count(F.lit(1)).alias("_customers"),
    )
    return totals.select(
        "churned_customer_count",
        ratio_decimal(F.col("_events") * 100, F.col("_customers"), 1).alias("churned_customer_percentage"),
    )


def churn_after_trial(
    history: DataFrame, events: DataFrame, from_plan: str = TRIAL, to_plan: str = CHURN
) -> DataFrame:
    """Customers who moved straight from ``from_plan`` to ``to_plan``, and their whole percent of all customers."""
    moved = (
        history.where((F.col("plan_name") == from_plan) & (F.col("next_plan") == to_plan))
        .select("customer_id")
        .distinct()
        .withColumn("_moved", F.lit(1))
    )
    everyone = events.select("customer_id").distinct()
    totals = everyone.join(moved, "customer_id", "left").agg(
        F.count("_moved").alias("customer_number"), F.count(F.lit(1)).alias("_customers")
    )
    pct = round_half_up_ratio(F.col("customer_number") * 100, F.col("_customers"), 0)
    return totals.select("customer_number", F.concat(pct.cast("string"), F.lit("%")).alias("customer_percentage"))


def next_plan_distribution(history: DataFrame, from_plan: str = TRIAL) -> DataFrame:
    """The plan that follows ``from_plan``: count and share of ``from_plan`` rows.

    A row with no later event forms a NULL group that shows 0 but stays in
    the denominator.  The total is taken over the handful of grouped rows.
    """
    groups = history.where(F.col("plan_name") == from_plan).groupBy("next_plan").agg(
        F.count("next_plan").alias("plan_count"), F.count(F.lit(1)).alias("_rows")
    )
    total = F.sum("_rows").over(Window.partitionBy())
    return groups.select(
        "next_plan", "plan_count", tenths_label(percent_tenths(F.col("plan_count"), total)).alias("plan_percent")
    )


def plan_mix_as_of(history: DataFrame, as_of: dt.date | str = SNAPSHOT_DATE) -> DataFrame:
    """Count and share of customers on each plan on ``as_of`` (churn included)."""
    day = as_date(as_of)
    current = history.where(in_force(F.col("start_date"), F.col("next_date"), day))
    counts = current.groupBy("plan_name").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select(
        "plan_name",
        "customer_count",
        tenths_label(percent_tenths(F.col("customer_count"), total)).alias("customer_percent"),
    )


def upgrades_in_year(history: DataFrame, to_plan: str = PRO_ANNUAL, year: int = REPORT_YEAR) -> DataFrame:
    """Distinct customers who moved into ``to_plan`` during ``year`` (from any plan)."""
    moved = history.where((F.col("next_plan") == to_plan) & in_year(F.col("next_date"), year))
    return moved.agg(F.max("next_plan").alias("next_plan"), F.count_distinct("customer_id").alias("customers_count"))


def _days_to(history: DataFrame, plan: str) -> DataFrame:
    return history.where(F.col("plan_name") == plan).select(
        F.datediff("start_date", "first_date").alias("days")
    )


def days_to_plan(history: DataFrame, plan: str = PRO_ANNUAL) -> DataFrame:
    """Mean days from a customer's first event to each start of ``plan``.

    Counts starts, not distinct customers: a return to the plan counts again.
    """
    days = _days_to(history, plan)
    return days.agg(
        ratio_decimal(F.sum("days"), F.count(F.lit(1)), 1).alias("average_days"),
        F.count(F.lit(1)).alias("customer_count"),
    )


def days_to_plan_histogram(history: DataFrame, plan: str = PRO_ANNUAL, width: int = 30) -> DataFrame:
    """:func:`days_to_plan` split into ``width``-day buckets ``[w*b, w*(b+1))``."""
    days = _days_to(history, plan).withColumn("_bucket", F.floor(F.col("days") / width).cast("long"))
    buckets = days.groupBy("_bucket").agg(
        ratio_decimal(F.sum("days"), F.count(F.lit(1)), 1).alias("average_days"),
        F.count(F.lit(1)).alias("customers_count"),
    )
    label = F.concat((F.col("_bucket") * width).cast("string"), F.lit("-"), ((F.col("_bucket") + 1) * width).cast("string"))
    return buckets.select(label.alias("breakdown_group"), "average_days", "customers_count")


def plan_downgrades(history: DataFrame, plans: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Moves to a smaller or shorter plan per month of ``year``, with the monthly revenue given up.

    Counts moves from pro to basic and from annual to monthly.  An annual plan
    earns a twelfth of its price a month; the loss is rounded once, half away
    from zero, is negative where the new plan costs more a month, and NULL
    where a price is missing.
    """
    yearly = F.col("price").cast("decimal(20,2)") * F.when(F.col("plan_name") == PRO_ANNUAL, F.lit(1)).otherwise(F.lit(12))
    prices = plans.groupBy("plan_name").agg(F.max(yearly).alias("yearly"))
    moves = history.where(
        in_year(F.col("next_date"), year)
        & (
            ((F.col("plan_name") == PRO_MONTHLY) & (F.col("next_plan") == BASIC_MONTHLY))
            | ((F.col("plan_name") == PRO_ANNUAL) & F.col("next_plan").isin(BASIC_MONTHLY, PRO_MONTHLY))
        )
    )
    counted = moves.groupBy(
        month_start(F.col("next_date")).alias("month"), F.col("plan_name").alias("from_plan"), F.col("next_plan").alias("to_plan")
    ).agg(F.count(F.lit(1)).alias("downgrades"), F.count_distinct("customer_id").alias("customers"))
    old = small_dimension(prices.select(F.col("plan_name").alias("from_plan"), F.col("yearly").alias("_old")))
    new = small_dimension(prices.select(F.col("plan_name").alias("to_plan"), F.col("yearly").alias("_new")))
    lost = F.round(F.col("downgrades").cast("decimal(15,0)") * (F.col("_old") - F.col("_new")).cast("decimal(15,2)") / F.lit(12), 2)
    return counted.join(old, "from_plan", "left").join(new, "to_plan", "left").select(
        "month", "from_plan", "to_plan", "downgrades", "customers", lost.cast("decimal(20,2)").alias("monthly_revenue_lost")
    )


def transition_count(
    history: DataFrame, from_plan: str = PRO_MONTHLY, to_plan: str = BASIC_MONTHLY, year: int = REPORT_YEAR
) -> DataFrame:
    """Direct moves from ``from_plan`` to ``to_plan`` during ``year`` (each move counts)."""
    moves = history.where(
        (F.col("plan_name") == from_plan) & (F.col("next_plan") == to_plan) & in_year(F.col("next_date"), year)
    )
    return moves.agg(F.count(F.lit(1)).alias("customers_count"))
