"""Subscription lifecycle analytics over the plan history.

Input ``history`` is :func:`patronage.operators.subscriptions.plan_history`.
A history row is *in force* on day ``t`` when ``start_date <= t <
next_date`` (an open end never closes).  At most one row per customer is in
force on any day: a same-day change or an exact repeat ends the earlier row
on the day it starts.

Day-by-day and month-by-month views never expand customers into one row
per day.  They count boundary events (a row entering or leaving force) and
take running sums over the small plan-by-day table, or expand a row only
into the handful of check days it covers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import as_date, month_index, month_start, percent_tenths, ratio_decimal, units_to_decimal
from patronage.operators.relational import in_force, small_dimension
from patronage.operators.subscriptions import BASIC_MONTHLY, CHURN, PRO_ANNUAL, PRO_MONTHLY, REPORT_YEAR, SNAPSHOT_DATE, TRIAL

PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
RETENTION_MONTHS = 12
RETENTION_HORIZON = dt.date(2021, 12, 31)


def plan_transition_matrix(history: DataFrame) -> DataFrame:
    """Moves between every pair of plans, per calendar year of the move."""
    moves = history.where(F.col("next_plan").isNotNull())
    return moves.groupBy(
        F.year("next_date").alias("transition_year"),
        F.col("plan_name").alias("from_plan"),
        F.col("next_plan").alias("to_plan"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers"))


def customer_plan_as_of(history: DataFrame, as_of: dt.date | str = SNAPSHOT_DATE) -> DataFrame:
    """Each customer's plan on ``as_of``: the name and start of the row in force."""
    day = as_date(as_of)
    return history.where(in_force(F.col("start_date"), F.col("next_date"), day)).select(
        "customer_id", "plan_name", "start_date"
    )


def daily_plan_mix(history: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Customers on each plan on every day of ``year`` (days with nobody on a plan are absent).

    Each row contributes +1 on the day it enters force within the year and -1
    on the day it leaves; a running sum per plan over the days gives the
    count, so the work is proportional to history rows, not rows times days.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    y0, y1 = F.lit(first), F.lit(last)
    live = history.where((F.col("start_date") <= y1) & (F.col("next_date").isNull() | (F.col("next_date") > y0)))
    enter = live.select("plan_name", F.greatest("start_date", y0).alias("day"), F.lit(1).alias("delta"))
    leave = live.where(F.col("next_date") <= y1).select("plan_name", F.col("next_date").alias("day"), F.lit(-1).alias("delta"))
    deltas = enter.unionByName(leave).groupBy("plan_name", "day").agg(F.sum("delta").alias("delta"))
    days = (
        deltas.select("plan_name")
        .distinct()
        .select("plan_name", F.explode(F.sequence(y0, y1)).alias("day"))
    )
    grid = days.join(deltas, ["plan_name", "day"], "left")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.partitionBy("plan_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = grid.select("day", "plan_name", running.cast("long").alias("customer_count"))
    return counted.where(F.col("customer_count") > 0)


def trial_cohort_retention(
    history: DataFrame,
    paid_plans: Sequence[str] = PAID_PLANS,
    churn_plan: str = CHURN,
    months: int = RETENTION_MONTHS,
    horizon: dt.date | str = RETENTION_HORIZON,
) -> DataFrame:
    """Paying and churned customers at each month end after the month they joined.

    Customers are grouped by the month of their first event.  For ``k = 0 ..
    months`` the check day is the last day of month ``cohort + k``; check days
    after ``horizon`` are skipped.  A history row is expanded only into the
    check days it is in force on (at most ``months + 1``).
    """
    limit_month = month_index(as_date(horizon))
    cohorts = history.select("customer_id", month_start(F.col("first_date")).alias("cohort_month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_since")
    ).where(month_index(F.col("cohort_month")) + F.col("months_since") <= limit_month)

    base = month_index(month_start(F.col("first_date")))
    lo = F.greatest(F.lit(0), month_index(F.col("start_date")) - base)
    open_hi = F.least(F.lit(months), limit_month - base)
    hi = F.when(F.col("next_date").isNull(), open_hi).otherwise(F.least(open_hi, month_index(F.col("next_date")) - 1 - base))
    state = F.when(F.col("plan_name").isin(list(paid_plans)), F.lit("paying")).when(
        F.col("plan_name") == churn_plan, F.lit("churned")
    )
    covered = (
        history.select(month_start(F.col("first_date")).alias("cohort_month"), state.alias("state"), lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("state").isNotNull() & (F.col("_lo") <= F.col("_hi")))
        .select("cohort_month", "state", F.explode(F.sequence("_lo", "_hi")).alias("months_since"))
    )
    counts = covered.groupBy("cohort_month", "months_since").agg(
        F.count(F.when(F.col("state") == "paying", True)).alias("paying_customers"),
        F.count(F.when(F.col("state") == "churned", True)).alias("churned_customers"),
    )
    out = grid.join(counts, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("paying_customers", F.lit(0)).alias("paying_customers"),
        F.coalesce("churned_customers", F.lit(0)).alias("churned_customers"),
    )


def churn_reactivations(history: DataFrame, churn_plan: str = CHURN, trial_plan: str = TRIAL) -> DataFrame:
    """Customers who came back after churning: churns, returns, first return, return via trial."""
    is_return = F.col("past_plan") == churn_plan
    per_customer = history.groupBy("customer_id").agg(
        F.count(F.when(F.col("plan_name") == churn_plan, True)).alias("churns"),
        F.count(F.when(is_return, True)).alias("returns"),
        F.min(F.when(is_return, F.col("start_date"))).alias("first_return_date"),
        F.max(F.when(is_return, F.col("plan_name") == trial_plan)).alias("returned_via_trial"),
    )
    return per_customer.where(F.col("returns") > 0)


def plan_tenure(history: DataFrame, paid_plans: Sequence[str] = PAID_PLANS) -> DataFrame:
    """How long paid intervals last before the next change, per plan."""
    paid = history.where(F.col("plan_name").isin(list(paid_plans)))
    tenure = F.datediff("next_date", "start_date")
    return paid.groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("next_date").alias("closed_intervals"),
        ratio_decimal(F.sum(tenure), F.count("next_date"), 1).alias("avg_closed_days"),
        F.max(tenure).cast("int").alias("max_closed_days"),
    )


def churn_by_trial_month(history: DataFrame, trial_plan: str = TRIAL, churn_plan: str = CHURN) -> DataFrame:
    """Per month of trial start: trials, direct churns, trials without a successor and churn share."""
    trials = history.where(F.col("plan_name") == trial_plan)
    monthly = trials.groupBy(month_start(F.col("start_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(F.when(F.col("next_plan") == churn_plan, True)).alias("churned_after_trial"),
        F.count(F.when(F.col("next_plan").isNull(), True)).alias("no_successor"),
    )
    return monthly.withColumn(
        "churn_percent", units_to_decimal(percent_tenths(F.col("churned_after_trial"), F.col("trials")), 1)
    )


def paid_survival_curve(events: DataFrame, plans: DataFrame, until: dt.date | str = RETENTION_HORIZON) -> DataFrame:
    """The chance to stay a subscriber for a number of days after first paying, by first paid plan.

    A customer's paid life begins with their first paid plan and ends with the
    first churn after it; customers who are still there on ``until`` count as long
    as they have been seen (the Kaplan-Meier estimate).  One row per plan and
    length at which someone left: ``at_risk`` stayed at least that long,
    ``churned`` left then, and ``survival`` is the share expected to stay longer.

    Each customer becomes one row with a length.  Lengths are counted, and running
    sums over the counts give those at risk.
    """
    day = as_date(until)
    names = small_dimension(plans.select("plan_id", "plan_name"))
    changes = events.where(F.col("customer_id").isNotNull() & (F.col("start_date") <= day)).join(names, "plan_id")
    place = F.struct("start_date", "plan_id")
    began = changes.where(F.col("plan_name").isin(*PAID_PLANS)).groupBy("customer_id").agg(F.min(F.struct("start_date", "plan_id", "plan_name")).alias("begin"))
    left = changes.where(F.col("plan_name") == CHURN).select("customer_id", place.alias("left")).distinct()
    after = F.when(F.col("left") > F.struct("begin.start_date", "begin.plan_id"), F.col("left.start_date"))
    lives = began.join(left, "customer_id", "left").groupBy("customer_id").agg(F.first("begin").alias("begin"), F.min(after).alias("end"))
    counts = lives.groupBy(
        F.col("begin.plan_name").alias("first_plan"), F.datediff(F.coalesce("end", day), "begin.start_date").alias("days")
    ).agg(F.count(F.lit(1)).alias("lives"), F.count("end").alias("churned"))
    longest_first = Window.partitionBy("first_plan").orderBy(F.desc("days"))
    leaving = counts.withColumn("at_risk", F.sum("lives").over(longest_first)).where(F.col("churned") > 0)
    shorter = Window.partitionBy("first_plan").orderBy("days")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter)
    return leaving.select("first_plan", "days", "at_risk", "churned", survival.alias("survival"))
