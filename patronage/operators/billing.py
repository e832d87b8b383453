"""Billing: opening charges, recurring payment schedules and revenue roll-ups.

Input ``history`` is :func:`patronage.operators.subscriptions.plan_history`.
Paid plans bill every ``step`` calendar months from the start of their
interval; a day past the end of a shorter month is clamped to its last day.

Schedules are generated without recursion: each paid interval is expanded
once with ``explode(sequence(lo, hi))`` over only the payment numbers that
can fall in the report year, and each payment date is a closed-form
expression of its number, so the plan is a single ``Generate`` that runs
in parallel across intervals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import in_year, month_index, money, month_start
from patronage.operators.relational import number_within_key, small_dimension
from patronage.operators.subscriptions import BASIC_MONTHLY, CHURN, HISTORY_COLUMNS, PRO_ANNUAL, PRO_MONTHLY, REPORT_YEAR, plan_history

# Months between payments of each paid plan.
BILLING_STEPS: Mapping[str, int] = {BASIC_MONTHLY: 1, PRO_MONTHLY: 1, PRO_ANNUAL: 12}
# An upgrade into one of these plans from CREDIT_FROM is charged less the CREDIT_FROM price.
CREDIT_FROM = BASIC_MONTHLY
CREDIT_TO = (PRO_MONTHLY, PRO_ANNUAL)
# Months after which a running minimum of clamped days can no longer fall further.
_DRIFT_HORIZON = 24

PAYMENT_COLUMNS = ["customer_id", "plan_id", "plan_name", "payment_date", "amount", "payment_order"]


def _step(steps: Mapping[str, int]) -> Column:
    expr = None
    for name, months in steps.items():
        cond = F.col("plan_name") == name
        expr = F.when(cond, F.lit(months)) if expr is None else expr.when(cond, F.lit(months))
    return expr


def opening_charges(
    history: DataFrame,
    plans: DataFrame,
    steps: Mapping[str, int] = BILLING_STEPS,
    credit_from: str = CREDIT_FROM,
    credit_to: tuple[str, ...] = CREDIT_TO,
) -> DataFrame:
    """First charge of each paid interval: the plan price, less the ``credit_from``
    price when moving from ``credit_from`` into a ``credit_to`` plan (however long
    ago that plan was paid)."""
    prices = small_dimension(plans.select("plan_id", "price"))
    past_prices = small_dimension(plans.select(F.col("plan_name").alias("past_plan"), F.col("price").alias("_past_price")))
    paid = history.where(F.col("plan_name").isin(list(steps))).join(prices, "plan_id").join(past_prices, "past_plan", "left")
    credited = F.col("plan_name").isin(list(credit_to)) & (F.col("past_plan") == credit_from)
    amount = F.when(credited, F.col("price") - F.col("_past_price")).otherwise(F.col("price"))
    return paid.select(
        *HISTORY_COLUMNS,
        "price",
        F.col("start_date").alias("payment_date"),
        money(amount).alias("amount"),
    )


def _number_payments(payments: DataFrame) -> DataFrame:
    """Number each customer's payments by date, then plan id, then amount descending."""
    cols = payments.select("customer_id", "plan_id", "plan_name", "payment_date", "amount")
    return number_within_key(cols, "customer_id", "payment_date", [F.col("plan_id"), F.col("amount").desc()], "payment_order")


def _payment_numbers(base: Column, step: Column, year: int) -> tuple[Column, Column]:
    """Range ``[lo, hi]`` of payment numbers whose month falls in ``year``.

    Payment ``k`` of an interval based on day ``base`` falls in month
    ``month_index(base) + k * step``; the interval ends at the earlier of
    ``next_date`` and the year's end.
    """
    year_end = F.lit(dt.date(year, 12, 31))
    end = F.least(F.coalesce(F.col("next_date"), year_end), year_end)
    first_month = F.lit(year * 12)
    lead_in = first_month - month_index(base)
    lo = F.greatest(F.lit(0), F.ceil(lead_in / step).cast("int"))
    hi = F.floor((month_index(end) - month_index(base)) / step).cast("int")
    return lo, hi


def payments_of_year(
    history: DataFrame,
    plans: DataFrame,
    year: int = REPORT_YEAR,
    steps: Mapping[str, int] = BILLING_STEPS,
) -> DataFrame:
    """Every payment dated in ``year``, each date stepped from the previous payment.

    The first payment of a paid interval is on its start day and charges
    :func:`opening_charges`' amount; each later one is the previous date plus
    one step in calendar months, clamped to the month's end, so days drift
    (Jan 31, Feb 29, Mar 29) and never recover.  A payment exists while it is
    before the next plan change.

    The drifting day of payment ``k`` equals the smallest clamped day of
    ``add_months(start, j * step)`` over ``j <= k``, which stops changing
    after 24 steps, so the date is a closed form of ``k``.
    """
    charges = opening_charges(history, plans, steps).withColumn("_step", _step(steps))
    lo, hi = _payment_numbers(F.col("start_date"), F.col("_step"), year)
    ranged = charges.where(F.col("start_date") <= F.lit(dt.date(year, 12, 31))).withColumn("_lo", lo).withColumn("_hi", hi)
    expanded = ranged.where(F.col("_lo") <= F.col("_hi")).withColumn("_k", F.explode(F.sequence("_lo", "_hi")))
    step, k, start = F.col("_step"), F.col("_k"), F.col("start_date")
    month_of_k = F.add_months(start, k * step)
    drifted_day = F.array_min(
        F.transform(F.sequence(F.lit(0), F.least(k, F.lit(_DRIFT_HORIZON))), lambda j: F.dayofmonth(F.add_months(start, j * step)))
    )
    pay_day = F.make_date(F.year(month_of_k), F.month(month_of_k), drifted_day)
    dated = expanded.withColumn("payment_date", pay_day)
    kept = dated.where(
        ((k == 0) | F.col("next_date").isNull() | (F.col("payment_date") < F.col("next_date")))
        & in_year(F.col("payment_date"), year)
    )
    amount = F.when(k == 0, F.col("amount")).otherwise(money(F.col("price")))
    return kept.select("customer_id", "plan_id", "plan_name", "payment_date", amount.alias("amount"))


def payment_schedule(
    history: DataFrame,
    plans: DataFrame,
    year: int = REPORT_YEAR,
    steps: Mapping[str, int] = BILLING_STEPS,
) -> DataFrame:
    """:func:`payments_of_year` with ``payment_order``: each customer's payments
    numbered by date, then plan id, then amount descending.

    Numbering shuffles all payments by customer; reports that only add them up
    take :func:`payments_of_year`.
    """
    return _number_payments(payments_of_year(history, plans, year, steps))


def payment_schedule_stated_rules(
    history: DataFrame,
    plans: DataFrame,
    year: int = REPORT_YEAR,
    steps: Mapping[str, int] = BILLING_STEPS,
    credit_from: str = CREDIT_FROM,
    credit_to: tuple[str, ...] = CREDIT_TO,
    deferred_plan: str = PRO_ANNUAL,
    deferred_from: str = PRO_MONTHLY,
) -> DataFrame:
    """Payments of ``year`` following the written billing rules.

    * Dates are anchored: payment ``k`` is ``add_months(anchor, k * step)``.
    * The ``credit_from`` price is credited on an upgrade only mid-period:
      not when the upgrade falls on a renewal day of the earlier plan.
    * A move from ``deferred_from`` to ``deferred_plan`` starts on the first
      renewal day of the earlier plan on or after the change, and bills
      nothing if the plan has ended by then.
    """
    charges = opening_charges(history, plans, steps, credit_from, credit_to).withColumn("_step", _step(steps))
    start, past = F.col("start_date"), F.col("past_date")
    months_since_past = month_index(start) - month_index(past)
    renewal_day = (months_since_past >= 1) & (F.add_months(past, months_since_past) == start)
    same_month_day = F.add_months(past, months_since_past)
    deferred = F.coalesce((F.col("plan_name") == deferred_plan) & (F.col("past_plan") == deferred_from), F.lit(False))
    next_renewal = F.when(same_month_day >= start, same_month_day).otherwise(F.add_months(past, months_since_past + 1))
    anchor = F.when(deferred, next_renewal).otherwise(start)
    credited = F.col("plan_name").isin(list(credit_to)) & (F.col("past_plan") == credit_from) & ~F.coalesce(renewal_day, F.lit(False))
    first_amount = F.when(credited, F.col("amount")).otherwise(money(F.col("price")))
    based = charges.withColumn("_anchor", anchor).withColumn("_first_amount", first_amount)
    live = based.where(
        (F.col("_anchor") <= F.lit(dt.date(year, 12, 31)))
        & (F.col("next_date").isNull() | (F.col("next_date") > F.col("_anchor")) | ~deferred)
    )
    lo, hi = _payment_numbers(F.col("_anchor"), F.col("_step"), year)
    ranged = live.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    expanded = ranged.withColumn("_k", F.explode(F.sequence("_lo", "_hi")))
    k = F.col("_k")
    dated = expanded.withColumn("payment_date", F.add_months(F.col("_anchor"), k * F.col("_step")))
    kept = dated.where(
        ((k == 0) | F.col("next_date").isNull() | (F.col("payment_date") < F.col("next_date")))
        & in_year(F.col("payment_date"), year)
    )
    amount = F.when(k == 0, F.col("_first_amount")).otherwise(money(F.col("price")))
    return _number_payments(kept.withColumn("amount", amount))


def monthly_recurring_revenue(payments: DataFrame) -> DataFrame:
    """Payments, paying customers and revenue per calendar month."""
    return payments.groupBy(month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def subscription_revenue_per_customer(payments: DataFrame) -> DataFrame:
    """What each paying customer paid: payments, total, first and last date, plans paid."""
    return payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        F.count_distinct("plan_id").alias("plans_paid"),
    )


def upgrade_credit_totals(charges: DataFrame) -> DataFrame:
    """Upgrades that earned a credit and the credit total, per move."""
    credited = charges.where(F.col("amount") < F.col("price"))
    return credited.groupBy("past_plan", "plan_name").agg(
        F.count(F.lit(1)).alias("upgrades"),
        F.sum(F.col("price") - F.col("amount")).cast("decimal(20,2)").alias("credit_total"),
    )


def revenue_by_plan_month(payments: DataFrame) -> DataFrame:
    """Payments, paying customers and revenue per calendar month and plan."""
    return payments.groupBy(month_start(F.col("payment_date")).alias("month"), "plan_name").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def reactivation_revenue(history: DataFrame, payments: DataFrame, churn_plan: str = CHURN) -> DataFrame:
    """Payments and revenue from customers who came back after churning, against the rest.

    Each paying customer falls in one segment: ``reactivated`` (some event
    directly follows a churn event and is not itself a churn), ``churned``
    (churned and never came back) or ``never churned``.  Per segment the
    report gives paying customers, payments, revenue and, for reactivated
    customers, the revenue paid on or after their first return.  Customer
    status is one map-side combined aggregate over the plan history; the
    payments join it on ``customer_id``.
    """
    returned = (F.col("past_plan") == churn_plan) & (F.col("plan_name") != churn_plan)
    status = history.groupBy("customer_id").agg(
        F.max((F.col("plan_name") == churn_plan).cast("int")).alias("_churned"),
        F.min(F.when(returned, F.col("start_date"))).alias("_first_return"),
    )
    segment = (
        F.when(F.col("_first_return").isNotNull(), F.lit("reactivated"))
        .when(F.col("_churned") == 1, F.lit("churned"))
        .otherwise(F.lit("never churned"))
    )
    after_return = F.when(F.col("payment_date") >= F.col("_first_return"), F.col("amount")).otherwise(F.lit(0))
    joined = payments.select("customer_id", "payment_date", "amount").join(status, "customer_id", "left")
    return joined.groupBy(segment.alias("segment")).agg(
        F.count_distinct("customer_id").alias("paying_customers"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.sum(after_return).cast("decimal(20,2)").alias("amount_after_return"),
    )


def earned_revenue_by_month(payments: DataFrame, first_month: dt.date, last_month: dt.date, steps: Mapping[str, int] = BILLING_STEPS) -> DataFrame:
    """Revenue billed, earned and still deferred at the end of each month.

    A payment pays for the days up to its next date, one step of its plan later,
    and is earned in equal parts on each of them.  Payments are first added up by
    day and plan; what is left of them is spread over the months that they
    overlap, so no row is made for a day.  ``payments`` has all payments from
    ``first_month`` on.
    """
    daily = payments.groupBy("payment_date", "plan_name").agg(F.sum("amount").alias("amount")).where(F.col("amount").isNotNull())
    start = F.col("payment_date")
    covered = daily.withColumn("_end", F.add_months(start, _step(steps)))
    months = F.explode(F.sequence(month_start(start), month_start(F.date_sub("_end", 1)), F.expr("interval 1 month")))
    spread = covered.withColumn("month", months)
    overlap = F.datediff(F.least("_end", F.add_months("month", 1)), F.greatest(start, "month"))
    parts = spread.select(
        "month",
        F.when(month_start(start) == F.col("month"), F.col("amount")).alias("billed"),
        (F.col("amount").cast("double") * overlap / F.datediff("_end", start)).alias("earned"),
    )
    calendar = payments.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    by_month = parts.groupBy("month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
    every = calendar.join(by_month, "month", "left").select(
        "month", F.coalesce("billed", F.lit(0)).cast("decimal(20,2)").alias("billed"), F.coalesce("earned", F.lit(0.0)).alias("earned")
    )
    # One row a month: a single task can add them up.
    so_far = Window.orderBy("month")
    return every.withColumn("deferred", F.sum("billed").over(so_far).cast("double") - F.sum("earned").over(so_far))


def _paid(payments: DataFrame, suffix: str) -> DataFrame:
    return payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias(f"payments_{suffix}"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias(f"amount_{suffix}")
    )


def double_billed_customers(events: DataFrame, plans: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Customers billed otherwise than they would be if the log had each plan change once.

    Events equal in customer, plan and day are one change.  Only customers with a
    repeated change can differ, so both billing runs cover just those.
    """
    changes = ["customer_id", "plan_id", "start_date"]
    repeated = events.groupBy(*changes).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("customer_id").distinct()
    logged = events.select(*changes).join(repeated, "customer_id", "left_semi")
    billed = _paid(payments_of_year(plan_history(logged, plans), plans, year), "billed")
    due = _paid(payments_of_year(plan_history(logged.distinct(), plans), plans, year), "due")
    none = {"payments_billed": 0, "payments_due": 0, "amount_billed": 0, "amount_due": 0}
    both = billed.join(due, "customer_id", "full").fillna(none)
    refund = (F.col("amount_billed") - F.col("amount_due")).cast("decimal(20,2)")
    return both.where(F.col("amount_billed") != F.col("amount_due")).select(
        "customer_id", "payments_billed", "payments_due", "amount_billed", "amount_due", refund.alias("refund")
    )
