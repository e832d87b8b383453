"""Survival, earned revenue and double billing against plain loops."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from patronage.operators import billing as B
from patronage.plans import billing_reports, insight_reports
from patronage.plans.subscription_reports import events_and_plans, history_of
from patronage.sources.tables import Dataset
from tests.oracle import assert_schema
from tests.test_billing_brute_force import add_months

PAID = ("basic monthly", "pro monthly", "pro annual")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_a_loop_over_customers(spark, data_root, folder):
    got = insight_reports.paid_survival_curve(spark, f"{data_root}/{folder}")
    assert_schema(got, "first_plan string, days int, at_risk bigint, churned bigint, survival double")
    last = dt.date(2021, 12, 31)
    events = defaultdict(list)
    for r in history_of(spark, f"{data_root}/{folder}").collect():
        if r.start_date <= last:
            events[r.customer_id].append((r.start_date, r.plan_id, r.plan_name))
    lives = defaultdict(list)
    for rows in events.values():
        rows.sort()
        begin = next((i for i, r in enumerate(rows) if r[2] in PAID), None)
        if begin is not None:
            end = next((r[0] for r in rows[begin + 1 :] if r[2] == "churn"), None)
            lives[rows[begin][2]].append((((end or last) - rows[begin][0]).days, end is not None))
    expected = {}
    for plan, lengths in lives.items():
        survival = 1.0
        for days in sorted({n for n, ended in lengths if ended}):
            at_risk, churned = sum(n >= days for n, _ in lengths), lengths.count((days, True))
            survival *= 1 - churned / at_risk
            expected[plan, days] = (at_risk, churned, pytest.approx(survival))
    assert expected and {(r.first_plan, r.days): (r.at_risk, r.churned, r.survival) for r in got.collect()} == expected


def test_earned_revenue_matches_a_loop_over_days(spark, odd):
    got = billing_reports.earned_revenue_by_month(spark, odd)
    assert_schema(got, "month date, billed decimal(20,2), earned double, deferred double")
    billed, earned = Counter(), Counter()
    for p in billing_reports.build_payments_table(spark, odd).collect():
        amount, day = p.amount or Decimal(0), p.payment_date
        billed[day.replace(day=1)] += amount
        end = add_months(day, 12 if p.plan_name == "pro annual" else 1)
        part = float(amount) / (end - day).days
        while day < end:
            earned[day.replace(day=1)] += part
            day += dt.timedelta(days=1)
    rows = got.orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(24)]
    deferred = 0.0
    for r in rows:
        deferred += float(billed[r.month]) - earned[r.month]
        assert r.billed == billed[r.month] and r.earned == pytest.approx(earned[r.month]) and r.deferred == pytest.approx(deferred, abs=1e-6)


def test_months_without_payments_are_there(spark):
    none = spark.createDataFrame([], "payment_date date, plan_name string, amount decimal(10,2)")
    rows = B.earned_revenue_by_month(none, dt.date(2020, 1, 1), dt.date(2020, 3, 1)).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0.0, 0.0)] * 3


def test_double_billing_matches_both_schedules(spark, odd):
    got = billing_reports.double_billed_customers(spark, odd)
    money = "decimal(20,2)"
    assert_schema(got, f"customer_id bigint, payments_billed bigint, payments_due bigint, amount_billed {money}, amount_due {money}, refund {money}")
    events, plans = events_and_plans(spark, odd)
    totals = []
    for log in (events, events.dropDuplicates(["customer_id", "plan_id", "start_date"])):
        paid = defaultdict(lambda: [0, Decimal(0)])
        for p in B.payment_schedule(B.plan_history(log, plans), plans, 2020).collect():
            paid[p.customer_id][0] += 1
            paid[p.customer_id][1] += p.amount or 0
        totals.append(paid)
    billed, due = totals
    expected = {c: (billed[c][0], due[c][0], billed[c][1], due[c][1], billed[c][1] - due[c][1]) for c in {*billed, *due} if billed[c][1] != due[c][1]}
    assert expected and {r.customer_id: tuple(r)[1:] for r in got.collect()} == expected


def test_one_repeated_change_gives_its_refund(spark, odd):
    # Made-up log: one customer's change is there twice, another customer has two plans on one day.
    day = dt.date(2020, 3, 5)
    rows = [(1, 1, day), (2, 1, day), (2, 2, day), (3, 1, day)]
    plans, schema = Dataset(spark, odd).plans, "customer_id long, plan_id long, start_date date"
    assert B.double_billed_customers(spark.createDataFrame(rows, schema), plans).count() == 0
    price = {r.plan_id: r.price for r in plans.collect()}
    got = B.double_billed_customers(spark.createDataFrame([*rows, (1, 1, day)], schema), plans).collect()
    assert [(r.customer_id, r.payments_billed, r.payments_due, r.refund) for r in got] == [(1, 11, 10, price[1])]
