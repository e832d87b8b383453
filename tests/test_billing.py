import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import billing as B
from patronage.operators.subscriptions import plan_history
from patronage.plans import billing_reports as jobs
from tests.oracle import assert_schema

PAYMENTS = "customer_id bigint, plan_id bigint, plan_name string, payment_date date, amount decimal(10,2), payment_order bigint"
SCHEMAS = {
    "opening_charges": "customer_id bigint, plan_id bigint, plan_name string, start_date date, next_plan string, "
    "next_date date, first_date date, past_plan string, past_date date, price decimal(5,2), payment_date date, "
    "amount decimal(10,2)",
    "payment_schedule": PAYMENTS,
    "payment_schedule_stated_rules": PAYMENTS,
    "monthly_recurring_revenue": "month date, payments bigint, paying_customers bigint, amount decimal(20,2)",
    "subscription_revenue_per_customer": "customer_id bigint, payments bigint, amount decimal(20,2), "
    "first_payment_date date, last_payment_date date, plans_paid bigint",
    "upgrade_credit_totals": "past_plan string, plan_name string, upgrades bigint, credit_total decimal(20,2)",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_billing_queries_keep_their_schema(spark, odd, name):
    assert_schema(getattr(jobs, name)(spark, odd), SCHEMAS[name])


def test_revenue_reports_add_up_the_payments(spark, odd):
    months, plans, customers = {}, {}, {}
    for p in jobs.payment_schedule(spark, odd).collect():
        month = p.payment_date.replace(day=1)
        for table, key in ((months, month), (plans, (month, p.plan_name)), (customers, p.customer_id)):
            table.setdefault(key, []).append(p)

    def total(ps):
        return len(ps), len({p.customer_id for p in ps}), sum(p.amount for p in ps)

    got = {r.month: (r.payments, r.paying_customers, r.amount) for r in jobs.monthly_recurring_revenue(spark, odd).collect()}
    assert {m: v for m, v in got.items() if v[0]} == {m: total(ps) for m, ps in months.items()}
    assert {(r.month, r.plan_name): (r.payments, r.paying_customers, r.amount) for r in jobs.revenue_by_plan_month(spark, odd).collect()} == {
        k: total(ps) for k, ps in plans.items()
    }
    for r in jobs.subscription_revenue_per_customer(spark, odd).collect():
        ps = customers.pop(r.customer_id)
        days = [p.payment_date for p in ps]
        assert tuple(r)[1:] == (len(ps), sum(p.amount for p in ps), min(days), max(days), len({p.plan_id for p in ps}))
    assert not customers


def first_payments(spark, plan_names):
    """Payments, by the stated rules, of a made-up customer whose events all fall on one day."""
    day = dt.date(2020, 3, 5)
    names = ["trial", "basic monthly", "pro monthly", "pro annual", "churn"]
    prices = [Decimal(0), Decimal("9.90"), Decimal("19.90"), Decimal("199.00"), None]
    plans = spark.createDataFrame(list(zip(range(5), names, prices, strict=True)), "plan_id bigint, plan_name string, price decimal(5,2)")
    events = spark.createDataFrame([(1, names.index(n), day) for n in plan_names], "customer_id bigint, plan_id bigint, start_date date")
    return B.payment_schedule_stated_rules(plan_history(events, plans), plans, 2020).count()


def test_a_first_event_on_the_annual_plan_is_paid_even_if_it_changes_the_same_day(spark):
    assert first_payments(spark, ["pro annual", "pro annual"]) == 2
    assert first_payments(spark, ["pro annual", "churn"]) == 1


def test_payments_table_drops_the_payments_of_a_year_that_has_none_any_more(spark, odd, tmp_path):
    history, plans = jobs._history_and_plans(spark, odd)
    path = str(tmp_path / "payments")
    before = jobs.write_payments(history, plans, [2020, 2021], path).groupBy("payment_year").count().collect()
    assert len(before) == 2
    after = jobs.write_payments(history.limit(0), plans, [2021], path).groupBy("payment_year").count().collect()
    assert after == [r for r in before if r.payment_year == 2020]


def test_reactivation_revenue_matches_a_loop_over_customers(spark, odd):
    from patronage.operators.subscriptions import REPORT_YEAR

    history, plans = jobs._history_and_plans(spark, odd)
    payments = B.payment_schedule(history, plans, REPORT_YEAR)
    got = {r.segment: r for r in jobs.reactivation_revenue(spark, odd).collect()}
    churned, first_return = set(), {}
    for r in history.collect():
        if r.plan_name == "churn":
            churned.add(r.customer_id)
        elif r.past_plan == "churn":
            first_return[r.customer_id] = min(r.start_date, first_return.get(r.customer_id, r.start_date))
    expected = {}
    for p in payments.collect():
        c = p.customer_id
        seg = "reactivated" if c in first_return else "churned" if c in churned else "never churned"
        e = expected.setdefault(seg, [set(), 0, Decimal(0), Decimal(0)])
        e[0].add(c)
        e[1] += 1
        e[2] += p.amount
        if c in first_return and p.payment_date >= first_return[c]:
            e[3] += p.amount
    assert set(got) == set(expected)
    for seg, (customers, count, amount, after) in expected.items():
        row = got[seg]
        assert (row.paying_customers, row.payments, row.amount, row.amount_after_return) == (len(customers), count, amount, after)
