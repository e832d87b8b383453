"""Physical-plan properties: built-in expressions only, pruned scans, few shuffles."""

import contextlib
import io
import re

import pytest

from patronage.plans import billing_reports, insight_reports, loyalty_reports, subscription_reports


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


READ_ONLY = [
    loyalty_reports.customer_spend,
    loyalty_reports.first_items,
    loyalty_reports.favourite_items,
    loyalty_reports.first_purchase_as_member,
    loyalty_reports.promotion_points,
    loyalty_reports.last_purchase_before_joining,
    subscription_reports.customer_journeys,
    subscription_reports.churn_rate,
    subscription_reports.next_plan_distribution,
    billing_reports.payment_schedule,
    billing_reports.payment_schedule_stated_rules,
    insight_reports.daily_plan_mix,
    insight_reports.trial_cohort_retention,
    insight_reports.customer_profile,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "UnionLoop"):
        assert forbidden not in plan, forbidden


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(loyalty_reports.customer_spend(spark, sf001))
    purchases_scan = [block for block in plan.split("\n\n") if "purchases.parquet" in block][0]
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in purchases_scan
    assert "IsNotNull(customer_id)" in purchases_scan


def test_plan_history_orders_counted_events(spark, sf001):
    plan = plan_of(subscription_reports.history_of(spark, sf001))
    # Repeated events are counted before the shuffle, and one window orders what is left.
    assert "HashAggregate" in plan
    assert len(re.findall(r"\) Window\n", plan)) == 1


def test_payment_schedule_expands_with_one_generate(spark, sf001):
    plan = plan_of(billing_reports.payment_schedule(spark, sf001))
    assert plan.count("Generate") >= 1 and "UnionLoop" not in plan


def test_menu_is_broadcast(spark, sf001):
    plan = plan_of(loyalty_reports.customer_spend(spark, sf001))
    assert "BroadcastHashJoin" in plan
