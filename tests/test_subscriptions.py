import pytest

SCHEMAS = {
    "plan_history": "customer_id bigint, plan_id bigint, plan_name string, start_date date, next_plan string, "
    "next_date date, first_date date, past_plan string, past_date date",
    "customer_journeys": "customer_id bigint, start_date date, plans string, days_difference string",
    "customer_count": "all_customers bigint",
    "monthly_plan_starts": "month string, month_name string, trial_count bigint",
    "plan_starts_after": "plan_id bigint, plan_name string, plan_count bigint",
    "churn_rate": "churned_customer_count bigint, churned_customer_percentage decimal(10,1)",
    "churn_after_trial": "customer_number bigint, customer_percentage string",
    "next_plan_distribution": "next_plan string, plan_count bigint, plan_percent string",
    "plan_mix_as_of": "plan_name string, customer_count bigint, customer_percent string",
    "upgrades_in_year": "next_plan string, customers_count bigint",
    "days_to_plan": "average_days decimal(10,1), customer_count bigint",
    "days_to_plan_histogram": "breakdown_group string, average_days decimal(10,1), customers_count bigint",
    "transition_count": "customers_count bigint",
}


def test_downgrades_equal_those_found_by_a_loop(spark, sf001, odd):
    from collections import defaultdict
    from fractions import Fraction

    from patronage.plans import subscription_reports as reports

    moves = {("pro monthly", "basic monthly"), ("pro annual", "basic monthly"), ("pro annual", "pro monthly")}
    for data_dir in (sf001, odd):
        price = {p.plan_name: p.price for p in reports.events_and_plans(spark, data_dir)[1].collect()}
        found = defaultdict(list)
        for r in reports.history_of(spark, data_dir).collect():
            if (r.plan_name, r.next_plan) in moves and r.next_date.year == 2020:
                found[r.next_date.replace(day=1), r.plan_name, r.next_plan].append(r.customer_id)
        want = {}
        for (month, old, new), customers in found.items():
            monthly = [None if price[p] is None else Fraction(price[p]) / (12 if p == "pro annual" else 1) for p in (old, new)]
            cents = None if None in monthly else 100 * len(customers) * (monthly[0] - monthly[1])
            lost = None if cents is None else int(abs(cents) + Fraction(1, 2)) * (1 if cents >= 0 else -1)
            want[month, old, new] = len(customers), len(set(customers)), lost
        got = {tuple(r)[:3]: (*r[3:5], None if r[5] is None else int(r[5] * 100)) for r in reports.plan_downgrades(spark, data_dir).collect()}
        assert got == want and want
