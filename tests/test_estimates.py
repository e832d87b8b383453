import math

from pyspark.sql import functions as F

from patronage.operators import churn_model
from patronage.plans import estimates, runs, subscription_reports
from patronage.plans.subscription_reports import history_of
from patronage.sources.tables import Dataset
from tests.oracle import assert_schema


def test_approx_customer_count_is_within_two_percent(spark, sf001):
    est = estimates.approx_customer_count(spark, sf001)
    assert_schema(est, "all_customers_estimate double")
    exact = subscription_reports.customer_count(spark, sf001).first()[0]
    assert abs(est.first()[0] - exact) <= 0.02 * exact


def test_approx_monthly_active_customers_per_month(spark, odd):
    est = {r.month: r.active_customers_estimate for r in estimates.approx_monthly_active_customers(spark, odd).collect()}
    p = Dataset(spark, odd).purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    exact = {
        r.month: r.n
        for r in p.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_approx_top_products_respects_ranking(spark, odd):
    got = estimates.approx_top_products(spark, odd).collect()
    p = Dataset(spark, odd).purchases.where(F.col("product_id").isNotNull())
    exact = sorted(((r["count"], r.product_id) for r in p.groupBy("product_id").count().collect()), key=lambda t: (-t[0], t[1]))
    assert len(got) == min(10, len(exact))
    counts = dict((pid, n) for n, pid in exact)
    tenth, eleventh = exact[9][0], exact[10][0]
    for row in got:
        assert abs(row.estimated_units - counts[row.product_id]) <= 0.01 * counts[row.product_id]
        assert counts[row.product_id] >= 0.98 * tenth
    chosen = {r.product_id for r in got}
    assert all(pid in chosen for n, pid in exact if n > 1.02 * eleventh)


def test_approx_quantiles_close_to_exact(spark, sf001):
    row = estimates.approx_days_to_plan_quantiles(spark, sf001).first()
    days = sorted(
        r.d
        for r in history_of(spark, sf001)
        .where(F.col("plan_name") == "pro annual")
        .select(F.datediff("start_date", "first_date").alias("d"))
        .collect()
    )
    n = len(days)
    assert row.row_count == n
    for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
        exact = days[math.ceil(q * n) - 1]
        assert abs(got - exact) <= 0.05 * exact or any(days[i] == got for i in range(max(0, math.ceil(q * n) - 1 - n // 100), min(n, math.ceil(q * n) + n // 100)))


def test_churn_model_beats_chance_on_held_out_intervals(spark, sf001):
    auc = churn_model.held_out_auc(history_of(spark, sf001), "2021-01-01", "2021-12-31")
    assert auc > 0.65


def test_churn_scores_cover_current_intervals(spark, odd):
    runs.run_loyalty_reports(spark, odd)  # leaves listeners in the session
    scores = estimates.churn_propensity_model(spark, odd)
    rows = scores.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)
    in_force = (
        history_of(spark, odd)
        .where((F.col("start_date") <= F.lit("2021-12-31").cast("date")) & (F.col("plan_name") != "churn"))
        .where(F.col("next_date").isNull() | (F.col("next_date") > F.lit("2021-12-31").cast("date")))
    )
    assert len(rows) == in_force.count()
