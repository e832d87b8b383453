from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.operators.sql import reference_sql
from patronage.plans import insight_reports as jobs
from tests.oracle import assert_matches_sql, assert_schema

SCHEMAS = {
    "plan_transition_matrix": "transition_year int, from_plan string, to_plan string, transitions bigint, customers bigint",
    "customer_plan_as_of": "customer_id bigint, plan_name string, start_date date",
    "daily_plan_mix": "day date, plan_name string, customer_count bigint",
    "trial_cohort_retention": "cohort_month date, months_since int, cohort_size bigint, paying_customers bigint, "
    "churned_customers bigint",
    "churn_reactivations": "customer_id bigint, churns bigint, returns bigint, first_return_date date, "
    "returned_via_trial boolean",
    "plan_tenure": "plan_name string, intervals bigint, closed_intervals bigint, avg_closed_days decimal(10,1), "
    "max_closed_days int",
    "churn_by_trial_month": "month date, trials bigint, churned_after_trial bigint, no_successor bigint, "
    "churn_percent decimal(10,1)",
    "member_enrolment_by_month": "month date, new_members bigint, buying_members bigint",
    "monthly_product_revenue": "month date, product_id bigint, product_name string, units bigint, revenue bigint",
    "spend_around_enrolment": "customer_id string, join_date date, units_before bigint, units_after bigint, "
    "spend_before bigint, spend_after bigint, visit_days_before bigint, visit_days_after bigint",
    "visit_gaps": "customer_id string, visit_days bigint, avg_gap_days decimal(10,1), max_gap_days int",
    "late_purchase_arrivals": "load_date date, rows bigint, dated_rows bigint, late_rows bigint, max_lateness_days int",
}


def test_ordered_ledger_export_numbers_rows_in_order(spark, odd):
    df = jobs.ordered_ledger_export(spark, odd)
    assert_schema(df, "customer_id string, order_date date, product_name string, price int, member string, row_position bigint")
    got = df.orderBy("row_position").collect()
    assert [r.row_position for r in got] == list(range(1, len(got) + 1))
    # Equal ledger rows are interchangeable, so compare the ordered ledger columns, not the positions.
    from tests.oracle import duck

    expected = duck(odd).execute(reference_sql("ordered_ledger_export") + " ORDER BY row_position").fetchall()
    assert [tuple(r)[:5] for r in got] == [tuple(r)[:5] for r in expected]


def test_rfm_segments_band_customers_by_quantiles(spark, odd):
    df = jobs.rfm_segments(spark, odd)
    rows = df.collect()
    profile = jobs.customer_profile(spark, odd).where("visit_days > 0")
    assert len(rows) == profile.count()
    for score in ("r_score", "f_score", "m_score"):
        counts = {}
        for r in rows:
            counts[r[score]] = counts.get(r[score], 0) + 1
        assert set(counts) <= {1, 2, 3, 4, 5}
    # Higher spend never gets a lower monetary score.
    ordered = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(ordered, ordered[1:]))
    ordered = sorted(rows, key=lambda r: r.recency)
    assert all(a.r_score >= b.r_score for a, b in zip(ordered, ordered[1:]))


def test_customer_lifetime_value_matches_pandas(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    import pandas as pd

    got = {r.customer_id: r for r in jobs.customer_lifetime_value(spark, odd).collect()}
    p = pd.read_parquet(f"{odd}/purchases.parquet")
    m = pd.read_parquet(f"{odd}/menu.parquet")
    p = p[p.customer_id.notna() & p.order_date.notna()]
    p = p.merge(m[["product_id", "price"]], on="product_id", how="left")
    assert set(got) == set(p.customer_id.unique())
    for cid, rows in list(p.groupby("customer_id"))[:300]:
        months = pd.to_datetime(rows.order_date).dt.to_period("M")
        tenure = (months.max() - months.min()).n + 1
        spend = int(rows.price.fillna(0).sum())
        r = got[cid]
        assert (r.tenure_months, r.active_months, r.spend) == (tenure, months.nunique(), spend)
        assert r.avg_monthly_spend == (Decimal(spend) / tenure).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_lifetime_value_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = jobs.customer_lifetime_value(spark, data_dir)
    assert_schema(
        df,
        "customer_id string, first_month date, last_month date, tenure_months bigint, active_months bigint, "
        "spend bigint, avg_monthly_spend decimal(12,2), projected_yearly_spend decimal(14,2)",
    )
    assert_matches_sql(df, data_dir, reference_sql("customer_lifetime_value"))


def test_a_longer_table_is_sorted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(jobs, "SORTED_ROWS_PER_TASK", 100)
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
    got = jobs.number_sorted_rows(rows, ["n"], 1000).withColumn("part", F.spark_partition_id()).collect()
    assert [(r.n, r.row_position) for r in got] == [(i, i + 1) for i in range(1000)]
    sizes = Counter(r.part for r in got)
    assert len(sizes) == 10 and max(sizes.values()) < 300
