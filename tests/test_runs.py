import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from patronage.operators import loyalty as L
from patronage.plans import incremental, runs
from patronage.plans import loyalty_reports, subscription_reports
from patronage.sources.tables import Dataset
from tests.oracle import assert_schema


def test_run_loyalty_reports_counts_each_written_report(spark, odd):
    report = {r.report: r.row_count for r in runs.run_loyalty_reports(spark, odd).collect()}
    assert len(report) == 14
    for name in ("customer_spend", "first_purchase_as_member", "ranked_purchase_ledger"):
        assert report[name] == getattr(loyalty_reports, name)(spark, odd).count()


def test_loyalty_reports_of_counted_purchases_are_the_same(spark, odd, monkeypatch):
    monkeypatch.setattr(L, "UNITS_IN_PLACE", 1)
    d = Dataset(spark, odd)
    purchases = d.purchases.unionAll(d.purchases.where("product_id % 2 = 0"))
    single = runs.loyalty_report_builders(purchases, d.menu, d.members)
    with loyalty_reports.counted_once(purchases) as counts:
        for name, build in runs.loyalty_report_builders(counts, d.menu, d.members).items():
            got, expected = build(), single[name]()
            assert got.dtypes == expected.dtypes, name
            assert Counter(got.collect()) == Counter(expected.collect()), name


def test_counted_purchases_are_dealt_once_for_all_reports(spark, odd, capsys):
    d = Dataset(spark, odd)
    with loyalty_reports.counted_once(d.purchases) as counts:
        counts.count()
        for build in (L.loyalty_points, L.first_items, L.favourite_items):
            build(counts, d.menu).explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    # What stands below the scan of the counts is how they were made.
    used = [plan.split("InMemoryRelation")[0] for plan in plans]
    assert len(used) == 3 and not any("Exchange hashpartitioning" in plan for plan in used)


def test_run_subscription_reports_counts_each_written_report(spark, odd):
    df = runs.run_subscription_reports(spark, odd)
    assert_schema(df, "report string, row_count bigint")
    report = {r.report: r.row_count for r in df.collect()}
    assert len(report) == 15
    for name in ("plan_history", "customer_journeys", "plan_mix_as_of"):
        assert report[name] == getattr(subscription_reports, name)(spark, odd).count()


def test_plan_history_can_be_read_after_another_run(spark, odd):
    first = subscription_reports.plan_history(spark, odd)
    again = subscription_reports.plan_history(spark, odd)
    assert first.count() == again.count() > 0


def test_first_load_matches_history_of_that_load(spark, odd, tmp_path):
    from patronage.operators.subscriptions import plan_history
    from patronage.sources.loaders import valid_subscription_events
    from patronage.sources.tables import Dataset

    d = Dataset(spark, odd)
    cutoff = F.lit(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))
    first = d.subscription_events.where(F.col("loaded_at") < cutoff)
    table = incremental.HistoryTable(spark, str(tmp_path / "h"), d.plans)
    got = table.apply(first)
    expected = plan_history(valid_subscription_events(first), d.plans)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_files_and_repeated_loads(spark, tmp_path):
    from patronage.operators.subscriptions import plan_history

    # Made-up events: the second load was delivered late, with an older loaded_at.
    plans = spark.createDataFrame([(0, "trial"), (1, "basic monthly"), (4, "churn")], "plan_id bigint, plan_name string")

    def log(*rows):
        made = [(str(c), str(p), dt.date(2020, 1, day), dt.datetime(2020, 2, at)) for c, p, day, at in rows]
        return spark.createDataFrame(made, "customer_id string, plan_id string, start_date date, loaded_at timestamp")

    first, late = [(1, 0, 1, 9), (1, 4, 20, 9), (2, 0, 3, 9), (2, 0, 3, 9)], [(1, 1, 8, 2)]
    table = incremental.HistoryTable(spark, str(tmp_path / "late"), plans)
    table.apply(log(*first))
    got = sorted(map(tuple, table.apply(log(*late)).collect()), key=str)
    typed = log(*first, *late).selectExpr("cast(customer_id as bigint) customer_id", "cast(plan_id as bigint) plan_id", "start_date")
    assert got == sorted(map(tuple, plan_history(typed, plans).collect()), key=str)
    newest = table.loads()[-1]
    written = spark.read.parquet(f"{table.path}/history/{newest.folder}")
    assert {r.customer_id for r in written.collect()} == {1}
    table.apply(log(*first, *late))
    table.apply_events(typed.withColumn("loaded_at", F.current_timestamp()), newest.load_id)
    assert len(table.loads()) == 2
    table.compact()
    table.apply(log((3, 0, 5, 1)))
    assert sorted(map(tuple, table.read().where("customer_id < 3").collect()), key=str) == got
    assert table.read().count() == len(got) + 1


def test_command_line_writes_a_job_result(spark, odd, tmp_path):
    from patronage.__main__ import find_job, main

    out = str(tmp_path / "churn")
    assert main(["churn_rate", odd, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(SystemExit):
        find_job("no_such_job")
