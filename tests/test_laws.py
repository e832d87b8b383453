"""Laws that tie queries together and make results independent of partitioning."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import lifecycle as LC
from patronage.operators import loyalty as L
from patronage.operators import subscriptions as S
from patronage.plans import billing_reports, loyalty_reports, subscription_reports
from patronage.sources.tables import Dataset


def test_first_basket_with_bare_comma_equals_first_items(spark, sf001):
    d = Dataset(spark, sf001)
    items = L.first_items(d.purchases, d.menu)
    basket = L.first_basket(d.purchases, d.menu, sep=",").join(items.select("customer_id"), "customer_id", "left_semi")
    assert basket.exceptAll(items).count() == 0 and items.exceptAll(basket).count() == 0


def test_plan_mix_counts_match_point_in_time_lookup(spark, sf001):
    history = subscription_reports.history_of(spark, sf001)
    mix = {r.plan_name: r.customer_count for r in S.plan_mix_as_of(history).collect()}
    lookup = LC.customer_plan_as_of(history)
    per_plan = {r.plan_name: r["count"] for r in lookup.groupBy("plan_name").count().collect()}
    assert mix == per_plan
    started = history.where(F.col("first_date") <= F.lit(dt.date(2020, 12, 31))).select("customer_id").distinct().count()
    assert lookup.count() == started == sum(mix.values())


def test_daily_mix_on_snapshot_day_equals_plan_mix(spark, sf001):
    history = subscription_reports.history_of(spark, sf001)
    daily = LC.daily_plan_mix(history).where(F.col("day") == F.lit(dt.date(2020, 12, 31)))
    mix = S.plan_mix_as_of(history).select("plan_name", "customer_count")
    got = daily.select("plan_name", "customer_count")
    assert got.exceptAll(mix).count() == 0 and mix.exceptAll(got).count() == 0


def test_transition_matrix_contains_transition_count(spark, sf001):
    history = subscription_reports.history_of(spark, sf001)
    matrix = LC.plan_transition_matrix(history).where(
        (F.col("transition_year") == 2020) & (F.col("from_plan") == "pro monthly") & (F.col("to_plan") == "basic monthly")
    )
    count = S.transition_count(history).first()[0]
    assert (matrix.first()["transitions"] if matrix.count() else 0) == count


def test_payment_order_has_no_gaps(spark, sf001):
    pay = billing_reports.payment_schedule(spark, sf001)
    per_customer = pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("payment_order").alias("lo"), F.max("payment_order").alias("hi"),
        F.count_distinct("payment_order").alias("distinct"),
    )
    assert per_customer.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n"))).count() == 0
    ordered = pay.withColumn("_prev", F.lag("payment_date").over(Window.partitionBy("customer_id").orderBy("payment_order")))
    assert ordered.where(F.col("_prev") > F.col("payment_date")).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    loyalty_reports.favourite_items(spark, odd).collect(),
                    subscription_reports.customer_journeys(spark, odd).collect(),
                    billing_reports.payment_schedule(spark, odd).drop("payment_order").collect(),
                )
            )
        for a, b in zip(*results):
            assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
