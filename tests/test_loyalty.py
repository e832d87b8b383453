import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import loyalty as L

SCHEMAS = {
    "customer_spend": "customer_id string, total_amount string",
    "visit_days": "customer_id string, number_of_days string",
    "first_items": "customer_id string, first_item string",
    "first_basket": "customer_id string, first_item string",
    "top_products": "product_id bigint, product_name string, times_was_purchased bigint",
    "favourite_items": "customer_id string, product_name string, product_count bigint",
    "first_purchase_as_member": "customer_id string, first_product string",
    "last_purchase_before_joining": "customer_id string, last_product string",
    "spend_before_joining": "customer_id string, total_items string, total_spending string",
    "purchase_ledger": "customer_id string, order_date date, product_name string, price int, member string",
}


def test_ranking_visit_days_sorts_no_purchases(spark, capsys):
    days = [dt.date(2021, 1, d) for d in (1, 2, 2, 5)]
    purchases = spark.createDataFrame([("a", d, 1) for d in days], "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "soup", 4)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([("a", days[1])], "customer_id string, join_date date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        ledger = L.ranked_purchase_ledger(purchases, menu, members)
        ledger.explain()
        assert sorted((r.order_date.day, r.ranking or 0) for r in ledger.collect()) == [(1, 0), (2, 1), (2, 1), (5, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_more_purchases_are_counted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(L, "PURCHASES_PER_TASK", 10)
    purchases = spark.range(1000).selectExpr("concat('c', id % 300) customer_id", "date'2021-01-01' order_date", "id % 2 product_id")
    counts = L.counted_purchases(purchases)
    assert counts.select(F.spark_partition_id()).distinct().count() > 50
    assert counts.agg(F.sum("units")).first()[0] == 1000
