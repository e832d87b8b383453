import datetime as dt

import pytest
from pyspark.sql import functions as F
from patronage.plans import load_jobs as jobs
from patronage.sources import loaders
from patronage.sources import online_orders as oo
from patronage.sources.tables import Dataset

SCHEMAS = {
    "load_purchase_files": "customer_id string, order_date date, product_id bigint, loaded_at timestamp",
    "load_subscription_log": "customer_id bigint, plan_id bigint, start_date date, loaded_at timestamp",
    "check_dimension_keys": "table_name string, key_column string, key_value string, occurrences bigint",
    "load_dimension_tables": "table_name string, row_count bigint, bad_key_rows bigint",
    "split_online_orders": "order_ref string, position int, token string, product_id bigint",
    "unnest_online_order_json": "order_ref string, position int, product_id bigint",
    "merge_online_orders_into_purchases": "customer_id string, order_date date, product_id bigint, "
    "loaded_at timestamp, order_ref string",
}


def test_quarantine_and_output_add_up_to_input(spark, odd):
    raw = Dataset(spark, odd).subscription_events
    valid = loaders.valid_subscription_events(raw).count()
    bad = loaders.quarantined_subscription_events(raw)
    assert valid + bad.count() == raw.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        loaders.BAD_CUSTOMER_ID,
        loaders.BAD_PLAN_ID,
        loaders.MISSING_DATE,
    }
    purchases = Dataset(spark, odd).purchases
    assert loaders.valid_purchases(purchases).count() + loaders.quarantined_purchases(purchases).count() == purchases.count()


def test_id_parsing_edge_cases(spark):
    rows = [(" 42",), ("0042",), ("42 ",), ("+42",), ("4 2",), ("",), ("N/A",), (None,), ("9223372036854775807",), ("9223372036854775808",), ("\t42",)]
    df = spark.createDataFrame(rows, "t string").select(loaders.parse_integer_id(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [42, 42, 42, None, None, None, None, None, 9223372036854775807, None, None]


def test_split_and_json_edge_cases(spark):
    # Made-up orders exercising dirty lists and payloads.
    orders = spark.createDataFrame(
        [
            ("A", "kiosk", " 1, 2,,3,", None),
            ("B", "kiosk", "412a,5", None),
            ("C", "kiosk", "", None),
            ("D", "app", None, "[7,7,1.5,\"8\",99999999999999999999]"),
            ("E", "app", None, "[1,"),
            ("F", "app", None, "[]"),
            ("G", "app", None, "{\"a\": 1}"),
        ],
        "order_ref string, channel string, product_list string, product_json string",
    )
    split = sorted((r.order_ref, r.position, r.token, r.product_id) for r in oo.split_online_orders(orders).collect())
    assert split == [("A", 1, "1", 1), ("A", 2, "2", 2), ("A", 4, "3", 3), ("B", 1, "412a", None), ("B", 2, "5", 5)]
    unnest = sorted((r.order_ref, r.position, r.product_id) for r in oo.unnest_online_order_json(orders).collect())
    assert unnest == [("D", 1, 7), ("D", 2, 7), ("D", 3, None), ("D", 4, None), ("D", 5, None)]


def test_append_online_orders_is_idempotent(spark, odd, tmp_path):
    d = Dataset(spark, odd)
    path = str(tmp_path / "merged")
    d.purchases.withColumn("order_ref", F.lit(None).cast("string")).write.parquet(path)
    first = jobs.append_online_orders(d.online_orders, path).count()
    again = jobs.append_online_orders(d.online_orders, path).count()
    assert first == again > d.purchases.count()


def test_dimension_report_refuses_repeated_keys(spark, tmp_path):
    # Made-up dimension rows with a repeated product id and a NULL plan name.
    from patronage.operators.dimensions import check_dimension_keys, key_report

    menu = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 3)], "product_id bigint, product_name string, price int")
    members = spark.createDataFrame([("x", None)], "customer_id string, join_date date")
    plans = spark.createDataFrame([(0, "trial", None), (1, None, None)], "plan_id bigint, plan_name string, price decimal(5,2)")
    tables = {"menu": menu, "members": members, "plans": plans}
    report = {r.table_name: (r.row_count, r.bad_key_rows) for r in key_report(tables).collect()}
    assert report == {"menu": (3, 2), "members": (1, 0), "plans": (2, 1)}
    problems = sorted(tuple(r) for r in check_dimension_keys(tables).collect())
    assert problems == [("menu", "product_id", "1", 2), ("plans", "plan_name", None, 1)]


def test_ids_and_arrays_with_anything_after_them_are_rejected(spark):
    from pyspark.sql import functions as F

    from patronage.sources.loaders import parse_integer_id
    from patronage.sources.online_orders import json_elements

    # Deliberately damaged values, made up for the test.
    ids = spark.createDataFrame([("42",), (" 042 ",), ("42\n",), ("42\r",), ("4 2",)], "t string")
    assert [r[0] for r in ids.select(parse_integer_id(F.col("t"))).collect()] == [42, 42, None, None, None]
    texts = ["[1,2]", " [3] ", "[]", "[1,2] x", "[1,2][3]", "[1]]", "[1],[2]", '[1],"b":2', "7", "[1"]
    arrays = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in arrays.select(F.size(json_elements(F.col("t")))).collect()] == [2, 1, 0, *[None] * 7]


def test_a_table_without_rows_can_be_written_and_read(spark, tmp_path):
    from patronage.plans.storage import write_table

    empty = spark.createDataFrame([], "month int, name string")
    table = write_table(empty, str(tmp_path / "empty"), partition_by=["month"])
    assert table.columns == ["name", "month"] and table.count() == 0


def test_next_delivery_keeps_the_units_of_earlier_orders(spark, tmp_path):
    # Made-up orders: the second delivery replaces the first one's file.
    day, at = dt.date(2021, 1, 1), dt.datetime(2021, 1, 2)
    purchases = spark.createDataFrame([("A", day, 1, at)], "customer_id string, order_date date, product_id bigint, loaded_at timestamp")
    purchases.write.parquet(f"{tmp_path}/purchases.parquet")
    schema = "order_ref string, customer_id string, order_date date, channel string, product_list string, product_json string, loaded_at timestamp"

    def delivered(ref, products):
        orders = spark.createDataFrame([(ref, "A", day, "kiosk", products, None, at)], schema)
        orders.write.mode("overwrite").parquet(f"{tmp_path}/online_orders.parquet")
        merged = jobs.merge_online_orders_into_purchases(spark, str(tmp_path)).collect()
        return sorted((r.order_ref or "", r.product_id) for r in merged)

    assert delivered("x", "1,2") == [("", 1), ("x", 1), ("x", 2)]
    assert delivered("y", "3") == [("", 1), ("x", 1), ("x", 2), ("y", 3)]
