"""Streams stopped part-way and resumed from their checkpoint end equal to the batch result."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from patronage.operators import loyalty as L
from patronage.operators import subscriptions as S
from patronage.operators.loyalty_insights import late_purchase_arrivals
from patronage.plans.incremental import HistoryTable
from patronage.sources import loaders
from patronage.sources import online_orders as oo
from patronage.sources.tables import Dataset, read_table
from patronage.streaming import jobs as J

STREAMED = ("purchases", "subscription_events", "online_orders")
STATIC = ("menu", "members", "plans", "journey_sample")


@pytest.fixture(scope="module")
def staged(spark, odd, tmp_path_factory):
    """The odd tables with each streamed table cut into files in arrival order."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    for name in STREAMED:
        folder = f"{root}/{name}.parquet"
        read_table(spark, odd, name).repartitionByRange(5, "loaded_at").write.parquet(folder)
        # File streams read files in modification-time order: stamp them in arrival order.
        parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        for i, part in enumerate(parts):
            os.utime(os.path.join(folder, part), (1_600_000_000 + i, 1_600_000_000 + i))
    for name in STATIC:
        read_table(spark, odd, name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _stop_after(query, batches: int, timeout: float = 120.0) -> None:
    deadline = time.time() + timeout
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            break
        time.sleep(0.2)
    J.stop(query)


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _interrupted(start, spark, staged, out, ckpt):
    """Run two batches, stop, then resume to the end."""
    first = start(spark, staged, out, ckpt, files_per_batch=1, once=False)
    queries = first if isinstance(first, tuple) else (first,)
    for q in queries:
        _stop_after(q, 2)
    resumed = start(spark, staged, out, ckpt, files_per_batch=1, once=True)
    for q in resumed if isinstance(resumed, tuple) else (resumed,):
        q.awaitTermination()
        assert q.exception() is None


def test_customer_spend_stream_resumes_to_batch_result(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_customer_spend, spark, staged, out, ckpt)
    d = Dataset(spark, staged)
    rows = d.purchases.where(F.col("customer_id").isNotNull()).join(d.menu, "product_id")
    expected = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum(F.col("price").cast("long")), F.lit(0)).alias("spend"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    _same(J.read_customer_spend(spark, out), expected)


def test_member_points_stream_resumes_to_batch_result(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_member_points, spark, staged, out, ckpt)
    d = Dataset(spark, staged)
    got = spark.read.parquet(out).select("customer_id", "points")
    _same(got, L.member_points(d.purchases, d.menu, d.members))


def test_monthly_trial_starts_stream_resumes_to_batch_result(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_monthly_trial_starts, spark, staged, out, ckpt)
    d = Dataset(spark, staged)
    events = loaders.valid_subscription_events(d.subscription_events)
    monthly = spark.read.parquet(out + "/monthly")
    got = monthly.select(
        F.date_format("_month", "yyyy-MM-01").alias("month"), F.date_format("_month", "MMMM").alias("month_name"), "trial_count"
    )
    _same(got, S.monthly_plan_starts(events, d.plans))
    quarantine = spark.read.parquet(out + "/quarantine")
    _same(quarantine, loaders.quarantined_subscription_events(d.subscription_events))


def test_plan_history_stream_resumes_to_batch_result(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_plan_history, spark, staged, out, ckpt)
    d = Dataset(spark, staged)
    got = HistoryTable(spark, out, d.plans).read()
    valid = loaders.valid_subscription_events(d.subscription_events)
    _same(got, S.plan_history(valid, d.plans))
    arrivals = spark.read.parquet(out + "/arrivals").agg(F.sum("rows")).first()[0]
    assert arrivals == valid.count()


def test_online_order_units_stream_emits_each_order_once(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_online_order_units, spark, staged, out, ckpt)
    d = Dataset(spark, staged)
    expected = oo.order_units(oo.chosen_copies(d.online_orders)).select(*J.UNIT_STREAM_COLUMNS)
    _same(J.read_online_order_units(spark, out), expected)


def test_a_better_copy_in_a_later_batch_replaces_the_units_of_an_order(spark, tmp_path):
    # Made-up deliveries: two copies of one order with equal arrival times, an earlier one, and a worse one.
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/odd", "online_orders").schema
    early, late, day = dt.datetime(2020, 5, 1), dt.datetime(2020, 5, 2), dt.date(2020, 5, 1)

    def order(ref, products, loaded):
        values = {"order_ref": ref, "order_date": day, "channel": "kiosk", "product_list": products, "loaded_at": loaded}
        return tuple(values.get(name) for name in schema.names)

    batches = [[order("a", "7,8", late), order("b", "1", early)], [order("a", "5", late), order("b", "2", late)], [order("a", "9,9,9", early)], [order("a", "1", late)]]
    expected = [{"a": [7, 8], "b": [1]}, {"a": [5], "b": [1]}, {"a": [9, 9, 9], "b": [1]}, {"a": [9, 9, 9], "b": [1]}]
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            J._emit_order_units(spark, spark.createDataFrame(rows, schema), i, out)
        got = {}
        for r in J.read_online_order_units(spark, out).orderBy("position").collect():
            got.setdefault(r.order_ref, []).append(r.product_id)
        assert got == expected[i]


def test_late_purchase_arrivals_stream_resumes_to_batch_result(spark, staged, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _interrupted(J.start_late_purchase_arrivals, spark, staged, out, ckpt)
    got = spark.read.parquet(out).select("load_date", "rows", "dated_rows", "late_rows", "max_lateness_days")
    _same(got, late_purchase_arrivals(Dataset(spark, staged).purchases))


def test_keyed_table_upsert_is_idempotent_on_replay(spark, tmp_path):
    from patronage.streaming.keyed_table import KeyedTable

    # Made-up keyed values: batch two updates one key and adds another, then is replayed.
    table = KeyedTable(spark, str(tmp_path / "kt"), ["k"], buckets=4)
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v bigint")
    second = spark.createDataFrame([("b", 20), ("d", 4)], "k string, v bigint")
    table.upsert(first)
    table.upsert(second)
    table.upsert(second)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]


def test_customer_spend_table_rebuilds_from_stream_state(spark, staged, tmp_path):
    import shutil

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    J.start_customer_spend(spark, staged, out, ckpt).awaitTermination()
    expected = J.read_customer_spend(spark, out)
    expected_rows = sorted(map(tuple, expected.collect()))
    # Damage the table the test made: drop one bucket folder, as a crash inside a commit could.
    victim = sorted(p for p in os.listdir(out) if p.startswith("key_bucket="))[0]
    shutil.rmtree(os.path.join(out, victim))
    assert J.read_customer_spend(spark, out).count() < len(expected_rows)
    rebuilt = J.rebuild_customer_spend(spark, out, ckpt)
    assert sorted(map(tuple, rebuilt.collect())) == expected_rows
