"""The ordering helpers agree with plain per-key windows on random rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import relational
from patronage.operators.relational import count_before, in_force, number_within_key, repeat_rows, with_neighbours


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_rows(spark, request):
    # Random made-up rows: few keys (one very hot), few days, repeated (day, tie) pairs.
    rng = random.Random(request.param)
    rows = []
    for _ in range(600):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        tie = rng.randint(0, 4)
        rows.append((key, day, tie, f"v{tie}"))
    rows += rows[:50]
    return spark.createDataFrame(rows, "k bigint, day date, tie bigint, v string")


def test_many_members_are_neither_broadcast_nor_sorted(spark, capsys):
    purchases = spark.range(50).selectExpr("cast(id % 7 as string) customer_id", "date'2021-01-01' order_date", "id % 3 product_id")
    members = spark.range(9).selectExpr("cast(id as string) customer_id", "date'2021-01-01' join_date")
    joined = purchases.join(relational.growing_dimension(members, max_rows=5), "customer_id", "left")
    assert joined.where("join_date IS NOT NULL").count() == 50
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
    purchases.join(relational.growing_dimension(members, max_rows=9), "customer_id", "left").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_with_neighbours_equals_lead_and_lag(random_rows):
    w = Window.partitionBy("k").orderBy("day", "tie")
    expected = random_rows.select(
        "k", "day", "tie", "v",
        F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("past_v"),
        F.lead("day").over(w).alias("next_day"), F.lag("day").over(w).alias("past_day"),
        F.min("day").over(Window.partitionBy("k")).alias("first_day"),
    )
    got = with_neighbours(random_rows, "k", "day", "tie", ["v"]).select(
        "k", "day", "tie", "v", "next_v", "past_v", "next_day", "past_day", "first_day"
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_number_within_key_equals_row_number(random_rows):
    w = Window.partitionBy("k").orderBy("day", "tie", F.col("v").desc())
    expected = random_rows.select("k", "day", "tie", "v", F.row_number().over(w).cast("long").alias("n"))
    got = number_within_key(random_rows, "k", "day", [F.col("tie"), F.col("v").desc()], "n")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_count_before_equals_running_count(random_rows):
    w = Window.partitionBy("k").orderBy("day", "tie").rowsBetween(Window.unboundedPreceding, -1)
    flag = F.col("tie") == 2
    expected = random_rows.select(
        "k", "day", "tie", "v", F.coalesce(F.sum(flag.cast("long")).over(w), F.lit(0)).alias("c")
    )
    got = count_before(random_rows, "k", "day", [F.col("tie")], flag, "c")
    # Rows tied on (day, tie) are interchangeable, so compare the multiset of counts per tie group.
    key = ["k", "day", "tie"]
    agg = lambda df: df.groupBy(key).agg(F.sort_array(F.collect_list("c")).alias("cs"))
    assert agg(got).exceptAll(agg(expected)).count() == 0


def test_repeat_rows_and_in_force(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "x string, n int")
    assert sorted(r.x for r in repeat_rows(df, "n").collect()) == ["a", "a", "a", "b"]
    spans = spark.createDataFrame(
        [(dt.date(2020, 1, 1), None), (dt.date(2020, 1, 1), dt.date(2020, 1, 5)), (dt.date(2020, 1, 5), dt.date(2020, 1, 5))],
        "s date, e date",
    )
    held = spans.where(in_force(F.col("s"), F.col("e"), F.lit(dt.date(2020, 1, 5)))).count()
    assert held == 1


def test_long_runs_of_identical_rows_are_expanded_in_chunks(spark, monkeypatch):
    # Made-up rows: one key's day holds a long run of identical rows, longer than a chunk.
    monkeypatch.setattr(relational, "COPY_CHUNK_ROWS", 7)
    day = dt.date(2020, 1, 2)
    rows = [(1, day, 1, "v1")] * 40 + [(1, day, 2, "v2")] * 9 + [(1, dt.date(2020, 1, 1), 0, "v0"), (2, day, 1, "v1")]
    df = spark.createDataFrame(rows, "k bigint, day date, tie bigint, v string")
    w = Window.partitionBy("k").orderBy("day", "tie")
    expected = df.select(
        "k", "day", "tie", "v",
        F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("past_v"),
        F.row_number().over(w).cast("long").alias("n"),
        F.coalesce(F.sum((F.col("tie") == 1).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("c"),
    )
    # Copies of a row are interchangeable, so each helper is compared on its own.
    same = lambda got, cols: got.select(*cols).exceptAll(expected.select(*cols)).count() == 0 and expected.select(
        *cols
    ).exceptAll(got.select(*cols)).count() == 0
    base = ["k", "day", "tie", "v"]
    assert same(with_neighbours(df, "k", "day", "tie", ["v"]), [*base, "next_v", "past_v"])
    assert same(number_within_key(df, "k", "day", [F.col("tie")], "n"), [*base, "n"])
    assert same(count_before(df, "k", "day", [F.col("tie")], F.col("tie") == 1, "c"), [*base, "c"])
