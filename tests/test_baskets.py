"""Pairs, recommendations and id repair against plain loops over the rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from patronage.operators import baskets as B
from patronage.plans import basket_reports as jobs
from patronage.plans.load_jobs import merge_online_orders_into_purchases
from patronage.session import job_dir
from patronage.sources import loaders
from patronage.sources.tables import Dataset
from tests.oracle import assert_schema


def pairs_by_hand(rows, menu):
    baskets = defaultdict(set)
    for r in rows:
        if r.product_id not in menu or (r.order_ref is None and None in (r.customer_id, r.order_date)):
            continue
        baskets[r.order_ref or (r.customer_id, r.order_date)].add(r.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    together = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    return {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in together.items()}


def test_pairs_match_a_loop_over_baskets(spark, odd):
    got = jobs.products_bought_together(spark, odd)
    assert_schema(got, "product_a bigint, product_b bigint, baskets_together bigint, baskets_a bigint, baskets_b bigint, lift double")
    menu = {r.product_id for r in Dataset(spark, odd).menu.collect()}
    expected = pairs_by_hand(merge_online_orders_into_purchases(spark, odd).collect(), menu)
    rows = got.collect()
    assert len(rows) == len(expected)
    for r in rows:
        n, a, b, lift = expected[r.product_a, r.product_b]
        assert (r.baskets_together, r.baskets_a, r.baskets_b) == (n, a, b) and r.lift == pytest.approx(lift)


def test_a_large_order_makes_no_more_pairs_than_its_products(spark):
    # Made-up orders: 400 units of three dishes, and a single dish.
    schema = "customer_id string, order_date date, product_id long, order_ref string"
    units = spark.createDataFrame([(None, None, i % 3, "catering") for i in range(400)] + [(None, None, 0, "small")], schema)
    menu = spark.createDataFrame([(i,) for i in range(5)], "product_id long")
    got = {(r.product_a, r.product_b): (r.baskets_together, r.baskets_a, r.lift) for r in B.products_bought_together(B.basket_pairs(units, menu)).collect()}
    assert got == {(0, 1): (1, 2, 1.0), (0, 2): (1, 2, 1.0), (1, 2): (1, 1, 2.0)}
    assert B.products_bought_together(B.basket_pairs(units.limit(0), menu)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_are_new_and_hit_twice_as_often_as_random_picks(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = jobs.recommend_products(spark, data_dir)
    assert_schema(got, "customer_id string, rank int, product_id bigint")
    d = Dataset(spark, data_dir)
    menu = {r.product_id for r in d.menu.collect()}
    past, later = defaultdict(set), defaultdict(set)
    for r in d.purchases.collect():
        if r.customer_id is not None and r.order_date is not None and r.product_id in menu:
            (past if r.order_date < dt.date(2021, 4, 1) else later)[r.customer_id].add(r.product_id)
    recommended = defaultdict(list)
    for r in got.orderBy("customer_id", "rank").collect():
        recommended[r.customer_id].append((r.rank, r.product_id))
    hits = random_hits = 0
    for customer, bought in past.items():
        absent, rows = menu - bought, recommended.pop(customer, [])
        picks = {p for _, p in rows}
        assert [rank for rank, _ in rows] == list(range(1, min(5, len(absent)) + 1)) and len(picks) == len(rows) and picks <= absent
        hits += len(picks & later[customer])
        random_hits += len(picks) * len(absent & later[customer]) / len(absent) if absent else 0
    assert not recommended
    assert hits >= 2 * random_hits > 0
    report = spark.read.parquet(job_dir(spark, "recommendation_hits", data_dir)).first()
    assert report.hits == hits and report.random_hits == pytest.approx(random_hits)


def test_recommendations_can_be_read_after_another_run(spark, odd):
    first = jobs.recommend_products(spark, odd)
    rows = jobs.recommendation_hits(spark, odd).first().recommendations
    assert first.count() == rows > 0


def test_customers_who_bought_everything_get_no_recommendation(spark):
    menu = spark.createDataFrame([(i,) for i in range(4)], "product_id long")
    past = spark.createDataFrame([("all", i) for i in range(4)] + [("some", 0), ("some", 3)], "customer_id string, product_id long")
    got = sorted((r.customer_id, r["rank"], r.product_id) for r in B.recommend_products(past, menu).collect())
    assert got == [("some", 1, 1), ("some", 2, 2)]
    assert B.recommend_products(past.limit(0), menu).count() == 0


def test_repaired_ids_keep_every_row(spark, odd):
    got = jobs.unify_customer_ids(spark, odd)
    assert_schema(got, "customer_id string, order_date date, product_id bigint, loaded_at timestamp")

    def repaired(customer):
        return (customer or "").strip(" ").upper() or None

    raw = Dataset(spark, odd).purchases.collect()
    assert Counter(map(tuple, got.collect())) == Counter((repaired(r.customer_id), *r[1:]) for r in raw)
    changed = spark.read.parquet(job_dir(spark, "changed_customer_ids", odd))
    expected = Counter(r.customer_id for r in raw if r.customer_id != repaired(r.customer_id))
    assert expected and {r.raw_id: (r.customer_id, r["rows"]) for r in changed.collect()} == {i: (repaired(i), n) for i, n in expected.items()}
    assert loaders.changed_customer_ids(got).count() == 0


def test_blank_ids_become_null_and_inner_spaces_stay(spark):
    ids = [(" lc 1 ",), ("   ",), ("",), (None,), ("\tlc",), ("LC",)]
    got = spark.createDataFrame(ids, "i string").select(loaders.unified_customer_id("i")).collect()
    assert [r[0] for r in got] == ["LC 1", None, None, None, "\tLC", "LC"]
