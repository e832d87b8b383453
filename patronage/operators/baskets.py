"""Links between products: which ones are bought together, and what to recommend.

Both questions start from sets of distinct products, one for each basket or
customer.  Such a set is never larger than the menu, so neither a catering order
of hundreds of units nor a card with a tenth of all purchases makes more pairs
than the menu has.  Pairs are counted map-side: what is shuffled of them is
bounded by the menu too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.expressions import as_date
from patronage.operators.relational import small_dimension

#: Recommendations learn from purchases before this day and are judged on those from it on.
LEARN_UNTIL = dt.date(2021, 4, 1)
RECOMMENDATIONS = 5
#: The links of all products go to every executor as a square matrix: 128 MB for so many.
MAX_MENU_PRODUCTS = 4_000


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return purchases.join(small_dimension(menu.select("product_id")), "product_id", "left_semi")


def _pair_counts(sets: DataFrame) -> DataFrame:
    """How many sets hold both ``a`` and ``b``, for ``a <= b``; equal ones count the sets with that product.

    ``sets`` has an array of distinct ``products``.  ``firsts`` counts the sets
    that ``a`` comes first in, so its sum is the number of sets.
    """
    placed = sets.select(F.array_sort("products").alias("products")).select("products", F.posexplode("products").alias("i", "a"))
    pairs = placed.select("i", "a", F.explode(F.slice("products", F.col("i") + 1, F.size("products"))).alias("b"))
    first = F.when((F.col("i") == 0) & (F.col("a") == F.col("b")), 1)
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.count(first).alias("firsts"))


def basket_key() -> list[Column]:
    """What makes a basket: the order or, in the restaurant, the customer and the day."""
    in_restaurant = F.col("order_ref").isNull()
    return [F.col("order_ref"), F.when(in_restaurant, F.col("customer_id")).alias("customer_id"), F.when(in_restaurant, F.col("order_date")).alias("order_date")]


def basket_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How many baskets hold each two products of the menu, as ``a``, ``b``, ``n`` and ``firsts``.

    ``purchases`` has units of both channels, with an ``order_ref`` for online
    ones.  Restaurant rows without a customer or a day belong to no basket.
    """
    placed = purchases.where(F.col("order_ref").isNotNull() | (F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    return _pair_counts(_on_menu(placed, menu).groupBy(*basket_key()).agg(F.collect_set("product_id").alias("products")))


def products_bought_together(counts: DataFrame) -> DataFrame:
    """Every two products that share a basket, and how much more often than chance (``lift``).

    ``counts`` is the stored result of :func:`basket_pairs`, which is read
    several times.
    """
    single = counts.where(F.col("a") == F.col("b"))
    of_a = single.select(F.col("a").alias("product_a"), F.col("n").alias("baskets_a"))
    of_b = single.select(F.col("b").alias("product_b"), F.col("n").alias("baskets_b"))
    together = counts.where(F.col("a") < F.col("b")).select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("baskets_together"))
    all_baskets = counts.agg(F.sum("firsts")).scalar()
    lift = F.col("baskets_together").cast("double") * all_baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    joined = together.join(of_a, "product_a").join(of_b, "product_b")
    return joined.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def split_by_day(purchases: DataFrame, menu: DataFrame, until: dt.date | str = LEARN_UNTIL) -> tuple[DataFrame, DataFrame]:
    """Different products of each customer before ``until``, and those from that day on."""
    rows = _on_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
    past, later = (rows.where(c).select("customer_id", "product_id").distinct() for c in (F.col("order_date") < as_date(until), F.col("order_date") >= as_date(until)))
    return past, later


def product_links(past: DataFrame, menu_ids: np.ndarray) -> np.ndarray:
    """For each product (row), the share of its customers who also bought each other one (column)."""
    sets = past.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    counts = _pair_counts(sets).toArrow()
    a, b, n = (counts[c].to_numpy() for c in ("a", "b", "n"))
    i, j = np.searchsorted(menu_ids, a), np.searchsorted(menu_ids, b)
    together = np.zeros((len(menu_ids), len(menu_ids)))
    together[i, j] = together[j, i] = n
    return together / np.maximum(np.diagonal(together), 1)[:, None]


def recommend_products(past: DataFrame, menu: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``k`` menu products for each customer that they haven't bought, best first.

    ``past`` has each customer's different products.  A product scores the sum of
    its links from all that the customer bought: the share of those products'
    customers who bought it too.  Customers who bought the whole menu get no row.
    """
    menu_ids = np.array(sorted(r.product_id for r in menu.select("product_id").distinct().take(MAX_MENU_PRODUCTS + 1)), np.int64)
    if len(menu_ids) > MAX_MENU_PRODUCTS:
        raise ValueError(f"the menu has more than {MAX_MENU_PRODUCTS} products")
    links = product_links(past, menu_ids)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                lengths = np.diff(part["products"].offsets.to_numpy())
                bought = np.zeros((part.num_rows, len(menu_ids)))
                bought[np.repeat(np.arange(part.num_rows), lengths), np.searchsorted(menu_ids, part["products"].flatten().to_numpy())] = 1
                scores = np.where(bought > 0, -np.inf, bought @ links)
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row, place = np.nonzero(np.take_along_axis(scores, order, 1) > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [part["customer_id"].take(pa.array(row)), pa.array((place + 1).astype(np.int32)), pa.array(menu_ids[order[row, place]])],
                    ["customer_id", "rank", "product_id"],
                )

    sets = past.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    return sets.mapInArrow(best, "customer_id string, rank int, product_id long")


def recommendation_hits(recommended: DataFrame, past: DataFrame, later: DataFrame, menu: DataFrame) -> DataFrame:
    """How many recommendations were bought later, beside the number expected from random picks.

    Random picks are as many for each customer, from the menu products that they
    hadn't bought.  One row: ``recommendations``, ``hits``, ``random_hits``, ``customers``.
    """
    menu_size = menu.select("product_id").distinct().count()
    new = later.join(past, ["customer_id", "product_id"], "left_anti")
    hits = recommended.join(new.withColumn("hit", F.lit(1)), ["customer_id", "product_id"], "left")
    made = hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("made"), F.count("hit").alias("hits"))
    known = past.groupBy("customer_id").agg(F.count(F.lit(1)).alias("known"))
    wanted = new.groupBy("customer_id").agg(F.count(F.lit(1)).alias("wanted"))
    each = made.join(known, "customer_id").join(wanted, "customer_id", "left")
    expected = F.col("made") * F.coalesce("wanted", F.lit(0)) / (F.lit(menu_size) - F.col("known"))
    return each.agg(
        F.coalesce(F.sum("made"), F.lit(0)).alias("recommendations"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        F.coalesce(F.sum(expected), F.lit(0.0)).alias("random_hits"),
        F.count(F.lit(1)).alias("customers"),
    )
