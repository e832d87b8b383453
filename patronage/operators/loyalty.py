"""Purchase and loyalty analytics.

Inputs use the raw column names: ``purchases(customer_id, order_date,
product_id, ...)`` with one row per unit bought (identical rows are separate
units), ``menu(product_id, product_name, price)`` and ``members(customer_id,
join_date)``.  Customer ids and product names are compared as exact text.

Scale notes.  One loyalty card (a shared house card) can hold a large share of
all purchase rows.  Operators therefore either aggregate straight after a
broadcast join to the small menu (Spark combines map-side, so the hot card
never reaches one task as raw rows), or first compact purchases to daily
product counts with :func:`daily_units` and do per-customer work on that
bounded table (at most days x products rows per customer).

Where several reports are made of the same purchases, all of them can start
from :func:`counted_purchases` instead: every operator takes these counts as
``purchases`` too, and finds the rows of a customer together already.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import as_date, join_names, label_or, sorted_distinct_join
from patronage.operators.relational import COPY_CHUNK_ROWS, growing_dimension, repeat_rows, small_dimension

NOT_MEMBER = "not member"

# Parameters of the loyalty programme's reports.
BONUS_PRODUCTS = ("sushi",)
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
PROMOTION_DAYS = 7
POINTS_CUTOFF = dt.date(2021, 1, 31)

PURCHASE = ["customer_id", "order_date", "product_id"]
# A task counts about this many purchases, however many there are.
PURCHASES_PER_TASK = 500_000
# A count of more purchases than this moves to another task before it is written out as single rows.
UNITS_IN_PLACE = 100


def counted_purchases(purchases: DataFrame) -> DataFrame:
    """Equal purchases as one row with their number in ``units``, dealt by customer.

    Purchases without a customer are kept.  They are first dealt by customer,
    day and product, so that those of a very frequent card are counted by many
    tasks.  The number of parts follows from that of the purchases, so the
    memory of a task doesn't grow with the table.
    """
    parts = max(math.ceil(purchases.count() / PURCHASES_PER_TASK), purchases.sparkSession.sparkContext.defaultParallelism)
    counts = purchases.select(*PURCHASE).repartition(parts, *PURCHASE).groupBy(*PURCHASE).agg(F.count(F.lit(1)).alias("units"))
    return counts.repartition(parts, "customer_id")


def _counted(purchases: DataFrame) -> bool:
    return "units" in purchases.columns


def _n_purchases(purchases: DataFrame) -> Column:
    """The number of purchases in a group of rows."""
    return F.sum("units") if _counted(purchases) else F.count(F.lit(1))


def _times_units(value: Column, purchases: DataFrame) -> Column:
    return value * F.col("units") if _counted(purchases) else value


def _each_purchase(rows: DataFrame) -> DataFrame:
    """One row for each purchase that ``rows`` count.

    Most are written out in place.  Large counts are cut and spread first, so no
    task writes all purchases of a very frequent card.
    """
    chunk = F.lit(COPY_CHUNK_ROWS).cast("long")
    large = rows.where(F.col("units") > UNITS_IN_PLACE).withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("units"), chunk)))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = large.withColumn("units", F.least(chunk, F.col("units") - F.col("_from") + 1)).repartition(parts, *PURCHASE, "_from").drop("_from")
    return repeat_rows(rows.where(F.col("units") <= UNITS_IN_PLACE).unionByName(spread), "units")


def daily_units(purchases: DataFrame) -> DataFrame:
    """Compact purchases to ``(customer_id, order_date, product_id, units)``.

    Rows without a customer are dropped.  ``units`` counts identical rows, so
    no purchase is lost.
    """
    if _counted(purchases):
        return purchases.where(F.col("customer_id").isNotNull())
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def _priced(df: DataFrame, menu: DataFrame, how: str = "inner") -> DataFrame:
    """Attach product name and price; ``inner`` keeps only products on the menu."""
    dim = small_dimension(menu.select("product_id", "product_name", "price"))
    return df.join(dim, "product_id", how)


def _enrolled(members: DataFrame) -> DataFrame:
    """Members with a known enrolment day (a member row without one never qualifies)."""
    return growing_dimension(members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date"))


def _customers(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def points_rate(
    product_name: Column,
    bonus_products: Iterable[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> Column:
    """Points per currency unit: ``rate``, times ``multiplier`` for bonus products."""
    bonus = list(bonus_products)
    return F.when(product_name.isin(bonus), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def customer_spend(purchases: DataFrame, menu: DataFrame, formatted: bool = True) -> DataFrame:
    """Total menu price of each customer's purchases, shown as ``$76``.

    Purchases of products missing from the menu are left out; a customer
    with only such purchases has no row.  NULL prices add nothing and an
    all-NULL total stays NULL.
    """
    rows = _priced(purchases.where(F.col("customer_id").isNotNull()), menu)
    total = F.sum(_times_units(F.col("price").cast("long"), purchases))
    out = rows.groupBy("customer_id").agg(total.alias("total"))
    if not formatted:
        return out
    return out.select("customer_id", F.concat(F.lit("$"), F.col("total").cast("string")).alias("total_amount"))


def visit_days(purchases: DataFrame, formatted: bool = True) -> DataFrame:
    """Distinct purchase days of each customer, shown as ``4 days``."""
    out = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("days"))
    )
    if not formatted:
        return out
    return out.select("customer_id", F.concat(F.col("days").cast("string"), F.lit(" days")).alias("number_of_days"))


def _names_on_edge_day(rows: DataFrame, sep: str, pick: str = "min", daily: bool = False) -> DataFrame:
    """Distinct names bought on each customer's earliest (or latest) day among ``rows``.

    ``rows`` holds ``(customer_id, order_date, product_name)`` with dates
    present.  The edge day comes from a plain hash aggregate (combined
    map-side), and names are collected only for that day's rows, which are
    joined back on ``(customer_id, order_date)`` so a hot customer spreads
    over its days.  With ``daily`` counts a customer has few rows, which stay
    together.  Names are sorted in binary text order; NULL names are skipped and
    an all-NULL day gives NULL.
    """
    agg = F.min if pick == "min" else F.max
    edge = rows.groupBy("customer_id").agg(agg("order_date").alias("order_date"))
    if daily:
        day, last = F.col("order_date"), F.col("_edge")
        # No day lies beyond the edge.  An equality would be a join key and deal all rows again.
        on_day = rows.join(edge.withColumnRenamed("order_date", "_edge").hint("shuffle_hash"), "customer_id").where(day <= last if pick == "min" else day >= last)
    else:
        on_day = rows.join(edge, ["customer_id", "order_date"])
    return on_day.groupBy("customer_id").agg(sorted_distinct_join(F.collect_set("product_name"), sep).alias("names"))


def _known_dated(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return _priced(dated.select("customer_id", "order_date", "product_id"), menu).select(
        "customer_id", "order_date", "product_name"
    )


def first_items(purchases: DataFrame, menu: DataFrame, sep: str = ",") -> DataFrame:
    """Distinct names bought on each customer's first purchase day, in binary text order.

    The first day is the earliest dated purchase of an on-menu product.
    Customers without such a purchase have no row.
    """
    firsts = _names_on_edge_day(_known_dated(purchases, menu), sep, daily=_counted(purchases))
    return firsts.select("customer_id", F.col("names").alias("first_item"))


def first_basket(purchases: DataFrame, menu: DataFrame, sep: str = ", ") -> DataFrame:
    """:func:`first_items` joined by ``sep`` for every customer who ever bought (NULL if none)."""
    firsts = _names_on_edge_day(_known_dated(purchases, menu), sep, daily=_counted(purchases))
    return _customers(purchases).join(firsts, "customer_id", "left").select(
        "customer_id", F.col("names").alias("first_item")
    )


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased product ids; ties go to the lower id.

    Ids missing from the menu compete too and are shown with a NULL name.
    """
    counts = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_n_purchases(purchases).alias("times_was_purchased"))
    )
    top = counts.orderBy(F.col("times_was_purchased").desc(), F.col("product_id").asc()).limit(k)
    names = small_dimension(menu.select("product_id", "product_name"))
    return top.join(names, "product_id", "left").select("product_id", "product_name", "times_was_purchased")


def favourite_items(purchases: DataFrame, menu: DataFrame, sep: str = ", ") -> DataFrame:
    """Each customer's most purchased products, ties kept, with the purchase count.

    Products are ranked before the menu is consulted, so a top product that
    is missing from the menu hides the customer's other products; names are
    listed in ascending product id order.
    """
    counts = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(_n_purchases(purchases).alias("product_count"))
    )
    best = counts.withColumn("_best", F.max("product_count").over(Window.partitionBy("customer_id")))
    top = best.where(F.col("product_count") == F.col("_best")).drop("_best")
    named = top.join(small_dimension(menu.select("product_id", "product_name")), "product_id")
    listed = F.array_sort(F.collect_list(F.struct("product_id", "product_name")))
    return named.groupBy("customer_id").agg(
        join_names(F.transform(listed, lambda s: s["product_name"]), sep).alias("product_name"),
        F.max("product_count").alias("product_count"),
    )


def _member_days(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Daily on-menu product counts of enrolled customers, with name, price and join date."""
    return _priced(daily_units(purchases), menu).join(_enrolled(members), "customer_id")


def first_purchase_as_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase on each customer's first day on or after enrolment.

    Repeated units stay separate rows; a NULL name reads ``not member``.
    Customers without such a purchase, members included, get one ``not
    member`` row.

    The first day comes from daily counts, which are written out as single
    purchases afterwards.
    """
    daily = _member_days(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    firsts = daily.withColumn("_first", first_day).where(F.col("order_date") == F.col("_first")).select(*PURCHASE, "product_name", "units")
    rows = _each_purchase(firsts).select("customer_id", F.coalesce("product_name", F.lit(NOT_MEMBER)).alias("first_product"))
    others = _customers(purchases).join(firsts.select("customer_id").distinct(), "customer_id", "left_anti")
    return rows.unionByName(others.withColumn("first_product", F.lit(NOT_MEMBER)))


def _before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return _member_days(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))


def last_purchase_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, sep: str = ", "
) -> DataFrame:
    """Distinct names bought on each customer's last day before enrolment, or ``not member``."""
    before = _before_joining(purchases, menu, members).select("customer_id", "order_date", "product_name")
    lists = _names_on_edge_day(before, sep, pick="max", daily=True).select("customer_id", F.col("names").alias("last_product"))
    return _customers(purchases).join(lists, "customer_id", "left").select(
        "customer_id", F.coalesce("last_product", F.lit(NOT_MEMBER)).alias("last_product")
    )


def spend_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, formatted: bool = True
) -> DataFrame:
    """Units and spend of each customer's purchases before enrolment, as text."""
    before = _before_joining(purchases, menu, members)
    totals = before.groupBy("customer_id").agg(
        F.sum("units").alias("items"),
        F.sum(F.col("units") * F.col("price").cast("long")).alias("spending"),
    )
    out = _customers(purchases).join(totals, "customer_id", "left")
    if not formatted:
        return out
    return out.select(
        "customer_id",
        label_or(F.col("items"), NOT_MEMBER).alias("total_items"),
        label_or(F.col("spending"), NOT_MEMBER).alias("total_spending"),
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Iterable[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Points on all purchases: ``rate`` per currency unit, times ``multiplier`` for bonus products."""
    rows = _priced(purchases.where(F.col("customer_id").isNotNull()), menu)
    earned = F.col("price").cast("long") * points_rate(F.col("product_name"), bonus_products, rate, multiplier)
    return rows.groupBy("customer_id").agg(F.sum(_times_units(earned, purchases)).alias("points"))


def member_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Iterable[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """:func:`loyalty_points` counted from each member's enrolment day on.

    Customers without a qualifying purchase have no row.
    """
    rows = _member_days(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    earned = F.col("units") * F.col("price").cast("long") * points_rate(F.col("product_name"), bonus_products, rate, multiplier)
    return rows.groupBy("customer_id").agg(F.sum(earned).alias("points"))


def promotion_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: dt.date | str = POINTS_CUTOFF,
    promo_days: int = PROMOTION_DAYS,
    bonus_products: Iterable[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
    formatted: bool = True,
) -> DataFrame:
    """Member points up to ``cutoff`` with every product doubled in the first ``promo_days``.

    The promotion runs from the join day through day ``promo_days - 1``;
    multipliers never stack and purchases before enrolment earn nothing.
    """
    rows = _member_days(purchases.where(F.col("order_date") <= as_date(cutoff)), menu, members).where(
        F.col("order_date") >= F.col("join_date")
    )
    in_promotion = F.col("order_date") < F.date_add(F.col("join_date"), promo_days)
    per_unit = F.when(in_promotion, F.lit(rate * multiplier)).otherwise(
        points_rate(F.col("product_name"), bonus_products, rate, multiplier)
    )
    earned = F.col("units") * F.col("price").cast("long") * per_unit
    totals = rows.groupBy("customer_id").agg(F.sum(earned).alias("points"))
    out = _customers(purchases).join(totals, "customer_id", "left")
    if not formatted:
        return out
    return out.select("customer_id", label_or(F.col("points"), NOT_MEMBER).alias("points"))


def _ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """``purchases``, or their counts, with product name, price and ``Y``/``N`` membership that day."""
    columns = [*PURCHASE, "units"] if _counted(purchases) else PURCHASE
    priced = _priced(purchases.select(*columns), menu, "left")
    joined = priced.join(_enrolled(members), "customer_id", "left")
    member = F.when(
        F.col("join_date").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") >= F.col("join_date")),
        F.lit("Y"),
    ).otherwise(F.lit("N"))
    return joined.select(*columns, "product_name", "price", member.alias("member"))


def purchase_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase row with product name, price and ``Y``/``N`` membership that day.

    Keeps all rows: repeats, unknown products and missing customers.
    """
    ledger = _ledger(purchases, menu, members)
    rows = _each_purchase(ledger) if _counted(purchases) else ledger
    return rows.select("customer_id", "order_date", "product_name", "price", "member")


def ranked_purchase_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`purchase_ledger` plus the member visit-day number (NULL on ``N`` rows).

    A visit's number is its place among the customer's distinct days as a
    member, at most one per calendar day.  The counted purchases stream past a
    hash table of those days, so none of them is sorted, however many a
    customer has, and are written out as single rows afterwards.
    """
    counts = purchases if _counted(purchases) else counted_purchases(purchases)
    visits = (
        counts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .join(_enrolled(members), "customer_id")
        .where(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("order_date")).alias("_days"))
    )
    ledger = _ledger(counts, menu, members).join(visits.hint("shuffle_hash"), "customer_id", "left")
    ranking = F.when(F.col("member") == "Y", F.array_position("_days", F.col("order_date")))
    return _each_purchase(ledger.withColumn("ranking", ranking).drop("_days")).select(
        "customer_id", "order_date", "product_name", "price", "member", "ranking"
    )
