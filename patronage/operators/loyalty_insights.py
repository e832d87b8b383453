"""Further loyalty analytics: profiles, enrolment effects, visit rhythm, revenue, arrivals.

Same inputs and conventions as :mod:`patronage.operators.loyalty`.  Each
operator first reduces purchases to at most one row per customer and day
(combined map-side, so a hot loyalty card never reaches one task as raw rows)
and then works per customer on that bounded table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.expressions import month_start, ratio_decimal, utc_date
from patronage.operators.loyalty import BONUS_MULTIPLIER, BONUS_PRODUCTS, POINTS_PER_UNIT, points_rate
from patronage.operators.relational import small_dimension


def _daily_totals(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Iterable[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Per customer and day: units, on-menu units, spend and points."""
    dim = small_dimension(menu.select("product_id", "product_name", "price", F.lit(True).alias("_on_menu")))
    rows = purchases.where(F.col("customer_id").isNotNull()).join(dim, "product_id", "left")
    price = F.col("price").cast("long")
    return rows.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("units"),
        F.count("_on_menu").alias("known_units"),
        F.sum(price).alias("spend"),
        F.sum(price * points_rate(F.col("product_name"), bonus_products, rate, multiplier)).alias("points"),
    )


def customer_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One summary row per customer: units, spend, visits, first and last day, membership, points."""
    daily = _daily_totals(purchases, menu)
    per_customer = daily.groupBy("customer_id").agg(
        F.sum("units").alias("units"),
        F.sum("known_units").alias("known_units"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
        F.count("order_date").alias("visit_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
    )
    enrolled = members.select("customer_id", "join_date", F.lit(True).alias("_member"))
    joined = per_customer.join(enrolled, "customer_id", "left")
    return joined.select(
        "customer_id",
        "units",
        "known_units",
        "spend",
        "visit_days",
        "first_order_date",
        "last_order_date",
        F.col("_member").isNotNull().alias("is_member"),
        "join_date",
        "points",
    )


def monthly_product_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per calendar month and on-menu product (any customer)."""
    counts = (
        purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    dim = small_dimension(menu.select("product_id", "product_name", "price"))
    return counts.join(dim, "product_id").select(
        "month", "product_id", "product_name", "units", (F.col("units") * F.col("price").cast("long")).alias("revenue")
    )


def spend_around_enrolment(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's units, spend and visit days before enrolment and from enrolment on."""
    daily = _daily_totals(purchases.where(F.col("order_date").isNotNull()), menu)
    enrolled = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    rows = daily.join(enrolled, "customer_id")
    before = F.col("order_date") < F.col("join_date")
    after = ~before
    spend = F.coalesce(F.col("spend"), F.lit(0))
    return rows.groupBy("customer_id", "join_date").agg(
        F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)).alias("units_before"),
        F.coalesce(F.sum(F.when(after, F.col("units"))), F.lit(0)).alias("units_after"),
        F.coalesce(F.sum(F.when(before, spend)), F.lit(0)).alias("spend_before"),
        F.coalesce(F.sum(F.when(after, spend)), F.lit(0)).alias("spend_after"),
        F.count(F.when(before, True)).alias("visit_days_before"),
        F.count(F.when(after, True)).alias("visit_days_after"),
    )


def visit_gaps(purchases: DataFrame) -> DataFrame:
    """Visit rhythm of repeat customers: visit days, average and longest gap in days."""
    days = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    gaps = days.withColumn("_gap", gap)
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    repeat = per_customer.where(F.col("visit_days") >= 2)
    return repeat.select(
        "customer_id",
        "visit_days",
        ratio_decimal(F.col("_span"), F.col("visit_days") - 1, 1).alias("avg_gap_days"),
        "max_gap_days",
    )


def member_enrolment_by_month(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """New members per month of enrolment and how many bought in that month on or after joining."""
    enrolled = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date"
    ).distinct()
    bought = (
        days.join(enrolled, "customer_id")
        .where(
            (F.col("order_date") >= F.col("join_date"))
            & (month_start(F.col("order_date")) == month_start(F.col("join_date")))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    flagged = enrolled.join(bought, "customer_id", "left")
    return flagged.groupBy(month_start(F.col("join_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_members"), F.count("_bought").alias("buying_members")
    )


def arrival_lateness(purchases: DataFrame) -> DataFrame:
    """Per-row arrival facts: UTC load date, whether dated, late, and days late."""
    load_date = utc_date(F.col("loaded_at"))
    lateness = F.datediff(load_date, F.col("order_date"))
    return purchases.select(
        load_date.alias("load_date"),
        F.col("order_date").isNotNull().alias("dated"),
        (lateness >= 1).alias("late"),
        lateness.alias("lateness"),
    )


def late_purchase_arrivals(purchases: DataFrame) -> DataFrame:
    """Per UTC load day: rows loaded, dated rows, rows arriving a day or more late, worst delay."""
    facts = arrival_lateness(purchases)
    return facts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dated"), True)).alias("dated_rows"),
        F.count(F.when(F.col("late"), True)).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
    )


def rfm_segments(purchases: DataFrame, menu: DataFrame, as_of: str | None = None, bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores of each customer, in ``bands`` bands each.

    Recency is days from the last visit to ``as_of`` (default: the latest
    purchase day), frequency the number of visit days and monetary the menu
    spend.  Band edges are approximate quantiles of each measure over all
    customers: a few numbers per measure from one distributed aggregate, so
    no global sort or single-partition window is needed.  Scores run from 1
    to ``bands``; a recent visit, many visits and high spend score high.
    """
    daily = _daily_totals(purchases.where(F.col("order_date").isNotNull()), menu)
    per_customer = daily.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("monetary"),
    )
    reference = as_of if as_of is not None else daily.agg(F.max("order_date").alias("d")).first()["d"]
    measured = per_customer.withColumn("recency", F.datediff(F.lit(reference).cast("date"), "last_visit"))
    probabilities = [i / bands for i in range(1, bands)]
    edges = measured.approxQuantile(["recency", "frequency", "monetary"], probabilities, 0.001)

    def band(column: str, cuts: list[float]):
        score = F.lit(1)
        for cut in cuts:
            score = score + F.when(F.col(column) > F.lit(cut), 1).otherwise(0)
        return score

    return measured.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(bands + 1) - band("recency", edges[0])).cast("int").alias("r_score"),
        band("frequency", edges[1]).cast("int").alias("f_score"),
        band("monetary", edges[2]).cast("int").alias("m_score"),
    )


def customer_lifetime_value(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Spend over each customer's buying lifetime: tenure, active months and average monthly spend.

    Tenure counts calendar months from the first to the last purchase month,
    both included; active months are months with at least one purchase.
    ``avg_monthly_spend`` is menu spend over tenure, rounded half up to cents,
    and ``projected_yearly_spend`` is twelve times that.
    """
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    rows = dated.join(small_dimension(menu.select("product_id", "price")), "product_id", "left")
    # Months are fewer than days, and need no second aggregate to count them.
    months = rows.groupBy("customer_id", month_start(F.col("order_date")).alias("_month")).agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.sum(F.col("price").cast("long")).alias("spend")
    )
    per_customer = months.groupBy("customer_id").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("active_months"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
    )
    tenure = (F.year("_last") * 12 + F.month("_last")) - (F.year("_first") * 12 + F.month("_first")) + 1
    monthly = ratio_decimal(F.col("spend"), F.col("tenure_months"), 2, 12)
    return per_customer.withColumn("tenure_months", tenure.cast("long")).select(
        "customer_id",
        month_start(F.col("_first")).alias("first_month"),
        month_start(F.col("_last")).alias("last_month"),
        "tenure_months",
        "active_months",
        "spend",
        monthly.alias("avg_monthly_spend"),
        (monthly * 12).cast("decimal(14,2)").alias("projected_yearly_spend"),
    )
