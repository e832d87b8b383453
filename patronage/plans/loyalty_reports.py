"""Loyalty report jobs over a dataset folder (``purchases``, ``menu``, ``members``)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from patronage.operators import loyalty as L
from patronage.plans.storage import write_table
from patronage.session import job_dir
from patronage.sources.tables import Dataset


@contextmanager
def counted_once(purchases: DataFrame) -> Iterator[DataFrame]:
    """The purchases, counted and dealt by customer once for all that is written meanwhile."""
    counts = L.counted_purchases(purchases).persist(StorageLevel.DISK_ONLY)
    try:
        counts.count()  # otherwise each part of a plan that reads the counts may make them anew
        yield counts
    finally:
        counts.unpersist()


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.customer_spend(d.purchases, d.menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.visit_days(Dataset(spark, data_dir).purchases)


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.first_items(d.purchases, d.menu)


def first_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.first_basket(d.purchases, d.menu)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.top_products(d.purchases, d.menu, k=1)


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.favourite_items(d.purchases, d.menu)


def first_purchase_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.first_purchase_as_member(d.purchases, d.menu, d.members)


def last_purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.last_purchase_before_joining(d.purchases, d.menu, d.members)


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.spend_before_joining(d.purchases, d.menu, d.members)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.loyalty_points(d.purchases, d.menu)


def member_points(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.member_points(d.purchases, d.menu, d.members)


def promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dataset(spark, data_dir)
    return L.promotion_points(d.purchases, d.menu, d.members)


def purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase ledger as a reporting table, replacing the earlier one."""
    d = Dataset(spark, data_dir)
    ledger = L.purchase_ledger(d.purchases, d.menu, d.members)
    return write_table(ledger, job_dir(spark, "purchase_ledger", data_dir))


def ranked_purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked purchase ledger as a reporting table, replacing the earlier one."""
    d = Dataset(spark, data_dir)
    with counted_once(d.purchases) as purchases:
        ledger = L.ranked_purchase_ledger(purchases, d.menu, d.members)
        return write_table(ledger, job_dir(spark, "ranked_purchase_ledger", data_dir))
