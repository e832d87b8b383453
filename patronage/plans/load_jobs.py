"""Loading jobs: typed tables with quarantines, dimension checks, online-order merge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.dimensions import DIMENSION_KEYS, check_dimension_keys as key_problems, key_report
from patronage.plans.storage import table_exists, write_table
from patronage.session import job_dir
from patronage.sources import loaders
from patronage.sources import online_orders as oo
from patronage.sources.tables import Dataset

log = logging.getLogger(__name__)


class DimensionKeyError(RuntimeError):
    """Raised when a dimension key is NULL or repeated; ``report`` holds the per-table counts."""

    def __init__(self, report: DataFrame):
        super().__init__("dimension keys are NULL or repeated; nothing was written")
        self.report = report


def load_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchase table and a quarantine of rows missing a key field.

    The typed table is partitioned by month of ``order_date`` so date filters
    of later reports read only the months they need.
    """
    raw = Dataset(spark, data_dir).purchases
    out = job_dir(spark, "purchases_typed", data_dir)
    write_table(loaders.quarantined_purchases(raw), job_dir(spark, "purchases_quarantine", data_dir))
    typed = loaders.valid_purchases(raw)
    monthly = typed.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    table = write_table(monthly, out, partition_by=["order_month"])
    return table.select(*typed.columns)


def load_subscription_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed change log, partitioned by month of ``start_date``, and a
    quarantine of rows whose ids or date fail."""
    raw = Dataset(spark, data_dir).subscription_events
    write_table(loaders.quarantined_subscription_events(raw), job_dir(spark, "subscription_quarantine", data_dir))
    typed = loaders.valid_subscription_events(raw)
    monthly = typed.withColumn("start_month", F.date_format("start_date", "yyyy-MM"))
    table = write_table(monthly, job_dir(spark, "subscription_events_typed", data_dir), partition_by=["start_month"])
    return table.select(*typed.columns)


def _dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    d = Dataset(spark, data_dir)
    return {"menu": d.menu, "members": d.members, "plans": d.plans}


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_problems(_dimensions(spark, data_dir))


def load_dimension_tables(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check the dimension keys and write menu, members and plans only if all are clean.

    Returns the per-table report.  When a key is NULL or repeated nothing is
    written; with ``strict=True`` the job then raises :class:`DimensionKeyError`.
    """
    tables = _dimensions(spark, data_dir)
    report = key_report(tables, DIMENSION_KEYS)
    bad = sum(row["bad_key_rows"] for row in report.select("bad_key_rows").collect())
    if bad:
        log.error("dimension keys are NULL or repeated in %s; nothing written", data_dir)
        if strict:
            raise DimensionKeyError(report)
        return report
    for name, df in tables.items():
        write_table(df, job_dir(spark, f"dim_{name}", data_dir))
    return report


def split_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return oo.split_online_orders(Dataset(spark, data_dir).online_orders)


def unnest_online_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return oo.unnest_online_order_json(Dataset(spark, data_dir).online_orders)


def append_online_orders(orders: DataFrame, table_path: str) -> DataFrame:
    """Append the units of orders not yet in the purchase table at ``table_path``.

    An ``order_ref`` already present adds nothing, so reruns with the same or
    overlapping order files are safe.  Returns the table as read back.
    """
    spark = orders.sparkSession
    table = spark.read.parquet(table_path)
    present = table.where(F.col("order_ref").isNotNull()).select("order_ref").distinct()
    copies = oo.chosen_copies(orders.join(present, "order_ref", "left_anti"))
    units = oo.order_units(copies).select(*oo.UNIT_COLUMNS)
    units.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def merge_online_orders_into_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase table with the units of online orders, each order once.

    The table has a folder for each channel.  Restaurant purchases are written
    anew.  Units of online orders only ever grow: a delivery with nothing but new
    orders leaves the earlier ones in place.  Orders with an unparseable token or
    invalid JSON are listed in a quarantine table.
    """
    d = Dataset(spark, data_dir)
    restaurant = oo.without_order_ref(d.purchases)
    merged = job_dir(spark, "purchases_merged", data_dir)
    write_table(restaurant, f"{merged}/channel=restaurant")
    write_table(oo.unparseable_orders(d.online_orders), job_dir(spark, "online_orders_quarantine", data_dir))
    units = f"{merged}/channel=online"
    if not table_exists(spark, units):
        write_table(restaurant.limit(0), units)
    append_online_orders(d.online_orders, units)
    return spark.read.parquet(merged).select(*restaurant.columns)


__all__ = [
    "DimensionKeyError",
    "append_online_orders",
    "check_dimension_keys",
    "load_dimension_tables",
    "load_purchase_files",
    "load_subscription_log",
    "merge_online_orders_into_purchases",
    "split_online_orders",
    "unnest_online_order_json",
]
