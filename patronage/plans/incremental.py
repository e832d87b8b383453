"""Incremental maintenance of the persisted plan history.

A load adds its events to a table of typed events, and the recomputed rows of
the customers that have new events to the history.  Readers take each
customer's rows of the newest load.  Late events that fall between earlier ones
therefore revise their neighbours, first dates and previous plans exactly as a
full rebuild would.

Every load writes new folders, and counts from the moment that a last, small
write lists it.  Nothing is replaced, so a load that fails half-way leaves the
table as it was and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.operators.subscriptions import HISTORY_COLUMNS, plan_history
from patronage.plans.storage import table_exists
from patronage.session import job_dir
from patronage.sources import loaders
from patronage.sources.tables import Dataset

FIRST_LOAD_BEFORE = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
EVENTS = "customer_id long, plan_id long, start_date date, loaded_at timestamp"
LOADS = "load_id long, folder string, whole boolean"


class HistoryTable:
    """A plan history table kept current from successive loads of the change log."""

    def __init__(self, spark: SparkSession, path: str, plans: DataFrame):
        self.spark = spark
        self.path = path
        self.plans = plans

    def loads(self) -> list[Row]:
        """The finished loads, oldest first: number, folder, and whether it holds every customer's history."""
        if not table_exists(self.spark, f"{self.path}/loads"):
            return []
        return sorted(self.spark.read.schema(LOADS).parquet(f"{self.path}/loads").collect())

    def _finish(self, load_id: int, folder: str, whole: bool) -> None:
        self.spark.createDataFrame([(load_id, folder, whole)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def events(self) -> DataFrame:
        """All valid events loaded so far."""
        folders = [f"{self.path}/events/{load.folder}" for load in self.loads() if not load.whole]
        return self.spark.read.schema(EVENTS).parquet(*folders) if folders else self.spark.createDataFrame([], EVENTS)

    def apply(self, raw_events: DataFrame) -> DataFrame:
        """Apply the change log, or new files of it.

        An event counts as new if the log has it more often than the table,
        whenever it says it was loaded: late files are never passed over, and
        events applied before add nothing.
        """
        columns = ["customer_id", "plan_id", "start_date", "loaded_at"]
        arrived = loaders.valid_subscription_events(raw_events).select(*columns)
        self.apply_events(arrived.exceptAll(self.events().select(*columns)), max((load.load_id for load in self.loads()), default=-1) + 1)
        return self.read()

    def apply_events(self, valid_events: DataFrame, load_id: int) -> None:
        """Store typed events as load ``load_id`` and recompute the customers that have any.

        A load with the number of a finished one is a repetition and changes nothing.
        """
        if any(load.load_id == load_id for load in self.loads()):
            return
        folder = uuid.uuid4().hex
        valid_events.select("customer_id", "plan_id", "start_date", "loaded_at").write.parquet(f"{self.path}/events/{folder}")
        new = self.spark.read.schema(EVENTS).parquet(f"{self.path}/events/{folder}")
        if new.isEmpty():
            return
        theirs = self.events().join(new.select("customer_id").distinct(), "customer_id", "left_semi").unionByName(new)
        self._write(plan_history(theirs, self.plans), load_id, folder)
        self._finish(load_id, folder, whole=False)

    def _write(self, history: DataFrame, load_id: int, folder: str) -> None:
        history.withColumn("load_id", F.lit(load_id).cast("long")).write.parquet(f"{self.path}/history/{folder}")

    def compact(self) -> None:
        """Write the current history as one folder, which readers then start from.  Earlier folders stay."""
        loads = self.loads()
        if loads:
            folder = uuid.uuid4().hex
            self._write(self.read(), loads[-1].load_id, folder)
            self._finish(loads[-1].load_id, folder, whole=True)

    def read(self) -> DataFrame:
        """The current history: of each customer, the rows of the newest load that has any."""
        loads = self.loads()
        whole = max((load for load in loads if load.whole), default=None)
        used = loads if whole is None else [whole, *(load for load in loads if load.load_id > whole.load_id)]
        if not used:
            return plan_history(self.events(), self.plans)
        empty = plan_history(self.spark.createDataFrame([], EVENTS), self.plans).withColumn("load_id", F.lit(0).cast("long"))
        rows = self.spark.read.schema(empty.schema).parquet(*[f"{self.path}/history/{load.folder}" for load in used])
        if len(used) == 1:
            return rows.select(*HISTORY_COLUMNS)
        newest = rows.groupBy("customer_id").agg(F.max("load_id").alias("load_id"))
        return rows.join(newest, ["customer_id", "load_id"]).select(*HISTORY_COLUMNS)


def refresh_plan_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the log as loaded before 2021, then refresh it with every later arrival.

    Rerunning is safe: events applied before add nothing, so the table still
    equals a full rebuild.
    """
    d = Dataset(spark, data_dir)
    table = HistoryTable(spark, job_dir(spark, "plan_history_incremental", data_dir), d.plans)
    raw = d.subscription_events
    if not table.loads():
        table.apply(raw.where(F.col("loaded_at") < F.lit(FIRST_LOAD_BEFORE)))
    return table.apply(raw)
