"""Streaming jobs over the raw tables of a dataset folder.

Each ``start_*`` function starts a streaming query and returns it; each
``stream_*`` function runs its query over everything available
(``availableNow``), waits for it and returns the result table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.expressions import month_label, month_name, utc_date
from patronage.operators.loyalty import points_rate
from patronage.operators.loyalty_insights import arrival_lateness
from patronage.operators.relational import growing_dimension, small_dimension
from patronage.operators.subscriptions import TRIAL
from patronage.plans.incremental import HistoryTable
from patronage.plans.storage import table_exists
from patronage.session import job_dir, progress_dir
from patronage.sources import loaders
from patronage.sources import online_orders as oo
from patronage.sources.tables import Dataset, stream_table
from patronage.streaming.keyed_table import KeyedTable, state_rows


_batches = threading.Condition()
_running_batches = 0


def _tracked(batch_fn):
    """Wrap a micro-batch function so :func:`stop` can wait for it to finish."""

    def run(batch: DataFrame, batch_id: int) -> None:
        global _running_batches
        with _batches:
            _running_batches += 1
        try:
            batch_fn(batch, batch_id)
        finally:
            with _batches:
                _running_batches -= 1
                _batches.notify_all()

    return run


def stop(query: StreamingQuery, timeout: float = 3600.0) -> None:
    """Stop a query and wait until no micro-batch function of this process is still running.

    Stopping interrupts the query's stream thread, but a Python micro-batch
    function already running carries on writing; restarting before it ends
    would let two runs write the same batch.  Waiting makes a stop-and-resume
    in the same process as safe as a restart after a crash.
    """
    query.stop()
    with _batches:
        _batches.wait_for(lambda: _running_batches == 0, timeout)


def _start(df: DataFrame, name: str, checkpoint: str, batch_fn=None, mode: str = "update", once: bool = True, sink_path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="0 seconds")
    if batch_fn is not None:
        return writer.foreachBatch(_tracked(batch_fn)).start()
    return writer.format("parquet").start(sink_path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _late(order_date, loaded_at):
    return (order_date.isNotNull() & (F.datediff(utc_date(loaded_at), order_date) >= 1)).cast("long")


# --- customer spend ---------------------------------------------------------------------------


def start_customer_spend(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Units, spend and last arrival per customer, kept current as purchase rows arrive."""
    menu = small_dimension(Dataset(spark, data_dir).menu.select("product_id", "price"))
    rows = stream_table(spark, data_dir, "purchases", files_per_batch).where(F.col("customer_id").isNotNull())
    totals = rows.join(menu, "product_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(F.col("price").cast("long")).alias("spend"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(_late(F.col("order_date"), F.col("loaded_at"))).alias("late_units"),
    )
    table = KeyedTable(spark, out, ["customer_id"])
    return _start(totals, "customer_spend", checkpoint, lambda batch, _id: table.upsert(batch), once=once)


# Key and aggregate names of each aggregating stream's state, in state order.
CUSTOMER_SPEND_STATE = ("customer_id", "units", "spend", "last_loaded_at", "late_units")
MEMBER_POINTS_STATE = ("customer_id", "points", "late_units")
MONTHLY_TRIAL_STATE = ("_month", "trial_count", "late_rows")
ARRIVALS_STATE = ("load_date", "rows", "dated_rows", "late_rows", "max_lateness_days")


def rebuild_from_state(spark: SparkSession, out: str, checkpoint: str, columns: tuple[str, ...], buckets: int = 64) -> None:
    """Rewrite a keyed result table from its stream's saved aggregation state.

    For recovery after damage to the table's files (for example a crash in
    the middle of a partition overwrite); the first name in ``columns`` is
    the key.
    """
    KeyedTable(spark, out, [columns[0]], buckets).replace(state_rows(spark, checkpoint, columns))


def rebuild_customer_spend(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Rewrite the customer spend table from the stream's saved state and return it."""
    rebuild_from_state(spark, out, checkpoint, CUSTOMER_SPEND_STATE)
    return read_customer_spend(spark, out)


def read_customer_spend(spark: SparkSession, out: str) -> DataFrame:
    return KeyedTable(spark, out, ["customer_id"]).read().select(
        "customer_id", "units", F.coalesce("spend", F.lit(0)).alias("spend"), "last_loaded_at"
    )


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_customer_spend", data_dir)
    _run(start_customer_spend(spark, data_dir, out, progress_dir(spark, "stream_customer_spend", data_dir)))
    return read_customer_spend(spark, out)


# --- member points ----------------------------------------------------------------------------


def start_member_points(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Points of members from their enrolment day on, kept current as purchase rows arrive."""
    d = Dataset(spark, data_dir)
    menu = small_dimension(d.menu.select("product_id", "product_name", "price"))
    members = growing_dimension(d.members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date"))
    rows = stream_table(spark, data_dir, "purchases", files_per_batch).where(F.col("customer_id").isNotNull())
    qualifying = rows.join(menu, "product_id").join(members, "customer_id").where(F.col("order_date") >= F.col("join_date"))
    earned = F.col("price").cast("long") * points_rate(F.col("product_name"))
    points = qualifying.groupBy("customer_id").agg(
        F.sum(earned).alias("points"), F.sum(_late(F.col("order_date"), F.col("loaded_at"))).alias("late_units")
    )
    table = KeyedTable(spark, out, ["customer_id"])
    return _start(points, "member_points", checkpoint, lambda batch, _id: table.upsert(batch), once=once)


def stream_member_points(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_member_points", data_dir)
    _run(start_member_points(spark, data_dir, out, progress_dir(spark, "stream_member_points", data_dir)))
    return KeyedTable(spark, out, ["customer_id"]).read().select("customer_id", "points")


# --- monthly trial starts ---------------------------------------------------------------------


def start_monthly_trial_starts(
    spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Trial starts per month kept current, and a quarantine of invalid rows as they arrive.

    Two queries share the source: the quarantine is an exactly-once file
    sink, the counts a keyed table updated from the aggregation state.
    """
    tagged = loaders.tag_subscription_events(stream_table(spark, data_dir, "subscription_events", files_per_batch))
    bad = tagged.where(F.col("reason").isNotNull()).select(
        F.col("raw_customer_id").alias("customer_id"), F.col("raw_plan_id").alias("plan_id"), "start_date", "loaded_at", "reason"
    )
    quarantine = _start(bad, "subscription_quarantine", checkpoint + "/quarantine", mode="append", once=once, sink_path=out + "/quarantine")
    trial_ids = small_dimension(Dataset(spark, data_dir).plans.where(F.col("plan_name") == TRIAL).select("plan_id"))
    trials = tagged.where(F.col("reason").isNull()).join(trial_ids, "plan_id")
    monthly = trials.groupBy(F.trunc("start_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("trial_count"), F.sum(_late(F.col("start_date"), F.col("loaded_at"))).alias("late_rows")
    )
    table = KeyedTable(spark, out + "/monthly", ["_month"], buckets=8)
    counts = _start(monthly, "monthly_trial_starts", checkpoint + "/monthly", lambda batch, _id: table.upsert(batch), once=once)
    return counts, quarantine


def stream_monthly_trial_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_monthly_trial_starts", data_dir)
    for query in start_monthly_trial_starts(spark, data_dir, out, progress_dir(spark, "stream_monthly_trial_starts", data_dir)):
        _run(query)
    monthly = KeyedTable(spark, out + "/monthly", ["_month"]).read()
    return monthly.select(month_label(F.col("_month")).alias("month"), month_name(F.col("_month")).alias("month_name"), "trial_count")


# --- plan history -----------------------------------------------------------------------------


def start_plan_history(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Maintain the plan history from the event stream.

    Each micro-batch stores its valid events under its batch id and rebuilds
    the history of the customers it has from all their events, so a late event
    revises its neighbours.  A replayed batch changes nothing.
    """
    history = HistoryTable(spark, out, Dataset(spark, data_dir).plans)
    valid = loaders.valid_subscription_events(stream_table(spark, data_dir, "subscription_events", files_per_batch))

    def apply(batch: DataFrame, batch_id: int) -> None:
        _record_arrivals(batch, batch_id, F.col("start_date"), out + "/arrivals")
        history.apply_events(batch, batch_id)

    return _start(valid, "plan_history", checkpoint, apply, mode="append", once=once)


def _record_arrivals(batch: DataFrame, batch_id: int, day, path: str) -> None:
    """Append one row of arrival counts per micro-batch (replaced if the batch is replayed)."""
    counts = batch.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_late(day, F.col("loaded_at"))).alias("late_rows")
    ).withColumn("batch_id", F.lit(batch_id).cast("long"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def stream_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_plan_history", data_dir)
    _run(start_plan_history(spark, data_dir, out, progress_dir(spark, "stream_plan_history", data_dir)))
    return HistoryTable(spark, out, Dataset(spark, data_dir).plans).read()


# --- online order units -----------------------------------------------------------------------

UNIT_STREAM_COLUMNS = ["order_ref", "position", "customer_id", "order_date", "product_id", "loaded_at"]


REF_BUCKETS = 64
_COPY = ["loaded_at", "channel", "product_list", "product_json"]


def _replace_batch(df: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write a micro-batch's rows of a table, in place of those that an earlier try of it wrote."""
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path)


def _emit_order_units(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    refs_path = out + "/emitted_refs"
    ref_bucket = F.pmod(F.xxhash64("order_ref"), F.lit(REF_BUCKETS)).cast("int")
    copies = oo.chosen_copies(batch).withColumns({"ref_bucket": ref_bucket, "copy": F.struct(*_COPY)}).checkpoint(eager=True)
    if table_exists(spark, refs_path):
        touched = [r["ref_bucket"] for r in copies.select("ref_bucket").distinct().collect()]
        earlier = spark.read.parquet(refs_path).where(F.col("ref_bucket").isin(touched) & (F.col("batch_id") < batch_id))
        # An order is emitted again only with a better copy, so its newest one is the one to beat.
        emitted = earlier.groupBy("order_ref").agg(F.max("batch_id").alias("emitted_in"), F.min("copy").alias("emitted_copy"))
        copies = copies.join(emitted, "order_ref", "left").where(F.col("emitted_in").isNull() | (F.col("copy") < F.col("emitted_copy"))).checkpoint(eager=True)
        replaced = copies.where(F.col("emitted_in").isNotNull()).select("order_ref", "emitted_in")
        _replace_batch(replaced, batch_id, out + "/replaced")
    _replace_batch(oo.order_units(copies).select(*UNIT_STREAM_COLUMNS), batch_id, out + "/units")
    _replace_batch(copies.select("order_ref", "copy", "ref_bucket"), batch_id, refs_path, "ref_bucket")


def start_online_order_units(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Turn arriving online orders into purchase units, once per order across restarts.

    The chosen copy of each order is kept in a table partitioned by a hash bucket
    of its reference and by batch id; each batch reads only the buckets its
    references fall in.  An order that was emitted before is skipped, unless the
    new copy is a better one: then its units are emitted too, and the earlier ones
    are listed as replaced, for :func:`read_online_order_units` to leave out.  A
    replayed batch overwrites its own partitions.
    """
    orders = stream_table(spark, data_dir, "online_orders", files_per_batch)
    return _start(orders, "online_order_units", checkpoint, lambda batch, batch_id: _emit_order_units(spark, batch, batch_id, out), mode="append", once=once)


def read_online_order_units(spark: SparkSession, out: str) -> DataFrame:
    """The units of each order's chosen copy, of all copies that have arrived."""
    units = spark.read.parquet(out + "/units")
    if table_exists(spark, out + "/replaced"):
        replaced = spark.read.parquet(out + "/replaced").select("order_ref", F.col("emitted_in").alias("batch_id"))
        units = units.join(replaced, ["order_ref", "batch_id"], "left_anti")
    return units.select(*UNIT_STREAM_COLUMNS)


def stream_online_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_online_order_units", data_dir)
    _run(start_online_order_units(spark, data_dir, out, progress_dir(spark, "stream_online_order_units", data_dir)))
    return read_online_order_units(spark, out)


# --- arrival monitoring -----------------------------------------------------------------------


def start_late_purchase_arrivals(spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Per UTC load day: rows loaded, dated rows, late rows and worst delay, kept current."""
    facts = arrival_lateness(stream_table(spark, data_dir, "purchases", files_per_batch))
    per_day = facts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dated"), True)).alias("dated_rows"),
        F.count(F.when(F.col("late"), True)).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
    )
    table = KeyedTable(spark, out, ["load_date"], buckets=16)
    return _start(per_day, "late_purchase_arrivals", checkpoint, lambda batch, _id: table.upsert(batch), once=once)


def stream_late_purchase_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_late_purchase_arrivals", data_dir)
    _run(start_late_purchase_arrivals(spark, data_dir, out, progress_dir(spark, "stream_late_purchase_arrivals", data_dir)))
    return KeyedTable(spark, out, ["load_date"]).read().select("load_date", "rows", "dated_rows", "late_rows", "max_lateness_days")
