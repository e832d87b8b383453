"""Validation of raw tables: typed rows out, failing rows quarantined with a reason.

Every loader splits its input into an output and a quarantine whose row
counts add up to the input; nothing is deduplicated or silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_CUSTOMER_ID = "bad customer id"
BAD_PLAN_ID = "bad plan id"
MISSING_DATE = "missing date"

_DIGITS = r"\A[0-9]+\z"


def parse_integer_id(text: Column) -> Column:
    """Text id to bigint: trimmed of spaces, ASCII digits only (leading zeros allowed).

    NULL when the text is missing, empty, not all digits or too large for a
    signed 64-bit integer.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("bigint"))


def tag_subscription_events(raw: DataFrame) -> DataFrame:
    """Parse the raw change log and name the first failing check of each row.

    Returns the raw columns (``raw_customer_id``, ``raw_plan_id``), parsed
    ``customer_id`` and ``plan_id``, ``start_date``, ``loaded_at`` and
    ``reason`` (NULL for a valid row).
    """
    cid = parse_integer_id(F.col("customer_id"))
    pid = parse_integer_id(F.col("plan_id"))
    reason = (
        F.when(cid.isNull(), F.lit(BAD_CUSTOMER_ID))
        .when(pid.isNull(), F.lit(BAD_PLAN_ID))
        .when(F.col("start_date").isNull(), F.lit(MISSING_DATE))
    )
    return raw.select(
        F.col("customer_id").alias("raw_customer_id"),
        F.col("plan_id").alias("raw_plan_id"),
        cid.alias("customer_id"),
        pid.alias("plan_id"),
        "start_date",
        "loaded_at",
        reason.alias("reason"),
    )


def valid_subscription_events(raw: DataFrame) -> DataFrame:
    """The valid events of the change log, typed; repeats and unknown plans kept."""
    tagged = tag_subscription_events(raw)
    return tagged.where(F.col("reason").isNull()).select("customer_id", "plan_id", "start_date", "loaded_at")


def quarantined_subscription_events(raw: DataFrame) -> DataFrame:
    """Rows of the change log that fail validation, raw values and reason."""
    tagged = tag_subscription_events(raw)
    return tagged.where(F.col("reason").isNotNull()).select(
        F.col("raw_customer_id").alias("customer_id"),
        F.col("raw_plan_id").alias("plan_id"),
        "start_date",
        "loaded_at",
        "reason",
    )


PURCHASE_KEYS = ("customer_id", "order_date", "product_id")


def _first_null_reason(columns: tuple[str, ...]) -> Column:
    reason = None
    for name in columns:
        test = F.col(name).isNull()
        label = F.lit(f"missing {name}")
        reason = F.when(test, label) if reason is None else reason.when(test, label)
    return reason


def valid_purchases(raw: DataFrame) -> DataFrame:
    """Purchase rows with every key field present, values unchanged."""
    cond = None
    for name in PURCHASE_KEYS:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return raw.where(cond).select("customer_id", "order_date", F.col("product_id").cast("bigint"), "loaded_at")


def quarantined_purchases(raw: DataFrame) -> DataFrame:
    """Purchase rows missing a key field, with the first missing field as reason."""
    reason = _first_null_reason(PURCHASE_KEYS)
    return raw.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def unified_customer_id(raw: Column) -> Column:
    """A loyalty card id without spaces around it and in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(raw)), F.lit(""))


def with_unified_ids(purchases: DataFrame) -> DataFrame:
    """Purchase rows with repaired customer ids; every row stays, other columns as they are."""
    return purchases.select(unified_customer_id(F.col("customer_id")).alias("customer_id"), "order_date", "product_id", "loaded_at")


def changed_customer_ids(purchases: DataFrame) -> DataFrame:
    """Every different id that the repair changes: ``raw_id``, ``customer_id`` and its ``rows``."""
    counts = purchases.groupBy(F.col("customer_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("rows"))
    repaired = counts.select("raw_id", unified_customer_id(F.col("raw_id")).alias("customer_id"), "rows")
    return repaired.where(~F.col("raw_id").eqNullSafe(F.col("customer_id")))
