"""Online orders: unpack product lists into purchase units.

Kiosk orders carry a comma-separated ``product_list``; app orders carry a
JSON array ``product_json``.  Both are parsed with built-in functions: the
list with ``split`` + ``posexplode`` and the JSON with Spark's variant
parser, which tells integral JSON numbers apart from decimals, strings and
out-of-range values.  An order can be delivered more than once; the copy
with the earliest ``loaded_at`` is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.loaders import parse_integer_id

KIOSK = "kiosk"
APP = "app"

UNIT_COLUMNS = ["customer_id", "order_date", "product_id", "loaded_at", "order_ref"]


def split_online_orders(orders: DataFrame) -> DataFrame:
    """One row per listed unit of each comma-separated ``product_list``.

    Tokens are trimmed of spaces and empty ones dropped; ``position`` is the
    1-based index among all tokens (empty ones counted).  ``product_id`` is
    NULL for a token that is not a plain 64-bit integer.
    """
    listed = orders.where(F.col("product_list").isNotNull()).select(
        "order_ref", F.posexplode(F.split(F.col("product_list"), ",", -1)).alias("_pos", "_raw")
    )
    token = F.trim(F.col("_raw"))
    return listed.where(token != "").select(
        "order_ref",
        (F.col("_pos") + 1).cast("int").alias("position"),
        token.alias("token"),
        parse_integer_id(token).alias("product_id"),
    )


def _json_integer(element: Column) -> Column:
    kind = F.schema_of_variant(element)
    integral = (kind == "BIGINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(integral, F.try_variant_get(element, "$", "bigint"))


def json_elements(text: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL unless the whole of ``text`` is one.

    The parser ignores what follows a complete value.  Set inside an array and
    inside an object, only a text that is one value leaves both valid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(named, "$.a", "array<variant>"))


def unnest_online_order_json(orders: DataFrame) -> DataFrame:
    """One row per element of each valid JSON array in ``product_json``.

    Invalid JSON, non-arrays and empty arrays give no rows; an element that is
    not an integral number fitting 64 bits gives a NULL ``product_id``.
    """
    parsed = orders.where(F.col("product_json").isNotNull()).select(
        "order_ref", json_elements(F.col("product_json")).alias("_items")
    )
    return parsed.where(F.col("_items").isNotNull()).select(
        "order_ref", F.posexplode("_items").alias("_pos", "_item")
    ).select("order_ref", (F.col("_pos") + 1).cast("int").alias("position"), _json_integer(F.col("_item")).alias("product_id"))


def chosen_copies(orders: DataFrame) -> DataFrame:
    """One copy per ``order_ref``: earliest ``loaded_at``, then lowest
    ``(channel, product_list, product_json)`` with NULLs first.

    A ``min`` over a struct is combined map-side, so re-deliveries of a hot
    order never gather in one task.
    """
    copy = F.struct("loaded_at", "channel", "product_list", "product_json", "customer_id", "order_date")
    return orders.groupBy("order_ref").agg(F.min(copy).alias("_c")).select("order_ref", "_c.*")


def order_units(copies: DataFrame) -> DataFrame:
    """Purchase units of chosen order copies: one row per parsed product id.

    Returns ``position`` and :data:`UNIT_COLUMNS`.  Unparseable tokens and
    elements add no unit.
    """
    head = copies.select("order_ref", "customer_id", "order_date", "loaded_at")
    kiosk = split_online_orders(copies.where(F.col("channel") == KIOSK)).select("order_ref", "position", "product_id")
    app = unnest_online_order_json(copies.where(F.col("channel") == APP))
    units = kiosk.unionByName(app).where(F.col("product_id").isNotNull())
    return units.join(head, "order_ref").select("position", *UNIT_COLUMNS)


def without_order_ref(purchases: DataFrame) -> DataFrame:
    """Restaurant purchases in the columns of :data:`UNIT_COLUMNS`."""
    return purchases.select("customer_id", "order_date", "product_id", "loaded_at", F.lit(None).cast("string").alias("order_ref"))


def purchases_of_both_channels(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Restaurant purchases and the units of each online order, without writing them."""
    return without_order_ref(purchases).unionByName(order_units(chosen_copies(orders)).select(*UNIT_COLUMNS))


def unparseable_orders(orders: DataFrame) -> DataFrame:
    """Orders with a token that is not an integer or a ``product_json`` that is not a JSON array."""
    bad_tokens = (
        split_online_orders(orders).where(F.col("product_id").isNull()).select("order_ref", F.lit("unparseable token").alias("reason"))
    )
    bad_json = orders.where(F.col("product_json").isNotNull() & json_elements(F.col("product_json")).isNull()).select(
        "order_ref", F.lit("invalid json").alias("reason")
    )
    return bad_tokens.unionByName(bad_json).distinct()
