"""Declared schemas of the raw tables, as the source systems deliver them.

Schemas are declared, never inferred, so a drifting file fails loudly instead
of silently changing a column's type.
"""

from pyspark.sql import types as T

MENU = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ONLINE_ORDERS = T.StructType(
    [
        T.StructField("order_ref", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product_list", T.StringType()),
        T.StructField("product_json", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PLANS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("price", T.DecimalType(5, 2)),
    ]
)

# The change log as delivered: ids arrive as text and are validated on load.
SUBSCRIPTION_EVENTS_RAW = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The typed change log after validation.
SUBSCRIPTION_EVENTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

JOURNEY_SAMPLE = T.StructType([T.StructField("customer_id", T.LongType())])

RAW_TABLES = {
    "menu": MENU,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "online_orders": ONLINE_ORDERS,
    "plans": PLANS,
    "subscription_events": SUBSCRIPTION_EVENTS_RAW,
    "journey_sample": JOURNEY_SAMPLE,
}
