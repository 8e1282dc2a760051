"""Declared schemas, allowed values and business thresholds.

Schemas are fixed: the order payload is parsed with a declared nine-field
schema and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The JSON payload of one order message, as declared for the topic.
ORDER_PAYLOAD = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("items", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)

BRONZE_ORDER_COLUMNS = [f.name for f in ORDER_PAYLOAD.fields]

# One element of an order's ``items`` array.
ORDER_LINE = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("subtotal", T.DecimalType(10, 2)),
    ]
)
ORDER_LINES = T.ArrayType(ORDER_LINE)

# Messages as a Kafka-protocol source delivers them.
ORDER_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The classifier's reply: sentiment plus a flag and a reason per issue.
REVIEW_ISSUES = ["delivery", "food_quality", "pricing", "portion_size"]
REVIEW_REPLY = T.StructType(
    [T.StructField("sentiment", T.StringType())]
    + [
        field
        for issue in REVIEW_ISSUES
        for field in (
            T.StructField(f"issue_{issue}", T.StringType()),
            T.StructField(f"issue_{issue}_reason", T.StringType()),
        )
    ]
)
REVIEW_REPLY_COLUMNS = [f.name for f in REVIEW_REPLY.fields]

MONEY = T.DecimalType(10, 2)

# Allowed values of the order rules (case-sensitive).
ORDER_STATUSES = ["completed", "pending", "ready", "delivered", "preparing", "confirmed"]
PAYMENT_METHODS = ["cash", "card", "wallet"]
ORDER_CHANNELS = ["dine_in", "takeaway", "delivery"]
SENTIMENTS = ["positive", "neutral", "negative"]

# Loyalty tiers by lifetime spend, highest first; VIP is the top tier.
LOYALTY_TIERS = [("Platinum", 5000), ("Gold", 2000), ("Silver", 1000)]
BASE_TIER = "Bronze"
VIP_SPEND = 5000
